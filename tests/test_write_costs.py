"""What a micro-batch writes follows its own rows, however large the tables are. All apps and pages are made up."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfwatch.jobs import catalogue
from shelfwatch.operators.apple import runs
from shelfwatch.sources.warehouse import Warehouse, append
from shelfwatch.streaming import apple, discovery, play
from shelfwatch.streaming.sink import Pace
from tests import builders as build
from tests.support import (
    get_executed_plan,
    collect_rows,
    count_rows_written,
    collect_sorted_values,
)

LARGE_ROW_COUNT = 100_000
APP_ID_EXPR = "concat('a.app', id) AS app_id"
LONG_AGO = "TIMESTAMP_NTZ '2024-01-01'"
LATELY = "TIMESTAMP_NTZ '2024-12-01'"


def price_changes(large, numbers):
    """Each batch raises one stored price."""
    columns = (
        "'us' AS country",
        "'USD' AS currency",
        "1D AS price",
        "0D AS original_price",
        f"{LONG_AGO} AS as_of",
    )
    offer = build.app_response_body(price=2_000_000, currency="USD")
    landed = [
        build.play_response(number, f"a.app{number}", offer) for number in numbers
    ]
    return (
        play.follow_prices,
        {play.CURRENT_PRICES_TABLE: large(APP_ID_EXPR, *columns)},
        "play_responses",
        landed,
    )


def late_answers(large, numbers):
    """Each batch brings an earlier answer for one settled app."""
    record = (
        "'scraped' AS state",
        "id AS response_id",
        f"{LATELY} AS fetched_at",
        "'Old' AS title",
        "'' AS genre_id",
    )
    stored = {
        "play_apps": large(APP_ID_EXPR),
        "play_scraped": large(
            "id AS scrape_id",
            APP_ID_EXPR,
            f"unix_timestamp({LATELY}) AS scraped_when",
            "'{}' AS doc",
        ),
        play.SETTLED_TABLE: large(APP_ID_EXPR, *record),
    }
    landed = [
        build.play_response(
            -number, f"a.app{number}", build.app_response_body(title="Early")
        )
        for number in numbers
    ]
    return play.ingest, stored, "play_responses", landed


def request_batches(large, numbers):
    """Each batch answers one stored request anew."""
    stored = large(
        "id AS batch_id",
        "id AS app_id",
        "'not_found' AS state",
        f"{LONG_AGO} AS completed_at",
    )
    landed = [
        (
            number,
            number,
            "lookup",
            [number],
            build.START_TIME,
            200,
            build.lookup(number),
        )
        for number in numbers
    ]
    return apple.reconcile, {apple.RECONCILED_TABLE: stored}, "apple_responses", landed


def sightings(large, numbers):
    """Each batch shows one discovered app again, and one new app."""
    found = large(
        "'apple' AS store",
        "string(id) AS app_id",
        f"{LATELY} AS first_seen",
        "1L AS sightings",
    )
    landed = [
        build.page(number, number, build.listing(0, LARGE_ROW_COUNT + number))
        for number in numbers
    ]
    stored = {"apple_apps": large("id AS app_id"), discovery.DISCOVERIES_TABLE: found}
    return discovery.discover, stored, "apple_pages", landed


def listing_pages(large, numbers):
    """Each batch brings the next page of a position that holds many more; the last one closes the gap."""
    first_held = len(numbers) + 1
    page = (
        "6000L AS genre",
        "'A' AS letter",
        f"id + {first_held} AS page_no",
        f"{LONG_AGO} AS fetched_at",
    )
    held = large(
        *page,
        "-1 - id AS page_id",
        "true AS has_next",
        "array(-1L - id % 2) AS app_ids",
    )
    landed = [
        build.page(number, number + 1, build.listing(number)) for number in numbers
    ]
    return (
        apple.follow_crawl,
        {
            apple.BUFFERED_PAGES_TABLE: held,
            apple.PAGE_RUNS_TABLE: runs.build_blocks(held),
        },
        "apple_pages",
        landed,
    )


@pytest.fixture(scope="module")
def batches(request):
    return request.config.getoption("--micro-batches")


@pytest.fixture(scope="module")
def streamed(spark, tmp_path_factory, batches):
    """For a case, its warehouse after one micro-batch per landed row, and the rows that the stream has written."""

    def run(case, location):
        start, stored, feed, landed = case(
            spark.range(LARGE_ROW_COUNT).selectExpr, range(batches)
        )
        warehouse = Warehouse(
            spark, build.write_tables(location, spider_progress=[(6000, "A", 1)])
        )
        warehouse.commit({table: append(rows) for table, rows in stored.items()})
        before = count_rows_written(warehouse)
        for row in landed:
            build.append_rows(location, feed, [row])
        start(warehouse, Pace(max_files=1)).awaitTermination()
        assert warehouse.version == 1 + batches
        return warehouse, count_rows_written(warehouse) - before

    cases = (price_changes, late_answers, request_batches, sightings, listing_pages)
    with ThreadPoolExecutor(len(cases)) as pool:
        results = {
            case: pool.submit(run, case, tmp_path_factory.mktemp(case.__name__))
            for case in cases
        }
    return lambda case: results[case].result()


def test_a_new_price_writes_one_row_and_is_resolved_without_a_shuffle(
    streamed, batches
):
    warehouse, written = streamed(price_changes)
    assert written == {play.CURRENT_PRICES_TABLE: batches}
    prices = warehouse.read(play.CURRENT_PRICES_TABLE)
    assert collect_sorted_values(prices, "count(*)", "sum(price)") == [
        (LARGE_ROW_COUNT, LARGE_ROW_COUNT + batches)
    ]
    assert "max_by" in get_executed_plan(
        prices
    ) and "Exchange" not in get_executed_plan(prices)


def test_a_late_answer_rewrites_no_document(streamed, batches):
    warehouse, written = streamed(late_answers)
    assert written == dict.fromkeys(
        [play.SETTLED_TABLE, "play_scraped_amendments", "play_not_found_amendments"],
        batches,
    )
    counts = (
        "count(*)",
        "count(DISTINCT app_id)",
        "count(DISTINCT scrape_id)",
        "count_if(doc <> '{}')",
    )
    assert collect_sorted_values(warehouse.read("play_scraped"), *counts) == [
        (LARGE_ROW_COUNT, LARGE_ROW_COUNT, LARGE_ROW_COUNT, batches)
    ]
    assert collect_sorted_values(
        warehouse.read(play.SETTLED_TABLE), "count(*)", "count_if(title = 'Early')"
    ) == [(LARGE_ROW_COUNT, batches)]
    assert warehouse.read("play_not_found").isEmpty()


def test_a_response_writes_only_the_rows_of_its_request(streamed, batches):
    warehouse, written = streamed(request_batches)
    assert written == {apple.RECONCILED_TABLE: batches}
    waiting = "count_if(state = 'awaiting_privacy')"
    assert collect_sorted_values(
        warehouse.read(apple.RECONCILED_TABLE), "count(*)", waiting
    ) == [(LARGE_ROW_COUNT, batches)]


def test_sightings_are_appended_and_added_up_also_after_compaction(streamed, batches):
    warehouse, written = streamed(sightings)
    assert written == {discovery.DISCOVERIES_TABLE: 2 * batches, "apple_apps": batches}
    for _ in range(2):
        found = warehouse.read(discovery.DISCOVERIES_TABLE)
        assert collect_sorted_values(found, "count(*)", "sum(sightings)") == [
            (LARGE_ROW_COUNT + batches, LARGE_ROW_COUNT + 2 * batches)
        ]
        assert collect_sorted_values(
            found.filter("app_id = '0'"), "first_seen", "sightings"
        ) == [(build.START_TIME, 1 + batches)]
        catalogue.compact(warehouse, [discovery.DISCOVERIES_TABLE])


def test_a_page_writes_one_row_of_runs_however_many_pages_are_held(streamed, batches):
    warehouse, written = streamed(listing_pages)
    per_page = [
        apple.PAGE_RUNS_TABLE,
        apple.CRAWL_STATUS_TABLE,
        "spider_progress_amendments",
    ]
    # Files that land within one millisecond may be read out of order, and such a page is held.
    assert written.pop(apple.BUFFERED_PAGES_TABLE, 0) < batches
    assert written == dict.fromkeys(per_page, batches) | {"apple_apps": batches + 2}
    read = dict(
        page_reached=LARGE_ROW_COUNT + batches + 1,
        pages_crawled=LARGE_ROW_COUNT + batches,
        pages_waiting=0,
    )
    assert collect_rows(apple.get_crawl_status(warehouse)) == [
        dict(genre=6000, letter="A") | read
    ]
    assert (
        warehouse.read(apple.PAGE_RUNS_TABLE).count()
        == (LARGE_ROW_COUNT >> runs.BLOCK_BITS) + 1
    )

"""Streams produce the same tables regardless of micro-batch boundaries, input order, duplicates or restarts."""

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.jobs.catalogue import compact
from shelfwatch.jobs.exports import export_play_prices
from shelfwatch.jobs.play import backfill_prices, refresh
from shelfwatch.operators import quarantine
from shelfwatch.plans import streams
from shelfwatch.sources.warehouse import Warehouse
from shelfwatch.streaming import apple, monitoring, play
from shelfwatch.streaming.sink import Pace
from tests import builders as build
from tests import odd_rows
from tests.bruteforce import apple as expected_apple
from tests.bruteforce import play as expected_play
from tests.support import (
    assert_same_rows,
    load_tables,
    get_executed_plan,
    collect_rows,
    count_rows_written,
    stopping_at_commit,
    collect_sorted_values,
)

SOURCE_TABLES = ("play_responses", "apple_responses", "apple_pages")
REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (expected_play, expected_apple)
    for name, function in vars(module).items()
    if name.startswith("stream_")
}


@pytest.fixture(autouse=True)
def few_state_stores(configured):
    configured({"spark.sql.shuffle.partitions": "2"})


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_restarted_stream_with_split_input_matches_batch_result(spark, tmp_path, name):
    query = getattr(streams, name)
    tables = odd_rows.tables()
    output_path = str(tmp_path / "out")
    location = build.write_tables(
        tmp_path / "in",
        **tables
        | {source_table: tables[source_table][::2] for source_table in SOURCE_TABLES},
    )
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(
        1, published=True
    ):
        query(spark, location, output_path)
    for source_table in SOURCE_TABLES:
        build.append_rows(tmp_path / "in", source_table, tables[source_table][1::2])
    assert_same_rows(
        collect_rows(query(spark, location, output_path)),
        REFERENCE_IMPLEMENTATIONS[name](load_tables(location)),
    )
    output_warehouse = Warehouse(spark, output_path)
    assert output_warehouse.version == 2
    for table in ("play_apps", "apple_apps", "play_scraped", "play_not_found"):
        app_ids = collect_sorted_values(output_warehouse.read(table), "app_id")
        assert len(app_ids) == len(set(app_ids))


@pytest.fixture
def arriving(warehouse_of, tmp_path):
    """Return a function that appends rows to a source table and runs a stream until they are processed."""
    warehouse = warehouse_of(spider_progress=[(6000, "A", 1)])

    def append_and_process(start_stream, source_table, *rows, options=Pace()):
        build.append_rows(tmp_path / "tables", source_table, rows)
        start_stream(warehouse, options).awaitTermination()
        return warehouse

    return append_and_process


def test_late_arriving_earlier_response_moves_app_between_tables(arriving):
    initial_rows = [
        (1, "a.a", build.app_response_body(), 10),
        (2, "a.b", build.response_body(""), 10),
        (3, "a.c", None),
        (4, "a.d", "garbled"),
    ]
    late_rows = [
        (5, "a.a", build.response_body(""), 5),
        (6, "a.b", build.app_response_body(title="Early"), 5),
        *initial_rows[2:],
    ]
    for rows in (initial_rows, late_rows):
        warehouse = arriving(
            play.ingest, "play_responses", *(build.play_response(*row) for row in rows)
        )
    assert collect_sorted_values(
        warehouse.read("play_scraped"), "app_id", "get_json_object(doc, '$.title')"
    ) == [("a.b", "Early")]
    assert collect_sorted_values(warehouse.read("play_not_found"), "app_id") == ["a.a"]
    assert collect_sorted_values(
        warehouse.read(play.FAILED_FETCHES_TABLE), "app_id"
    ) == ["a.c"]
    assert collect_sorted_values(
        warehouse.read(quarantine.TABLE), "app_id", "payload"
    ) == [("a.d", "garbled")]
    single_row_counts = dict.fromkeys(
        ["play_scraped", "play_not_found", play.FAILED_FETCHES_TABLE, quarantine.TABLE],
        1,
    )
    per_app_counts = dict.fromkeys(
        ["play_apps", "play_scraped_amendments", "play_not_found_amendments"], 2
    )
    assert count_rows_written(warehouse) == single_row_counts | per_app_counts | {
        play.SETTLED_TABLE: 4
    }


def test_earliest_late_response_takes_precedence_until_refresh(arriving):
    def ingest_titles(*responses):
        rows = [
            build.play_response(
                minute, app_id, build.app_response_body(title=title), minute
            )
            for app_id, title, minute in responses
        ]
        warehouse = arriving(play.ingest, "play_responses", *rows)
        assert (
            len(set(collect_sorted_values(warehouse.read("play_scraped"), "scrape_id")))
            == 2
        )
        return warehouse, collect_sorted_values(
            warehouse.read("play_scraped"), "get_json_object(doc, '$.title')"
        )

    assert ingest_titles(("a.a", "Last", 30), ("a.b", "Other", 31))[1] == [
        "Last",
        "Other",
    ]
    assert ingest_titles(("a.a", "Third", 20))[1] == ["Other", "Third"]
    warehouse, titles = ingest_titles(("a.a", "Second", 10), ("a.a", "Fourth", 25))
    assert (
        titles
        == collect_sorted_values(warehouse.read(play.SETTLED_TABLE), "title")
        == ["Other", "Second"]
    )
    base_table_plan = get_executed_plan(warehouse.read("play_scraped")).partition(
        "FileScan"
    )[0]
    assert "BroadcastHashJoin" in base_table_plan and "Exchange" not in base_table_plan
    refresh(warehouse, warehouse.read("play_responses"))
    assert ingest_titles(("a.a", "First", 0))[1] == ["Last", "Other"]


def test_lost_checkpoint_fails_stream_instead_of_skipping_rows(arriving, tmp_path):
    def ingest_and_count_fetches(*response_ids):
        rows = [
            build.play_response(response_id, "a.a", None)
            for response_id in response_ids
        ]
        warehouse = arriving(monitoring.watch_fetches, "play_responses", *rows)
        return collect_sorted_values(
            warehouse.read(monitoring.FETCH_HEALTH_TABLE), "fetches"
        )

    checkpoint_dir = tmp_path / "tables" / "_streams"
    assert ingest_and_count_fetches(1) == [1]
    checkpoint_dir.rename(tmp_path / "lost")
    with pytest.raises(StreamingQueryException, match="LostCheckpointError"):
        ingest_and_count_fetches(2)
    checkpoint_dir.rename(tmp_path / "new")
    (tmp_path / "lost").rename(checkpoint_dir)
    assert ingest_and_count_fetches() == [2]


def test_backfill_adds_streamed_app_prices_to_export(arriving, tmp_path):
    offers = {
        "gb": dict(price=800_000, currency="GBP"),
        "de": dict(price=1),
        "fr": dict(price=-1, currency="EUR"),
    }
    responses = [
        build.play_response(
            0, "a.paid", build.app_response_body(price=1_000_000, currency="USD")
        )
    ] + [
        build.play_response(
            response_id,
            "a.paid",
            build.response_body(build.details(**offer)),
            country=country,
        )
        for response_id, (country, offer) in enumerate(offers.items(), 1)
    ]
    warehouse = arriving(play.ingest, "play_responses", *responses)
    for is_new in (True, False):
        prices_df = backfill_prices(warehouse, warehouse.read("play_responses"))
        assert collect_sorted_values(prices_df, "country", "added") == [
            ("gb", is_new),
            ("us", is_new),
        ]
    exported_df = export_play_prices(warehouse, tmp_path / "out")
    assert collect_sorted_values(exported_df, "country", "price") == [
        ("gb", 0.8),
        ("us", 1.0),
    ]
    quarantined_rows = collect_sorted_values(
        warehouse.read(quarantine.TABLE), "source_id", "errors"
    )
    assert quarantined_rows == [
        (2, ["price without currency"]),
        (3, ["negative price"]),
    ]


def test_late_response_does_not_restore_withdrawn_price(arriving):
    priced_body = build.app_response_body(price=1_000_000, currency="USD")
    withdrawn_body = build.app_response_body(available=2)
    for response_id, (body, minute, expected_prices) in enumerate(
        [(priced_body, 0, [1.0]), (withdrawn_body, 20, []), (priced_body, 10, [])]
    ):
        row = build.play_response(response_id, "a.a", body, minute)
        warehouse = arriving(play.follow_prices, "play_responses", row)
        assert (
            collect_sorted_values(warehouse.read(play.CURRENT_PRICES_TABLE), "price")
            == expected_prices
        )
        compact(warehouse, [play.CURRENT_PRICES_TABLE])
        assert (
            collect_sorted_values(warehouse.read(play.CURRENT_PRICES_TABLE), "price")
            == expected_prices
        )


def test_late_rate_limit_hit_merges_episodes_even_after_failed_commit(arriving):
    def ingest_hits(*minutes):
        rows = [
            build.play_response(
                minute, f"a.app{minute % 2}", build.RATE_LIMITED_BODY, minute
            )
            for minute in minutes
        ]
        episodes_df = arriving(
            monitoring.watch_rate_limits, "play_responses", *rows
        ).read(monitoring.EPISODES_TABLE)
        return collect_sorted_values(
            episodes_df, "minute(started_at)", "minute(ended_at)", "hits", "apps"
        )

    assert ingest_hits(0, 1, 31, 47) == [(0, 1, 2, 2), (31, 31, 1, 1), (47, 47, 1, 1)]
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(1):
        ingest_hits(16)
    assert ingest_hits(16) == [(0, 31, 4, 2), (47, 47, 1, 1)]


def test_pages_after_gap_are_buffered_and_late_fetch_can_reopen_crawl_position(
    arriving,
):
    def ingest_pages(*pages):
        warehouse = arriving(apple.follow_crawl, "apple_pages", *pages)
        (position,) = collect_sorted_values(
            apple.get_crawl_status(warehouse),
            "page_reached",
            "pages_crawled",
            "pages_waiting",
        )
        return position, collect_sorted_values(warehouse.read("apple_apps"), "app_id")

    assert ingest_pages(
        build.page(1, 2, build.listing(22, more=False), 10),
        build.page(2, 4, build.listing(44)),
    ) == (
        (1, 0, 2),
        [],
    )
    assert ingest_pages(build.page(3, 1, build.listing(11))) == ((None, 2, 0), [11, 22])
    assert ingest_pages(build.page(4, 2, build.listing(22), 5)) == ((3, 2, 1), [11, 22])


def test_late_lookup_replaces_all_ids_in_its_batch_even_when_empty(arriving):
    def reconcile_response(*response):
        warehouse = arriving(apple.reconcile, "apple_responses", response)
        return collect_sorted_values(
            warehouse.read(apple.RECONCILED_TABLE), "app_id", "state"
        )

    pending_states = reconcile_response(
        1, 7, "privacy", [1, 2], build.at_minute(9), 200, build.privacy(1, 2, 3)
    )
    assert pending_states == [(1, "awaiting_lookup"), (2, "awaiting_lookup")]
    assert reconcile_response(
        2, 7, "lookup", [2, 3], build.at_minute(5), 200, build.lookup(2)
    ) == [(2, "scraped"), (3, "not_found")]
    assert (
        reconcile_response(
            3, 7, "lookup", [None], build.at_minute(1), 200, build.lookup()
        )
        == []
    )


def test_max_lateness_drops_only_rows_older_than_watermark(arriving):
    def ingest_and_count_fetches(*fetches):
        rows = [
            build.play_response(response_id, "a.a", None, minute)
            for response_id, minute in fetches
        ]
        warehouse = arriving(
            monitoring.watch_fetches,
            "play_responses",
            *rows,
            options=Pace(max_lateness="2 hours"),
        )
        return collect_sorted_values(
            warehouse.read(monitoring.FETCH_HEALTH_TABLE), "hour(hour_start)", "fetches"
        )

    assert ingest_and_count_fetches((1, 0), (2, 600), (2, 600)) == [(0, 1), (10, 1)]
    assert ingest_and_count_fetches((1, 0), (2, 600), (3, 500), (4, 10)) == [
        (0, 1),
        (8, 1),
        (10, 1),
    ]


def test_streams_writing_different_tables_run_concurrently(spark, warehouse_of):
    bodies = [
        build.RATE_LIMITED_BODY,
        build.app_response_body(price=1_000_000, currency="USD"),
    ]
    responses = [
        build.play_response(response_id, "a.a", body)
        for response_id, body in enumerate(bodies)
    ]
    location = warehouse_of(play_responses=responses).location
    streams_by_table = {
        play.CURRENT_PRICES_TABLE: play.follow_prices,
        monitoring.FETCH_HEALTH_TABLE: monitoring.watch_fetches,
        monitoring.EPISODES_TABLE: monitoring.watch_rate_limits,
    }
    for stream in [
        start_stream(Warehouse(spark, location))
        for start_stream in streams_by_table.values()
    ]:
        stream.awaitTermination()
    assert [
        Warehouse(spark, location).read(table).count() for table in streams_by_table
    ] == [1, 1, 1]

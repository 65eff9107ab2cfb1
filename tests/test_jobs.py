"""Tests for job outputs, idempotency and recovery after interruption. All app data is synthetic."""

import json
from datetime import datetime

import pytest

from shelfwatch.errors import DataQualityError
from shelfwatch.jobs import apple, catalogue, history, play, quality
from shelfwatch.operators import quarantine
from shelfwatch.operators.apple import batches
from shelfwatch.operators.apple.responses import detect_label_changes
from shelfwatch.operators.play import details
from shelfwatch.plans import full_runs
from shelfwatch.settings import Markets
from shelfwatch.sources import schemas
from shelfwatch.sources.warehouse import Warehouse
from tests import builders as build
from tests import odd_rows
from tests.bruteforce import apple as expected_apple
from tests.bruteforce import catalogue as expected_catalogue
from tests.bruteforce import play as expected_play
from tests.bruteforce.common import ids, pick, to_epoch_seconds
from tests.support import (
    Stopped,
    assert_same_rows,
    load_tables,
    collect_rows,
    count_rows_written,
    stopping_at_commit,
    collect_sorted_values,
)

PLAY_TABLES = ("play_apps", "play_scraped", "play_not_found", "play_prices")
APPLE_TABLES = ("apple_apps", "apple_scraped", "apple_not_found")
ONE_EXTRA_COUNTRY = Markets("us", "en", ("gb",))


@pytest.fixture
def odd(spark, tmp_path):
    """Return a warehouse populated with edge-case rows, and the same rows as Python lists keyed by table."""
    location = build.write_tables(tmp_path, **odd_rows.tables())
    return Warehouse(spark, location), load_tables(location)


@pytest.fixture
def chain(warehouse_of):
    """Return a warehouse seeded with only a.a, whose similar-app links form a chain.

    a.a links to a.b, a.b to a.c, and a.c to a delisted app and an app with no response.
    """
    bodies = {
        "a.a": build.app_response_body("a.b", "not valid"),
        "a.b": build.app_response_body("a.a", "a.c"),
        "a.c": build.app_response_body("a.gone", "a.silent"),
        "a.gone": build.response_body(""),
        "a.stranger": build.app_response_body("a.unreached"),
    }
    responses = [
        build.play_response(response_id, *response)
        for response_id, response in enumerate(bodies.items())
    ]
    return warehouse_of(play_apps=[("a.a",)], play_responses=responses)


def added(warehouse, initial_tables, table):
    return [
        row
        for row in collect_rows(warehouse.read(table))
        if row not in initial_tables[table]
    ]


def sizes(warehouse, tables):
    return {table: warehouse.read(table).count() for table in tables}


def assert_ids_are_unique(warehouse, *tables):
    for table in tables:
        row_ids = collect_sorted_values(
            warehouse.read(table), schemas.columns(table)[0]
        )
        assert len(row_ids) == len(set(row_ids))


def test_set_up_creates_missing_tables_and_preserves_progress(spark, tmp_path):
    build.append_rows(tmp_path, "spider_progress", [(6000, "A", None), (1, "A", 4)])
    warehouse = Warehouse(spark, tmp_path)
    for _ in range(2):
        catalogue.set_up(warehouse)
    assert sizes(warehouse, schemas.CATALOGUE_SCHEMAS) == dict.fromkeys(
        schemas.CATALOGUE_SCHEMAS, 0
    ) | {"spider_progress": 70 * 27 + 1}
    assert collect_sorted_values(
        warehouse.read("spider_progress").filter("NOT page_reached <=> 1"), "genre"
    ) == [1, 6000]
    assert spark.read.parquet(
        f"{tmp_path}/play_prices/batch_no=1"
    ).columns == schemas.columns("play_prices")


def test_play_ingest_writes_all_tables_and_is_idempotent(odd):
    warehouse, initial_tables = odd
    play.ingest(warehouse, warehouse.scan("play_responses"))
    processed_ids = ids(initial_tables, "play_scraped", "play_not_found")
    resolved_apps = [
        value
        for app_id, value in expected_play.settlements(initial_tables).items()
        if app_id not in processed_ids
    ]
    home_responses = [home_response for home_response, _ in resolved_apps]
    assert_same_rows(
        [
            json.loads(row["doc"])
            for row in added(warehouse, initial_tables, "play_scraped")
        ],
        [
            expected_play.build_document(home_response)
            for home_response in home_responses
            if home_response["outcome"] == "ok"
        ],
    )
    assert_same_rows(
        added(warehouse, initial_tables, "play_prices"),
        [
            pick(offer, "app_id currency price original_price")
            | dict(
                country=country,
                scraped_when=to_epoch_seconds(home_response["fetched_at"]),
            )
            for home_response, offers in resolved_apps
            for country, offer in offers.items()
        ],
    )
    not_found_ids = {
        home_response["app_id"]
        for home_response in home_responses
        if home_response["outcome"] == "not_found"
    }
    assert {
        row["app_id"] for row in added(warehouse, initial_tables, "play_not_found")
    } == not_found_ids
    referenced_ids = {
        home_response["app_id"] for home_response in home_responses
    }.union(*map(expected_play.members, home_responses))
    assert collect_sorted_values(warehouse.read("play_apps"), "app_id") == sorted(
        ids(initial_tables, "play_apps") | referenced_ids
    )
    invalid_responses = [
        row
        for row in expected_play.responses(initial_tables)
        if row["outcome"] in ("quarantine", "fatal")
    ]
    quarantined_df = warehouse.read(quarantine.TABLE).filter(
        "payload IS NOT NULL AND array_size(errors) > 0"
    )
    assert collect_sorted_values(quarantined_df, "source_id") == sorted(
        row["response_id"]
        for row in invalid_responses
        + expected_play.play_currency_violations(initial_tables)
    )
    assert_ids_are_unique(warehouse, "play_scraped", "play_not_found")

    first_run_counts = sizes(warehouse, [*PLAY_TABLES, quarantine.TABLE])
    assert set(
        collect_sorted_values(
            play.ingest(warehouse, warehouse.scan("play_responses")), "state"
        )
    ) == {"open"}
    assert sizes(warehouse, first_run_counts) == first_run_counts


def test_strict_ingest_fails_before_writing(warehouse_of):
    warehouse = warehouse_of(
        play_responses=[
            build.play_response(1, "a.good", build.app_response_body()),
            build.play_response(2, "a.cut", ")]}'"),
        ]
    )
    with pytest.raises(DataQualityError, match="a.cut: malformed body"):
        play.ingest(warehouse, warehouse.read("play_responses"), strict=True)
    assert warehouse.version == 0


def test_paid_app_stays_open_until_all_configured_countries_are_fetched(
    warehouse_of, tmp_path
):
    home_response = build.play_response(
        1, "a.paid", build.app_response_body(price=1_000_000, currency="USD")
    )
    warehouse = warehouse_of(play_responses=[home_response])
    assert collect_sorted_values(
        play.ingest(warehouse, warehouse.read("play_responses"), ONE_EXTRA_COUNTRY),
        "state",
    ) == ["open"]
    gb_response = build.play_response(
        2,
        "a.paid",
        build.response_body(build.details(price=800_000, currency="GBP")),
        country="gb",
    )
    build.append_rows(tmp_path / "tables", "play_responses", [gb_response])
    play.ingest(warehouse, warehouse.read("play_responses"), ONE_EXTRA_COUNTRY)
    assert collect_sorted_values(warehouse.read("play_prices"), "country", "price") == [
        ("gb", 0.8),
        ("us", 1.0),
    ]
    single_market_df = play.build_price_matrix(
        warehouse, warehouse.read("play_responses"), Markets("ca", "en", ())
    )
    assert collect_sorted_values(single_market_df, "country", "price") == [("ca", 1.0)]


def test_interrupted_scrape_resumes_to_same_final_state(spark, chain):
    with pytest.raises(Stopped), stopping_at_commit(3):
        play.scrape(chain, chain.read("play_responses"))
    resumed_warehouse = Warehouse(spark, chain.location)
    assert 0 < resumed_warehouse.read("play_scraped").count() < 3
    play.scrape(resumed_warehouse, resumed_warehouse.read("play_responses"))
    assert collect_sorted_values(resumed_warehouse.read("play_scraped"), "app_id") == [
        "a.a",
        "a.b",
        "a.c",
    ]
    assert collect_sorted_values(
        resumed_warehouse.read("play_not_found"), "app_id"
    ) == ["a.gone"]
    assert collect_sorted_values(resumed_warehouse.read("play_apps"), "app_id") == [
        "a.a",
        "a.b",
        "a.c",
        "a.gone",
        "a.silent",
    ]
    assert_ids_are_unique(resumed_warehouse, "play_scraped")


def test_scrape_writes_each_row_once_across_rounds(chain):
    play.scrape(chain, chain.read("play_responses"))
    assert chain.table("play_scraped").last_batch == 3
    assert count_rows_written(chain) == {
        "play_scraped": 3,
        "play_not_found": 1,
        "play_apps": 4,
    }


def test_interrupted_replay_resumes_from_its_queue(spark, chain):
    with pytest.raises(Stopped), stopping_at_commit(3):
        play.replay_discovery(chain, chain.read("play_responses"))
    resumed_warehouse = Warehouse(spark, chain.location)
    assert collect_sorted_values(resumed_warehouse.read("play_apps"), "app_id") == [
        "a.a",
        "a.b",
    ]
    report_df = play.replay_discovery(
        resumed_warehouse, resumed_warehouse.read("play_responses")
    )
    assert collect_sorted_values(report_df, *report_df.columns) == [
        (1, 1, 1, 0, 0, 1),
        (2, 1, 1, 0, 0, 1),
        (3, 1, 1, 0, 0, 2),
        (4, 2, 0, 1, 1, 0),
    ]
    assert resumed_warehouse.read("play_apps").count() == 5


def test_refresh_updates_deletes_and_reinserts_apps(warehouse_of):
    scraped_rows = build.scraped(
        {
            "a.kept": {"title": "Old"},
            "a.updated": "cut {",
            "a.delisted": {"title": "Old"},
        }
    )
    newer_row = (9, "a.newer", to_epoch_seconds(build.at_minute(1)), '{"title":"Old"}')
    bodies = dict.fromkeys(
        ["a.updated", "a.newer", "a.back"], build.app_response_body(title="New")
    ) | {
        "a.delisted": build.response_body(""),
    }
    warehouse = warehouse_of(
        play_scraped=[*scraped_rows, newer_row],
        play_not_found=[(1, "a.back", 5)],
        play_responses=[
            build.play_response(response_id, *response, minute=1.01)
            for response_id, response in enumerate(bodies.items())
        ],
    )
    for expected_actions in (
        ["inserted", "deleted", "kept", "kept", "updated"],
        ["kept"] * 4,
    ):
        report_df = play.refresh(warehouse, warehouse.read("play_responses"))
        assert [
            action for _, action in collect_sorted_values(report_df, "app_id", "action")
        ] == expected_actions
        titles = collect_sorted_values(
            warehouse.read("play_scraped"), "app_id", "get_json_object(doc, '$.title')"
        )
        assert titles == [
            ("a.back", "New"),
            ("a.kept", "Old"),
            ("a.newer", "Old"),
            ("a.updated", "New"),
        ]
        assert collect_sorted_values(warehouse.read("play_not_found"), "app_id") == [
            "a.delisted"
        ]


def test_history_merges_periods_across_days_and_splits_on_late_response(
    warehouse_of, tmp_path
):
    def append_and_rebuild(*observations):
        bodies = (
            (
                hour,
                (
                    build.app_response_body(title=title)
                    if title
                    else build.response_body("")
                ),
            )
            for hour, title in observations
        )
        responses = [
            build.play_response(hour, "a.a", body, 60 * hour) for hour, body in bodies
        ]
        build.append_rows(tmp_path / "tables", "play_responses", responses * 2)
        history_df = history.rebuild(
            warehouse,
            warehouse.read("play_responses"),
            warehouse.read("apple_responses"),
        )
        hour_offset_exprs = (
            f"timestampdiff(HOUR, TIMESTAMP_NTZ '{build.START_TIME}', valid_{bound})"
            for bound in ("from", "to")
        )
        return collect_sorted_values(
            history_df, *hour_offset_exprs, "listed", "title", "observations"
        )

    warehouse = warehouse_of(
        play_not_found=[(1, "a.a", to_epoch_seconds(build.START_TIME))]
    )
    assert append_and_rebuild(
        (0, "A"),
        (1, "B"),
        (2, "A"),
        (3, "A"),
        (30, "A"),
        (50, "A"),
        (51, "B"),
        (99, None),
    ) == [
        (0, 1, True, "A", 1),
        (1, 2, True, "B", 1),
        (2, 51, True, "A", 4),
        (51, 99, True, "B", 1),
        (99, None, False, None, 1),
    ]
    assert append_and_rebuild((31, None))[2:5] == [
        (2, 31, True, "A", 3),
        (31, 50, False, None, 1),
        (50, 51, True, "A", 1),
    ]


def test_label_changes_ignore_responses_older_than_stored_document(warehouse_of):
    body = build.privacy(
        *(
            build.privacy_entry(app_id, {"identifier": "DATA_LINKED_TO_YOU"})
            for app_id in (1, 2)
        )
    )
    warehouse = warehouse_of(
        apple_responses=[(1, 1, "privacy", [1, 2], build.START_TIME, 200, body)],
        apple_scraped=[
            (1, 1, to_epoch_seconds(build.START_TIME) - 1, "{}"),
            (2, 2, to_epoch_seconds(build.START_TIME) + 1, "{}"),
        ],
    )
    changes_df = detect_label_changes(
        warehouse.read("apple_responses"), warehouse.read("apple_scraped")
    )
    assert collect_sorted_values(changes_df, "app_id", "change") == [(1, "added")]


def test_rejected_payloads_are_quarantined(warehouse_of):
    payload = build.details(title=5, updated=None)
    warehouse = warehouse_of(
        play_responses=[build.play_response(4, "a.bad", build.response_body(payload))]
        * 2
    )
    play.extract_section(warehouse, warehouse.read("play_responses"), details.SECTION)
    errors = ["1.2.0.0: wrong_type", "1.2.145.0.1.0: missing"]
    assert collect_rows(warehouse.read(quarantine.TABLE)) == [
        dict(
            store="play",
            stage="details",
            source_id=4,
            app_id="a.bad",
            errors=errors,
            payload=json.dumps(payload),
            seen_at=build.START_TIME,
        ),
    ]


def test_prices_without_currency_are_quarantined_or_raise_in_strict_mode(warehouse_of):
    warehouse = warehouse_of(
        play_responses=[
            build.play_response(1, "a.vague", build.app_response_body(price=5))
        ]
    )
    responses_df = warehouse.read("play_responses")
    with pytest.raises(DataQualityError, match="a.vague"):
        play.check_currencies(warehouse, responses_df, strict=True)
    assert play.build_price_matrix(warehouse, responses_df).isEmpty()
    assert play.check_currencies(warehouse, responses_df).count() == 1
    assert collect_sorted_values(
        warehouse.read(quarantine.TABLE), "stage", "app_id"
    ) == [("price", "a.vague")]


def test_requests_exceeding_max_retries_are_abandoned(warehouse_of):
    app_ids = ["a.twice"] * 2 + ["a.thrice"] * 3
    warehouse = warehouse_of(
        play_responses=[
            build.play_response(response_id, app_id, None)
            for response_id, app_id in enumerate(app_ids)
        ]
    )
    play.plan_retries(warehouse, warehouse.read("play_responses"), max_retries=2)
    assert collect_sorted_values(warehouse.read(play.RETRY_REQUESTS), "app_id") == [
        "a.twice"
    ]
    assert collect_sorted_values(warehouse.read(play.ABANDONED_REQUESTS), "app_id") == [
        "a.thrice"
    ]


@pytest.mark.parametrize(
    "job, feed, table",
    [(play, "play_responses", "play_apps"), (apple, "apple_pages", "apple_apps")],
)
def test_grow_frontier_is_idempotent(odd, job, feed, table):
    warehouse, initial_tables = odd
    discovered_ids = collect_sorted_values(
        job.grow_frontier(warehouse, warehouse.scan(feed)), "app_id"
    )
    assert (
        discovered_ids and job.grow_frontier(warehouse, warehouse.scan(feed)).isEmpty()
    )
    assert (
        sorted(row["app_id"] for row in added(warehouse, initial_tables, table))
        == discovered_ids
    )


def test_apple_ingest_writes_complete_documents_and_is_idempotent(odd):
    warehouse, initial_tables = odd
    apple.ingest(warehouse, warehouse.scan("apple_responses"))
    resolved_apps = expected_apple.resolve_apps(initial_tables)
    docs = [
        json.loads(row["doc"])
        for row in added(warehouse, initial_tables, "apple_scraped")
    ]
    for doc in docs:
        doc["released"] = doc["released"] and datetime.fromisoformat(
            doc["released"].removesuffix("Z")
        )
    assert_same_rows(docs, [row["doc"] for row in resolved_apps if row["doc"]])
    assert {
        row["app_id"] for row in added(warehouse, initial_tables, "apple_not_found")
    } == {row["app_id"] for row in resolved_apps if not row["doc"]}
    assert collect_sorted_values(warehouse.read("apple_apps"), "app_id") == sorted(
        ids(initial_tables, "apple_apps") | {row["app_id"] for row in resolved_apps}
    )
    invalid_response_ids = [
        row["response_id"]
        for row in expected_apple.apple_response_outcomes(initial_tables)
        if row["outcome"] != "ok"
    ]
    assert collect_sorted_values(
        warehouse.read(quarantine.TABLE), "source_id"
    ) == sorted(invalid_response_ids)

    first_run_counts = sizes(warehouse, [*APPLE_TABLES, quarantine.TABLE])
    assert apple.ingest(warehouse, warehouse.scan("apple_responses")).isEmpty()
    assert sizes(warehouse, first_run_counts) == first_run_counts


def test_apple_ingest_decodes_only_responses_that_resolve_an_app(
    warehouse_of, monkeypatch
):
    def spy_with_documents(
        resolved_df, decoded_df, original_with_documents=batches.with_documents
    ):
        decoded_ids_per_call.append(collect_sorted_values(decoded_df, "response_id"))
        return original_with_documents(resolved_df, decoded_df)

    decoded_ids_per_call = []
    bodies = {"lookup": build.lookup(7), "privacy": build.privacy(7)}
    monkeypatch.setattr(batches, "with_documents", spy_with_documents)
    fetches = [
        (1, "lookup"),
        (1, "lookup"),
        (1, "privacy"),
        (2, "lookup"),
        (2, "privacy"),
    ]
    warehouse = warehouse_of(
        apple_responses=[
            (
                response_id,
                batch_id,
                kind,
                [7],
                build.at_minute(response_id),
                200,
                bodies[kind],
            )
            for response_id, (batch_id, kind) in enumerate(fetches)
        ]
    )
    for _ in range(2):
        apple.ingest(warehouse, warehouse.scan("apple_responses"))
    assert decoded_ids_per_call == [[0, 2], []] and collect_sorted_values(
        warehouse.read("apple_scraped"), "app_id"
    ) == [7]


def test_spider_stops_at_missing_page_and_never_commits_progress_before_apps(
    spark, warehouse_of, tmp_path
):
    pages = [
        build.page(1, 1, build.listing(11)),
        build.page(2, 3, build.listing(33, more=False)),
    ]
    warehouse = warehouse_of(spider_progress=[(6000, "A", 1)], apple_pages=pages)

    def read_committed_state():
        reopened_warehouse = Warehouse(spark, warehouse.location)
        return (
            collect_sorted_values(
                reopened_warehouse.read("spider_progress"), "page_reached"
            ),
            collect_sorted_values(reopened_warehouse.read("apple_apps"), "app_id"),
        )

    with pytest.raises(Stopped), stopping_at_commit(1):
        apple.spider(warehouse, warehouse.read("apple_pages"))
    assert read_committed_state() == ([1], [])
    apple.spider(warehouse, warehouse.read("apple_pages"))
    assert read_committed_state() == ([2], [11])
    build.append_rows(
        tmp_path / "tables", "apple_pages", [build.page(3, 2, build.listing(11, 22))]
    )
    apple.spider(warehouse, warehouse.read("apple_pages"))
    assert read_committed_state() == ([None], [11, 22, 33])


@pytest.mark.parametrize("store, commit", [("play", 4), ("apple", 3)])
def test_interrupted_full_run_resumes_and_exports_same_final_state(
    spark, odd, tmp_path, store, commit
):
    (source_warehouse, initial_tables), output_dir, plan_name = (
        odd,
        str(tmp_path / "run"),
        f"{store}_full_run",
    )
    with pytest.raises(Stopped), stopping_at_commit(commit, published=True):
        getattr(full_runs, plan_name)(spark, source_warehouse.location, output_dir)
    resumed_df = getattr(full_runs, plan_name)(
        spark, source_warehouse.location, output_dir
    )
    expected = list(
        getattr(expected_play if store == "play" else expected_apple, plan_name)(
            initial_tables
        )
    )
    assert collect_sorted_values(resumed_df, "app_id", "state") == sorted(
        (row["app_id"], row["state"]) for row in expected
    )
    existing_valid_ids = [
        doc["app_id"] for doc in expected_catalogue.documents(initial_tables, store)
    ]
    newly_scraped_ids = [
        row["app_id"]
        for row in expected
        if row["settled_now"] and row["state"] == "scraped"
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{output_dir}/exports/{store}_export"), "app_id"
    ) == sorted(existing_valid_ids + newly_scraped_ids)


def test_audit_counts_nulls_and_duplicate_keys(warehouse_of, tmp_path):
    price_row = (1, "a.b", "us", "USD", 1.0, None)
    warehouse = warehouse_of(
        play_apps=[("a.b",)] * 3,
        play_scraped=[(1, "a.b", 5, None), (2, "a.b", 5, "{}"), (3, None, 5, "{}")],
        play_prices=[price_row, price_row, (2, "a.b", "us", None, -1.0, None)],
        spider_progress=[(1, "A", None), (1, "A", 2), (None, "A", 1)],
    )
    assert_same_rows(
        collect_rows(quality.audit(warehouse)),
        expected_catalogue.constraint_audit(load_tables(tmp_path / "tables")),
    )
    violation = (
        warehouse.read(quality.VIOLATIONS_TABLE)
        .filter("rule_name = 'price_not_negative'")
        .first()
    )
    assert json.loads(violation.record) == dict(
        scraped_when=2,
        app_id="a.b",
        country="us",
        currency=None,
        price=-1.0,
        original_price=None,
    )
    with pytest.raises(DataQualityError, match="breaks"):
        quality.audit(warehouse, strict=True)


def test_strict_audit_passes_after_repairing_orphans(warehouse_of):
    warehouse = warehouse_of(
        play_apps=[("a.known",)],
        play_scraped=build.scraped({"a.orphan": {}}),
        apple_not_found=[(1, 7, 5)],
    )
    assert quality.repair_orphans(warehouse).count() == 2
    assert collect_sorted_values(warehouse.read("play_apps"), "app_id") == [
        "a.known",
        "a.orphan",
    ]
    assert quality.audit(warehouse, strict=True).count() == 26

"""Tests for refetch planning and for detecting fields whose JSON path has changed. All apps are synthetic."""

import json
from datetime import timedelta

from shelfwatch.functions import sql
from shelfwatch.jobs import play, refetch
from shelfwatch.operators.play import paths
from shelfwatch.settings import Freshness
from tests import builders as build
from tests.bruteforce.common import to_epoch_seconds
from tests.bruteforce.play import iter_leaves
from tests.support import count_rows_written, collect_sorted_values

SECONDS_PER_DAY = 86_400


def test_age_limit_is_exclusive_and_newer_response_removes_app_from_queue(warehouse_of):
    now = to_epoch_seconds(build.START_TIME)
    ages = {
        "a.cut": SECONDS_PER_DAY,
        "a.refetched": 90 * SECONDS_PER_DAY,
        "a.edge": 30 * SECONDS_PER_DAY,
        "a.old": 30 * SECONDS_PER_DAY + 1,
    }
    docs = ["{", "{", "{}", "{}"]
    warehouse = warehouse_of(
        play_scraped=[
            (i, app_id, now - ages[app_id], docs[i]) for i, app_id in enumerate(ages)
        ],
        play_not_found=[(1, "a.gone", now - 40 * SECONDS_PER_DAY)],
        play_responses=[
            build.play_response(1, "a.refetched", build.app_response_body()),
            build.play_response(2, "a.old", build.RATE_LIMITED_BODY),
            build.play_response(
                3, "a.unsettled", build.app_response_body(), minute=9999
            ),
        ],
    )

    def plan_queue(freshness):
        queue_df = refetch.plan_refetch(
            warehouse, "play", warehouse.read("play_responses"), freshness
        )
        return [
            row[1:]
            for row in collect_sorted_values(
                queue_df, "queue_position", "app_id", "reason"
            )
        ]

    assert plan_queue(Freshness()) == [
        ("a.cut", "unsound"),
        ("a.gone", "stale"),
        ("a.old", "stale"),
    ]
    assert plan_queue(Freshness(timedelta(5), build.START_TIME - timedelta(30))) == [
        ("a.cut", "unsound"),
        ("a.gone", "stale"),
    ]
    assert collect_sorted_values(
        warehouse.read(refetch.REQUEST_TABLES["play"]), "request_no", "ids"
    ) == [(0, "a.cut"), (1, "a.gone")]
    assert count_rows_written(warehouse).keys() == {refetch.REQUEST_TABLES["play"]}


def test_apple_requests_batch_100_ids_in_queue_order(warehouse_of):
    warehouse = warehouse_of(
        apple_not_found=[(app_id, app_id, app_id % 2) for app_id in range(230)]
    )
    refetch.plan_refetch(
        warehouse,
        "apple",
        warehouse.read("apple_responses"),
        Freshness(as_of=build.START_TIME),
    )
    queued_ids = [str(app_id) for app_id in [*range(0, 230, 2), *range(1, 230, 2)]]
    requests = collect_sorted_values(
        warehouse.read(refetch.REQUEST_TABLES["apple"]), "request_no", "ids"
    )
    assert requests == [
        (request_no, ",".join(queued_ids[100 * request_no :][:100]))
        for request_no in range(3)
    ]


def test_finds_leaf_nodes_at_any_depth_in_arrays_and_objects(spark):
    deeply_nested = json.loads("[" * 150 + '"bottom"' + "]" * 150)
    for payload in (
        [None, True, "7", 7, [], {}, {"a": [1.5, {"": "x"}], "b": None}, deeply_nested],
        "alone",
        None,
    ):
        leaf_rows = spark.sql(
            f"SELECT inline({paths.leaf_nodes_expr(sql.literal(json.dumps(payload)))})"
        ).collect()
        assert {row.path: row.text or row.number for row in leaf_rows} == dict(
            iter_leaves(payload)
        )


def test_reports_fields_whose_path_has_changed(warehouse_of, caplog):
    docs = {
        f"a.app{i}": {"title": f"App {i}", "price": 0.57, "developer": "Maker"}
        for i in range(5)
    }
    responses = []
    for i, (app_id, doc) in enumerate(docs.items()):
        title = "Renamed" if i == 0 else doc["title"]
        moved_details = build.details(
            {"0.0": None, "200.1": title, "201": {"micros": 570_000}}, developer="Maker"
        )
        responses += [
            build.play_response(i, app_id, build.app_response_body(title=doc["title"])),
            build.play_response(
                i + 10, app_id, build.response_body(moved_details), minute=1
            ),
        ]
    warehouse = warehouse_of(play_scraped=build.scraped(docs), play_responses=responses)
    paths_df = play.discover_paths(warehouse, warehouse.read("play_responses"))
    assert collect_sorted_values(paths_df.filter("proposed"), "field_name") == [
        "developer",
        "price",
        "title",
    ]
    assert collect_sorted_values(
        warehouse.read(play.MOVED_FIELDS), "field_name", "path", "matches"
    ) == [
        ("price", "1.2.201.micros", 5),
        ("title", "1.2.200.1", 4),
    ]
    assert (
        "title is read at 1.2.0.0, but was found at 1.2.200.1 in 4 of 5 apps"
        in caplog.text
    )

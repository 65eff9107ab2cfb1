"""Tests for the physical plan properties that the queries need in order to scale."""

import re

import pytest

from shelfwatch.plans import registry, reports
from shelfwatch.sources import scans
from tests import builders as build
from tests.support import get_executed_plan

QUERIES = registry.get_queries()

# Read-only queries that parse raw text, mapped to the number of JSON columns each one has to parse.
EXPECTED_PARSE_COUNTS = {
    "play_envelope_decode": 1,
    "play_response_outcomes": 1,
    "play_details_extract": 1,
    "play_permissions_extract": 1,
    "play_typed_path_read": 1,
    "payload_layout_drift": 1,
    "play_price_requests": 1,
    "play_price_changes": 1,
    "play_listing_changes": 2,
    "apple_response_outcomes": 2,
    "apple_batch_reconcile": 2,
    "listing_app_links": 0,
    "spider_open_requests": 0,
    "page_config_extract": 1,
    "play_safety_disclosures": 1,
    "play_undeclared_access": 1,
    "developer_portfolios": 2,
    "genre_top_apps": 1,
    "catalogue_rollup": 2,
    "cross_store_matches": 2,
}


@pytest.fixture
def plan_at_scale(spark, data_dir, configured):
    """Return a function that gets a query's physical plan as if its tables were too large to broadcast."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.debug.maxToStringFields": "1000",
        }
    )
    return lambda name: get_executed_plan(
        QUERIES[name](spark, str(data_dir / "sf0.001"))
    )


@pytest.fixture
def eager_skew_handling(configured):
    """Lower the AQE skew join thresholds so that test-sized partitions count as skewed."""
    configured(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )


@pytest.mark.parametrize("name", EXPECTED_PARSE_COUNTS)
def test_raw_text_is_parsed_once_before_any_shuffle(plan_at_scale, name):
    plan = plan_at_scale(name)
    assert plan.count("from_json(") == EXPECTED_PARSE_COUNTS[name]
    assert plan.count("parseJson") <= 1
    assert ("EvalPython" in plan) == (name == "play_details_extract")
    assert not re.search(
        "Cartesian|NestedLoop|Broadcast|SinglePartition|BatchEvalPython", plan
    )
    for plan_above_scan in re.split(r"FileScan.*", plan):
        assert not re.search(
            r"\b(body|doc)#", plan_above_scan.rpartition("Exchange")[0]
        )


def test_predicate_pushdown_and_column_pruning(plan_at_scale):
    assert "EqualTo(kind,app)" in plan_at_scale("play_listing_changes")
    assert "doc" not in plan_at_scale("frontier_open_apps")


def test_top_n_limit_is_applied_before_shuffle(plan_at_scale):
    assert re.search(r"WindowGroupLimit.*10, Partial", plan_at_scale("genre_top_apps"))
    assert "TakeOrderedAndProject" in plan_at_scale("play_next_queue")


def test_scan_repartitions_before_parsing_only_when_configured(
    warehouse_of, configured
):
    warehouse = warehouse_of(play_scraped=build.scraped({"a.a": {}}))
    assert "Exchange" not in get_executed_plan(warehouse.scan("play_scraped"))
    configured({scans.PARSE_TASKS_SETTING: "5"})
    assert re.search(
        r"Exchange hashpartitioning\(scrape_id#\w+, 5\)",
        get_executed_plan(warehouse.scan("play_scraped")),
    )


def test_hot_bundle_id_triggers_skew_join(
    spark, warehouse_of, tmp_path, eager_skew_handling
):
    apple_rows = build.scraped(
        {number: {"bundle_id": "a.hot"} for number in range(5000)}
    )
    location = warehouse_of(
        play_scraped=build.scraped({"a.hot": {}}), apple_scraped=apple_rows[::2]
    ).location
    build.append_rows(tmp_path / "tables", "apple_scraped", apple_rows[1::2])
    matches_df = reports.cross_store_matches(spark, location)
    assert len(matches_df.collect()) == 5000
    assert "skew=true" in get_executed_plan(matches_df)

"""Tests for the relational operators and graph algorithms on skewed data."""

import random
import statistics
from collections import Counter

import pytest

from shelfwatch.analytics.pricing import compute_exact_medians
from shelfwatch.operators import frontier, graph, relational
from shelfwatch.sources.buckets import BucketedTable
from tests.bruteforce.catalogue import find_connected_components
from tests.bruteforce.common import group_by
from tests.support import get_executed_plan, collect_sorted_values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with ids 0 to 2,999, in which two thirds of the rows have key 0."""
    return spark.range(3000).selectExpr("id", "IF(id % 3 = 0, id % 50, 0) AS key")


@pytest.fixture
def many_partitions(configured):
    """Disable partition coalescing and automatic broadcast joins to mimic cluster-scale execution."""
    configured(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_largest_partition_fraction(df):
    partition_sizes = Counter(collect_sorted_values(df, "spark_partition_id()"))
    return max(partition_sizes.values()) / partition_sizes.total()


def create_edge_df(spark, edges):
    return spark.createDataFrame(edges, "source INT, target INT")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join_without_skew(
    spark, skewed, many_partitions, how
):
    lookup_df = spark.range(30).selectExpr("id AS key", "id * 2 AS value")
    plain_df = skewed.join(lookup_df, "key", how)
    salted_df = relational.salted_join(skewed, lookup_df, ["key"], "id", how)
    assert collect_sorted_values(
        salted_df, "id", "key", "value"
    ) == collect_sorted_values(plain_df, "id", "key", "value")
    assert (
        get_largest_partition_fraction(salted_df)
        < 0.2
        < 0.6
        < get_largest_partition_fraction(plain_df)
    )


@pytest.mark.parametrize(
    "limit, kept", [(2, 2), (1, 3000)], ids=["few keys", "too many to broadcast"]
)
def test_prefilter_applies_only_broadcastable_keys_without_shuffle(
    spark, skewed, many_partitions, monkeypatch, limit, kept
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", limit)
    filtered_df = relational.prefilter_by_keys(skewed, spark.range(2))
    assert (
        filtered_df.count() == kept
        and "Exchange hash"
        not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_group_totals_match_window_aggregates_without_skew(skewed, many_partitions):
    totals_df = relational.with_group_totals(
        skewed, "key", "id", size="count(*)", lowest="min(id)"
    )
    window = "OVER (PARTITION BY key)"
    assert collect_sorted_values(
        totals_df, "id", "size", "lowest"
    ) == collect_sorted_values(skewed, "id", f"count(*) {window}", f"min(id) {window}")
    assert get_largest_partition_fraction(totals_df) < 0.2


def test_positions_and_batches_are_consecutive_across_partitions(
    spark, many_partitions
):
    apps_df = spark.range(1050).selectExpr("500 - id * 7 AS app_id")
    sorted_ids = collect_sorted_values(apps_df, "app_id")
    assert collect_sorted_values(
        relational.with_position(apps_df, "app_id"), "position", "app_id"
    ) == list(enumerate(sorted_ids))
    expected = [
        (
            batch_no,
            batch_no // 4,
            ",".join(map(str, sorted_ids[100 * batch_no :][:100])),
        )
        for batch_no in range(11)
    ]
    assert (
        collect_sorted_values(
            frontier.build_request_batches(apps_df, queue_size=400),
            "batch_no",
            "queue_no",
            "ids",
        )
        == expected
    )


def test_positions_count_only_rows_matching_predicate(skewed, many_partitions):
    positions_df = relational.with_position(skewed, "key", "id", counting="id % 7 = 0")
    window = "OVER (ORDER BY key, id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert collect_sorted_values(
        positions_df, "id", "position"
    ) == collect_sorted_values(skewed, "id", f"count_if(id % 7 = 0) {window}")


def test_medians_are_exact(skewed, many_partitions):
    df = skewed.selectExpr("*", "IF(id % 7 = 0, NULL, double(id * id % 11)) AS value")
    groups = group_by(df.dropna().collect(), lambda row: row.key)
    expected = sorted(
        (key, statistics.median(row.value for row in group))
        for key, group in groups.items()
    )
    assert (
        collect_sorted_values(
            compute_exact_medians(df, ["key"], "value", "id"), "key", "median"
        )
        == expected
    )


def test_connected_components_handles_long_chains_and_hub_node(spark):
    shuffled_nodes = random.Random(3).sample(range(1000, 1200), 200)
    edges = [
        *zip(shuffled_nodes, shuffled_nodes[1:]),
        *((node, node + 1) for node in range(200)),
        *((node, 999) for node in range(500, 900)),
    ]
    edges += [(2000, 2000), (2001, 2002), (2002, 2001)]
    adjacency = {
        source: {target for _, target in group}
        for source, group in group_by(edges, lambda edge: edge[0]).items()
    }
    expected = sorted(
        (node, min(members))
        for members in find_connected_components(adjacency)
        for node in members
        if node != min(members)
    )
    assert (
        collect_sorted_values(
            graph.connected_components(create_edge_df(spark, edges)),
            "node",
            "component",
        )
        == expected
    )


def test_bfs_has_no_depth_limit(spark):
    ring_df = spark.range(-1, 20).selectExpr(
        "id AS node", "array(greatest(id, 0) % 19 + 1, 0, 99) AS targets"
    )
    seeds_df = spark.sql("SELECT explode(array(0, -1)) AS node")
    excluded_df = spark.sql("SELECT 99 AS node")
    layers = graph.BreadthFirstSearch(ring_df, seeds_df, excluded_df)
    assert [collect_sorted_values(layer, "node", "origin") for layer in layers] == [
        [(-1, -1), (0, 0)],
        *([(node, -1)] for node in range(1, 20)),
    ]


def test_bfs_keeps_plan_size_constant_and_writes_only_new_layers(
    spark, many_partitions, monkeypatch
):
    chain_df = spark.range(5).selectExpr("id AS node", "array(id + 1, 0) AS targets")
    unreachable_df = spark.range(100, 20_100).selectExpr(
        "id AS node", "array(id + 1) AS targets"
    )
    row_counts, plans = [], []

    def insert_and_record(table, rows, number, original_insert=BucketedTable.insert):
        plans.append(get_executed_plan(rows))
        original_insert(table, rows, number)
        row_counts.append(table.between(number, number).count())

    monkeypatch.setattr(BucketedTable, "insert", insert_and_record)
    visited_df, num_layers = graph.BreadthFirstSearch(
        chain_df.union(unreachable_df), spark.sql("SELECT 0L AS node")
    ).finish()
    assert num_layers == 6 and collect_sorted_values(visited_df, "node", "hops") == [
        (node, node) for node in range(6)
    ]
    assert row_counts == [20_005, 1, 1, 1, 1, 1, 1, 0]
    assert (
        len({plan.count("\n") for plan in plans[2:]}) == 1
        and get_executed_plan(visited_df).count("FileScan") == 1
    )
    assert {
        (plan.count("Bucketed: true"), plan.count("Exchange")) for plan in plans[2:]
    } == {(3, 1)}

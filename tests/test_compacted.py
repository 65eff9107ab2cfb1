"""Tests that compacted tables, bucketed by key, give the same job results and avoid shuffling stored rows on lookup."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest
from pyspark.sql import functions as F

from shelfwatch.jobs import apple, catalogue, play
from shelfwatch.operators import frontier, graph, quarantine
from shelfwatch.operators.play.prices import PRICE_KEY
from shelfwatch.sources import buckets, schemas
from shelfwatch.sources.staging import scratch_scope
from shelfwatch.sources.warehouse import Warehouse, append
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    count_scans_without_exchange,
    collect_sorted_values,
)

BUCKETS = 3
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def adopted(spark, data_dir):
    return Warehouse(spark, f"{data_dir}/sf0.001")


@pytest.fixture(scope="module")
def compacted(spark, adopted):
    warehouse = adopted.branch()
    rejected_df = warehouse.read("play_responses").filter("response_id % 10 = 0")
    catalogue.quarantine_rows(
        warehouse,
        quarantine.entries(
            rejected_df, "play", "'made up'", "array('made up')", "body"
        ),
    )
    spark.conf.set(buckets.BUCKETS_SETTING, BUCKETS)
    try:
        catalogue.compact(warehouse, [*schemas.CATALOGUE_SCHEMAS, quarantine.TABLE])
    finally:
        spark.conf.unset(buckets.BUCKETS_SETTING)
    return warehouse


@pytest.mark.parametrize("store", ["play", "apple"])
def test_frontier_queries_avoid_shuffle(adopted, compacted, configured, store):
    configured(NO_BROADCAST_CONF)
    for view in (frontier.open_apps, frontier.app_states):
        actual_df, expected_df = (
            view(*catalogue.read_app_tables(warehouse, store))
            for warehouse in (compacted, adopted)
        )
        assert "Exchange" not in get_executed_plan(actual_df)
        assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


@pytest.mark.parametrize(
    "table, key", [("play_prices", PRICE_KEY), (quarantine.TABLE, quarantine.KEY)]
)
def test_composite_key_insert_shuffles_only_incoming_rows(
    spark, compacted, configured, table, key
):
    configured(NO_BROADCAST_CONF)
    warehouse = compacted.branch()
    existing_df = spark.createDataFrame(
        warehouse.read(table).toArrow(), warehouse.read(table).schema
    )
    incoming_df = existing_df.union(
        existing_df.limit(1).withColumn(key[0], F.lit("new"))
    )
    for expected_count in (1, 0):
        changes = catalogue.build_inserts(warehouse, table, incoming_df, key)
        assert count_scans_without_exchange(changes[table].rows) == 1
        assert warehouse.commit(changes) == {table: expected_count}


def test_updates_do_not_cause_shuffle_of_outcome_tables(spark, compacted, configured):
    configured(NO_BROADCAST_CONF)
    warehouse = compacted.branch()
    delisted_id = collect_sorted_values(warehouse.read("play_scraped"), "app_id")[0]
    metadata_columns = "-1L AS scrape_id, -1L AS not_found_id, 0L AS scraped_when, 0L AS fetched_at, 0L AS response_id"
    update_df = spark.sql(
        f"SELECT '{delisted_id}' AS app_id, string(NULL) AS doc, {metadata_columns}"
    )
    for table, deleted in (("play_scraped", "true"), ("play_not_found", "false")):
        warehouse.commit(
            catalogue.build_updates(
                table, update_df, "fetched_at", "response_id", f"{deleted} AS deleted"
            )
        )
    incoming_df = spark.createDataFrame(
        [(delisted_id,), ("a.new",)], "app_id string"
    ).distinct()
    pending_df = catalogue.unsettled(warehouse, "play", incoming_df)
    assert count_scans_without_exchange(pending_df) == 2
    assert collect_sorted_values(pending_df, "app_id") == ["a.new"]
    states_df = frontier.app_states(
        update_df, *catalogue.read_outcome_tables(warehouse, "play")
    )
    assert collect_sorted_values(states_df, "state") == ["not_found"]


@pytest.mark.parametrize("store, jobs", [("play", play), ("apple", apple)])
def test_jobs_produce_same_rows_and_preserve_bucketing(adopted, compacted, store, jobs):
    tables = [table for table in schemas.CATALOGUE_SCHEMAS if table.startswith(store)]

    def run_jobs(source):
        warehouse = source.branch()
        responses_df = source.read(f"{store}_responses")
        reports = [
            collect_rows(job(warehouse, responses_df))
            for job in (jobs.ingest, jobs.refresh)
        ]
        table_rows = [collect_rows(warehouse.read(table)) for table in tables]
        return warehouse, [
            *reports,
            *table_rows,
            collect_rows(
                frontier.app_states(*catalogue.read_app_tables(warehouse, store))
            ),
        ]

    with ThreadPoolExecutor() as pool:
        (warehouse, actual), (_, expected) = pool.map(run_jobs, (compacted, adopted))
    assert {warehouse.table(table).bucket_count for table in tables} == {BUCKETS}
    for pair in zip(actual, expected):
        assert_same_rows(*pair)


def test_read_registers_only_new_batches_in_catalog(spark, compacted):
    warehouse = compacted.branch()
    initial_count = warehouse.read("apple_apps").count()
    with mock.patch.object(spark, "sql", wraps=spark.sql) as sql_spy:
        for rows_added in range(1, 5):
            warehouse.commit(
                {
                    "apple_apps": append(
                        spark.range(-rows_added, 1 - rows_added).toDF("app_id")
                    )
                }
            )
            assert [warehouse.read("apple_apps").count() for _ in range(2)] == [
                initial_count + rows_added
            ] * 2
    partitions_added = [
        call.args[0].count("LOCATION")
        for call in sql_spy.mock_calls
        if call.args[0].startswith("ALTER")
    ]
    assert partitions_added == [2, 1, 1, 1]


def test_bfs_with_few_buckets_does_not_shuffle_visited_nodes(spark, configured):
    configured(NO_BROADCAST_CONF | {buckets.BUCKETS_SETTING: BUCKETS})
    adjacency_df = spark.range(9).selectExpr(
        "id AS node", "array(id, id + 1) AS targets"
    )
    next_level_df = graph.BreadthFirstSearch(
        adjacency_df, adjacency_df.filter("node = 0")
    )._beyond(0)
    assert (
        count_scans_without_exchange(next_level_df),
        collect_sorted_values(next_level_df, "node"),
    ) == (1, [1])


def test_bfs_in_scratch_scope_leaves_no_catalog_tables(spark):
    adjacency_df = spark.sql("SELECT 1L AS node, array(2L) AS targets")
    tables_before = spark.sql("SHOW TABLES").collect()
    with scratch_scope():
        assert collect_sorted_values(
            graph.BreadthFirstSearch(adjacency_df, adjacency_df).finish()[0],
            "node",
            "hops",
        ) == [(1, 0), (2, 1)]
    assert spark.sql("SHOW TABLES").collect() == tables_before

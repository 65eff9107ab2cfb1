"""Tests that long-running jobs need no more scratch space than a single step. All apps and pages are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfwatch.jobs.play import scrape
from shelfwatch.operators.graph import BreadthFirstSearch
from shelfwatch.session import get_shared_folder
from shelfwatch.sources.staging import StagingLog, release, scratch_scope, stage
from shelfwatch.streaming import apple, discovery, play
from shelfwatch.streaming.sink import Pace
from tests import builders as build
from tests.support import stopping_at_commit, collect_sorted_values

PLAY_RESPONSES = [
    build.play_response(number, f"a.app{number}", build.app_response_body())
    for number in (1, 2)
]
APPLE_PAGES = [build.page(number, number, build.listing(number)) for number in (1, 2)]


@pytest.fixture
def left_behind(spark, configured):
    """Return a function that lists the paths added to the shared folder since the test started."""
    configured({"spark.sql.shuffle.partitions": "2"})
    folder = Path(get_shared_folder(spark))
    initial_paths = set(folder.rglob("*"))
    return lambda: set(folder.rglob("*")) - initial_paths


def test_scratch_scope_removes_only_its_own_tables(spark, left_behind):
    with scratch_scope():
        outer_df = stage(spark.range(2))
        outer_paths = left_behind()
        with scratch_scope():
            release(stage(spark.range(3)))
            StagingLog(spark).add(stage(spark.range(4)))
            adjacency_df = spark.range(2).selectExpr(
                "id AS node", "array(id + 1) AS targets"
            )
            assert BreadthFirstSearch(adjacency_df, adjacency_df).finish()[1] == 2
            assert left_behind() > outer_paths
        assert left_behind() == outer_paths
        assert collect_sorted_values(outer_df, "id") == [0, 1]
    assert not left_behind()


def test_scratch_scope_preserves_tables_staged_by_other_threads(spark):
    with scratch_scope(), ThreadPoolExecutor(1) as pool:
        other_thread_df = pool.submit(stage, spark.range(2)).result()
    assert collect_sorted_values(other_thread_df, "id") == [0, 1]


def test_failed_write_leaves_no_scratch_files(spark, left_behind):
    with pytest.raises(Exception, match="broken row"), scratch_scope():
        stage(spark.range(1).selectExpr("bigint(raise_error('broken row')) AS id"))
    assert not left_behind()


@pytest.mark.parametrize(
    ("start", "feed", "landed", "known"),
    [
        (play.ingest, "play_responses", PLAY_RESPONSES, "play_apps"),
        (apple.follow_crawl, "apple_pages", APPLE_PAGES, "apple_apps"),
        (discovery.discover, "apple_pages", APPLE_PAGES, "apple_apps"),
    ],
    ids=["ingest", "crawl", "discovery"],
)
def test_micro_batches_leave_no_scratch_files_even_if_interrupted(
    warehouse_of, tmp_path, left_behind, start, feed, landed, known
):
    warehouse = warehouse_of(spider_progress=[(6000, "A", 1)])
    build.append_rows(tmp_path / "tables", feed, landed)
    with pytest.raises(StreamingQueryException, match="Stopped"), stopping_at_commit(1):
        start(warehouse, Pace()).awaitTermination()
    assert not left_behind()
    start(warehouse, Pace()).awaitTermination()
    assert not left_behind()
    assert warehouse.read(known).count() == len(landed)


def test_scrape_writes_output_and_leaves_no_scratch_files(warehouse_of, left_behind):
    warehouse = warehouse_of(
        play_apps=[("a.app1",), ("a.app2",)], play_responses=PLAY_RESPONSES
    )
    scrape(warehouse, warehouse.scan("play_responses"))
    assert not left_behind()
    assert collect_sorted_values(warehouse.read("play_scraped"), "app_id") == [
        "a.app1",
        "a.app2",
    ]

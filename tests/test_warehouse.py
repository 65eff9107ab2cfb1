from pathlib import Path
from types import SimpleNamespace

import pytest

from shelfwatch import session
from shelfwatch.errors import ConcurrentCommitError
from shelfwatch.jobs import catalogue
from shelfwatch.sources import buckets
from shelfwatch.sources.staging import staged
from shelfwatch.sources.warehouse import Warehouse, append, replace
from tests import builders as build
from tests.support import (
    Stopped,
    get_executed_plan,
    count_rows_written,
    stopping_at_commit,
    collect_sorted_values,
)


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.sql(
        f"SELECT * FROM VALUES {', '.join(map(str, rows))} AS pairs(key, value)"
    )


def test_changes_apply_in_order(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit({"t": append(pairs((1, "a"), (2, "a")))})
    warehouse.commit({"t": replace(pairs((3, "b"), (4, "b")))})
    assert warehouse.commit({"t": append(pairs((2, "c")).limit(0))}) == {"t": 0}
    assert warehouse.commit({"t": append(pairs((2, "d")))}, marks={"job": 9}) == {
        "t": 1
    }
    reopened = Warehouse(spark, tmp_path)
    assert (reopened.version, reopened.marks) == (4, {"job": 9})
    assert collect_sorted_values(reopened.read("t"), "key", "value") == [
        (2, "d"),
        (3, "b"),
        (4, "b"),
    ]
    assert collect_sorted_values(
        spark.read.parquet(f"{tmp_path}/t"), "batch_no", "key"
    ) == [(1, 1), (1, 2), (2, 3), (2, 4), (3, 2)]


def test_repeated_appends_write_each_row_once_and_commit_files_do_not_grow(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit({"log": append(spark.range(100_000))})
    for row_id in range(100_000, 100_050):
        warehouse.commit(
            {"log": append(spark.range(row_id, row_id + 1, numPartitions=1))}
        )
    assert count_rows_written(warehouse) == {"log": 100_050}
    assert collect_sorted_values(Warehouse(spark, tmp_path).read("log"), "id") == list(
        range(100_050)
    )
    commit_file_sizes = [
        file.stat().st_size for file in (tmp_path / "_commits").glob("*.json")
    ]
    assert max(commit_file_sizes) - min(commit_file_sizes) <= 2


def test_interrupted_commit_is_not_visible_and_its_partition_is_replaced(
    spark, tmp_path, pairs
):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit({"t": append(pairs((1, "old")))})
    with pytest.raises(Stopped), stopping_at_commit(1):
        warehouse.commit(
            {"t": append(pairs((2, "lost"))), "u": append(pairs((2, "lost")))}
        )
    warehouse.commit({"v": append(pairs((3, "other")))})
    resumed = Warehouse(spark, tmp_path)
    assert collect_sorted_values(resumed.read("t"), "value") == [
        "old"
    ] and not resumed.has("u")
    resumed.commit({"t": append(pairs((4, "new")))})
    assert collect_sorted_values(resumed.read("t"), "value") == ["new", "old"]
    assert [
        partition_dir.name for partition_dir in tmp_path.glob("_replaced/*/t/*")
    ] == ["batch_no=2"]


def test_amendments_are_merged_on_read_until_compaction(spark, tmp_path):
    def commit_updates(*rows):
        updates_df = spark.createDataFrame(
            rows, "not_found_id long, app_id string, scraped_when long, deleted boolean"
        )
        ordering_exprs = ("scraped_when AS fetched_at", "0 AS response_id")
        warehouse.commit(
            catalogue.build_updates(
                "play_not_found", updates_df, *ordering_exprs, "deleted"
            )
        )

    location = tmp_path / "with space, % and '"
    for rows in ([(1, "a.a", 9), (2, "a.b", 9)], [(9, "a.c", 9)]):
        build.append_rows(location, "play_not_found", rows)
    warehouse = Warehouse(spark, location)
    commit_updates((10, "a.a", 5, True), (11, "a.b", 5, True), (12, "a.d", 5, False))
    commit_updates((13, "a.b", 3, False), (14, "a.d", 7, True))
    expected = [(9, "a.c"), (12, "a.d"), (13, "a.b")]
    assert (
        collect_sorted_values(
            warehouse.read("play_not_found"), "not_found_id", "app_id"
        )
        == expected
    )
    catalogue.compact(warehouse, ["play_not_found_amendments"])
    for rows in (
        warehouse.read("play_not_found"),
        spark.read.parquet(f"{location}/play_not_found"),
    ):
        assert collect_sorted_values(rows, "not_found_id", "app_id") == expected
    assert "Join" not in get_executed_plan(warehouse.read("play_not_found"))
    assert (
        catalogue.with_row_ids(warehouse, "play", spark.sql("SELECT 'a.e' AS app_id"))
        .first()
        .not_found_id
        > 14
    )


def test_highest_id_includes_rows_of_preexisting_table(warehouse_of):
    warehouse = warehouse_of(apple_not_found=[(1, 1, 0), (9, 3, 0)])
    warehouse.commit(
        {
            "apple_not_found": replace(
                warehouse.read("apple_not_found").filter("app_id = 1")
            )
        }
    )
    assert warehouse.table("apple_not_found").highest_id == 9


@pytest.mark.parametrize(
    "count", [3, 16], ids=["fewer buckets than shuffle partitions", "more"]
)
def test_inserting_new_apps_shuffles_only_incoming_rows(
    spark, tmp_path, configured, count
):
    def insert_new_apps(warehouse, *bounds):
        # abs() hides the range's known partitioning from Spark, which never has that information for real IDs.
        changes = catalogue.new_apps(
            warehouse, "apple", spark.range(*bounds).selectExpr("abs(id) AS app_id")
        )
        return (
            get_executed_plan(changes["apple_apps"].rows),
            warehouse.commit(changes)["apple_apps"],
        )

    configured(
        {"spark.sql.autoBroadcastJoinThreshold": "-1", buckets.BUCKETS_SETTING: count}
    )
    location = tmp_path / "with space, % and '"
    build.append_rows(location, "apple_apps", [(app_id,) for app_id in range(1000)])
    warehouse = Warehouse(spark, location)
    assert insert_new_apps(warehouse, 990, 1010)[1] == 10
    catalogue.compact(warehouse, ["apple_apps"])
    configured({buckets.BUCKETS_SETTING: 5})
    assert insert_new_apps(warehouse, 1000, 1020)[1] == 10
    branch = Warehouse(spark, location).branch()
    for end in (1030, 1040):
        plan, inserted_count = insert_new_apps(branch, 0, end)
        base_table_plan = plan.rpartition("Range")[2]
        assert (
            inserted_count == 10
            and f"{count} out of {count}" in base_table_plan
            and "Exchange" not in base_table_plan
        )
    assert collect_sorted_values(branch.read("apple_apps"), "app_id") == list(
        range(1040)
    )
    assert warehouse.read("apple_apps").count() == 1020


def test_failed_write_commits_nothing(spark, tmp_path, pairs):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.commit({"t": append(pairs((1, "old")))})
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.commit(
            {
                "t": replace(pairs((1, "new"))),
                "u": append(
                    spark.range(1).filter("raise_error('made-up failure') IS NULL")
                ),
            },
        )
    for reader in (warehouse, Warehouse(spark, tmp_path)):
        assert collect_sorted_values(reader.read("t"), "value") == ["old"]
        assert not reader.has("u")


def test_readers_keep_their_snapshot_and_conflicting_commit_is_rejected(
    spark, tmp_path, pairs
):
    first = Warehouse(spark, tmp_path)
    first.commit({"t": append(pairs((1, "old")))})
    second = Warehouse(spark, tmp_path)
    first.commit({"t": replace(pairs((1, "new")))})
    assert collect_sorted_values(second.read("t"), "value") == ["old"]
    with pytest.raises(ConcurrentCommitError):
        second.commit({"t": replace(pairs((1, "lost")))})
    second.commit({"u": append(pairs((1, "unrelated")))})
    first.refresh()
    assert [collect_sorted_values(first.read(table), "value") for table in "tu"] == [
        ["new"],
        ["unrelated"],
    ]


def test_branch_does_not_copy_or_modify_source(warehouse_of, tmp_path):
    source = warehouse_of(apple_apps=[(1,)])
    source_files = set((tmp_path / "tables").rglob("*"))
    source.branch(tmp_path / "branch").commit(
        {"apple_apps": append(source.spark.sql("SELECT 2L AS app_id"))}
    )
    resumed = source.branch(tmp_path / "branch")
    assert collect_sorted_values(resumed.read("apple_apps"), "app_id") == [1, 2]
    assert count_rows_written(resumed) == {"apple_apps": 1}
    assert set((tmp_path / "tables").rglob("*")) == source_files


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert warehouse.read("play_apps", "app_id STRING").isEmpty()
    with pytest.raises(FileNotFoundError, match="play_apps"):
        warehouse.read("play_apps")


def test_staged_table_is_written_to_shared_folder_and_deleted_on_exit(spark):
    with staged(spark.range(3), spark) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file:"))
        assert (
            file.is_relative_to(session.get_shared_folder(spark).removeprefix("file:"))
            and file.exists()
        )
    assert not file.parent.exists()


def test_shared_folder_must_be_configured_on_cluster():
    def make_cluster_session(settings):
        return SimpleNamespace(
            conf=settings,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        session.get_shared_folder(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(make_cluster_session({}))

"""Update an app export with daily increments, so that publishing a day writes only that day's rows.

Increments are stored next to the base export in ``<export>_increments/day=YYYY-MM-DD``. They hold full rows for listed
apps and tombstones for the others. An app's latest increment overrides the base. ``merge`` compacts the increments into
the base and records each app's latest day in ``<export>_merged``, so republishing an earlier day cannot revert the app.
Write a new full export to a new location, or after a merge, because existing increments override any base.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import exports
from shelfwatch.operators import news
from shelfwatch.operators.relational import aggregate, latest, union
from shelfwatch.sources.files import FileSystem
from shelfwatch.sources.resolution import apply_changes
from shelfwatch.sources.warehouse import Warehouse

_BASE_EXPORTS = {"play": exports.PLAY_APPS, "apple": exports.APPLE_APPS}
_EXPORTERS = {"play": exports.export_play_apps, "apple": exports.export_apple_apps}
_INCREMENTS, _MERGED = "_increments", "_merged"


def _read_export_folder(
    spark: SparkSession, store: str, output: str, suffix: str
) -> DataFrame:
    """Read a sibling directory of the base export. A missing directory reads as empty, and missing columns as null."""
    path = f"{output}/{_BASE_EXPORTS[store]}{suffix}"
    schema = news.increment_schema(store)
    if not FileSystem(spark, path).exists(path):
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(path)


def publish_daily_increments(
    warehouse: Warehouse,
    store: str,
    landed: DataFrame,
    output: str,
    days: Sequence[date] = (),
) -> DataFrame:
    """Write an increment for each of ``days`` (all days by default) and return the rows of all increments.

    The base is exported first if it does not exist. Each day is written atomically, overwrites only its own partition,
    and can be republished to pick up late-arriving responses.
    """
    spark = warehouse.spark
    base_name = _BASE_EXPORTS[store]
    if not FileSystem(spark, str(output)).exists(f"{output}/{base_name}"):
        _EXPORTERS[store](warehouse, output)
    increments_df = news.daily(
        store, landed, warehouse.read(f"{store}_scraped"), days
    ).hint("rebalance", "day")
    partitions = [{"day": day.isoformat()} for day in days]
    exports.write(
        increments_df,
        output,
        base_name + _INCREMENTS,
        exports.WORKING_LEVEL,
        ["day"],
        partitions,
    )
    return _read_export_folder(spark, store, output, _INCREMENTS)


def read_current_snapshot(spark: SparkSession, store: str, output: str) -> DataFrame:
    """Return the export as of its latest increment. The base is only filtered by changed app ids, never aggregated."""
    increments_df = _read_export_folder(spark, store, output, _INCREMENTS)
    merged_df = _read_export_folder(spark, store, output, _MERGED).selectExpr(
        "app_id AS merged_id", "day AS merged_day"
    )
    is_outdated = (increments_df.app_id == merged_df.merged_id) & (
        increments_df.day < merged_df.merged_day
    )
    changes_df = increments_df.join(merged_df, is_outdated, "left_anti")
    upserts_df = latest(changes_df, ["app_id"], ["day"]).filter("action = 'upsert'")
    return apply_changes(
        spark.read.parquet(f"{output}/{_BASE_EXPORTS[store]}"),
        changes_df.select("app_id"),
        upserts_df,
    )


def merge(
    spark: SparkSession, store: str, output: str, level: int = exports.ARCHIVE_LEVEL
) -> None:
    """Overwrite the base with the current snapshot and clear the increments. Do not publish days concurrently.

    ``read_current_snapshot`` returns the same rows after each of the three writes, so an interrupted merge can be rerun.
    """
    base_name = _BASE_EXPORTS[store]
    increments_df = _read_export_folder(spark, store, output, _INCREMENTS)
    latest_days_df = aggregate(
        union([increments_df, _read_export_folder(spark, store, output, _MERGED)]),
        ["app_id"],
        day="max(day)",
    )
    exports.write(latest_days_df, output, base_name + _MERGED, exports.WORKING_LEVEL)
    exports.write(read_current_snapshot(spark, store, output), output, base_name, level)
    exports.write(
        increments_df.limit(0),
        output,
        base_name + _INCREMENTS,
        exports.WORKING_LEVEL,
        ["day"],
    )

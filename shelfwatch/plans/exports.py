"""Queries that export the catalogue and read their results back from the exported files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions import sql
from shelfwatch.jobs import exports, increments
from shelfwatch.operators.relational import aggregate, union
from shelfwatch.session import new_shared_path
from shelfwatch.settings import STORES
from shelfwatch.sources.warehouse import Warehouse


def _resolve_source_and_target(
    spark: SparkSession, location: str, output: str | None
) -> tuple[Warehouse, str]:
    return Warehouse(spark, location), output or new_shared_path(spark, "export")


def play_export_apps(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    require_similar: bool = False,
) -> DataFrame:
    """Export all valid Play apps (48 columns), or only those with similar apps if ``require_similar`` is set."""
    return exports.export_play_apps(
        *_resolve_source_and_target(spark, location, output), require_similar
    )


def play_export_partitioned(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export all Play apps partitioned by country and language, and return a manifest of the partitions."""
    exported_df = exports.export_play_apps_by_market(
        *_resolve_source_and_target(spark, location, output)
    )
    return aggregate(
        exported_df.withColumnRenamed("language", "lang"),
        ["country", "lang"],
        apps="count(*)",
        without_similar=f"count_if({sql.length('similar')} = 0)",
        first_scraped="min(scraped_when)",
        last_scraped="max(scraped_when)",
    )


def play_export_prices(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the stored per-country prices with typed columns."""
    return exports.export_play_prices(
        *_resolve_source_and_target(spark, location, output)
    )


def apple_export_apps(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export the Apple apps (30 columns)."""
    return exports.export_apple_apps(
        *_resolve_source_and_target(spark, location, output)
    )


def catalogue_delta_export(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    days: Sequence[date] = (),
) -> DataFrame:
    """Incrementally update both app exports for each of the ``days``, by default every day with new data.

    Returns selected columns of every increment row. ``is_current`` flags each app's latest row, which readers see.
    """
    warehouse, target_path = _resolve_source_and_target(spark, location, output)
    increment_dfs = (
        increments.publish_daily_increments(
            warehouse, store, warehouse.scan(f"{store}_responses"), target_path, days
        ).selectExpr(
            f"'{store}' AS store",
            "string(app_id) AS app_id",
            *("day", "action", "source_id", "scraped_when", "title", "price"),
            "day = max(day) OVER (PARTITION BY app_id) AS is_current",
        )
        for store in STORES
    )
    return union(increment_dfs)


def app_study_table(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Export both stores, then combine the exports into one table of apps with comparable metrics."""
    warehouse, target_path = _resolve_source_and_target(spark, location, output)
    staging_path = new_shared_path(spark, "export")
    for export in (
        exports.export_play_apps,
        exports.export_apple_apps,
        exports.export_play_prices,
    ):
        export(warehouse, staging_path, level=exports.WORKING_LEVEL)
    export_paths = (
        f"{staging_path}/{name}"
        for name in (exports.PLAY_APPS, exports.APPLE_APPS, exports.PLAY_PRICES)
    )
    return exports.export_study_table(spark, *export_paths, target_path)

"""Queries that initialize the tables, import app ids and schedule the remaining fetches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.text import register_sql_functions
from shelfwatch.jobs import catalogue, imports, refetch
from shelfwatch.operators import frontier, id_lists
from shelfwatch.operators.apple.crawl import POSITION_KEY
from shelfwatch.operators.relational import build_membership_flags, union
from shelfwatch.settings import DEFAULT_FRESHNESS, STORES, Freshness
from shelfwatch.sources.id_files import read_id_files
from shelfwatch.sources.warehouse import Warehouse


def id_lines(tables: Warehouse, store: str, id_files: Sequence[str] = ()) -> DataFrame:
    """Read lines from the given id files, falling back to the ``id_lists`` table if none are given."""
    return (
        read_id_files(tables.spark, id_files, store)
        if id_files
        else tables.read("id_lists")
    )


def store_setup(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Create missing tables and seed the crawl grid; return every crawl position with an ``inserted`` flag."""
    tables = Warehouse(spark, location).branch(output)
    existing_df = tables.read(
        "spider_progress", "genre BIGINT, letter STRING"
    ).selectExpr(*POSITION_KEY, "false AS inserted")
    catalogue.set_up(tables)
    return (
        tables.read("spider_progress")
        .join(existing_df, POSITION_KEY, "left")
        .fillna(True, ["inserted"])
    )


def _run_import(tables: Warehouse, store: str, id_files: Sequence[str]) -> DataFrame:
    existing_df = tables.read(f"{store}_apps")
    result = imports.import_lines(tables, store, id_lines(tables, store, id_files))
    return (
        build_membership_flags(after=tables.read(f"{store}_apps"), before=existing_df)
        .join(result.listed, "app_id", "left")
        .selectExpr(
            "app_id",
            "NOT before AS is_new",
            "coalesce(times_listed, 0) AS times_listed",
        )
    )


def play_import_ids(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    id_files: Sequence[str] = (),
) -> DataFrame:
    """Import Android ids, skipping invalid lines; return the known apps and how often each was listed."""
    return _run_import(Warehouse(spark, location).branch(output), "play", id_files)


def apple_import_ids(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    id_files: Sequence[str] = (),
) -> DataFrame:
    """Import numeric Apple ids; return the known apps and how often each was listed.

    Each import run stops at its first file that contains an invalid line.
    """
    return _run_import(Warehouse(spark, location).branch(output), "apple", id_files)


def import_file_report(
    spark: SparkSession,
    location: str,
    play_files: Sequence[str] = (),
    apple_files: Sequence[str] = (),
) -> DataFrame:
    """Report what would be imported from each id file, with a running total per import run."""
    tables = Warehouse(spark, location)
    files_by_store = {"play": play_files, "apple": apple_files}
    stores = [store for store in STORES if files_by_store[store]] or STORES
    return union(
        id_lists.build_file_report(
            id_lines(tables, store, files_by_store[store]), store
        )
        for store in stores
    )


def play_id_check_sql(spark: SparkSession, location: str) -> DataFrame:
    """Validate the raw text of every known and listed Play id with the SQL function ``valid_android_app_id``."""
    tables = Warehouse(spark, location)
    register_sql_functions(spark)
    return spark.sql(
        """
        SELECT candidate, valid_android_app_id(candidate) AS is_valid, occurrences
        FROM (
            SELECT candidate, count(*) AS occurrences
            FROM (SELECT app_id AS candidate FROM {apps} UNION ALL SELECT line_text FROM {lines} WHERE store = 'play')
            GROUP BY candidate
        )
        """,
        apps=tables.read("play_apps"),
        lines=tables.read("id_lists"),
    )


def frontier_open_apps(spark: SparkSession, location: str) -> DataFrame:
    """Return the known apps in both stores that are neither scraped nor recorded as not found."""
    tables = Warehouse(spark, location)
    return union(
        frontier.open_apps(*catalogue.read_app_tables(tables, store)).selectExpr(
            f"'{store}' AS store", "string(app_id) AS app_id"
        )
        for store in STORES
    )


def frontier_progress(spark: SparkSession, location: str) -> DataFrame:
    """Count the known, scraped, not-found and remaining apps per store."""
    tables = Warehouse(spark, location)
    return union(
        frontier.progress(
            frontier.app_states(*catalogue.read_app_tables(tables, store))
        ).selectExpr(f"'{store}' AS store", "*")
        for store in STORES
    )


def play_next_queue(spark: SparkSession, location: str) -> DataFrame:
    """Return the next 1,000 open Play apps to fetch, in a deterministic order."""
    return frontier.build_next_queue(
        frontier.open_apps(
            *catalogue.read_app_tables(Warehouse(spark, location), "play")
        )
    )


def apple_request_batches(spark: SparkSession, location: str) -> DataFrame:
    """Split all open Apple apps into deterministic request batches of 100 ids."""
    return frontier.build_request_batches(
        frontier.open_apps(
            *catalogue.read_app_tables(Warehouse(spark, location), "apple")
        )
    )


def refetch_plan(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    freshness: Freshness = DEFAULT_FRESHNESS,
) -> DataFrame:
    """Queue the settled apps in both stores that are stale or cannot be exported, and write their refetch requests."""
    tables = Warehouse(spark, location).branch(output)
    queues = {
        store: refetch.plan_refetch(
            tables, store, tables.scan(f"{store}_responses"), freshness
        )
        for store in STORES
    }
    return union(
        queue.selectExpr(
            f"'{store}' AS store", "string(app_id) AS app_id", "* EXCEPT (app_id)"
        )
        for store, queue in queues.items()
    )

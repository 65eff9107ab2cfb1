"""End-to-end pipelines for each store: set up, import, ingest and export. An interrupted run is safe to rerun."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import apple, catalogue, exports, imports, play
from shelfwatch.operators import frontier
from shelfwatch.operators.relational import union
from shelfwatch.plans.frontier import id_lines
from shelfwatch.settings import DEFAULT_MARKETS, Markets
from shelfwatch.sources.warehouse import Warehouse


def _setup_and_import(
    tables: Warehouse, store: str, id_files: Sequence[str]
) -> dict[str, DataFrame]:
    """Set up the tables and import ids; return the table snapshots that the run report compares against."""
    catalogue.set_up(tables)
    known_df, *settled_dfs = catalogue.read_app_tables(tables, store)
    imports.import_lines(tables, store, id_lines(tables, store, id_files))
    return {
        "was_stored": known_df,
        "was_settled": union(df.select("app_id") for df in settled_dfs),
        "was_imported": tables.read(f"{store}_apps"),
    }


def _build_run_report(
    tables: Warehouse, store: str, snapshots: dict[str, DataFrame], default_origin: str
) -> DataFrame:
    return frontier.app_states(
        *catalogue.read_app_tables(tables, store), **snapshots
    ).selectExpr(
        "app_id",
        f"CASE WHEN was_stored THEN 'stored' WHEN was_imported THEN 'imported' ELSE '{default_origin}' END AS origin",
        "state",
        "state <> 'open' AND NOT was_settled AS settled_now",
    )


def play_full_run(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    id_files: Sequence[str] = (),
    markets: Markets = DEFAULT_MARKETS,
    level: int = exports.ARCHIVE_LEVEL,
) -> DataFrame:
    """Import, scrape until the frontier stops growing, and export; return each known app's origin and state."""
    tables = Warehouse(spark, location).branch(output)
    snapshots = _setup_and_import(tables, "play", id_files)
    play.scrape(tables, tables.scan("play_responses"), markets)
    exports.export_play_apps(tables, f"{tables.location}/exports", level=level)
    exports.export_play_prices(tables, f"{tables.location}/exports", level=level)
    return _build_run_report(tables, "play", snapshots, "discovered")


def apple_full_run(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    id_files: Sequence[str] = (),
    level: int = exports.ARCHIVE_LEVEL,
) -> DataFrame:
    """Seed, import, crawl, reconcile and export; return each known app's origin and state."""
    tables = Warehouse(spark, location).branch(output)
    snapshots = _setup_and_import(tables, "apple", id_files)
    apple.spider(tables, tables.scan("apple_pages"))
    apple.ingest(tables, tables.scan("apple_responses"), only_known=True)
    exports.export_apple_apps(tables, f"{tables.location}/exports", level=level)
    return _build_run_report(tables, "apple", snapshots, "crawled")

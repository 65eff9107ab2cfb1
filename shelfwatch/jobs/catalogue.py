"""Warehouse table setup and write helpers shared by several jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame

from shelfwatch.errors import DataQualityError, UsageError
from shelfwatch.operators import quarantine, refresh
from shelfwatch.operators.apple import crawl
from shelfwatch.operators.relational import (
    absent_from,
    prefilter_by_keys,
    union,
    with_surrogate_ids,
)
from shelfwatch.sources import schemas
from shelfwatch.sources.batches import TableChange
from shelfwatch.sources.resolution import (
    AMENDED_TABLE_KEYS,
    amendments_table_name,
    apply_changes,
)
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, append, replace

logger = logging.getLogger(__name__)

Changes = dict[str, TableChange]

STATES = ("scraped", "not_found")


def is_set_up(warehouse: Warehouse) -> bool:
    return all(map(warehouse.has, schemas.CATALOGUE_SCHEMAS))


def set_up(warehouse: Warehouse) -> None:
    """Create missing tables as empty tables and insert missing crawl positions. Existing rows are left unchanged."""
    missing_tables = {
        table: append(warehouse.read(table, schema))
        for table, schema in schemas.CATALOGUE_SCHEMAS.items()
        if not warehouse.has(table)
    }
    warehouse.commit(
        missing_tables
        | build_inserts(
            warehouse,
            "spider_progress",
            crawl.build_initial_positions(warehouse.spark),
            crawl.POSITION_KEY,
        )
    )


def compact(warehouse: Warehouse, tables: Sequence[str]) -> None:
    """Rewrite each table as a single batch of its current rows, using the session's bucket count.

    This is the only operation that merges batches. It also applies amendments and tombstones, and buckets every table
    that has a key. Later writes preserve the bucketing, so tables compacted together can be joined without a shuffle.
    """
    if landing_tables := sorted(schemas.LANDING_SCHEMAS.keys() & tables):
        raise UsageError(
            f"{landing_tables[0]} belongs to the fetchers, whose later files a compacted table would not show"
        )
    # An amendments table is only meaningful together with its base table, so compact that instead.
    base_tables = {amendments_table_name(table): table for table in AMENDED_TABLE_KEYS}
    snapshots = {
        table: warehouse.read(table).hint("rebalance")
        for table in {base_tables.get(name, name) for name in tables}
    }
    warehouse.commit(
        {
            table: TableChange(df, replace=True, rebucket=True)
            for table, df in snapshots.items()
        }
    )


def read_app_tables(
    warehouse: Warehouse, store: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read a store's known, scraped and not-found app tables."""
    return warehouse.read(f"{store}_apps"), *read_outcome_tables(warehouse, store)


def read_outcome_tables(
    warehouse: Warehouse, store: str
) -> tuple[DataFrame, DataFrame]:
    """Read a store's scraped and not-found app tables."""
    return warehouse.read(f"{store}_scraped"), warehouse.read(f"{store}_not_found")


def unsettled(warehouse: Warehouse, store: str, apps: DataFrame) -> DataFrame:
    """Filter to apps that are neither scraped nor recorded as not found. Compacted tables are not shuffled."""
    buckets = warehouse.table(f"{store}_scraped").buckets
    outcome_dfs = read_outcome_tables(warehouse, store)
    return (
        buckets.absent_from(apps, *outcome_dfs)
        if buckets
        else absent_from(apps, *outcome_dfs)
    )


def filter_new_rows(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    few: bool = False,
) -> DataFrame:
    """Return the rows of ``df`` whose key has never been written to ``table``.

    Bucketed batches are not shuffled; ``df`` is repartitioned to match them. Set ``few`` when ``df`` is small, such
    as a micro-batch, to also avoid shuffling an adopted directory or unbucketed batches.
    """
    target = warehouse.table(table)
    spark = warehouse.spark
    if not target.exists:
        return df
    if target.adopted or not target.buckets:
        unbucketed_df = (
            target.adopted_rows(spark) if target.buckets else target.rows(spark)
        )
        df = absent_from(
            df,
            prefilter_by_keys(unbucketed_df, df.select(*key)) if few else unbucketed_df,
            on=key,
        )
    return (
        target.buckets.absent_from(df, target.batch_rows(spark), on=key)
        if target.buckets
        else df
    )


def build_inserts(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    key: Sequence[str],
    few: bool = False,
) -> Changes:
    """Build an append of the rows returned by ``filter_new_rows``."""
    return {table: append(filter_new_rows(warehouse, table, df, key, few))}


def new_apps(
    warehouse: Warehouse, store: str, apps: DataFrame, few: bool = False
) -> Changes:
    """Build inserts for app ids that are not yet in the store's apps table."""
    return build_inserts(
        warehouse, f"{store}_apps", apps.select("app_id").distinct(), ["app_id"], few
    )


def _get_max_id(warehouse: Warehouse, table: str) -> Column | int:
    """Return the table's highest row id. Commits track it, so only a newly adopted table needs a scan."""
    max_amendment_id = warehouse.table(amendments_table_name(table)).highest_id or 0
    if (tracked_max_id := warehouse.table(table).highest_id) is not None:
        return max(tracked_max_id, max_amendment_id)
    df = warehouse.read(table, schemas.CATALOGUE_SCHEMAS[table])
    return df.selectExpr(
        f"greatest(max({schemas.ROW_ID_COLUMNS[table]}), {max_amendment_id}L)"
    ).scalar()


def with_row_ids(warehouse: Warehouse, store: str, apps: DataFrame) -> DataFrame:
    """Assign each app a new surrogate id per outcome table. This shuffles, so call it before joining documents."""
    tables = (f"{store}_scraped", f"{store}_not_found")
    return with_surrogate_ids(
        apps,
        **{
            schemas.ROW_ID_COLUMNS[table]: _get_max_id(warehouse, table)
            for table in tables
        },
    )


def build_outcome_inserts(store: str, outcomes: DataFrame) -> Changes:
    """Build appends that route apps with row ids to the scraped or not-found table by ``state``."""
    return {
        f"{store}_{state}": append(outcomes.filter(f"state = '{state}'"))
        for state in STATES
    }


def build_updates(table: str, df: DataFrame, *resolution_columns: str) -> Changes:
    """Build amendments that replace stored rows by key, with the extra columns the table's resolution rule reads."""
    return {
        amendments_table_name(table): append(
            df.selectExpr(*schemas.columns(table), *resolution_columns)
        )
    }


def merge_updates(
    warehouse: Warehouse,
    store: str,
    updates: DataFrame,
    add_documents: Callable[[DataFrame], DataFrame],
    *report_fields: str,
) -> DataFrame:
    """Merge each app's latest result if it is newer; return every app with its action and ``report_fields``.

    ``add_documents`` is applied only to accepted updates. Delisted apps move to the not-found table, and relisted
    apps are removed from it. A refresh touches a large share of both tables, so they are rewritten in full.
    """
    existing_df = warehouse.scan(f"{store}_scraped")
    accepted_df = stage(
        add_documents(
            with_row_ids(
                warehouse, store, refresh.classify_changes(updates, existing_df)
            )
        )
    )
    rewrites = {}
    for table, inserts in build_outcome_inserts(store, accepted_df).items():
        repartition = warehouse.table(table).dealt
        target_df = warehouse.read(table, schemas.CATALOGUE_SCHEMAS[table])
        rewrites[table] = replace(
            apply_changes(
                target_df,
                repartition(accepted_df.select("app_id")),
                repartition(inserts.rows),
            )
        )
    warehouse.commit(new_apps(warehouse, store, accepted_df) | rewrites)
    return refresh.build_merge_report(accepted_df, existing_df, store, *report_fields)


def build_quarantine_inserts(
    warehouse: Warehouse, rejected: DataFrame, few: bool = False
) -> Changes:
    """Build quarantine inserts, recording each source once per stage even if it is reprocessed."""
    return build_inserts(warehouse, quarantine.TABLE, rejected, quarantine.KEY, few)


def raise_if_rejected(rejected: DataFrame) -> None:
    """Enforce strict mode by raising ``DataQualityError`` for the first rejected row, if any."""
    row = (
        rejected.select("store", "stage", "source_id", "app_id", "errors")
        .orderBy("source_id")
        .first()
    )
    if row:
        app_suffix = f" of app {row.app_id}" if row.app_id else ""
        raise DataQualityError(
            f"{row.store} {row.stage} {row.source_id}{app_suffix}: {'; '.join(row.errors)}"
        )


def commit_with_quarantine(
    warehouse: Warehouse, changes: Changes, rejected: DataFrame
) -> None:
    """Commit a job's changes together with its rejected rows, and log how many were newly quarantined."""
    row_counts = warehouse.commit(
        changes | build_quarantine_inserts(warehouse, rejected)
    )
    logger.info(
        "quarantined %d responses in %s/%s",
        row_counts[quarantine.TABLE],
        warehouse.location,
        quarantine.TABLE,
    )


def quarantine_rows(
    warehouse: Warehouse, rejected: DataFrame, strict: bool = False
) -> None:
    """Write rejected rows to quarantine for later repair, or in strict mode raise if there are any."""
    if strict:
        raise_if_rejected(rejected)
    commit_with_quarantine(warehouse, {}, rejected)

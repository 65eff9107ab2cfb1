"""Merge-on-read rules for append-only tables. Writers only append, and each key is resolved at read time.

Rows whose ``deleted`` column is true are tombstones for their key. Every rule is idempotent, so compacting a table to
its current rows changes neither those rows nor the effect of later batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame

from shelfwatch.operators.relational import absent_from, aggregate, earliest, latest
from shelfwatch.sources.batches import BATCH_COLUMN

MergeRule = Callable[[DataFrame], DataFrame]

_POSITION_KEY = ["genre", "letter"]


def _last_write_wins(*key_columns: str) -> MergeRule:
    return partial(latest, keys=key_columns, order=[BATCH_COLUMN])


def _keep_earliest_response(log: DataFrame) -> DataFrame:
    return earliest(log, ["app_id"], ["fetched_at", "response_id"])


def _keep_latest_request_version(log: DataFrame) -> DataFrame:
    """Keep each request batch's latest version. Its rows are written together, and versions may list different apps."""
    ranked_df = log.selectExpr(
        "*", f"rank() OVER (PARTITION BY batch_id ORDER BY {BATCH_COLUMN} DESC) AS _age"
    )
    return ranked_df.filter("_age = 1")


def _sum_by_key(
    key_columns: Sequence[str], *sum_columns: str, **extra_aggs: str
) -> MergeRule:
    return partial(
        aggregate,
        keys=key_columns,
        **{column: f"sum({column})" for column in sum_columns},
        **extra_aggs,
    )


MERGE_RULES: dict[str, MergeRule] = {
    "play_settled": _keep_earliest_response,
    "play_scraped_amendments": _keep_earliest_response,
    "play_not_found_amendments": _keep_earliest_response,
    "play_current_prices": _last_write_wins("app_id", "country"),
    "apple_reconciled": _keep_latest_request_version,
    "app_discoveries": _sum_by_key(
        ["store", "app_id"], "sightings", first_seen="min(first_seen)"
    ),
    "spider_progress_amendments": _last_write_wins(*_POSITION_KEY),
    "spider_status": _last_write_wins(*_POSITION_KEY),
    "spider_runs": _last_write_wins(*_POSITION_KEY, "block_no"),
    "spider_pages": partial(
        earliest, keys=[*_POSITION_KEY, "page_no"], order=["fetched_at", "page_id"]
    ),
    "fetch_health": _sum_by_key(
        ["feed", "hour_start"],
        "fetches",
        "network_errors",
        "rate_limited",
        "http_errors",
    ),
    "rate_limit_episodes": _last_write_wins("country", "started_at"),
}

# Key columns of the tables that are rarely updated. Updates go to a separate amendments table, so that reading the
# base table does not require grouping all of its rows, including the documents.
AMENDED_TABLE_KEYS = {
    "play_scraped": ["app_id"],
    "play_not_found": ["app_id"],
    "spider_progress": _POSITION_KEY,
}


def amendments_table_name(table: str) -> str:
    return f"{table}_amendments"


def resolve_current_rows(table: str, log: DataFrame) -> DataFrame:
    """Apply the table's merge rule and drop tombstones. ``log`` must hold the full history of each key it contains."""
    if table not in MERGE_RULES:
        return log.drop(BATCH_COLUMN)
    merged_df = MERGE_RULES[table](log).select(*log.drop(BATCH_COLUMN).columns)
    return (
        merged_df.filter("deleted IS NOT TRUE").drop("deleted")
        if "deleted" in log.columns
        else merged_df
    )


def apply_changes(
    base_df: DataFrame, changed_keys_df: DataFrame, upserts_df: DataFrame
) -> DataFrame:
    """Remove the rows of ``base_df`` that match ``changed_keys_df``, then add ``upserts_df``.

    As long as the change set is small, Spark broadcasts its keys and does not shuffle ``base_df``.
    """
    return absent_from(
        base_df, changed_keys_df, on=changed_keys_df.columns
    ).unionByName(upserts_df.select(*base_df.columns))

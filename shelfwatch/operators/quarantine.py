"""The common schema for quarantined records: their source, their errors and the raw payload to repair."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql

TABLE = "quarantine"
KEY = ("store", "stage", "source_id")


def entries(
    df: DataFrame,
    store: str,
    stage: str,
    errors: str,
    payload: str,
    source_id: str = "response_id",
    app_id: str = "app_id",
    seen_at: str = "fetched_at",
) -> DataFrame:
    """Build one quarantine row per source and stage. All arguments after ``store`` are SQL expressions over ``df``."""
    columns = {
        "store": sql.literal(store),
        "stage": stage,
        "source_id": source_id,
        "app_id": f"CAST({app_id} AS STRING)",
        "errors": errors,
        "payload": payload,
        "seen_at": seen_at,
    }
    return df.selectExpr(*sql.aliased(columns)).dropDuplicates(list(KEY))

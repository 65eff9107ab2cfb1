"""Change detection between each app's latest result and its stored document, for either store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.operators import documents
from shelfwatch.operators.relational import aggregate


def classify_changes(updates_df: DataFrame, scraped_df: DataFrame) -> DataFrame:
    """Return the updates that change the catalogue, each with its ``action``: inserted, updated or deleted.

    ``updates_df`` has one row per app with its ``state`` and ``scraped_when``. An update is ignored unless it is
    newer than any stored document for the app.
    """
    stored_df = aggregate(scraped_df, ["app_id"], stored_when="max(scraped_when)")
    action = """CASE WHEN stored_when IS NULL THEN IF(state = 'scraped', 'inserted', NULL)
                     WHEN scraped_when > stored_when THEN IF(state = 'scraped', 'updated', 'deleted') END"""
    classified_df = updates_df.join(stored_df, "app_id", "left").selectExpr(
        *updates_df.columns, f"{action} AS action"
    )
    return classified_df.filter("action IS NOT NULL")


def build_merge_report(
    changes_df: DataFrame, scraped_df: DataFrame, store: str, *fields: str
) -> DataFrame:
    """Return every stored or inserted app with its merge action and current ``fields`` (last stored, if deleted)."""
    report_struct = f"struct(scraped_when, {', '.join(fields)})"
    stored_df = documents.with_fields(scraped_df, store, *fields).selectExpr(
        "app_id", f"{report_struct} AS old"
    )
    return (
        stored_df.join(
            changes_df.selectExpr("app_id", "action", f"{report_struct} AS new"),
            "app_id",
            "full",
        )
        .selectExpr(
            "app_id",
            "coalesce(action, 'kept') AS action",
            "IF(action <> 'deleted', new, old) AS shown",
        )
        .select("app_id", "action", "shown.*")
    )

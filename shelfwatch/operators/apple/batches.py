"""Reconciliation of lookup and privacy responses: an app is scraped if both return it, and not found otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql, times
from shelfwatch.operators.apple import responses
from shelfwatch.operators.relational import aggregate, earliest, latest

IS_COMPLETE = "lookup IS NOT NULL AND privacy IS NOT NULL"


def pair(decoded: DataFrame) -> DataFrame:
    """Return one row per batch with its earliest usable ``lookup`` and ``privacy`` response. Supports streaming."""
    order_by = ", ".join(responses.FETCH_ORDER)
    response_struct = f"struct({order_by}, {sql.distinct('app_ids')} AS requested, array_distinct(entry_ids) AS returned)"
    earliest_by_kind = {
        kind: f"min_by({response_struct}, struct({order_by})) FILTER (WHERE kind = '{kind}' AND outcome = 'ok')"
        for kind in responses.BODY_SHAPES
    }
    return aggregate(decoded, ["batch_id"], **earliest_by_kind)


def reconcile_batches(batches: DataFrame) -> DataFrame:
    """Count each batch's ids by which responses returned them. Counts are null for incomplete batches."""
    returned_ids = "array_union(lookup.returned, privacy.returned)"
    id_sets = {
        "requested": "lookup.requested",
        "in_both": "array_intersect(lookup.requested, array_intersect(lookup.returned, privacy.returned))",
        "lookup_only": "array_intersect(lookup.requested, array_except(lookup.returned, privacy.returned))",
        "privacy_only": "array_intersect(lookup.requested, array_except(privacy.returned, lookup.returned))",
        "in_neither": f"array_except(lookup.requested, {returned_ids})",
        "unrequested": f"array_except({returned_ids}, lookup.requested)",
    }
    counts = {
        name: f"IF({IS_COMPLETE}, CAST(array_size({ids}) AS BIGINT), NULL)"
        for name, ids in id_sets.items()
    }
    return batches.selectExpr(
        "batch_id",
        "lookup.response_id AS lookup_id",
        "privacy.response_id AS privacy_id",
        *sql.aliased(counts),
    )


def requested_apps(batches: DataFrame) -> DataFrame:
    """Return one row per batch and requested id, with its state and the batch's completion time."""
    state = """CASE
        WHEN lookup IS NULL THEN 'awaiting_lookup'
        WHEN privacy IS NULL THEN 'awaiting_privacy'
        WHEN array_contains(lookup.returned, app_id) AND array_contains(privacy.returned, app_id) THEN 'scraped'
        ELSE 'not_found'
    END"""
    return batches.selectExpr(
        "*", "explode(coalesce(lookup.requested, privacy.requested)) AS app_id"
    ).selectExpr(
        "batch_id",
        "app_id",
        f"{state} AS state",
        f"IF({IS_COMPLETE}, greatest(lookup.fetched_at, privacy.fetched_at), NULL) AS completed_at",
        "lookup.response_id AS lookup_id",
        "privacy.response_id AS privacy_id",
    )


def get_completed_batch_apps(decoded: DataFrame) -> DataFrame:
    """Return the ``requested_apps`` rows of complete batches."""
    return requested_apps(pair(decoded).filter(IS_COMPLETE))


def resolve_app_states(decoded: DataFrame, by_latest: bool = False) -> DataFrame:
    """Return one row per app from the earliest complete batch that requested it, or the latest if ``by_latest``."""
    deduplicate = latest if by_latest else earliest
    resolved = deduplicate(
        get_completed_batch_apps(decoded), ["app_id"], ["completed_at", "batch_id"]
    )
    return resolved.selectExpr(
        "*", f"{times.to_epoch_seconds('completed_at')} AS scraped_when"
    )


def get_source_response_ids(settled: DataFrame) -> DataFrame:
    """Return the distinct ``response_id`` of each response that contributes to a scraped app's document."""
    scraped = settled.filter("state = 'scraped'")
    return scraped.selectExpr(
        "explode(array(lookup_id, privacy_id)) AS response_id"
    ).distinct()


def with_entries(settled: DataFrame, decoded: DataFrame) -> DataFrame:
    """Join each app's details and privacy labels from the two responses that determined its state."""
    details = responses.entries(decoded, "details").withColumnRenamed(
        "response_id", "lookup_id"
    )
    labels = responses.entries(decoded, "labels").withColumnRenamed(
        "response_id", "privacy_id"
    )
    return settled.join(labels, ["privacy_id", "app_id"], "left").join(
        details, ["lookup_id", "app_id"], "left"
    )


def with_documents(settled: DataFrame, decoded: DataFrame) -> DataFrame:
    """Add the JSON ``doc`` (details plus privacy labels) and its summary columns, all null unless the app was scraped."""
    record = f"struct({', '.join(responses.DETAIL_FIELDS)}, privacy_nutrition_labels)"
    new_columns = {
        "title": "title",
        "price": "price",
        "label_count": sql.length("privacy_nutrition_labels"),
        "doc": jv.to_json_document(record, fractional_seconds=True),
    }
    scraped_only_exprs = (
        f"IF(state = 'scraped', {value}, NULL) AS {name}"
        for name, value in new_columns.items()
    )
    return with_entries(settled, decoded).selectExpr(
        *settled.columns, *scraped_only_exprs
    )

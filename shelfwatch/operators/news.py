"""Build daily increments of the app export from landed responses."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shelfwatch.functions import sql, times
from shelfwatch.operators import documents
from shelfwatch.operators.apple import batches, responses
from shelfwatch.operators.play import settlement
from shelfwatch.operators.play.responses import IS_RESOLVED
from shelfwatch.operators.relational import aggregate, latest, prefilter_by_keys
from shelfwatch.sources.staging import stage

# Only the Play fields that an increment needs, because Spark cannot prune a struct that is shuffled whole.
_PLAY_RECORD = {
    **{
        name: name
        for name in documents.SHAPES["play"]
        if name not in ("app_id", "description")
    },
    "description_html": "description_html",
    "similar": "member_ids",
}


def increment_schema(store: str) -> StructType:
    """Return the export schema plus ``action``, ``source_id`` (the source response or batch) and ``day``."""
    export_ddl = ", ".join(
        f"{name} {data_type}"
        for name, data_type in documents.get_export_types(store).items()
    )
    return StructType.fromDDL(
        f"{export_ddl}, action STRING, source_id BIGINT, day DATE"
    )


def _in_days_predicate(time_column: str, days: Sequence[date]) -> str:
    """Build a predicate for timestamps within ``days``, or ``true`` if there are none. Ranges allow file skipping."""
    ranges = (
        f"{time_column} >= TIMESTAMP_NTZ '{day}' AND {time_column} < TIMESTAMP_NTZ '{day + timedelta(1)}'"
        for day in days
    )
    return " OR ".join(ranges) or "true"


def _filter_newer_than_stored(updates: DataFrame, scraped: DataFrame) -> DataFrame:
    stored = aggregate(scraped, ["app_id"], stored_when="max(scraped_when)")
    return (
        updates.join(stored, "app_id", "left")
        .filter("(scraped_when > stored_when) IS NOT FALSE")
        .drop("stored_when")
    )


def _build_play_increment(
    landed: DataFrame, scraped: DataFrame, days: Sequence[date]
) -> DataFrame:
    digests = settlement.digest(
        landed.filter("kind = 'app'").filter(_in_days_predicate("fetched_at", days)),
        _PLAY_RECORD,
    )
    resolved = digests.filter(IS_RESOLVED).selectExpr(
        "*", f"{times.to_epoch_seconds('fetched_at')} AS scraped_when"
    )
    # Join first, so that selecting the latest record per app and day can reuse the join's partitioning.
    updates = settlement.get_latest_results(
        _filter_newer_than_stored(resolved, scraped), day="date(fetched_at)"
    )
    fields = {name: f"record.{name}" for name in documents.SHAPES["play"]}
    fields |= {"app_id": "app_id", "source_id": "response_id"}
    return settlement.with_description_text(updates).selectExpr(
        "state", "day", "scraped_when", *sql.aliased(fields)
    )


def _build_apple_increment(
    landed: DataFrame, scraped: DataFrame, days: Sequence[date]
) -> DataFrame:
    if days:
        # Filter by batch: the response that completes a batch is in range, but the others may be from any day.
        active_batches = stage(
            landed.filter(_in_days_predicate("fetched_at", days))
            .select("batch_id")
            .distinct()
        )
        landed = prefilter_by_keys(landed, active_batches)
    decoded = stage(
        responses.decode(landed, "entry_ids", "details", "labels").drop("body")
    )
    completed_apps = batches.get_completed_batch_apps(decoded).filter(
        _in_days_predicate("completed_at", days)
    )
    epoch_seconds = times.to_epoch_seconds("completed_at")
    dated_apps = completed_apps.selectExpr(
        "*", "date(completed_at) AS day", f"{epoch_seconds} AS scraped_when"
    )
    updates = _filter_newer_than_stored(
        latest(dated_apps, ["app_id", "day"], ["completed_at", "batch_id"]), scraped
    )
    return batches.with_entries(updates, decoded).withColumnRenamed(
        "batch_id", "source_id"
    )


def daily(
    store: str, landed: DataFrame, scraped: DataFrame, days: Sequence[date] = ()
) -> DataFrame:
    """Return each app's latest result per day, if newer than its stored document, as ``increment_schema`` rows.

    A listed app produces an ``upsert`` with all its columns; any other produces a ``delete`` with only its id and
    timestamp. If ``days`` is given, only the bodies relevant to those days are parsed. Columns are extracted directly
    from the bodies, without an intermediate JSON document.
    """
    updates = {"play": _build_play_increment, "apple": _build_apple_increment}[store](
        landed, scraped, days
    )
    columns = {
        name: f"IF(state = 'scraped', {f'try_cast({name} AS INT)' if data_type == 'INT' else name}, NULL)"
        for name, data_type in documents.get_export_types(store).items()
    }
    columns |= {
        "app_id": "app_id",
        "scraped_when": times.from_epoch_seconds("scraped_when"),
    }
    action = "IF(state = 'scraped', 'upsert', 'delete') AS action"
    return updates.selectExpr(*sql.aliased(columns), action, "source_id", "day").to(
        increment_schema(store)
    )

"""Build each app's change history (SCD Type 2) from all of its observations in either store."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql, times
from shelfwatch.operators import documents
from shelfwatch.operators.apple import batches
from shelfwatch.operators.apple import responses as apple_responses
from shelfwatch.operators.play import responses as play_responses
from shelfwatch.operators.relational import aggregate, latest, union

TRACKED_FIELDS = ("title", "version", "price", "currency")

_APP_KEY = ["store", "app_id"]
_SECONDS_PER_DAY = 86_400


def _build_observations(
    df: DataFrame, store: str, listed: str, epoch_sec: str, fetch: str = "NULL"
) -> DataFrame:
    """Return (store, app_id, second, state, fetch). All arguments after ``store`` are SQL expressions over ``df``."""
    state = sql.struct(
        {"listed": listed}
        | {field: f"IF({listed}, {field}, NULL)" for field in TRACKED_FIELDS}
    )
    columns = {
        "store": f"'{store}'",
        "app_id": "string(app_id)",
        "second": epoch_sec,
        "state": state,
        "fetch": fetch,
    }
    return df.selectExpr(*sql.aliased(columns))


def _build_fetch_observations(
    df: DataFrame, store: str, listed: str, time: str, fetch_id: str
) -> DataFrame:
    return _build_observations(
        df,
        store,
        listed,
        times.to_epoch_seconds(time),
        sql.struct({"time": time, "number": fetch_id}),
    )


def stored_observations(
    store: str, scraped: DataFrame, not_found: DataFrame
) -> DataFrame:
    """Build observations from valid documents (listed) and not-found records (unlisted)."""
    listed = documents.select_valid(scraped, store, *TRACKED_FIELDS).selectExpr(
        "*", "true AS listed"
    )
    return _build_observations(
        union([listed, not_found.selectExpr("*", "false AS listed")]),
        store,
        "listed",
        "scraped_when",
    )


def play_observations(responses: DataFrame) -> DataFrame:
    """Build an observation for each resolved Play app request."""
    resolved = play_responses.decode(
        responses.filter("kind = 'app'"), *TRACKED_FIELDS
    ).filter(play_responses.IS_RESOLVED)
    return _build_fetch_observations(
        resolved, "play", "outcome = 'ok'", "fetched_at", "response_id"
    )


def apple_observations(decoded: DataFrame) -> DataFrame:
    """Build an observation for each app requested in a completed batch.

    ``decoded`` must include the ``entry_ids`` and ``details`` columns.
    """
    details = apple_responses.entries(decoded, "details").withColumnRenamed(
        "response_id", "lookup_id"
    )
    requested = batches.get_completed_batch_apps(decoded)
    enriched = requested.join(details, ["lookup_id", "app_id"], "left")
    return _build_fetch_observations(
        enriched, "apple", "state = 'scraped'", "completed_at", "batch_id"
    )


def _merge_intervals(intervals: DataFrame, scope: str) -> DataFrame:
    """Per app and ``scope``, close each open interval at the start of the next, or merge them if their states match."""
    window = "OVER (PARTITION BY store, app_id, scope ORDER BY since)"
    extends_previous = f"lag(until) {window} IS NULL AND lag(state) {window} <=> state"
    runs = (
        intervals.selectExpr(
            *_APP_KEY, "state", "since", "until", "observations", f"{scope} AS scope"
        )
        .selectExpr(
            "*",
            f"IF({extends_previous}, NULL, since) AS opens",
            f"nvl(until, lead(since) {window}) AS closes",
        )
        .selectExpr("*", f"max(opens) {window} AS run")
    )
    return aggregate(
        runs,
        [*_APP_KEY, "scope", "run"],
        state="any_value(state)",
        since="min(since)",
        until="max_by(closes, since)",
        observations="sum(observations)",
    )


def build_validity_periods(observations: DataFrame) -> DataFrame:
    """Return one row per run of an app's consecutive observations with the same state, valid until the next run.

    Observations within the same second are deduplicated, preferring the latest fetch, then the stored document. Runs
    are computed per day, and only each day's first and last runs are merged across days, so a frequently fetched app
    does not skew a single task.
    """
    deduplicated = latest(
        observations, [*_APP_KEY, "second"], ["`fetch`", "state.listed"]
    )
    intervals = deduplicated.selectExpr(
        "*", "second AS since", "bigint(NULL) AS until", "1L AS observations"
    )
    daily_intervals = _merge_intervals(
        intervals, f"floor(since / {_SECONDS_PER_DAY})"
    ).selectExpr(
        "*",
        "until IS NULL OR since = min(since) OVER (PARTITION BY store, app_id, scope) AS meets_other_days",
    )
    return _merge_intervals(
        daily_intervals, "IF(meets_other_days, NULL, since)"
    ).selectExpr(
        *_APP_KEY,
        f"{times.from_epoch_seconds('since')} AS valid_from",
        f"{times.from_epoch_seconds('until')} AS valid_to",
        "state.*",
        "observations",
    )

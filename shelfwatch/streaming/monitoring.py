"""Fetcher monitoring: hourly fetch and error counts, and Play rate-limit episodes."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions import times
from shelfwatch.jobs import catalogue
from shelfwatch.operators.play.envelopes import IS_RATE_LIMITED
from shelfwatch.operators.relational import aggregate, earliest, salted_join, union
from shelfwatch.sources import schemas
from shelfwatch.sources.warehouse import Warehouse, append
from shelfwatch.streaming import sink

FETCH_HEALTH_TABLE = "fetch_health"
FETCH_HEALTH_SCHEMA = (
    "feed STRING, hour_start TIMESTAMP_NTZ, fetches BIGINT, network_errors BIGINT, rate_limited BIGINT, "
    "http_errors BIGINT"
)
RATE_LIMIT_SLOTS_TABLE = "rate_limit_slots"
EPISODES_TABLE = "rate_limit_episodes"
EPISODES_SCHEMA = "country STRING, started_at TIMESTAMP_NTZ, ended_at TIMESTAMP_NTZ, hits BIGINT, apps BIGINT"
EPISODE_GAP_SECONDS = 15 * 60

# SQL predicate that identifies a rate-limited fetch in each feed.
_RATE_LIMIT_CONDITIONS = {
    "play_responses": IS_RATE_LIMITED,
    "apple_responses": "http_status = 429",
    "apple_pages": "http_status = 429",
}
_GAP_INTERVAL = f"INTERVAL {EPISODE_GAP_SECONDS} SECONDS"


def _slot_start(seconds: int) -> str:
    return times.from_epoch_seconds(
        f"floor({times.to_epoch_seconds('fetched_at')} / {seconds}) * {seconds}"
    )


def _build_health_changes(fetches: DataFrame) -> catalogue.Changes:
    """Build an append of the micro-batch's partial counts, which are summed on read."""
    hourly_counts_df = aggregate(
        fetches,
        ["feed", "hour_start"],
        fetches="count(*)",
        network_errors="count_if(failure = 'network')",
        rate_limited="count_if(failure = 'throttled')",
        http_errors="count_if(failure = 'http')",
    )
    return {FETCH_HEALTH_TABLE: append(hourly_counts_df)}


def watch_fetches(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain hourly fetch and failure counts for each feed, deduplicating redelivered fetches."""
    fetches = union(
        warehouse.stream(feed, pace.max_files, parsed=False).selectExpr(
            f"'{feed}' AS feed",
            f"{schemas.columns(feed)[0]} AS fetch_id",
            "fetched_at",
            f"{_slot_start(3600)} AS hour_start",
            f"""CASE WHEN body IS NULL THEN 'network' WHEN {is_rate_limited} THEN 'throttled'
                     WHEN http_status <> 200 THEN 'http' END AS failure""",
        )
        for feed, is_rate_limited in _RATE_LIMIT_CONDITIONS.items()
    )
    return sink.start(
        sink.deduplicate_fetches(fetches, ["feed", "fetch_id"], pace),
        warehouse,
        "fetch_health",
        _build_health_changes,
        pace,
    )


def _sessionize_slots(slots_df: DataFrame) -> DataFrame:
    """Group time slots into episodes. Hits in a slot always share an episode, so the window needs only one row per slot."""
    window_clause = "OVER (PARTITION BY country ORDER BY slot)"
    episode_starts_df = (
        aggregate(
            slots_df,
            ["country", "slot"],
            first_hit="min(first_hit)",
            last_hit="max(last_hit)",
        )
        .selectExpr(
            "*",
            f"IF(first_hit <= lag(last_hit) {window_clause} + {_GAP_INTERVAL}, NULL, first_hit) AS opens",
        )
        .selectExpr("country", "slot", f"max(opens) {window_clause} AS started_at")
    )
    return aggregate(
        salted_join(slots_df, episode_starts_df, ["country", "slot"], "app_id"),
        ["country", "started_at"],
        ended_at="max(last_hit)",
        hits="sum(hits)",
        apps="count(DISTINCT app_id)",
    )


def _build_episode_changes(warehouse: Warehouse, hits: DataFrame) -> catalogue.Changes:
    """Recompute only the episodes within the gap interval of the new hits, and tombstone those whose start changed."""
    new_slots_df = aggregate(
        hits.selectExpr("*", f"{_slot_start(EPISODE_GAP_SECONDS)} AS slot"),
        ["country", "slot", "app_id"],
        first_hit="min(fetched_at)",
        last_hit="max(fetched_at)",
        hits="count(*)",
    )
    hit_ranges_df = aggregate(
        hits,
        ["country"],
        earliest=f"min(fetched_at) - {_GAP_INTERVAL}",
        latest=f"max(fetched_at) + {_GAP_INTERVAL}",
    )
    affected_episodes_df = (
        warehouse.read(EPISODES_TABLE, EPISODES_SCHEMA)
        .join(hit_ranges_df, "country")
        .filter("ended_at >= earliest AND started_at <= latest")
    )
    episode_ranges_df = aggregate(
        affected_episodes_df,
        ["country"],
        earliest="min(started_at)",
        latest="max(ended_at)",
    )
    existing_slots_df = salted_join(
        warehouse.read(RATE_LIMIT_SLOTS_TABLE, new_slots_df.schema),
        episode_ranges_df,
        ["country"],
        "slot, app_id",
    )
    affected_slots_df = existing_slots_df.filter(
        "first_hit BETWEEN earliest AND latest"
    )
    recomputed_df = _sessionize_slots(
        affected_slots_df.select(*new_slots_df.columns).unionByName(new_slots_df)
    )
    episode_key = ["country", "started_at"]
    versions_df = union(
        [
            recomputed_df.selectExpr("*", "false AS deleted"),
            affected_episodes_df.selectExpr(*episode_key, "true AS deleted"),
        ]
    )
    return {
        RATE_LIMIT_SLOTS_TABLE: append(new_slots_df),
        EPISODES_TABLE: append(earliest(versions_df, episode_key, ["deleted"])),
    }


def watch_rate_limits(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Sessionize each country's rate-limited fetches with a 15-minute gap. A late fetch may merge two episodes."""
    responses_df = warehouse.stream("play_responses", pace.max_files, parsed=False)
    rate_limited_df = responses_df.filter(IS_RATE_LIMITED).select(
        "response_id", "country", "app_id", "fetched_at"
    )
    hits = sink.deduplicate_fetches(rate_limited_df, ["response_id"], pace)
    return sink.start(
        hits, warehouse, "rate_limits", partial(_build_episode_changes, warehouse), pace
    )

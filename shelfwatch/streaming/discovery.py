"""Add the app ids found in similar-app lists and listing pages to the known apps tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.jobs import catalogue
from shelfwatch.operators.apple import pages
from shelfwatch.operators.play import responses
from shelfwatch.operators.relational import aggregate, union
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, append
from shelfwatch.streaming import sink

DISCOVERIES_TABLE = "app_discoveries"
DISCOVERIES_SCHEMA = (
    "store STRING, app_id STRING, first_seen TIMESTAMP_NTZ, sightings BIGINT"
)

_ID_TYPES = {"play": "string", "apple": "bigint"}


def _filter_previously_discovered(
    warehouse: Warehouse, store: str, sightings_df: DataFrame
) -> DataFrame:
    """Keep the rows for apps this stream has already discovered. Apps known from other sources are excluded."""
    manifest = warehouse.table(DISCOVERIES_TABLE)
    if not manifest.exists:
        return sightings_df.limit(0)
    discovered_df = manifest.rows(warehouse.spark).filter(f"store = '{store}'")
    return manifest.buckets.dealt(sightings_df).join(
        discovered_df, "app_id", "left_semi"
    )


def _build_discovery_changes(
    warehouse: Warehouse, fetches: DataFrame
) -> catalogue.Changes:
    exploded_df = fetches.selectExpr(
        "store", "explode(app_ids) AS app_id", "fetched_at"
    )
    sightings_df = stage(
        aggregate(
            exploded_df,
            ["store", "app_id"],
            first_seen="min(fetched_at)",
            sightings="count(*)",
        )
    )
    changes, discovery_dfs = {}, []
    for store, id_type in _ID_TYPES.items():
        store_df = sightings_df.filter(f"store = '{store}'")
        typed_df = store_df.withColumn("app_id", store_df.app_id.try_cast(id_type))
        new_apps_df = stage(
            catalogue.filter_new_rows(
                warehouse, f"{store}_apps", typed_df, ["app_id"], few=True
            )
        )
        changes[f"{store}_apps"] = append(new_apps_df)
        discovery_dfs += [
            new_apps_df.withColumn("app_id", new_apps_df.app_id.cast("string")),
            _filter_previously_discovered(warehouse, store, store_df),
        ]
    return changes | {DISCOVERIES_TABLE: append(union(discovery_dfs))}


def discover(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Register each newly discovered app once and keep counting its sightings. The state store holds the fetch ids seen.

    Each micro-batch appends partial counts and first-seen timestamps, which are merged on read.
    """
    similar_lists_df = responses.sightings(
        warehouse.stream("play_responses", pace.max_files)
    ).selectExpr("'play' AS store", "response_id AS fetch_id", "fetched_at", "app_ids")
    listings_df = pages.get_usable_listings(
        warehouse.stream("apple_pages", pace.max_files)
    ).selectExpr(
        "'apple' AS store",
        "page_id AS fetch_id",
        "fetched_at",
        "CAST(array_distinct(app_ids) AS ARRAY<STRING>) AS app_ids",
    )
    fetches = sink.deduplicate_fetches(
        similar_lists_df.unionByName(listings_df), ["store", "fetch_id"], pace
    )
    return sink.start(
        fetches,
        warehouse,
        "discovery",
        partial(_build_discovery_changes, warehouse),
        pace,
    )

"""App discovery and the crawl frontier: known apps that are neither scraped nor recorded as not found."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.operators.relational import (
    absent_from,
    aggregate,
    build_membership_flags,
    with_position,
)
from shelfwatch.settings import (
    APPLE_BATCH_SIZE,
    APPLE_QUEUE_SIZE,
    DEFAULT_MARKETS,
    PLAY_QUEUE_SIZE,
    Markets,
)


def open_apps(known: DataFrame, scraped: DataFrame, not_found: DataFrame) -> DataFrame:
    """Return the known apps that still need to be fetched."""
    return absent_from(known, scraped, not_found)


def app_states(
    known: DataFrame, scraped: DataFrame, not_found: DataFrame, **others: DataFrame
) -> DataFrame:
    """Return each known app with its ``state`` and a membership flag for each table in ``others``."""
    return (
        build_membership_flags(
            known=known, scraped=scraped, not_found=not_found, **others
        )
        .filter("known")
        .selectExpr(
            "app_id",
            "CASE WHEN scraped THEN 'scraped' WHEN not_found THEN 'not_found' ELSE 'open' END AS state",
            *others,
        )
    )


def progress(states: DataFrame) -> DataFrame:
    """Return a single summary row with the number of known apps in each state."""
    return aggregate(
        states,
        [],
        total="count(*)",
        scraped="count_if(state = 'scraped')",
        not_found="count_if(state = 'not_found')",
        remaining="count_if(state = 'open')",
        done_share="try_divide(count_if(state <> 'open'), count(*))",
    )


def build_next_queue(
    apps: DataFrame, size: int = PLAY_QUEUE_SIZE, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Return the first ``size`` apps by id, numbered from 1. The limit keeps the unpartitioned window small."""
    return (
        apps.orderBy("app_id")
        .limit(size)
        .selectExpr(
            "app_id",
            "row_number() OVER (ORDER BY app_id) AS queue_position",
            f"{sql.literal(markets.home_country)} AS country",
            f"{sql.literal(markets.language)} AS lang",
        )
    )


def build_request_batches(
    apps: DataFrame,
    batch_size: int = APPLE_BATCH_SIZE,
    queue_size: int = APPLE_QUEUE_SIZE,
) -> DataFrame:
    """Split all apps into batches in id order, with each batch's ids comma-separated as the request requires."""
    batched = with_position(apps, "app_id").selectExpr(
        "app_id", f"position DIV {batch_size} AS batch_no"
    )
    return aggregate(
        batched,
        ["batch_no"],
        queue_no=f"batch_no * {batch_size} DIV {queue_size}",
        id_count="int(count(*))",
        ids="array_join(CAST(sort_array(collect_list(app_id)) AS ARRAY<STRING>), ',')",
    )


def find_new_apps(discoveries: DataFrame, known: DataFrame) -> DataFrame:
    """Return each unknown app with its ``first_seen`` time, first ``source`` and number of distinct ``sources``.

    Each row of ``discoveries`` is a fetch (``fetch_id``, ``fetched_at``) of a ``source`` that listed ``app_ids``.
    Rows are aggregated to one per app before the join, so frequently listed apps do not cause skew.
    """
    exploded = discoveries.selectExpr(
        "explode(app_ids) AS app_id", "source", "struct(fetched_at, fetch_id) AS moment"
    )
    per_source = aggregate(exploded, ["app_id", "source"], moment="min(moment)")
    per_app = aggregate(
        per_source,
        ["app_id"],
        first_seen="min(moment).fetched_at",
        source="min_by(source, moment)",
        sources="count(*)",
    )
    return absent_from(per_app, known)

"""Queries that run a stream over all landed files and return its output table.

A later call with the same ``output`` resumes from the stream's checkpoint and reads only new files.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.sources.warehouse import Warehouse
from shelfwatch.streaming import apple, discovery, monitoring, play


def _run_until_caught_up(
    start: Callable[[Warehouse], StreamingQuery],
    spark: SparkSession,
    location: str,
    output: str | None,
) -> Warehouse:
    tables = Warehouse(spark, location).branch(output)
    start(tables).awaitTermination()
    return tables


def stream_play_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return one record for each Play app settled by incoming responses."""
    return _run_until_caught_up(play.ingest, spark, location, output).read(
        play.SETTLED_TABLE, play.SETTLED_SCHEMA
    )


def stream_latest_prices(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the latest price for each Play app and country."""
    return _run_until_caught_up(play.follow_prices, spark, location, output).read(
        play.CURRENT_PRICES_TABLE, play.CURRENT_PRICES_SCHEMA
    )


def stream_apple_reconcile(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the status of each id in an Apple request batch: scraped, not found, or awaiting one of two services."""
    return _run_until_caught_up(apple.reconcile, spark, location, output).read(
        apple.RECONCILED_TABLE, apple.RECONCILED_SCHEMA
    )


def stream_spider_progress(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the status of each crawl position, allowing for listing pages that arrive out of order."""
    return apple.get_crawl_status(
        _run_until_caught_up(apple.follow_crawl, spark, location, output)
    )


def stream_app_discovery(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the apps in both stores discovered through similar-apps lists and listing pages."""
    tables = _run_until_caught_up(discovery.discover, spark, location, output)
    return tables.read(discovery.DISCOVERIES_TABLE, discovery.DISCOVERIES_SCHEMA)


def stream_fetch_health(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return fetch, network error and throttling metrics per feed and hour."""
    tables = _run_until_caught_up(monitoring.watch_fetches, spark, location, output)
    return tables.read(monitoring.FETCH_HEALTH_TABLE, monitoring.FETCH_HEALTH_SCHEMA)


def stream_rate_limit_episodes(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the episodes in which Play rate-limited the fetchers, per country."""
    tables = _run_until_caught_up(monitoring.watch_rate_limits, spark, location, output)
    return tables.read(monitoring.EPISODES_TABLE, monitoring.EPISODES_SCHEMA)

"""Queries that ingest landed Play responses into stored apps, prices and follow-up requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import play
from shelfwatch.operators.play import prices, settlement
from shelfwatch.settings import DEFAULT_MARKETS, Markets
from shelfwatch.sources.warehouse import Warehouse


def _branch_and_scan_responses(
    spark: SparkSession, location: str, output: str | None
) -> tuple[Warehouse, DataFrame]:
    tables = Warehouse(spark, location).branch(output)
    return tables, tables.scan("play_responses")


def play_scrape_ingest(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    markets: Markets = DEFAULT_MARKETS,
    strict: bool = False,
) -> DataFrame:
    """Store documents, not-found records, prices and discovered apps; return the outcome for each unsettled app."""
    return play.ingest(
        *_branch_and_scan_responses(spark, location, output), markets, strict
    )


def play_frontier_growth(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Register the apps found in similar-apps lists; return the new ones and where each was first seen."""
    return play.grow_frontier(*_branch_and_scan_responses(spark, location, output))


def play_crawl_rounds(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the discovery loop; return how the frontier grows and shrinks in each crawl round."""
    return play.replay_discovery(*_branch_and_scan_responses(spark, location, output))


def play_refresh_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert new and refetched apps and delete delisted ones; return the merge action for each app."""
    return play.refresh(*_branch_and_scan_responses(spark, location, output))


def play_listing_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the field-level differences between refetched apps and their stored documents."""
    tables = Warehouse(spark, location)
    return settlement.detect_listing_changes(
        tables.scan("play_responses"), tables.scan("play_scraped")
    )


def play_retry_backlog(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Return the requests that never succeeded, writing retryable and abandoned ones to separate tables."""
    return play.plan_retries(*_branch_and_scan_responses(spark, location, output))


def play_price_requests(
    spark: SparkSession, location: str, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Return the price request for each paid app and extra country, and whether it is still pending."""
    return prices.summarize_price_requests(
        Warehouse(spark, location).scan("play_responses"), markets
    )


def play_price_matrix(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    markets: Markets = DEFAULT_MARKETS,
) -> DataFrame:
    """Write and return the prices of paid apps in the home country and the extra countries."""
    return play.build_price_matrix(
        *_branch_and_scan_responses(spark, location, output), markets
    )


def play_price_backfill(
    spark: SparkSession,
    location: str,
    output: str | None = None,
    markets: Markets = DEFAULT_MARKETS,
) -> DataFrame:
    """Refresh the catalogue and backfill missing country prices for paid apps; return all prices, flagging new ones."""
    tables, responses_df = _branch_and_scan_responses(spark, location, output)
    play.refresh(tables, responses_df)
    return play.backfill_prices(tables, responses_df, markets)


def play_price_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored prices that have since been raised, lowered or withdrawn, or have changed currency."""
    tables = Warehouse(spark, location)
    return prices.detect_price_changes(
        tables.scan("play_responses"), tables.read("play_prices")
    )


def play_currency_violations(
    spark: SparkSession, location: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine and return the responses that list a paid app without a currency."""
    return play.check_currencies(
        *_branch_and_scan_responses(spark, location, output), strict
    )

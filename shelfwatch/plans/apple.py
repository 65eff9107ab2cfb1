"""Queries over raw Apple responses and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import apple
from shelfwatch.operators.apple import batches, crawl, pages, responses, runs
from shelfwatch.session import checkpoint
from shelfwatch.sources.warehouse import Warehouse


def _responses(spark: SparkSession, location: str) -> DataFrame:
    return Warehouse(spark, location).scan("apple_responses")


def _scan_pages(spark: SparkSession, location: str) -> DataFrame:
    return Warehouse(spark, location).scan("apple_pages")


def apple_response_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Return the outcome of every lookup and privacy response, and whether it should be retried."""
    return responses.classify_responses(_responses(spark, location))


def apple_lookup_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Extract typed app details from usable lookup responses and quarantine the rest."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.extract_entries(warehouse, warehouse.scan("apple_responses"), "lookup")


def apple_privacy_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Extract each app's nested labels from usable privacy responses and quarantine the rest."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.extract_entries(
        warehouse, warehouse.scan("apple_responses"), "privacy"
    )


def apple_label_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return the privacy labels, such as the tracking label, that refetched apps have added or removed."""
    warehouse = Warehouse(spark, location)
    return responses.detect_label_changes(
        warehouse.scan("apple_responses"), warehouse.scan("apple_scraped")
    )


def apple_batch_reconcile(spark: SparkSession, location: str) -> DataFrame:
    """Count the ids in each request batch that were returned by both services, by only one, or by neither."""
    return batches.reconcile_batches(
        batches.pair(responses.decode(_responses(spark, location), "entry_ids"))
    )


def apple_scrape_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Ingest documents and not-found records from complete batches, and return the newly resolved apps."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.ingest(warehouse, warehouse.scan("apple_responses"))


def apple_refresh_merge(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Upsert new and refetched apps, delete delisted ones, and return the merge action for each app."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.refresh(warehouse, warehouse.scan("apple_responses"))


def listing_app_links(spark: SparkSession, location: str) -> DataFrame:
    """Return the app ids linked from each usable listing page."""
    return pages.explode_app_links(
        pages.get_usable_listings(_scan_pages(spark, location))
    )


def listing_next_page(spark: SparkSession, location: str) -> DataFrame:
    """Return the page number, next-page link and next page number of each listing page."""
    return pages.get_next_pages(_scan_pages(spark, location))


def page_config_extract(spark: SparkSession, location: str) -> DataFrame:
    """Extract the API token from the URL-encoded settings of each config page."""
    return pages.extract_config_setting(_scan_pages(spark, location))


def spider_open_requests(spark: SparkSession, location: str) -> DataFrame:
    """Return the listing pages that a resumed crawl must request, and whether each has already been fetched."""
    warehouse = Warehouse(spark, location)
    return crawl.get_pending_requests(
        warehouse.read("spider_progress"),
        pages.get_usable_listings(warehouse.scan("apple_pages")),
    )


def spider_page_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Find the ranges of missing listing pages that precede fetched ones, so they can all be requested at once."""
    warehouse = Warehouse(spark, location)
    blocks_df = checkpoint(
        runs.build_blocks(
            crawl.get_earliest_fetches(
                pages.get_usable_listings(warehouse.scan("apple_pages"))
            )
        )
    )
    return runs.find_gaps(
        checkpoint(runs.advance(warehouse.read("spider_progress"), blocks_df)),
        blocks_df,
    )


def spider_crawl_stats(spark: SparkSession, location: str) -> DataFrame:
    """Count the pages crawled and apps found, per genre and overall."""
    return crawl.compute_genre_statistics(
        checkpoint(pages.parse_listings(_scan_pages(spark, location)))
    )


def apple_spider_crawl(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Resume the crawl over the fetched listing pages, and return each crawl position with what it processed."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.spider(warehouse, warehouse.scan("apple_pages"))


def apple_frontier_growth(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Register the apps found on listing pages, and return the new ones with where each was first seen."""
    warehouse = Warehouse(spark, location).branch(output)
    return apple.grow_frontier(warehouse, warehouse.scan("apple_pages"))

"""Load landed Apple pages and responses into the warehouse."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame

from shelfwatch.jobs import catalogue
from shelfwatch.operators import frontier
from shelfwatch.operators.apple import batches, crawl, pages, responses
from shelfwatch.operators.relational import prefilter_by_keys
from shelfwatch.settings import APPLE_STOREFRONT
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, append, replace

logger = logging.getLogger(__name__)


def spider(
    warehouse: Warehouse, landed: DataFrame, storefront: str = APPLE_STOREFRONT
) -> DataFrame:
    """Advance every crawl position through the landed listings and return a per-position report.

    Positions and the apps on their pages are committed atomically, so a position never advances past unsaved apps.
    """
    listings = stage(
        crawl.get_earliest_fetches(
            pages.get_usable_listings(landed, storefront), "app_ids"
        )
    )
    positions = stage(crawl.advance(warehouse.read("spider_progress"), listings))
    links = crawl.count_crawled_links(positions, listings)
    report = stage(
        crawl.build_crawl_report(positions, links, warehouse.read("apple_apps"))
    )
    warehouse.commit(
        {"spider_progress": replace(positions)}
        | catalogue.new_apps(warehouse, "apple", links)
    )
    totals = report.selectExpr(
        "coalesce(sum(pages_crawled), 0)", "coalesce(sum(apps_found), 0)"
    ).first()
    logger.info("crawled %d pages and found %d apps", *totals)
    return report


def grow_frontier(
    warehouse: Warehouse, landed: DataFrame, storefront: str = APPLE_STOREFRONT
) -> DataFrame:
    """Add the apps on all usable listings to the frontier; return the new apps and where each was first seen."""
    listings = pages.get_usable_listings(landed, storefront).selectExpr(
        "page_id AS fetch_id",
        "fetched_at",
        "struct(genre, letter, page_no) AS source",
        "app_ids",
    )
    new_apps = stage(frontier.find_new_apps(listings, warehouse.read("apple_apps")))
    warehouse.commit({"apple_apps": append(new_apps)})
    return new_apps.selectExpr(
        "app_id", "first_seen", "source.genre", "source.letter", "sources AS page_count"
    )


def _decode_responses(landed: DataFrame, *columns: str) -> DataFrame:
    """Decode and stage responses for reuse, keeping the raw body only for invalid ones."""
    decoded = responses.decode(landed, *columns)
    return stage(
        decoded.selectExpr("* EXCEPT (body)", "IF(outcome = 'ok', NULL, body) AS body")
    )


def _attach_documents(settled: DataFrame, decoded: DataFrame) -> DataFrame:
    """Join each app to its documents. Responses are prefiltered so that small runs explode and shuffle few entries."""
    settled = stage(settled)
    return batches.with_documents(
        settled, prefilter_by_keys(decoded, batches.get_source_response_ids(settled))
    )


def extract_entries(warehouse: Warehouse, landed: DataFrame, kind: str) -> DataFrame:
    """Return the typed entries from valid responses of the given kind, and quarantine the invalid responses."""
    column = {"lookup": "details", "privacy": "labels"}[kind]
    decoded = _decode_responses(landed.filter(f"kind = '{kind}'"), column)
    catalogue.quarantine_rows(warehouse, responses.build_quarantine_rows(decoded))
    return responses.entries(decoded, column)


def ingest(
    warehouse: Warehouse, landed: DataFrame, only_known: bool = False
) -> DataFrame:
    """Record the outcome of each pending app from complete batches in one commit; return one row per app.

    Invalid responses are quarantined, and apps in incomplete batches stay pending. If ``only_known`` is set,
    results for apps outside the frontier are ignored.
    """
    decoded = _decode_responses(landed, "entry_ids", "details", "labels")
    settled = catalogue.unsettled(
        warehouse, "apple", batches.resolve_app_states(decoded)
    )
    if only_known:
        settled = settled.join(warehouse.read("apple_apps"), "app_id", "left_semi")
    settled = stage(
        _attach_documents(catalogue.with_row_ids(warehouse, "apple", settled), decoded)
    )
    changes = catalogue.new_apps(
        warehouse, "apple", settled
    ) | catalogue.build_outcome_inserts("apple", settled)
    catalogue.commit_with_quarantine(
        warehouse, changes, responses.build_quarantine_rows(decoded)
    )
    return settled.select(
        "app_id", "state", "batch_id", "scraped_when", "title", "price", "label_count"
    )


def refresh(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Upsert or delist each app based on its latest complete batch; return every app with its merge action."""
    decoded = _decode_responses(landed, "entry_ids", "details", "labels")
    updates = batches.resolve_app_states(decoded, by_latest=True)
    add_documents = partial(_attach_documents, decoded=decoded)
    return catalogue.merge_updates(
        warehouse, "apple", updates, add_documents, "title", "price"
    )

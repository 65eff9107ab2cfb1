"""Plan the refetch requests that keep the catalogue fresh. The refresh jobs merge the responses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfwatch.operators import staleness
from shelfwatch.settings import APPLE_BATCH_SIZE, DEFAULT_FRESHNESS, Freshness
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, replace

logger = logging.getLogger(__name__)

REQUEST_TABLES = {"play": "play_refetch_requests", "apple": "apple_refetch_requests"}

_IDS_PER_REQUEST = {"play": 1, "apple": APPLE_BATCH_SIZE}


def plan_refetch(
    warehouse: Warehouse,
    store: str,
    landed: DataFrame,
    freshness: Freshness = DEFAULT_FRESHNESS,
) -> DataFrame:
    """Overwrite the store's request table for the fetchers and return the refetch queue. No other table is modified."""
    scraped = warehouse.scan(f"{store}_scraped")
    not_found = warehouse.read(f"{store}_not_found")
    last_checks_df = stage(staleness.get_last_checks(store, scraped, not_found, landed))
    queue_df = staleness.build_refetch_queue(
        last_checks_df, freshness, _IDS_PER_REQUEST[store]
    )
    row_counts = warehouse.commit(
        {REQUEST_TABLES[store]: replace(staleness.batch_requests(queue_df))}
    )
    logger.info("planned %d %s requests", row_counts[REQUEST_TABLES[store]], store)
    return queue_df

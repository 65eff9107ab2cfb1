"""Streaming queries over Apple data: reconcile lookup and privacy responses, and track crawl progress."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.jobs import catalogue
from shelfwatch.operators.apple import batches, crawl, pages, responses, runs
from shelfwatch.operators.apple.crawl import PAGE_KEY, POSITION_KEY
from shelfwatch.operators.relational import (
    absent_from,
    aggregate,
    earliest,
    lookup_join,
    prefilter_by_keys,
    union,
)
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, append
from shelfwatch.streaming import sink

RECONCILED_TABLE = "apple_reconciled"
RECONCILED_SCHEMA = (
    "batch_id BIGINT, app_id BIGINT, state STRING, completed_at TIMESTAMP_NTZ"
)
BUFFERED_PAGES_TABLE = "spider_pages"
PAGE_RUNS_TABLE = "spider_runs"
CRAWL_STATUS_TABLE = "spider_status"
_STATUS_SCHEMA = "genre BIGINT, letter STRING, first_page BIGINT, page_reached BIGINT, pages_crawled BIGINT, pages_waiting BIGINT"


def reconcile(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Track the state of each request batch's app ids, appending a new version whenever a response changes the batch.

    The streaming state for a request batch is the id lists of its earliest lookup and privacy responses.
    """
    valid_df = responses.decode(
        warehouse.stream("apple_responses", pace.max_files), "entry_ids"
    ).filter("outcome = 'ok'")

    def build_changes(batch_df: DataFrame) -> catalogue.Changes:
        requested_apps_df = batches.requested_apps(batch_df).drop(
            "lookup_id", "privacy_id"
        )
        empty_requests_df = batch_df.filter(
            "array_size(coalesce(lookup.requested, privacy.requested)) = 0"
        )
        return {
            RECONCILED_TABLE: append(
                union(
                    [
                        requested_apps_df,
                        empty_requests_df.selectExpr("batch_id", "true AS deleted"),
                    ]
                )
            )
        }

    return sink.start(
        batches.pair(valid_df), warehouse, "apple_reconcile", build_changes, pace
    )


def _get_start_positions(warehouse: Warehouse) -> DataFrame:
    """Return each crawl position's page when the stream first saw it, and the number of pages crawled since.

    Traversal always restarts from that page, because a late fetch of an already crawled page can remove its next link.
    """
    status_df = warehouse.read(CRAWL_STATUS_TABLE, _STATUS_SCHEMA)
    tracked_df = status_df.selectExpr(
        *POSITION_KEY, "first_page AS page_reached", "pages_crawled AS crawled_before"
    )
    untracked_df = absent_from(
        warehouse.read("spider_progress"), tracked_df, on=POSITION_KEY
    )
    return untracked_df.selectExpr("*", "0L AS crawled_before").unionByName(tracked_df)


def _get_unblocked_pages(
    warehouse: Warehouse, reached_pages_df: DataFrame
) -> list[DataFrame]:
    """Return the buffered pages the crawl has now reached. The buffer table is read only if a new page closed a gap."""
    is_newly_read = "page_no >= first_page + crawled_before AND page_no <= last_page"
    group_columns = [
        *POSITION_KEY,
        "first_page",
        "last_page",
        "crawled_before",
        "pages_crawled",
    ]
    progress_df = aggregate(
        reached_pages_df, group_columns, arrived=f"count_if({is_newly_read})"
    )
    unblocked_positions_df = progress_df.filter(
        "pages_crawled - crawled_before > arrived"
    ).drop("arrived")
    if not warehouse.has(BUFFERED_PAGES_TABLE) or not (
        position_count := unblocked_positions_df.count()
    ):
        return []
    buffered_df = warehouse.table(BUFFERED_PAGES_TABLE).rows(warehouse.spark)
    return [
        lookup_join(
            buffered_df, unblocked_positions_df, position_count, POSITION_KEY, "page_no"
        ).filter(is_newly_read)
    ]


def _build_progress_changes(
    warehouse: Warehouse, new_pages_df: DataFrame
) -> catalogue.Changes:
    affected_keys_df = new_pages_df.select(*POSITION_KEY).distinct()
    start_positions_df = stage(
        _get_start_positions(warehouse).join(
            affected_keys_df, POSITION_KEY, "left_semi"
        )
    )
    existing_blocks_df = prefilter_by_keys(
        warehouse.read(PAGE_RUNS_TABLE, runs.SCHEMA), affected_keys_df
    )
    changed_blocks_df = runs.merge_pages(existing_blocks_df, new_pages_df).selectExpr(
        "*", "true AS is_changed"
    )
    blocks_df = stage(
        union(
            [
                changed_blocks_df,
                absent_from(existing_blocks_df, changed_blocks_df, on=runs.BLOCK_KEY),
            ]
        )
    )
    progress_df = stage(
        runs.advance(start_positions_df, blocks_df).join(
            start_positions_df.drop("page_reached"), POSITION_KEY
        )
    )

    joined_df = lookup_join(
        new_pages_df, progress_df, progress_df.count(), POSITION_KEY, "page_no", "left"
    )
    is_reached = "(page_no >= first_page AND page_no <= last_page)"
    reached_pages_df = joined_df.filter(is_reached)
    crawled_df = earliest(
        union([reached_pages_df, *_get_unblocked_pages(warehouse, reached_pages_df)]),
        PAGE_KEY,
        pages.FETCH_ORDER,
    )
    return {
        PAGE_RUNS_TABLE: append(blocks_df.filter("is_changed").drop("is_changed")),
        BUFFERED_PAGES_TABLE: append(
            joined_df.filter(f"{is_reached} IS NOT TRUE").select(*new_pages_df.columns)
        ),
        CRAWL_STATUS_TABLE: append(
            runs.with_pages_waiting(
                progress_df.drop("last_page", "crawled_before"), blocks_df
            )
        ),
        **catalogue.build_updates("spider_progress", progress_df),
        **catalogue.new_apps(
            warehouse,
            "apple",
            crawled_df.selectExpr("explode(app_ids) AS app_id"),
            few=True,
        ),
    }


def follow_crawl(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Advance crawl positions as listings arrive, buffer pages beyond a gap, and register the apps on crawled pages.

    Positions advance over runs of consecutive pages. Each new page writes one page-runs row, its position and its apps.
    """
    listings_df = crawl.get_earliest_fetches(
        pages.get_usable_listings(warehouse.stream("apple_pages", pace.max_files)),
        "app_ids",
    )
    return sink.start(
        listings_df,
        warehouse,
        "spider",
        lambda batch_df: _build_progress_changes(warehouse, batch_df),
        pace,
    )


def get_crawl_status(warehouse: Warehouse) -> DataFrame:
    """Return each crawl position with the number of pages ``follow_crawl`` has crawled and has buffered beyond a gap."""
    counts_df = warehouse.read(CRAWL_STATUS_TABLE, _STATUS_SCHEMA).drop(
        "first_page", "page_reached"
    )
    positions_df = warehouse.read("spider_progress").join(
        counts_df, POSITION_KEY, "left"
    )
    return positions_df.fillna(0, ["pages_crawled", "pages_waiting"])

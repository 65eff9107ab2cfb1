"""Select and prioritize the resolved apps that need to be refetched."""

from __future__ import annotations

import calendar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import times
from shelfwatch.operators import documents
from shelfwatch.operators.apple import batches
from shelfwatch.operators.apple import responses as apple_responses
from shelfwatch.operators.play import responses as play_responses
from shelfwatch.operators.relational import aggregate, union, with_position
from shelfwatch.settings import Freshness


def _get_check_times(store: str, raw_df: DataFrame) -> DataFrame:
    """Return (app_id, answered_when) for each time the store reported an app as found or not found."""
    if store == "apple":
        resolved_df = batches.get_completed_batch_apps(
            apple_responses.decode(raw_df, "entry_ids")
        )
        return resolved_df.selectExpr(
            "app_id", f"{times.to_epoch_seconds('completed_at')} AS answered_when"
        )
    resolved_df = play_responses.decode(raw_df.filter("kind = 'app'")).filter(
        play_responses.IS_RESOLVED
    )
    return resolved_df.selectExpr(
        "app_id", f"{times.to_epoch_seconds('fetched_at')} AS answered_when"
    )


def get_last_checks(
    store: str, scraped_df: DataFrame, not_found_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Return (app_id, last_checked, is_unsound) for each resolved app, based on its stored rows and raw responses.

    An invalid document is flagged only if nothing newer exists, since the next refresh would replace it anyway.
    """
    apps_df = aggregate(
        union(
            [
                documents.with_validity_flag(scraped_df, store),
                not_found_df,
                _get_check_times(store, raw_df),
            ]
        ),
        ["app_id"],
        stored_when="max(scraped_when)",
        last_checked="greatest(max(scraped_when), max(answered_when))",
        unsound_when="max(scraped_when) FILTER (WHERE NOT is_sound)",
    )
    stored_df = apps_df.filter("stored_when IS NOT NULL")
    return stored_df.selectExpr(
        "app_id", "last_checked", "unsound_when <=> last_checked AS is_unsound"
    )


def build_refetch_queue(
    last_checks_df: DataFrame, freshness: Freshness, ids_per_request: int
) -> DataFrame:
    """Return (app_id, reason, last_checked, queue_position, request_no), queuing invalid apps before stale ones.

    Each group is ordered oldest first. ``last_checks_df`` is read twice and should be staged.
    """
    if freshness.as_of:
        as_of = F.lit(calendar.timegm(freshness.as_of.utctimetuple()))
    else:
        as_of = last_checks_df.selectExpr("max(last_checked)").scalar()
    is_stale = F.col("last_checked") < as_of - int(freshness.max_age.total_seconds())
    due_df = last_checks_df.filter(F.col("is_unsound") | is_stale).selectExpr(
        "*", "NOT is_unsound AS can_wait"
    )
    return with_position(due_df, "can_wait", "last_checked", "app_id").selectExpr(
        "app_id",
        "IF(is_unsound, 'unsound', 'stale') AS reason",
        "last_checked",
        "position + 1 AS queue_position",
        f"position DIV {ids_per_request} AS request_no",
    )


def batch_requests(queue_df: DataFrame) -> DataFrame:
    """Return (request_no, id_count, ids) for each request, with the ids comma-separated in queue order."""
    sorted_ids = (
        "array_sort(collect_list(struct(queue_position, string(app_id) AS id))).id"
    )
    return aggregate(
        queue_df,
        ["request_no"],
        id_count="int(count(*))",
        ids=f"array_join({sorted_ids}, ',')",
    )

"""Track the landed pages of each crawl position as runs of consecutive page numbers.

Advancing a position depends only on run boundaries and on the pages without a next link, so a run of a thousand
pages costs the same as a single page. Runs are stored in one row per block of page numbers. This bounds the row size,
and a new page updates only the row for its block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.operators.apple import crawl
from shelfwatch.operators.apple.crawl import POSITION_KEY
from shelfwatch.operators.relational import aggregate, salted_join, union, with_position

BLOCK_KEY = [*POSITION_KEY, "block_no"]
BLOCK_BITS = 10
SCHEMA = (
    "genre BIGINT, letter STRING, block_no BIGINT, runs ARRAY<STRUCT<low: BIGINT, high: BIGINT>>, "
    "final_pages ARRAY<BIGINT>"
)


def _has_landed(page: str) -> str:
    return f"exists(runs, {sql.lambda_expr(lambda run: f'{run}.low <= {page} AND {page} <= {run}.high')})"


def merge_pages(blocks: DataFrame, arrived: DataFrame) -> DataFrame:
    """Merge the ``arrived`` pages into ``blocks`` and return only the affected blocks.

    Each new page starts as a single-page run, and adjacent runs are merged by dropping the boundaries between them.
    A page that has already landed can only change its membership in ``final_pages``, the pages without a next link.
    """
    updates = aggregate(
        arrived.selectExpr(
            *POSITION_KEY, f"page_no >> {BLOCK_BITS} AS block_no", "page_no", "has_next"
        ),
        BLOCK_KEY,
        pages="collect_set(page_no)",
        finals="collect_set(page_no) FILTER (WHERE NOT has_next)",
    )
    new_pages = sql.keep("pages", lambda page: f"{_has_landed(page)} IS NOT TRUE")
    bound_exprs = (
        f"concat(nvl(runs.{bound}, array()), fresh) AS {bound}s"
        for bound in ("low", "high")
    )
    lows = f"array_except(lows, {sql.transform('highs', lambda high: f'try_add({high}, 1)')})"
    highs = f"array_except(highs, {sql.transform('lows', lambda low: f'try_subtract({low}, 1)')})"
    return (
        updates.join(blocks, BLOCK_KEY, "left")
        .selectExpr("*", f"{new_pages} AS fresh")
        .selectExpr("*", *bound_exprs)
        .selectExpr("*", f"sort_array({lows}) AS low", f"sort_array({highs}) AS high")
        .selectExpr(
            *BLOCK_KEY,
            "arrays_zip(low, high) AS runs",
            "sort_array(concat(array_except(nvl(final_pages, array()), pages), finals)) AS final_pages",
        )
    )


def build_blocks(pages: DataFrame) -> DataFrame:
    """Build blocks from scratch for a single batch of pages."""
    return merge_pages(pages.sparkSession.createDataFrame([], SCHEMA).limit(0), pages)


def advance(progress: DataFrame, blocks: DataFrame) -> DataFrame:
    """Advance each position as ``crawl.advance`` would over the pages in ``blocks``, without expanding the runs."""
    starts = progress.selectExpr(
        *POSITION_KEY,
        "page_reached AS page_no",
        f"page_reached >> {BLOCK_BITS} AS block_no",
    )
    landed_starts = starts.join(blocks, BLOCK_KEY).filter(_has_landed("page_no"))
    run_bounds = "stack(2, low, true, try_add(high, 1), NULL) AS (page_no, has_next)"
    page_markers = [
        landed_starts.selectExpr(*POSITION_KEY, "page_no", "true AS has_next"),
        blocks.selectExpr(*POSITION_KEY, "inline(runs)").selectExpr(
            *POSITION_KEY, run_bounds
        ),
        blocks.selectExpr(
            *POSITION_KEY, "explode(final_pages) AS page_no", "false AS has_next"
        ),
    ]
    return crawl.advance_to_first_stop(progress, union(page_markers))


def _get_runs_after_gap(advanced: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return the runs that start after their position's ``page_reached``."""
    joined = salted_join(
        blocks, advanced.select(*POSITION_KEY, "page_reached"), POSITION_KEY, "block_no"
    )
    return joined.selectExpr(
        *POSITION_KEY, "page_reached", "final_pages", "inline(runs)"
    ).filter("low > page_reached")


def with_pages_waiting(advanced: DataFrame, blocks: DataFrame) -> DataFrame:
    """Add ``pages_waiting``, the number of landed pages after a position's gap (0 for a finished position)."""
    waiting = aggregate(
        _get_runs_after_gap(advanced, blocks),
        POSITION_KEY,
        pages_waiting="sum(high - low + 1)",
    )
    return advanced.join(waiting, POSITION_KEY, "left").fillna(0, ["pages_waiting"])


def find_gaps(advanced: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return (genre, letter, first_missing, last_missing, blocks_position) for each gap before a landed page.

    Gaps after a page without a next link are excluded, since those pages will not be read. ``blocks_position`` flags
    the gap that currently blocks the position.
    """
    pending_runs = _get_runs_after_gap(advanced, blocks)
    next_final_page = (
        f"array_min({sql.keep('final_pages', lambda page: f'{page} > page_reached')})"
    )
    bounds = aggregate(
        pending_runs,
        [*POSITION_KEY, "page_reached"],
        final_page=f"min({next_final_page})",
    )
    ordered_runs = with_position(
        pending_runs.select(*POSITION_KEY, "low", "high"), *POSITION_KEY, "low"
    )
    previous_runs = ordered_runs.selectExpr(
        *POSITION_KEY, "position + 1 AS position", "high AS previous_high"
    )
    return (
        salted_join(
            ordered_runs.join(previous_runs, [*POSITION_KEY, "position"], "left"),
            bounds,
            POSITION_KEY,
            "low",
        )
        .filter("final_page IS NULL OR low <= final_page")
        .selectExpr(
            *POSITION_KEY,
            "nvl(previous_high + 1, page_reached) AS first_missing",
            "low - 1 AS last_missing",
            "previous_high IS NULL AS blocks_position",
        )
        .filter("first_missing <= last_missing")
    )

"""Crawl progress: one position per genre and letter, acting as a cursor over that listing's numbered pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.operators.apple.pages import FETCH_ORDER
from shelfwatch.operators.relational import (
    absent_from,
    aggregate,
    earliest,
    salted_join,
    union,
)
from shelfwatch.settings import APPLE_STOREFRONT, CRAWL_GENRES, CRAWL_LETTERS

POSITION_KEY = ["genre", "letter"]
PAGE_KEY = [*POSITION_KEY, "page_no"]


def build_initial_positions(
    spark: SparkSession,
    genres: Sequence[int] = CRAWL_GENRES,
    letters: Sequence[str] = CRAWL_LETTERS,
) -> DataFrame:
    """Return a position at page 1 for every combination of genre and letter."""
    return (
        spark.sql(f"SELECT explode({sql.constant(genres, 'ARRAY<BIGINT>')}) AS genre")
        .selectExpr(
            "genre", f"explode({sql.constant(letters, 'ARRAY<STRING>')}) AS letter"
        )
        .selectExpr("*", "1L AS page_reached")
    )


def get_earliest_fetches(usable_listings: DataFrame, *columns: str) -> DataFrame:
    """Return the earliest fetch of each page, with ``has_next`` and the given columns."""
    return earliest(
        usable_listings.selectExpr(
            *PAGE_KEY, *FETCH_ORDER, "next_url IS NOT NULL AS has_next", *columns
        ),
        PAGE_KEY,
        FETCH_ORDER,
    )


def get_pending_requests(
    progress: DataFrame, usable_listings: DataFrame, storefront: str = APPLE_STOREFRONT
) -> DataFrame:
    """Return the next page to fetch for each unfinished position, and whether it has already landed."""
    landed_pages = (
        usable_listings.select(*PAGE_KEY).distinct().withColumn("landed", F.lit(True))
    )
    return (
        progress.filter("page_reached IS NOT NULL")
        .withColumnRenamed("page_reached", "page_no")
        .join(landed_pages, PAGE_KEY, "left")
        .selectExpr(
            *PAGE_KEY,
            f"concat({sql.literal(storefront)}, '/genre/id', genre, '?letter=', letter, '&page=', page_no) AS url",
            "landed IS NOT NULL AS landed",
        )
    )


def advance(progress: DataFrame, pages: DataFrame) -> DataFrame:
    """Advance each position through ``pages``, returning the range it reads as ``first_page`` to ``last_page``.

    Rather than iterating page by page, this finds the stopping point directly: the lowest page number from the
    start that has not landed or has no next link. Only the start page and the successors of landed pages can be
    the first gap, so two aggregations suffice regardless of how many pages a position has.
    """
    page_and_successor = (
        "stack(2, page_no, has_next, try_add(page_no, 1), NULL) AS (page_no, has_next)"
    )
    return advance_to_first_stop(
        progress, pages.selectExpr(*POSITION_KEY, page_and_successor)
    )


def advance_to_first_stop(progress: DataFrame, page_markers: DataFrame) -> DataFrame:
    """Like ``advance``, but from ``page_markers``: ``has_next`` is set if a page has landed, null if it may be missing."""
    starts = progress.withColumnRenamed("page_reached", "first_page")
    candidates = union(
        [page_markers, starts.selectExpr(*POSITION_KEY, "first_page AS page_no")]
    )
    stops = aggregate(candidates, PAGE_KEY, has_next="min(has_next)").filter(
        "has_next IS NOT TRUE"
    )
    first_stops = aggregate(
        salted_join(stops, starts, POSITION_KEY, "page_no"),
        [*POSITION_KEY, "first_page"],
        stop="min(struct(page_no, has_next IS NULL AS is_gap)) FILTER (WHERE page_no >= first_page)",
    )
    return first_stops.selectExpr(
        *POSITION_KEY,
        "first_page",
        "IF(stop.is_gap, stop.page_no - 1, stop.page_no) AS last_page",
        "IF(stop.is_gap, stop.page_no, NULL) AS page_reached",
    ).selectExpr("*", "coalesce(last_page - first_page + 1, 0) AS pages_crawled")


def count_crawled_links(positions: DataFrame, pages: DataFrame) -> DataFrame:
    """Count the ``links`` per position and app on the pages that each advanced position has crawled."""
    crawled_pages = salted_join(pages, positions, POSITION_KEY, "page_no").filter(
        "page_no BETWEEN first_page AND last_page"
    )
    return aggregate(
        crawled_pages.selectExpr(*POSITION_KEY, "explode(app_ids) AS app_id"),
        [*POSITION_KEY, "app_id"],
        links="count(*)",
    )


def build_crawl_report(
    positions: DataFrame, links: DataFrame, known_apps: DataFrame
) -> DataFrame:
    """Return each advanced position with its counts of pages crawled, app links found and new apps."""
    link_counts = aggregate(links, POSITION_KEY, apps_found="sum(links)")
    new_app_counts = aggregate(
        absent_from(links, known_apps), POSITION_KEY, new_apps="count(*)"
    )
    return (
        positions.select(*POSITION_KEY, "page_reached", "pages_crawled")
        .join(link_counts, POSITION_KEY, "left")
        .join(new_app_counts, POSITION_KEY, "left")
        .fillna(0, ["apps_found", "new_apps"])
    )


def compute_genre_statistics(listings: DataFrame) -> DataFrame:
    """Count fetches, pages and apps per genre, plus a total row with a null genre. Scans ``listings`` three times."""
    genre_listings = listings.filter("genre IS NOT NULL")
    pages = get_earliest_fetches(genre_listings.filter("usable"), "app_ids")
    genre_and_total = "explode(array(genre, NULL)) AS genre"
    metrics = union(
        [
            genre_listings.select("genre", "page_id")
            .distinct()
            .selectExpr(genre_and_total, "1 AS fetches"),
            pages.selectExpr(
                genre_and_total,
                "1 AS pages_crawled",
                "int(NOT has_next) AS last_pages",
                "array_size(app_ids) AS apps_found",
            ),
            pages.selectExpr("genre", "explode(app_ids) AS app_id")
            .selectExpr(genre_and_total, "app_id")
            .distinct()
            .selectExpr("genre", "1 AS distinct_apps"),
            listings.sparkSession.sql("SELECT CAST(NULL AS BIGINT) AS genre"),
        ],
    )
    return aggregate(
        metrics,
        ["genre"],
        **{name: f"coalesce(sum({name}), 0)" for name in metrics.columns[1:]},
    )

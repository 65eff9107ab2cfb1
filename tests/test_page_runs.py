"""Tests that run-length encoded page ranges behave like the individual pages. All listings are synthetic."""

import random

from shelfwatch.operators.apple import crawl, runs
from shelfwatch.operators.relational import absent_from
from shelfwatch.session import checkpoint
from shelfwatch.sources import schemas
from tests.support import assert_same_rows, collect_rows, collect_sorted_values

PAGE_SCHEMA = "genre BIGINT, letter STRING, page_no BIGINT, has_next BOOLEAN"


def test_adjacent_runs_merge_and_repeated_page_only_updates_has_next(spark):
    def create_pages_df(*pages):
        return spark.createDataFrame([(1, "A", *page) for page in pages], PAGE_SCHEMA)

    initial_df = checkpoint(
        runs.build_blocks(
            create_pages_df((1, True), (2, False), (4, True), (7, False), (9, True))
        )
    )
    merged_df = runs.merge_pages(
        initial_df,
        create_pages_df((3, True), (2, True), (8, True), (9, False), (-1, True)),
    )
    assert collect_sorted_values(initial_df, "runs", "final_pages") == [
        ([(1, 2), (4, 4), (7, 7), (9, 9)], [2, 7])
    ]
    assert collect_sorted_values(merged_df, "runs", "final_pages") == [
        ([(-1, -1)], []),
        ([(1, 4), (7, 9)], [7, 9]),
    ]


def test_run_based_advance_matches_page_based_advance_across_blocks_and_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(runs, "BLOCK_BITS", 2)
    rng, all_pages = random.Random(5), {}
    start_positions = [
        (genre, "A", rng.choice([None, -3, 0, 1, 1, 4, 7, 30])) for genre in range(60)
    ]
    progress_df = spark.createDataFrame(
        start_positions, schemas.CATALOGUE_SCHEMAS["spider_progress"]
    )
    blocks_df = spark.createDataFrame([], runs.SCHEMA)
    for _ in range(3):
        page_numbers = [*range(-4, 20), -(2**63), 2**63 - 1]
        batch = {
            (genre, "A", page): rng.random() < 0.93
            for genre in range(62)
            for page in rng.sample(page_numbers, 13)
        }
        all_pages |= batch
        changed_df = runs.merge_pages(
            blocks_df,
            spark.createDataFrame(
                [(*page, has_next) for page, has_next in batch.items()], PAGE_SCHEMA
            ),
        )
        blocks_df = checkpoint(
            absent_from(blocks_df, changed_df, on=runs.BLOCK_KEY).unionByName(
                changed_df
            )
        )
        advanced_df = checkpoint(runs.advance(progress_df, blocks_df))
        expected_df = crawl.advance(
            progress_df,
            spark.createDataFrame(
                [(*page, has_next) for page, has_next in all_pages.items()], PAGE_SCHEMA
            ),
        )
        assert_same_rows(collect_rows(advanced_df), collect_rows(expected_df))
    for row in runs.with_pages_waiting(advanced_df, blocks_df).collect():
        later_pages = (
            []
            if row.page_reached is None
            else [page for page in all_pages if page[2] > row.page_reached]
        )
        assert row.pages_waiting == sum(genre == row.genre for genre, *_ in later_pages)


def test_gaps_end_at_first_page_without_next_link(spark, monkeypatch):
    monkeypatch.setattr(runs, "BLOCK_BITS", 2)
    pages = [
        (genre, "A", page, page not in (0, 12))
        for genre in (1, 2)
        for page in (0, 1, 3, 4, 5, 9, 12, 15)
    ]
    blocks_df = checkpoint(runs.build_blocks(spark.createDataFrame(pages, PAGE_SCHEMA)))
    progress_df = spark.createDataFrame(
        [(1, "A", 1), (2, "A", None)], schemas.CATALOGUE_SCHEMAS["spider_progress"]
    )
    gaps_df = runs.find_gaps(
        checkpoint(runs.advance(progress_df, blocks_df)), blocks_df
    )
    assert collect_sorted_values(gaps_df, *gaps_df.columns) == [
        (1, "A", 2, 2, True),
        (1, "A", 6, 8, False),
        (1, "A", 10, 11, False),
    ]

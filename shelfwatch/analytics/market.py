"""Market reports on the apps, developers and genres in the Play and Apple catalogues."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.analytics import features
from shelfwatch.functions import times
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.relational import aggregate, top_n_per_group, union
from shelfwatch.session import checkpoint

STALE_AFTER_DAYS = 730


def cross_store_matches(
    play_scraped_df: DataFrame, apple_scraped_df: DataFrame
) -> DataFrame:
    """Join listings on package id and bundle id, case-insensitively, to compare their prices and scores.

    Neither side is aggregated before the join, so adaptive query execution can split a skewed bundle id.
    """
    compared_cols = ("price", "currency", "score")
    play_df = select_valid(play_scraped_df, "play", *compared_cols, "released").alias(
        "play"
    )
    apple_df = select_valid(
        apple_scraped_df, "apple", *compared_cols, "released", "bundle_id"
    ).alias("apple")
    return play_df.join(
        apple_df, F.expr("lower(play.app_id) = lower(bundle_id)")
    ).selectExpr(
        "play.app_id AS play_app_id",
        "apple.app_id AS apple_app_id",
        "play.app_id = bundle_id AS same_case",
        *(
            f"{store}.{field} AS {store}_{field}"
            for store in ("play", "apple")
            for field in compared_cols
        ),
        "datediff(date(play.released), date(apple.released)) AS release_gap_days",
    )


def developer_portfolios(
    play_scraped_df: DataFrame, apple_scraped_df: DataFrame
) -> DataFrame:
    """Return one row per store and developer with its latest name, app and genre counts, and vote-weighted score."""

    def normalize_apps(
        scraped_df: DataFrame, store: str, genre_col: str, votes_col: str
    ) -> DataFrame:
        common_cols = ("developer", "price", "score", "updated")
        return (
            select_valid(
                scraped_df, store, *common_cols, "developer_id", genre_col, votes_col
            )
            .filter("developer_id IS NOT NULL")
            .selectExpr(
                f"'{store}' AS store",
                "string(developer_id) AS developer_id",
                f"string({genre_col}) AS genre",
                f"coalesce({votes_col}, 0) AS votes",
                f"IF(score IS NOT NULL AND {votes_col} > 0, {votes_col}, NULL) AS weight",
                "scraped_when",
                "scrape_id",
                *common_cols,
            )
        )

    play_df = normalize_apps(play_scraped_df, "play", "genre_id", "ratings")
    apple_df = normalize_apps(apple_scraped_df, "apple", "primary_genre_id", "reviews")
    return aggregate(
        play_df.unionByName(apple_df),
        ["store", "developer_id"],
        developer="max_by(developer, struct(scraped_when, scrape_id))",
        apps="count(*)",
        paid_apps="count_if(price > 0)",
        genres="count(DISTINCT genre)",
        votes="sum(votes)",
        mean_score="sum(score * weight) / sum(weight)",
        last_updated="max(updated)",
    )


def genre_concentration(play_scraped_df: DataFrame) -> DataFrame:
    """Compute each genre's Herfindahl-Hirschman index of developer installs, top-four share and top developer."""
    apps_df = select_valid(
        play_scraped_df, "play", "genre_id", "developer_id", "min_installs"
    ).filter("genre_id IS NOT NULL AND developer_id IS NOT NULL AND min_installs > 0")
    developers_df = checkpoint(
        aggregate(
            apps_df,
            ["genre_id", "developer_id"],
            apps="count(*)",
            installs="sum(min_installs)",
        )
    )
    genres_df = aggregate(
        developers_df,
        ["genre_id"],
        apps="sum(apps)",
        developers="count(*)",
        installs="sum(installs)",
        hhi="sum(pow(installs, 2)) / pow(sum(installs), 2)",
    )
    top_developers_df = aggregate(
        top_n_per_group(developers_df, ["genre_id"], "installs DESC, developer_id", 4),
        ["genre_id"],
        top_installs="sum(installs)",
        leader="min_by(developer_id, place)",
    )
    joined_df = genres_df.join(top_developers_df, "genre_id")
    return joined_df.selectExpr(
        *genres_df.columns, "top_installs / installs AS top4_share", "leader"
    )


def genre_top_apps(play_scraped_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the most installed available apps per genre, with their mean rating and share of one-star ratings."""
    star_counts = {
        stars: f"double(coalesce(histogram.`{stars}`, 0))" for stars in range(1, 6)
    }
    total_votes = " + ".join(star_counts.values())
    apps_df = select_valid(
        play_scraped_df,
        "play",
        "genre_id",
        "title",
        "available",
        "min_installs",
        "ratings",
        "histogram",
    ).filter("available AND genre_id IS NOT NULL AND min_installs IS NOT NULL")
    return top_n_per_group(
        apps_df,
        ["genre_id"],
        "min_installs DESC, coalesce(ratings, 0) DESC, app_id",
        count,
    ).selectExpr(
        "genre_id",
        "place",
        "app_id",
        "title",
        "min_installs",
        f"try_divide({' + '.join(f'{stars} * {votes}' for stars, votes in star_counts.items())}, {total_votes}) AS mean_stars",
        f"try_divide({star_counts[1]}, {total_votes}) AS one_star_share",
    )


def catalogue_rollup(
    play_scraped_df: DataFrame, apple_scraped_df: DataFrame
) -> DataFrame:
    """Count total, paid, stale and privacy-disclosing apps by store, genre and release year, with subtotals."""

    def flag_apps(
        scraped_df: DataFrame,
        store: str,
        genre_col: str,
        disclosure_col: str,
        disclosure_expr: str,
    ) -> DataFrame:
        return select_valid(
            scraped_df, store, genre_col, "released", "updated", "price", disclosure_col
        ).selectExpr(
            f"'{store}' AS store",
            f"coalesce(string({genre_col}), 'unknown') AS genre",
            "coalesce(string(year(released)), 'unknown') AS release_year",
            "price > 0 AS paid",
            f"updated < {times.from_epoch_seconds(f'scraped_when - {STALE_AFTER_DAYS * 86_400}')} AS stale",
            f"{disclosure_expr} AS disclosing",
        )

    dimensions = ["store", "genre", "release_year"]
    metrics = {
        "apps": "count(*)",
        **{
            f"{flag}_apps": f"count_if({flag})"
            for flag in ("paid", "stale", "disclosing")
        },
    }
    apps_df = union(
        [
            flag_apps(
                play_scraped_df,
                "play",
                "genre_id",
                "data_safety",
                "data_safety IS NOT NULL",
            ),
            flag_apps(
                apple_scraped_df,
                "apple",
                "primary_genre_id",
                features.PRIVACY_LABELS_COLUMN,
                features.HAS_PRIVACY_LABELS,
            ),
        ]
    )
    rollup_df = (
        aggregate(apps_df, dimensions, **metrics)
        .rollup(*dimensions)
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
    # Ensure a grand total row exists even when the catalogue is empty.
    zero_total_df = apps_df.sparkSession.sql("SELECT 0L AS apps")
    subtotals_df = aggregate(
        union([rollup_df, zero_total_df]),
        dimensions,
        **{name: f"coalesce(sum({name}), 0)" for name in metrics},
    )
    return subtotals_df.selectExpr(
        f"array_size(array_compact(array({', '.join(dimensions)}))) AS depth",
        *(f"coalesce({dimension}, 'all') AS {dimension}" for dimension in dimensions),
        *metrics,
    )


def compute_size_quantiles(
    apple_scraped_df: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Approximate download size quantiles per genre with mergeable sketches; rank error is at most apps / ``accuracy``."""
    apps_df = select_valid(
        apple_scraped_df, "apple", "primary_genre_id", "size"
    ).filter("primary_genre_id IS NOT NULL AND size > 0")
    quantiles = f"percentile_approx(size, array(0.5, 0.9, 0.99), {accuracy})"
    return aggregate(
        apps_df,
        ["primary_genre_id"],
        apps="count(*)",
        min_size="min(size)",
        max_size="max(size)",
        **{
            name: f"{quantiles}[{index}]"
            for index, name in enumerate(("p50", "p90", "p99"))
        },
    )

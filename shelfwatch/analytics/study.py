"""A combined table of both stores' apps for statistical analysis, built only from the exports."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.analytics import features
from shelfwatch.functions import sql, times
from shelfwatch.operators import graph
from shelfwatch.operators.relational import (
    aggregate,
    salted_join,
    union,
    with_group_totals,
)
from shelfwatch.sources.staging import stage

# Per-store SQL expressions that map export columns to the common schema.
_STORE_COLUMN_MAPPINGS = {
    "play": {
        "genre": "genre_id",
        "votes": "ratings",
        "categories": f"IF(data_safety IS NULL, NULL, sort_array({features.safety_categories()}))",
        "package": "lower(app_id)",
        "listed": "array_distinct(similar)",
    },
    "apple": {
        "genre": "string(primary_genre_id)",
        "votes": "reviews",
        "categories": f"IF({features.HAS_PRIVACY_LABELS}, sort_array({features.label_categories()}), NULL)",
        "package": "lower(bundle_id)",
    },
}


def _to_common_schema(export_df: DataFrame, store: str) -> DataFrame:
    return export_df.selectExpr(
        f"'{store}' AS store",
        "string(app_id) AS app_id",
        "string(developer_id) AS developer_id",
        "price",
        "currency",
        "score",
        f"{times.from_epoch_seconds(times.to_epoch_seconds('released'))} AS released",
        *sql.aliased(_STORE_COLUMN_MAPPINGS[store]),
    )


def _compute_play_metrics(play_df: DataFrame, prices_df: DataFrame) -> DataFrame:
    """Compute each Play app's price row count and competitor metrics.

    Competitors (``rivals``) are the other exported apps that it lists as similar or that list it as similar.
    """
    edges_df = graph.to_undirected(
        play_df.selectExpr("app_id AS source", "explode(listed) AS target")
    )
    category_counts_df = play_df.selectExpr(
        "app_id AS target", "array_size(categories) AS declared"
    )
    competitors_df = salted_join(
        stage(edges_df).selectExpr(graph.BIDIRECTIONAL_EDGES),
        category_counts_df,
        ["target"],
        "source",
    )
    return aggregate(
        union(
            [
                competitors_df.withColumnRenamed("source", "app_id"),
                prices_df.selectExpr("app_id", "true AS priced"),
            ]
        ),
        ["app_id"],
        store="'play'",
        price_rows="count(priced)",
        rivals="count(target)",
        rival_categories="avg(declared)",
    )


def build_app_table(
    play_export_df: DataFrame, apple_export_df: DataFrame, price_export_df: DataFrame
) -> DataFrame:
    """Build one row per exported app, with price, rating, declared data, developer size and competitor metrics.

    ``score`` is null for apps with no votes, and ``categories`` is null for apps with no privacy disclosure. ``twins``
    counts listings of the same package in the other store. Per-country prices and competitors are available only for
    Play. Skew on developer, package or frequently listed app is handled by spreading each of these keys across tasks.
    """
    apps_df = stage(
        union(
            [
                _to_common_schema(play_export_df, "play"),
                _to_common_schema(apple_export_df, "apple"),
            ]
        )
    )
    keyed_df = apps_df.selectExpr(
        "* EXCEPT (listed)",
        "struct(package) AS product",
        "struct(store, developer_id) AS maker",
    )
    listing_counts_df = with_group_totals(
        keyed_df,
        "product",
        "app_id",
        listings="count(*)",
        in_play="count_if(store = 'play')",
    )
    portfolio_counts_df = with_group_totals(
        stage(listing_counts_df), "maker", "app_id", portfolio="count(*)"
    )
    play_metrics_df = _compute_play_metrics(
        apps_df.filter("store = 'play'"), price_export_df
    )
    return portfolio_counts_df.join(
        play_metrics_df, ["store", "app_id"], "left"
    ).selectExpr(
        *(
            "store",
            "app_id",
            "developer_id",
            "genre",
            "price",
            "currency",
            "released",
            "votes",
        ),
        "IF(votes > 0, score, NULL) AS score",
        "categories",
        "CASE WHEN package IS NULL THEN 0 WHEN store = 'play' THEN listings - in_play ELSE in_play END AS twins",
        "nvl2(developer_id, portfolio, NULL) AS developer_apps",
        *(
            f"IF(store = 'play', nvl({count_col}, 0), NULL) AS {count_col}"
            for count_col in ("price_rows", "rivals")
        ),
        "rival_categories",
    )

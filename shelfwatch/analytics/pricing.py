"""Cross-country comparisons of the stored prices of paid Play apps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.play.prices import IS_PAID
from shelfwatch.operators.relational import aggregate, with_position
from shelfwatch.session import checkpoint
from shelfwatch.settings import DEFAULT_MARKETS, Markets


def compute_exact_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreaker_col: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values.

    Spark's built-in median buffers a whole group in one task. Instead, this numbers all rows with a distributed sort
    and looks up each group's one or two middle positions. ``tiebreaker_col`` spreads equal values across partitions.
    """
    sort_cols = (*keys, value_col, tiebreaker_col)
    ranked_df = with_position(
        df.filter(f"{value_col} IS NOT NULL").select(*sort_cols), *sort_cols
    )
    bounds_df = aggregate(ranked_df, keys, ends="min(position) + max(position)")
    midpoints_df = bounds_df.selectExpr(
        "explode(array(ends DIV 2, (ends + 1) DIV 2)) AS position"
    )
    return aggregate(
        ranked_df.join(midpoints_df, "position", "left_semi"),
        keys,
        median=f"avg({value_col})",
    )


def compute_country_price_levels(
    prices_df: DataFrame, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Compute the median ratio of list price to home list price, and discount statistics, per country and currency."""
    valid_df = prices_df.filter(
        "country = lower(country) AND currency <> '' AND price >= 0"
    ).selectExpr(
        "app_id",
        "country",
        "currency",
        "greatest(price, original_price) AS list_price",
        "IF(original_price > price, 1 - price / original_price, NULL) AS discount",
    )
    home_prices_df = valid_df.filter(
        f"country = {sql.literal(markets.home_country)} AND list_price > 0"
    )
    joined_df = valid_df.join(
        home_prices_df.selectExpr("app_id", "list_price AS home_price"),
        "app_id",
        "left",
    )
    ratios_df = checkpoint(
        joined_df.selectExpr(
            "*", "IF(list_price > 0, list_price / home_price, NULL) AS ratio"
        )
    )
    keys = ["country", "currency"]
    return (
        aggregate(
            ratios_df,
            keys,
            apps="count(*)",
            on_sale="count(discount)",
            compared="count(ratio)",
            mean_discount="avg(discount)",
        )
        .join(compute_exact_medians(ratios_df, keys, "ratio", "app_id"), keys, "left")
        .selectExpr(
            *keys,
            "apps",
            "on_sale",
            "compared",
            "median AS median_ratio",
            "mean_discount",
        )
    )


def pivot_prices_by_country(
    play_scraped_df: DataFrame, prices_df: DataFrame, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Return one row per paid app with a price column per country and an array of the countries missing a price."""
    pivot_cols = {
        f"price_{country}": sql.literal(country) for country in markets.countries
    }
    pivoted_df = aggregate(
        prices_df,
        ["app_id"],
        **{
            name: f"max(price) FILTER (WHERE country = {country})"
            for name, country in pivot_cols.items()
        },
    )
    missing_expr = sql.array(
        f"IF(`{name}` IS NULL, {country}, NULL)" for name, country in pivot_cols.items()
    )
    paid_apps_df = (
        select_valid(play_scraped_df, "play", "price", "original_price")
        .filter(IS_PAID)
        .select("app_id")
    )
    return paid_apps_df.join(pivoted_df, "app_id", "left").selectExpr(
        "*", f"array_compact({missing_expr}) AS missing_countries"
    )

"""Regression of app installs on business model and data collection practices."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from shelfwatch.analytics import features
from shelfwatch.functions import sql
from shelfwatch.operators.documents import select_valid
from shelfwatch.operators.play.prices import IS_PAID

TERMS = {
    "intercept": "1",
    "paid": IS_PAID,
    "ad_supported": "ad_supported IS TRUE",
    "in_app_purchases": "in_app_purchases IS TRUE",
    "categories_collected": f"array_size({features.COLLECTED_CATEGORIES})",
}
_FIELDS = (
    "min_installs",
    "price",
    "original_price",
    "ad_supported",
    "in_app_purchases",
    "data_safety",
)


def _invert_matrix(matrix: list[list[int]]) -> list[list[Fraction]] | None:
    """Return the inverse, or None if singular. Exact arithmetic detects collinearity without a numeric tolerance."""
    size = len(matrix)
    rows = [
        [Fraction(value) for value in (*row, *(int(i == j) for j in range(size)))]
        for i, row in enumerate(matrix)
    ]
    for column in range(size):
        rows[column:] = sorted(rows[column:], key=lambda row: row[column] == 0)
        if rows[column][column] == 0:
            return None
        pivot_row = [value / rows[column][column] for value in rows[column]]
        rows = [
            [
                value - row[column] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[column] = pivot_row
    return [row[size:] for row in rows]


def fit(play_scraped: DataFrame) -> DataFrame:
    """Fit an OLS regression of log10(1 + installs) on ``TERMS``, returning a coefficient and standard error per term.

    The normal equations are aggregated in a single pass, collecting 31 values regardless of catalogue size.
    """
    apps = (
        select_valid(play_scraped, "play", *_FIELDS)
        .filter("data_safety IS NOT NULL")
        .filter("min_installs >= 0")
        .selectExpr(
            "log10(1D + min_installs) AS y",
            *(f"bigint({expr}) AS {term}" for term, expr in TERMS.items()),
        )
    )
    gram, moments, sum_y_squared = apps.selectExpr(
        sql.array(
            sql.array(f"coalesce(sum({left} * {right}), 0)" for right in TERMS)
            for left in TERMS
        ),
        sql.array(f"sum({term} * y)" for term in TERMS),
        "sum(y * y)",
    ).first()
    num_apps = gram[0][0]
    rows = [{"term": term, "apps": num_apps} for term in TERMS]
    inverse = _invert_matrix(gram) if num_apps > len(TERMS) else None
    if inverse:
        coefficients = [
            sum(weight * Fraction(moment) for weight, moment in zip(row, moments))
            for row in inverse
        ]
        rss = max(
            sum_y_squared
            - sum(
                coefficient * moment
                for coefficient, moment in zip(coefficients, moments)
            ),
            0,
        )
        for index, row in enumerate(rows):
            row["coefficient"] = float(coefficients[index])
            row["std_error"] = math.sqrt(
                rss / (num_apps - len(TERMS)) * inverse[index][index]
            )
    schema = "ARRAY<STRUCT<term: STRING, coefficient: DOUBLE, std_error: DOUBLE, apps: BIGINT>>"
    return play_scraped.sparkSession.sql(f"SELECT inline({sql.constant(rows, schema)})")

"""Whitespace trimming and app id validation for both stores."""

from __future__ import annotations

from pyspark.sql import SparkSession

from shelfwatch.functions.sql import literal

# Possessive quantifiers and the lookbehind keep matching linear and avoid stack overflows on very long lines.
OUTER_WHITE_SPACE = r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z"
DECIMAL_INTEGER = r"\A[+-]?[0-9]++\z"

# Two or more dot-separated segments [a-z][a-z0-9_]* after lowercasing; the Kelvin sign lowercases to "k".
ANDROID_APP_ID = (
    r"(?i)\A[a-z\u212A][a-z\u212A0-9_]*+(?:\.[a-z\u212A][a-z\u212A0-9_]*+)++\z"
)

ANDROID_ID_FUNCTION = "valid_android_app_id"


def trim_whitespace(text: str) -> str:
    """Strip Unicode whitespace from both ends; a byte-order mark does not count as whitespace."""
    return f"regexp_replace({text}, {literal(OUTER_WHITE_SPACE)}, '')"


def decimal_integer(text: str) -> str:
    """Parse an optional sign and ASCII digits as a BIGINT; return null for any other input or on overflow."""
    return f"try_cast(regexp_extract({text}, {literal(DECIMAL_INTEGER)}, 0) AS BIGINT)"


def is_android_id(text: str) -> str:
    """Check whether ``text`` consists of two or more dot-separated identifiers, ignoring case."""
    return f"({text} RLIKE {literal(ANDROID_APP_ID)})"


def register_sql_functions(spark: SparkSession) -> None:
    """Register ``valid_android_app_id(text)`` as a SQL function, which Spark inlines like a built-in."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {ANDROID_ID_FUNCTION}(candidate STRING) RETURNS BOOLEAN "
        f"RETURN {is_android_id('candidate')}"
    )

"""Data quality checks for the unique key, foreign key, not-null and value constraints that Parquet cannot enforce."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql
from shelfwatch.functions.text import is_android_id
from shelfwatch.operators.relational import aggregate, union, with_group_totals
from shelfwatch.session import checkpoint
from shelfwatch.sources.staging import stage


@dataclass(frozen=True)
class Constraints:
    """The constraints on one table. Tables with the same ``scope`` describe the same apps.

    ``checks`` maps a rule name to a SQL predicate that is true for a violating row. ``relations`` lists the rules
    from ``RELATION_CHECKS`` that apply.
    """

    scope: str
    key: tuple[str, ...] = ("app_id",)
    nullable: tuple[str, ...] = ()
    checks: Mapping[str, str] = field(default_factory=dict)
    relations: tuple[str, ...] = ()

    @property
    def rules(self) -> tuple[str, ...]:
        return ("not_null", "unique_key", *self.checks, *self.relations)


# Cross-table rules. Each predicate is true when the row's app violates the rule.
RELATION_CHECKS = {"known_app": "NOT is_known", "one_outcome": "is_scraped"}

CONSTRAINTS = {
    "play_apps": Constraints(
        "play", checks={"valid_id": f"NOT {is_android_id('app_id')}"}
    ),
    "play_scraped": Constraints("play", relations=("known_app",)),
    "play_not_found": Constraints("play", relations=("known_app", "one_outcome")),
    "play_prices": Constraints(
        "play",
        key=("app_id", "country"),
        nullable=("original_price",),
        checks={
            "lower_country": "country <> lower(country)",
            "price_not_negative": "price < 0",
        },
        relations=("known_app",),
    ),
    "apple_apps": Constraints("apple"),
    "apple_scraped": Constraints("apple", relations=("known_app",)),
    "apple_not_found": Constraints("apple", relations=("known_app", "one_outcome")),
    "spider_progress": Constraints(
        "crawl", key=("genre", "letter"), nullable=("page_reached",)
    ),
}


def _explode_violations(conditions: Mapping[str, str]) -> str:
    """Build an expression that emits one row per rule whose violation condition is true."""
    rule_names = sql.array(
        f"IF({condition}, {sql.literal(rule)}, NULL)"
        for rule, condition in conditions.items()
    )
    return f"explode(array_compact({rule_names})) AS rule_name"


def _row_to_json(df: DataFrame) -> str:
    """Build an expression that serializes a row to JSON, excluding the ``doc`` column."""
    columns = ", ".join(column for column in df.columns if column != "doc")
    return f"{jv.to_json_document(f'struct({columns})')} AS record"


def _find_row_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Find row-level violations. The filter is pushed down to the scan, which can skip row groups with no nulls."""
    constraints = CONSTRAINTS[table_name]
    has_null = " OR ".join(
        f"{column} IS NULL"
        for column in df.columns
        if column not in constraints.nullable
    )
    conditions = {"not_null": has_null, **constraints.checks}
    invalid_df = df.filter(" OR ".join(conditions.values()))
    return invalid_df.selectExpr(
        f"'{table_name}' AS table_name",
        _explode_violations(conditions),
        _row_to_json(df),
        "1L AS row_count",
    )


def _normalize_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Project a table to a common schema: ``subject`` is the app or genre, and ``detail`` is the secondary key."""
    subject_column, *detail_columns = CONSTRAINTS[table_name].key
    return df.selectExpr(
        f"'{table_name}' AS table_name",
        f"concat_ws(':', '{CONSTRAINTS[table_name].scope}', string({subject_column})) AS subject",
        f"string({detail_columns[0] if detail_columns else 'NULL'}) AS detail",
        _row_to_json(df),
    )


def _find_violation_candidates(rows_df: DataFrame) -> DataFrame:
    """Find the subjects that have a duplicate key or violate a cross-table rule, reading only the key columns."""
    subjects_df = aggregate(
        aggregate(rows_df, ["subject", "table_name", "detail"], copies="count(*)"),
        ["subject"],
        repeats="bool_or(copies > 1)",
        is_known="bool_or(endswith(table_name, '_apps'))",
        is_scraped="bool_or(endswith(table_name, '_scraped'))",
        **{rule: f"bool_or({_rule_applies(rule)})" for rule in RELATION_CHECKS},
    )
    violates_relation = " OR ".join(
        f"{rule} AND {condition}" for rule, condition in RELATION_CHECKS.items()
    )
    return subjects_df.filter(f"repeats OR {violates_relation}").select(
        "subject", "is_known", "is_scraped"
    )


def _rule_applies(rule: str) -> str:
    return f"table_name IN ({sql.literals(name for name in CONSTRAINTS if rule in CONSTRAINTS[name].relations)})"


def violations(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each violating row as a JSON ``record`` with its table and rule. ``row_count`` counts identical rows.

    Among rows with the same key, all but the one whose ``record`` sorts first are reported as duplicates.
    """
    rows_df = union(_normalize_keys(name, df) for name, df in tables.items())
    rows_df = rows_df.join(
        stage(_find_violation_candidates(rows_df)), "subject"
    ).selectExpr("*", "struct(table_name, subject, detail) AS key")
    rows_df = checkpoint(aggregate(rows_df, rows_df.columns, copies="count(*)"))
    duplicates_df = with_group_totals(
        rows_df, "key", "record", kept="min(record)"
    ).selectExpr(
        "table_name",
        "'unique_key' AS rule_name",
        "record",
        "copies - int(record = kept) AS row_count",
    )
    relation_conditions = {
        rule: f"{condition} AND {_rule_applies(rule)}"
        for rule, condition in RELATION_CHECKS.items()
    }
    relation_violations_df = rows_df.selectExpr(
        "table_name",
        _explode_violations(relation_conditions),
        "record",
        "copies AS row_count",
    )
    row_violation_dfs = (_find_row_violations(name, df) for name, df in tables.items())
    return union(
        [
            *row_violation_dfs,
            duplicates_df.filter("row_count > 0"),
            relation_violations_df,
        ]
    )


def summary(tables: Mapping[str, DataFrame], violations_df: DataFrame) -> DataFrame:
    """Return the number of rows checked and violations found per table and rule, including rules that passed."""

    def count_checked_rows(table_name: str) -> DataFrame:
        rules = f"explode(array({sql.literals(CONSTRAINTS[table_name].rules)})) AS rule_name"
        return (
            tables[table_name]
            .selectExpr("count(*) AS checked")
            .selectExpr(f"'{table_name}' AS table_name", rules, "checked")
        )

    counts_df = aggregate(
        violations_df, ["table_name", "rule_name"], violations="sum(row_count)"
    )
    return (
        union(map(count_checked_rows, tables))
        .join(counts_df, ["table_name", "rule_name"], "left")
        .fillna(0, ["violations"])
    )


def find_orphans(
    store: str,
    known_df: DataFrame,
    scraped_df: DataFrame,
    not_found_df: DataFrame,
    prices_df: DataFrame | None = None,
) -> DataFrame:
    """Find apps that have stored rows but are missing from the known apps. ``registered`` flags those that can be added."""
    tables = {
        "known": known_df,
        "scraped": scraped_df,
        "not_found": not_found_df,
        "prices": prices_df,
    }
    references_df = union(
        df.selectExpr("app_id", f"'{name}' AS source")
        for name, df in tables.items()
        if df is not None
    )
    apps_df = aggregate(
        references_df,
        ["app_id"],
        is_known="bool_or(source = 'known')",
        in_scraped="bool_or(source = 'scraped')",
        in_not_found="bool_or(source = 'not_found')",
        price_rows="count_if(source = 'prices')",
        registered=is_android_id("app_id") if store == "play" else "true",
    )
    return apps_df.filter("NOT is_known").drop("is_known")

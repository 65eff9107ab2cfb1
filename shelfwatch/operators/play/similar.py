"""Parse the list of recommended apps from a similar-apps payload."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql
from shelfwatch.functions.positional import NUMBER, TEXT, Field, RecordLayout
from shelfwatch.functions.text import is_android_id
from shelfwatch.operators.play import envelopes, sections
from shelfwatch.operators.play.details import MICROS

# Path to the list in the payload, and to each field within a list member.
SIMILAR_LIST_PATH = "1.1.1.21.0"
MEMBER_LAYOUT = RecordLayout(
    [
        Field("app_id", "0.0", TEXT, required=True),
        Field("title", "3", TEXT, required=True),
        Field("developer", "14", TEXT, required=True),
        Field("score", "4.1", NUMBER),
        Field("score_text", "4.0", TEXT),
        Field("price", "8.1.0.0", MICROS),
        Field("currency", "8.1.0.1", TEXT),
    ]
)


def _locate_members(envelope: str) -> str:
    """Extract each member's raw values. The result is empty if the list is missing and null if it is not an array."""

    def locate_in_list(node: str) -> str:
        located = sql.transform(
            jv.items(node),
            lambda member: MEMBER_LAYOUT.locate(member, f"{envelope}.keyed"),
        )
        return f"IF({jv.is_null(node)}, array(), {located})"

    return sql.let(envelopes.payload_at(envelope, SIMILAR_LIST_PATH), locate_in_list)


def _validation_errors(members: str) -> str:
    def validate_member(member: str, index: str) -> str:
        return sql.transform(
            MEMBER_LAYOUT.faults(member),
            lambda error: sql.struct(
                {
                    "path": f"concat('{SIMILAR_LIST_PATH}.', {index}, '.', {error}.path)",
                    "problem": f"{error}.problem",
                }
            ),
        )

    not_a_list_error = sql.struct(
        {"path": f"'{SIMILAR_LIST_PATH}'", "problem": "'not_a_list'"}
    )
    return f"coalesce(flatten(transform({members}, {sql.lambda_expr(validate_member, 2)})), array({not_a_list_error}))"


SECTION = sections.Section(
    "similar",
    _locate_members,
    _validation_errors,
    lambda members: {
        "similar": sql.transform(
            members, lambda member: sql.struct(MEMBER_LAYOUT.values(member))
        )
    },
    lambda errors: f"array_contains({errors}.problem, 'not_a_list')",
)


def extract_member_ids(members: str) -> str:
    """Build an expression for the app ids of the located members, without parsing their other fields."""
    return sql.transform(members, lambda member: MEMBER_LAYOUT.values(member)["app_id"])


def filter_valid_ids(member_ids: str) -> str:
    """Build an expression for the distinct, valid Android ids, which can be added to the known apps."""
    return sql.keep(f"array_distinct({member_ids})", is_android_id)


def extract_similar_apps(extracted_df: DataFrame) -> DataFrame:
    """Return one row per similar app in each valid list, with its position in the list."""
    return (
        sections.get_valid_records(extracted_df, "app_id", "similar")
        .selectExpr(
            "response_id", "app_id", "posexplode(similar) AS (member_no, member)"
        )
        .selectExpr(
            "response_id",
            "member_no",
            "app_id",
            "member.app_id AS similar_app_id",
            *(f"member.{field.name}" for field in MEMBER_LAYOUT.fields[1:]),
        )
    )

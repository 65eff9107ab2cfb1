"""Parse the permission tree of a details payload.

The tree is an array of blocks, each an array of entries. A four-element entry is a group with its
permissions, a two-element entry is an ungrouped permission, and an empty entry is padding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql
from shelfwatch.functions.positional import (
    FieldType,
    get_path_per_element,
    is_null_or_array_of,
    lenient_text,
)
from shelfwatch.operators.play import envelopes

PATH = "1.2.74.2"
DEFAULT_GROUP = "Other"


def _validation_error(tree: str) -> str:
    def is_valid_block(block: str) -> str:
        return is_null_or_array_of(
            block, lambda entry: f"array_size({jv.items(entry)}) IN (0, 2, 4)"
        )

    return f"IF({is_null_or_array_of(tree, is_valid_block)}, NULL, 'bad_permissions')"


def _permission_struct(group: str, permission: str) -> str:
    return sql.struct(
        {
            "group": f"coalesce({group}, '')",
            "permission": f"coalesce({lenient_text(permission)}, '')",
        }
    )


def _parse_permission_entry(entry: str) -> str:
    def parse_group(names: str) -> str:
        pairs = sql.transform(
            names, lambda name: _permission_struct(lenient_text(f"{entry}[0]"), name)
        )
        return f"IF({sql.every(names, jv.is_text)}, {pairs}, NULL)"

    return f"""CASE array_size({entry})
        WHEN 4 THEN {sql.let(get_path_per_element(f"{entry}[2]", "1"), parse_group)}
        WHEN 2 THEN array({_permission_struct(sql.literal(DEFAULT_GROUP), f"{entry}[1]")})
    END"""


def _pairs(tree: str) -> str:
    entries = (
        f"flatten(array_compact(try_cast({tree} AS ARRAY<ARRAY<ARRAY<VARIANT>>>)))"
    )
    return sql.null_if_empty(sql.flat_map(entries, _parse_permission_entry))


PERMISSIONS = FieldType(_validation_error, _pairs)


def extract_permissions(responses: DataFrame) -> DataFrame:
    """Return one row per permission, in payload order, for each details payload with a valid permission tree."""
    trees = envelopes.extract_section(
        responses, "details", tree=lambda envelope: envelopes.payload_at(envelope, PATH)
    )
    pairs = trees.filter(f"{_validation_error('tree')} IS NULL").selectExpr(
        "response_id", "app_id", f"{_pairs('tree')} AS pairs"
    )
    return (
        envelopes.deduplicate_responses(pairs)
        .selectExpr(
            "response_id", "app_id", "posexplode(pairs) AS (permission_no, pair)"
        )
        .selectExpr(
            "response_id",
            "permission_no",
            "app_id",
            "pair.group AS permission_group",
            "pair.permission",
        )
    )

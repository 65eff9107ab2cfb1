"""Parse keyed JSON against a declared schema, ignoring unknown keys and detecting type mismatches at any depth.

A schema (``Shape``) is a ``Leaf``, a one-element list (an array of that schema) or a dict (an object). ``from_json``
validates numbers, booleans and nesting itself but accepts any value as a string, so strings are parsed as VARIANT
and validated afterwards.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from typing import Union

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql, times
from shelfwatch.functions.sql import Expression
from shelfwatch.functions.text import decimal_integer


@dataclass(frozen=True)
class Leaf:
    """A scalar of ``data_type``. If ``read`` is set, it is parsed as VARIANT and validated by ``fits``."""

    data_type: str
    read: Expression | None = None
    fits: Expression | None = None


Shape = Union[Leaf, list["Shape"], dict[str, "Shape"]]


def _string_encoded_leaf(
    data_type: str, convert: Expression, nullable: bool = True
) -> Leaf:
    def read_value(value: str) -> str:
        return convert(jv.as_text(value))

    def is_valid(value: str) -> str:
        convertible = f"{jv.is_text(value)} AND {read_value(value)} IS NOT NULL"
        return (
            f"({jv.is_null(value)} OR {convertible})"
            if nullable
            else f"({convertible})"
        )

    return Leaf(data_type, read_value, is_valid)


INT = Leaf("INT")
BIGINT = Leaf("BIGINT")
DOUBLE = Leaf("DOUBLE")
BOOLEAN = Leaf("BOOLEAN")
STRING = Leaf("STRING", jv.as_text, jv.is_text_or_null)
STRING_OR_EMPTY = Leaf(
    "STRING", lambda value: f"coalesce({jv.as_text(value)}, '')", jv.is_text_or_null
)
UNCHECKED_STRING = Leaf("STRING", jv.text_only)
TIME = _string_encoded_leaf("TIMESTAMP_NTZ", times.from_rfc_3339)
QUOTED_BIGINT = _string_encoded_leaf("BIGINT", decimal_integer)
REQUIRED_QUOTED_BIGINT = _string_encoded_leaf("BIGINT", decimal_integer, nullable=False)


def data_type(schema: Shape, parsed: bool = False) -> str:
    """Return the Spark type produced by ``read``, or by ``parse`` if ``parsed`` is set."""
    if isinstance(schema, dict):
        return f"STRUCT<{', '.join(f'`{key}`: {data_type(child, parsed)}' for key, child in schema.items())}>"
    if isinstance(schema, list):
        return f"ARRAY<{data_type(schema[0], parsed)}>"
    return "VARIANT" if parsed and schema.read else schema.data_type


def parse(text: str, schema: Shape) -> str:
    """Parse ``text`` into the intermediate form used by ``matches_schema`` and ``read``."""
    return jv.parse_as(text, data_type(schema, parsed=True))


def matches_schema(parsed: str, schema: Shape) -> str:
    """Check that the input was a single JSON value whose declared fields are missing, null or correctly typed."""
    return f"({parsed} IS NOT NULL AND {_leaves_match_schema(parsed, schema)})"


def _leaves_match_schema(value: str, schema: Shape) -> str:
    if isinstance(schema, Leaf):
        return schema.fits(value) if schema.fits else "true"
    if isinstance(schema, list):
        return sql.every(value, lambda item: _leaves_match_schema(item, schema[0]))
    checks = []
    leaves_by_validator = defaultdict(list)
    for key, child in schema.items():
        if not isinstance(child, Leaf):
            checks.append(_leaves_match_schema(f"{value}.`{key}`", child))
        elif child.fits:
            leaves_by_validator[child.fits].append(f"{value}.`{key}`")
    for validator, leaves in leaves_by_validator.items():
        checks.extend(
            map(validator, leaves)
            if len(leaves) < 3
            else [sql.every(sql.array(leaves), validator)]
        )
    return " AND ".join(checks) or "true"


def read(value: str, schema: Shape) -> str:
    """Convert a parsed value to its target types, keeping null and empty distinct at every level."""
    if data_type(schema) == data_type(schema, parsed=True):
        return value
    if isinstance(schema, Leaf):
        return schema.read(value)
    if isinstance(schema, list):
        return sql.transform(value, lambda item: read(item, schema[0]))
    return f"IF({value} IS NULL, NULL, {sql.struct(read_fields(value, schema))})"


def read_fields(value: str, schema: dict[str, Shape]) -> dict[str, str]:
    """Apply ``read`` to each field of a parsed object and return the expressions by key."""
    return {key: read(f"{value}.`{key}`", child) for key, child in schema.items()}

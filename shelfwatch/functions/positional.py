"""Extract typed fields from positional JSON by dotted path, reporting validation errors instead of coercing.

A path step such as ``72`` is either an array index or an object key. ``#`` collects the rest of the path from
each array element that contains it. A record is described by a ``RecordLayout`` of ``Field`` definitions, so
adapting to a change in the store's format means editing one definition.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from typing import Literal

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql, times
from shelfwatch.functions.sql import Expression


def _join_path(prefix: str, suffix: str) -> str:
    return f"{prefix}.{suffix}".strip(".")


def _lookup_array_path(node: str, steps: Iterable[str]) -> str:
    indexes = "".join(f"[{int(step)}]" for step in steps)
    return f"try_variant_get({node}, '${indexes}')"


def _walk_object_path(node: str, steps: str) -> str:
    def get_child(parent: str, step: str) -> str:
        by_index = f"try_variant_get({parent}, concat('$[', {step}, ']'))"
        return f"coalesce({by_index}, try_variant_get({parent}, concat('$.', {step})))"

    return f"aggregate({steps}, {node}, {sql.lambda_expr(get_child, 2)})"


def get_path(node: str, path: str, has_objects: str = "true") -> str:
    """Return the VARIANT at ``path`` relative to ``node``, or SQL null if it is missing.

    An array-only path takes a single lookup. The slower step-by-step traversal runs only if that finds nothing and
    the SQL condition ``has_objects`` holds. That condition must be true whenever the JSON contains an object.
    """
    prefix, wildcard, suffix = (part.strip(".") for part in path.partition("#"))
    if wildcard:
        return f"CAST({get_path_per_element(get_path(node, prefix, has_objects), suffix, has_objects)} AS VARIANT)"
    if not prefix:
        return node
    steps = prefix.split(".")
    if len(steps) == 1:
        return f"coalesce({_lookup_array_path(node, steps)}, try_variant_get({node}, '$.{prefix}'))"
    fallback = _walk_object_path(node, f"array({sql.literals(steps)})")
    return f"coalesce({_lookup_array_path(node, steps)}, IF({has_objects}, {fallback}, NULL))"


def get_path_per_element(node: str, path: str, has_objects: str = "true") -> str:
    """Collect the value at ``path``, even a JSON null, from each element that has it; SQL null for a non-array."""
    values = sql.transform(
        jv.items(node), lambda element: get_path(element, path, has_objects)
    )
    return f"array_compact({values})"


@dataclass(frozen=True)
class FieldType:
    """Validation and conversion for a VARIANT: ``value`` is valid only if the error code from ``problem`` is null."""

    problem: Expression
    value: Expression


def _make_type_check(predicate: Expression) -> Expression:
    return lambda node: f"IF({predicate(node)}, NULL, 'wrong_type')"


def _cast_integer(node: str) -> str:
    return f"try_cast({node} AS BIGINT)"


def _integer_error(node: str) -> str:
    """Return the error code for an invalid integer, or null if it is valid.

    ``5.0`` and ``1e3`` count as integers. The double 2^63 is out of range by one, although it casts to the max BIGINT.
    """
    return f"""CASE
        WHEN {jv.is_of_type_or_null(node, "BIGINT")} THEN NULL
        WHEN NOT {jv.is_number_or_null(node)} THEN 'wrong_type'
        WHEN nanvl(try_cast({node} AS DOUBLE) % 1, 0D) <> 0 THEN 'not_integer'
        WHEN {_cast_integer(f"try_cast({node} AS DECIMAL(20, 0))")} IS NULL THEN 'out_of_range'
    END"""


def _is_valid_epoch_seconds(node: str) -> str:
    return f"{_cast_integer(node)} >= {times.MIN_EPOCH_SECONDS} AND {_cast_integer(node)} <= {times.MAX_EPOCH_SECONDS}"


def _remove_nul_chars(text: str) -> str:
    return f"replace({text}, char(0), '')"


def lenient_text(node: str) -> str:
    """Read a string like ``TEXT`` does, but return null instead of a validation error for other types."""
    return _remove_nul_chars(jv.text_only(node))


TEXT = FieldType(
    _make_type_check(jv.is_text_or_null),
    lambda node: _remove_nul_chars(jv.as_text(node)),
)
NUMBER = FieldType(
    _make_type_check(jv.is_number_or_null), lambda node: f"try_cast({node} AS DOUBLE)"
)
BOOLEAN = FieldType(
    _make_type_check(jv.is_boolean_or_null), lambda node: f"try_cast({node} AS BOOLEAN)"
)
INTEGER = FieldType(_integer_error, _cast_integer)
TIME = FieldType(
    lambda node: f"coalesce({_integer_error(node)}, IF(NOT ({_is_valid_epoch_seconds(node)}), 'out_of_range', NULL))",
    lambda node: times.from_epoch_seconds(
        f"IF({_is_valid_epoch_seconds(node)}, {_cast_integer(node)}, NULL)"
    ),
)
PRESENCE = FieldType(
    lambda node: "CAST(NULL AS STRING)", lambda node: f"(NOT {jv.is_null(node)})"
)
RAW_JSON = FieldType(
    lambda node: "CAST(NULL AS STRING)", lambda node: f"to_json({node})"
)


def list_of(
    element_type: FieldType, nulls: Literal["reject", "skip", "keep"] = "reject"
) -> FieldType:
    """Build the field type for an array of ``element_type``; ``nulls`` controls how null elements are handled."""

    def is_valid_element(item: str) -> str:
        is_valid = f"{element_type.problem(item)} IS NULL"
        return (
            f"{is_valid} AND NOT {jv.is_null(item)}" if nulls == "reject" else is_valid
        )

    def read_elements(node: str) -> str:
        values = sql.transform(jv.items(node), element_type.value)
        return f"array_compact({values})" if nulls == "skip" else values

    return FieldType(
        _make_type_check(lambda node: is_null_or_array_of(node, is_valid_element)),
        read_elements,
    )


def is_null_or_array_of(node: str, predicate: Expression) -> str:
    """Check whether a VARIANT is missing, null, or an array whose elements all satisfy ``predicate``."""
    all_match = f"forall({jv.items(node)}, {sql.lambda_expr(lambda item: f'({predicate(item)}) IS TRUE')})"
    return f"coalesce({all_match}, {jv.is_null(node)})"


@dataclass(frozen=True)
class Field:
    """A single field of a record. ``default`` is a SQL expression used when the value is null."""

    name: str
    path: str
    kind: FieldType
    required: bool = False
    default: str | None = None

    def problem(self, node: str) -> str:
        error = self.kind.problem(node)
        return f"IF({jv.is_null(node)}, 'missing', {error})" if self.required else error

    def or_default(self, value: str) -> str:
        return value if self.default is None else f"coalesce({value}, {self.default})"


class RecordLayout:
    """The fields of a record under a common ``root`` path.

    ``locate`` looks up each path once; ``faults`` and ``values`` then operate on its result.
    """

    def __init__(self, fields: Iterable[Field], root: str = "") -> None:
        self.fields = tuple(fields)
        self.root = root
        paths = list(dict.fromkeys(field.path for field in self.fields))
        self._plain_paths = [path for path in paths if "#" not in path]
        self._list_paths = [path for path in paths if "#" in path]

    def locate(self, node: str, has_objects: str = "true", below: str = "") -> str:
        """Return an array of the VARIANT at each path. ``below`` is the path from ``node`` to the record's JSON."""
        root = _join_path(below, self.root)
        plain_nodes = f"IF({has_objects}, {sql.let(get_path(node, root), self._with_retries)}, {self._direct(node, root)})"
        if not self._list_paths:
            return plain_nodes
        return f"concat({plain_nodes}, {sql.array(get_path(node, _join_path(root, path), has_objects) for path in self._list_paths)})"

    def _direct(self, node: str, root: str = "") -> str:
        lookups = (
            _lookup_array_path(node, _join_path(root, path).split("."))
            for path in self._plain_paths
        )
        return f"CAST({sql.array(lookups)} AS ARRAY<VARIANT>)"

    def _with_retries(self, record: str) -> str:
        paths = sql.constant(
            [path.split(".") for path in self._plain_paths], "ARRAY<ARRAY<STRING>>"
        )
        fallback = sql.lambda_expr(
            lambda value, steps: f"coalesce({value}, {_walk_object_path(record, steps)})",
            2,
        )
        return f"zip_with({self._direct(record)}, {paths}, {fallback})"

    def node(self, nodes: str, field: Field) -> str:
        return f"{nodes}[{(self._plain_paths + self._list_paths).index(field.path)}]"

    def faults(self, nodes: str) -> str:
        """Return all validation errors as an array of (path, problem). Fields with the same rules share one check."""
        field_groups = defaultdict(list)
        for field in self.fields:
            field_groups[field.kind, field.required].append(field)
        errors = ", ".join(
            sql.transform(
                sql.array(self.node(nodes, field) for field in fields),
                fields[0].problem,
            )
            for fields in field_groups.values()
        )
        paths = [
            _join_path(self.root, field.path)
            for fields in field_groups.values()
            for field in fields
        ]
        to_error_struct = sql.lambda_expr(
            lambda path, error: f"IF({error} IS NULL, NULL, {sql.struct({'path': path, 'problem': error})})",
            2,
        )
        return f"array_compact(zip_with({sql.constant(paths, 'ARRAY<STRING>')}, concat({errors}), {to_error_struct}))"

    def values(self, nodes: str) -> dict[str, str]:
        """Return each field's typed value. The expressions never raise, but are valid only if ``faults`` is empty."""
        return {
            field.name: field.or_default(field.kind.value(self.node(nodes, field)))
            for field in self.fields
        }

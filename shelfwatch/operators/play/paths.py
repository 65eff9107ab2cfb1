"""Infer each field's payload path by searching recent payloads for values from the stored documents.

Most of an app's values stay the same across a layout change, so the path that holds a field's stored value for most
apps is its new location. Payloads are traversed with Spark expressions, and each task emits only the matching paths.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import keyed, sql, times
from shelfwatch.operators import documents
from shelfwatch.operators.play import details, envelopes
from shelfwatch.operators.relational import aggregate, latest
from shelfwatch.sources.staging import stage

# Booleans and lists are excluded because their values are not distinctive enough to identify a path.
FIELDS = {
    name: shape
    for name, shape in documents.SHAPES["play"].items()
    if isinstance(shape, keyed.Leaf) and shape is not keyed.BOOLEAN
}

# The current extraction paths of fields that are read directly rather than derived.
USED_PATHS = {
    field.name: f"{details.ROOT_PATH}.{field.path}"
    for field in details.LAYOUT.fields
    if field.name in FIELDS and field.kind is not details.DEVELOPER_ID
}

_MICROS_FIELDS = {
    field.name for field in details.LAYOUT.fields if field.kind is details.MICROS
}
_OPENING_BRACKET = r"[\[{]"
_NODE_ARRAY_TYPE = "ARRAY<STRUCT<path: STRING, value: VARIANT>>"


def _search_value_expr(name: str) -> str:
    """Convert a stored field to its payload representation as (field_name, text, number), or null if empty or zero."""
    column = "doc_app_id" if name == "app_id" else name
    if FIELDS[name] is keyed.STRING:
        return f"IF({column} <> '', struct('{name}' AS field_name, {column} AS text, double(NULL) AS number), NULL)"
    column = times.to_epoch_seconds(column) if FIELDS[name] is keyed.TIME else column
    number = (
        f"round({column} * 1000000)" if name in _MICROS_FIELDS else f"double({column})"
    )
    return f"IF({column} <> 0, struct('{name}' AS field_name, string(NULL) AS text, {number} AS number), NULL)"


def _child_nodes_expr(node: str) -> str:
    """Build an array of the non-null direct children of an array or object node, or null for any other node."""

    def build_child(value: str, key: str) -> str:
        return f"IF({jv.is_null(value)}, NULL, struct(concat_ws('.', {node}.path, {key}) AS path, {value} AS value))"

    elements = (
        f"transform({jv.items(f'{node}.value')}, {sql.lambda_expr(build_child, 2)})"
    )
    entries = f"map_entries(try_cast({node}.value AS MAP<STRING, VARIANT>))"
    members = sql.transform(
        entries, lambda entry: build_child(f"{entry}.value", f"{entry}.key")
    )
    return f"array_compact(coalesce({elements}, {members}))"


def leaf_nodes_expr(payload: str) -> str:
    """Build an array of (path, text, number) structs for every string and number in a JSON text, at any depth.

    SQL expressions cannot recurse, so a fold traverses the tree breadth-first, one level per iteration. The number of
    opening brackets is an upper bound on the depth.
    """

    def expand_level(acc: str, _: str) -> str:
        def build_next_state(children: str) -> str:
            new_leaves = f"filter({acc}.open, {sql.lambda_expr(lambda _, index: f'{children}[{index}] IS NULL', 2)})"
            return f"struct(flatten(array_compact({children})) AS open, concat({acc}.ends, {new_leaves}) AS ends)"

        next_state = sql.let(
            sql.transform(f"{acc}.open", _child_nodes_expr), build_next_state
        )
        return f"IF(array_size({acc}.open) = 0, {acc}, {next_state})"

    def to_typed_leaf(node: str) -> str:
        number = f"IF({jv.is_number_or_null(f'{node}.value')}, try_cast({node}.value AS DOUBLE), NULL)"
        return f"struct(nvl({node}.path, '') AS path, {jv.text_only(f'{node}.value')} AS text, {number} AS number)"

    root = f"CAST(array(struct(NULL, try_parse_json({payload}))) AS {_NODE_ARRAY_TYPE})"
    levels = f"sequence(0, regexp_count({payload}, {sql.literal(_OPENING_BRACKET)}))"
    final_state = f"aggregate({levels}, struct({root} AS open, array()::{_NODE_ARRAY_TYPE} AS ends), {sql.lambda_expr(expand_level, 2)})"
    leaves = sql.transform(f"{final_state}.ends", to_typed_leaf)
    return sql.keep(
        leaves, lambda leaf: f"{leaf}.text IS NOT NULL OR {leaf}.number IS NOT NULL"
    )


def _path_matches_expr(found: str) -> str:
    """Build a (field_name, path) struct for each leaf matching a search value, plus one with a null path per field."""

    def match_field(field: str) -> str:
        matching_leaves = sql.keep(
            found,
            lambda leaf: f"{leaf}.text = {field}.text OR {leaf}.number = {field}.number",
        )
        paths = sql.append_null(f"array_distinct({matching_leaves}.path)")
        return sql.transform(
            paths, lambda path: f"struct({field}.field_name, {path} AS path)"
        )

    return sql.flat_map("sought", match_field)


def find_candidate_paths(landed: DataFrame, scraped: DataFrame) -> DataFrame:
    """Find candidate paths for each field by comparing valid documents with their app's latest details payload.

    Returns (field_name, path, matches, compared, proposed), where ``matches`` counts the apps that have the stored
    value at that path, out of ``compared`` apps. A field's best path, with ties broken by the lowest path, is
    ``proposed`` if it matches more than half of them. Invalid payloads are included, because a moved field is what
    makes them fail validation.
    """
    details_responses = envelopes.extract_section(
        landed.filter("kind = 'app'"),
        "details",
        payload=lambda envelope: f"{envelope}.payload",
    )
    payloads = latest(
        details_responses.select("app_id", *envelopes.FETCH_ORDER, "payload"),
        ["app_id"],
        envelopes.FETCH_ORDER,
    )
    search_values = (
        f"array_compact({sql.array(map(_search_value_expr, FIELDS))}) AS sought"
    )
    joined = (
        documents.select_valid(scraped, "play", *FIELDS)
        .selectExpr("app_id", search_values)
        .join(payloads, "app_id")
    )
    path_matches = joined.selectExpr(
        f"inline({sql.let(leaf_nodes_expr('payload'), _path_matches_expr)})"
    )
    match_counts = stage(
        aggregate(path_matches, ["field_name", "path"], matches="count(*)")
    )
    best_path = "min(struct(-matches, path)) FILTER (WHERE path IS NOT NULL).path"
    # Small enough to broadcast: one row per field.
    field_totals = F.broadcast(
        aggregate(match_counts, ["field_name"], compared="max(matches)", best=best_path)
    )
    candidates = match_counts.filter("path IS NOT NULL").join(
        field_totals, "field_name"
    )
    return candidates.selectExpr(
        "* EXCEPT (best)", "path = best AND 2 * matches > compared AS proposed"
    )


def find_moved_fields(found: DataFrame) -> DataFrame:
    """Return (field_name, used_path, path, matches, compared) for proposed paths that differ from the current ones."""
    used_path = f"try_element_at({sql.constant(USED_PATHS, 'MAP<STRING, STRING>')}, field_name) AS used_path"
    proposals = found.filter("proposed").selectExpr(
        "field_name", used_path, "path", "matches", "compared"
    )
    return proposals.filter("path <> used_path")

"""Parse batched Play response bodies.

Each call batches several numbered requests. The response body contains an envelope for each, with a JSON-encoded
string as its payload. Envelopes are matched to requests by request number only, because two sections share an
RPC ID and envelopes can arrive in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import positional, sql
from shelfwatch.functions.text import decimal_integer
from shelfwatch.operators.relational import (
    with_columns_once,
    with_derived_columns_once,
    split_unique_and_duplicates,
    top_n_per_group,
)

# Wire format: the response body and rate-limit page prefixes, the envelope header and length, and the
# section names ordered by request number.
BODY_PREFIX = ")]}'\n\n"
RATE_LIMIT_PREFIX = "<!DOCTYPE html"
ENVELOPE_HEADER = "wrb.fr"
ENVELOPE_LENGTH = 7
SECTION_NAMES = ("details", "similar", "safety")

IS_RATE_LIMITED = f"(startswith(body, {sql.literal(RATE_LIMIT_PREFIX)}) IS TRUE)"
FETCH_ORDER = ("fetched_at", "response_id")

# Path to the parsed payload within an envelope's ``tree`` field.
PAYLOAD_ROOT = "0"


def _is_not_filler(item: str) -> str:
    has_other_header = f"{jv.is_text_or_null(f'{item}[0]')} AND NOT {jv.as_text(f'{item}[0]')} <=> '{ENVELOPE_HEADER}'"
    return f"array_size({item}) = {ENVELOPE_LENGTH} AND NOT ({has_other_header})"


def _decode_envelope(item: str) -> str:
    header, rpc_id, payload, request_no = (f"{item}[{index}]" for index in (0, 1, 2, 6))
    fields = {
        "rpc_id": f"coalesce({jv.as_text(rpc_id)}, '')",
        "request_no": decimal_integer(jv.text_only(request_no)),
        "payload": f"coalesce({jv.as_text(payload)}, '')",
    }
    has_valid_types = f"{jv.is_text(header)} AND {jv.is_text_or_null(rpc_id)} AND {jv.is_text_or_null(payload)}"
    return f"IF({has_valid_types}, {sql.struct(fields)}, NULL)"


def _parse_payload(envelope: str) -> str:
    fields = {
        name: f"{envelope}.{name}" for name in ("rpc_id", "request_no", "payload")
    }
    tree = jv.parse_wrapped(f"IF({envelope}.payload = '', 'null', {envelope}.payload)")
    return sql.struct(
        {**fields, "tree": tree, "keyed": f"contains({envelope}.payload, '{{')"}
    )


def _is_valid(envelope: str) -> str:
    return f"{envelope}.request_no IS NOT NULL AND {jv.wraps_single_value(f'{envelope}.tree')}"


def parse_envelopes(body: str) -> str:
    """Return SQL for a body's envelopes in order, with parsed payloads, or null if any of the body is malformed."""
    json_text = f"IF(startswith({body}, {sql.literal(BODY_PREFIX)}), substr({body}, {len(BODY_PREFIX) + 1}), NULL)"
    items = sql.keep(jv.parse_as(json_text, "ARRAY<ARRAY<VARIANT>>"), _is_not_filler)
    envelopes = sql.transform(sql.transform(items, _decode_envelope), _parse_payload)
    return sql.let(
        envelopes, lambda parsed: f"IF({sql.every(parsed, _is_valid)}, {parsed}, NULL)"
    )


def deduplicate_responses(df: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses by ``response_id``. Call after extraction to avoid shuffling raw bodies."""
    return top_n_per_group(df, ["response_id"], "response_id", 1, "_copy").drop("_copy")


def last_section_envelope(envelopes: str, section: str) -> str:
    """Return SQL for the last envelope with the section's request number, which supersedes any earlier ones."""
    request_no = SECTION_NAMES.index(section)
    return f"try_element_at({sql.keep(envelopes, lambda envelope: f'{envelope}.request_no = {request_no}')}, -1)"


def extract_section(
    responses: DataFrame, section: str, **extractors: sql.Expression
) -> DataFrame:
    """Return well-formed responses with a non-empty ``section`` payload, adding columns extracted from its envelope."""

    def build_columns(envelope: str) -> dict[str, str]:
        return {
            "_answered": f"{envelope}.payload <> ''",
            **{name: extract(envelope) for name, extract in extractors.items()},
        }

    extracted = with_derived_columns_once(
        responses,
        last_section_envelope(parse_envelopes("body"), section),
        build_columns,
    )
    return extracted.filter("_answered").drop("_answered")


def payload_at(envelope: str, path: str) -> str:
    """Return SQL for the VARIANT at ``path`` in an envelope's payload."""
    return positional.get_path(
        f"{envelope}.tree", f"{PAYLOAD_ROOT}.{path}", f"{envelope}.keyed"
    )


def locate(envelope: str, layout: positional.RecordLayout) -> str:
    """Return SQL that extracts a layout's raw field values from an envelope's payload."""
    return layout.locate(f"{envelope}.tree", f"{envelope}.keyed", below=PAYLOAD_ROOT)


def explode_envelopes(responses: DataFrame) -> DataFrame:
    """Return one row per envelope of each well-formed response, labeled with its section name.

    Payloads are nearly as large as the raw bodies, so only redelivered responses are shuffled for deduplication.
    """
    envelopes_expr = sql.transform(
        parse_envelopes("body"),
        lambda envelope: f"struct({envelope}.rpc_id, {envelope}.request_no, {envelope}.payload)",
    )
    section_cases = " ".join(
        f"WHEN {request_no} THEN '{name}'"
        for request_no, name in enumerate(SECTION_NAMES)
    )

    def extract_envelopes(df: DataFrame) -> DataFrame:
        return with_columns_once(df, envelopes=envelopes_expr).select(
            "response_id", "app_id", "envelopes"
        )

    if splits := split_unique_and_duplicates(responses, "response_id"):
        unique, duplicates = map(extract_envelopes, splits)
        deduplicated = unique.unionByName(deduplicate_responses(duplicates))
    else:
        deduplicated = deduplicate_responses(extract_envelopes(responses))
    return deduplicated.selectExpr(
        "response_id", "app_id", "posexplode(envelopes) AS (envelope_no, envelope)"
    ).selectExpr(
        "response_id",
        "envelope_no",
        "app_id",
        "envelope.rpc_id",
        "envelope.request_no",
        f"CASE envelope.request_no {section_cases} END AS section",
        "envelope.payload",
    )

"""The parser interface for payload types, and helpers to extract a single type."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.functions.sql import Expression
from shelfwatch.operators import quarantine
from shelfwatch.operators.play import envelopes
from shelfwatch.operators.relational import with_columns_once


@dataclass(frozen=True)
class Section:
    """SQL expression builders that parse and validate one payload type.

    ``locate`` extracts the raw values from an envelope. From those values, ``faults`` builds an array of
    (path, problem) validation errors and ``columns`` builds the typed record. ``is_fatal`` checks whether the
    errors indicate a format change rather than bad data for a single app.
    """

    name: str
    locate: Expression
    faults: Expression
    columns: Callable[[str], dict[str, str]]
    is_fatal: Expression


def extract(responses_df: DataFrame, section: Section) -> DataFrame:
    """Parse each non-empty ``section`` payload, regardless of what else the response body contains.

    Adds the record's columns, the validation errors (``faults``) and the raw ``payload``.
    """
    located_df = envelopes.extract_section(
        responses_df,
        section.name,
        located=section.locate,
        payload=lambda envelope: f"{envelope}.payload",
    )
    return with_columns_once(located_df, faults=section.faults("located")).selectExpr(
        *responses_df.columns,
        "payload",
        "faults",
        *sql.aliased(section.columns("located")),
    )


def get_valid_records(extracted_df: DataFrame, *columns: str) -> DataFrame:
    """Return the valid records, deduplicated by response. Any validation error rejects the whole record."""
    return envelopes.deduplicate_responses(
        extracted_df.filter("array_size(faults) = 0").select("response_id", *columns)
    )


def format_errors(errors: str) -> str:
    """Build an expression that formats each validation error as "path: problem"."""
    return sql.transform(
        errors, lambda error: f"concat({error}.path, ': ', {error}.problem)"
    )


def rejected(extracted_df: DataFrame, section: Section) -> DataFrame:
    """Build quarantine rows for the payloads that failed validation."""
    invalid_df = extracted_df.filter("array_size(faults) > 0")
    return quarantine.entries(
        invalid_df,
        "play",
        sql.literal(section.name),
        format_errors("faults"),
        payload="payload",
    )


def explode_errors(extracted_df: DataFrame) -> DataFrame:
    """Return one row per distinct validation error in each payload."""
    return extracted_df.selectExpr("response_id", "inline(faults)", "app_id").distinct()

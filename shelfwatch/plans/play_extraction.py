"""Queries that parse landed Play responses, from decoding envelopes to assembling full documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions.positional import BOOLEAN, NUMBER, TEXT, Field, list_of
from shelfwatch.jobs import play
from shelfwatch.operators.play import (
    details,
    envelopes,
    permissions,
    responses,
    safety,
    sections,
    settlement,
    similar,
)
from shelfwatch.session import new_shared_path
from shelfwatch.sources.json_lines import write_json_lines
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse

# Details payload fields that the app record either omits or parses less strictly.
STRICT_READS = (
    Field("flag", "1.2.20.0", BOOLEAN, required=True, default="false"),
    Field("optional_flag", "1.2.20.0", BOOLEAN),
    Field("score", "1.2.51.0.1", NUMBER, required=True, default="0D"),
    Field("numbers", "1.2.21", list_of(NUMBER), required=True),
    Field("sparse_numbers", "1.2.21", list_of(NUMBER, nulls="keep"), required=True),
    Field("screenshots", "1.2.78.0.#.3.2", list_of(TEXT), required=True),
)


def _scan_responses(spark: SparkSession, location: str) -> DataFrame:
    return Warehouse(spark, location).scan("play_responses")


def play_envelope_decode(spark: SparkSession, location: str) -> DataFrame:
    """Decode the envelopes of every well-formed response and match each to its request."""
    return envelopes.explode_envelopes(_scan_responses(spark, location))


def play_response_outcomes(spark: SparkSession, location: str) -> DataFrame:
    """Classify each response as ok, not found, retry, quarantine or fatal."""
    return responses.classify_responses(_scan_responses(spark, location))


def play_fault_trends(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate response errors and affected apps per day, to distinguish a format change from a single bad app."""
    return responses.aggregate_daily_errors(_scan_responses(spark, location))


def play_details_extract(spark: SparkSession, location: str) -> DataFrame:
    """Extract a typed app record from every valid details payload."""
    return details.extract_app_records(_scan_responses(spark, location))


def play_details_quarantine(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid details payloads; return one row per validation error."""
    tables = Warehouse(spark, location).branch(output)
    return sections.explode_errors(
        play.extract_section(tables, tables.scan("play_responses"), details.SECTION)
    )


def play_similar_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Extract the apps from every valid similar-apps list and quarantine the invalid lists."""
    tables = Warehouse(spark, location).branch(output)
    return similar.extract_similar_apps(
        play.extract_section(
            tables, tables.scan("play_responses"), similar.SECTION, "similar"
        )
    )


def play_data_safety_extract(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Extract the nested section from every valid data safety payload and quarantine the invalid payloads."""
    tables = Warehouse(spark, location).branch(output)
    return safety.extract_data_safety(
        play.extract_section(
            tables, tables.scan("play_responses"), safety.SECTION, "data_safety"
        )
    )


def play_permissions_extract(spark: SparkSession, location: str) -> DataFrame:
    """Flatten the permission tree of every details payload into (group, permission) rows."""
    return permissions.extract_permissions(_scan_responses(spark, location))


def play_developer_id_parse(spark: SparkSession, location: str) -> DataFrame:
    """Return every distinct developer link with its parsed developer id, if any."""
    return details.extract_developer_links(_scan_responses(spark, location))


def play_description_text(spark: SparkSession, location: str) -> DataFrame:
    """Convert every app description to plain text, preserving line and paragraph breaks."""
    return details.extract_descriptions(_scan_responses(spark, location))


def play_typed_path_read(
    spark: SparkSession, location: str, fields: Sequence[Field] = STRICT_READS
) -> DataFrame:
    """Read the given paths from the details payloads with strict type checks, and report the reads that failed."""
    return details.read_paths(_scan_responses(spark, location), fields)


def play_document_assemble(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Assemble each app's JSON document from its details, similar apps and data safety sections.

    The documents are also written to ``play_documents`` as JSON Lines.
    """
    documents_df = stage(
        settlement.get_earliest_documents(_scan_responses(spark, location))
    )
    write_json_lines(
        documents_df, output or new_shared_path(spark, "documents"), "play_documents"
    )
    return documents_df


def payload_layout_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile the populated positions of the details payload and their types per day, to detect layout drift."""
    return details.profile_layout(_scan_responses(spark, location))


def payload_path_discovery(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Find the path of each stored field in the details payload, to help fix extraction when the store moves fields."""
    tables = Warehouse(spark, location).branch(output)
    return play.discover_paths(tables, tables.scan("play_responses"))

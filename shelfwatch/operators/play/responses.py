"""Validate and classify Play responses. Every envelope is checked, and the first failure determines the outcome."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from shelfwatch.functions import sql
from shelfwatch.operators import quarantine
from shelfwatch.operators.play import details, envelopes, safety, sections, similar
from shelfwatch.operators.relational import aggregate, with_columns_once
from shelfwatch.settings import PLAY_MAX_RETRIES

SECTIONS = {
    envelopes.SECTION_NAMES.index(section.name): section
    for section in (details.SECTION, similar.SECTION, safety.SECTION)
}

IS_RESOLVED = "outcome IN ('ok', 'not_found')"
HAS_APP_DETAILS = "kind = 'app' AND outcome = 'ok'"
RESOLVED_STATE = "IF(outcome = 'ok', 'scraped', 'not_found')"
IS_INVALID = "outcome IN ('quarantine', 'fatal')"
ERROR_COLUMNS = ("stage", "errors", "payload")
REQUEST_KEY = ("app_id", "kind", "country")


def _locate_sections(envelope: str) -> str:
    """Build an envelope struct with the raw values of its own section and null for the other sections."""
    fields = {name: f"{envelope}.{name}" for name in ("request_no", "payload")}
    for request_no, section in SECTIONS.items():
        fields[section.name] = (
            f"IF({envelope}.request_no = {request_no}, {section.locate(envelope)}, NULL)"
        )
    return sql.struct(fields)


def _validation_result(
    outcome: str, errors: str, stage: str = "envelope", payload: str = "NULL"
) -> str:
    return sql.struct(
        {
            "outcome": outcome,
            "stage": f"'{stage}'",
            "errors": errors,
            "payload": payload,
        }
    )


def _validate_envelope(answer: str) -> str:
    """Build the validation result for one envelope, or null if it is valid."""

    def validate_section(section: sections.Section) -> str:
        def build_result(errors: str) -> str:
            outcome = f"IF({section.is_fatal(errors)}, 'fatal', 'quarantine')"
            result = _validation_result(
                outcome,
                sections.format_errors(errors),
                section.name,
                f"{answer}.payload",
            )
            return f"IF(array_size({errors}) = 0, NULL, {result})"

        return sql.let(section.faults(f"{answer}.{section.name}"), build_result)

    unknown_request_result = _validation_result(
        "'fatal'", f"array(concat('unknown request number ', {answer}.request_no))"
    )
    section_cases = " ".join(
        f"WHEN {answer}.request_no = {request_no} THEN {validate_section(section)}"
        for request_no, section in SECTIONS.items()
    )
    return f"""CASE
        WHEN {answer}.request_no NOT IN {tuple(SECTIONS)} THEN {unknown_request_result}
        WHEN {answer}.payload = '' THEN {_validation_result("'not_found'", "NULL")}
        {section_cases}
    END"""


def _validate_body(parsed_envelopes: str) -> str:
    """Build the validation result for a body, or null if it is valid. Only app requests require the similar section."""
    request_numbers = f"{parsed_envelopes}.request_no"
    is_complete = f"array_contains({request_numbers}, 0) AND (kind <> 'app' OR array_contains({request_numbers}, 1))"
    incomplete_result = _validation_result(
        "'fatal'",
        f"array(IF({parsed_envelopes} IS NULL, 'malformed body', 'missing section'))",
    )
    return f"coalesce(get(array_compact({sql.transform(parsed_envelopes, _validate_envelope)}), 0), IF({is_complete}, NULL, {incomplete_result}))"


def decode(responses: DataFrame, *columns: str) -> DataFrame:
    """Add each response's ``outcome`` and the requested ``columns``, without a shuffle.

    The outcome is ``ok``, ``not_found``, ``retry`` (network error or rate limiting), ``quarantine`` (invalid data
    for one app) or ``fatal`` (unrecognized format). ``columns`` may include section columns and the similar list's
    ``member_ids``, which are only meaningful for ``ok`` responses, and ``ERROR_COLUMNS`` for invalid responses.
    """
    available_columns = {
        "stage": f"IF({IS_INVALID}, reading.verdict.stage, NULL)",
        "errors": f"IF({IS_INVALID}, reading.verdict.errors, NULL)",
        "payload": f"IF({IS_INVALID}, coalesce(reading.verdict.payload, body), NULL)",
    }
    required_sections = []
    for section in SECTIONS.values():
        section_columns = section.columns(f"reading.{section.name}")
        if section is similar.SECTION:
            section_columns["member_ids"] = similar.extract_member_ids(
                "reading.similar"
            )
        if not section_columns.keys().isdisjoint(columns):
            available_columns.update(section_columns)
            required_sections.append(section.name)

    def build_parse_result(parsed_envelopes: str) -> str:
        section_values = {
            name: f"{envelopes.last_section_envelope(parsed_envelopes, name)}.{name}"
            for name in required_sections
        }
        return sql.struct(
            {"verdict": _validate_body(parsed_envelopes), **section_values}
        )

    parsed = with_columns_once(
        responses,
        reading=sql.let(
            sql.transform(envelopes.parse_envelopes("body"), _locate_sections),
            build_parse_result,
        ),
    )
    outcome = f"IF(body IS NULL OR {envelopes.IS_RATE_LIMITED}, 'retry', coalesce(reading.verdict.outcome, 'ok'))"
    return parsed.selectExpr("*", f"{outcome} AS outcome").selectExpr(
        *responses.columns,
        "outcome",
        *sql.aliased({name: available_columns[name] for name in columns}),
    )


def classify_responses(responses: DataFrame) -> DataFrame:
    """Return one row per response with its outcome."""
    return envelopes.deduplicate_responses(
        decode(responses).select("response_id", "app_id", "kind", "outcome")
    )


def faulty(decoded: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid responses. The input must be decoded with ``ERROR_COLUMNS``."""
    return quarantine.entries(
        decoded.filter(IS_INVALID), "play", "stage", "errors", payload="payload"
    )


def sightings(responses: DataFrame) -> DataFrame:
    """Return each ``ok`` app response with the distinct valid ``app_ids`` from its similar list."""
    ok_responses = decode(responses.filter("kind = 'app'"), "similar").filter(
        "outcome = 'ok'"
    )
    return ok_responses.selectExpr(
        "response_id",
        "fetched_at",
        "app_id",
        f"{similar.filter_valid_ids('similar.app_id')} AS app_ids",
    )


def get_retry_backlog(
    responses: DataFrame, max_retries: int = PLAY_MAX_RETRIES
) -> DataFrame:
    """Return the unresolved requests. ``give_up`` prevents a failing app from being retried indefinitely."""
    attempts = envelopes.deduplicate_responses(
        decode(responses).selectExpr(
            "response_id",
            *REQUEST_KEY,
            "fetched_at",
            f"{IS_RESOLVED} AS answered",
            "body IS NULL AS network_error",
            f"{envelopes.IS_RATE_LIMITED} AS throttled",
        )
    )
    requests = aggregate(
        attempts,
        REQUEST_KEY,
        answered="bool_or(answered)",
        attempts="count(*)",
        network_errors="count_if(network_error)",
        rate_limited="count_if(throttled)",
        first_attempt="min(fetched_at)",
        last_attempt="max(fetched_at)",
        give_up=f"count(*) > {max_retries}",
    )
    return requests.filter("NOT answered").drop("answered")


def aggregate_daily_errors(responses: DataFrame) -> DataFrame:
    """Count the responses and distinct apps affected by each error per day.

    An error that suddenly affects many apps suggests a format change; one that affects a single app suggests bad data.
    Errors from the members of a similar list are grouped by replacing the member index with ``#``.
    """
    member_index_pattern = sql.literal(
        rf"(?<=\A{re.escape(similar.SIMILAR_LIST_PATH)}\.)\d++"
    )
    normalized_errors = sql.transform(
        "errors", lambda error: f"regexp_replace({error}, {member_index_pattern}, '#')"
    )
    invalid_responses = (
        decode(responses, "stage", "errors").filter(IS_INVALID).drop("body")
    )
    error_rows = envelopes.deduplicate_responses(invalid_responses).selectExpr(
        "date(fetched_at) AS fetch_day",
        "stage",
        f"explode(array_distinct({normalized_errors})) AS error",
        "app_id",
    )
    return aggregate(
        error_rows,
        ["fetch_day", "stage", "error"],
        responses="count(*)",
        apps="count(DISTINCT app_id)",
    )

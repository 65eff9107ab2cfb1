"""Strict JSON parsing and non-coercing type checks for VARIANT values.

Spark's parsers stop after the first value and its casts coerce ``"7"`` to 7. Raw response bodies are often truncated
or wrongly typed, so both cases are checked here. Input is parsed with a trailing sentinel, which the parser reaches
only if the input is exactly one value. Missing values and JSON nulls are treated the same throughout.
"""

from __future__ import annotations

from shelfwatch.functions.sql import let, literal

_READ_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'corrupt')"
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"
_MICROSECOND_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
_END_SENTINEL = "~end~"


def parse_as(text: str, data_type: str) -> str:
    """Parse ``text`` as ``data_type``; return null unless it is exactly one JSON value of that type."""
    schema = f"parts MAP<STRING, {data_type}>, corrupt STRING"
    wrapped = (
        f"""concat('{{"parts":{{"value":', {text}, ',"{_END_SENTINEL}":null}}}}')"""
    )

    def extract_value(parsed: str) -> str:
        is_complete = f"{parsed}.corrupt IS NULL AND map_keys({parsed}.parts) = array('value', '{_END_SENTINEL}')"
        return f"IF({is_complete}, {parsed}.parts['value'], NULL)"

    return let(
        f"from_json({wrapped}, {literal(schema)}, {_READ_OPTIONS})", extract_value
    )


def parse_wrapped(text: str) -> str:
    """Parse ``text`` into a VARIANT array with its value at index 0. Validate it with ``wraps_single_value``."""
    return f"""try_parse_json(concat('[', {text}, ',"{_END_SENTINEL}"]'))"""


def wraps_single_value(wrapped: str) -> str:
    return f"(try_variant_get({wrapped}, '$[1]', 'string') <=> '{_END_SENTINEL}')"


def to_json_document(record: str, fractional_seconds: bool = False) -> str:
    """Serialize a struct to JSON with explicit nulls and RFC 3339 timestamps."""
    time_format = literal(
        _MICROSECOND_TIME_FORMAT if fractional_seconds else _TIME_FORMAT
    )
    return f"to_json({record}, map('ignoreNullFields', 'false', 'timestampNTZFormat', {time_format}))"


def is_null(value: str) -> str:
    return f"({value} IS NULL OR is_variant_null({value}))"


def is_text(value: str) -> str:
    return f"(schema_of_variant({value}) <=> 'STRING')"


def is_of_type_or_null(value: str, data_type: str) -> str:
    return f"((schema_of_variant({value}) IN ('{data_type}', 'VOID')) IS NOT FALSE)"


def is_text_or_null(value: str) -> str:
    return is_of_type_or_null(value, "STRING")


def is_boolean_or_null(value: str) -> str:
    return is_of_type_or_null(value, "BOOLEAN")


def is_number_or_null(value: str) -> str:
    base_type = f"substring_index(schema_of_variant({value}), '(', 1)"
    return f"(({base_type} IN ('BIGINT', 'DECIMAL', 'DOUBLE', 'VOID')) IS NOT FALSE)"


def type_name(value: str) -> str:
    """Return the JSON type name: string, number, boolean, array, object or null."""
    type_mapping = "'VOID', 'null', 'STRING', 'string', 'BOOLEAN', 'boolean', 'ARRAY', 'array', 'OBJECT', 'object'"
    base_type = f"substring_index(coalesce(schema_of_variant({value}), 'VOID'), '<', 1)"
    json_type = f"coalesce(try_element_at(map({type_mapping}), {base_type}), 'number')"
    # Inferring an array's schema scans all its elements, which is slow and not needed here.
    return f"IF(try_variant_get({value}, '$[0]') IS NULL, {json_type}, 'array')"


def as_text(value: str) -> str:
    """Return a string's content, or the JSON representation of any other non-null value."""
    return f"try_cast({value} AS STRING)"


def text_only(value: str) -> str:
    """Return a string's content, or null for any other type."""
    return f"IF({is_text(value)}, {as_text(value)}, NULL)"


def items(value: str) -> str:
    """Return an array's elements, or null for any other type."""
    return f"try_cast({value} AS ARRAY<VARIANT>)"

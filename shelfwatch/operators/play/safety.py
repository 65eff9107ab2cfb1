"""Parse the data safety section: the data an app shares and collects, and its security practices.

Null and empty have different meanings. A category list is null if its element is missing from the payload and
empty if the element is present but has no value. For security practices, the reverse applies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql
from shelfwatch.functions.positional import (
    PRESENCE,
    Field,
    FieldType,
    RecordLayout,
    get_path,
    get_path_per_element,
    is_null_or_array_of,
)
from shelfwatch.functions.sql import Expression
from shelfwatch.functions.text import trim_whitespace
from shelfwatch.operators.play import envelopes, sections

# Expected title of each subsection. Any other title means that the payload layout has changed.
SHARING_TITLES = ("Data shared", "No data shared with third parties")
COLLECTION_TITLES = ("Data collected", "No data collected")
PRACTICES_TITLE = "Security practices"


def _is_tuple(node: str, length: int, predicate: Expression) -> str:
    return sql.let(
        jv.items(node),
        lambda elements: f"IF(array_size({elements}) = {length}, {predicate(elements)}, false)",
    )


def _is_data_type(node: str) -> str:
    def has_valid_elements(elements: str) -> str:
        name, optional, purposes = (f"{elements}[{index}]" for index in range(3))
        return f"{jv.is_text_or_null(name)} AND {jv.is_boolean_or_null(optional)} AND {jv.is_text_or_null(purposes)}"

    return _is_tuple(node, 3, has_valid_elements)


def _is_category(node: str) -> str:
    def has_valid_elements(elements: str) -> str:
        has_valid_heading = _is_tuple(
            f"{elements}[0]", 3, lambda heading: jv.is_text_or_null(f"{heading}[1]")
        )
        return f"{has_valid_heading} AND {is_null_or_array_of(f'{elements}[4]', _is_data_type)}"

    return _is_tuple(node, 5, has_valid_elements)


def _text(node: str, json_path: str) -> str:
    return f"coalesce(try_variant_get({node}, '{json_path}', 'string'), '')"


def _parse_data_type(node: str) -> str:
    optional = f"coalesce(try_variant_get({node}, '$[1]', 'boolean'), false)"
    return sql.struct(
        {
            "data_type": _text(node, "$[0]"),
            "optional": optional,
            "purposes": _text(node, "$[2]"),
        }
    )


def _parse_category(node: str) -> str:
    data_types = sql.transform(
        f"try_variant_get({node}, '$[4]', 'array<variant>')", _parse_data_type
    )
    return sql.struct({"category": _text(node, "$[0][1]"), "data_types": data_types})


def _title_kind(allowed_titles: tuple[str, ...], parse: Expression) -> FieldType:
    return FieldType(
        lambda node: f"IF({parse(node)} IN ({sql.literals(allowed_titles)}), NULL, 'unknown_title')",
        parse,
    )


def _practices_error(node: str) -> str:
    return f"IF({node} IS NULL OR {jv.as_text(get_path(node, '1'))} = '{PRACTICES_TITLE}', NULL, 'unknown_title')"


def _parse_practices(node: str) -> str:
    practices = sql.transform(
        get_path_per_element(get_path(node, "2"), "1"),
        lambda practice: _text(practice, "$"),
    )
    return f"IF({node} IS NULL, array(), {sql.null_if_empty(practices)})"


CATEGORIES = FieldType(
    lambda node: f"IF({is_null_or_array_of(node, _is_category)}, NULL, 'bad_shape')",
    lambda node: f"IF(is_variant_null({node}), array(), {sql.transform(jv.items(node), _parse_category)})",
)

LAYOUT = RecordLayout(
    [
        Field("has_section", "4", PRESENCE),
        Field("sharing", "4.0.0", CATEGORIES),
        Field(
            "sharing_title",
            "4.0.1",
            _title_kind(SHARING_TITLES, lambda node: trim_whitespace(jv.as_text(node))),
        ),
        Field("collection", "4.1.0", CATEGORIES),
        Field("collection_title", "4.1.1", _title_kind(COLLECTION_TITLES, jv.as_text)),
        Field("security_practices", "9", FieldType(_practices_error, _parse_practices)),
    ],
    root="1.2.137",
)

SECTION_FIELDS = ("collection", "sharing", "security_practices")


def _validation_errors(located: str) -> str:
    return f"IF({LAYOUT.values(located)['has_section']}, {LAYOUT.faults(located)}, array())"


def _columns(located: str) -> dict[str, str]:
    values = LAYOUT.values(located)
    return {
        "data_safety": f"IF({values['has_section']}, {sql.struct({name: values[name] for name in SECTION_FIELDS})}, NULL)"
    }


SECTION = sections.Section(
    "safety",
    lambda envelope: envelopes.locate(envelope, LAYOUT),
    _validation_errors,
    _columns,
    lambda errors: "true",
)


def extract_data_safety(extracted_df: DataFrame) -> DataFrame:
    """Return one row per valid safety payload. All three lists are null if the app has no data safety section."""
    return sections.get_valid_records(extracted_df, "app_id", "data_safety").selectExpr(
        "response_id",
        "app_id",
        "data_safety IS NOT NULL AS has_section",
        "data_safety.sharing",
        "data_safety.collection",
        "data_safety.security_practices",
    )

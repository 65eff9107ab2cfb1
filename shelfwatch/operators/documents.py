"""Parse stored JSON documents into typed rows.

A document is valid (``is_sound``) if it is a JSON object in which every declared field, at any depth, is absent,
null or of the declared type. Its app id and scrape time come from its table row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.functions import keyed, sql, times
from shelfwatch.functions.keyed import BIGINT, BOOLEAN, DOUBLE, INT, STRING, TIME
from shelfwatch.operators import quarantine
from shelfwatch.operators.relational import aggregate, with_derived_columns_once

_SAFETY_CATEGORIES = [
    {
        "category": STRING,
        "data_types": [{"data_type": STRING, "optional": BOOLEAN, "purposes": STRING}],
    },
]
_LABEL_CATEGORIES = [{"identifier": STRING, "data_types": [STRING]}]

# Schema of each store's exported document fields, in export column order.
SHAPES = {
    "play": {
        "app_id": STRING,
        "title": STRING,
        "description": STRING,
        "summary": STRING,
        "installs": STRING,
        "min_installs": BIGINT,
        "max_installs": BIGINT,
        "score": DOUBLE,
        "ratings": BIGINT,
        "reviews": BIGINT,
        "histogram": {str(stars): BIGINT for stars in range(1, 6)},
        "price": DOUBLE,
        "currency": STRING,
        "sale_end_time": TIME,
        "original_price": DOUBLE,
        "sale_text": STRING,
        "available": BOOLEAN,
        "in_app_purchases": BOOLEAN,
        "in_app_purchases_range": STRING,
        "min_api": INT,
        "target_api": INT,
        "min_android_version": STRING,
        "developer": STRING,
        "developer_id": STRING,
        "developer_email": STRING,
        "developer_website": STRING,
        "developer_address": STRING,
        "privacy_policy": STRING,
        "genre_id": STRING,
        "additional_genre_ids": [STRING],
        "teacher_approved_age": STRING,
        "icon": STRING,
        "header_image": STRING,
        "screenshots": [STRING],
        "video": STRING,
        "video_image": STRING,
        "content_rating": STRING,
        "content_rating_description": STRING,
        "ad_supported": BOOLEAN,
        "released": TIME,
        "updated": TIME,
        "version": STRING,
        "recent_changes": STRING,
        "recent_changes_time": TIME,
        "similar": [{"app_id": STRING}],
        "permissions": [{"group": STRING, "permission": STRING}],
        "data_safety": {
            "collection": _SAFETY_CATEGORIES,
            "sharing": _SAFETY_CATEGORIES,
            "security_practices": [STRING],
        },
    },
    "apple": {
        "app_id": BIGINT,
        "scraped_when": TIME,
        "bundle_id": STRING,
        "title": STRING,
        "description": STRING,
        "icon": STRING,
        "genres": [STRING],
        "genre_ids": [BIGINT],
        "primary_genre": STRING,
        "primary_genre_id": BIGINT,
        "content_rating": STRING,
        "content_advisories": [STRING],
        "languages": [STRING],
        "size": BIGINT,
        "required_os_version": STRING,
        "released": TIME,
        "updated": TIME,
        "price": DOUBLE,
        "currency": STRING,
        "developer_id": BIGINT,
        "developer": STRING,
        "developer_url": STRING,
        "developer_website": STRING,
        "score": DOUBLE,
        "reviews": BIGINT,
        "current_version_score": DOUBLE,
        "current_version_reviews": BIGINT,
        "screenshots": [STRING],
        "supported_devices": [STRING],
        "privacy_nutrition_labels": [
            {
                "identifier": STRING,
                "data_categories": _LABEL_CATEGORIES,
                "purposes": [
                    {"identifier": STRING, "data_categories": _LABEL_CATEGORIES}
                ],
            },
        ],
    },
}

MARKET_FIELDS = ("country", "language")

_ROW_COLUMNS = ("scrape_id", "app_id", "scraped_when")


def _parse_documents(
    scraped: DataFrame, store: str, fields: Sequence[str]
) -> DataFrame:
    """Add ``is_sound`` and the requested fields from each row's document.

    Undeclared fields do not affect validity and are null unless they are strings.
    """
    schema = SHAPES[store] | {
        field: keyed.UNCHECKED_STRING for field in fields if field not in SHAPES[store]
    }
    aliases = {
        field: f"doc_{field}" if field in _ROW_COLUMNS else field for field in fields
    }

    def build_columns(parsed: str) -> dict[str, str]:
        values = {
            alias: keyed.read(f"{parsed}.{field}", schema[field])
            for field, alias in aliases.items()
        }
        return {"is_sound": keyed.matches_schema(parsed, schema), **values}

    return with_derived_columns_once(scraped, keyed.parse("doc", schema), build_columns)


def select_valid(scraped: DataFrame, store: str, *fields: str) -> DataFrame:
    """Return valid documents with their row columns and the requested fields, prefixing name clashes with ``doc_``."""
    return (
        _parse_documents(scraped, store, fields)
        .filter("is_sound")
        .drop("doc", "is_sound")
    )


def with_fields(scraped: DataFrame, store: str, *fields: str) -> DataFrame:
    """Return every row with the requested fields, which are null for invalid documents."""
    field_exprs = (f"IF(is_sound, {name}, NULL) AS {name}" for name in fields)
    return _parse_documents(scraped, store, fields).selectExpr(
        *_ROW_COLUMNS, *field_exprs
    )


def with_validity_flag(scraped: DataFrame, store: str) -> DataFrame:
    """Replace each row's document with the ``is_sound`` validity flag."""
    return _parse_documents(scraped, store, []).drop("doc")


def _conforms_to_schema(schema: keyed.Shape) -> str:
    return sql.let(
        keyed.parse("doc", schema), lambda parsed: keyed.matches_schema(parsed, schema)
    )


def prepare_export(scraped: DataFrame, store: str, *market_fields: str) -> DataFrame:
    """Project each row to the store's export columns and ``market_fields``, setting ``rejected`` if it is invalid.

    Play's ``similar`` is reduced to app ids. An Apple document's own scrape time takes precedence over its row's.
    """
    fields = [name for name in SHAPES[store] if name != "app_id"]
    row_time = times.from_epoch_seconds("scraped_when")
    columns = {
        "scraped_when": (
            f"coalesce(doc_scraped_when, {row_time})"
            if "scraped_when" in fields
            else row_time
        ),
        **{
            name: "similar.app_id" if name == "similar" else name
            for name in fields
            if name != "scraped_when"
        },
        **{name: f"coalesce(nullif({name}, ''), 'unknown')" for name in market_fields},
        "rejected": "IF(is_sound, NULL, struct(scrape_id, scraped_when, doc))",
    }
    return _parse_documents(scraped, store, [*fields, *market_fields]).selectExpr(
        "app_id", *sql.aliased(columns)
    )


def get_export_types(store: str) -> dict[str, str]:
    """Return the data type of each exported column of ``prepare_export``."""
    schema = (
        {"app_id": None, "scraped_when": TIME}
        | SHAPES[store]
        | ({"similar": [STRING]} if store == "play" else {})
    )
    return {name: keyed.data_type(field_type) for name, field_type in schema.items()}


def unsound(parsed: DataFrame, store: str) -> DataFrame:
    """Build quarantine rows for the documents rejected by ``prepare_export``."""
    return quarantine.entries(
        parsed.filter("rejected IS NOT NULL").select("app_id", "rejected.*"),
        store,
        stage="'document'",
        errors=f"array(IF({_conforms_to_schema({})}, 'wrong_type', 'unreadable'))",
        payload="doc",
        source_id="scrape_id",
        seen_at=times.from_epoch_seconds("scraped_when"),
    )


def detect_schema_drift(scraped: DataFrame, store: str) -> DataFrame:
    """Count, per top-level field, the documents where it is missing, mistyped, or present but not exported."""
    schema = SHAPES[store]
    declared = sql.constant(list(schema), "ARRAY<STRING>")
    # Only invalid documents, which are rare, are reparsed field by field to identify the mistyped fields.
    mistyped = sql.array(
        f"IF({_conforms_to_schema({name: dtype})}, NULL, '{name}')"
        for name, dtype in schema.items()
    )

    def build_drift_columns(parsed: str) -> dict[str, str]:
        return {
            "keys": f"IF({parsed} IS NOT NULL OR {_conforms_to_schema({})}, json_object_keys(doc), NULL)",
            "mistyped": f"IF({keyed.matches_schema(parsed, schema)}, array(), array_compact({mistyped}))",
        }

    def build_findings(name: str, fields: str) -> str:
        return sql.transform(
            fields,
            lambda field: sql.struct({"field_name": field, "finding": f"'{name}'"}),
        )

    findings = f"""IF(keys IS NULL, {build_findings("unreadable", "array('')")}, concat(
        {build_findings("absent", f"array_except({declared}, keys)")},
        {build_findings("wrong_type", "mistyped")},
        {build_findings("not_exported", f"array_except(keys, {declared})")}))"""
    inspected = with_derived_columns_once(
        scraped, keyed.parse("doc", schema), build_drift_columns
    )
    return aggregate(
        inspected.selectExpr(f"'{store}' AS store", "scrape_id", f"inline({findings})"),
        ["store", "field_name", "finding"],
        doc_count="count(*)",
        first_scrape_id="min(scrape_id)",
    )

"""Extract app records from details payloads, and provide diagnostic views for tracking layout changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql, urls
from shelfwatch.functions.html_text import plain_text
from shelfwatch.functions.positional import (
    INTEGER,
    NUMBER,
    PRESENCE,
    TEXT,
    TIME,
    Field,
    FieldType,
    RecordLayout,
    get_path,
    lenient_text,
    list_of,
)
from shelfwatch.operators.play import envelopes, permissions, sections
from shelfwatch.operators.relational import aggregate, with_columns_once

ROOT_PATH = "1.2"
DESCRIPTION_PATH = "72.0.1"
DEVELOPER_LINK_PATH = "68.1.4.2"
OFFER_PATH = "57.0.0.0.0"

MICROS = FieldType(NUMBER.problem, lambda node: f"{NUMBER.value(node)} / 1000000D")
IS_ONE = FieldType(INTEGER.problem, lambda node: f"({INTEGER.value(node)} <=> 1)")
NON_EMPTY_TEXT = FieldType(TEXT.problem, lambda node: f"nullif({TEXT.value(node)}, '')")
DEVELOPER_ID = FieldType(
    lambda node: f"IF({sql.let(TEXT.value(node), urls.developer_link_form)} = 'invalid', 'bad_link', NULL)",
    lambda node: sql.let(TEXT.value(node), urls.developer_id),
)
TEXT_LIST = list_of(TEXT, nulls="skip")

# The payload path of each app field, relative to ROOT_PATH.
LAYOUT = RecordLayout(
    [
        Field("title", "0.0", TEXT, required=True),
        Field("description_html", DESCRIPTION_PATH, TEXT, required=True),
        Field("summary", "73.0.1", TEXT),
        Field("installs", "13.0", TEXT),
        Field("min_installs", "13.1", INTEGER),
        Field("max_installs", "13.2", INTEGER),
        Field("score", "51.0.1", NUMBER),
        Field("score_text", "51.0.0", TEXT),
        Field("ratings", "51.2.1", INTEGER, default="0L"),
        Field("reviews", "51.3.1", INTEGER, default="0L"),
        *(
            Field(f"stars_{stars}", f"51.1.{stars}.1", INTEGER, default="0L")
            for stars in range(1, 6)
        ),
        Field("price", f"{OFFER_PATH}.1.0.0", MICROS, default="0D"),
        Field("currency", f"{OFFER_PATH}.1.0.1", TEXT),
        Field("price_text", f"{OFFER_PATH}.1.0.2", NON_EMPTY_TEXT, default="'Free'"),
        Field("sale_end_time", f"{OFFER_PATH}.14.0.0", TIME),
        Field("original_price", f"{OFFER_PATH}.1.1.0", MICROS),
        Field("original_price_text", f"{OFFER_PATH}.1.1.2", TEXT),
        Field("available", "42.0", IS_ONE, required=True),
        Field("in_app_purchases_range", "19.0", TEXT),
        Field("min_api", "140.1.1.0.0.0", INTEGER),
        Field("target_api", "140.1.0.0.0", INTEGER),
        Field("min_android_version", "140.1.1.0.0.1", TEXT),
        Field("developer", "68.0", TEXT, required=True),
        Field("developer_link", DEVELOPER_LINK_PATH, TEXT, required=True),
        Field("developer_id", DEVELOPER_LINK_PATH, DEVELOPER_ID),
        Field("developer_email", "69.1.0", TEXT),
        Field("developer_website", "69.0.5.2", TEXT),
        Field("developer_address", "69.2.0", TEXT),
        Field("privacy_policy", "99.0.5.2", TEXT),
        Field("genre_id", "79.0.0.2", TEXT, required=True),
        Field("additional_genre_ids", "118.#.0.0.2", TEXT_LIST),
        Field("teacher_approved_age", "111.1", TEXT),
        Field("icon", "95.0.3.2", TEXT),
        Field("header_image", "96.0.3.2", TEXT),
        Field("screenshots", "78.0.#.3.2", TEXT_LIST),
        Field("video", "100.0.0.3.2", TEXT),
        Field("video_image", "100.0.1.3.2", TEXT),
        Field("content_rating", "9.0", TEXT),
        Field("content_rating_description", "9.6.1", TEXT),
        Field("ad_supported", "48.0", PRESENCE),
        Field("released", "10.1.0", TIME),
        Field("updated", "145.0.1.0", TIME, required=True),
        Field("version", "140.0.0.0", TEXT),
        Field("recent_changes", "144.1.1", TEXT),
        Field("recent_changes_time", "144.2.0", TIME),
        Field(
            "permissions",
            permissions.PATH.removeprefix(f"{ROOT_PATH}."),
            permissions.PERMISSIONS,
        ),
    ],
    ROOT_PATH,
)

RECORD_COLUMNS = tuple(
    """title description description_html summary installs min_installs max_installs score score_text ratings reviews
    histogram price currency price_text sale_end_time original_price original_price_text sale_text available
    in_app_purchases in_app_purchases_range min_api target_api min_android_version developer developer_id
    developer_email developer_website developer_address privacy_policy genre_id additional_genre_ids
    teacher_approved_age icon header_image screenshots video video_image content_rating content_rating_description
    ad_supported released updated version recent_changes recent_changes_time permissions""".split()
)
# The plain-text description is derived later, after rows that do not need it have been filtered out.
PAYLOAD_COLUMNS = tuple(name for name in RECORD_COLUMNS if name != "description")


def _columns(located: str) -> dict[str, str]:
    values = LAYOUT.values(located)
    values["histogram"] = sql.struct(
        {str(stars): values[f"stars_{stars}"] for stars in range(1, 6)}
    )
    values["in_app_purchases"] = f"(({values['in_app_purchases_range']} <> '') IS TRUE)"
    # The payload has no sale text field, but downstream consumers expect the column.
    values["sale_text"] = "CAST(NULL AS STRING)"
    return {name: values[name] for name in PAYLOAD_COLUMNS}


SECTION = sections.Section(
    "details",
    lambda envelope: envelopes.locate(envelope, LAYOUT),
    LAYOUT.faults,
    _columns,
    lambda errors: "false",
)


def with_description(records: DataFrame) -> DataFrame:
    """Add a ``description`` column with the plain text of ``description_html``."""
    return records.withColumn("description", plain_text("description_html"))


def extract_app_records(responses: DataFrame) -> DataFrame:
    """Extract a typed record from each valid details payload."""
    records = sections.get_valid_records(
        sections.extract(responses, SECTION), "app_id", "country", *PAYLOAD_COLUMNS
    )
    return with_description(records).selectExpr(
        "response_id", "app_id", "country", *RECORD_COLUMNS
    )


def _extract_text_at_path(
    responses: DataFrame, path: str, column_name: str
) -> DataFrame:
    def read_text(envelope: str) -> str:
        return sql.let(
            envelopes.payload_at(envelope, f"{ROOT_PATH}.{path}"), lenient_text
        )

    extracted = envelopes.extract_section(
        responses, "details", **{column_name: read_text}
    )
    return envelopes.deduplicate_responses(
        extracted.filter(f"{column_name} IS NOT NULL").select(
            "response_id", "app_id", column_name
        )
    )


def extract_descriptions(responses: DataFrame) -> DataFrame:
    """Extract the plain-text description from every details payload that has one, even if other fields are invalid."""
    return with_description(
        _extract_text_at_path(responses, DESCRIPTION_PATH, "description_html")
    ).drop("description_html")


def extract_developer_links(responses: DataFrame) -> DataFrame:
    """Return each distinct developer link with its format, parsed developer id and response count."""
    links = aggregate(
        _extract_text_at_path(responses, DEVELOPER_LINK_PATH, "developer_link"),
        ["developer_link"],
        responses="count(*)",
    )
    return links.selectExpr(
        "developer_link",
        f"{urls.developer_link_form('developer_link')} AS link_form",
        f"{urls.developer_id('developer_link')} AS developer_id",
        "responses",
    )


def read_paths(
    responses: DataFrame, fields: Sequence[Field], section: str = "details"
) -> DataFrame:
    """Read ``fields`` from a section's payloads. An invalid field gets its default and is listed in ``failed``."""
    layout = RecordLayout(fields)
    located = envelopes.extract_section(
        responses, section, located=lambda envelope: envelopes.locate(envelope, layout)
    )
    failed_fields = sql.array(
        f"IF({field.problem(layout.node('located', field))} IS NULL, NULL, {sql.literal(field.name)})"
        for field in fields
    )
    values = layout.values("located")

    def null_if_failed(name: str) -> str:
        return f"IF(array_contains(failed, {sql.literal(name)}), NULL, {values[name]})"

    columns = {
        field.name: field.or_default(null_if_failed(field.name)) for field in fields
    }
    validated = with_columns_once(located, failed=f"array_compact({failed_fields})")
    return envelopes.deduplicate_responses(
        validated.selectExpr("response_id", *sql.aliased(columns), "failed")
    )


def _slots_expr(record: str) -> str:
    """Build an array of (slot, head_type) structs, one per non-null array element or object value."""

    def describe_slot(value: str, key: str) -> str:
        slot_struct = sql.struct(
            {
                "slot": f"string({key})",
                "head_type": sql.let(get_path(value, "0"), jv.type_name),
            }
        )
        return f"IF({jv.is_null(value)}, NULL, {slot_struct})"

    by_index = f"transform({jv.items(record)}, {sql.lambda_expr(describe_slot, 2)})"
    entries = f"map_entries(try_cast({record} AS MAP<STRING, VARIANT>))"
    by_key = sql.transform(
        entries, lambda entry: describe_slot(f"{entry}.value", f"{entry}.key")
    )
    return f"array_compact(coalesce({by_index}, {by_key}, array()))"


def profile_layout(responses: DataFrame) -> DataFrame:
    """Count the details payloads that populate each slot, by day and by the JSON type of the slot's first element."""

    def read_slots(envelope: str) -> str:
        return sql.let(envelopes.payload_at(envelope, ROOT_PATH), _slots_expr)

    records = envelopes.extract_section(responses, "details", slots=read_slots)
    payloads = envelopes.deduplicate_responses(
        records.selectExpr("response_id", "date(fetched_at) AS fetch_day", "slots")
    )
    exploded_slots = payloads.selectExpr(
        "fetch_day", f"inline({sql.append_null('slots')})"
    )
    return (
        aggregate(
            exploded_slots, ["fetch_day", "slot", "head_type"], responses="count(*)"
        )
        .selectExpr(
            "*", "responses / max(responses) OVER (PARTITION BY fetch_day) AS share"
        )
        .filter("slot IS NOT NULL")
    )

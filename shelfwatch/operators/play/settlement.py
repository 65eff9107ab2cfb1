"""Resolve each app's responses to a single state: scraped (with a document and prices), not found, or open."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import json_values as jv
from shelfwatch.functions import sql, times
from shelfwatch.functions.html_text import plain_text
from shelfwatch.operators import documents
from shelfwatch.operators.play import details, prices, responses, similar
from shelfwatch.operators.play.envelopes import FETCH_ORDER
from shelfwatch.operators.play.responses import (
    HAS_APP_DETAILS,
    ERROR_COLUMNS,
    IS_RESOLVED,
    decode,
)
from shelfwatch.operators.relational import aggregate, earliest, latest, union
from shelfwatch.settings import Markets

_SOURCE_COLUMNS = (*details.PAYLOAD_COLUMNS, "similar", "data_safety")

# Source expression for each key of a stored document. The payload has no size field, but consumers expect the key.
_DOCUMENT_FIELDS = {
    "app_id": "app_id",
    "country": "country",
    "language": "lang",
    **{name: name for name in details.PAYLOAD_COLUMNS},
    "size": "''",
    "similar": "similar",
    "data_safety": "data_safety",
}

TRACKED_FIELDS = (
    "title",
    "developer_id",
    "genre_id",
    "version",
    "privacy_policy",
    "min_installs",
    "available",
    "ad_supported",
)


def with_description_text(rows: DataFrame) -> DataFrame:
    """Add a plain-text ``description`` field to the ``record`` struct."""
    return rows.withColumn(
        "record",
        F.col("record").withField("description", plain_text("record.description_html")),
    )


def _with_document(rows: DataFrame) -> DataFrame:
    return with_description_text(rows).withColumn(
        "doc", F.expr(jv.to_json_document("record"))
    )


def documented(rows: DataFrame) -> DataFrame:
    """Replace the ``record`` struct with a JSON ``doc``. This is expensive, so apply it after filtering rows."""
    return _with_document(rows).drop("record")


def get_earliest_documents(raw_df: DataFrame) -> DataFrame:
    """Return each app's JSON document from its earliest successful response, with a list of its null fields."""
    successful_df = decode(raw_df.filter("kind = 'app'"), *_SOURCE_COLUMNS).filter(
        HAS_APP_DETAILS
    )
    records_df = successful_df.selectExpr(
        "app_id", *FETCH_ORDER, f"{sql.struct(_DOCUMENT_FIELDS)} AS record"
    )
    null_fields = sql.array(
        f"IF(record.{key} IS NULL, '{key}', NULL)" for key in sorted(_DOCUMENT_FIELDS)
    )
    earliest_df = _with_document(earliest(records_df, ["app_id"], FETCH_ORDER))
    return earliest_df.selectExpr(
        "app_id", "response_id", "doc", f"array_compact({null_fields}) AS null_fields"
    )


def digest(
    raw_df: DataFrame, record_fields: Mapping[str, str] = _DOCUMENT_FIELDS
) -> DataFrame:
    """Extract everything that ingestion needs from each response, parsing the body only once. Does not shuffle.

    ``record_fields`` maps the fields of the ``record`` struct to decoded columns. Omitted values are validated
    but not extracted.
    """
    return decode(raw_df, *_SOURCE_COLUMNS, "member_ids", *ERROR_COLUMNS).selectExpr(
        "response_id",
        *responses.REQUEST_KEY,
        "fetched_at",
        "outcome",
        "title",
        "genre_id",
        "version",
        *prices.OFFER_COLUMNS,
        "similar.app_id AS similar_ids",
        f"IF({HAS_APP_DETAILS}, {sql.struct(record_fields)}, NULL) AS record",
        "stage",
        "errors",
        f"IF({prices.IS_MISSING_CURRENCY}, body, payload) AS payload",
    )


def build_quarantine_rows(parsed_df: DataFrame) -> DataFrame:
    """Build quarantine rows for invalid responses and for prices with no currency."""
    missing_currency_df = prices.quarantine_missing_currency(
        parsed_df.filter(prices.IS_MISSING_CURRENCY), "payload"
    )
    return responses.faulty(parsed_df).unionByName(missing_currency_df)


def resolve_app_states(parsed_df: DataFrame, markets: Markets) -> DataFrame:
    """Return one row per requested app, with its state taken from its earliest resolved response.

    A paid app stays open until every extra country has a response and every price quote has a currency, so an
    app is never stored with incomplete prices.
    """
    country = prices.price_country_expr(markets)
    quote = f"struct({country} AS country, currency, price, original_price, {prices.IS_QUOTE} AS listed)"
    home_response = f"struct(response_id, fetched_at, outcome, title, similar_ids, {prices.IS_PAID} AS paid, {quote} AS quote)"
    apps_df = aggregate(
        parsed_df,
        ["app_id"],
        requested="bool_or(kind = 'app')",
        home=prices.earliest_where(home_response, f"kind = 'app' AND {IS_RESOLVED}"),
        abroad=sql.array(prices.earliest_per_country(quote, markets.extra_countries)),
    )
    quotes = "concat(array(home.quote), abroad)"
    has_all_prices = sql.every(
        quotes, lambda q: f"NOT {q}.listed OR {q}.currency IS NOT NULL"
    )
    state = f"""CASE WHEN home.outcome = 'not_found' THEN 'not_found'
                     WHEN home.outcome = 'ok' AND (NOT home.paid OR {has_all_prices}) THEN 'scraped' ELSE 'open' END"""
    return (
        apps_df.filter("requested")
        .selectExpr("*", f"{state} AS state")
        .selectExpr(
            "app_id",
            "state",
            "IF(state = 'open', NULL, home.response_id) AS response_id",
            f"IF(state = 'open', NULL, {times.to_epoch_seconds('home.fetched_at')}) AS scraped_when",
            "IF(state = 'scraped', home.title, NULL) AS title",
            "IF(state = 'scraped', home.similar_ids, NULL) AS similar_ids",
            f"IF(state = 'scraped', {sql.keep(quotes, lambda q: f'home.paid AND {q}.listed')}, NULL) AS prices",
        )
    )


def with_documents(states_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    """Return the resolved apps, adding to each scraped app the ``doc`` from the response that resolved it."""
    records_df = (
        parsed_df.filter(HAS_APP_DETAILS)
        .select("response_id", "record")
        .dropDuplicates(["response_id"])
    )
    scraped_df = documented(
        states_df.filter("state = 'scraped'").join(records_df, "response_id")
    )
    return union([scraped_df, states_df.filter("state = 'not_found'")])


def price_rows(states_df: DataFrame) -> DataFrame:
    """Explode the prices of resolved apps into rows for the price table."""
    return states_df.selectExpr("scraped_when", "app_id", "inline(prices)").drop(
        "listed"
    )


def get_referenced_apps(states_df: DataFrame) -> DataFrame:
    """Return the ids of resolved apps and the valid ids of their similar apps."""
    similar_ids = f"coalesce({similar.filter_valid_ids('similar_ids')}, array())"
    return states_df.filter("state <> 'open'").selectExpr(
        f"explode(array_append({similar_ids}, app_id)) AS app_id"
    )


def get_latest_results(parsed_df: DataFrame, **period_columns: str) -> DataFrame:
    """Return the latest resolved response per app, or per app and ``period_columns``. Prices are ignored."""
    resolved_df = parsed_df.filter(f"kind = 'app' AND {IS_RESOLVED}").selectExpr(
        "app_id",
        *sql.aliased(period_columns),
        *FETCH_ORDER,
        f"{responses.RESOLVED_STATE} AS state",
        f"{times.to_epoch_seconds('fetched_at')} AS scraped_when",
        "title",
        "version",
        "record",
    )
    return latest(resolved_df, ["app_id", *period_columns], FETCH_ORDER)


def detect_listing_changes(
    raw_df: DataFrame, scraped_df: DataFrame, fields: tuple[str, ...] = TRACKED_FIELDS
) -> DataFrame:
    """Return one row per app and field whose latest fetched value differs from the stored value."""
    string_values = sql.array(f"CAST({field} AS STRING)" for field in fields)
    successful_df = decode(raw_df.filter("kind = 'app'"), *fields).filter(
        "outcome = 'ok'"
    )
    fetched_df = latest(
        successful_df.selectExpr(
            "app_id", *FETCH_ORDER, f"{string_values} AS new_value"
        ),
        ["app_id"],
        FETCH_ORDER,
    )
    stored_df = documents.select_valid(scraped_df, "play", *fields).selectExpr(
        "app_id", f"{string_values} AS old_value"
    )
    return (
        stored_df.join(fetched_df, "app_id")
        .selectExpr("*", f"array({sql.literals(fields)}) AS field_name")
        .selectExpr(
            "app_id",
            "inline(arrays_zip(field_name, old_value, new_value))",
            "response_id",
        )
        .filter("NOT old_value <=> new_value")
    )

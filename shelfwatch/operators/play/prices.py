"""Per-country prices. Apps that are paid, or temporarily free during a sale, are also priced in every extra country."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfwatch.functions import sql, times
from shelfwatch.operators import documents, quarantine
from shelfwatch.operators.play import envelopes
from shelfwatch.operators.play.responses import HAS_APP_DETAILS, IS_RESOLVED, decode
from shelfwatch.operators.relational import aggregate, latest
from shelfwatch.settings import Markets

PRICE_KEY = ["app_id", "country"]
OFFER_COLUMNS = ("available", "currency", "price", "original_price")

IS_PAID = "((price > 0 OR original_price > 0) IS TRUE)"
# Matches responses with a price that belongs in the price table.
IS_QUOTE = f"(outcome = 'ok' AND available AND (kind = 'price' OR {IS_PAID}))"
IS_MISSING_CURRENCY = f"({IS_QUOTE} AND currency IS NULL)"


def earliest_where(value: str, condition: str) -> str:
    """Build an aggregate that returns ``value`` from the earliest response matching ``condition``."""
    return f"min_by({value}, struct({', '.join(envelopes.FETCH_ORDER)})) FILTER (WHERE {condition})"


def _is_price_request(country: str) -> str:
    return f"kind = 'price' AND country = {sql.literal(country)}"


def earliest_per_country(value: str, countries: Iterable[str]) -> list[str]:
    """Build one aggregate per country that returns ``value`` from the app's earliest resolved price request there."""
    return [
        earliest_where(value, f"{_is_price_request(country)} AND {IS_RESOLVED}")
        for country in countries
    ]


def price_country_expr(markets: Markets) -> str:
    """Build an expression for the country that a response's price applies to."""
    return f"IF(kind = 'app', {sql.literal(markets.home_country)}, country)"


def summarize_price_requests(responses: DataFrame, markets: Markets) -> DataFrame:
    """Return the attempt count and state of the price request for each paid app and extra country."""
    availability = "CASE WHEN outcome = 'not_found' THEN 'not_found' WHEN available THEN 'available' ELSE 'unavailable' END"

    def summarize_country(country: str, resolved_state: str) -> str:
        attempts = f"count_if({_is_price_request(country)})"
        state = f"coalesce({resolved_state}, IF({attempts} = 0, 'unsent', 'failed'))"
        return sql.struct(
            {"country": sql.literal(country), "attempts": attempts, "state": state}
        )

    requests = sql.array(
        map(
            summarize_country,
            markets.extra_countries,
            earliest_per_country(availability, markets.extra_countries),
        )
    )
    apps = aggregate(
        envelopes.deduplicate_responses(decode(responses, *OFFER_COLUMNS).drop("body")),
        ["app_id"],
        paid=earliest_where(IS_PAID, HAS_APP_DETAILS),
        requests=f"CAST({requests} AS ARRAY<STRUCT<country: STRING, attempts: BIGINT, state: STRING>>)",
    )
    return apps.filter("paid").selectExpr("app_id", "inline(requests)")


def get_country_quotes(responses: DataFrame, markets: Markets) -> DataFrame:
    """Return each paid app's quote per country where it is available, taken from the earliest resolved response.

    Quotes without a currency are kept, along with their ``body``, so that the caller can quarantine them.
    """
    quote = f"""IF({IS_QUOTE}, struct({price_country_expr(markets)} AS country, currency, price, original_price,
                                      response_id, fetched_at, IF(currency IS NULL, body, NULL) AS body), NULL)"""
    decoded = decode(responses, *OFFER_COLUMNS).selectExpr("*", f"{quote} AS quote")
    apps = aggregate(
        decoded,
        ["app_id"],
        paid=earliest_where(IS_PAID, HAS_APP_DETAILS),
        quotes=sql.array(
            [
                earliest_where("quote", HAS_APP_DETAILS),
                *earliest_per_country("quote", markets.extra_countries),
            ]
        ),
    )
    return apps.filter("paid").selectExpr("app_id", "inline(array_compact(quotes))")


def get_latest_quotes(responses: DataFrame) -> DataFrame:
    """Return the latest resolved response per app and country, with ``listed`` set if it has a price and currency.

    Also supports streaming DataFrames.
    """
    resolved = decode(responses, *OFFER_COLUMNS).filter(IS_RESOLVED)
    is_listed = f"{IS_QUOTE} AND currency IS NOT NULL AS listed"
    quotes = resolved.selectExpr(
        *PRICE_KEY,
        *envelopes.FETCH_ORDER,
        "currency",
        "price",
        "original_price",
        is_listed,
    )
    return latest(quotes, PRICE_KEY, envelopes.FETCH_ORDER)


def get_paid_apps(scraped: DataFrame) -> DataFrame:
    """Return the offer columns from the valid stored documents of apps that are paid or on sale."""
    return documents.select_valid(scraped, "play", "country", *OFFER_COLUMNS).filter(
        IS_PAID
    )


def get_current_offers(
    responses: DataFrame, paid_apps: DataFrame, markets: Markets
) -> DataFrame:
    """Return the current offer in each country where an app from ``get_paid_apps`` is available.

    Home country offers come from the stored document, and the others from each country's latest resolved response.
    An offer that is invalid for the price table has its error in ``fault`` and the data to repair in ``payload``.
    """
    error = "CASE WHEN currency IS NULL THEN 'price without currency' WHEN price < 0 THEN 'negative price' END"
    offer_exprs = (
        *PRICE_KEY,
        "currency",
        "coalesce(price, 0) AS price",
        "original_price",
        f"{error} AS fault",
    )
    home_offers = paid_apps.filter(
        f"available AND country = {sql.literal(markets.home_country)}"
    ).selectExpr(
        *offer_exprs,
        "scraped_when",
        "'document_price' AS stage",
        "scrape_id AS source_id",
        f"nvl2({error}, to_json(struct({', '.join(OFFER_COLUMNS)})), NULL) AS payload",
    )
    price_responses = responses.filter("kind = 'price'").filter(
        responses.country.isin(list(markets.extra_countries))
    )
    resolved = decode(price_responses, *OFFER_COLUMNS).filter(IS_RESOLVED)
    resolved = resolved.selectExpr(
        *offer_exprs,
        *envelopes.FETCH_ORDER,
        f"{IS_QUOTE} AS listed",
        f"nvl2({error}, body, NULL) AS payload",
    )
    foreign_offers = (
        latest(resolved, PRICE_KEY, envelopes.FETCH_ORDER)
        .filter("listed")
        .join(paid_apps, "app_id", "left_semi")
    )
    source_exprs = (
        f"{times.to_epoch_seconds('fetched_at')} AS scraped_when",
        "'price' AS stage",
        "response_id AS source_id",
    )
    return home_offers.unionByName(
        foreign_offers.selectExpr("*", *source_exprs).select(*home_offers.columns)
    )


def quarantine_invalid_offers(offers: DataFrame) -> DataFrame:
    """Build quarantine rows for the invalid offers from ``get_current_offers``."""
    invalid_offers = offers.filter("fault IS NOT NULL")
    seen_at = times.from_epoch_seconds("scraped_when")
    return quarantine.entries(
        invalid_offers,
        "play",
        "stage",
        "array(fault)",
        "payload",
        "source_id",
        seen_at=seen_at,
    )


def detect_price_changes(responses: DataFrame, stored_prices: DataFrame) -> DataFrame:
    """Return the stored prices that differ from the latest newer response, with the type of ``change``."""
    old_prices = stored_prices.selectExpr(
        *PRICE_KEY, "scraped_when", "currency AS old_currency", "price AS old_price"
    )
    change_type = """CASE WHEN NOT listed THEN 'withdrawn' WHEN currency <> old_currency THEN 'new_currency'
                     WHEN price > old_price THEN 'raised' WHEN price < old_price THEN 'lowered' END"""
    return (
        old_prices.join(get_latest_quotes(responses), PRICE_KEY)
        .filter(f"{times.to_epoch_seconds('fetched_at')} > scraped_when")
        .selectExpr(
            *PRICE_KEY,
            f"{change_type} AS change",
            "old_currency",
            "old_price",
            "IF(listed, currency, NULL) AS new_currency",
            "IF(listed, price, NULL) AS new_price",
            "fetched_at AS as_of",
        )
        .filter("change IS NOT NULL")
    )


def find_currency_violations(responses: DataFrame) -> DataFrame:
    """Return the responses that quote a price without a currency."""
    return envelopes.deduplicate_responses(
        decode(responses, *OFFER_COLUMNS).filter(IS_MISSING_CURRENCY)
    )


def quarantine_missing_currency(
    violations: DataFrame, payload: str = "body"
) -> DataFrame:
    """Build quarantine rows for quotes without a currency."""
    return quarantine.entries(
        violations, "play", "'price'", "array('price without currency')", payload
    )

"""Streaming queries over Play responses: ingest app results and track current prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.functions import times
from shelfwatch.jobs import catalogue
from shelfwatch.operators.play import envelopes, prices, responses, settlement
from shelfwatch.operators.play.envelopes import FETCH_ORDER
from shelfwatch.operators.relational import (
    aggregate,
    earliest,
    prefilter_by_keys,
    union,
)
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, append
from shelfwatch.streaming import sink

SETTLED_TABLE = "play_settled"
SETTLED_SCHEMA = "app_id STRING, state STRING, response_id BIGINT, fetched_at TIMESTAMP_NTZ, title STRING, genre_id STRING"
FAILED_FETCHES_TABLE = "play_failed_fetches"
CURRENT_PRICES_TABLE = "play_current_prices"
CURRENT_PRICES_SCHEMA = "app_id STRING, country STRING, currency STRING, price DOUBLE, original_price DOUBLE, as_of TIMESTAMP_NTZ"


def _get_results_to_upsert(warehouse: Warehouse, parsed_df: DataFrame) -> DataFrame:
    """Return the batch's earliest result for each app that is unresolved or that the stream resolved from a later fetch.

    Apps that have since been updated by a refresh are skipped.
    """
    results_df = parsed_df.filter(
        f"kind = 'app' AND {responses.IS_RESOLVED}"
    ).selectExpr(
        "app_id",
        f"{responses.RESOLVED_STATE} AS state",
        "response_id",
        "fetched_at",
        *(
            f"IF(outcome = 'ok', {column}, NULL) AS {column}"
            for column in ("title", "genre_id")
        ),
        f"{times.to_epoch_seconds('fetched_at')} AS scraped_when",
        "record",
    )
    earliest_df = earliest(results_df, ["app_id"], FETCH_ORDER)
    streamed_df = warehouse.read(SETTLED_TABLE, SETTLED_SCHEMA).selectExpr(
        "app_id", "struct(fetched_at, response_id) AS moment"
    )
    existing_df = prefilter_by_keys(
        union([streamed_df, *catalogue.read_outcome_tables(warehouse, "play")]),
        results_df.select("app_id"),
    )
    current_state_df = aggregate(
        existing_df,
        ["app_id"],
        moment="max(moment)",
        stored_when="max(scraped_when)",
        settled="true",
    )
    is_not_refreshed = f"stored_when = {times.to_epoch_seconds('moment.fetched_at')}"
    return (
        earliest_df.join(current_state_df, "app_id", "left")
        .filter(
            f"settled IS NULL OR struct(fetched_at, response_id) < moment AND {is_not_refreshed}"
        )
        .selectExpr(*earliest_df.columns, "settled IS NOT NULL AS overrides")
    )


def _build_ingest_changes(
    warehouse: Warehouse, parsed_df: DataFrame
) -> catalogue.Changes:
    upserts_df = stage(
        settlement.documented(
            catalogue.with_row_ids(
                warehouse, "play", _get_results_to_upsert(warehouse, parsed_df)
            )
        )
    )
    retries_df = parsed_df.filter("outcome = 'retry'").select(
        "response_id", *responses.REQUEST_KEY, "fetched_at"
    )
    failures_df = envelopes.deduplicate_responses(retries_df)
    changes = {
        SETTLED_TABLE: append(
            upserts_df.select(
                "app_id", "state", "response_id", "fetched_at", "title", "genre_id"
            )
        ),
        **catalogue.new_apps(warehouse, "play", upserts_df, few=True),
        **catalogue.build_outcome_inserts("play", upserts_df.filter("NOT overrides")),
        **catalogue.build_quarantine_inserts(
            warehouse, responses.faulty(parsed_df), few=True
        ),
        **catalogue.build_inserts(
            warehouse, FAILED_FETCHES_TABLE, failures_df, ["response_id"], few=True
        ),
    }
    if not (late_df := upserts_df.filter("overrides")).isEmpty():
        for state in catalogue.STATES:
            changes |= catalogue.build_updates(
                f"play_{state}", late_df, *FETCH_ORDER, f"state <> '{state}' AS deleted"
            )
    return changes


def ingest(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Store the earliest result for each unresolved app.

    An earlier result that arrives late is appended as an amendment and takes precedence on read. The tables serve as
    the stream's state, so documents are not duplicated in Spark's state store.
    """
    parsed_df = settlement.digest(warehouse.stream("play_responses", pace.max_files))
    return sink.start(
        parsed_df,
        warehouse,
        "play_ingest",
        lambda batch_df: _build_ingest_changes(warehouse, batch_df),
        pace,
    )


def follow_prices(
    warehouse: Warehouse, pace: sink.Pace = sink.AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each app's current price per country by appending new prices and tombstones for withdrawn ones.

    The stream never reads the table. Its state also tracks withdrawals, so late data cannot restore a withdrawn price.
    """
    quotes_df = prices.get_latest_quotes(
        warehouse.stream("play_responses", pace.max_files)
    )

    def build_changes(batch_df: DataFrame) -> catalogue.Changes:
        columns = (
            *prices.PRICE_KEY,
            "currency",
            "price",
            "original_price",
            "fetched_at AS as_of",
        )
        return {
            CURRENT_PRICES_TABLE: append(
                batch_df.selectExpr(*columns, "listed IS NOT TRUE AS deleted")
            )
        }

    return sink.start(quotes_df, warehouse, "play_prices", build_changes, pace)

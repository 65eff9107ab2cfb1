"""Ingest landed Play responses into the warehouse."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from shelfwatch.jobs import catalogue
from shelfwatch.operators import frontier, graph
from shelfwatch.operators.play import (
    paths,
    prices,
    responses,
    sections,
    settlement,
    similar,
)
from shelfwatch.operators.play.envelopes import FETCH_ORDER
from shelfwatch.operators.relational import absent_from, aggregate, earliest, union
from shelfwatch.settings import DEFAULT_MARKETS, PLAY_MAX_RETRIES, Markets
from shelfwatch.sources.staging import scratch_scope, stage
from shelfwatch.sources.warehouse import Warehouse, append, replace

logger = logging.getLogger(__name__)

PRICE_MATRIX = "play_price_matrix"
RETRY_REQUESTS = "play_retry_requests"
ABANDONED_REQUESTS = "play_abandoned_requests"
CRAWL_QUEUE = "play_crawl_queue"
MOVED_FIELDS = "play_moved_fields"


def extract_section(
    warehouse: Warehouse, landed: DataFrame, section: sections.Section, *columns: str
) -> DataFrame:
    """Extract one section's ``columns`` and parse errors in a single pass, and quarantine the rejected payloads."""
    base_columns = (
        "response_id",
        "app_id",
        "fetched_at",
        "faults",
        "IF(array_size(faults) > 0, payload, NULL) AS payload",
    )
    extracted_df = stage(
        sections.extract(landed, section).selectExpr(*base_columns, *columns)
    )
    catalogue.quarantine_rows(warehouse, sections.rejected(extracted_df, section))
    return extracted_df


def _parse_responses(landed: DataFrame, strict: bool) -> DataFrame:
    parsed_df = stage(settlement.digest(landed))
    if strict:
        catalogue.raise_if_rejected(
            responses.faulty(parsed_df.filter("outcome = 'fatal'"))
        )
    return parsed_df


def _resolve_outcomes(
    warehouse: Warehouse, parsed_df: DataFrame, markets: Markets
) -> DataFrame:
    """Return the outcome of each app that has no stored outcome yet."""
    apps_df = catalogue.unsettled(
        warehouse, "play", settlement.resolve_app_states(parsed_df, markets)
    )
    return stage(catalogue.with_row_ids(warehouse, "play", apps_df))


def _build_changes(
    warehouse: Warehouse, settled: DataFrame, documents_df: DataFrame, few: bool = False
) -> catalogue.Changes:
    return (
        catalogue.new_apps(
            warehouse, "play", settlement.get_referenced_apps(settled), few
        )
        | catalogue.build_outcome_inserts("play", documents_df)
        | catalogue.build_inserts(
            warehouse,
            "play_prices",
            settlement.price_rows(settled),
            prices.PRICE_KEY,
            few,
        )
    )


def ingest(
    warehouse: Warehouse,
    landed: DataFrame,
    markets: Markets = DEFAULT_MARKETS,
    strict: bool = False,
) -> DataFrame:
    """Ingest every app requested in ``landed`` that has no stored outcome yet, and return one row per app.

    Documents, not-found records, prices, new apps and quarantine rows are written in a single commit. In strict
    mode, a response body in an unrecognized format fails the job before anything is written.
    """
    parsed_df = _parse_responses(landed, strict)
    outcomes_df = _resolve_outcomes(warehouse, parsed_df, markets)
    changes = _build_changes(
        warehouse, outcomes_df, settlement.with_documents(outcomes_df, parsed_df)
    )
    catalogue.commit_with_quarantine(
        warehouse, changes, settlement.build_quarantine_rows(parsed_df)
    )
    return outcomes_df.selectExpr(
        "app_id",
        "state",
        "response_id",
        "scraped_when",
        "title",
        "array_size(similar_ids) AS similar_count",
        "array_size(prices) AS price_rows",
    )


def _crawl(
    warehouse: Warehouse, seeds_df: DataFrame, answered: DataFrame
) -> graph.BreadthFirstSearch:
    """Build a breadth-first search from ``seeds_df`` that follows valid ``similar_ids`` not yet in any app table."""
    adjacency_df = answered.selectExpr(
        "app_id AS node", f"{similar.filter_valid_ids('similar_ids')} AS targets"
    )
    stored_df = union(
        table.selectExpr("app_id AS node")
        for table in catalogue.read_app_tables(warehouse, "play")
    )
    return graph.BreadthFirstSearch(
        adjacency_df, seeds_df.selectExpr("app_id AS node"), barred=stored_df
    )


@scratch_scope()
def scrape(
    warehouse: Warehouse,
    landed: DataFrame,
    markets: Markets = DEFAULT_MARKETS,
    strict: bool = False,
) -> None:
    """Ingest the pending apps, then the apps discovered in their similar lists, until the frontier stops growing.

    Each crawl round is one commit, so a restart resumes from the apps that are pending at that point. The search uses
    only ids, and documents are partitioned by round once, so each round reads only its own documents. The small
    rounds after the first do not shuffle any stored table. Scratch data is removed when the call ends.
    """
    parsed_df = _parse_responses(landed, strict)
    outcomes_df = _resolve_outcomes(warehouse, parsed_df, markets).filter(
        "state <> 'open'"
    )
    catalogue.quarantine_rows(warehouse, settlement.build_quarantine_rows(parsed_df))
    seeds_df = outcomes_df.join(warehouse.read("play_apps"), "app_id", "left_semi")
    visited_df, num_rounds = _crawl(warehouse, seeds_df, outcomes_df).finish()
    schedule_df = visited_df.selectExpr("node AS app_id", "hops + 1 AS round_no")
    partitioned_df = stage(
        settlement.with_documents(outcomes_df.join(schedule_df, "app_id"), parsed_df),
        "round_no",
    )
    for round_no in range(1, num_rounds + 1):
        round_df = partitioned_df.filter(f"round_no = {round_no}")
        row_counts = warehouse.commit(
            _build_changes(warehouse, round_df, round_df, few=round_no > 1)
        )
        logger.info("stored crawl round %d of %d: %s", round_no, num_rounds, row_counts)


def replay_discovery(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Follow similar lists from the pending apps without storing documents, and return the counts per crawl round.

    Apps discovered in a round are committed to the known apps and to the next round's queue, where a restart resumes.
    """
    resolved_df = responses.decode(landed.filter("kind = 'app'"), "similar").filter(
        responses.IS_RESOLVED
    )
    similar_lists_df = resolved_df.selectExpr(
        "app_id",
        *FETCH_ORDER,
        "outcome",
        "IF(outcome = 'ok', similar.app_id, NULL) AS similar_ids",
    )
    outcomes_df = stage(earliest(similar_lists_df, ["app_id"], FETCH_ORDER))
    if CRAWL_QUEUE not in warehouse.marks:
        initial_queue_df = frontier.open_apps(
            *catalogue.read_app_tables(warehouse, "play")
        ).selectExpr("app_id", "1 AS round_no")
        warehouse.commit({CRAWL_QUEUE: replace(initial_queue_df)}, {CRAWL_QUEUE: 1})
    start_round = warehouse.marks[CRAWL_QUEUE]
    seeds_df = warehouse.read(CRAWL_QUEUE).filter(f"round_no = {start_round}")
    for round_no, frontier_df in enumerate(
        _crawl(warehouse, seeds_df, outcomes_df), start_round
    ):
        if round_no > start_round:
            queue_df = frontier_df.selectExpr(
                "node AS app_id", f"{round_no} AS round_no"
            )
            warehouse.commit(
                {CRAWL_QUEUE: append(queue_df), "play_apps": append(queue_df)},
                {CRAWL_QUEUE: round_no},
            )
    counts_df = aggregate(
        warehouse.read(CRAWL_QUEUE).join(outcomes_df, "app_id", "left"),
        ["round_no"],
        tried="count(*)",
        scraped="count_if(outcome = 'ok')",
        not_found="count_if(outcome = 'not_found')",
        unresolved="count_if(outcome IS NULL)",
    )
    discovered_df = counts_df.selectExpr(
        "round_no - 1 AS round_no", "tried AS discovered"
    )
    return counts_df.join(discovered_df, "round_no", "left").fillna(0, ["discovered"])


def grow_frontier(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Register the apps in all successful similar lists. Return the new apps and where each was first seen."""
    references_df = responses.sightings(landed).withColumnsRenamed(
        {"response_id": "fetch_id", "app_id": "source"}
    )
    new_apps_df = stage(
        frontier.find_new_apps(references_df, warehouse.read("play_apps"))
    )
    warehouse.commit({"play_apps": append(new_apps_df)})
    return new_apps_df.withColumnsRenamed(
        {"source": "found_via", "sources": "referrers"}
    )


def refresh(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Upsert or delist apps based on their latest responses, and return each app with its action."""
    updates_df = settlement.get_latest_results(
        settlement.digest(landed.filter("kind = 'app'"))
    )
    return catalogue.merge_updates(
        warehouse, "play", updates_df, settlement.documented, "title", "version"
    )


def backfill_prices(
    warehouse: Warehouse, landed: DataFrame, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Backfill missing prices for stored paid apps. Return the full price table with new rows flagged as ``added``.

    The refresh and streaming jobs store apps without prices, and this job gets those prices into the export. Existing
    prices never change, a country with no response does not block the others, and invalid offers are quarantined in the
    same commit.
    """
    offers_df = stage(
        prices.get_current_offers(
            landed, stage(prices.get_paid_apps(warehouse.scan("play_scraped"))), markets
        )
    )
    stored_df = warehouse.read("play_prices")
    new_prices_df = stage(
        absent_from(
            offers_df.filter("fault IS NULL").select(*stored_df.columns),
            stored_df,
            on=prices.PRICE_KEY,
        )
    )
    catalogue.commit_with_quarantine(
        warehouse,
        {"play_prices": append(new_prices_df)},
        prices.quarantine_invalid_offers(offers_df),
    )
    return stored_df.selectExpr("*", "false AS added").unionByName(
        new_prices_df.selectExpr("*", "true AS added")
    )


def build_price_matrix(
    warehouse: Warehouse, landed: DataFrame, markets: Markets = DEFAULT_MARKETS
) -> DataFrame:
    """Write and return the price of each paid app in each country that has a response."""
    quotes_df = stage(prices.get_country_quotes(landed, markets))
    changes = {
        PRICE_MATRIX: replace(
            quotes_df.filter("currency IS NOT NULL").drop("fetched_at", "body")
        )
    }
    catalogue.commit_with_quarantine(
        warehouse,
        changes,
        prices.quarantine_missing_currency(quotes_df.filter("currency IS NULL")),
    )
    return warehouse.read(PRICE_MATRIX)


def check_currencies(
    warehouse: Warehouse, landed: DataFrame, strict: bool = False
) -> DataFrame:
    """Quarantine and return responses that have a price but no currency. In strict mode, raise if there are any."""
    violations_df = stage(prices.find_currency_violations(landed))
    catalogue.quarantine_rows(
        warehouse, prices.quarantine_missing_currency(violations_df), strict
    )
    return violations_df.select("response_id", "app_id", "kind", "country", "price")


def plan_retries(
    warehouse: Warehouse, landed: DataFrame, max_retries: int = PLAY_MAX_RETRIES
) -> DataFrame:
    """Split unresolved requests into a retry table and an abandoned table, and return the union of both."""
    backlog_df = stage(responses.get_retry_backlog(landed, max_retries))
    warehouse.commit(
        {
            RETRY_REQUESTS: replace(backlog_df.filter("NOT give_up")),
            ABANDONED_REQUESTS: replace(backlog_df.filter("give_up")),
        }
    )
    return warehouse.read(RETRY_REQUESTS).unionByName(
        warehouse.read(ABANDONED_REQUESTS)
    )


def discover_paths(warehouse: Warehouse, landed: DataFrame) -> DataFrame:
    """Search the latest payloads for the stored documents' values, and return every path where a field was found.

    Fields that appear to have moved from their extraction path are written to a table and logged.
    """
    candidate_paths_df = stage(
        paths.find_candidate_paths(landed, warehouse.scan("play_scraped"))
    )
    warehouse.commit(
        {MOVED_FIELDS: replace(paths.find_moved_fields(candidate_paths_df))}
    )
    for moved_field in warehouse.read(MOVED_FIELDS).take(len(paths.FIELDS)):
        logger.warning(
            "%s is read at %s, but was found at %s in %d of %d apps", *moved_field
        )
    return candidate_paths_df

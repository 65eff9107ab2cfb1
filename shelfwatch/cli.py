"""Command-line interface: ``python -m shelfwatch WAREHOUSE COMMAND``. Commands modify the warehouse in place."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from shelfwatch.errors import ConcurrentCommitError, DataQualityError, UsageError
from shelfwatch.jobs import (
    apple,
    catalogue,
    exports,
    history,
    imports,
    increments,
    play,
    quality,
    refetch,
)
from shelfwatch.plans import registry
from shelfwatch.session import build_session
from shelfwatch.settings import (
    APPLE_STOREFRONT,
    DEFAULT_FRESHNESS,
    DEFAULT_MARKETS,
    Freshness,
    Markets,
)
from shelfwatch.sources import schemas
from shelfwatch.sources.warehouse import Warehouse
from shelfwatch.streaming import apple as apple_streams
from shelfwatch.streaming import discovery, monitoring, sink
from shelfwatch.streaming import play as play_streams

logger = logging.getLogger("shelfwatch")

Options = argparse.Namespace
Command = Callable[[Warehouse, Options], None]
Commands = argparse._SubParsersAction

STREAMS = {
    "play-ingest": play_streams.ingest,
    "play-prices": play_streams.follow_prices,
    "apple-reconcile": apple_streams.reconcile,
    "apple-spider": apple_streams.follow_crawl,
    "discovery": discovery.discover,
    "fetch-health": monitoring.watch_fetches,
    "rate-limits": monitoring.watch_rate_limits,
}


def _setup(warehouse: Warehouse, options: Options) -> None:
    """create the missing tables and seed the crawl grid"""
    catalogue.set_up(warehouse)


def _import(warehouse: Warehouse, options: Options) -> None:
    """register app ids from text files"""
    failure = imports.import_files(warehouse, options.store, options.files).failure
    if failure:
        raise DataQualityError(
            f"line {failure.first_bad_line} of {failure.file_name} is no app id"
        )


def _publish(warehouse: Warehouse, options: Options) -> None:
    """add daily increments to the app export"""
    responses_df = warehouse.scan(f"{options.store}_responses")
    increments.publish_daily_increments(
        warehouse, options.store, responses_df, options.output, options.days
    )


def _merge(warehouse: Warehouse, options: Options) -> None:
    """merge the increments of the app export into its base"""
    increments.merge(warehouse.spark, options.store, options.output)


def _refetch(warehouse: Warehouse, options: Options) -> None:
    """write refetch requests for apps that are stale or cannot be exported"""
    freshness = Freshness(timedelta(days=options.max_age), options.as_of)
    refetch.plan_refetch(
        warehouse,
        options.store,
        warehouse.scan(f"{options.store}_responses"),
        freshness,
    )


def _markets_from_options(options: Options) -> Markets:
    return Markets(options.country, options.language, tuple(options.extra_countries))


def _play_scrape(warehouse: Warehouse, options: Options) -> None:
    """process pending apps and those reachable through their similar-app lists"""
    play.scrape(
        warehouse,
        warehouse.scan("play_responses"),
        _markets_from_options(options),
        options.strict,
    )


def _play_ingest(warehouse: Warehouse, options: Options) -> None:
    """ingest every app that has a landed response, registered or not"""
    play.ingest(
        warehouse,
        warehouse.scan("play_responses"),
        _markets_from_options(options),
        options.strict,
    )


def _play_refresh(warehouse: Warehouse, options: Options) -> None:
    """merge newer fetches into the stored documents"""
    play.refresh(warehouse, warehouse.scan("play_responses"))


def _play_backfill(warehouse: Warehouse, options: Options) -> None:
    """backfill missing prices for refreshed or streamed apps"""
    play.backfill_prices(
        warehouse, warehouse.scan("play_responses"), _markets_from_options(options)
    )


def _play_export(warehouse: Warehouse, options: Options) -> None:
    """export apps and prices as Parquet"""
    if options.by_market or options.only:
        exports.export_play_apps_by_market(
            warehouse, options.output, options.only, options.strict, options.level
        )
    else:
        exports.export_play_apps(
            warehouse,
            options.output,
            options.require_similar,
            options.strict,
            options.level,
        )
    exports.export_play_prices(warehouse, options.output, options.level)


def _play_paths(warehouse: Warehouse, options: Options) -> None:
    """report schema drift: fields whose path in the store's payloads has changed"""
    play.discover_paths(warehouse, warehouse.scan("play_responses"))


def _apple_spider(warehouse: Warehouse, options: Options) -> None:
    """advance the crawl using the landed listing pages"""
    apple.spider(warehouse, warehouse.scan("apple_pages"), options.storefront)


def _apple_scrape(warehouse: Warehouse, options: Options) -> None:
    """process pending apps from complete request batches"""
    apple.ingest(
        warehouse,
        warehouse.scan("apple_responses"),
        only_known=not options.include_unknown,
    )


def _apple_refresh(warehouse: Warehouse, options: Options) -> None:
    """merge newer batches into the stored documents"""
    apple.refresh(warehouse, warehouse.scan("apple_responses"))


def _apple_export(warehouse: Warehouse, options: Options) -> None:
    """export apps as Parquet"""
    exports.export_apple_apps(warehouse, options.output, options.strict, options.level)


def _history(warehouse: Warehouse, options: Options) -> None:
    """rebuild the change history of all apps"""
    feeds = ("play_responses", "apple_responses")
    history.rebuild(
        warehouse,
        *(warehouse.scan(feed, schemas.LANDING_SCHEMAS[feed]) for feed in feeds),
    )


def _study(warehouse: Warehouse, options: Options) -> None:
    """build the analysis table of both stores from their exports"""
    export_paths = (
        f"{options.exports}/{name}"
        for name in (exports.PLAY_APPS, exports.APPLE_APPS, exports.PLAY_PRICES)
    )
    exports.export_study_table(warehouse.spark, *export_paths, options.output)


def _audit(warehouse: Warehouse, options: Options) -> None:
    """run data quality checks on the stored tables"""
    quality.audit(warehouse, options.strict).orderBy("table_name", "rule_name").show(
        100, truncate=False
    )


def _repair(warehouse: Warehouse, options: Options) -> None:
    """register unknown apps that have orphaned rows"""
    logger.info(
        "registered %d apps",
        quality.repair_orphans(warehouse).filter("registered").count(),
    )


def _compact(warehouse: Warehouse, options: Options) -> None:
    """compact each table into a single batch of its current rows, bucketed by key"""
    catalogue.compact(warehouse, options.tables)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """run a streaming job that updates tables as fetches land"""
    stream_options = sink.Pace(
        options.interval, options.max_files, options.max_lateness
    )
    STREAMS[options.name](warehouse, stream_options).awaitTermination()


def _query(warehouse: Warehouse, options: Options) -> None:
    """run a named query without changing the warehouse"""
    result_df = registry.get_queries()[options.name](
        warehouse.spark, warehouse.location
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(options.rows)


def _add_command(
    subparsers: Commands, name: str, handler: Command, strict: bool = False
) -> argparse.ArgumentParser:
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    if strict:
        parser.add_argument(
            "--strict",
            action="store_true",
            help="fail on bad data instead of setting it aside",
        )
    return parser


def _add_store_parser(subparsers: Commands, store: str) -> Commands:
    parser = subparsers.add_parser(
        store, help=f"collect and export {store.title()} apps"
    )
    parser.set_defaults(store=store, sets_up=True)
    store_subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(store_subparsers, "import", _import).add_argument("files", nargs="+")
    publish_parser = _add_command(store_subparsers, "publish", _publish)
    publish_parser.add_argument("output")
    publish_parser.add_argument(
        "days",
        nargs="*",
        type=date.fromisoformat,
        help="UTC days; all that have news if none",
    )
    _add_command(store_subparsers, "merge", _merge).add_argument("output")
    refetch_parser = _add_command(store_subparsers, "refetch", _refetch)
    refetch_parser.add_argument(
        "--max-age", type=float, default=DEFAULT_FRESHNESS.max_age.days, help="in days"
    )
    refetch_parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="a time in UTC; by default the latest check",
    )
    return store_subparsers


def _add_export_command(
    subparsers: Commands, handler: Command
) -> argparse.ArgumentParser:
    parser = _add_command(subparsers, "export", handler, strict=True)
    parser.add_argument("output")
    parser.add_argument(
        "--level",
        type=int,
        default=exports.ARCHIVE_LEVEL,
        help="zstd level (default: %(default)s)",
    )
    return parser


def _add_play_commands(subparsers: Commands) -> None:
    for name, handler in (
        ("scrape", _play_scrape),
        ("ingest", _play_ingest),
        ("backfill", _play_backfill),
    ):
        parser = _add_command(
            subparsers, name, handler, strict=handler is not _play_backfill
        )
        parser.add_argument("--country", default=DEFAULT_MARKETS.home_country)
        parser.add_argument("--language", default=DEFAULT_MARKETS.language)
        parser.add_argument(
            "--extra-countries", nargs="*", default=DEFAULT_MARKETS.extra_countries
        )
    _add_command(subparsers, "refresh", _play_refresh)
    _add_command(subparsers, "paths", _play_paths)
    layout_group = _add_export_command(
        subparsers, _play_export
    ).add_mutually_exclusive_group()
    layout_group.add_argument(
        "--require-similar",
        action="store_true",
        help="leave out apps without similar apps",
    )
    layout_group.add_argument(
        "--by-market", action="store_true", help="one folder per country and language"
    )
    layout_group.add_argument(
        "--only",
        nargs=2,
        action="append",
        default=[],
        metavar=("COUNTRY", "LANGUAGE"),
        help="rewrite only this market",
    )


def _add_apple_commands(subparsers: Commands) -> None:
    _add_command(subparsers, "spider", _apple_spider).add_argument(
        "--storefront", default=APPLE_STOREFRONT
    )
    _add_command(subparsers, "scrape", _apple_scrape).add_argument(
        "--include-unknown", action="store_true"
    )
    _add_command(subparsers, "refresh", _apple_refresh)
    _add_export_command(subparsers, _apple_export)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfwatch", description=__doc__)
    parser.add_argument("warehouse", help="the folder of the landed and stored tables")
    parser.set_defaults(sets_up=False)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    _add_command(subparsers, "setup", _setup)
    _add_play_commands(_add_store_parser(subparsers, "play"))
    _add_apple_commands(_add_store_parser(subparsers, "apple"))
    _add_command(subparsers, "history", _history).set_defaults(sets_up=True)
    study_parser = _add_command(subparsers, "study", _study)
    study_parser.add_argument(
        "exports", help="the folder that holds the exports of both stores"
    )
    study_parser.add_argument("output")
    _add_command(subparsers, "audit", _audit, strict=True)
    _add_command(subparsers, "repair", _repair)
    _add_command(subparsers, "compact", _compact).add_argument("tables", nargs="+")
    stream_parser = _add_command(subparsers, "stream", _stream)
    stream_parser.set_defaults(sets_up=True)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--interval",
        help='such as "1 minute"; without it the stream catches up and stops',
    )
    stream_parser.add_argument(
        "--max-files",
        type=int,
        default=sink.AVAILABLE_NOW.max_files,
        help="landed files per micro-batch",
    )
    stream_parser.add_argument(
        "--max-lateness",
        help='such as "3 days"; bounds the state, but later fetches are not counted',
    )
    query_parser = _add_command(subparsers, "query", _query)
    query_parser.add_argument(
        "name",
        choices=sorted(registry.get_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    query_parser.add_argument(
        "--save", help="a new folder to write the whole result to, as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="rows to show without --save"
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 on bad data, an invalid path or a concurrent write conflict."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logger.setLevel(logging.INFO)
    warehouse = Warehouse(spark or build_session(), options.warehouse)
    try:
        if options.sets_up and not catalogue.is_set_up(warehouse):
            catalogue.set_up(warehouse)
        options.run(warehouse, options)
    except (
        AnalysisException,
        ConcurrentCommitError,
        DataQualityError,
        FileNotFoundError,
        UsageError,
    ) as error:
        logger.error("error: %s", error)
        return 1
    return 0

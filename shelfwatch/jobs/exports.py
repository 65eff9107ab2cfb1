"""Export the catalogue as typed, highly compressed Parquet.

Each export is a plain Parquet directory with a fixed name in the output location, and a rerun overwrites it. Invalid
documents go to a directory of the same name under ``_quarantine``, or fail the export in strict mode.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shelfwatch.analytics import study
from shelfwatch.errors import DataQualityError
from shelfwatch.functions import sql, times
from shelfwatch.jobs import catalogue
from shelfwatch.operators import documents
from shelfwatch.operators.relational import aggregate
from shelfwatch.sources.outputs import replacing
from shelfwatch.sources.staging import staged
from shelfwatch.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

PLAY_APPS = "play_export"
PLAY_APPS_BY_MARKET = "play_export_by_market"
PLAY_PRICES = "play_price_export"
APPLE_APPS = "apple_export"
STUDY_TABLE = "app_study"
QUARANTINE = "_quarantine"

# Exports are written once and read often, which justifies a zstd level that compresses only a few MB per second.
ARCHIVE_LEVEL = 19
# zstd level for short-lived output that will soon be merged or rebuilt.
WORKING_LEVEL = 3

# At ARCHIVE_LEVEL, zstd initializes about 90 MB of tables per page and already handles repeated values. Pages are
# therefore limited by size rather than to 20,000 rows, and dictionary encoding is disabled.
_LARGE_PAGE_OPTIONS = {
    "parquet.page.row.count.limit": "1000000",
    "parquet.enable.dictionary": "false",
}

# Low-cardinality columns are the exception. ARCHIVE_LEVEL is slowest on these, and dictionary encoding leaves only
# a fraction of their bytes to compress.
_DICTIONARY_COLUMNS = frozenset(
    """permissions data_safety installs genre_id content_rating content_rating_description privacy_nutrition_labels
    supported_devices genres genre_ids primary_genre languages content_advisories country currency""".split()
)

APPS_PER_FILE = 250_000
# With fewer apps, a task would spend more time initializing pages than writing them.
_MIN_APPS_PER_TASK = 1_000
REQUIRED_PRICE_COLUMNS = ("scraped_when", "app_id", "country", "currency", "price")

_MARKET_COLUMNS = list(documents.MARKET_FIELDS)


def _leaf_paths(path: str, data_type: DataType) -> Iterator[str]:
    """Yield the Parquet path of each leaf field in a column."""
    if isinstance(data_type, ArrayType):
        yield from _leaf_paths(f"{path}.list.element", data_type.elementType)
    elif isinstance(data_type, StructType):
        for field in data_type:
            yield from _leaf_paths(f"{path}.{field.name}", field.dataType)
    else:
        yield path


def write(
    rows: DataFrame,
    output: str,
    name: str,
    level: int,
    partition_by: Sequence[str] = (),
    only: Sequence[Mapping[str, str]] = (),
) -> None:
    """Overwrite the directory ``output/name``, or just the partitions listed in ``only``."""
    writer = rows.write.options(**_LARGE_PAGE_OPTIONS).option(
        "parquet.compression.codec.zstd.level", level
    )
    for column in _DICTIONARY_COLUMNS.intersection(rows.columns):
        for path in _leaf_paths(column, rows.schema[column].dataType):
            writer = writer.option(f"parquet.enable.dictionary#{path}", True)
    with replacing(rows.sparkSession, output, name, only) as temp_path:
        writer.partitionBy(*partition_by).parquet(temp_path, compression="zstd")
    logger.info("exported %s/%s", output, name)


def _publish(
    rows: DataFrame, output: str, name: str, level: int, **partition_options: Sequence
) -> DataFrame:
    write(rows, output, name, level, **partition_options)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{output}/{name}")


def _validate_for_export(
    parsed: DataFrame, store: str, output: str, name: str, strict: bool
) -> DataFrame:
    """Quarantine the invalid rows of the staged ``documents.prepare_export`` output and return the valid rows."""
    invalid_df = documents.unsound(parsed, store)
    if strict:
        catalogue.raise_if_rejected(invalid_df)
    with replacing(parsed.sparkSession, output, f"{QUARANTINE}/{name}") as temp_path:
        invalid_df.write.parquet(temp_path, compression="zstd")
    return parsed.filter("rejected IS NULL").drop("rejected")


def _target_file_count(spark: SparkSession, apps: int) -> int:
    """Return how many equal-sized files keep all cores busy, with at most about ``APPS_PER_FILE`` apps per file."""
    num_cores = spark.sparkContext.defaultParallelism
    min_files = max(math.ceil(apps / APPS_PER_FILE), 1)
    return max(
        min_files,
        min(math.ceil(min_files / num_cores) * num_cores, apps // _MIN_APPS_PER_TASK),
    )


def _repartition_evenly(rows: DataFrame) -> DataFrame:
    """Repartition by app id. Staged files inherit the table's batch skew, so the largest would dominate compression time."""
    return rows.repartition(
        _target_file_count(rows.sparkSession, rows.count()), "app_id"
    )


def export_play_apps(
    warehouse: Warehouse,
    output: str,
    require_similar: bool = False,
    strict: bool = False,
    level: int = ARCHIVE_LEVEL,
) -> DataFrame:
    """Export the valid Play documents. ``require_similar`` excludes apps that have no similar apps."""
    with staged(
        documents.prepare_export(warehouse.scan("play_scraped"), "play"),
        warehouse.spark,
    ) as parsed:
        rows = _validate_for_export(parsed, "play", output, PLAY_APPS, strict)
        rows = rows.filter("array_size(similar) > 0") if require_similar else rows
        return _publish(_repartition_evenly(rows), output, PLAY_APPS, level)


def _repartition_by_market(rows: DataFrame) -> DataFrame:
    """Assign each small market to a single partition and salt the large markets across several.

    There is at most one large market per target file, which bounds the broadcast. A market's files go to consecutive
    partitions, so no task writes two files for the same market.
    """
    spark, num_apps = rows.sparkSession, rows.count()
    num_files = _target_file_count(spark, num_apps)
    large_markets_df = aggregate(
        rows,
        _MARKET_COLUMNS,
        files=f"ceil(count(*) * {num_files} / {max(num_apps, 1)})",
    ).filter("files > 1")
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * num_files
    )
    partition_id = f"int(pmod(hash({', '.join(_MARKET_COLUMNS)}) + pmod(hash(app_id), coalesce(files, 1L)), {num_partitions}))"
    return (
        rows.join(F.broadcast(large_markets_df), _MARKET_COLUMNS, "left")
        .repartitionById(num_partitions, F.expr(partition_id))
        .select(*rows.columns)
    )


def export_play_apps_by_market(
    warehouse: Warehouse,
    output: str,
    only: Sequence[tuple[str, str]] = (),
    strict: bool = False,
    level: int = ARCHIVE_LEVEL,
) -> DataFrame:
    """Export Play apps partitioned by country and language. ``only`` limits the overwrite to the given pairs.

    If an overwritten market no longer has any apps, its partition is removed from the export.
    """
    markets = [dict(zip(_MARKET_COLUMNS, pair)) for pair in only]
    with staged(
        documents.prepare_export(
            warehouse.scan("play_scraped"), "play", *_MARKET_COLUMNS
        ),
        warehouse.spark,
    ) as parsed:
        rows = _validate_for_export(parsed, "play", output, PLAY_APPS_BY_MARKET, strict)
        if only:
            selected_markets = sql.array(
                f"array({sql.literals(pair)})" for pair in only
            )
            rows = rows.filter(
                f"array_contains({selected_markets}, {sql.array(_MARKET_COLUMNS)})"
            )
        return _publish(
            _repartition_by_market(rows),
            output,
            PLAY_APPS_BY_MARKET,
            level,
            partition_by=_MARKET_COLUMNS,
            only=markets,
        )


def export_play_prices(
    warehouse: Warehouse, output: str, level: int = ARCHIVE_LEVEL
) -> DataFrame:
    """Export all stored prices, converting only ``scraped_when`` to a timestamp. An empty export keeps its schema."""
    prices = warehouse.read("play_prices")
    incomplete_row = prices.filter(
        " OR ".join(f"{column} IS NULL" for column in REQUIRED_PRICE_COLUMNS)
    ).first()
    if incomplete_row:
        raise DataQualityError(
            f"a price lacks a required value: {incomplete_row.asDict()}"
        )
    rows = prices.selectExpr(
        f"{times.from_epoch_seconds('scraped_when')} AS scraped_when",
        "* EXCEPT (scraped_when)",
    )
    return _publish(rows, output, PLAY_PRICES, level)


def export_apple_apps(
    warehouse: Warehouse, output: str, strict: bool = False, level: int = ARCHIVE_LEVEL
) -> DataFrame:
    """Export the valid Apple documents."""
    with staged(
        documents.prepare_export(warehouse.scan("apple_scraped"), "apple"),
        warehouse.spark,
    ) as parsed:
        return _publish(
            _repartition_evenly(
                _validate_for_export(parsed, "apple", output, APPLE_APPS, strict)
            ),
            output,
            APPLE_APPS,
            level,
        )


def export_study_table(
    spark: SparkSession, play_apps: str, apple_apps: str, prices: str, output: str
) -> DataFrame:
    """Build and export the analysis table of both stores' apps from the three export directories."""
    study_df = study.build_app_table(
        *map(spark.read.parquet, (play_apps, apple_apps, prices))
    )
    return _publish(study_df, output, STUDY_TABLE, WORKING_LEVEL)

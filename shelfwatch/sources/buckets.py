"""Hash-bucketed Parquet tables, which Spark can join and aggregate on the bucket key without a shuffle.

Spark treats a directory as bucketed only if a catalog table declares it so. The tables here are external tables in the
session catalog, so dropping one removes only its metadata and leaves the data files in place.
"""

from __future__ import annotations

import atexit
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.operators.relational import union

# Bucket count used when a table is created or compacted; defaults to the number of shuffle partitions.
BUCKETS_SETTING = "spark.shelfwatch.buckets"

_RUN_ID = uuid.uuid4()
# Maps each catalog table created by this process to the batch numbers registered as its partitions.
_registered_batches: dict[str, set[int]] = {}


@atexit.register
def _drop_catalog_tables() -> None:
    """Drop this process's tables on exit so that they do not accumulate in a persistent catalog."""
    if _registered_batches and (spark := SparkSession.getActiveSession()):
        for table_name in _registered_batches:
            spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def bucket_count(spark: SparkSession) -> int:
    return int(
        spark.conf.get(BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions"))
    )


@dataclass(frozen=True)
class BucketSpec:
    """Hash bucketing on the ``key`` columns into ``count`` buckets."""

    key: tuple[str, ...]
    count: int

    def dealt(self, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` into one partition per bucket, so joins to tables with this spec need no new shuffle."""
        return rows.repartition(self.count, *self.key)

    def absent_from(
        self, rows: DataFrame, *tables: DataFrame, on: Sequence[str] = ()
    ) -> DataFrame:
        """Return the rows whose key is in none of ``tables``, which share this bucket spec and are not shuffled.

        Uses a left outer join because Spark would push an anti join below the repartition, and then shuffle any table
        with fewer buckets than ``rows`` originally had partitions.
        """
        join_keys = list(on or self.key)
        existing_df = union(table.select(*join_keys) for table in tables).withColumn(
            "_present", F.lit(True)
        )
        return (
            self.dealt(rows)
            .join(existing_df, join_keys, "left")
            .filter("_present IS NULL")
            .select(*rows.columns)
        )

    def write(self, rows: DataFrame, path: str) -> None:
        """Write ``rows`` to a new directory, with one sorted file per non-empty bucket."""
        table_name = f"shelfwatch_{uuid.uuid4().hex}"
        writer = self.dealt(rows).write.bucketBy(self.count, *self.key)
        writer.sortBy(*self.key).saveAsTable(
            table_name, "parquet", path=path, compression="zstd"
        )
        rows.sparkSession.sql(f"DROP TABLE {table_name}")


class BucketedTable:
    """An external, bucketed catalog table at ``path``, partitioned by the integer column ``partition_col``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        buckets: BucketSpec,
        partition_col: str,
    ) -> None:
        self._spark = spark
        self.buckets = buckets
        self._number = partition_col
        bucket_cols = ", ".join(buckets.key)
        ddl = f"""({schema}, {partition_col} INT) USING parquet PARTITIONED BY ({partition_col})
            CLUSTERED BY ({bucket_cols}) SORTED BY ({bucket_cols}) INTO {buckets.count} BUCKETS LOCATION {sql.literal(path)}"""
        self._name = f"shelfwatch_{uuid.uuid5(_RUN_ID, spark.sparkContext.applicationId + ddl).hex}"
        if self._name not in _registered_batches:
            spark.sql(f"CREATE TABLE IF NOT EXISTS {self._name} {ddl}")
            _registered_batches.setdefault(self._name, set())

    def attach(self, paths: Mapping[int, str]) -> None:
        """Register directories written by ``BucketSpec.write`` as partitions, keyed by batch number.

        Each partition is registered only once, so a long-running stream does not re-add all its batches on every read.
        """
        if new_batches := sorted(paths.keys() - _registered_batches[self._name]):
            clauses = (
                f"PARTITION ({self._number} = {batch_no}) LOCATION {sql.literal(paths[batch_no])}"
                for batch_no in new_batches
            )
            self._spark.sql(
                f"ALTER TABLE {self._name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )
            _registered_batches[self._name].update(new_batches)

    def forget(self) -> None:
        """Drop the table from the catalog without deleting its data files."""
        self._spark.sql(f"DROP TABLE IF EXISTS {self._name}")
        del _registered_batches[self._name]

    def insert(self, rows: DataFrame, batch_no: int) -> None:
        """Append ``rows`` to partition ``batch_no``. Columns are matched by position, so must be in table order."""
        self.buckets.dealt(rows).withColumn(
            self._number, F.lit(batch_no)
        ).write.insertInto(self._name)

    def between(self, first: int, last: int) -> DataFrame:
        """Read partitions ``first`` through ``last``, inclusive."""
        df = self._spark.table(self._name).filter(
            f"{self._number} BETWEEN {first} AND {last}"
        )
        # Strip the table qualifiers from the columns; a union preserves bucketing only if they are unqualified.
        return df.toDF(*df.columns)

"""Tables stored as immutable Parquet partitions, ``<table>/batch_no=N``, with one partition per write."""

from __future__ import annotations

import dataclasses
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.operators.relational import union
from shelfwatch.sources import schemas
from shelfwatch.sources.buckets import BucketedTable, BucketSpec, bucket_count

BATCH_COLUMN = "batch_no"


@dataclass(frozen=True)
class TableChange:
    """A pending write that appends ``rows`` to a table, or overwrites the table if ``replace`` is set.

    An overwrite may also ``rebucket`` a table that has a bucket key.
    """

    rows: DataFrame
    replace: bool = False
    rebucket: bool = False


@dataclass(frozen=True)
class TableManifest:
    """Table metadata: an optional ``adopted`` plain Parquet directory, and the batch range in each table directory.

    Batch numbers are contiguous, so the manifest does not grow with the number of batches.
    """

    name: str
    schema: str | None
    adopted: str | None = None
    spans: dict[str, list[int]] = dataclasses.field(default_factory=dict)
    last_batch: int = 0
    bucket_count: int | None = None
    highest_id: int | None = None

    @property
    def exists(self) -> bool:
        return bool(self.adopted or self.spans)

    @property
    def buckets(self) -> BucketSpec | None:
        """The table's bucket spec, or None if it is not bucketed."""
        return (
            BucketSpec(schemas.BUCKET_KEYS[self.name], self.bucket_count)
            if self.bucket_count
            else None
        )

    def dealt(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` to match the table's buckets, or return it unchanged if the table is not bucketed."""
        return self.buckets.dealt(df) if self.buckets else df

    def batch_folders(self, *table_dirs: str) -> dict[int, str]:
        """Map each batch number to its partition path under ``table_dirs``, or all table directories by default."""
        ranges = {
            path: range(self.spans[path][0], self.spans[path][1] + 1)
            for path in table_dirs or self.spans
        }
        return {
            batch_no: f"{path}/{BATCH_COLUMN}={batch_no}"
            for path in ranges
            for batch_no in ranges[path]
        }

    def adopted_rows(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.adopted)
            .selectExpr("*", f"0 AS {BATCH_COLUMN}")
        )

    def batch_rows(self, spark: SparkSession) -> DataFrame:
        if not self.buckets:
            reader = spark.read.format("parquet").schema(
                f"{self.schema}, {BATCH_COLUMN} INT"
            )
            return union(
                reader.load([*self.batch_folders(path).values()], basePath=path)
                for path in self.spans
            )
        partition_paths = self.batch_folders()
        table = BucketedTable(
            spark, [*self.spans][-1], self.schema, self.buckets, BATCH_COLUMN
        )
        table.attach(partition_paths)
        return table.between(min(partition_paths), max(partition_paths))

    def rows(self, spark: SparkSession) -> DataFrame:
        """Read all rows as written, with their ``batch_no``, which is 0 for rows in the ``adopted`` directory."""
        sources = ((self.adopted, self.adopted_rows), (self.spans, self.batch_rows))
        return union(read(spark) for is_present, read in sources if is_present)

    def emptied(self) -> TableManifest:
        return dataclasses.replace(self, adopted=None, spans={}, bucket_count=None)

    @property
    def last_partition(self) -> str:
        return f"{self.name}/{BATCH_COLUMN}={self.last_batch}"

    def changed(
        self, change: TableChange, staging_dir: str, location: str
    ) -> tuple[TableManifest, int]:
        """Write the next partition under ``staging_dir``; return the updated manifest and the number of rows written.

        The returned manifest is valid only once the partition has been moved to ``location``.
        """
        spark = change.rows.sparkSession
        base_manifest = self.emptied() if change.replace else self
        df = (
            change.rows.selectExpr(*schemas.columns(self.name))
            if self.name in schemas.CATALOGUE_SCHEMAS
            else change.rows
        )
        table_dir = f"{location}/{self.name}"
        batch_no = self.last_batch + 1
        needs_initial_buckets = (
            self.name in schemas.ALWAYS_BUCKETED and not self.buckets
        )
        should_set_buckets = (
            needs_initial_buckets
            or change.rebucket
            and self.name in schemas.BUCKET_KEYS
        )
        manifest = dataclasses.replace(
            base_manifest,
            schema=schemas.CATALOGUE_SCHEMAS.get(self.name)
            or df.schema.toNullable().toDDL(),
            spans=base_manifest.spans
            | {
                table_dir: [base_manifest.spans.get(table_dir, [batch_no])[0], batch_no]
            },
            last_batch=batch_no,
            bucket_count=(
                bucket_count(spark) if should_set_buckets else self.bucket_count
            ),
        )
        staging_path = f"{staging_dir}/{manifest.last_partition}"
        if manifest.buckets:
            manifest.buckets.write(df, staging_path)
        else:
            df.write.parquet(staging_path, compression="zstd")

        staged_df = (
            spark.read.schema(manifest.schema)
            .parquet(staging_path)
            .selectExpr("*", f"{batch_no} AS {BATCH_COLUMN}")
        )
        if self.name not in schemas.ROW_ID_COLUMNS:
            return manifest, staged_df.count()
        unscanned_df = (
            union([staged_df, self.adopted_rows(spark)])
            if self.adopted and self.highest_id is None
            else staged_df
        )
        max_id_expr = f"greatest(max({schemas.ROW_ID_COLUMNS[self.name]}), {self.highest_id or 0})"
        row_count, highest_id = unscanned_df.selectExpr(
            f"count_if({BATCH_COLUMN} > 0)", max_id_expr
        ).first()
        return dataclasses.replace(manifest, highest_id=highest_id), row_count

"""A directory of append-only Parquet tables with atomic multi-table commits.

A job adds one partition to each table, then publishes a small pointer file recording every table's last partition.
Readers ignore later partitions, so a failed job's partial writes are invisible and its rerun reuses the same partitions.
``<location>/<table>.parquet`` is the landing path for fetchers, and is also how existing tables are adopted.
"""

from __future__ import annotations

import json
import threading
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.errors import ConcurrentCommitError
from shelfwatch.session import new_shared_path, configure_session
from shelfwatch.sources import scans, schemas
from shelfwatch.sources.batches import TableChange, TableManifest
from shelfwatch.sources.files import FileSystem
from shelfwatch.sources.outputs import OutputStagingArea
from shelfwatch.sources.resolution import (
    AMENDED_TABLE_KEYS,
    amendments_table_name,
    apply_changes,
    resolve_current_rows,
)

_commit_lock = threading.Lock()


def append(df: DataFrame) -> TableChange:
    return TableChange(df)


def replace(df: DataFrame) -> TableChange:
    return TableChange(df, replace=True)


class Warehouse:
    """A snapshot of the tables under ``location`` as of the last refresh, plus its own commits. One writer per table."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = configure_session(spark)
        self._files = FileSystem(spark, str(location))
        self.location = self._files.qualified(str(location))
        self.version, self._pointer = 0, {
            "plain_location": self.location,
            "tables": {},
            "marks": {},
        }
        self.refresh()

    @property
    def marks(self) -> Mapping[str, int | str]:
        """The progress marker of each resumable job."""
        return self._pointer["marks"]

    def refresh(self) -> None:
        """Update the snapshot to the latest commit."""
        self.version, self._pointer = self._newest()

    def branch(self, location: str | None = None) -> Warehouse:
        """Return a warehouse that reads these tables but writes elsewhere, for dry runs and read-only inputs."""
        branch = Warehouse(
            self.spark, location or new_shared_path(self.spark, "branch")
        )
        if not branch.version:
            branch._pointer = {**self._pointer, "marks": {}}
        return branch

    def table(self, name: str) -> TableManifest:
        if name in self._pointer["tables"]:
            return TableManifest(**self._pointer["tables"][name])
        path = f"{self._pointer['plain_location']}/{name}.parquet"
        exists = name in schemas.SCHEMAS and FileSystem(self.spark, path).exists(path)
        return TableManifest(name, schemas.SCHEMAS.get(name), path if exists else None)

    def has(self, table: str) -> bool:
        return self.table(table).exists

    def read(self, table: str, schema: str | StructType | None = None) -> DataFrame:
        """Return the table's current rows. A missing table raises an error, or reads as empty if ``schema`` is given."""
        if not (manifest := self.table(table)).exists:
            if schema is None:
                raise FileNotFoundError(f"no table {table} in {self.location}")
            return self.spark.createDataFrame([], schema).limit(0)
        base_df = resolve_current_rows(table, manifest.rows(self.spark))
        amendments = self.table(amendments_table_name(table))
        if not amendments.exists:
            return base_df
        changed_keys_df = amendments.rows(self.spark).select(*AMENDED_TABLE_KEYS[table])
        return apply_changes(
            base_df,
            manifest.dealt(changed_keys_df),
            manifest.dealt(self.read(amendments.name)),
        )

    def scan(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table and, if configured, repartition it for text parsing."""
        return scans.repartition_for_parsing(self.read(table, schema))

    def stream(
        self, table: str, max_files: int | None = None, parsed: bool = True
    ) -> DataFrame:
        """Stream the landing files of ``table``, at most ``max_files`` per micro-batch."""
        stream_df = scans.read_file_stream(
            self.spark, self.table(table).adopted, self.read(table).schema, max_files
        )
        return scans.repartition_for_parsing(stream_df) if parsed else stream_df

    def commit(
        self,
        changes: Mapping[str, TableChange],
        marks: Mapping[str, int | str] | None = None,
    ) -> dict[str, int]:
        """Write all changes in parallel, publish them with the job's progress ``marks`` and return row counts by table."""
        with OutputStagingArea(
            self.spark, self.location
        ) as staging_area, ThreadPoolExecutor(max(len(changes), 1)) as pool:
            writers = {
                name: inheritable_thread_target(self.spark)(self.table(name).changed)
                for name in changes
            }
            futures = [
                pool.submit(
                    writers[name], changes[name], staging_area.path, self.location
                )
                for name in changes
            ]
            results = [future.result() for future in futures]
            manifests = [
                table
                for table, row_count in results
                if row_count or changes[table.name].replace or not self.has(table.name)
            ]
            replaced_tables = [
                name
                for name in AMENDED_TABLE_KEYS
                if name in changes and changes[name].replace
            ]
            self._publish(
                manifests
                + [
                    self.table(amendments_table_name(name)).emptied()
                    for name in replaced_tables
                ],
                marks or {},
                staging_area,
            )
        return {table.name: row_count for table, row_count in results}

    def _publish(
        self,
        manifests: list[TableManifest],
        marks: Mapping[str, int | str],
        staging_area: OutputStagingArea,
    ) -> None:
        entries = {table.name: asdict(table) for table in manifests}

        def apply_commit(pointer: dict) -> dict:
            return {
                **pointer,
                "tables": pointer["tables"] | entries,
                "marks": {**pointer["marks"], **marks},
            }

        with _commit_lock:
            version, latest_pointer = self._newest(*entries)
            for partition in (
                table.last_partition for table in manifests if table.spans
            ):
                staging_area.put_in_place(partition)
            while not self._files.publish_text(
                self._pointer_file(version + 1),
                json.dumps(apply_commit(latest_pointer), indent=1),
            ):
                version, latest_pointer = self._newest(*entries)
        self.version, self._pointer = version + 1, apply_commit(self._pointer)

    def _pointer_file(self, version: int) -> str:
        return f"{self.location}/_commits/{version:08d}.json"

    def _newest(self, *tables_to_check: str) -> tuple[int, dict]:
        """Find the latest version and pointer by exponential search. Fail if another job changed ``tables_to_check``."""
        version, stride = self.version, 1
        while stride:
            if self._files.exists(self._pointer_file(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        pointer = (
            json.loads(self._files.read_text(self._pointer_file(version)))
            if version
            else self._pointer
        )
        for table in tables_to_check:
            if pointer["tables"].get(table) != self._pointer["tables"].get(table):
                raise ConcurrentCommitError(
                    f"another job has changed {table} in {self.location}"
                )
        return version, pointer

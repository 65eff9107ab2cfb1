"""Staging tables that materialize an expensive intermediate result for jobs that read it several times.

Unlike a checkpoint, a staged table supports column and partition pruning, which matters when small flags
are stored alongside full documents, and gives Spark accurate size statistics for join planning. Each staged
table gets a new directory under the shared directory; these are the only directories the library ever deletes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.sources.files import ScratchFolder

_staged_folders: WeakKeyDictionary[DataFrame, ScratchFolder] = WeakKeyDictionary()
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete everything this thread stages inside the block when the block exits, even on error.

    A long-running application then needs scratch space for only one job or micro-batch at a time. Scopes may be
    nested. Results that depend on staged tables must be consumed inside the block.
    """
    with ExitStack() as cleanup_stack:
        cleanup_stack.callback(_scope.reset, _scope.set(cleanup_stack))
        yield


def register_cleanup(callback: Callable[[], None]) -> None:
    """Register ``callback`` to run when the current ``scratch_scope`` exits. Does nothing outside a scope."""
    if cleanup_stack := _scope.get():
        cleanup_stack.callback(callback)


def schedule_deletion(folder: ScratchFolder) -> None:
    """Delete a newly written directory when the current ``scratch_scope`` exits, or otherwise on application exit."""
    folder.remove_on_exit()
    register_cleanup(folder.remove)


def stage(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. The files are deleted via ``release`` or ``schedule_deletion``."""
    folder = ScratchFolder(rows.sparkSession)
    try:
        rows.write.partitionBy(*partition_by).parquet(folder.path)
    finally:
        schedule_deletion(folder)
    staged_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _staged_folders[staged_df] = folder
    return staged_df


def release(staged_df: DataFrame) -> None:
    """Delete the files of a ``stage`` result that will not be read again. Does nothing for other DataFrames."""
    if folder := _staged_folders.pop(staged_df, None):
        folder.remove()


def restage(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """``stage`` the result of the next iteration, then ``release`` the previous one."""
    next_df = stage(rows)
    release(previous_df)
    return next_df


class StagingLog:
    """An append-only staged table that accumulates rows across iterations."""

    def __init__(self, spark: SparkSession) -> None:
        self._folder = ScratchFolder(spark)
        self._steps = 0
        self._reader = spark.read.option("recursiveFileLookup", True)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` and read back only the newly written data."""
        self._steps += 1
        rows.write.parquet(f"{self._folder.path}/{self._steps}")
        schedule_deletion(self._folder)
        return self._reader.schema(rows.schema).parquet(
            f"{self._folder.path}/{self._steps}"
        )

    def rows(self) -> DataFrame:
        return self._reader.parquet(self._folder.path)


@contextmanager
def staged(rows: DataFrame, spark: SparkSession) -> Iterator[DataFrame]:
    """Like ``stage``, but read back in ``spark`` and deleted when the block exits, as long-running streams require."""
    folder = ScratchFolder(spark)
    try:
        rows.write.parquet(folder.path)
        yield spark.read.schema(rows.schema).parquet(folder.path)
    finally:
        folder.remove()

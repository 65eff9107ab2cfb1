"""Output directories for downstream consumers, at paths that are stable across runs.

Output is written to a staging directory and then renamed into place, so a failed write leaves the previous output
intact. Replaced data is archived under ``_replaced``, since the library never deletes data written by an earlier run.
Parquet readers skip directories whose names start with an underscore.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from shelfwatch.sources.files import ScratchFolder


class OutputStagingArea(ScratchFolder):
    """Context manager for a temporary staging directory inside ``output`` that mirrors its layout."""

    def __init__(self, spark: SparkSession, output: str) -> None:
        super().__init__(spark, str(output))
        self._output = output
        self._kept = f"{output}/_replaced/{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"

    def __enter__(self) -> OutputStagingArea:
        return self

    def __exit__(self, *failure: object) -> None:
        self.remove()

    def put_in_place(self, subdir: str) -> None:
        """Archive the output's existing ``subdir`` and move the staged version, if there is one, into its place."""
        if self.exists(f"{self._output}/{subdir}"):
            self.move(f"{self._output}/{subdir}", f"{self._kept}/{subdir}")
        if self.exists(f"{self.path}/{subdir}"):
            self.move(f"{self.path}/{subdir}", f"{self._output}/{subdir}")


def _partition_path(spark: SparkSession, partition_spec: Mapping[str, str]) -> str:
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return "/".join(
        catalog_utils.getPartitionPathString(column, value)
        for column, value in partition_spec.items()
    )


@contextmanager
def replacing(
    spark: SparkSession,
    output: str,
    name: str,
    partitions: Sequence[Mapping[str, str]] = (),
) -> Iterator[str]:
    """Yield a staging path whose contents replace ``output/name`` when the block exits successfully.

    If ``partitions`` is given, only those are replaced. A listed partition with no staged data is removed from the output.
    """
    with OutputStagingArea(spark, output) as staging_area:
        yield f"{staging_area.path}/{name}"
        for subdir in sorted(
            {f"{name}/{_partition_path(spark, partition)}" for partition in partitions}
        ) or [name]:
            staging_area.put_in_place(subdir)

"""Helpers for reading Parquet data with text columns that are expensive to parse."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sources.files import FileSystem

# Number of parse tasks. Set this if landing tables have fewer row groups than there are cores. It shuffles the text.
PARSE_TASKS_SETTING = "spark.shelfwatch.parseTasks"


def repartition_for_parsing(df: DataFrame) -> DataFrame:
    """Repartition by the first (id) column if configured. Later steps keyed on that id reuse the partitioning."""
    num_tasks = df.sparkSession.conf.get(PARSE_TASKS_SETTING, None)
    return df.repartition(int(num_tasks), df.columns[0]) if num_tasks else df


def read_file_stream(
    spark: SparkSession, path: str, schema: StructType, max_files: int | None = None
) -> DataFrame:
    """Read a Parquet directory or a single Parquet file as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if FileSystem(spark, path).is_file(path):
        # The file source requires a directory or a glob, so build a glob that matches only this file.
        path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path[:-1]) + f"[{path[-1]}]"
    return reader.parquet(path)

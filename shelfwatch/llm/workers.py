"""Distribute this package's code and models to the Python workers on the executors."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from shelfwatch.llm.texts import BLOCK_BYTES, blocks
from shelfwatch.sources.files import ScratchFolder

_ARCHIVE_NAME = "shelfwatch-workers.zip"
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_distribution_lock = threading.Lock()


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    return buffer.getvalue()


def distribute_library(spark: SparkSession) -> None:
    """Make the library importable on all current and future executors via the shared scratch folder."""
    package_dir = Path(__file__).parents[1]
    with _distribution_lock:
        if package_dir.is_dir() and not any(
            file.endswith(_ARCHIVE_NAME) for file in spark.sparkContext.listFiles
        ):
            folder = ScratchFolder(spark)
            folder.write_bytes(
                f"{folder.path}/{_ARCHIVE_NAME}", _zip_package(package_dir)
            )
            folder.remove_on_exit()
            spark.sparkContext.addPyFile(
                folder.qualified(f"{folder.path}/{_ARCHIVE_NAME}")
            )


def clean_text(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def map_blocks(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    sizing_col: Column,
    *other_cols: Column,
) -> Column:
    """Apply ``func`` as an Arrow UDF to blocks of rows, split according to the byte size of ``sizing_col``.

    ``func`` is broadcast along with the model it is bound to, so each worker deserialises it only once. If the session
    has no Arrow batch byte limit, one is set and left in place, because plans are evaluated lazily.
    """
    distribute_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        # A worker holds both a batch and its results in memory. Spark's default suits numeric rows, not documents.
        spark.conf.set(_BATCH_BYTES_SETTING, BLOCK_BYTES)
    broadcast_func = spark.sparkContext.broadcast(func)

    @F.arrow_udf(return_type)
    def apply_to_blocks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                broadcast_func.value(*(col[block] for col in columns))
                for block in blocks(columns[0])
            ]
        )

    return apply_to_blocks(sizing_col, *other_cols)


def map_texts(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
) -> Column:
    """Clean a text column and apply ``func`` to the full texts using ``map_blocks``."""
    return map_blocks(spark, func, return_type, clean_text(text))

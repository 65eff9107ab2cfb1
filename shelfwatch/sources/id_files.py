"""Reader for text files with one app id per line."""

from __future__ import annotations

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwatch.session import checkpoint

_COMPRESSED_FILE_PATTERN = r"\\.(bz2|deflate|gz|lz4|snappy|zst)$"


def read_id_files(
    spark: SparkSession, paths: Sequence[str], store: str, run_id: int = 0
) -> DataFrame:
    """Read files, directories or glob patterns as a single import run with the ``id_lists`` schema.

    Large files are read in parallel blocks, so a line number is the line's position in its block plus the line count
    of the preceding blocks. Spark's reader strips a leading byte-order mark (BOM), which is detected as three bytes
    that no line accounts for. The BOM is restored so that a line is validated the same way regardless of its position.
    """
    paths = [str(path) for path in paths]
    if hidden_paths := [
        path
        for path in paths
        if posixpath.basename(path).startswith(("_", ".")) and path.strip("./")
    ]:
        raise FileNotFoundError(
            f"Spark skips files whose names start with _ or a dot: {', '.join(hidden_paths)}"
        )
    lines_df = checkpoint(
        spark.read.text(paths, lineSep="\n").selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_size AS file_size",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS place",
            "value AS line_text",
        )
    )
    block_offsets_df = (
        lines_df.groupBy("file_name", "file_size", "block")
        .agg(
            F.expr("min(place) AS first_place"),
            F.expr("count(*) AS line_count"),
            F.expr("sum(octet_length(line_text) + 1) AS bytes"),
        )
        .selectExpr(
            "file_name",
            "block",
            "sum(line_count) OVER (PARTITION BY file_name ORDER BY block) - line_count - first_place + 1 AS shift",
            f"""file_size - sum(bytes) OVER (PARTITION BY file_name) IN (2, 3)
                AND NOT file_name RLIKE '{_COMPRESSED_FILE_PATTERN}' AS has_mark""",
        )
    )
    return lines_df.join(block_offsets_df, ["file_name", "block"]).select(
        F.lit(run_id).cast("bigint").alias("run_id"),
        F.lit(store).alias("store"),
        "file_name",
        F.expr("place + shift AS line_no"),
        F.expr(
            r"IF(has_mark AND place + shift = 1, concat('\uFEFF', line_text), line_text) AS line_text"
        ),
    )

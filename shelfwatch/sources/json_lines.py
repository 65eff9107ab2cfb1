"""Read and write documents as newline-delimited JSON files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.functions import keyed, sql
from shelfwatch.sources.outputs import replacing


def write_json_lines(docs_df: DataFrame, output: str, name: str) -> None:
    """Write the ``doc`` column, one document per line, replacing the directory ``output/name``."""
    with replacing(docs_df.sparkSession, output, name) as staging_path:
        docs_df.select("doc").write.text(staging_path)


def read_json_lines(
    spark: SparkSession, path: str, schema: dict[str, keyed.Shape]
) -> DataFrame:
    """Parse each line with ``schema``. Unknown fields are ignored, missing fields are null and type mismatches fail."""

    def build_record_expr(parsed_expr: str) -> str:
        error_expr = "raise_error(concat('document does not fit its schema: ', value))"
        return f"IF({keyed.matches_schema(parsed_expr, schema)}, {keyed.read(parsed_expr, schema)}, {error_expr})"

    lines_df = spark.read.text(str(path)).filter("trim(value) <> ''")
    return lines_df.selectExpr(
        f"inline(array({sql.let(keyed.parse('value', schema), build_record_expr)}))"
    )

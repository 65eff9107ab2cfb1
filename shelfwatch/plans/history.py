"""Query that builds the catalogue's change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import history
from shelfwatch.sources.warehouse import Warehouse


def catalogue_history(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 history of each app's title, version, price and listing status in both stores.

    For a point-in-time view at ``t``, filter on ``valid_from <= t AND (valid_to > t OR valid_to IS NULL)``.
    """
    tables = Warehouse(spark, location).branch(output)
    return history.rebuild(
        tables, tables.scan("play_responses"), tables.scan("apple_responses")
    )

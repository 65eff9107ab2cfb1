"""Queries that run data quality checks and repairs on the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.jobs import quality
from shelfwatch.operators import documents
from shelfwatch.operators.relational import union
from shelfwatch.settings import STORES
from shelfwatch.sources.warehouse import Warehouse


def constraint_audit(
    spark: SparkSession, location: str, output: str | None = None, strict: bool = False
) -> DataFrame:
    """Write the rows that violate a key, null or value constraint; return violation counts per table and rule."""
    return quality.audit(Warehouse(spark, location).branch(output), strict)


def orphan_repair(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Register and return the apps that have stored rows but are missing from the known apps."""
    return quality.repair_orphans(Warehouse(spark, location).branch(output))


def document_schema_drift(spark: SparkSession, location: str) -> DataFrame:
    """Report drift between the stored documents and the export schema, per store and field."""
    tables = Warehouse(spark, location)
    return union(
        documents.detect_schema_drift(tables.scan(f"{store}_scraped"), store)
        for store in STORES
    )

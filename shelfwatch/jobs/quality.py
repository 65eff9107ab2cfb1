"""Audit the stored tables for constraint violations and repair orphaned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.errors import DataQualityError
from shelfwatch.jobs import catalogue
from shelfwatch.operators import quality
from shelfwatch.operators.relational import union
from shelfwatch.session import checkpoint
from shelfwatch.sources.warehouse import Warehouse, append, replace

VIOLATIONS_TABLE = "constraint_violations"


def audit(warehouse: Warehouse, strict: bool = False) -> DataFrame:
    """Write all violations and return their count per table and rule. In strict mode, raise after writing if any exist."""
    tables = {name: warehouse.read(name) for name in quality.CONSTRAINTS}
    warehouse.commit({VIOLATIONS_TABLE: replace(quality.violations(tables))})
    violations_df = warehouse.read(VIOLATIONS_TABLE)
    if strict and (violation := violations_df.first()):
        raise DataQualityError(
            f"{violation.table_name} breaks {violation.rule_name}: {violation.record}; see {VIOLATIONS_TABLE}"
        )
    return quality.summary(tables, violations_df)


def repair_orphans(warehouse: Warehouse) -> DataFrame:
    """Register and return apps that have stored rows but no known-apps entry. Invalid Play ids are only reported."""
    prices_by_store = {"play": warehouse.read("play_prices"), "apple": None}
    orphans_by_store = {
        store: checkpoint(
            quality.find_orphans(
                store, *catalogue.read_app_tables(warehouse, store), prices_df
            )
        )
        for store, prices_df in prices_by_store.items()
    }
    warehouse.commit(
        {
            f"{store}_apps": append(df.filter("registered"))
            for store, df in orphans_by_store.items()
        }
    )
    return union(
        df.selectExpr(
            f"'{store}' AS store", "string(app_id) AS app_id", "* EXCEPT (app_id)"
        )
        for store, df in orphans_by_store.items()
    )

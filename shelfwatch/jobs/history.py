"""Maintain the catalogue's change history as validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shelfwatch.operators import history
from shelfwatch.operators.apple import responses
from shelfwatch.operators.relational import union
from shelfwatch.settings import STORES
from shelfwatch.sources.staging import stage
from shelfwatch.sources.warehouse import Warehouse, replace

HISTORY_TABLE = "catalogue_history"


def rebuild(
    warehouse: Warehouse, play_landed: DataFrame, apple_landed: DataFrame
) -> DataFrame:
    """Write and return every app's validity periods.

    The whole table is overwritten because a late-arriving response can split an existing period.
    """
    apple_decoded_df = stage(
        responses.decode(apple_landed, "entry_ids", "details").drop("body")
    )
    stored_dfs = (
        history.stored_observations(
            store,
            warehouse.scan(f"{store}_scraped"),
            warehouse.read(f"{store}_not_found"),
        )
        for store in STORES
    )
    observations_df = union(
        [
            history.play_observations(play_landed),
            history.apple_observations(apple_decoded_df),
            *stored_dfs,
        ]
    )
    warehouse.commit(
        {HISTORY_TABLE: replace(history.build_validity_periods(observations_df))}
    )
    return warehouse.read(HISTORY_TABLE)

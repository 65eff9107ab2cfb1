"""Exactly-once sink for committing micro-batches to a warehouse."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfwatch.errors import LostCheckpointError
from shelfwatch.functions import times
from shelfwatch.jobs.catalogue import Changes
from shelfwatch.sources.files import FileSystem
from shelfwatch.sources.staging import scratch_scope, staged
from shelfwatch.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and watermark settings for a streaming query.

    Without a trigger ``interval``, such as "1 minute", the query processes all available data and stops.
    ``max_lateness``, such as "3 days", sets the watermark delay for streams that count fetches: fetch IDs are
    evicted from the deduplication state after that long, and later arrivals are dropped.
    """

    interval: str | None = None
    max_files: int = 10_000
    max_lateness: str | None = None


AVAILABLE_NOW = Pace()


def deduplicate_fetches(
    fetches_df: DataFrame, key_columns: list[str], options: Pace
) -> DataFrame:
    """Drop redelivered fetches from a stream, using a watermark if ``max_lateness`` is set."""
    if not options.max_lateness:
        return fetches_df.dropDuplicates(key_columns)
    timed_df = fetches_df.selectExpr(
        "*", f"timestamp_seconds({times.to_epoch_seconds('fetched_at')}) AS instant"
    )
    return (
        timed_df.withWatermark("instant", options.max_lateness)
        .dropDuplicatesWithinWatermark(key_columns)
        .drop("instant")
    )


def start(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    build_changes: Callable[[DataFrame], Changes],
    options: Pace,
) -> StreamingQuery:
    """Start a query that applies ``build_changes`` to each micro-batch's new or updated rows and commits the result.

    The batch ID is stored with each commit, so a batch that Spark replays after a restart is not written twice. Batch
    IDs reset with a new checkpoint, so the stream ID is stored too, and a stream whose checkpoint was lost or rolled
    back fails instead of skipping rows. Concurrent streams each need their own ``Warehouse`` instance.
    Staged data is cleaned up at the end of each micro-batch.
    """
    checkpoint = f"{warehouse.location}/_streams/{name}"
    batch_id_key = f"stream {name}"
    stream_id_key = f"stream {name} id"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.refresh()
        stream_id = json.loads(
            FileSystem(warehouse.spark, checkpoint).read_text(f"{checkpoint}/metadata")
        )["id"]
        last_batch_id = warehouse.marks.get(batch_id_key, -1)
        if (
            warehouse.marks.get(stream_id_key, stream_id) != stream_id
            or batch_id < last_batch_id
        ):
            raise LostCheckpointError(
                f"{checkpoint} is behind the tables; restore it, or stream into a new branch"
            )
        # A replayed batch must still be materialized, because that is what rebuilds the streaming state.
        with scratch_scope(), staged(batch_df, warehouse.spark) as staged_df:
            if batch_id > last_batch_id and not staged_df.isEmpty():
                warehouse.refresh()
                warehouse.commit(
                    build_changes(staged_df),
                    {batch_id_key: batch_id, stream_id_key: stream_id},
                )

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    return writer.option("checkpointLocation", checkpoint).start()

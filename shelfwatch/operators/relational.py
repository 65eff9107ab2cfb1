"""Relational helpers that are resilient to data skew."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.session import checkpoint

# Maximum number of salt buckets for a hot key. This also bounds the set of salts collected per key.
NUM_SALTS = 1024
_USED_SALTS_AGG = "collect_set(_salt)"

NUM_ID_BUCKETS = 2**16

# Assumes narrow rows (a few ids and numbers), which keeps a broadcast to about 100 MB at most.
MAX_BROADCAST_ROWS = 1_000_000


def with_columns_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that they are evaluated once, however often later steps reference them.

    Predicate pushdown inlines a projected expression into the filter, which would parse a response body once per
    reference. Spark never inlines generator output, so the columns are produced by a single-row generator.
    """
    return rows.selectExpr("*", f"inline(array({sql.struct(columns)}))")


def with_derived_columns_once(
    rows: DataFrame, source: str, columns: Callable[[str], Mapping[str, str]]
) -> DataFrame:
    """Like ``with_columns_once``, but derive ``columns`` from one expensive ``source`` that is not itself added."""
    derived = sql.transform(
        f"array({source})", lambda value: sql.struct(columns(value))
    )
    return rows.selectExpr("*", f"inline({derived})")


def aggregate(rows: DataFrame, keys: Sequence[str], **measures: str) -> DataFrame:
    """Group by ``keys`` and compute named SQL aggregates."""
    return rows.groupBy(*keys).agg(*map(F.expr, sql.aliased(measures)))


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_function: str
) -> DataFrame:
    value_columns = ", ".join(
        f"`{column}`" for column in rows.columns if column not in keys
    )
    selected_df = aggregate(
        rows,
        keys,
        _row=f"{agg_function}(struct({value_columns}), struct({', '.join(order)}))",
    )
    return selected_df.select(*keys, "_row.*")


def earliest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key by ``order``. Unlike a window, this shuffles at most one row per key and task."""
    return _select_row_per_key(rows, keys, order, "min_by")


def latest(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``."""
    return _select_row_per_key(rows, keys, order, "max_by")


def absent_from(
    rows: DataFrame, *tables: DataFrame, on: Sequence[str] = ("app_id",)
) -> DataFrame:
    """Return the rows whose join key is in none of the ``tables``, using a single anti join."""
    existing_keys_df = union(table.select(*on) for table in tables)
    return rows.join(existing_keys_df, list(on), "left_anti").select(*rows.columns)


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Filter a large ``df`` with a broadcast semi join on ``keys``, or return it unchanged if there are too many keys.

    The filter needs no shuffle, so a later join shuffles data in proportion to the keys rather than the whole table.
    """
    return (
        df.join(F.broadcast(keys), keys.columns, "left_semi")
        if keys.count() <= MAX_BROADCAST_ROWS
        else df
    )


def split_unique_and_duplicates(
    rows: DataFrame, key: str
) -> tuple[DataFrame, DataFrame] | None:
    """Split ``rows`` into those with a unique ``key`` and those with a duplicate one. Null keys compare as equal.

    Only the keys are shuffled, and ``rows`` is read once for each output. Returns None if there are too many
    duplicate keys to broadcast, or if broadcast joins are disabled for the session.
    """
    duplicate_keys_df = (
        aggregate(rows, [key], _copies="count(*)")
        .filter("_copies > 1")
        .selectExpr(f"{key} AS _repeated")
    )
    broadcast_enabled = not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    if not broadcast_enabled or duplicate_keys_df.count() > MAX_BROADCAST_ROWS:
        return None
    keys = F.broadcast(duplicate_keys_df)
    is_duplicate = F.expr(f"{key} <=> _repeated")
    return rows.join(keys, is_duplicate, "left_anti"), rows.join(
        keys, is_duplicate, "left_semi"
    )


def build_membership_flags(**tables: DataFrame) -> DataFrame:
    """Return one row per app id with a membership flag per table, using one shuffle instead of a chain of joins."""
    tagged_df = union(
        table.selectExpr("app_id", f"{index} AS _table")
        for index, table in enumerate(tables.values())
    )
    return aggregate(
        tagged_df,
        ["app_id"],
        **{name: f"bool_or(_table = {index})" for index, name in enumerate(tables)},
    )


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.selectExpr("*", f"pmod(hash({salt_by}), {NUM_SALTS}) AS _salt")


def _explode_salts(keys: DataFrame) -> DataFrame:
    return keys.selectExpr("* EXCEPT (_salts)", "explode(_salts) AS _salt")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows``, which may be skewed on the join key, to ``lookup``, which has few rows per key.

    Rows are salted with a hash of ``salt_by``. Each lookup row is replicated only for the salts that its key uses,
    so rare keys are not inflated. ``rows`` is read twice and should be cheap to compute or checkpointed.
    """
    salted_df = _with_salt(rows, salt_by)
    lookup_with_salts_df = aggregate(salted_df, on, _salts=_USED_SALTS_AGG).join(
        lookup, list(on)
    )
    return salted_df.join(
        _explode_salts(lookup_with_salts_df), [*on, "_salt"], how
    ).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    size: int,
    on: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow ``lookup`` of at most ``size`` rows, by broadcast if it is small and ``salted_join`` otherwise."""
    if size <= MAX_BROADCAST_ROWS:
        return rows.join(F.broadcast(lookup), list(on), how)
    return salted_join(rows, lookup, on, salt_by, how)


def with_group_totals(
    rows: DataFrame, key: str, salt_by: str, **aggregations: str
) -> DataFrame:
    """Add to each row the aggregates over all rows that share its non-null ``key``, like a window function.

    Unlike a window, this never shuffles a whole group to a single task. ``rows`` is read twice.
    """
    salted_df = _with_salt(rows, salt_by)
    totals_df = aggregate(salted_df, [key], _salts=_USED_SALTS_AGG, **aggregations)
    return salted_df.join(_explode_salts(totals_df), [key, "_salt"]).drop("_salt")


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    count: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_column``.

    Spark applies limits of up to 1,000 within each task before the shuffle, so even a skewed group shuffles only
    ``count`` rows per task.
    """
    ranked_df = rows.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) AS {rank_column}",
    )
    return ranked_df.filter(f"{rank_column} <= {count}")


def with_position(
    rows: DataFrame, *order: str, counting: str | None = None
) -> DataFrame:
    """Add a ``position`` column: the number of preceding rows in ``order``, or of those that match ``counting``.

    Rows are range partitioned, sorted and numbered in parallel, then offset by the counts of earlier partitions.
    """
    partitioned_df = checkpoint(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    # There is one row per partition, so both the global window and the broadcast stay small.
    sizes_df = aggregate(
        partitioned_df,
        ["_range"],
        size=f"count_if({counting or 'true'})",
        _first="min(_place)",
    )
    offsets_df = sizes_df.selectExpr(
        "_range", "_first", "sum(size) OVER (ORDER BY _range) - size AS _shift"
    )
    preceding_window = "OVER (PARTITION BY _range ORDER BY _place ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    local_position = (
        f"count_if({counting}) {preceding_window}" if counting else "_place - _first"
    )
    return partitioned_df.join(F.broadcast(offsets_df), "_range").selectExpr(
        *rows.columns, f"{local_position} + _shift AS position"
    )


def with_surrogate_ids(apps: DataFrame, **max_ids: Column | int) -> DataFrame:
    """For each column in ``max_ids``, assign every app a deterministic surrogate id above the current maximum.

    Hash buckets are numbered in parallel and their ids are interleaved, so ids are unique but not consecutive.
    """
    bucket = f"pmod(hash(app_id), {NUM_ID_BUCKETS})"
    index_in_bucket = f"row_number() OVER (PARTITION BY {bucket} ORDER BY app_id) - 1L"
    id_columns = {
        column: F.col("_offset") + max_id for column, max_id in max_ids.items()
    }
    return (
        apps.selectExpr(
            "*", f"({index_in_bucket}) * {NUM_ID_BUCKETS} + {bucket} + 1 AS _offset"
        )
        .withColumns(id_columns)
        .drop("_offset")
    )

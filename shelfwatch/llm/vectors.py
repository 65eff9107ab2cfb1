"""Shared utilities for embedding operators: vector validation, k-means centroids and bounded-size tiling."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.operators.relational import aggregate
from shelfwatch.sources.staging import stage

# Centroids are fitted on at most this many values (16 MB), regardless of table size and vector dimension.
SAMPLE_VALUES = 2**21

# Maximum number of entries in a dot-product or distance matrix.
MAX_MATRIX_ENTRIES = 2**21

# Hash used to group identical vectors, so that the full vector does not have to be a grouping key.
DIGEST_EXPR = "unhex(sha2(string(vector), 256)) AS digest"

# Columns that identify a pair of tiles.
TILE_PAIR_KEYS = ("area", "resident_tile", "probe_tile")

CompareFn = Callable[[pa.Table, pa.Table], pa.Table]

_KMEANS_ITERATIONS = 8


@dataclass(frozen=True)
class Vectors:
    """Staged (vec_id, vector) ``rows`` with unique ids and finite, non-zero vectors. Each length is a separate space."""

    rows: DataFrame
    counts: dict[int, int]

    def of_length(self, dimension: int) -> Vectors:
        return Vectors(
            self.rows.filter(f"size(vector) = {dimension}"),
            {dimension: self.counts.get(dimension, 0)},
        )

    def samples(self, seed: int) -> dict[int, np.ndarray]:
        """Draw a deterministic sample of about ``SAMPLE_VALUES`` values, keyed by dimension. Only id hashes are sorted."""
        total_values = sum(
            dimension * count for dimension, count in self.counts.items()
        )
        hashed_df = self.rows.withColumn("draw", F.xxhash64("vec_id", F.lit(seed)))
        hashes = hashed_df.selectExpr("draw", "size(vector) AS size").orderBy("draw")
        hashes = hashes.limit(
            max(SAMPLE_VALUES * sum(self.counts.values()) // max(total_values, 1), 1)
        ).toArrow()
        sampled_hashes = hashes["draw"][
            : np.cumsum(hashes["size"].to_numpy()).searchsorted(SAMPLE_VALUES) + 1
        ]
        sample = (
            hashed_df.filter(F.col("draw") <= pc.max(sampled_hashes).as_py())
            .toArrow()
            .sort_by("draw")
        )
        return {
            dimension: to_matrix(group["vector"])
            for dimension, group in by_length(sample)
        }


def select_valid_rows(embeddings: DataFrame) -> DataFrame:
    """Return (vec_id, vector) rows with an id and a finite, non-zero vector. Duplicate ids keep the minimum vector."""
    is_finite = sql.every("vector", lambda value: f"abs({value}) < double('inf')")
    is_not_zero = f"exists(vector, {sql.lambda_expr(lambda value: f'{value} <> 0')})"
    vectors_df = embeddings.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector"
    )
    valid_df = vectors_df.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND {is_not_zero}"
    )
    return aggregate(valid_df, ["vec_id"], vector="min(vector)")


def stage_valid_vectors(embeddings: DataFrame) -> Vectors:
    """Stage the output of ``select_valid_rows`` and count the vectors of each dimension."""
    staged_df = stage(
        select_valid_rows(embeddings).selectExpr("*", "size(vector) AS dimension")
    )
    return Vectors(
        staged_df.drop("dimension"),
        dict(aggregate(staged_df, ["dimension"], vectors="count(*)").collect()),
    )


def by_length(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[int, pa.Table | pa.RecordBatch]]:
    """Group rows by ``vector`` length, yielding (dimension, rows) pairs."""
    lengths = pc.list_value_length(rows["vector"]).to_numpy()
    return (
        (dimension, rows.filter(lengths == dimension))
        for dimension in np.unique(lengths).tolist()
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy().astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def iter_row_blocks(rows: int, columns: int) -> Iterator[slice]:
    """Yield row slices that split a ``rows`` by ``columns`` matrix into blocks of bounded size."""
    block_size = max(MAX_MATRIX_ENTRIES // max(columns, 1), 1)
    return (
        slice(start, min(start + block_size, rows))
        for start in range(0, rows, block_size)
    )


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between rows with one matrix product, up to rounding of the squared norms."""
    distances = (-2 * left) @ right.T
    distances += np.square(left).sum(axis=1)[:, None]
    distances += np.square(right).sum(axis=1)
    return distances


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    nearest = np.empty(len(points), np.int64)
    for block in iter_row_blocks(len(points), len(centroids)):
        nearest[block] = squared_distances(points[block], centroids).argmin(axis=1)
    return nearest


def kmeans(points: np.ndarray, count: int, seed: int) -> np.ndarray:
    """Fit up to ``count`` centroids with Lloyd's algorithm, initialised from distinct points."""
    distinct = np.unique(points, axis=0)
    centroids = np.random.default_rng(seed).permutation(distinct)[:count]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = nearest_centroid(distinct, centroids)
        order = np.argsort(assignments, kind="stable")
        cluster_ids, starts, sizes = np.unique(
            assignments[order], return_index=True, return_counts=True
        )
        centroids[cluster_ids] = (
            np.add.reduceat(distinct[order], starts) / sizes[:, None]
        )
    return centroids


def compare_in_tiles(
    residents: DataFrame,
    probes: DataFrame,
    tile_counts: DataFrame,
    compare: CompareFn,
    schema: str,
) -> DataFrame:
    """Run ``compare`` so that each (resident, probe) pair in the same ``area`` is covered by exactly one call.

    ``tile_counts`` (area, resident_tiles, probe_tiles) has at most one row per centroid and sets how many tiles each
    side of an area is hash-partitioned into by ``vec_id``. Each call gets one tile per side, even in a skewed area.
    """

    def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return df.join(F.broadcast(tile_counts), "area").selectExpr(
            *(column for column in df.columns if column != "area"),
            "int(area) AS area",
            f"int(pmod(xxhash64(vec_id), {side}_tiles)) AS {side}_tile",
            f"explode(sequence(0, int({other_side}_tiles) - 1)) AS {other_side}_tile",
        )

    return meet(
        assign_tiles(residents, "resident", "probe"),
        assign_tiles(probes, "probe", "resident"),
        compare,
        schema,
    )


def meet(
    residents: DataFrame, probes: DataFrame, compare: CompareFn, schema: str
) -> DataFrame:
    """Cogroup residents and probes by ``TILE_PAIR_KEYS`` and run ``compare`` once per group."""
    # Both sides may come from the same table; re-aliasing the columns avoids self-join ambiguity.
    left, right = (
        side.toDF(*side.columns).groupBy(*TILE_PAIR_KEYS)
        for side in (residents, probes)
    )
    return left.cogroup(right).applyInArrow(lambda a, b: compare(a, b), schema)

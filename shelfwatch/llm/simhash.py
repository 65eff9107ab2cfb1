"""SimHash near-duplicate detection using a similarity join on the bit counts of fingerprint segments.

Each fingerprint is mapped to a vector of per-segment bit counts. Flipping a bit changes one count by one, so the
Manhattan distance between two vectors is a lower bound on the Hamming distance between their fingerprints. The range
join on these vectors uses grids of unit cells. Probing neighbouring cells is infeasible in 32 dimensions, but vectors
within distance d differ along at most d axes. The axes are therefore partitioned into d + k groups, and each
combination of k groups defines a grid, so two close vectors share a cell in at least one grid. Within a cell,
candidate pairs that pass the Manhattan bound are verified by exact Hamming distance.

Large near-duplicate groups cause skew. Oversized cells are split into tiles, and processing each tile independently
connects most of the group. A second pass compares pairs of tiles, but only for points still outside their cell's
largest component. No edge that could merge two components is missed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.llm.components import UnionFind, components
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.workers import map_texts, distribute_library
from shelfwatch.operators.relational import (
    aggregate,
    lookup_join,
    salted_join,
    top_n_per_group,
    union,
)
from shelfwatch.sources.staging import stage

HASH_SEED = 42

# Narrow segments keep the filter selective: with per-byte counts, 1 in 800 pairs would fall within distance 3.
SEGMENT_BITS = 2
SEGMENTS = 64 // SEGMENT_BITS

_SHINGLE_BATCH_SIZE = 2**16

# Cost model: the probability that two random segments have equal bit counts, and the cost of shuffling one point,
# measured in comparisons.
_SEGMENT_COLLISION_PROBABILITY = (
    math.comb(2 * SEGMENT_BITS, SEGMENT_BITS) / 4**SEGMENT_BITS
)
_SHUFFLE_COST = 30


@dataclass(frozen=True)
class GridConfig:
    """Tuning options for the similarity join. They affect performance only, never the result.

    Increasing ``shared_groups`` produces more grids with fewer points per cell. The default minimizes estimated cost:
    at distance 3, that is 10 grids for a million fingerprints and 35 for a billion. Cells with more than ``tile_size``
    fingerprints are split into tiles, and each tile or pair of tiles is a unit of work.
    """

    shared_groups: int | None = None
    tile_size: int = 512

    def groups_for(self, points: int, max_distance: int) -> int:
        def cost_per_point(num_shared: int) -> float:
            collisions = points * _SEGMENT_COLLISION_PROBABILITY ** (
                SEGMENTS * num_shared / (max_distance + num_shared)
            )
            return math.comb(max_distance + num_shared, num_shared) * (
                _SHUFFLE_COST + collisions / 2
            )

        return self.shared_groups or min(range(2, 9), key=cost_per_point)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash by bitwise majority vote of shingle hashes. Returns 0 if there are no words."""
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join,
        zip(*(itertools.islice(words, start, None) for start in range(shingle_size))),
    )
    hashes = map(xxhash.xxh64_digest, shingles, itertools.repeat(HASH_SEED))
    votes = np.zeros(64, np.int64)
    while digests := b"".join(itertools.islice(hashes, _SHINGLE_BATCH_SIZE)):
        votes += (
            np.unpackbits(np.frombuffer(digests, np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * votes > len(words) - shingle_size + 1).tobytes(), signed=True
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    return pa.array(
        [
            fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        ],
        pa.int64(),
    )


def fingerprint_column(documents: DataFrame, shingle_words: int = 3) -> Column:
    """Return a ``fingerprint`` column computed from each row's full ``text``."""
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return map_texts(documents.sparkSession, fingerprint_fn, "text", "long").alias(
        "fingerprint"
    )


def count_segment_bits(fingerprints: np.ndarray) -> np.ndarray:
    """Return a matrix of per-segment bit counts with one row per fingerprint."""
    segments = [
        fingerprints >> shift & 2**SEGMENT_BITS - 1
        for shift in range(0, 64, SEGMENT_BITS)
    ]
    return np.column_stack([np.bitwise_count(segment) for segment in segments]).astype(
        np.int8
    )


def _assign_grid_cells(
    points: DataFrame, max_distance: int, shared_groups: int
) -> DataFrame:
    """Explode each point into one row per grid, with its cell hash. Hash collisions only add candidate pairs."""
    num_groups = max_distance + shared_groups
    count_exprs = [
        f"bit_count((fingerprint >> {axis * SEGMENT_BITS}) & {2**SEGMENT_BITS - 1})"
        for axis in range(SEGMENTS)
    ]
    group_hashes = {
        f"axes_{group}": f"xxhash64({', '.join([str(group), *count_exprs[group::num_groups]])})"
        for group in range(num_groups)
    }
    cell_exprs = (
        f"xxhash64({', '.join(columns)})"
        for columns in itertools.combinations(group_hashes, shared_groups)
    )
    hashed_points = points.selectExpr("node", "fingerprint", *sql.aliased(group_hashes))
    return hashed_points.selectExpr(
        "node", "fingerprint", f"explode({sql.array(cell_exprs)}) AS cell"
    )


def _find_spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Yield spanning edges by comparing points within each bucket at increasing offsets, vectorized across buckets.

    Points flagged ``in_core`` sort last and are already connected, so they are never the left side of a comparison.
    """
    for batch in batches:
        buckets = RaggedArray.from_lists(batch["fingerprint"])
        node_ids, node_indices = np.unique(
            batch["node"].flatten().to_numpy(), return_inverse=True
        )
        fingerprints = buckets.values
        bit_counts = count_segment_bits(buckets.values)
        union_find = UnionFind(len(node_ids))
        positions = np.flatnonzero(
            ~batch["in_core"].flatten().to_numpy(zero_copy_only=False)
        )
        bucket_ends = np.repeat(buckets.offsets[1:], buckets.lengths)
        for offset in range(1, buckets.lengths.max(initial=0)):
            positions = positions[positions + offset < bucket_ends[positions]]
            left = positions[
                union_find.roots[node_indices[positions]]
                != union_find.roots[node_indices[positions + offset]]
            ]
            left = left[
                np.abs(bit_counts[left] - bit_counts[left + offset]).sum(axis=1)
                <= max_distance
            ]
            differing_bits = (fingerprints[left] ^ fingerprints[left + offset]).view(
                np.uint64
            )
            left = left[np.bitwise_count(differing_bits) <= max_distance]
            union_find.link(node_indices[left], node_indices[left + offset])
        yield from union_find.edges(node_ids).to_batches()


def _linked(points: DataFrame, max_distance: int) -> DataFrame:
    """Bucket (node, fingerprint, in_core) rows by ``meeting`` and stage edges spanning each bucket's components."""
    grouped = aggregate(
        points,
        ["meeting"],
        points="sort_array(collect_list(struct(in_core, node, fingerprint)))",
    )
    buckets = grouped.filter("size(points) > 1").select(
        "points.in_core", "points.node", "points.fingerprint"
    )
    return stage(
        buckets.mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "source long, target long",
        )
    )


def _build_non_core_tile_pairs(
    skewed_points: DataFrame, num_skewed_cells: int, tile_size: int
) -> DataFrame:
    """Assign points to tile-pair buckets so each non-core point is compared with all other tiles in its cell.

    ``node`` holds the point's current component id. A cell's core is its largest component, and two core tiles are
    never paired.
    """
    cell_layouts = aggregate(
        aggregate(skewed_points, ["cell", "node"], size="count(*)"),
        ["cell"],
        core="max(struct(size, node)).node",
        core_tiles=f"int(ceil(max(size) / {tile_size}))",
        stray_tiles=f"int(ceil((sum(size) - max(size)) / {tile_size}))",
    )
    tiled = lookup_join(
        skewed_points,
        cell_layouts.filter("stray_tiles > 0"),
        num_skewed_cells,
        ["cell"],
        "fingerprint",
    ).selectExpr(
        "*",
        "pmod(hash(fingerprint), IF(node = core, core_tiles, stray_tiles)) + IF(node = core, stray_tiles, 0) AS tile",
        "explode(sequence(0, stray_tiles + IF(node = core, 0, core_tiles) - 1)) AS other",
    )
    bucket_expr = "xxhash64(cell, least(tile, other), greatest(tile, other)) AS meeting"
    return tiled.filter("tile <> other").selectExpr(
        "node", "fingerprint", "node = core AS in_core", bucket_expr
    )


def _find_point_components(
    cell_points: DataFrame, max_distance: int, tile_size: int
) -> DataFrame:
    """Return (node, component) for each node in ``cell_points`` (node, fingerprint, cell) connected to a lower id."""
    skewed_cells = stage(
        aggregate(cell_points, ["cell"], tiles=f"ceil(count(*) / {tile_size})").filter(
            "tiles > 1"
        )
    )
    num_skewed_cells = skewed_cells.count()
    tiled = lookup_join(
        cell_points, skewed_cells, num_skewed_cells, ["cell"], "fingerprint", "left"
    )
    # Each grid assigns tiles differently, so points separated in one grid are usually connected through another.
    bucket_expr = (
        "xxhash64(cell, pmod(xxhash64(cell, fingerprint), nvl(tiles, 1))) AS meeting"
    )
    groups = components(
        _linked(
            tiled.selectExpr("node", "fingerprint", "false AS in_core", bucket_expr),
            max_distance,
        )
    )
    if not num_skewed_cells:
        return groups
    skewed_points = tiled.filter("tiles > 1").join(groups, "node", "left")
    skewed_points = stage(
        skewed_points.selectExpr("cell", "fingerprint", "nvl(component, node) AS node")
    )
    cross_tile_edges = _linked(
        _build_non_core_tile_pairs(skewed_points, num_skewed_cells, tile_size),
        max_distance,
    )
    return components(
        union(
            [
                groups.selectExpr("node AS source", "component AS target"),
                cross_tile_edges,
            ]
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int = 3, config: GridConfig = GridConfig()
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id), where ``component_id`` is the lowest id in the connected component.

    Fingerprints are connected when their Hamming distance is at most ``max_distance``. Identical fingerprints are
    deduplicated first, so exact copies add no cost to the join. Rows with a null id are excluded from matching and
    get a null ``component_id``.
    """
    distribute_library(fingerprints.sparkSession)
    staged = stage(fingerprints.selectExpr("bigint(doc_id) AS doc_id", "fingerprint"))
    points = stage(
        aggregate(
            staged.filter("doc_id IS NOT NULL"), ["fingerprint"], node="min(doc_id)"
        )
    )
    cell_points = _assign_grid_cells(
        points, max_distance, config.groups_for(points.count(), max_distance)
    )
    groups = _find_point_components(cell_points, max_distance, config.tile_size)
    component_ids = points.join(groups, "node", "left").selectExpr(
        "fingerprint", "nvl(component, node) AS lowest"
    )
    return salted_join(
        staged, component_ids, ["fingerprint"], "doc_id", "left"
    ).selectExpr("doc_id", "fingerprint", "nvl2(doc_id, lowest, NULL) AS component_id")


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    config: GridConfig = GridConfig(),
) -> DataFrame:
    """Return (doc_id, fingerprint, component_id) for each row, based on its full ``text``.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with fewer than ``shingle_words`` words forms a
    single shingle. Null or blank text has fingerprint 0 and is matched like any other. A bit set in exactly half of
    the hashes resolves to 0. Duplicate rows are preserved, empty input gives empty output, and other columns are
    ignored.
    """
    fingerprints = documents.select(
        "doc_id", fingerprint_column(documents, shingle_words)
    )
    return group_fingerprints(fingerprints, max_distance, config)


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate group, preserving all columns.

    Ties are broken by lowest text, then by the JSON of the remaining columns. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(documents, shingle_words, max_distance)
    records = documents.select("doc_id", F.struct("*").alias("row"))
    records = records.withColumn("tie_break", F.to_json(records.row.dropFields("text")))
    representatives = records.join(
        groups.filter("doc_id = component_id").select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = top_n_per_group(
        representatives, ["doc_id"], "row.text, tie_break", 1
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))

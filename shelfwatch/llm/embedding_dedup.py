"""Exact near-duplicate detection for embeddings by cosine similarity, using tiled int8 matrix products.

A unit vector u is stored as codes c in [-127, 127] and a scale s, with quantisation error e = |u - s c|. By the
Cauchy-Schwarz inequality, the cosine is within e + e' + e e' of the quantised product. A pair is recomputed in double
precision only if its upper bound reaches the threshold and its lower bound does not. The lower bound already confirms
nearly all pairs in a dense cluster of near-duplicates. The first pass therefore compares tiles using only their codes,
and the second pass loads full-precision vectors only for the ambiguous pairs. The pairs themselves are never written.

Pivot partitioning avoids comparing every pair of tiles. Each vector is a resident of its nearest pivot's partition
(its ``home`` area). If two linked vectors are in different partitions, at least one is within half their distance of
the partition boundary. Each vector therefore probes its own partition and any other whose boundary is that close.
No link is missed, and tighter clusters and more pivots both reduce the number of pairs compared.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.llm.components import UnionFind, components
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.vectors import (
    DIGEST_EXPR,
    TILE_PAIR_KEYS,
    Vectors,
    by_length,
    kmeans,
    to_matrix,
    meet,
    compare_in_tiles,
    iter_row_blocks,
    squared_distances,
    stage_valid_vectors,
)
from shelfwatch.llm.workers import distribute_library
from shelfwatch.operators.relational import aggregate, salted_join, union
from shelfwatch.sources.staging import stage

TILE_ROWS = 8192

# Much larger than any floating-point error in the bounds, and much smaller than the quantisation error.
_COSINE_TOLERANCE = 1e-5
_ROUTED_SCHEMA = "vec_id long, copies long, codes binary, scale float, error float, home int, areas array<int>"
_LINK_COUNT_SCHEMA = pa.schema(
    dict.fromkeys(("node", "links", "root"), pa.int64())
    | dict.fromkeys(("doubted_probe", "doubted_resident"), pa.bool_())
    | dict.fromkeys(TILE_PAIR_KEYS, pa.int32())
)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row, first rescaling by its largest component to avoid overflow when squaring."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as int8 ``codes`` times ``scales``, with L2 reconstruction ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> QuantisedVectors:
        scales = np.abs(unit_vectors).max(axis=1) / 127
        codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
        errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
        return cls(codes, scales.astype(np.float32), errors.astype(np.float32))

    @classmethod
    def from_columns(cls, table: pa.Table) -> QuantisedVectors:
        codes = (
            RaggedArray.from_strings(table["codes"].combine_chunks())
            .values.view(np.int8)
            .reshape(len(table), -1)
        )
        return cls(codes, table["scale"].to_numpy(), table["error"].to_numpy())

    def columns(self) -> dict[str, pa.Array | np.ndarray]:
        codes = RaggedArray.of(
            self.codes.ravel(), [self.codes.shape[1]] * len(self.codes)
        ).to_binary()
        return {
            "codes": codes.cast(pa.binary()),
            "scale": self.scales,
            "error": self.errors,
        }


class CandidatePairs(NamedTuple):
    """Masks of the ``possible`` and ``certain`` matches among selected ``rows`` and ``columns`` of a tile product."""

    rows: np.ndarray
    columns: np.ndarray
    possible: np.ndarray
    certain: np.ndarray


def find_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[CandidatePairs]:
    """Yield blocks covering all pairs whose cosine may reach ``threshold``, pruning rows and columns with none."""
    # BLAS has no integer matrix product, but float arithmetic is exact while the integer sums fit in the mantissa.
    exact_dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    right_codes = right.codes.T.astype(exact_dtype)
    for block in iter_row_blocks(len(left.codes), len(right.codes)):
        scales = left.scales[block, None]
        errors = left.errors[block, None] + _COSINE_TOLERANCE
        products = left.codes[block].astype(exact_dtype) @ right_codes
        products *= right.scales
        # Prune nearly all pairs in one pass using the maximum right-side error, then bound the rest per pair.
        is_candidate = (
            products
            >= (threshold - errors - (1 + errors) * right.errors.max()) / scales
        )
        rows = np.flatnonzero(is_candidate.any(axis=1))
        columns = np.flatnonzero(is_candidate.any(axis=0))
        if len(rows):
            margins = products.take(columns, axis=1)[rows] * scales[rows] - threshold
            error_bounds = errors[rows] + (1 + errors[rows]) * right.errors[columns]
            yield CandidatePairs(
                block.start + rows,
                columns,
                margins >= -error_bounds,
                margins >= error_bounds,
            )


def _assign_partitions(
    batches: Iterator[pa.RecordBatch], pivots: dict[int, np.ndarray], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Quantise each vector and assign its ``home`` partition and the ``areas`` it probes, which include ``home``."""
    half_distance = math.sqrt(max(2 - 2 * threshold, 0)) / 2 + _COSINE_TOLERANCE
    area_offsets = dict(
        zip(pivots, itertools.accumulate(map(len, pivots.values()), initial=0))
    )
    for dimension, batch in itertools.chain.from_iterable(map(by_length, batches)):
        centres = pivots[dimension]
        area_ids = area_offsets[dimension] + np.arange(
            len(pivots[dimension]), dtype=np.int32
        )
        for rows in iter_row_blocks(len(batch), len(centres)):
            unit_vectors = normalize_rows(to_matrix(batch["vector"][rows]))
            distances = squared_distances(unit_vectors, centres)
            homes = distances.argmin(axis=1)
            pivot_gaps = np.sqrt(
                np.maximum(squared_distances(centres[homes], centres), 0)
            )
            is_near = (
                distances - distances.min(axis=1, keepdims=True)
                <= 2 * half_distance * pivot_gaps + _COSINE_TOLERANCE
            )
            areas = RaggedArray.of(
                area_ids[np.nonzero(is_near)[1]], is_near.sum(axis=1)
            ).to_lists()
            passthrough = {name: batch[name][rows] for name in ("vec_id", "copies")}
            yield pa.record_batch(
                passthrough
                | QuantisedVectors.of(unit_vectors).columns()
                | {"home": area_ids[homes], "areas": areas}
            )


def _find_unique_candidates(
    residents: pa.Table, probes: pa.Table, threshold: float
) -> Iterator[CandidatePairs]:
    """Run ``find_candidate_pairs`` on two tiles, excluding pairs that are counted in another tile comparison."""
    area = residents["area"][0].as_py()
    homes = probes["home"].to_numpy()
    probe_ids = probes["vec_id"].to_numpy()
    resident_ids = residents["vec_id"].to_numpy()
    areas = RaggedArray.from_lists(residents["areas"].combine_chunks())
    area_keys = areas.rows << 32 | areas.values
    for probe_rows, resident_rows, possible, certain in find_candidate_pairs(
        *map(QuantisedVectors.from_columns, (probes, residents)), threshold
    ):
        # Vectors that probe each other's partitions are compared twice. Count only when the probe has the lower (home, id).
        distinct_homes, home_indices = np.unique(homes[probe_rows], return_inverse=True)
        reverse_keys = resident_rows << 32 | distinct_homes[:, None]
        home = homes[probe_rows, None]
        is_mutual = (
            area_keys.take(area_keys.searchsorted(reverse_keys), mode="clip")
            == reverse_keys
        )[home_indices]
        is_counted = (
            ~is_mutual
            | (home < area)
            | (home == area)
            & (probe_ids[probe_rows, None] < resident_ids[resident_rows])
        )
        yield CandidatePairs(
            probe_rows, resident_rows, possible & is_counted, certain & is_counted
        )


def _verify_pairs(
    ambiguous: np.ndarray, left: np.ndarray, right: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of the ``ambiguous`` pairs of unit vectors whose double-precision cosine reaches the threshold."""
    linked = np.zeros_like(ambiguous)
    pairs = np.argwhere(ambiguous)
    for block in iter_row_blocks(len(pairs), left.shape[1]):
        rows, columns = pairs[block].T
        linked[rows, columns] = (
            np.einsum("ij,ij->i", left[rows], right[columns]) >= threshold
        )
    return linked


def _count_tile_links(
    residents: pa.Table, probes: pa.Table, threshold: float, in_full: bool
) -> pa.Table:
    """Return the link count and local component root of each vector in a linked or ambiguous pair across two tiles.

    With ``in_full``, verify and count only the ambiguous pairs. Otherwise, count the links the codes alone confirm.
    """
    if not len(residents) or not len(probes):
        return _LINK_COUNT_SCHEMA.empty_table()
    combined = pa.concat_tables(
        [probes.select(["vec_id", "copies"]), residents.select(["vec_id", "copies"])]
    )
    vec_ids, first_rows, nodes = np.unique(
        combined["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    copies = combined["copies"].to_numpy()[first_rows]
    links = np.zeros(len(vec_ids), np.int64)
    union_find = UnionFind(len(vec_ids))
    unit_vectors = [
        normalize_rows(to_matrix(side["vector"]))
        for side in (probes, residents)
        if in_full
    ]
    needs_recheck = np.zeros((2, len(vec_ids)), bool)
    for probe_rows, resident_rows, possible, certain in _find_unique_candidates(
        residents, probes, threshold
    ):
        left = nodes[probe_rows]
        right = nodes[len(probes) + resident_rows]
        ambiguous = possible & ~certain
        linked = (
            _verify_pairs(
                ambiguous,
                unit_vectors[0][probe_rows],
                unit_vectors[1][resident_rows],
                threshold,
            )
            if in_full
            else certain
        )
        needs_recheck[0, left] |= ambiguous.any(axis=1)
        needs_recheck[1, right] |= ambiguous.any(axis=0)
        links[left] += np.einsum("ij,j->i", linked, copies[right])
        links[right] += np.einsum("ij,i->j", linked, copies[left])
        union_find.link_marked(left, right, linked)
    tile_keys = [pa.repeat(residents[key][0], len(vec_ids)) for key in TILE_PAIR_KEYS]
    link_counts = pa.table(
        [vec_ids, links, vec_ids[union_find.roots], *needs_recheck, *tile_keys],
        schema=_LINK_COUNT_SCHEMA,
    )
    return link_counts.filter((links > 0) | needs_recheck.any(axis=0))


def _count_links(
    points: DataFrame, vectors: Vectors, threshold: float, tile_rows: int, seed: int
) -> DataFrame:
    """Return (node, links, root) from all tile pairs of the deduplicated ``points`` (vec_id, vector, copies)."""
    # Vectors whose dimension is too rare to be sampled share a single partition.
    pivots = {dimension: np.zeros((1, dimension)) for dimension in vectors.counts}
    for dimension, sample in vectors.samples(seed).items():
        pivots[dimension] = kmeans(
            normalize_rows(sample), 2 * vectors.counts[dimension] // tile_rows + 1, seed
        )
    routed = stage(
        points.mapInArrow(
            partial(_assign_partitions, pivots=pivots, threshold=threshold),
            _ROUTED_SCHEMA,
        )
    )
    residents = routed.withColumnRenamed("home", "area")
    probes = routed.selectExpr("* EXCEPT (areas)", "explode(areas) AS area")
    tiles = aggregate(
        probes,
        ["area"],
        resident_tiles=f"ceil(count_if(home = area) / {tile_rows})",
        probe_tiles=f"ceil(count(*) / {2 * tile_rows})",
    )
    tiles = stage(tiles.where("resident_tiles > 0"))
    schema = from_arrow_schema(_LINK_COUNT_SCHEMA).toDDL()
    count_quantised, count_exact = (
        partial(_count_tile_links, threshold=threshold, in_full=flag)
        for flag in (False, True)
    )
    first_pass = stage(
        compare_in_tiles(residents, probes, tiles, count_quantised, schema)
    )

    ambiguous = first_pass.where("doubted_probe OR doubted_resident").withColumnRenamed(
        "node", "vec_id"
    )
    to_verify = stage(
        ambiguous.drop("links", "root")
        .join(routed, "vec_id")
        .join(points.drop("copies"), "vec_id")
    )
    second_pass = stage(
        meet(
            to_verify.where("doubted_resident"),
            to_verify.where("doubted_probe"),
            count_exact,
            schema,
        )
    )
    return first_pass.union(second_pass).select("node", "links", "root")


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.95,
    tile_rows: int = TILE_ROWS,
    seed: int = 0,
) -> DataFrame:
    """Return (vec_id, n_links, component_id) for every row, linking all pairs with a cosine of at least ``threshold``.

    ``n_links`` is the number of directly linked vectors, and ``component_id`` is the lowest id in the connected
    component. Vectors that are null, zero, non-finite or contain a null have no links. Rows with a null id have no
    links and a null component. Only vectors of the same dimension are compared. Rows with the same id are treated as
    one vector and get the same result, and empty input gives empty output. Identical vectors always link and are
    deduplicated before comparison. Other columns are ignored. ``tile_rows`` bounds memory per task and ``seed``
    controls pivot sampling; neither affects the result.
    """
    distribute_library(embeddings.sparkSession)
    vectors = stage_valid_vectors(embeddings)
    hashed = stage(vectors.rows.selectExpr("*", DIGEST_EXPR))
    points = stage(
        aggregate(
            hashed,
            ["digest"],
            vec_id="min(vec_id)",
            vector="any_value(vector)",
            copies="count(*)",
        )
    )
    link_counts = _count_links(
        points.drop("digest"), vectors, threshold, tile_rows, seed
    )
    roots = components(
        link_counts.where("node <> root").selectExpr("node AS source", "root AS target")
    )
    results = aggregate(
        union(
            [
                points.selectExpr("vec_id AS node", "digest", "copies - 1 AS links"),
                link_counts,
                roots,
            ]
        ),
        ["node"],
        digest="max(digest)",
        links="sum(links)",
        lowest="nvl(min(component), node)",
    )
    results_by_id = salted_join(
        hashed.select("vec_id", "digest"), results, ["digest"], "vec_id"
    )
    return (
        embeddings.selectExpr("bigint(vec_id) AS vec_id")
        .join(results_by_id, "vec_id", "left")
        .selectExpr(
            "vec_id", "nvl(links, 0L) AS n_links", "nvl(lowest, vec_id) AS component_id"
        )
    )

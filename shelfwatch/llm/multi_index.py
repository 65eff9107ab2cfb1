"""Approximate nearest neighbour search with an inverted multi-index (Babenko and Lempitsky, 2012).

The two halves of the vectors are quantised separately, and each pair of centroids is a cell. A query's squared
distance to a cell is the sum of its squared distances to the two centroids, so a heap can yield cells nearest first
without enumerating the rest. The entries of the probed cells are reranked by their exact distance.

The number of entries a query must scan depends on the data: a few cells if the vectors are clustered, a large
fraction of the table if they are noise. This search budget is therefore calibrated against the exact neighbours of a
sample of the queries.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.functions import sql
from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.vectors import (
    DIGEST_EXPR,
    Vectors,
    kmeans,
    to_matrix,
    compare_in_tiles,
    nearest_centroid,
    iter_row_blocks,
    squared_distances,
    select_valid_rows,
    stage_valid_vectors,
)
from shelfwatch.llm.workers import distribute_library
from shelfwatch.operators.relational import (
    aggregate,
    lookup_join,
    top_n_per_group,
    union,
)
from shelfwatch.sources.staging import stage

# Centroids per half. Its square bounds the table of cell sizes, the only part of an index that is not distributed.
MAX_CENTROIDS = 1024
ENTRIES_PER_CELL = 8
TILE_ROWS = 16_384

_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int64(),
    }
)
_RESULT_DDL = "query_id long, vec_id long, score double, cell long"


@dataclass(frozen=True)
class Codebooks:
    """The centroids of the two halves. Cell ``i * len(second) + j`` is the pair of centroids i and j."""

    first: np.ndarray
    second: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_centroids: int, seed: int) -> Codebooks:
        halves = np.array_split(sample, 2, axis=1)
        return cls(
            *(
                (
                    kmeans(half, num_centroids, seed)
                    if half.size
                    else np.zeros((1, half.shape[1]))
                )
                for half in halves
            )
        )

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        first, second = np.array_split(vectors, 2, axis=1)
        return nearest_centroid(first, self.first) * len(
            self.second
        ) + nearest_centroid(second, self.second)

    def traverse(self, query: np.ndarray) -> Iterator[int]:
        """Yield all cells by increasing distance. A pair of ranks is pushed when its predecessor is popped."""
        halves = zip(np.array_split(query, 2), (self.first, self.second))
        distances = [
            np.square(centroids - half).sum(axis=1) for half, centroids in halves
        ]
        rows, columns = (np.argsort(half, kind="stable").tolist() for half in distances)
        row_distances, column_distances = (np.sort(half).tolist() for half in distances)
        heap = [(row_distances[0] + column_distances[0], 0, 0)]
        while heap:
            _, row, column = heapq.heappop(heap)
            yield rows[row] * len(columns) + columns[column]
            if column + 1 < len(columns):
                heapq.heappush(
                    heap,
                    (
                        row_distances[row] + column_distances[column + 1],
                        row,
                        column + 1,
                    ),
                )
            if column == 0 and row + 1 < len(rows):
                heapq.heappush(
                    heap, (row_distances[row + 1] + column_distances[0], row + 1, 0)
                )


@dataclass(frozen=True)
class MultiIndex:
    """Staged ``entries`` (vec_id, vector, digest, cell), and the codebooks used to assign their cells."""

    entries: DataFrame
    codebooks: Codebooks
    dimension: int

    @cached_property
    def sizes(self) -> np.ndarray:
        """The number of entries in each cell."""
        cell_counts = aggregate(self.entries, ["cell"], size="count(*)").toArrow()
        sizes = np.zeros(
            len(self.codebooks.first) * len(self.codebooks.second), np.int64
        )
        sizes[cell_counts["cell"].to_numpy()] = cell_counts["size"].to_numpy()
        return sizes

    def contenders(self, count: int) -> MultiIndex:
        """Return a view of the index without duplicate vectors that cannot rank in any query's top ``count``.

        Ties are broken by lowest id, so only the first ``count`` identical vectors can be returned, plus one in case
        the query is among them. No neighbours are lost, and a large group of duplicates cannot exhaust the search
        budget or skew a cell.
        """
        ranked = top_n_per_group(
            self.entries.select("digest", "vec_id"), ["digest"], "vec_id", count + 2
        )
        cutoffs = stage(
            ranked.filter(f"place = {count + 2}").selectExpr(
                "digest", "vec_id AS first_beaten"
            )
        )
        entries = lookup_join(
            self.entries, cutoffs, cutoffs.count(), ["digest"], "vec_id", "left"
        )
        return replace(
            self,
            entries=entries.filter("nvl(vec_id < first_beaten, true)").drop(
                "first_beaten"
            ),
        )

    def usable(self, queries: DataFrame) -> DataFrame:
        return select_valid_rows(queries).filter(f"size(vector) = {self.dimension}")


def build_index(
    vectors: Vectors,
    dimension: int,
    entries_per_cell: int = ENTRIES_PER_CELL,
    seed: int = 0,
) -> MultiIndex:
    """Index all vectors of the given dimension. Only codebook fitting uses a sample, sized by ``SAMPLE_VALUES``."""
    distribute_library(vectors.rows.sparkSession)
    vectors = vectors.of_length(dimension)
    num_centroids = min(
        math.isqrt(vectors.counts[dimension] // entries_per_cell) + 1, MAX_CENTROIDS
    )
    codebooks = Codebooks.fit(
        vectors.samples(seed).get(dimension, np.empty((0, dimension))),
        num_centroids,
        seed,
    )

    @F.arrow_udf("long")
    def assign_cells(batch: pa.Array) -> pa.Array:
        return pa.array(codebooks.cells(to_matrix(batch)))

    entries = stage(
        vectors.rows.selectExpr("*", DIGEST_EXPR).withColumn(
            "cell", assign_cells("vector")
        )
    )
    return MultiIndex(entries, codebooks, dimension)


class _IndexEntries:
    """An in-memory batch of index entries, sorted by cell."""

    def __init__(self, rows: pa.Table | pa.RecordBatch) -> None:
        rows = rows.sort_by("cell")
        self.ids = rows["vec_id"].to_numpy()
        self.cells = rows["cell"].to_numpy()
        self.vectors = to_matrix(rows["vector"])
        self._largest_square = np.square(self.vectors).sum(axis=1).max()

    def rerank(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        approx_distances: np.ndarray,
        count: int,
    ) -> pa.Table:
        """Return each query's ``count`` nearest entries by exact distance, excluding the query itself.

        ``approx_distances`` holds squared distances, with infinity for entries that were not scanned. Candidates
        within rounding error of the cutoff are also rescored exactly, so ties are broken by id.
        """
        approx_distances[query_ids[:, None] == self.ids] = np.inf
        kth = min(count, len(self.ids)) - 1
        tolerance = 1e-12 * (np.square(queries).sum(axis=1) + self._largest_square)
        thresholds = np.minimum(
            np.partition(approx_distances, kth, axis=1)[:, kth] + tolerance,
            np.finfo(float).max,
        )
        query_idx, entry_idx = np.nonzero(approx_distances <= thresholds[:, None])
        scores = np.empty(len(query_idx))
        for block in iter_row_blocks(len(query_idx), queries.shape[1]):
            scores[block] = np.sqrt(
                np.square(
                    queries[query_idx[block]] - self.vectors[entry_idx[block]]
                ).sum(axis=1)
            )
        top_k = np.lexsort((self.ids[entry_idx], scores, query_idx))[
            np.arange(len(query_idx)) - query_idx.searchsorted(query_idx) < count
        ]
        query_idx = query_idx[top_k]
        entry_idx = entry_idx[top_k]
        return pa.table(
            [
                query_ids[query_idx],
                self.ids[entry_idx],
                scores[top_k],
                self.cells[entry_idx],
            ],
            schema=_RESULT_SCHEMA,
        )


def _rank_top_k(candidates: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(candidates, ["query_id"], "score, vec_id", count, "rank")


def _brute_force_search(
    batches: Iterator[pa.RecordBatch], queries: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    ids = queries["vec_id"].to_numpy()
    vectors = to_matrix(queries["vector"])
    for entries in map(_IndexEntries, batches):
        for rows in iter_row_blocks(len(ids), len(entries.ids)):
            approx_distances = squared_distances(vectors[rows], entries.vectors)
            yield from entries.rerank(
                ids[rows], vectors[rows], approx_distances, count
            ).to_batches()


def estimate_search_budget(
    index: MultiIndex,
    queries: DataFrame,
    count: int = 10,
    recall: float = 0.97,
    sample_size: int = 128,
) -> int:
    """Estimate how many entries each query must scan for ``search`` to reach ``recall``.

    The exact neighbours of up to ``sample_size`` queries are computed by brute force, in one scan of the index. A
    neighbour is found once the budget exceeds the number of entries in the cells probed before its own. The estimate
    is the ``recall`` quantile of these required budgets.
    """
    sample = (
        index.usable(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    )
    exact_matches = index.entries.mapInArrow(
        partial(_brute_force_search, queries=sample, count=count), _RESULT_DDL
    )
    neighbours = _rank_top_k(exact_matches, count).toArrow()
    query_ids = neighbours["query_id"].to_numpy()
    cells = neighbours["cell"].to_numpy()
    sizes = index.sizes.tolist()
    required_budgets = []
    for query_id, query in zip(
        sample["vec_id"].to_numpy(), to_matrix(sample["vector"])
    ):
        neighbour_cells = cells[query_ids == query_id].tolist()
        num_scanned = 0
        expected_count = len(required_budgets) + len(neighbour_cells)
        for cell in index.codebooks.traverse(query):
            required_budgets += [num_scanned + 1] * neighbour_cells.count(cell)
            num_scanned += sizes[cell]
            if len(required_budgets) == expected_count:
                break
    return int(np.quantile(required_budgets or [1], recall, method="higher"))


def _select_probe_cells(
    batches: Iterator[pa.RecordBatch],
    codebooks: Codebooks,
    sizes: np.ndarray,
    budget: int,
) -> Iterator[pa.RecordBatch]:
    """Select the non-empty ``cells`` to probe for each query, nearest first, until they hold ``budget`` entries."""
    cell_sizes = sizes.tolist()

    def iter_probe_cells(query: np.ndarray) -> Iterator[int]:
        num_scanned = 0
        for cell in filter(cell_sizes.__getitem__, codebooks.traverse(query)):
            yield cell
            num_scanned += cell_sizes[cell]
            if num_scanned >= budget:
                return

    for batch in batches:
        for rows in iter_row_blocks(len(batch), min(budget, len(sizes))):
            cell_lists = pa.array(
                [
                    sorted(iter_probe_cells(query))
                    for query in to_matrix(batch["vector"][rows])
                ],
                pa.list_(pa.int64()),
            )
            cells = RaggedArray.from_lists(cell_lists)
            # Cells with the same first centroid form an area. Emit one row per query and area, listing its probe cells.
            keys, starts = np.unique(
                cells.rows << 32 | cells.values // len(codebooks.second),
                return_index=True,
            )
            cells_by_area = RaggedArray(
                cells.values, np.append(starts, len(cells.values))
            ).to_lists()
            ids = batch["vec_id"][rows].take(keys >> 32)
            yield pa.record_batch(
                [ids, pa.array(keys & 0xFFFFFFFF), cells_by_area],
                ["vec_id", "area", "cells"],
            )


def _search_tile(residents: pa.Table, probes: pa.Table, count: int) -> pa.Table:
    results = [_RESULT_SCHEMA.empty_table()]
    if len(residents) and len(probes):
        entries = _IndexEntries(residents)
        for rows in iter_row_blocks(len(probes), len(residents)):
            ids = probes["vec_id"][rows].to_numpy()
            queries = to_matrix(probes["vector"][rows])
            probe_cells = RaggedArray.from_lists(probes["cells"][rows].combine_chunks())
            order = np.argsort(probe_cells.values)
            cells, starts = np.unique(probe_cells.values[order], return_index=True)
            cell_slices = map(
                slice,
                entries.cells.searchsorted(cells),
                entries.cells.searchsorted(cells, "right"),
            )
            approx_distances = np.full((len(ids), len(entries.ids)), np.inf)
            for query_idx, cell_slice in zip(
                np.split(probe_cells.rows[order], starts[1:]), cell_slices
            ):
                approx_distances[query_idx, cell_slice] = squared_distances(
                    queries[query_idx], entries.vectors[cell_slice]
                )
            results.append(entries.rerank(ids, queries, approx_distances, count))
    return pa.concat_tables(results).combine_chunks()


def search(
    index: MultiIndex,
    queries: DataFrame,
    count: int,
    budget: int,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return (query_id, rank, vec_id, score) for each query's ``count`` nearest of ``budget`` or more scanned entries.

    ``queries`` (vec_id, embedding) may have any number of rows, and is validated in the same way as the indexed rows.
    The score is the Euclidean distance in double precision, and ties are broken by lowest id. A query never matches
    the entry with its own id, and gets fewer than ``count`` rows only if the index has no more entries. Each task
    processes ``tile_rows`` entries and ``tile_rows`` queries.
    """
    queries = stage(index.usable(queries))
    select_cells = partial(
        _select_probe_cells,
        codebooks=index.codebooks,
        sizes=index.sizes,
        budget=max(budget, count + 1),
    )
    repartitioned = queries.repartition(
        queries.sparkSession.sparkContext.defaultParallelism
    )
    probes = stage(
        repartitioned.mapInArrow(
            select_cells, "vec_id long, area long, cells array<long>"
        )
    )
    area_sizes = index.sizes.reshape(len(index.codebooks.first), -1).sum(axis=1)
    tiles = aggregate(
        probes,
        ["area"],
        resident_tiles=f"ceil({sql.constant(area_sizes.tolist(), 'ARRAY<LONG>')}[int(area)] / {tile_rows})",
        probe_tiles=f"ceil(count(*) / {tile_rows})",
    )
    entries = index.entries.selectExpr(
        "* EXCEPT (digest)", f"cell DIV {len(index.codebooks.second)} AS area"
    )
    compare = partial(_search_tile, count=count)
    candidates = compare_in_tiles(
        entries, probes.join(queries, "vec_id"), tiles, compare, _RESULT_DDL
    )
    return _rank_top_k(candidates, count).select("query_id", "rank", "vec_id", "score")


def find_nearest_neighbours(
    embeddings: DataFrame, queries: DataFrame, count: int = 10, recall: float = 0.97
) -> DataFrame:
    """Index all rows of (vec_id, embedding) and run ``search`` with the budget needed to reach ``recall``.

    Distance is undefined between vectors of different dimensions, so a separate index is built for each query
    dimension. Vectors that are null, zero, non-finite or contain a null are excluded, as are rows with a null id. Rows
    are deduplicated by id, an empty input returns no rows, and other columns are ignored.
    """
    vectors = stage_valid_vectors(embeddings)
    results = []
    query_dimensions = {
        length
        for (length,) in queries.selectExpr("array_size(embedding)")
        .distinct()
        .collect()
    }
    for dimension in sorted(query_dimensions & vectors.counts.keys()) or [1]:
        index = build_index(vectors, dimension).contenders(count)
        results.append(
            search(
                index,
                queries,
                count,
                estimate_search_budget(index, queries, count, recall),
            )
        )
    return union(results)

import itertools
from collections import Counter

import duckdb
import numpy as np
import pytest

from shelfwatch.llm import queries
from shelfwatch.llm.embedding_dedup import (
    QuantisedVectors,
    cluster_embeddings,
    find_candidate_pairs,
    normalize_rows,
)
from shelfwatch.llm.vectors import meet
from tests.llm.corpus import (
    create_embedding_df,
    reference_connected_components,
    stored,
    to_sorted_tuples,
    make_invalid_vectors,
)


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_candidates_include_pairs_at_threshold_and_exclude_dissimilar_pairs(dimension):
    rng = np.random.default_rng(dimension)
    left = normalize_rows(rng.standard_t(2, (300, dimension)))
    noise = rng.normal(size=(300, dimension))
    orthogonal = normalize_rows(
        noise - (noise * left).sum(axis=1, keepdims=True) * left
    )
    right = 0.95 * left + np.sqrt(1 - 0.95**2) * orthogonal
    candidate_mask = np.zeros((300, 300), bool)
    for block in find_candidate_pairs(
        QuantisedVectors.of(left), QuantisedVectors.of(right), 0.95
    ):
        candidate_mask[np.ix_(block.rows, block.columns)] = block.possible
    assert candidate_mask[left @ right.T >= 0.95 - 1e-12].all()
    assert not candidate_mask[left @ right.T < 0.7].any()


@pytest.mark.parametrize("dimension", [2, 64, 1500])
def test_certain_matches_exclude_pairs_below_threshold_and_include_near_identical_pairs(
    dimension,
):
    rng = np.random.default_rng(dimension)
    noise_scales = np.linspace(0, 0.5, 400)[:, None]
    unit_vectors = normalize_rows(
        rng.normal(size=dimension) + noise_scales * rng.normal(size=(400, dimension))
    )
    certain_mask = np.zeros((400, 400), bool)
    for block in find_candidate_pairs(
        QuantisedVectors.of(unit_vectors), QuantisedVectors.of(unit_vectors), 0.95
    ):
        certain_mask[np.ix_(block.rows, block.columns)] = block.certain
    assert not certain_mask[unit_vectors @ unit_vectors.T < 0.95].any()
    assert certain_mask[unit_vectors @ unit_vectors.T > 0.98].all()


def test_clusters_match_brute_force_across_partitions_tiles_and_duplicates(spark):
    rng = np.random.default_rng(0)
    random_vectors = rng.normal(size=(300, 5)) * 10.0 ** rng.integers(-3, 4, (300, 1))
    dense_cluster = random_vectors[0] + 0.1 * np.linalg.norm(
        random_vectors[0]
    ) * rng.normal(size=(150, 5))
    vectors = rng.permutation(
        np.concatenate(
            [random_vectors, dense_cluster, np.tile(random_vectors[1], (200, 1))]
        )
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.95) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    component_ids = reference_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (vec_id, int(adjacency[vec_id].sum()), component_ids[vec_id])
        for vec_id in component_ids
    ]
    assert to_sorted_tuples(
        cluster_embeddings(create_embedding_df(spark, enumerate(vectors)), tile_rows=24)
    ) == to_sorted_tuples(expected)


def test_clusters_each_dimension_separately_even_if_too_rare_to_sample(
    spark, monkeypatch
):
    monkeypatch.setattr("shelfwatch.llm.vectors.SAMPLE_VALUES", 60)
    rng = np.random.default_rng(1)
    vector_groups = [
        rng.normal(size=(150, 3)),
        rng.normal(size=(100, 4)),
        np.ones((3, 8)),
        [[1, 0], [1, 0.1], [0, 1]],
    ]
    unit_vectors = [
        vector
        for group in vector_groups
        for vector in normalize_rows(np.array(group, float))
    ]
    pairs = itertools.permutations(enumerate(unit_vectors), 2)
    edges = [
        (a, b)
        for (a, left), (b, right) in pairs
        if len(left) == len(right) and left @ right >= 0.95
    ]
    component_ids = reference_connected_components(range(len(unit_vectors)), edges)
    degrees = Counter(src for src, _ in edges)
    result_df = cluster_embeddings(
        create_embedding_df(spark, enumerate(unit_vectors)), tile_rows=32
    )
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        (vec_id, degrees[vec_id], component_ids[vec_id]) for vec_id in component_ids
    )


def test_compares_quantised_tiles_and_shuffles_full_vectors_only_for_borderline_pairs(
    spark, monkeypatch
):
    def meet_spy(residents, probes, *args):
        calls.append(
            (
                "vector" in residents.columns + probes.columns,
                residents.count(),
                probes.count(),
            )
        )
        return meet(residents, probes, *args)

    calls, basis = [], np.eye(40)
    for module in ("vectors", "embedding_dedup"):
        monkeypatch.setattr(f"shelfwatch.llm.{module}.meet", meet_spy)
    cosines = (0.95 + 1e-9, 0.95 - 1e-9, 0.999)
    rotated = [
        cosine * basis[axis] + np.sqrt(1 - cosine**2) * basis[-1]
        for axis, cosine in enumerate(cosines)
    ]
    result_df = cluster_embeddings(
        create_embedding_df(spark, enumerate([*basis, *rotated]))
    )
    assert to_sorted_tuples(result_df.filter("n_links > 0")) == [
        (0, 1, 0),
        (2, 1, 2),
        (40, 1, 0),
        (42, 1, 2),
    ]
    assert calls == [(False, 43, 43), (True, 2, 2)]


def test_clustering_handles_edge_case_rows(spark):
    invalid_rows = list(enumerate(make_invalid_vectors(3), 10))
    valid_rows = [
        (3, [1e200, 0, 0]),
        (3, [1e200, 0, 0]),
        (2, [1e-200, 0, 0]),
        (-1, [0, 1, 0]),
        (4, [-1, 0, 0]),
    ]
    result_df = cluster_embeddings(
        create_embedding_df(spark, [*invalid_rows, *valid_rows, (None, [1, 0, 0])])
    )
    expected = [
        (3, 1, 2),
        (3, 1, 2),
        (2, 1, 2),
        (-1, 0, -1),
        (4, 0, 4),
        (None, 0, None),
    ]
    assert to_sorted_tuples(result_df) == to_sorted_tuples(
        [*expected, *((vec_id, 0, vec_id) for vec_id, _ in invalid_rows)]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(create_embedding_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, corpus_dir, tmp_path):
    vectors = np.stack(stored(corpus_dir, "embeddings").embedding).astype(float)
    near_duplicates = vectors[np.arange(150) // 3] + np.random.default_rng(0).normal(
        0, 0.04, (150, vectors.shape[1])
    )
    rows = enumerate(
        [*vectors, *near_duplicates, *make_invalid_vectors(vectors.shape[1]) * 2]
    )
    create_embedding_df(spark, rows).select("vec_id", "embedding").write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{tmp_path}/embeddings.parquet/*.parquet')"
        )
        expected = connection.sql(queries.EMBEDDING_DUPLICATES_SQL).fetchall()
    assert 20 < sum(not is_kept for *_, is_kept in expected) < 150
    assert to_sorted_tuples(
        queries.embedding_duplicates(spark, str(tmp_path))
    ) == to_sorted_tuples(expected)

import itertools
import math
import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import queries, simhash
from shelfwatch.operators import relational
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    reference_connected_components,
    generate_text,
    stored,
    to_sorted_tuples,
)

INT64_STRATEGY = st.integers(-(2**63), 2**63 - 1)


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, 1))
        if words
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        2**bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance=3):
    pairs = itertools.combinations(fingerprints, 2)
    edges = [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


@settings(deadline=None)
@given(st.text("aAbÉé \t\v\r\x1c\x85\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode(), 3) % 2**64 == plain_fingerprint(text)


@settings(deadline=None)
@given(INT64_STRATEGY, INT64_STRATEGY)
def test_manhattan_distance_is_lower_bound_on_hamming_distance(left, right):
    counts = simhash.count_segment_bits(np.array([left, right]))
    assert counts[0].sum() == (left % 2**64).bit_count()
    assert np.abs(counts[0] - counts[1]).sum() <= ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize(
    "max_distance, grids",
    [(3, simhash.GridConfig(3, 8)), (5, simhash.GridConfig(1, 64))],
)
def test_groups_match_brute_force_including_dense_cells(spark, max_distance, grids):
    rng, values = random.Random(1), [0, 2**64 - 1, 2**63]
    for _ in range(600):
        base_value = rng.choice(
            [values[0], rng.choice(values), values[-1], rng.getrandbits(64)]
        )
        values.append(
            base_value
            ^ sum(
                2**bit
                for bit in rng.sample(range(64), rng.randint(0, max_distance + 2))
            )
        )
    # Swapping bits within a segment preserves its popcount, so only the exact Hamming check separates these two.
    values += [0x5555_5555_5555_5555, 0xAAAA_5555_5555_5555]
    fingerprints = dict(
        zip(
            rng.sample(range(-999, 999), len(values)),
            (value - 2**64 * (value >> 63) for value in values),
        )
    )
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(fingerprints_df, max_distance, grids).select(
        "doc_id", "component_id"
    )
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(
        brute_force_clusters(fingerprints, max_distance).items()
    )


@pytest.mark.parametrize(
    "broadcast_rows", [relational.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_groups_dense_near_duplicate_cluster_exactly_with_linear_work(
    spark, monkeypatch, broadcast_rows
):
    # All fingerprints fall in one cell. The dense cluster varies in ten bits, and the outliers in many more.
    rng = random.Random(2)
    free_bits = [bit for bit in range(62) if bit // 2 % 5 > 1]
    dense_cluster = [
        sum(
            2**bit
            for position, bit in enumerate(free_bits[:10])
            if mask >> position & 1
        )
        for mask in range(1024)
    ]
    outliers = [
        sum(2**bit for bit in rng.sample(free_bits[10:], count))
        for count in (3, 3, 9, 9)
    ]
    fingerprints = dict(
        enumerate([*outliers, *dense_cluster, outliers[-1] ^ 2 ** free_bits[0]])
    )
    row_counts, original_linked = [], simhash._linked

    def linked_spy(points_df, max_distance):
        row_counts.append(points_df.count())
        return original_linked(points_df, max_distance)

    monkeypatch.setattr(simhash, "_linked", linked_spy)
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    fingerprints_df = spark.createDataFrame(
        list(fingerprints.items()), "doc_id long, fingerprint long"
    )
    groups_df = simhash.group_fingerprints(
        fingerprints_df, 3, simhash.GridConfig(2, 16)
    ).select("doc_id", "component_id")
    assert to_sorted_tuples(groups_df) == to_sorted_tuples(
        brute_force_clusters(fingerprints).items()
    )
    assert len(row_counts) == 2 and sum(row_counts) <= 2 * 10 * len(fingerprints)


def test_grid_count_scales_with_table_size():
    assert [
        math.comb(3 + simhash.GridConfig().groups_for(10**power, 3), 3)
        for power in (0, 6, 9)
    ] == [10, 10, 35]


def test_grouping_handles_edge_case_rows(spark):
    groups = simhash.find_near_duplicate_groups(
        create_df(spark, EDGE_CASE_DOCUMENTS)
    ).collect()
    expected = [
        (doc_id, plain_fingerprint(text), 1 if doc_id in (2, 3) else doc_id)
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert to_sorted_tuples(
        (doc_id, fingerprint % 2**64, component_id)
        for doc_id, fingerprint, component_id in groups
    ) == to_sorted_tuples(expected)


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text = generate_text(20, 3000)
    documents_df = create_df(
        spark,
        [*EDGE_CASE_DOCUMENTS, (21, text), (20, f"{text.upper()} more"), (None, text)],
    )
    expected = {row for row in documents_df.collect() if row.doc_id not in (2, 3, 21)}
    deduplicated_df = simhash.drop_near_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns and to_sorted_tuples(
        deduplicated_df
    ) == to_sorted_tuples(expected)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(create_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, corpus_dir):
    documents = stored(corpus_dir, "documents")
    fingerprints = dict(zip(documents.doc_id, map(plain_fingerprint, documents.text)))
    component_ids = brute_force_clusters(fingerprints)
    expected = [
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert to_sorted_tuples(
        queries.simhash_duplicates(spark, corpus_dir)
    ) == to_sorted_tuples(expected)

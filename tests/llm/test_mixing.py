import random
from collections import Counter
from fractions import Fraction

import pytest

from shelfwatch.llm import mixing, queries, recipe
from shelfwatch.operators import relational
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    generate_text,
    reference_mixture_targets,
    stored,
    to_sorted_tuples,
)

SIZE_SCHEMA = "doc_id long, source string, size long"


def create_weight_df(spark, weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight long")


def test_shard_quotas_follow_sainte_lague_allocation_order(spark):
    targets = {
        "a": 5300.0,
        "b": 2400.0,
        "c": 1000.0,
        None: 1000.0,
        "d": 290.0,
        "e": 10.0,
    }
    allocated, expected = Counter(), Counter()
    for block_index in range(40):
        next_source = max(
            targets,
            key=lambda source: Fraction(targets[source]) / (2 * allocated[source] + 1),
        )
        allocated[next_source] += 1
        expected[next_source, block_index // 5] += 1
    targets_df = spark.createDataFrame(
        list(targets.items()), "source string, target double"
    )
    quotas_df = mixing.compute_shard_quotas(
        targets_df.selectExpr("*", "9000 AS source_size"),
        mixing.MixConfig(shards=8, blocks_per_shard=5),
    )
    assert {
        (row.source, row.shard): row.blocks for row in quotas_df.collect()
    } == expected


def test_ranking_only_boundary_quotients_matches_full_ranking(spark):
    rng = random.Random(4)
    targets = {
        f"s{i:02}": rng.choice([7, 7, 21, 35, rng.randint(1, 900)]) for i in range(40)
    }
    targets["large"] = 30_000 - sum(targets.values())
    quotients = sorted(
        (-Fraction(target, 2 * allocated + 1), source)
        for source, target in targets.items()
        for allocated in range(target)
    )
    expected = Counter(
        (source, block_index // 500)
        for block_index, (_, source) in enumerate(quotients[:3000])
    )
    targets_df = spark.createDataFrame(
        [(source, float(target)) for source, target in targets.items()],
        ["source", "target"],
    )
    quotas_df = mixing.compute_shard_quotas(
        targets_df, mixing.MixConfig(shards=6, blocks_per_shard=500)
    )
    assert {
        (row.source, row.shard): row.blocks for row in quotas_df.collect()
    } == expected


@pytest.mark.parametrize(
    "broadcast_rows", [relational.MAX_BROADCAST_ROWS, 0], ids=["broadcast", "salted"]
)
def test_small_sources_reach_targets_under_extreme_size_skew(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(relational, "MAX_BROADCAST_ROWS", broadcast_rows)
    words_per_doc = {"a": 900, "b": 10**11, "c": 3 * 10**11, None: 7001}
    sizes_df = spark.createDataFrame(
        [(doc_id, *item) for doc_id in range(10) for item in words_per_doc.items()],
        SIZE_SCHEMA,
    )
    sampled_sizes_df = (
        mixing.plan_mix(sizes_df, recipe.assign_source_weights(sizes_df), recipe.MIX)
        .groupBy("source")
        .sum("taken")
    )
    targets = reference_mixture_targets(
        {source: 10 * size for source, size in words_per_doc.items()},
        dict(zip(words_per_doc, (5, 2, 1, 5))),
    )
    assert dict(sampled_sizes_df.collect()) == pytest.approx(targets, rel=1e-3)


def test_plan_meets_targets_with_balanced_shards_regardless_of_partitioning(spark):
    rng = random.Random(0)
    weights = {"hot": 1, "rare": 9, "mid": 3, None: 2, "blank": 5}
    sources = rng.choices(
        ["hot", "rare", "mid", None, "unweighted"], [10, 1, 4, 4, 1], k=900
    )
    rows = [
        (doc_id, source, rng.randint(0, 400)) for doc_id, source in enumerate(sources)
    ]
    rows += [rows[0], (None, "hot", 50), (901, "blank", None)]
    sizes_df = spark.createDataFrame(rows, SIZE_SCHEMA)
    config = mixing.MixConfig(1.5, 2, shards=4, blocks_per_shard=100, seed=3)
    plan = mixing.plan_mix(sizes_df, create_weight_df(spark, weights), config).collect()
    assert to_sorted_tuples(plan) == to_sorted_tuples(
        mixing.plan_mix(
            sizes_df.repartition(3), create_weight_df(spark, weights), config
        )
    )

    source_sizes = Counter()
    sampled_sizes = Counter()
    shard_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
        assert row.taken == sum(span.length for span in row.spans) <= 2 * row.size
        for span in row.spans:
            assert 0 <= span.start < span.start + span.length <= row.size
            shard_sizes[span.shard] += span.length
    targets = reference_mixture_targets(source_sizes, Counter(weights))
    block_size = 1.5 * source_sizes.total() / config.blocks
    assert len(plan) == len(rows) and {
        row.source: row.target for row in plan
    } == pytest.approx(targets)
    assert (
        dict(sampled_sizes) == pytest.approx(targets, abs=block_size)
        and sampled_sizes["unweighted"] == 0
    )
    assert list(shard_sizes.values()) == pytest.approx(
        [100 * block_size] * 4, abs=2 * block_size
    )


def test_run_count_scales_with_corpus_size_and_does_not_affect_plan(spark, monkeypatch):
    assert all(
        max(count >> mixing.run_bits(count), 2 ** mixing.run_bits(count)) <= 2**22
        for count in (0, 10**11)
    )
    sizes_df = spark.createDataFrame(
        [(doc_id, "ab"[doc_id % 3 == 0], doc_id % 17) for doc_id in range(500)],
        SIZE_SCHEMA,
    )
    weights_df = create_weight_df(spark, {"a": 1, "b": 1})
    plan = to_sorted_tuples(mixing.plan_mix(sizes_df, weights_df, recipe.MIX))
    monkeypatch.setattr(mixing, "run_bits", lambda document_count: 1)
    assert to_sorted_tuples(mixing.plan_mix(sizes_df, weights_df, recipe.MIX)) == plan


def test_upsampling_repeats_whole_documents_and_preserves_columns(spark):
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS)
    mixed_df = mixing.mix_documents(
        documents_df,
        recipe.assign_source_weights(documents_df),
        mixing.MixConfig(2, 2, shards=400),
    )
    non_blank_rows = [
        row for row in documents_df.collect() if row.doc_id not in (1, 2, 3)
    ]
    assert mixed_df.columns == documents_df.columns and to_sorted_tuples(
        mixed_df
    ) == to_sorted_tuples(2 * non_blank_rows)


def test_different_seeds_sample_different_documents(spark):
    documents_df = create_df(
        spark, [(n, generate_text(n, 10), None, "a") for n in range(40)]
    )
    weights_df = create_weight_df(spark, {"a": 1})
    first, second = (
        to_sorted_tuples(
            mixing.mix_documents(
                documents_df, weights_df, mixing.MixConfig(0.5, seed=seed)
            )
        )
        for seed in (1, 2)
    )
    assert len(set(first)) == len(set(second)) == 20 and first != second


@pytest.mark.parametrize("rows", [[], [(1, "a", 0)]], ids=["no rows", "no words"])
def test_plan_samples_nothing_from_empty_corpus(spark, rows):
    plan_df = mixing.plan_mix(
        spark.createDataFrame(rows, SIZE_SCHEMA),
        create_weight_df(spark, {"a": 1}),
        recipe.MIX,
    )
    assert to_sorted_tuples(plan_df) == [(*row, 0, 0.0, [], 0) for row in rows]


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    sources_df = spark.createDataFrame(
        [(source,) for source in ("b", None, "é", "Z", "b", "")], "source string"
    )
    assert dict(recipe.assign_source_weights(sources_df).collect()) == {
        "": 5,
        "Z": 2,
        "b": 1,
        "é": 5,
        None: 2,
    }


def test_query_meets_target_for_every_source(spark, corpus_dir):
    result = stored(corpus_dir, "documents").merge(
        queries.source_mix(spark, corpus_dir).toPandas(), how="outer"
    )
    assert result["size"].tolist() == [
        len(text.encode().split()) for text in result.text
    ]
    by_source = result.groupby("source")
    source_sizes = by_source["size"].sum().to_dict()
    targets = reference_mixture_targets(
        source_sizes,
        {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(source_sizes))},
    )
    assert (result.source_size == result.source.map(source_sizes)).all() and (
        result.taken <= 2 * result["size"]
    ).all()
    assert result.target.tolist() == pytest.approx(
        result.source.map(targets).tolist(), rel=1e-12
    )
    assert by_source.taken.sum().to_dict() == pytest.approx(targets, rel=1e-3)

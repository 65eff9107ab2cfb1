import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfwatch.llm import quality, queries, recipe
from shelfwatch.llm.labelled import sample_labelled_documents
from shelfwatch.llm.ragged import RaggedArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    create_df,
    create_label_df,
    generate_text,
    stored,
    to_sorted_tuples,
    copy_with_modified_holdout,
)


def generate_low_quality_text(seed, words=80):
    return generate_text(seed, words).upper().replace(" ", "### ")


@pytest.fixture(scope="module")
def network(spark):
    documents_df = create_df(
        spark,
        [
            (
                doc_id,
                (
                    generate_text(doc_id)
                    if doc_id % 2
                    else generate_low_quality_text(doc_id)
                ),
            )
            for doc_id in range(40)
        ],
    )
    labels_df = create_label_df(spark, [(doc_id, doc_id % 2) for doc_id in range(40)])
    return quality.fit_quality(
        documents_df, labels_df, quality.TrainingConfig(steps=100)
    )


def reference_score(text, network):
    """Compute the network's probability with explicit loops over chunks, positions and filter taps."""
    content = text.encode().ljust(quality.CHUNK_BYTES, b"\xff")
    chunk_logits = []
    last_start = len(content) - quality.CHUNK_BYTES
    for start in [*range(0, last_start, quality.CHUNK_STRIDE), last_start]:
        pooled = np.full(quality.FILTERS, -np.inf)
        for position in range(
            start, start + quality.CHUNK_BYTES - quality.FILTER_WIDTH + 1
        ):
            taps = (
                network.embedding[content[position + tap]] @ weights
                for tap, weights in enumerate(network.filters)
            )
            pooled = np.maximum(pooled, sum(taps))
        chunk_logits.append(
            np.maximum(pooled @ network.hidden + network.hidden_bias, 0)
            @ network.output
        )
    return (
        1 / (1 + np.exp(-np.mean(chunk_logits) - network.output_bias[0])) if text else 0
    )


def test_training_chunks_are_sampled_from_every_offset():
    text = "".join(map(chr, range(1, 128)))
    (sampled_bytes,) = quality._sample_chunks(
        pa.array([text]), pa.array([-5]), 2000
    ).to_pylist()
    assert set(sampled_bytes[:: quality.CHUNK_BYTES]) == set(
        range(1, 129 - quality.CHUNK_BYTES)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    shapes = [weight.shape for weight in quality.ByteNetwork.initial(0.5, rng)]
    network = quality.ByteNetwork(*(rng.normal(0, 0.2, shape) for shape in shapes))
    examples = rng.integers(0, 256, (3, 2, quality.CHUNK_BYTES), np.uint8)
    labels = np.array([0.0, 1.0, 1.0])

    def compute_loss():
        logits = network.ratings(examples.reshape(6, -1)).reshape(3, 2).mean(axis=1)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for weight, gradient in zip(network, network.gradient(examples, labels)):
        loss_before = compute_loss()
        perturbation = rng.normal(0, 1e-8, weight.shape)
        weight += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3, abs=0
        )


@pytest.mark.parametrize("length", [0, 1, 63, 64, 65, 120, 121, 250])
def test_chunks_cover_every_byte_and_convolution_window(length):
    _, chunks = quality.split_into_chunks(
        RaggedArray.of(np.arange(length, dtype=np.uint8), [length])
    )
    assert set(chunks.ravel()) >= set(range(length))
    assert set(chunks[:, : 1 - quality.FILTER_WIDTH].ravel()) >= set(
        range(length - quality.FILTER_WIDTH + 1)
    )


def test_score_uses_full_text_and_is_independent_of_batch(network):
    texts = [
        generate_text(1, 2000) + generate_low_quality_text(2, 30_000),
        generate_low_quality_text(3, 1000) + generate_text(4, 30_000),
        generate_text(5),
    ]
    scores = network.probabilities(pa.array(texts)).to_pylist()
    assert scores[0] < 0.1 < 0.9 < scores[1]
    assert network.probabilities(pa.array(texts[2:])).to_pylist() == pytest.approx(
        scores[2:], abs=1e-7
    )


def test_scores_edge_case_rows_and_filter_preserves_columns(spark, network):
    documents_df = create_df(
        spark, [*EDGE_CASE_DOCUMENTS, (9, generate_low_quality_text(9))]
    )
    scores = quality.score_quality(documents_df, network).collect()
    scores_by_id = dict(scores)
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) + 1 and all(
        0 <= score <= 1 for score in scores_by_id.values()
    )
    assert (
        scores_by_id[1] == scores_by_id[2] == 0
        and scores_by_id[9] < 0.3 < scores_by_id[None]
    )
    expected = [
        row for row in documents_df.collect() if scores_by_id[row.doc_id] >= 0.3
    ]
    assert to_sorted_tuples(
        quality.filter_by_quality(documents_df, network, 0.3)
    ) == to_sorted_tuples(expected)


def test_model_without_labels_gives_non_empty_texts_neutral_scores(spark):
    network = quality.fit_quality(create_df(spark, []), create_label_df(spark, []))
    assert network.probabilities(pa.array(["", " ", generate_text(1)])).to_pylist() == [
        0,
        0.5,
        0.5,
    ]
    assert quality.score_quality(create_df(spark, []), network).collect() == []


def test_labelled_sample_is_deduplicated_and_respects_limit(spark):
    labels_df = create_label_df(
        spark, [(1, 0), (2, None), (3, 7), (5, 0), (5, 1), (None, 1), (4, 1), (404, 1)]
    )
    documents_df = create_df(spark, EDGE_CASE_DOCUMENTS)
    assert to_sorted_tuples(
        sample_labelled_documents(documents_df, labels_df, 10, 0)
    ) == [(1, 0, None), (4, 1, "One"), (5, 1, generate_text(5))]
    assert sample_labelled_documents(documents_df, labels_df, 2, 0).count() == 2


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    result = queries.quality_scores(spark, corpus_dir).toPandas()
    assert sorted(result.doc_id) == sorted(stored(corpus_dir, "documents").doc_id)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in result.doc_id
    ]
    holdout = result[result.held_out].merge(stored(corpus_dir, "labels"))
    assert (holdout.predicted == holdout.quality).mean() >= 0.97


def test_query_matches_reference_scores_without_holdout_label_leakage(
    spark, data_dir, tmp_path
):
    original_dir = str(data_dir / "sf0.001")
    network = recipe.train_quality_model(
        recipe.table(spark, original_dir, "documents"), original_dir
    )
    modified_dir = copy_with_modified_holdout(
        original_dir, tmp_path, recipe.QUALITY_HOLDOUT
    )
    scores = {
        row.doc_id: row.score
        for row in queries.quality_scores(spark, modified_dir).collect()
    }
    documents = stored(original_dir, "documents")
    expected = {
        doc_id: reference_score(text, network)
        for doc_id, text in zip(documents.doc_id, documents.text)
    }
    assert scores == pytest.approx(expected, abs=1e-5)

from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwatch.llm import recipe
from shelfwatch.sources.staging import stage
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENT_SCHEMA,
    EDGE_CASE_DOCUMENTS,
    create_df,
    reference_mixture_targets,
    stored,
)

JUNK, DIGITS, COPY, NEAR_COPY = range(9001, 9005)


@pytest.fixture(scope="module")
def documents(corpus_dir):
    return stored(corpus_dir, "documents").merge(
        stored(corpus_dir, "labels"), how="left"
    )


@pytest.fixture(scope="module")
def outputs(spark, corpus_dir, documents):
    """Run the pipeline on the corpus plus synthetic and edge-case rows, and return each stage's output by name."""
    high_quality_doc = documents[documents.quality == 1].sort_values("n_chars").iloc[-1]
    synthetic_texts = {
        JUNK: high_quality_doc.text.upper().replace(" ", "!! "),
        COPY: high_quality_doc.text,
        NEAR_COPY: f"{high_quality_doc.text} More.",
    }
    rows = documents[DOCUMENT_SCHEMA.names].values.tolist() + [
        (doc_id, text, None, None) for doc_id, text in synthetic_texts.items()
    ]
    rows += [(doc_id and doc_id + 5000, *rest) for doc_id, *rest in EDGE_CASE_DOCUMENTS]
    df, results = create_df(spark, rows), {}
    for name, stage_fn in corpus_pipeline.STAGES:
        if name == "language":
            df = df.union(create_df(spark, [(DIGITS, "12 345."), (DIGITS, None)]))
        df = stage(stage_fn(spark, df, corpus_dir))
        results[name] = df.toArrow()
    return results


def ids(table):
    return Counter(table["doc_id"].to_pylist())


def test_stages_before_packing_preserve_columns(outputs):
    assert [table.column_names for table in outputs.values()][:-1] == [
        DOCUMENT_SCHEMA.names + CONFLICTING_COLUMNS
    ] * 4


def test_quality_filter_drops_low_quality_and_keeps_high_quality_documents(
    outputs, documents
):
    is_kept = documents.doc_id.isin(ids(outputs["quality"]))
    assert (
        is_kept[documents.quality == 1].mean() >= 0.99
        and is_kept[documents.quality == 0].mean() <= 0.1
    )
    assert JUNK not in ids(outputs["quality"])


def test_language_filter_drops_unidentified_texts_and_keeps_most_others(outputs):
    assert DIGITS not in ids(outputs["language"])
    assert len(outputs["language"]) >= 0.98 * len(outputs["quality"])


def test_deduplication_keeps_one_document_per_cluster(outputs):
    before = outputs["language"]
    after = outputs["near_duplicates"]
    assert {COPY, NEAR_COPY} <= ids(before).keys() - ids(after).keys()
    assert (
        len(after["text"].unique()) == len(after) >= 0.9 * len(before["text"].unique())
    )


def test_mixing_meets_source_targets_within_half_a_document(outputs):
    def count_words_by_source(table):
        word_counts = defaultdict(list)
        for row in table.select(["source", "text"]).to_pylist():
            word_counts[row["source"]].append(len(row["text"].encode().split()))
        return word_counts

    before = outputs["near_duplicates"]
    after = outputs["mixing"]
    input_sizes = count_words_by_source(before)
    sampled_sizes = count_words_by_source(after)
    weights = dict(
        zip(
            sorted(input_sizes, key=lambda source: (source is None, source)),
            cycle((5, 2, 1)),
        )
    )
    targets = reference_mixture_targets(
        {source: sum(sizes) for source, sizes in input_sizes.items()}, weights
    )
    block_size = sum(targets.values()) / recipe.MIX.blocks
    for source, target in targets.items():
        assert (
            abs(sum(sampled_sizes[source]) - target)
            <= max(input_sizes[source]) / 2 + block_size
        )
    assert set(ids(after).values()) == {1, 2} and ids(after).keys() < ids(before).keys()


def test_packing_includes_every_copy_of_upsampled_documents(outputs):
    pieces = outputs["packing"].to_pylist()
    assert Counter(piece["doc_id"] for piece in pieces if piece["piece"] == 0) == ids(
        outputs["mixing"]
    )
    assert all(piece["offset"] + piece["length"] <= 4096 for piece in pieces)
    keys = [
        (piece["doc_id"], piece["piece"], piece["copy"])
        for piece in pieces
        if piece["doc_id"] is not None
    ]
    assert len(set(keys)) == len(keys) and {copy for *_, copy in keys} == {0, 1}


def test_training_sequences_contain_tokens_of_every_mixed_document(
    spark, outputs, tokenizer_dir, tmp_path
):
    pq.write_table(outputs["language"], tmp_path / "documents.parquet")
    layout_df = spark.createDataFrame(outputs["packing"])
    sequence_rows = corpus_pipeline.build_training_sequences(
        spark, layout_df, str(tmp_path)
    ).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequence_rows
    }
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / recipe.PACKING_TOKENIZER))
    mixed = outputs["mixing"].to_pydict()
    encodings = tokenizer.encode_batch_fast(mixed["text"], add_special_tokens=False)
    tokens = {
        doc_id: [*encoding.ids, recipe.END_OF_DOCUMENT]
        for doc_id, encoding in zip(mixed["doc_id"], encodings)
    }
    for row in layout_df.collect():
        assert (
            sequences[row.sequence_id][row.offset :][: row.length]
            == tokens[row.doc_id][row.start :][: row.length]
        )
    assert sum(map(len, sequences.values())) == sum(
        len(tokens[doc_id]) for doc_id in mixed["doc_id"]
    )
    with pytest.raises(Exception, match="no document has the piece"):
        recipe.training_sequences(layout_df, create_df(spark, [])).collect()


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    pq.write_table(DOCUMENT_SCHEMA.empty_table(), tmp_path / "documents.parquet")
    pq.write_table(
        pa.schema({"doc_id": pa.int64(), "quality": pa.int32()}).empty_table(),
        tmp_path / "labels.parquet",
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert "sequence_id" in packed_df.columns and packed_df.collect() == []

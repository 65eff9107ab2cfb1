"""Bounded, deterministic sampling of labelled documents for training classifiers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwatch.llm.simhash import fingerprint_column
from shelfwatch.operators.relational import aggregate

# A Hamming distance large enough to match edited short texts. About one in four million unrelated pairs is this close.
NEAR_DUPLICATE_DISTANCE = 12


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_rows: int, seed: int
) -> DataFrame:
    """Return (doc_id, label, text) for at most ``max_rows`` documents labelled 0 or 1, sampled by a hash of the id.

    Other labels and null ids are ignored. Duplicate ids are reduced to one row with the maximum label and text.
    Sampling shuffles only ids, so the texts of unsampled documents are never shuffled.
    """
    valid_labels = aggregate(
        labels.filter("label IN (0, 1)"), ["doc_id"], label="int(max(label))"
    )
    matched_labels = valid_labels.join(documents.select("doc_id").distinct(), "doc_id")
    sampled_labels = matched_labels.orderBy(
        F.xxhash64("doc_id", F.lit(seed)), "doc_id"
    ).limit(max_rows)
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    return aggregate(texts, ["doc_id", "label"], text="max(text)")


def deduplicate_sample(sample: DataFrame) -> pa.Table:
    """Return a labelled sample's sorted (label, doc_id), dropping near-duplicates of earlier rows with that label."""
    table = sample.select("label", "doc_id", fingerprint_column(sample)).toArrow()
    table = table.sort_by([("label", "ascending"), ("doc_id", "ascending")])
    labels = table["label"].to_numpy()
    fingerprints = table["fingerprint"].to_numpy().view(np.uint64)
    keep_mask = [
        (
            np.bitwise_count(fingerprints[label_start:row] ^ fingerprints[row])
            > NEAR_DUPLICATE_DISTANCE
        ).all()
        for row, label_start in enumerate(labels.searchsorted(labels))
    ]
    return table.filter(np.array(keep_mask, bool)).drop_columns("fingerprint")

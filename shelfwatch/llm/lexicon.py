"""A lexicon of toxic words and stems, learned from labelled documents in any language."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelfwatch.llm.texts import blocks, split_words
from shelfwatch.llm.workers import clean_text, distribute_library
from shelfwatch.operators.relational import aggregate

# Prefix stems let the lexicon generalise from one inflected form of a word to the others.
STEM_LENGTHS = range(3, 9)

# Digits and symbols that are substituted for letters to evade filters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}

_MENTIONS_PER_DOCUMENT = 3
_COUNTS_SCHEMA = "term string, fold int, toxic long, clean long"


def normalize_words(words: pa.Array) -> pa.Array:
    """Lower-case words, strip surrounding punctuation, decode leetspeak and remove any remaining non-letters."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words), r"^[^\pL\pN@$]+|[^\pL\pM\pN]+$", ""
    )
    for leet_char, letter in LEET_SUBSTITUTIONS.items():
        normalized = pc.replace_substring(normalized, leet_char, letter)
    return pc.replace_substring_regex(normalized, r"[^\pL\pM]+", "")


def generate_terms(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the normalised words with a "." terminator, then their stems of each length (null if too short)."""
    words, lengths = words.cast(pa.string()), pc.utf8_length(words)
    yield pc.if_else(
        pc.greater(lengths, 0), pc.binary_join_element_wise(words, ".", ""), None
    )
    for length in STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(words, 0, length),
            None,
        )


@dataclass(frozen=True)
class Lexicon:
    """Terms and their strengths: a smoothed estimate of the fraction of each term's mentions in toxic documents."""

    terms: pa.Array
    strengths: np.ndarray

    @classmethod
    def from_counts(
        cls, terms: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> Lexicon:
        # Add clean pseudocounts so that rare terms do not get a high strength.
        return cls(terms, toxic_counts / (toxic_counts + clean_counts + 4))

    def strength_of(self, words: pa.Array) -> np.ndarray:
        """Return the maximum strength among the terms of each normalised word."""
        strengths = np.append(self.strengths, 0)
        term_indices = [
            pc.index_in(terms, self.terms).fill_null(-1).to_numpy()
            for terms in generate_terms(words)
        ]
        return strengths[np.array(term_indices)].max(axis=0)


def _count_block_mentions(documents: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    words, word_ids = split_words(documents["text"])
    folds = documents["fold"].to_numpy()
    labels = documents["label"].to_numpy()
    for terms in generate_terms(normalize_words(words)):
        terms = terms.dictionary_encode(null_encoding="encode")
        keys, mentions = np.unique(
            word_ids.rows << 32 | terms.indices.to_numpy()[word_ids.values],
            return_counts=True,
        )
        rows = keys >> 32
        mentions = np.minimum(mentions, _MENTIONS_PER_DOCUMENT)
        toxic = mentions * labels[rows]
        table = pa.table(
            {
                "term": keys & 0xFFFFFFFF,
                "fold": folds[rows],
                "toxic": toxic,
                "clean": mentions - toxic,
            }
        )
        sums = table.group_by(["term", "fold"], use_threads=False).aggregate(
            [("toxic", "sum"), ("clean", "sum")]
        )
        columns = [
            terms.dictionary.take(sums["term"]),
            sums["fold"],
            sums["toxic_sum"],
            sums["clean_sum"],
        ]
        yield from pa.table(
            columns, ["term", "fold", "toxic", "clean"]
        ).drop_null().to_batches()


def _count_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            yield from _count_block_mentions(batch[block])


def learn_lexicons(sample: DataFrame, num_folds: int) -> tuple[Lexicon, list[Lexicon]]:
    """Return the full lexicon for a ``sample`` of (text, label, fold), plus an out-of-fold lexicon for each fold.

    Terms are counted in Spark. All terms with enough toxic mentions relative to clean ones are collected, so only
    the sample size bounds their number.
    """
    distribute_library(sample.sparkSession)
    counts = sample.select(
        clean_text("text").alias("text"), "label", "fold"
    ).mapInArrow(_count_mentions, _COUNTS_SCHEMA)
    fold_aggs = {
        f"{label}_{fold}": f"sum(IF(fold = {fold}, {label}, 0))"
        for label in ("toxic", "clean")
        for fold in range(num_folds)
    }
    term_counts = aggregate(
        counts, ["term"], surplus="sum(2 * toxic - clean)", **fold_aggs
    ).filter("surplus > 2")
    table = term_counts.toArrow().sort_by("term")
    terms = table["term"].combine_chunks()
    toxic, clean = np.array([table[column].to_numpy() for column in fold_aggs]).reshape(
        2, num_folds, len(table)
    )
    total_toxic = toxic.sum(axis=0)
    total_clean = clean.sum(axis=0)
    out_of_fold = [
        Lexicon.from_counts(terms, total_toxic - toxic[fold], total_clean - clean[fold])
        for fold in range(num_folds)
    ]
    return Lexicon.from_counts(terms, total_toxic, total_clean), out_of_fold

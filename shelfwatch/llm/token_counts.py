"""Token counting for byte-level BPE vocabularies, vectorised over all pre-tokens in a batch.

Pre-tokens are stored as rows of a ragged array of symbols. Each pass merges every occurrence of the lowest-ranked
pair in each row. A row is finished when it has no mergeable pairs, and its remaining symbols are its tokens.
"""

from __future__ import annotations

import itertools
import json
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from shelfwatch.llm.ragged import RaggedArray
from shelfwatch.llm.texts import (
    WordCache,
    dictionary_encode,
    split_words_with_whitespace,
)
from shelfwatch.llm.workers import map_texts

# The standard pre-tokenization pattern for byte-level vocabularies.
_PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Outside Latin, Greek, Cyrillic and general punctuation, character classes depend on the Unicode version.
_UNICODE_VERSION_DEPENDENT = regex.compile(r"[^\x00-\u052f\u2000-\u206f]")


def build_byte_alphabet() -> list[str]:
    """Map each byte to its vocabulary character: itself if visible, otherwise the next code point from U+0100."""
    fallback_code_points = itertools.count(256)
    return [
        chr(
            byte
            if chr(byte).isprintable() and byte != 32
            else next(fallback_code_points)
        )
        for byte in range(256)
    ]


class MergeTable:
    """The ranked merge rules of a BPE vocabulary, keyed by pairs of token ids."""

    def __init__(self, vocabulary: dict[str, int], merges: list[list[str]]) -> None:
        self._pairs = pd.Index(
            [vocabulary[left] << 32 | vocabulary[right] for left, right in merges],
            dtype=np.int64,
        )
        self._products = np.array(
            [vocabulary[left + right] for left, right in merges], np.int32
        )
        self._no_rank = len(merges)
        self._seams = pd.Index(
            [
                vocabulary[left[-1]] << 32 | vocabulary[right[0]]
                for left, right in merges
            ]
        ).unique()

    def _ranks(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return the merge rank of the pair starting at each position."""
        ranks = self._pairs.get_indexer(
            symbols[positions].astype(np.int64) << 32
            | symbols.take(positions + 1, mode="clip")
        )
        return np.where(ranks < 0, self._no_rank, ranks).astype(np.int32)

    def survivors(self, sequences: RaggedArray) -> np.ndarray:
        """Return the token count of each single-byte sequence after all merges. Sequences must be non-empty.

        A sequence needs one pass per distinct rank, which means thousands for an unbroken megabyte. To reduce this,
        sequences are split between adjacent bytes that no merge rule can join, and each part is merged as its own row.
        """
        symbols = sequences.values.astype(np.int64)
        is_split = np.ones(len(symbols) + 1, bool)
        is_split[1:-1] = self._seams.get_indexer(symbols[:-1] << 32 | symbols[1:]) < 0
        is_split[sequences.offsets] = True
        splits = np.flatnonzero(is_split)
        return np.add.reduceat(
            self._merge_in_step(RaggedArray(symbols, splits)),
            splits.searchsorted(sequences.offsets[:-1]),
        )

    def _merge_in_step(self, sequences: RaggedArray) -> np.ndarray:
        counts = np.zeros(len(sequences), np.int64)
        rows = np.arange(len(sequences))
        symbols = sequences.values.astype(np.int32)
        lengths = sequences.lengths
        ranks = self._ranks(symbols, np.arange(len(symbols)))
        while len(rows):
            ends = np.cumsum(lengths)
            ranks[ends - 1] = self._no_rank
            min_ranks = np.minimum.reduceat(ranks, ends - lengths)
            active = min_ranks < self._no_rank
            counts[rows] = lengths

            keep_mask = np.repeat(active, lengths)
            merged = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, lengths)) & keep_mask)
            )
            symbols[merged] = self._products[ranks[merged]]
            keep_mask[merged + 1] = False
            ranks[merged] = ranks[merged - 1] = -1

            lengths = np.add.reduceat(keep_mask, ends - lengths, dtype=np.int64)[active]
            rows = rows[active]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            changed = np.flatnonzero(ranks < 0)
            ranks[changed] = self._ranks(symbols, changed)
        return counts


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of consecutive positions (as in ``aaaa``), starting from the left."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    )
    return positions[(positions - run_starts) % 2 == 0]


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    model_ok = (
        model["type"] == "BPE"
        and not any(map(model.get, unsupported_options))
        and not config["normalizer"]
    )
    pre_tokenizer_ok = [
        *map(pre_tokenizer.get, ("type", "use_regex", "add_prefix_space"))
    ] == ["ByteLevel", True, False]
    special_tokens_ok = not any(
        token["single_word"]
        or token["lstrip"]
        or token["rstrip"]
        or regex.search(r"\s", token["content"])
        for token in config["added_tokens"]
    )
    if not (model_ok and pre_tokenizer_ok and special_tokens_ok):
        raise ValueError("only plain byte-level BPE tokenizers can be counted")


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library would for the same file. A special token counts as one token."""

    def __init__(self, tokenizer_file: str) -> None:
        config = json.loads(Path(tokenizer_file).read_bytes())
        _require_byte_level(config)
        vocabulary = config["model"]["vocab"]
        merges = config["model"]["merges"]
        self._merges = MergeTable(
            vocabulary,
            [pair.split(" ") if isinstance(pair, str) else pair for pair in merges],
        )
        self._byte_ids = np.array(
            [vocabulary[character] for character in build_byte_alphabet()], np.int32
        )
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = regex.compile(
            "|".join(map(regex.escape, special_tokens)) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._cached_word_counts = WordCache(self._word_counts, max_bytes=16 * 2**20)

    def _pre_tokens(self, text: str) -> list[str]:
        if _UNICODE_VERSION_DEPENDENT.search(text):
            return [
                text[start:end]
                for _, (start, end) in self._splitter.pre_tokenize_str(text)
            ]
        return _PRE_TOKEN_PATTERN.findall(text)

    def _word_counts(self, words: pa.Array) -> pa.Array:
        pre_tokens, lengths, special_counts = [], [], []
        for word in words.to_pylist():
            start = len(pre_tokens)
            parts = self._special.split(word)
            for part in parts:
                pre_tokens += self._pre_tokens(part)
            lengths.append(len(pre_tokens) - start)
            special_counts.append(len(parts) - 1)
        distinct, indices = dictionary_encode(
            pa.array(pre_tokens, pa.string()), lengths
        )
        utf8_bytes = RaggedArray.from_strings(distinct)
        counts = self._merges.survivors(
            RaggedArray(self._byte_ids[utf8_bytes.values], utf8_bytes.offsets)
        )
        return pa.array(
            indices.sums(counts[indices.values]) + np.array(special_counts, np.int64)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the number of tokens in each text."""
        # Pre-tokens never extend from a word into whitespace, so each word and its leading space can be counted alone.
        words, indices = split_words_with_whitespace(texts)
        return pa.array(
            indices.sums(self._cached_word_counts(words).to_numpy()[indices.values])
        )


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return (doc_id, n_bytes, n_tokens) for each full ``text``, without added tokens, truncation or padding.

    Produces one output row per input row, including duplicates and rows with a null id, so empty input gives empty
    output. Null or empty text has 0 bytes and 0 tokens. Other columns are ignored. No shuffle is required, and the
    tokenizer file only needs to exist on the driver.
    """
    n_tokens = map_texts(
        documents.sparkSession, TokenCounter(tokenizer_file).count, "text", "long"
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return documents.select(
        "doc_id", n_bytes.alias("n_bytes"), n_tokens.alias("n_tokens")
    )

"""Utilities for Arrow text batches. Words are dictionary-encoded so per-word work runs once per distinct word."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfwatch.llm.ragged import RaggedArray

BLOCK_BYTES = 4 * 2**20

_ASCII_SPACE = np.array([byte in b" \t\n\v\f\r" for byte in range(256)])
_MAY_END_SPACE = np.isin(
    np.arange(256),
    [chr(code).encode()[-1] for code in range(0x3001) if chr(code).isspace()],
)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts totalling about ``block_bytes`` each, to bound a task's memory usage."""
    lengths = pc.binary_length(texts).to_numpy()
    boundaries = (
        np.flatnonzero(
            np.diff((np.cumsum(lengths, dtype=np.int64) - lengths) // block_bytes)
        )
        + 1
    )
    return itertools.starmap(
        slice, itertools.pairwise([0, *boundaries.tolist(), len(texts)])
    )


def dictionary_encode(
    items: pa.Array, lengths: np.ndarray | list[int]
) -> tuple[pa.Array, RaggedArray]:
    """Return the distinct items and each item's dictionary index, grouped into rows of the given ``lengths``."""
    encoded = items.dictionary_encode()
    return encoded.dictionary, RaggedArray.of(encoded.indices.to_numpy(), lengths)


def split_words(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Split on ASCII whitespace and return (distinct words, indices per text). Blank text yields one empty word."""
    words = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    return dictionary_encode(words.flatten(), words.value_lengths().to_numpy())


def split_words_with_whitespace(texts: pa.Array) -> tuple[pa.Array, RaggedArray]:
    """Like ``split_words``, but keep each word's leading whitespace so concatenating the words restores the text."""
    text_bytes = RaggedArray.from_strings(texts)
    is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
    is_boundary[1:-1] = (
        _ASCII_SPACE[text_bytes.values[1:]] & ~_MAY_END_SPACE[text_bytes.values[:-1]]
    )
    is_boundary[text_bytes.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return dictionary_encode(
        RaggedArray(text_bytes.values, boundaries).to_binary(),
        np.diff(boundaries.searchsorted(text_bytes.offsets)),
    )


class WordCache:
    """Memoize an expensive function that returns a list per word, caching up to ``max_bytes``.

    There is no eviction: frequent words appear early in any text stream, so a full cache just stops adding entries.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], max_bytes: int = 48 * 2**20
    ) -> None:
        self._function, self._max_bytes = func, max_bytes
        self._words = pa.array([], pa.string())
        self._results = func(self._words)

    def __call__(self, words: pa.Array) -> pa.Array:
        """Return the result for each of ``words``, which must be distinct."""
        words = words.cast(pa.string())
        # Build the hash table on the batch, since it is smaller than the cache.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        result_indices = np.full(len(words), -1)
        result_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        new_words = words.filter(result_indices < 0)
        result_indices[result_indices < 0] = len(self._words) + np.arange(
            len(new_words)
        )
        results = pa.concat_arrays([self._results, self._function(new_words)])
        if self._words.nbytes + new_words.nbytes + results.nbytes <= self._max_bytes:
            self._words, self._results = (
                pa.concat_arrays([self._words, new_words]),
                results,
            )
        return results.take(result_indices)

"""Variable-length sequences stored in one flat array for vectorized NumPy operations."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def spans(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


@dataclass(frozen=True)
class RaggedArray:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``; the rows cover ``values`` exactly."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, lengths: np.ndarray | list[int]) -> RaggedArray:
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_lists(cls, lists: pa.Array) -> RaggedArray:
        return cls.of(lists.flatten().to_numpy(), lists.value_lengths().to_numpy())

    @classmethod
    def from_strings(cls, texts: pa.Array) -> RaggedArray:
        """Create a zero-copy view of the UTF-8 bytes of ``texts``, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        if not len(texts) or data is None:
            return cls.of(np.empty(0, np.uint8), [0] * len(texts))
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return the raw bytes of each row as an Arrow binary array."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` by row. ``counts`` must have one integer per element of ``values``."""
        return np.diff(
            np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])[self.offsets]
        )

    def substituted(self, lookup: RaggedArray) -> RaggedArray:
        """Replace each value with the row it indexes in ``lookup``, concatenating the results within each row."""
        lengths = lookup.lengths[self.values]
        expanded = RaggedArray.of(
            lookup.values[spans(lookup.offsets[self.values], lengths)], lengths
        )
        return RaggedArray(expanded.values, expanded.offsets[self.offsets])

    def cut(self, width: int) -> tuple[np.ndarray, np.ndarray, RaggedArray]:
        """Split rows into chunks of ``width`` values. The last chunk of a row may be shorter.

        Returns each chunk's row index, its index within that row, and the chunks.
        """
        chunk_counts = -(-self.lengths // width)
        row_indices = np.repeat(np.arange(len(self)), chunk_counts)
        chunk_indices = spans(0, chunk_counts)
        return (
            row_indices,
            chunk_indices,
            RaggedArray(
                self.values,
                np.append(
                    self.offsets[row_indices] + chunk_indices * width, len(self.values)
                ),
            ),
        )

    def windows(
        self, row_indices: np.ndarray, starts: np.ndarray, width: int, padding: int
    ) -> np.ndarray:
        """Return a matrix of ``width`` values per (row, start) pair, filled with ``padding`` past the row's end."""
        padded = np.concatenate(
            [self.values, np.full(width, padding, self.values.dtype)]
        )
        matrix = np.lib.stride_tricks.sliding_window_view(padded, width)[
            self.offsets[row_indices] + starts
        ]
        matrix[np.arange(width) >= (self.lengths[row_indices] - starts)[:, None]] = (
            padding
        )
        return matrix

"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorised rank and select queries."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


class _BitVector:
    """Bits packed into 64-bit words, with a prefix count of set bits for each word."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 * (len(bits) // 64 + 1) - len(packed))).view(
            "<u8"
        )
        popcounts = np.bitwise_count(self._words).astype(np.int64)
        self._ones_before = np.cumsum(popcounts) - popcounts
        self.zeros = len(bits) - int(popcounts.sum())

    def ones(self, ends: np.ndarray) -> np.ndarray:
        """Count the set bits before each position in ``ends``."""
        low_bits_mask = (np.uint64(1) << (ends & 63).astype(np.uint64)) - np.uint64(1)
        return self._ones_before[ends >> 6] + np.bitwise_count(
            self._words[ends >> 6] & low_bits_mask
        )


class WaveletMatrix:
    """A sequence of symbols below ``alphabet_size``, stored as one bit vector per bit, most significant first.

    Each level stably partitions the symbols by its bit, zeros first. After the last level, equal symbols are therefore
    contiguous, and a rank is the offset of the mapped position from the start of that symbol's run.
    """

    def __init__(self, symbols: np.ndarray, alphabet_size: int) -> None:
        self._levels: list[tuple[int, _BitVector]] = []
        for bit in reversed(range((alphabet_size - 1).bit_length())):
            is_set = (symbols & (1 << bit)) != 0
            self._levels.append((bit, _BitVector(is_set)))
            if bit:
                symbols = np.concatenate([symbols[~is_set], symbols[is_set]])

    def rank(self, symbol: int, ends: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``symbol`` before each position in ``ends``."""
        positions = np.append(ends, 0)
        for bit, level in self._levels:
            ones = level.ones(positions)
            positions = level.zeros + ones if symbol >> bit & 1 else positions - ones
        return positions[:-1] - positions[-1]

    def _joint_rank(self, symbols: Sequence[int], ends: np.ndarray) -> np.ndarray:
        return sum(self.rank(symbol, ends) for symbol in symbols)

    def count(
        self, symbols: Sequence[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of any of ``symbols`` in each range."""
        return self._joint_rank(symbols, ends) - self._joint_rank(symbols, starts)

    def select(
        self,
        symbols: Sequence[int],
        starts: np.ndarray,
        ends: np.ndarray,
        n: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the ``n``-th (0-based) match of ``symbols`` in each range, or the range end if none."""
        target_rank = self._joint_rank(symbols, starts) + n
        low = starts
        high = ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            search_right = self._joint_rank(symbols, middle) <= target_rank
            low = np.where(search_right, middle, low)
            high = np.where(search_right, high, middle - 1)
        return low

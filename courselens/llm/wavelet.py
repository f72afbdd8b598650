"""A wavelet matrix (Claude, Navarro and Ordóñez, 2015) with vectorized rank queries.

Each level stores one bit of every symbol and stably partitions the symbols by that bit, zeros first, for the next
level. Equal symbols end up contiguous, so counting a symbol in a range takes two rank queries per level, regardless
of the range length. The index uses two bits per symbol per level.
"""

from __future__ import annotations

from collections.abc import Collection

import numpy as np

from courselens.llm.ragged import sizes_to_offsets


class BitVector:
    """A bit vector packed into 64-bit words, with cumulative popcounts for constant-time rank queries."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        low_bits_mask = (
            np.uint64(1) << (positions & 63).astype(np.uint64)
        ) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bits_mask
        )


class WaveletMatrix:
    """A rank/select index over a sequence of integer symbols less than ``2 ** levels``."""

    def __init__(self, symbols: np.ndarray, levels: int) -> None:
        self._levels = {}
        for shift in reversed(range(levels)):
            bits = (symbols & (1 << shift)) != 0
            self._levels[shift] = BitVector(bits)
            if shift:
                symbols = np.concatenate([symbols[~bits], symbols[bits]])

    def count(
        self, symbols: Collection[int], starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Count the occurrences of ``symbols`` in each half-open range ``[start, end)``."""
        return sum(
            self._descend(symbol, ends) - self._descend(symbol, starts)
            for symbol in symbols
        )

    def locate(
        self,
        symbols: Collection[int],
        starts: np.ndarray,
        ends: np.ndarray,
        skip: np.ndarray,
    ) -> np.ndarray:
        """Return the position of the next match of ``symbols`` after ``skip`` matches in each range.

        Returns the end of the range if there is no such match.
        """
        target_rank = sum(self._descend(symbol, starts) for symbol in symbols) + skip
        low, high = starts, ends
        while (low < high).any():
            middle = (low + high + 1) >> 1
            is_within_target = (
                sum(self._descend(symbol, middle) for symbol in symbols) <= target_rank
            )
            low = np.where(is_within_target, middle, low)
            high = np.where(is_within_target, high, middle - 1)
        return low

    def _descend(self, symbol: int, positions: np.ndarray) -> np.ndarray:
        """Return the symbol's rank at each position, plus the constant start offset of its run after the last level."""
        for shift, level in self._levels.items():
            ones = level.rank(positions)
            positions = level.zeros + ones if symbol >> shift & 1 else positions - ones
        return positions

"""A suffix array over a batch of text, with vectorised binary search for many patterns at once."""

from __future__ import annotations

import numpy as np

from tillroll.llm.arrays import concat_ranges


class SuffixArray:
    """A suffix array over ``symbols``, each less than ``alphabet``. ``order`` holds the sorted suffix positions.

    Suffixes are compared in chunks of as many symbols as fit in one integer. The array is sorted by the first
    chunk. Ties are sorted lazily by the next chunk when a pattern, of length at most ``depth``, requires it.
    """

    def __init__(self, symbols: np.ndarray, alphabet: int, depth: int):
        count = len(symbols)
        position_bits = len(symbols).bit_length()
        self._bits = max(1, (alphabet - 1).bit_length())
        self._span = min(depth, (62 - position_bits) // self._bits)
        padded = np.pad(symbols, (0, depth + self._span))
        self._chunks = self._packed(
            np.lib.stride_tricks.sliding_window_view(padded, self._span)
        )
        keys = self._chunks[:count] << position_bits | np.arange(count)
        keys.sort()
        self._first_chunks = keys >> position_bits
        self.order = keys & ((1 << position_bits) - 1)

    def find(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of ``order`` that matches each zero-padded row of ``patterns``."""
        patterns = np.pad(patterns, ((0, 0), (0, self._span)))
        low, high = np.searchsorted(
            self._first_chunks, self._chunk_bounds(patterns, lengths)
        )
        for offset in range(self._span, lengths.max(initial=0), self._span):
            active = np.flatnonzero((lengths > offset) & (low < high))
            self._sort_ties(low[active], high[active], offset)
            lower_bound, upper_bound = self._chunk_bounds(
                patterns[active, offset:], lengths[active] - offset
            )
            low[active] = self._first_from(
                lower_bound, offset, low[active], high[active]
            )
            high[active] = self._first_from(
                upper_bound, offset, low[active], high[active]
            )
        return low, high

    def _chunk_bounds(
        self, patterns: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open range of packed chunk values that match the start of each pattern."""
        lower_bound = self._packed(patterns[:, : self._span])
        return lower_bound, lower_bound + (
            1 << self._bits * np.maximum(self._span - lengths, 0)
        )

    def _sort_ties(self, low: np.ndarray, high: np.ndarray, offset: int) -> None:
        low, unique_indices = np.unique(low, return_index=True)
        sizes = high[unique_indices] - low
        ties = concat_ranges(low, sizes)
        suffixes = self.order[ties]
        self.order[ties] = suffixes[
            np.lexsort((self._chunks[suffixes + offset], np.repeat(low, sizes)))
        ]

    def _first_from(
        self, targets: np.ndarray, offset: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        while len(active := np.flatnonzero(low < high)):
            middle = (low[active] + high[active]) >> 1
            is_below = self._chunks[self.order[middle] + offset] < targets[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
        return low

    def _packed(self, rows: np.ndarray) -> np.ndarray:
        packed = np.zeros(len(rows), np.int64)
        for column in rows.T:
            packed <<= self._bits
            packed |= column
        return packed

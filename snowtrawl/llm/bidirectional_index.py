"""A bidirectional FM-index over a vocabulary (Lam et al., 2009), with batched pattern search.

The words are concatenated into one text, with a delimiter before and after each. A pattern is represented
by its suffix array *interval*: its start rank in the text, its start rank in the reversed text, and its size.
Both ranks are kept in sync, so a pattern can be extended at either end in any order.
"""

from __future__ import annotations

import numpy as np

from snowtrawl.llm.arrays import lengths_to_bounds, concat_ranges, run_bounds
from snowtrawl.llm.fm_index import RankedBits, suffix_array

DELIMITER = 1
LEFT, RIGHT = -1, 1

# Row indices in an interval array: the rank row that each direction narrows, and the size row.
_RANK_ROW_BY_SIDE = {LEFT: 0, RIGHT: 1}
SIZE_ROW = 2


class _BurrowsWheelerTransform:
    """A Burrows-Wheeler transform stored as a wavelet matrix, highest bit first so it can count smaller symbols."""

    def __init__(self, symbols: np.ndarray):
        nr_bits = int(symbols.max()).bit_length()
        self._levels = []
        for bit in reversed(range(nr_bits)):
            ones = symbols & (1 << bit) != 0
            self._levels.append((bit, RankedBits(ones)))
            symbols = np.concatenate([symbols.compress(~ones), symbols.compress(ones)])
        # Per-symbol offsets that map positions in the last level to suffix array ranks.
        self._shifts = lengths_to_bounds(np.bincount(symbols, minlength=1 << nr_bits))
        run_starts = run_bounds(symbols)[:-1]
        self._shifts[symbols[run_starts]] -= run_starts

    def narrow(
        self, starts: np.ndarray, sizes: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run one backward search step. Return each range's new start and size, and its count of smaller symbols."""
        endpoints = np.stack([starts, starts + sizes])
        nr_smaller = np.zeros_like(sizes)
        for bit, level in self._levels:
            ones = level.rank(endpoints)
            is_bit_set = symbols & (1 << bit) != 0
            zeros = endpoints - ones
            nr_smaller += is_bit_set * (zeros[1] - zeros[0])
            endpoints = np.where(is_bit_set, level.nr_zeros + ones, zeros)
        return (
            endpoints[0] + self._shifts[symbols],
            endpoints[1] - endpoints[0],
            nr_smaller,
        )

    def symbols_in(
        self, starts: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct symbols in each range, as parallel arrays of range indices and symbols."""
        endpoints = np.stack([starts, starts + sizes])
        range_ids = np.arange(len(starts))
        symbols = np.zeros_like(starts)
        for bit, level in self._levels:
            ones = level.rank(endpoints)
            endpoints = np.hstack([endpoints - ones, level.nr_zeros + ones])
            non_empty = np.flatnonzero(endpoints[0] < endpoints[1])
            endpoints = endpoints[:, non_empty]
            range_ids = np.tile(range_ids, 2)[non_empty]
            symbols = np.concatenate([symbols, symbols | (1 << bit)])[non_empty]
        return range_ids, symbols


class BidirectionalIndex:
    """An index of distinct words, built from their code points and bounds.

    Attributes:
        text: The delimited words, with code points remapped to consecutive ids starting at 2.
        starts: The start offset of each word in ``text``.
    """

    def __init__(self, code_points: np.ndarray, bounds: np.ndarray):
        nr_words = len(bounds) - 1
        self.starts = bounds[:-1] + np.arange(1, nr_words + 1)
        self.text = np.full(len(code_points) + nr_words + 1, DELIMITER, np.int32)
        self.text[concat_ranges(self.starts, np.diff(bounds))] = (
            np.unique(code_points, return_inverse=True)[1] + 2
        )
        forward = np.pad(self.text, (0, 1))
        backward = np.pad(self.text[::-1], (0, 1))
        suffixes = suffix_array(forward)
        self._transforms = {
            LEFT: _BurrowsWheelerTransform(forward[suffixes - 1]),
            RIGHT: _BurrowsWheelerTransform(backward[suffix_array(backward) - 1]),
        }
        self._word_at_rank = np.searchsorted(self.starts, suffixes[: nr_words + 2])

    def empty_patterns(self, count: int) -> np.ndarray:
        intervals = np.zeros((3, count), np.int64)
        intervals[SIZE_ROW] = len(self.text) + 1
        return intervals

    def extend(
        self, intervals: np.ndarray, symbols: np.ndarray, side: int
    ) -> np.ndarray:
        """Extend each pattern by one symbol on the given side and return the new intervals."""
        rank_row = _RANK_ROW_BY_SIDE[side]
        opposite_row = _RANK_ROW_BY_SIDE[-side]
        extended = np.empty_like(intervals)
        extended[rank_row], extended[SIZE_ROW], nr_smaller = self._transforms[
            side
        ].narrow(intervals[rank_row], intervals[SIZE_ROW], symbols)
        extended[opposite_row] = intervals[opposite_row] + nr_smaller
        return extended

    def continuations(
        self, intervals: np.ndarray, side: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the pattern index and symbol of every one-symbol extension that occurs on the given side."""
        return self._transforms[side].symbols_in(
            intervals[_RANK_ROW_BY_SIDE[side]], intervals[SIZE_ROW]
        )

    def match_to_word_end(
        self, intervals: np.ndarray, positions: np.ndarray, side: int
    ) -> np.ndarray:
        """Extend patterns by exactly matching the text from ``positions`` through the next delimiter on ``side``."""
        intervals = intervals.copy()
        active = np.arange(len(positions))
        while len(active):
            symbols = self.text[positions]
            intervals[:, active] = extended = self.extend(
                intervals[:, active], symbols, side
            )
            is_active = (symbols != DELIMITER) & (extended[SIZE_ROW] > 0)
            active = active[is_active]
            positions = positions[is_active] + side
        return intervals

    def words_of(self, intervals: np.ndarray) -> np.ndarray:
        """Return each pattern's word index. Patterns must occur in the text and have a delimiter at both ends."""
        return self._word_at_rank[intervals[_RANK_ROW_BY_SIDE[LEFT]]]


def search_one_error(
    index: BidirectionalIndex,
    words: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    side: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find word pairs that differ by the substitution or deletion of one code point in ``[start, end)``.

    This is one search of a search scheme (Kucherov, Salikhov and Tsur, 2016). It matches the part before
    that window exactly, moving away from it, then reverses and scans the window towards ``side``, where it
    may branch once. A code point is only substituted by greater ones, and only the last in a run of equal code
    points is deleted. Searches over disjoint windows of all words therefore find every pair exactly once.
    """
    positions = index.starts[words] + (starts if side == RIGHT else ends - 1)
    intervals = index.match_to_word_end(
        index.empty_patterns(len(words)), positions - side, -side
    )
    remaining = ends - starts
    branches = [(words[:0], intervals[:, :0], positions[:0])]
    # An interval of size 1 matches only the query word itself.
    while len(active := np.flatnonzero((remaining > 0) & (intervals[SIZE_ROW] > 1))):
        words = words[active]
        intervals = intervals[:, active]
        positions = positions[active]
        remaining = remaining[active]
        query_symbols = index.text[positions]
        pattern_ids, symbols = index.continuations(intervals, side)
        is_greater = symbols > query_symbols[pattern_ids]
        substituted = pattern_ids[is_greater]
        symbols = symbols[is_greater]
        branches.append(
            (
                words[substituted],
                index.extend(intervals[:, substituted], symbols, side),
                positions[substituted],
            )
        )
        deleted = np.flatnonzero(query_symbols != index.text[positions + 1])
        branches.append((words[deleted], intervals[:, deleted], positions[deleted]))
        intervals = index.extend(intervals, query_symbols, side)
        positions = positions + side
        remaining = remaining - 1

    words, intervals, positions = (
        np.concatenate(parts, axis=-1) for parts in zip(*branches)
    )
    intervals = index.match_to_word_end(intervals, positions + side, side)
    matched = np.flatnonzero(intervals[SIZE_ROW])
    return words[matched], index.words_of(intervals[:, matched])

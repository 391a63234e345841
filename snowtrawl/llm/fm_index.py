"""An FM-index over an integer sequence (Ferragina and Manzini, 2000), with vectorized phrase search."""

from __future__ import annotations

import numpy as np


class RankedBits:
    """A bit vector with constant-time rank queries (the number of set bits before a position)."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        counts = np.bitwise_count(self._words)
        self._before = np.cumsum(counts, dtype=np.int64) - counts
        self.nr_zeros = len(bits) - int(counts.sum())

    def get(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64)
        ) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & mask
        )


class WaveletTree:
    """A wavelet tree with one bit vector per level (the wavelet matrix of Claude, Navarro and Ordonez, 2015).

    Each level partitions the sequence by one bit of its symbols, least significant first, so the
    leaves are sorted. Traversing a symbol's path from a position therefore gives the number of
    smaller symbols plus the symbol's rank at that position.
    """

    def __init__(self, symbols: np.ndarray, nr_bits: int):
        self._levels = []
        for bit in range(nr_bits):
            is_set = symbols & (1 << bit) != 0
            self._levels.append(RankedBits(is_set))
            symbols = np.concatenate(
                [symbols.compress(~is_set), symbols.compress(is_set)]
            )

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Map positions to leaves along the paths of ``symbols``, which default to the symbols at those positions."""
        for bit, level in enumerate(self._levels):
            is_set = (
                level.get(positions) if symbols is None else symbols & (1 << bit) != 0
            )
            ranks = level.rank(positions)
            positions = np.where(is_set, level.nr_zeros + ranks, positions - ranks)
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be the only 0.

    Each iteration sorts only the suffixes that are still tied. In natural text, few remain after the first.
    """
    size = len(symbols)
    bit_width = max(int(symbols.max()).bit_length(), 1)
    prefix_length = 63 // bit_width
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bit_width
        keys |= padded[offset : offset + size]
    order, ranks = np.empty((2, size), np.int64)
    positions = suffixes = np.arange(size)
    while len(positions):
        key_order = np.argsort(keys)
        suffixes = suffixes[key_order]
        keys = keys[key_order]
        order[positions] = suffixes
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[suffixes] = np.maximum.accumulate(positions * is_boundary[:-1])
        tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        positions = positions[tied]
        suffixes = suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class FMIndex:
    """A sequence's Burrows-Wheeler transform, stored in a wavelet tree, with a sampled suffix array.

    Args:
        symbols: Integers from 1 to ``max_symbol``. Query phrases may use the same range.
    """

    def __init__(self, symbols: np.ndarray, max_symbol: int, sample_rate: int = 16):
        text = np.pad(symbols.astype(np.int32), (0, 1))
        suffixes = suffix_array(text)
        is_sampled = suffixes % sample_rate == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffixes - 1], max_symbol.bit_length())
        self._sampled_rows = RankedBits(is_sampled)
        self._samples = suffixes[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each ``symbols[end - length : end]`` and return its first row and row count."""
        rows = np.zeros((2, len(ends)), np.int64)
        rows[1] = self._size
        active, match_length = np.flatnonzero(lengths), 0
        while len(active):
            match_length += 1
            narrowed = self._transform.sorted_rank(
                rows[:, active], symbols[ends[active] - match_length]
            )
            rows[:, active] = narrowed
            active = active[
                (narrowed[0] < narrowed[1]) & (lengths[active] > match_length)
            ]
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the start position of each row's suffix by following the LF mapping to a sampled row."""
        positions = np.empty(len(rows), np.int64)
        active, steps = np.arange(len(rows)), 0
        while len(active):
            is_sampled = self._sampled_rows.get(rows)
            positions[active[is_sampled]] = (
                self._samples[self._sampled_rows.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions

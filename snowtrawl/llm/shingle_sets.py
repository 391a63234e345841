"""Word n-gram (shingle) sets for a batch of texts, stored as 64-bit hashes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from snowtrawl.llm.arrays import (
    lengths_to_bounds,
    concat_ranges,
    row_sums,
    is_run_start,
)
from snowtrawl.llm.words import split_words


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct n-gram hashes in ascending order, stored as a flat array with per-text offsets."""

    grams: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build shingle sets, splitting words on ASCII whitespace and lowercasing A to Z.

        A text with fewer than ``shingle_words`` words yields one n-gram, and a text with no words yields none.
        """
        words = split_words(texts, lower=True)
        word_ids, vocabulary = words.numbered()
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary.to_numpy(zero_copy_only=False)), np.uint64
        )
        padded_hashes = np.pad(word_hashes[word_ids], (0, shingle_words))

        lengths = np.minimum(words.counts, shingle_words)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        shingle_starts = concat_ranges(words.bounds[:-1], counts)
        bounds = lengths_to_bounds(counts)
        ngrams = np.zeros(len(shingle_starts), np.uint64)
        for offset in range(shingle_words):
            next_hashes = padded_hashes[offset:][shingle_starts]
            next_hashes[bounds[:-1][(lengths > 0) & (lengths <= offset)]] = 0
            ngrams = splitmix64(ngrams + next_hashes)

        for start, end in pairwise(bounds.tolist()):
            ngrams[start:end].sort()
        is_new = is_run_start(ngrams)
        is_new[bounds[:-1][counts > 0]] = True
        return cls(ngrams[is_new], lengths_to_bounds(row_sums(is_new, bounds)))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def ids(self) -> np.ndarray:
        """The hash of each set, or 0 for an empty set."""
        return row_sums(self.grams.view(np.int64), self.bounds)

    def entries(self, seen: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of n-grams and set ids for sets not yet in ``seen``, and add those ids to ``seen``."""
        is_new = np.zeros(len(self.ids), np.bool_)
        for index, set_id in enumerate(self.ids.tolist()):
            is_new[index] = set_id not in seen
            seen.add(set_id)
        return self.grams[np.repeat(is_new, self.sizes)], np.repeat(
            self.ids[is_new], self.sizes[is_new]
        )

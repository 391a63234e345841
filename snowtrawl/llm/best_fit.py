"""Best-fit-decreasing bin packing with a segment tree over free space (Ding et al., 2024)."""

from __future__ import annotations

import numpy as np


class FreeSpaceTree:
    """A segment tree that indexes bins by their free space.

    There is one leaf per amount of free space, not per bin, and each node stores the largest amount
    available in its subtree. A search thus takes ``log2(capacity)`` steps regardless of the number of bins.
    """

    def __init__(self, capacity: int):
        self._nr_leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._nr_leaves)
        self._bins: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, bin_id: int, free_space: int) -> None:
        self._bins[free_space].append(bin_id)
        self._update(free_space)

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """Pop the best-fit bin for ``length`` and return its id and free space, or None if no bin fits."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._nr_leaves:
            node = 2 * node + (self._largest[2 * node] < length)
        free_space = node - self._nr_leaves
        bin_id = self._bins[free_space].pop()
        self._update(free_space)
        return bin_id, free_space

    def _update(self, free_space: int) -> None:
        node = self._nr_leaves + free_space
        self._largest[node] = free_space if self._bins[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset. Lengths must be in ``[1, capacity]``; ties are packed in input order."""
    bins, offsets = np.zeros((2, len(lengths)), np.int64)
    tree, nr_bins = FreeSpaceTree(capacity), 0
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        bin_id, free_space = tree.take_tightest(length) or (nr_bins, capacity)
        nr_bins = max(nr_bins, bin_id + 1)
        bins[item], offsets[item] = bin_id, capacity - free_space
        if free_space > length:
            tree.add(bin_id, free_space - length)
    return bins, offsets

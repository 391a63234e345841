"""Match 64-bit fingerprints within a Hamming distance using the general pigeonhole principle (Qin et al., 2018).

Split the bits into partitions and assign each a threshold of at least -1, such that the sum of
``threshold + 1`` equals ``distance + 1``. Any two fingerprints within the distance are then within the
threshold of at least one partition. Every such allocation finds all matches, so each fingerprint uses
the one with the fewest estimated candidates: it skips a partition where its bucket is large, at the
cost of a larger search radius in another.

Fingerprints are indexed once per partition. Probes and index entries are grouped into tiles of bounded size,
where the full distance is verified. Each task emits only enough edges to preserve the connected components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from snowtrawl.functions.columns import exprs
from snowtrawl.llm.arrays import spanning_forest
from snowtrawl.llm.tasks import Batches, Columns, map_partitions, sum_vectors
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join

NR_BITS = 64
TILE_SIZE = 512

# Shuffling one row takes about as long as verifying this many candidates.
_ROW_COST = 100
# Bucket size histograms use this many bits of a partition; the remaining bits are assumed to be random.
_COUNTED_BITS = 16
_ROWS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class BitPartition:
    """A subset of the fingerprint bit positions."""

    bits: tuple[int, ...]

    def keys(self, fingerprints: np.ndarray) -> np.ndarray:
        return fingerprints & _build_bit_masks([self.bits])

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most ``threshold`` of the partition's bits."""
        return _build_bit_masks(
            [
                subset
                for size in range(threshold + 1)
                for subset in combinations(self.bits, size)
            ]
        )

    def cells(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's histogram bin, formed from the partition's first ``_COUNTED_BITS`` bits."""
        return sum(
            (fingerprints >> bit & 1) << position
            for position, bit in enumerate(self.bits[:_COUNTED_BITS])
        )

    def costs(self, histogram: np.ndarray, distance: int) -> np.ndarray:
        """Estimate the candidate count plus probe cost, indexed by threshold (starting at -1) and histogram bin."""
        histogram_bits = min(len(self.bits), _COUNTED_BITS)
        remaining_bits = len(self.bits) - histogram_bits
        bins = np.arange(1 << histogram_bits)
        counts_by_distance = np.zeros((distance + 1, len(bins)))
        counts_by_distance[0] = histogram[bins]
        for position in range(histogram_bits):
            counts_by_distance[1:] += counts_by_distance[:-1, bins ^ (1 << position)]
        costs = np.zeros((distance + 2, len(bins)), np.float32)
        for threshold in range(distance + 1):
            match_probs = np.array(
                [
                    _hamming_ball_size(remaining_bits, threshold - d)
                    / 2**remaining_bits
                    for d in range(distance + 1)
                ]
            )
            costs[threshold + 1] = (
                match_probs @ counts_by_distance
                + _ROW_COST * _hamming_ball_size(len(self.bits), threshold)
            )
        return costs


def _build_bit_masks(bit_sets: Sequence[Sequence[int]]) -> np.ndarray:
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)


def _hamming_ball_size(width: int, radius: int) -> float:
    """Return the number of ``width``-bit values within Hamming distance ``radius`` of a given value."""
    return float(sum(math.comb(width, size) for size in range(radius + 1)))


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost valid thresholds by dynamic programming over the partitions.

    Args:
        costs: Costs indexed by partition, threshold (from -1 to the distance) and fingerprint.

    Returns:
        Thresholds indexed by partition and fingerprint.
    """
    nr_partitions, nr_thresholds, nr_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for partition_costs in costs[1:]:
        costs_by_budget = [
            partition_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(nr_thresholds)
        ]
        choices.append(np.array([totals.argmin(axis=0) for totals in costs_by_budget]))
        min_costs = np.array([totals.min(axis=0) for totals in costs_by_budget])
    allocation = np.zeros((nr_partitions, nr_fingerprints), np.int64)
    allocation[0] = nr_thresholds - 1
    for i in reversed(range(1, nr_partitions)):
        allocation[i] = choices[i - 1][allocation[0], np.arange(nr_fingerprints)]
        allocation[0] -= allocation[i]
    return allocation - 1


def partition_widths(nr_fingerprints: int, distance: int) -> list[int]:
    """Return the minimum-cost widths for random fingerprints. Larger inputs get fewer, wider partitions."""

    def estimate_cost(widths: list[int]) -> float:
        probe_counts = np.array(
            [
                [
                    _hamming_ball_size(width, threshold)
                    for threshold in range(-1, distance + 1)
                ]
                for width in widths
            ]
        )
        costs = probe_counts * (
            _ROW_COST + nr_fingerprints / 2.0 ** np.array(widths)[:, None]
        )
        selected_costs = np.take_along_axis(
            costs, allocate_thresholds(costs[:, :, None]) + 1, axis=1
        )
        return selected_costs.sum() + _ROW_COST * len(widths)

    splits = (np.array_split(range(NR_BITS), count) for count in range(1, distance + 2))
    return min(([len(part) for part in split] for split in splits), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, widths: Sequence[int]
) -> list[BitPartition]:
    """Build each partition greedily from the most correlated free bit, adding the bit most correlated with its members.

    This concentrates the bucket skew caused by correlated bits in one partition, which a search can
    skip, and keeps the other partitions selective.

    Args:
        cooccurrence: For each pair of bits, the fraction of fingerprints that have both set.
    """
    means = np.diag(cooccurrence)
    std_devs = np.sqrt(np.maximum(means * (1 - means), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(means, means)) / np.outer(
        std_devs, std_devs
    )
    unassigned, partitions = list(range(NR_BITS)), []
    for width in widths:
        members: list[int] = []
        for _ in range(width):
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        partitions.append(BitPartition(tuple(members)))
    return partitions


def find_spanning_edges(
    fingerprints: DataFrame,
    distance: int,
    scratch: ScratchDir,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return (source, target) edges with the same connected components as the graph of all pairs within ``distance``.

    Args:
        fingerprints: A materialised table of distinct ``fingerprint`` values (bigint).
    """
    if not 0 <= distance < NR_BITS:
        raise ValueError(f"the distance must be from 0 to {NR_BITS - 1}")
    fingerprints = fingerprints.select("fingerprint")
    search = fingerprints.sparkSession.sparkContext.broadcast(
        _plan_search(fingerprints, distance)
    )
    rows = map_partitions(
        fingerprints,
        partial(_emit_entries_and_probes, search),
        "part int, key bigint, fingerprint bigint, is_probe boolean",
    )
    return map_partitions(
        _tiles(rows, tile_size, scratch),
        partial(_verify_candidates, distance),
        "source bigint, target bigint",
    )


def _values(batches: Batches) -> Iterator[np.ndarray]:
    return (batch["fingerprint"].to_numpy() for batch in batches)


def _plan_search(
    fingerprints: DataFrame, distance: int
) -> list[tuple[BitPartition, np.ndarray]]:
    """Compute the bit partitions and their cost tables from fixed-size statistics over all fingerprints."""

    def count_bit_pairs(batches: Batches) -> Iterator[np.ndarray]:
        for values in _values(batches):
            bits = (values[:, None] >> np.arange(NR_BITS) & 1).astype(np.float64)
            yield np.append(bits.T @ bits, len(values))

    def build_histograms(batches: Batches) -> Iterator[np.ndarray]:
        for values in _values(batches):
            yield np.concatenate(
                [
                    np.bincount(partition.cells(values), minlength=1 << _COUNTED_BITS)
                    for partition in partitions
                ]
            )

    sums = sum_vectors(fingerprints, count_bit_pairs, NR_BITS**2 + 1)
    cooccurrence = sums[:-1].reshape(NR_BITS, NR_BITS) / max(sums[-1], 1)
    partitions = group_correlated_bits(
        cooccurrence, partition_widths(int(sums[-1]), distance)
    )
    histograms = np.split(
        sum_vectors(fingerprints, build_histograms, len(partitions) << _COUNTED_BITS),
        len(partitions),
    )
    return [
        (partition, partition.costs(histogram, distance))
        for partition, histogram in zip(partitions, histograms)
    ]


def _emit_entries_and_probes(search: Broadcast, batches: Batches) -> Iterator[Columns]:
    def emit_rows(
        partition_id: int, values: np.ndarray, threshold: int, is_probe: bool
    ) -> Iterator[Columns]:
        partition = search.value[partition_id][0]
        flip_masks = partition.flips(threshold)
        for chunk in np.array_split(
            values, math.ceil(len(values) * len(flip_masks) / _ROWS_PER_BATCH)
        ):
            keys = (partition.keys(chunk)[:, None] ^ flip_masks).ravel()
            yield {
                "part": np.full(len(keys), partition_id),
                "key": keys,
                "fingerprint": np.repeat(chunk, len(flip_masks)),
                "is_probe": np.full(len(keys), is_probe),
            }

    for values in _values(batches):
        allocation = allocate_thresholds(
            np.array(
                [costs[:, partition.cells(values)] for partition, costs in search.value]
            )
        )
        for partition_id, thresholds in enumerate(allocation):
            yield from emit_rows(partition_id, values, 0, is_probe=False)
            for threshold in np.unique(thresholds[thresholds >= 0]).tolist():
                yield from emit_rows(
                    partition_id,
                    values[thresholds == threshold],
                    threshold,
                    is_probe=True,
                )


def _tiles(rows: DataFrame, tile_size: int, scratch: ScratchDir) -> DataFrame:
    """Group rows into tiles: arrays of ``probes`` and ``entries`` from the same bucket.

    Both sides of a skewed bucket are salted by hash, and each combination of probe salt and entry
    salt forms its own tile. This keeps the arrays small without losing any candidate pair.
    """
    bucket_keys = ["part", "key"]
    salt_counts = rows.groupBy(*bucket_keys).agg(
        *exprs(
            f"ceil(count_if(is_probe) / {tile_size}) AS probe_strips",
            f"ceil(count_if(NOT is_probe) / {tile_size}) AS entry_strips",
        )
    )
    skewed_buckets = scratch.keep(
        salt_counts.filter("greatest(probe_strips, entry_strips) > 1")
    )
    nr_probe_salts = "greatest(probe_strips, 1)"
    nr_entry_salts = "greatest(entry_strips, 1)"
    salted = skew_join(
        rows, skewed_buckets, bucket_keys, "left", spread_by=["fingerprint"]
    ).selectExpr(
        "*",
        f"pmod(xxhash64(fingerprint), if(is_probe, {nr_probe_salts}, {nr_entry_salts})) AS own",
        f"explode(sequence(0L, if(is_probe, {nr_entry_salts}, {nr_probe_salts}) - 1)) AS other",
    )
    tiles = salted.groupBy(
        *bucket_keys, *exprs("if(is_probe, own, other)", "if(is_probe, other, own)")
    ).agg(
        *exprs(
            "collect_list(if(is_probe, fingerprint, NULL)) AS probes",
            "collect_list(if(is_probe, NULL, fingerprint)) AS entries",
        )
    )
    return tiles.filter("array_min(probes) < array_max(entries)").select(
        "probes", "entries"
    )


def _verify_candidates(distance: int, batches: Batches) -> Iterator[Columns]:
    """Yield spanning edges for the candidate pairs within ``distance``.

    Probing from either endpoint finds an edge, so only pairs whose probe is the smaller fingerprint are kept.
    """
    for batch in batches:
        edges = []
        for probes, entries in zip(
            *(column.to_numpy(zero_copy_only=False) for column in batch.columns)
        ):
            distances = np.bitwise_count((probes[:, None] ^ entries).view(np.uint64))
            probe_indices, entry_indices = np.nonzero(
                (distances <= distance) & (probes[:, None] < entries)
            )
            if len(probe_indices):
                matches = np.stack([probes[probe_indices], entries[entry_indices]])
                edges.append(
                    spanning_forest(matches)
                    if len(probe_indices) > len(probes) + len(entries)
                    else matches
                )
        if edges:
            yield dict(
                zip(
                    ("source", "target"), spanning_forest(np.concatenate(edges, axis=1))
                )
            )

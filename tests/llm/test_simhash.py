from __future__ import annotations

import random
from itertools import product

import numpy as np
import pytest
import xxhash

from snowtrawl.llm import pigeonhole, queries
from snowtrawl.llm.pigeonhole import (
    BitPartition,
    allocate_thresholds,
    group_correlated_bits,
    find_spanning_edges,
)
from snowtrawl.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import make_df, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    doc_words = words(ascii_lower(text))
    shingles = [
        " ".join(doc_words[start : start + 4])
        for start in range(max(len(doc_words) - 3, bool(doc_words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(vertices, edges) -> dict[int, frozenset]:
    components = {vertex: frozenset([vertex]) for vertex in vertices}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_links(fingerprints, max_distance: int) -> list[tuple]:
    return [
        (src, dst)
        for src in fingerprints
        for dst in fingerprints
        if ((src ^ dst) % 2**64).bit_count() <= max_distance
    ]


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    components = find_connected_components(
        distinct_fingerprints, brute_force_links(distinct_fingerprints, 4)
    )
    min_doc_ids = {
        components[fingerprint]: doc_id
        for doc_id, fingerprint in reversed(sort_rows(doc_fingerprints))
        if doc_id is not None
    }
    return sort_rows(
        (doc_id, f"{fingerprint:016x}", min_doc_ids.get(components[fingerprint]))
        for doc_id, fingerprint in doc_fingerprints
    )


def test_query_matches_brute_force(spark, sample_dir):
    expected = expected_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert collect_tuples(queries.simhash_groups(spark, sample_dir)) == expected


def test_groups_edge_cases_and_large_duplicate_cluster(spark, large_scale):
    rows = [
        *EDGE_CASE_ROWS,
        *((100 + i, f"{generate_text(1, 300)} {i % 40}") for i in range(400)),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            make_documents_df(spark, rows), "fingerprint", "component_id"
        )
    )
    assert collect_tuples(
        groups_df, "doc_id", "lower(lpad(hex(fingerprint), 16, '0'))", "component_id"
    ) == expected_groups(rows)


def test_dedup_keeps_one_row_per_group_and_preserves_columns(spark):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*EDGE_CASE_ROWS, (4, "word"), (50, f"{generate_text(6, 30_000)} more")],
        ),
        "fingerprint",
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "fingerprint") == [
        (doc_id, "mine") for doc_id in (None, -9, 1, 4, 5, 6, 7, 8)
    ]
    assert collect_tuples(near_duplicate_groups(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("widths", [None, [22, 21, 21], [32, 32]])
def test_spanning_edges_preserve_components_with_skewed_buckets_or_wide_partitions(
    spark, scratch, monkeypatch, widths
):
    if widths:
        monkeypatch.setattr(pigeonhole, "partition_widths", lambda *_: widths)
    rng, fingerprints = random.Random(3), {0, -1}
    for _ in range(60):
        fingerprint = rng.getrandbits(30) - 2**63
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(rng.choice((30, 63))), rng.choice((3, 4, 4, 5))
                )
            )
            fingerprints.add(fingerprint)
    fingerprints_df = scratch.keep(
        make_df(
            spark,
            "fingerprint bigint",
            [(fingerprint,) for fingerprint in fingerprints],
        ).coalesce(2)
    )
    edges = collect_tuples(
        find_spanning_edges(fingerprints_df, 4, scratch, tile_size=16)
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, brute_force_links(fingerprints, 4)
    )


def test_threshold_allocation_minimises_cost():
    costs = np.random.default_rng(0).random((3, 6, 50)).cumsum(axis=1)
    valid_allocations = [
        allocation
        for allocation in product(range(-1, 5), repeat=3)
        if sum(allocation) == 4 - 3 + 1
    ]
    for i, thresholds in enumerate(allocate_thresholds(costs).T):
        assert tuple(thresholds) == min(
            valid_allocations,
            key=lambda allocation: costs[range(3), np.add(allocation, 1), i].sum(),
        )


def test_correlated_bits_share_a_partition_that_search_skips():
    bits = np.random.default_rng(0).integers(0, 2, (20_000, 64))
    bits[:, 0:64:5] = bits[:, :1]
    fingerprints = (bits << np.arange(64)).sum(axis=1)
    partitions = group_correlated_bits(
        bits.T @ bits.astype(float) / len(bits), [13, 13, 13, 13, 12]
    )
    assert sorted(partitions[0].bits) == list(range(0, 64, 5))
    assert sorted(bit for partition in partitions for bit in partition.bits) == list(
        range(64)
    )

    def compute_costs(partition: BitPartition) -> np.ndarray:
        bucket_ids = partition.cells(fingerprints)
        return partition.costs(np.bincount(bucket_ids, minlength=1 << 13), 4)[
            :, bucket_ids
        ]

    thresholds = allocate_thresholds(
        np.array([compute_costs(partition) for partition in partitions])
    )
    assert set(thresholds[0]) == {-1} and set(thresholds.max(axis=0)) == {1}


def test_bit_partition_count_decreases_with_fingerprint_count():
    assert [
        len(pigeonhole.partition_widths(count, 4)) for count in (10**4, 10**8, 10**11)
    ] == [5, 3, 2]

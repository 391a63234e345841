"""Test that block-based sweeps match row-based sweeps without shuffling the edges."""

from __future__ import annotations

import random

import numpy as np
import pytest

from snowtrawl.functions.hashing import xxhash64
from snowtrawl.graph import communities
from snowtrawl.graph.adjacency import Adjacency
from snowtrawl.graph.blocks import BlockGraph
from snowtrawl.graph.communities import _LocalMoveOptimizer, _prepare_graph
from snowtrawl.plans.scratch import loop_scratch
from tests.support import count_jobs, make_df, get_max_shuffle_read, collect_tuples


@pytest.fixture
def weighted(spark):
    """Yield scratch storage, edges, singleton labels and total volume for a graph with a hub and isolated vertices."""
    rng, ids = random.Random(0), range(-50, 250)
    pairs = {tuple(sorted(rng.sample(ids[:280], 2))) for _ in range(700)} | {
        (0, id) for id in range(1, 90)
    }
    edges = [
        (a, b, 1 + (a + b) % 2) for pair in sorted(pairs) for a, b in (pair, pair[::-1])
    ]
    volumes = {
        id: 1 + sum(weight for source, _, weight in edges if source == id) for id in ids
    }
    rows = [(*edge, volumes[edge[1]]) for edge in edges]
    with loop_scratch(spark, "test") as scratch:
        edges_df = scratch.keep(
            make_df(
                spark,
                "source bigint, target bigint, weight bigint, target_volume bigint",
                rows,
            )
        )
        singletons_df = make_df(
            spark,
            "id bigint, label bigint, volume bigint",
            [(id, id, volumes[id]) for id in ids],
        )
        yield scratch, edges_df, scratch.keep(singletons_df), sum(volumes.values())


def test_block_sweeps_match_row_sweep_labels_and_score_for_any_block_count(weighted):
    scratch, edges_df, singletons_df, total_volume = weighted
    expected = _LocalMoveOptimizer(total_volume, scratch)._move(
        Adjacency(edges_df), singletons_df
    )
    assert expected.gain > 0.2
    for nr_blocks in (1, 3):
        with BlockGraph(edges_df, singletons_df, nr_blocks) as block_graph:
            actual = _LocalMoveOptimizer(total_volume, scratch)._move(
                block_graph, singletons_df
            )
        assert (collect_tuples(actual.labels), *actual[1:]) == (
            collect_tuples(expected.labels),
            *expected[1:],
        )


def test_large_graph_sweep_shuffles_few_rows_per_block_pair(
    spark, large_scale, weighted, monkeypatch
):
    scratch, edges_df, singletons_df, total_volume = weighted
    monkeypatch.setattr(communities, "MAX_BLOCK_EDGES", 1000)
    with _prepare_graph(edges_df, singletons_df) as block_graph:
        messages_df = scratch.keep(block_graph.announce(singletons_df))
        with count_jobs(spark) as jobs:
            updated_df = scratch.keep(
                block_graph.sweep(messages_df, total_volume, 0, 70)
            )
    assert collect_tuples(updated_df.select("block").distinct()) == [(0,), (1,)]
    assert get_max_shuffle_read(spark, jobs) == 4


def test_falls_back_to_row_sweeps_when_hub_exceeds_block_size(
    large_scale, weighted, monkeypatch
):
    _, edges_df, singletons_df, _ = weighted
    monkeypatch.setattr(communities, "MAX_BLOCK_EDGES", 50)
    with _prepare_graph(edges_df, singletons_df) as graph:
        assert isinstance(graph, Adjacency)


def test_numpy_xxhash64_matches_spark_sql(spark):
    ids = np.array([-(2**63), -1, 0, 7, 2**63 - 1])
    texts = ("", "7", "123", "1234", "1234567")
    df = make_df(spark, "id bigint", [(id,) for id in ids.tolist()])
    expected = collect_tuples(
        df, "id", *(f"xxhash64(id, ~id, '{text}')" for text in texts)
    )
    assert list(zip(ids, *(xxhash64(ids, ~ids, text) for text in texts))) == expected

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from snowtrawl.llm import incidence, jaccard_join, queries
from snowtrawl.llm.incidence import BlockingConfig, SimilarityConfig, build_incidence
from snowtrawl.llm.jaccard_join import jaccard_groups
from snowtrawl.llm.sparse_product import SparseMatrix, multiply_transposed
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    generate_text,
    query_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples, values

TINY_BLOCKS = BlockingConfig(entries=3000, crowded_rows=20, cells=400, rows=8)


def brute_force_jaccard_join(
    rows: list[tuple], similarity: SimilarityConfig = SimilarityConfig()
) -> list[tuple]:
    def get_shingles(text: str | None) -> set[tuple]:
        tokens = words(ascii_lower(text))
        size = similarity.shingle_words
        return {
            tuple(tokens[i : i + size]) for i in range(max(len(tokens) - size + 1, 1))
        } - {()}

    shingle_sets = [get_shingles(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        if shingle_sets[a] and 100 * len(
            shingle_sets[a] & shingle_sets[b]
        ) >= similarity.percent * len(shingle_sets[a] | shingle_sets[b]):
            degrees[a], degrees[b], merged = (
                degrees[a] + 1,
                degrees[b] + 1,
                components[a] | components[b],
            )
            for member in merged:
                components[member] = merged
    component_ids = [
        min({rows[member][0] for member in component} - {None}, default=None)
        for component in components
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            component_ids,
            degrees,
        )
    )


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    """Return a synthetic near-duplicate of the text with random word insertions and substitutions."""
    tokens = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(tokens))
        tokens[position : position + rng.randint(0, 1)] = rng.choices(
            ["x", "y", str(rng.random())], k=1
        )
    return " ".join(tokens)


def make_near_duplicate_corpus(seed: int) -> list[tuple]:
    """Generate near-duplicates on both sides of the threshold, edit chains, exact duplicates and texts with shared passages."""
    rng, texts = random.Random(seed), []
    for base_seed in range(12):
        texts.append(generate_text(base_seed, rng.choice([6, 12, 40, 120])))
        for _ in range(rng.choice([1, 4, 40])):
            texts.append(
                apply_random_edits(rng.choice(texts[-3:]), rng, rng.randint(0, 2))
            )
    passages = [generate_text(100 + i, 30) for i in range(4)]
    texts += [
        " ".join([*rng.sample(passages, 2), generate_text(200 + i, rng.randint(0, 9))])
        for i in range(150)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.ngram_jaccard_join(spark, sample_dir)
    assert result_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert collect_tuples(result_df) == query_sample_rows(
        sample_dir, queries.NGRAM_JACCARD_JOIN_SQL
    )


@pytest.mark.parametrize(
    ("similarity", "blocking"),
    [
        (SimilarityConfig(), TINY_BLOCKS),
        (SimilarityConfig(2, 50), BlockingConfig()),
        (SimilarityConfig(3, 100), TINY_BLOCKS),
    ],
)
def test_components_and_link_counts_match_brute_force(
    spark, large_scale, similarity, blocking
):
    rows = make_near_duplicate_corpus(similarity.percent)
    assert collect_tuples(
        jaccard_groups(make_documents_df(spark, rows), similarity, blocking)
    ) == brute_force_jaccard_join(rows, similarity)


@pytest.mark.parametrize("max_filtered_rows", [0, 1000])
def test_handles_edge_cases_and_pairs_exactly_at_threshold(
    spark, monkeypatch, max_filtered_rows
):
    monkeypatch.setattr(incidence, "MAX_FILTERED_ROWS", max_filtered_rows)
    tokens = [f"w{i}" for i in range(104)]
    boundary_rows = [
        (20, " ".join(tokens)),
        (21, " ".join(tokens[:84])),
        (22, " ".join(tokens[21:])),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *boundary_rows,
        (23, "WORD"),
        (24, "a b"),
        (25, "a\tb\n"),
        (26, "b a"),
        (27, "a b a b a b a b"),
    ]
    actual = collect_tuples(
        jaccard_groups(
            with_conflicting_columns(
                make_documents_df(spark, rows), "set_id", "n_shingles", "component_id"
            )
        )
    )
    assert actual == brute_force_jaccard_join(rows)
    assert {
        (20, 100, 20, 1),
        (21, 80, 20, 1),
        (22, 79, 22, 0),
        (2, 0, 2, 0),
        (27, 2, 27, 0),
    } <= set(actual)
    assert collect_tuples(jaccard_groups(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("density", [0, 0.01, 0.2, 1])
def test_sparse_product_matches_dense_product(density):
    rng = np.random.default_rng(0)
    stacked = rng.integers(1, 9, (105, 700)) * (
        rng.random((105, 700)) < density * rng.random(700)
    )
    left, right = stacked[:60], stacked[60:]
    sparse = (
        SparseMatrix(
            len(dense), dense.nonzero()[0], -dense.nonzero()[1], dense[dense > 0]
        )
        for dense in (left, right)
    )
    assert np.array_equal(multiply_transposed(*sparse), left @ right.T)


def test_incidence_prunes_boilerplate_matches_and_merges_duplicate_text_into_one_cell(
    spark, scratch
):
    passage = generate_text(-1, 60)
    rows = [(i, f"{passage} {generate_text(i, 60)}") for i in range(2, 200)]
    rows += [(-1, generate_text(1000, 500)), (-2, f"{generate_text(1000, 500)} more")]
    incidence_df = build_incidence(
        make_documents_df(spark, rows), SimilarityConfig(), TINY_BLOCKS, scratch
    ).rows
    assert collect_tuples(incidence_df, "first_id", "cells.weight") == [
        (-2, [496]),
        (-1, [496]),
    ]


def test_large_near_duplicate_cluster_is_multiplied_in_small_tiles(spark, monkeypatch):
    tile_sizes, make_tiles = [], jaccard_join._tiles

    def record_tile_sizes(*args):
        tiles_df = make_tiles(*args)
        tile_sizes.extend(values(tiles_df.groupBy("home", "strip").count(), "count"))
        return tiles_df

    monkeypatch.setattr(jaccard_join, "_tiles", record_tile_sizes)
    rng = random.Random(0)
    base_text = generate_text(0, 300)
    edited_rows = [(i, apply_random_edits(base_text, rng, 2)) for i in range(400)]
    templated_rows = [
        (1000 + i, f"{generate_text(1, 100)} name{i}") for i in range(2000)
    ]
    result_df = jaccard_groups(
        make_documents_df(spark, edited_rows + templated_rows),
        blocking=BlockingConfig(cells=1 << 14, rows=32),
    )
    assert collect_tuples(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 399, 400),
        (1000, 1999, 2000),
    ]
    assert max(tile_sizes) < 4 * 32 and len(tile_sizes) < 400

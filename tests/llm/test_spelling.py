from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pytest

from snowtrawl.llm.arrays import lengths_to_bounds
from snowtrawl.llm.bidirectional_index import (
    LEFT,
    RIGHT,
    SIZE_ROW,
    BidirectionalIndex,
    search_one_error,
)
from snowtrawl.llm.spelling import _build_search_shards, count_words, group_spellings
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

VOCABULARY_SCHEMA = "word string, n bigint"


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def find_edit_neighbours(words) -> dict[str, set[str]]:
    """Map each word to the words that differ by one inserted, deleted or substituted code point."""
    neighbours = {word: set() for word in words}
    deletion_index = defaultdict(set)
    for word in words:
        for pos in range(len(word)):
            deletion_index[word[:pos], word[pos + 1 :]].add(word)
    for (prefix, suffix), variants in deletion_index.items():
        for left, right in combinations(
            variants | ({prefix + suffix} & neighbours.keys()), 2
        ):
            neighbours[left].add(right)
            neighbours[right].add(left)
    return neighbours


def reference_spelling_groups(counts: dict[str, int]) -> list[tuple]:
    neighbours = find_edit_neighbours(counts)
    preferred_forms = {}
    for word, candidates in neighbours.items():
        most_frequent = min(
            candidates,
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        preferred_forms[word] = (
            most_frequent
            if most_frequent and counts[most_frequent] >= 10 * counts[word]
            else None
        )

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if preferred_forms[word] else word

    return sort_rows(
        (
            w,
            preferred_forms[w],
            find_root(w),
            n,
            len(neighbours[w]),
            counts.get(preferred_forms[w]),
        )
        for w, n in counts.items()
    )


def generate_random_words(
    seed: int, alphabet: str, count: int, max_length: int
) -> list[str]:
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices(alphabet, k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def build_index(words: list[str]) -> BidirectionalIndex:
    return BidirectionalIndex(
        np.array([*map(ord, "".join(words))]), lengths_to_bounds([*map(len, words)])
    )


def test_interval_size_equals_occurrence_count_for_any_extension_order():
    index = build_index(generate_random_words(0, "abcé日", 300, 8))
    rng = random.Random(1)
    text = index.text.tolist()
    for _ in range(200):
        start = end = rng.randrange(7, len(text) - 7)
        intervals = index.empty_patterns(1)
        for direction in rng.choices([LEFT, RIGHT], k=6):
            start, end = (start - 1, end) if direction == LEFT else (start, end + 1)
            intervals = index.extend(
                intervals,
                index.text[[start if direction == LEFT else end - 1]],
                direction,
            )
            match_positions = [
                pos
                for pos in range(len(text))
                if text[pos : pos + end - start] == text[start:end]
            ]
            assert intervals[SIZE_ROW] == len(match_positions)
        assert set(index.continuations(intervals, RIGHT)[1]) == {
            [*text, 0][pos + end - start] for pos in match_positions
        }


@pytest.mark.parametrize("alphabet", ["a", "ab", "abcdefghi😀"])
def test_bidirectional_search_finds_each_pair_at_edit_distance_one_exactly_once(
    alphabet,
):
    words = generate_random_words(2, alphabet, 250, 7)
    index = build_index(words)
    word_ids = np.arange(len(words))
    lengths = np.array([*map(len, words)])
    searches = (0 * lengths, lengths // 2, LEFT), (lengths // 2, lengths, RIGHT)
    actual = [
        sorted(pair)
        for search in searches
        for pair in zip(*search_one_error(index, word_ids, *search))
    ]
    expected = [
        [a, b]
        for a, b in combinations(word_ids, 2)
        if edit_distance(words[a], words[b]) == 1
    ]
    assert sorted(actual) == expected
    assert sum(map(len, find_edit_neighbours(words).values())) == 2 * len(expected)


@pytest.mark.parametrize("shard_code_points", [400, 1 << 20])
def test_groups_match_reference_for_any_shard_size(
    spark, large_scale, shard_code_points
):
    rng = random.Random(3)
    counts = {
        word: rng.choice([1, 2, 10, 20, 200, 5000])
        for word in generate_random_words(3, "abÉ日", 2500, 9)
    }
    groups_df = group_spellings(
        make_df(spark, VOCABULARY_SCHEMA, list(counts.items())),
        shard_code_points=shard_code_points,
    )
    assert collect_tuples(groups_df) == reference_spelling_groups(counts)


def test_common_prefix_does_not_skew_shards(spark, scratch):
    counts = {
        "international" + "".join(suffix): 1 for suffix in product("abcd", repeat=6)
    }
    vocabulary_df = scratch.keep(
        make_df(spark, VOCABULARY_SCHEMA, list(counts.items()))
    )
    assert (
        max(
            values(
                _build_search_shards(vocabulary_df, 8000, scratch)
                .groupBy("shard")
                .count(),
                "count",
            )
        )
        < len(counts) / 5
    )
    assert set(
        values(group_spellings(vocabulary_df, shard_code_points=8000), "n_near")
    ) == {6 * 3}


def test_grouping_handles_ties_chains_and_edge_cases(spark):
    chain_rows = [("x" * length, 10**length) for length in range(1, 19)]
    tied_rows = [
        ("colour", 3),
        ("colourÉ", 30),
        ("colours", 30),
        ("color", 15),
        ("color", 14),
        ("colorz", 3),
    ]
    long_word_rows = [("z" * 1500 + "a" + "z" * 1500, 1), ("z" * 3000, 10)]
    vocabulary_df = make_df(
        spark,
        VOCABULARY_SCHEMA,
        [
            *chain_rows,
            *tied_rows,
            *long_word_rows,
            (None, 5),
            ("", 500),
            ("colou", None),
            ("olour", 0),
        ],
    )
    actual = collect_tuples(
        group_spellings(
            with_conflicting_columns(vocabulary_df, "form", "root", "length", "first")
        )
    )
    assert actual == reference_spelling_groups(
        {**dict([*chain_rows, *tied_rows, *long_word_rows]), "color": 29}
    )
    assert ("colour", "colours", "colours", 3, 3, 30) in actual and (
        "x",
        "xx",
        "x" * 18,
        10,
        1,
        100,
    ) in actual
    assert collect_tuples(group_spellings(make_df(spark, VOCABULARY_SCHEMA, []))) == []
    with pytest.raises(ValueError, match="circle"):
        group_spellings(vocabulary_df, min_ratio=1)


def test_counts_only_long_runs_of_latin_letters(spark):
    rows = [
        (1, "Éléphant ÉlÉphant éléphant, ÉléPHANT"),
        (2, "shorter short shorterΣshorter"),
        (2, None),
        (3, ""),
    ]
    assert collect_tuples(
        count_words(
            with_conflicting_columns(make_documents_df(spark, rows), "word", "n", "run")
        )
    ) == [
        ("shorter", 3),
        ("Éléphant", 2),
    ]
    assert collect_tuples(
        group_spellings(count_words(make_documents_df(spark, EDGE_CASE_ROWS * 2))),
        "length(word)",
        "n_near",
    ) == [
        (7, 0),
        (9, 0),
        (20_000, 0),
    ]

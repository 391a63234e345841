from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snowtrawl.llm import queries
from snowtrawl.llm.decontamination import MatchConfig, decontaminate, with_contamination
from snowtrawl.llm.fm_index import FMIndex
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    get_final_plan,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

BENCHMARK_SCHEMA = "item_id bigint, text string"


def findings(rows: list[tuple], items: list[tuple], window: int = 13) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        tokens = tokenize(text)
        for start in range(max(len(tokens) - window + 1, bool(tokens))):
            ngram_index[tokens[start : start + window]].add(item_id)
    result, lengths = [], set(map(len, ngram_index))
    for doc_id, text in rows:
        tokens = tokenize(text)
        spans = [
            (i, i + n)
            for n in lengths
            for i in range(len(tokens) - n + 1)
            if tokens[i : i + n] in ngram_index
        ]
        num_matched = len({position for span in spans for position in range(*span)})
        item_ids = {
            matched_id
            for start, end in spans
            for matched_id in ngram_index[tokens[start:end]]
        } - {None}
        result.append(
            (
                doc_id,
                len(tokens),
                num_matched,
                sorted(map(str, item_ids)),
                0 < 20 * num_matched >= len(tokens),
            )
        )
    return sort_rows(result)


@settings(max_examples=200, deadline=None)
@given(
    text=st.lists(st.integers(1, 3), max_size=150),
    phrase=st.lists(st.integers(1, 4), min_size=1, max_size=5),
    sample_rate=st.integers(1, 9),
)
def test_fm_index_matches_linear_scan(text, phrase, sample_rate):
    index = FMIndex(np.array(text, np.int32), 4, sample_rate)
    (start,), (count,) = index.search(
        np.array(phrase), np.array([len(phrase)]), np.array([len(phrase)])
    )
    expected = [i for i in range(len(text)) if text[i : i + len(phrase)] == phrase]
    assert sorted(index.locate(np.arange(start, start + count))) == expected


def test_query_matches_sliding_window_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    items = read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for *counts, item_ids, contaminated in findings(rows, items)
    ]
    assert any(row[-1] for row in expected)
    assert (
        collect_tuples(
            queries.benchmark_contamination(spark, sample_dir).drop("n_spans")
        )
        == expected
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(window=5), MatchConfig(window=5, shard_bytes=300, block_bytes=120)],
)
def test_edge_cases_match_reference_across_shard_and_block_sizes(spark, matching):
    rng = random.Random(0)
    rows = [*EDGE_CASE_ROWS, (20, "a " * 5000)]
    rows += [(i, " ".join(rng.choices("abAc.", k=i % 30))) for i in range(100, 200)]
    items = [(i, ",".join(rng.choices("abc", k=i))) for i in range(3, 13)]
    items += [
        (None, "WORD"),
        (1, None),
        (2, "?!"),
        (3, "ΣΑΣ İ"),
        *[(30, "a a a a a a")] * 2,
        (31, generate_text(8, 9)),
    ]
    input_df = with_conflicting_columns(
        make_documents_df(spark, rows), "spans", "n_hit"
    )
    result_df = with_contamination(
        input_df, make_df(spark, BENCHMARK_SCHEMA, items), matching
    )
    assert collect_tuples(
        result_df, "doc_id", "n_words", "n_hit", "item_ids", "contaminated"
    ) == findings(rows, items, window=5)


def test_drops_contaminated_rows_and_removes_remaining_matches_without_shuffle(spark):
    padding = generate_text(1, 200)
    rows = [
        (1, f"é {padding} One two, THREE für; x one two"),
        (2, f"{generate_text(2, 38)} one two"),
        (3, "one"),
        (4, "two"),
    ]
    benchmark_df = make_df(
        spark, BENCHMARK_SCHEMA, [(1, "one two"), (2, "two three für")]
    )
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, (5, None)]), "contaminated", "edges"
    ).selectExpr("*", "-1 AS n_chars")
    result_df = decontaminate(input_df, benchmark_df)
    assert result_df.columns == input_df.columns
    cleaned_text = f"é {padding} ; x "
    unchanged_rows = [(3, "one", -1), (4, "two", -1), (5, None, -1)]
    assert collect_tuples(result_df, "doc_id", "text", "n_chars") == [
        (1, cleaned_text, len(cleaned_text)),
        *unchanged_rows,
    ]
    plan = get_final_plan(result_df)
    assert plan.count("ArrowEvalPython") == 1 and "Exchange" not in plan


def test_handles_empty_benchmark_or_documents(spark):
    assert set(
        values(
            with_contamination(
                make_documents_df(spark, EDGE_CASE_ROWS),
                make_df(spark, BENCHMARK_SCHEMA, []),
            ),
            "n_hit",
        )
    ) == {0}
    assert (
        collect_tuples(
            with_contamination(
                make_documents_df(spark, []),
                make_df(spark, BENCHMARK_SCHEMA, [(1, "a")]),
            )
        )
        == []
    )

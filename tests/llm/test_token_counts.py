from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece

from snowtrawl.llm import queries
from snowtrawl.llm.token_counts import (
    LongestMatchAutomaton,
    read_pieces,
    with_token_counts,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_final_plan,
    sort_rows,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples, values


def greedy_count(word: bytes, pieces: set[bytes], max_piece_length: int = 128) -> int:
    remaining, count = b" " + word, 0
    while remaining:
        match_length = next(
            (
                length
                for length in range(min(len(remaining), max_piece_length), 0, -1)
                if remaining[:length] in pieces
            ),
            0,
        )
        if not match_length:
            return 0
        remaining, count = remaining[match_length:], count + 1
    return count


def expected_counts(rows: list[tuple], pieces: set[bytes]) -> list[tuple]:
    doc_token_counts = [
        (doc_id, [greedy_count(word.encode(), pieces) for word in words(text)])
        for doc_id, text in rows
    ]
    return sort_rows(
        (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        for doc_id, counts in doc_token_counts
    )


@settings(max_examples=500, deadline=None)
@given(
    st.sets(st.from_regex(rb" ?[abc]{1,4}| ", fullmatch=True), max_size=25),
    st.text("abc", min_size=1, max_size=14),
)
def test_automaton_count_matches_greedy_reference(pieces, word):
    assert LongestMatchAutomaton(pieces).count(word.encode()) == greedy_count(
        word.encode(), pieces
    )


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz", "é"]
    tokenizer = Tokenizer(
        WordPiece(
            {piece: token_id for token_id, piece in enumerate(pieces)},
            unk_token="[UNK]",
        )
    )
    tokenizer.save(str(tmp_path / "pieces.json"))
    automaton = LongestMatchAutomaton(read_pieces(str(tmp_path / "pieces.json")))
    for word in ("abcdz", "abcdx", "abcdy", "abcd", "b", "ébc"):
        assert automaton.count(word.encode()) == sum(
            map(bool, tokenizer.encode(word).ids)
        )


def test_query_matches_greedy_reference(spark, sample_dir):
    expected = expected_counts(
        read_sample_rows(sample_dir, "documents", "doc_id", "text"), set(read_pieces())
    )
    assert collect_tuples(queries.token_counts(spark, sample_dir)) == expected


def test_counts_edge_cases_and_unknown_words_without_shuffle(spark):
    pieces = {b" z", b"z", b"zzz", b" ba", b"be"}
    counts_df = with_token_counts(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "n_tokens"),
        pieces,
    )
    assert collect_tuples(
        counts_df, "doc_id", "n_words", "n_tokens", "n_unknown"
    ) == expected_counts(EDGE_CASE_ROWS, pieces)
    assert set(values(counts_df, "_result")) == {"mine"}
    assert "Exchange" not in get_final_plan(counts_df)
    assert collect_tuples(with_token_counts(make_documents_df(spark, []), pieces)) == []

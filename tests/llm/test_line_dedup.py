from __future__ import annotations

import random
import re
from itertools import pairwise

from xxhash import xxh64_intdigest

from snowtrawl.llm import line_dedup, queries
from snowtrawl.llm.line_dedup import (
    LONG_LINE_BYTES,
    deduplicate_lines,
    remove_repeated_chunks,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_final_plan,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples, values


def bare(line: str) -> str:
    return line.partition("\n")[0]


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    """Deduplicate lines sequentially in ID order using string comparison. IDs must be unique and texts non-null."""
    lines_by_doc = {
        doc_id: re.split(r"\n(?=[^\S\n]*\S)", text, flags=re.ASCII)
        for doc_id, text in sorted(rows)
    }
    seen, result = set(), []
    for doc_id, lines in lines_by_doc.items():
        contents, duplicate_indices = list(map(bare, lines)), set()
        for i, pair in enumerate(pairwise(contents)):
            if pair[0].strip() and pair in seen:
                duplicate_indices |= {i, i + 1}
            seen.add(pair)
        for i, content in enumerate(contents):
            if (
                len(content.encode()) >= LONG_LINE_BYTES or len(words(content)) > 50
            ) and content in seen:
                duplicate_indices.add(i)
            seen.add(content)
        result.append(
            (
                doc_id,
                "\n".join(
                    line for i, line in enumerate(lines) if i not in duplicate_indices
                ),
            )
        )
    return result


def generate_lines(seed: int, num_lines: int) -> str:
    return "\n".join(generate_text(seed * 1000 + i, 6) for i in range(num_lines))


def test_query_matches_sequential_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = reference_dedup(rows)
    assert expected != sorted(rows)
    assert (
        collect_tuples(queries.line_dedup(spark, sample_dir), "doc_id", "text")
        == expected
    )


def test_random_documents_from_small_line_pool_match_sequential_reference(
    spark, large_scale
):
    rng = random.Random(1)
    line_pool = ["", " ", generate_text(1, 60), *(f"line {i}" for i in range(25))]
    rows = [
        (i, "\n".join(rng.choices(line_pool, k=rng.randrange(30)))) for i in range(80)
    ]
    assert collect_tuples(
        remove_repeated_chunks(make_documents_df(spark, rows)), "doc_id", "text"
    ) == reference_dedup(rows)


def test_removes_duplicate_passage_at_any_offset_and_preserves_surrounding_lines(spark):
    passages = [
        generate_lines(1, 2),
        generate_lines(2, 3),
        generate_lines(3, 40),
        generate_text(4, 55),
    ]
    rows = [
        (
            i,
            f"{generate_lines(10 + i, i + 1)}\n{passages[i % 4]}\n{generate_lines(50 + i, 2)}\nfooter",
        )
        for i in range(12)
    ]
    expected = [
        (i, text if i < 4 else text.replace(f"{passages[i % 4]}\n", ""))
        for i, text in rows
    ]
    result_df = remove_repeated_chunks(make_documents_df(spark, rows))
    assert collect_tuples(result_df, "doc_id", "text") == expected
    assert 5 < values(result_df.where("doc_id = 6"), "n_removed_chunks")[0] <= 20


def test_removes_duplicate_long_line_when_its_first_document_is_duplicated(spark):
    original = f"title\n{generate_text(1, 55)}"
    input_df = make_documents_df(
        spark, [(1, original), (2, original), (3, f"{generate_text(1, 55)}\nown")]
    )
    assert collect_tuples(remove_repeated_chunks(input_df), "doc_id", "text") == [
        (1, original),
        (2, ""),
        (3, "own"),
    ]


def test_removes_duplicate_short_line_passage_when_its_documents_are_duplicated(spark):
    rows, expected = [], []
    for base_id in range(0, 100, 10):
        passage = "\n".join(generate_text(base_id + k, 21) for k in range(3))
        first, second, third = (
            f"{generate_lines(base_id + k, 3)}\n{passage}\n{generate_lines(base_id + k + 1, 3)}"
            for k in (1, 3, 5)
        )
        rows += enumerate([first, first, second, second, third], base_id)
        expected += enumerate(
            [
                first,
                *(text.replace(f"{passage}\n", "") for text in ("", second, "", third)),
            ],
            base_id,
        )
    result_df = remove_repeated_chunks(make_documents_df(spark, rows))
    assert collect_tuples(result_df, "doc_id", "text") == expected
    assert set(
        collect_tuples(result_df, "n_removed_lines", "n_removed_chunks > 0")
    ) == {(0, False), (3, True), (9, True)}


def test_removes_duplicate_short_line_with_over_fifty_words(spark):
    rows = [(i, f"own {i}\n{'ab ' * (50 + i % 2)}") for i in range(4)]
    assert collect_tuples(
        remove_repeated_chunks(make_documents_df(spark, rows)), "doc_id", "text"
    ) == [*rows[:3], (3, "own 3")]


def test_preserves_edge_case_rows_and_processes_long_text_in_linear_time(spark):
    long_text = "\n".join(f"line {i}" for i in range(60_000))
    input_df = with_conflicting_columns(
        make_documents_df(
            spark, [*EDGE_CASE_ROWS, (30, long_text), (31, f"own\n{long_text}")]
        ),
        "n_removed_lines",
        "chunks",
    )
    result_df = remove_repeated_chunks(input_df)
    expected = [
        *((*row, 0, "mine") for row in [*EDGE_CASE_ROWS, (30, long_text)]),
        (31, "own", 60_000, "mine"),
    ]
    assert collect_tuples(
        result_df, "doc_id", "text", "n_removed_lines", "chunks"
    ) == sort_rows(expected)
    assert collect_tuples(remove_repeated_chunks(make_documents_df(spark, []))) == []


def test_drops_fully_duplicated_documents_with_one_text_shuffle_and_no_python_udfs(
    spark, scratch, large_scale
):
    passage = generate_lines(1, 5)
    input_df = make_documents_df(
        spark, [(None, passage), (2, passage), (3, f"é\n{passage}"), (4, "")]
    )
    deduplicated_df = deduplicate_lines(
        scratch.keep(input_df.selectExpr("*", "-1 AS n_chars"))
    )
    assert collect_tuples(deduplicated_df) == [
        (2, passage, -1),
        (3, "é", 1),
        (4, "", -1),
    ]
    plan = get_final_plan(deduplicated_df)
    assert re.search(r"ReusedExchange \[[^]]*box", plan)
    assert not re.search("Python|Arrow|Pandas", plan)


def test_chunk_boundaries_are_local_maxima_of_rolling_hash(spark):
    lines = [generate_text(i, 6) for i in range(300)]
    hashes = [xxh64_intdigest(line.encode(), 42) for line in lines]
    rolling_hashes = [
        ((left << 1 | left >> 63) ^ right) % 2**64 ^ 2**63
        for left, right in pairwise(hashes)
    ]
    boundaries = [
        i + 1
        for i in range(1, len(rolling_hashes) - 1)
        if rolling_hashes[i] > max(rolling_hashes[i - 1], rolling_hashes[i + 1])
    ]
    hashed_df = line_dedup._hash_lines(
        make_documents_df(spark, [(1, "\n".join(lines))]), line_dedup.LONG_LINE_BYTES
    )
    (chunks,) = values(
        line_dedup._find_candidate_chunks(
            hashed_df.selectExpr("*", "array(-1) AS unique_places")
        ),
        "chunks",
    )
    assert [divmod(chunk, 2**32) for chunk in chunks] == [
        (start, end - 1) for start, end in pairwise([0, *boundaries, 300])
    ]

from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from itertools import accumulate, pairwise

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from snowtrawl.llm import queries
from snowtrawl.llm.best_fit import best_fit_decreasing
from snowtrawl.llm.harmonic_packing import HarmonicClasses, pack_harmonic
from snowtrawl.llm.token_shards import (
    ShardFiles,
    ShardLayout,
    read_segments,
    write_token_shards,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_final_plan,
    reference_token_ids,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_dicts, collect_tuples


def group_pieces(segments: list[dict], *key_columns: str) -> list[list[dict]]:
    groups = defaultdict(list)
    for segment in segments:
        groups[tuple(segment[name] for name in key_columns)].append(segment)
    return list(groups.values())


def check_contiguous_length(segments: list[dict], offset_column: str) -> int:
    starts, lengths = zip(
        *sorted((segment[offset_column], segment["length"]) for segment in segments)
    )
    assert min(lengths) > 0 and [*starts, sum(lengths)] == list(
        accumulate(lengths, initial=0)
    )
    return sum(lengths)


def assert_lossless(segments: list[dict], rows: list[tuple]) -> None:
    """Assert that every token of every row appears in exactly one segment, even when rows share a doc_id."""
    expected = Counter(
        (doc_id, *indexed_token)
        for doc_id, text in rows
        for indexed_token in enumerate([*reference_token_ids(text), 1])
    )
    actual = Counter(
        (segment["doc_id"], *indexed_token)
        for segment in segments
        for indexed_token in enumerate(
            np.frombuffer(segment["ids"], "<u4").tolist(), segment["start"]
        )
    )
    assert actual == expected


@pytest.mark.parametrize(
    ("query", "sequence", "max_padding"),
    [
        (queries.harmonic_packing, ["sequence_id"], 0.03),
        (queries.token_shards, ["shard", "sequence_nr"], 0.01),
    ],
)
def test_queries_pack_each_token_once_within_padding_limit(
    spark, sample_dir, query, sequence, max_padding
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    tokens_by_doc = {
        doc_id: np.array([*reference_token_ids(text), 1], "<u4")
        for doc_id, text in rows
    }
    segments = collect_dicts(query(spark, sample_dir))
    for segment in segments:
        token_ids = tokens_by_doc[segment["doc_id"]]
        assert segment["doc_tokens"] == len(token_ids)
        assert segment["ids_crc32"] == zlib.crc32(
            token_ids[segment["start"] :][: segment["length"]]
        )
    packed_doc_lengths = {
        group[0]["doc_id"]: check_contiguous_length(group, "start")
        for group in group_pieces(segments, "doc_id")
    }
    assert packed_doc_lengths == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    lengths = [
        check_contiguous_length(group, "offset")
        for group in group_pieces(segments, *sequence)
    ]
    assert max(lengths) <= 2048 and sum(lengths) > (1 - max_padding) * 2048 * len(
        lengths
    )


@given(st.integers(1, 300), st.integers(1, 15), st.floats(0, 1), st.integers(1, 2000))
def test_splitting_preserves_total_length_and_meets_min_fill(
    capacity, num_classes, min_fill, length
):
    classes = HarmonicClasses(capacity, num_classes, min_fill)
    segment_lengths = list(classes.cut(length))
    assert sum(segment_lengths) == length
    for segment_length, k in zip(
        segment_lengths, map(classes.size_class, segment_lengths)
    ):
        assert (
            k == num_classes
            or min_fill * (capacity // k) <= segment_length <= capacity // k
        )


def test_packs_fixed_count_of_one_size_class_per_sequence_without_shuffle(spark):
    rows = [*EDGE_CASE_ROWS, *((100 + i, generate_text(i, i % 40)) for i in range(300))]
    packed_df = pack_harmonic(
        with_conflicting_columns(make_documents_df(spark, rows), "ids", "start"),
        HarmonicClasses(64, 6),
    )
    segments = collect_dicts(packed_df)
    assert_lossless(segments, rows)
    underfilled_counts = Counter()
    for sequence in group_pieces(segments, "sequence_id"):
        (k,) = {min(64 // segment["length"], 6) for segment in sequence}
        assert check_contiguous_length(sequence, "offset") <= 64 and (
            k == 6 or len(sequence) <= k
        )
        underfilled_counts[sequence[0]["sequence_id"] >> 32, k] += len(sequence) < k
    assert max(underfilled_counts.values()) == 1
    assert "Exchange" not in get_final_plan(packed_df)
    assert collect_tuples(pack_harmonic(make_documents_df(spark, []))) == []


def test_packing_is_deterministic_on_task_retry_regardless_of_row_order(spark):
    forward_df, reversed_df = (
        pack_harmonic(make_documents_df(spark, rows).coalesce(1))
        for rows in (EDGE_CASE_ROWS, EDGE_CASE_ROWS[::-1])
    )
    assert collect_tuples(forward_df) == collect_tuples(reversed_df)


@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity))
        )
    )
)
def test_best_fit_decreasing_matches_linear_scan(case):
    capacity, lengths = case
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    bins, offsets = best_fit_decreasing(np.array(lengths, np.int64), capacity)
    items = [
        {"bin": bin_id, "offset": offset, "length": length}
        for bin_id, offset, length in zip(bins, offsets, lengths)
    ]
    assert sorted(
        check_contiguous_length(group, "offset") for group in group_pieces(items, "bin")
    ) == sorted(loads)


def test_shard_matrices_boundaries_and_positions_match_index(spark, tmp_path):
    path = tmp_path / "my tokens"
    layout = ShardLayout(sequence_length=300, pad_id=7, shard_tokens=1000)
    rows = [*EDGE_CASE_ROWS, (0, "long " * 250_000)]
    index = collect_dicts(
        write_token_shards(
            with_conflicting_columns(make_documents_df(spark, rows), "shard").coalesce(
                1
            ),
            str(path),
            layout,
        )
    )
    assert_lossless(collect_dicts(read_segments(spark, str(path))), rows)
    assert all(
        segment["length"] == min(300, segment["doc_tokens"] - segment["start"])
        for segment in index
    )

    shards = group_pieces(index, "shard")
    assert len(shards) > 1 and len(list((path / "shards").iterdir())) == 4 * len(shards)
    for segments in shards:
        stem = path / "shards" / segments[0]["shard"]
        token_ids, lengths, cu_seqlens = (
            np.load(f"{stem}.{name}.npy", "r")
            for name in ("ids", "lengths", "cu_seqlens")
        )
        positions = ShardFiles(stem.parent.as_uri()).read(
            f"{stem.name}.positions.npy.zst"
        )
        segment_spans = {
            (segment["sequence_nr"] * 300 + segment["offset"], segment["length"])
            for segment in segments
        }
        padding_spans = {
            (row * 300 + used, 300 - used)
            for row, used in enumerate(lengths.tolist())
            if used < 300
        }
        assert {
            (start, end - start) for start, end in pairwise(cu_seqlens.tolist())
        } == segment_spans | padding_spans
        assert all(
            positions.ravel()[start:][:length].tolist() == list(range(length))
            for start, length in segment_spans
        )
        assert all(
            set(token_ids.ravel()[start:][:length]) == {7}
            for start, length in padding_spans
        )


def test_write_is_idempotent_after_failed_attempt(spark, tmp_path):
    def write_and_read_shards(rows: list[tuple]) -> dict[str, bytes]:
        write_token_shards(make_documents_df(spark, rows).coalesce(1), str(tmp_path))
        return {
            path.name: path.read_bytes() for path in (tmp_path / "shards").iterdir()
        }

    first_attempt_files = write_and_read_shards(EDGE_CASE_ROWS)
    # Simulate a first attempt that failed before committing its index.
    (tmp_path / "index").rename(tmp_path / "uncommitted")
    assert write_and_read_shards(EDGE_CASE_ROWS[::-1]) == first_attempt_files


def test_empty_input_writes_empty_dataset_and_overwrite_is_rejected(spark, tmp_path):
    assert (
        collect_tuples(write_token_shards(make_documents_df(spark, []), str(tmp_path)))
        == []
    )
    assert collect_tuples(read_segments(spark, str(tmp_path))) == []
    with pytest.raises(Exception, match="already exists"):
        write_token_shards(make_documents_df(spark, EDGE_CASE_ROWS), str(tmp_path))

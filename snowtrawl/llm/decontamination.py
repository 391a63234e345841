"""Detect and remove benchmark passages in training documents.

Each task splits its documents into shards of a few megabytes and builds a word-level FM-index over
each. The benchmark's phrases are searched in that index, their occurrences are located, and overlapping
or adjacent ones are merged into spans. Matching is exact, and documents are never shuffled.

Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased. A benchmark item's
phrases are all its word n-grams; an item shorter than the n-gram size is a single phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from snowtrawl.functions.columns import let
from snowtrawl.llm.arrays import (
    to_list_array,
    concat_ranges,
    row_numbers,
    row_sums,
    runs,
)
from snowtrawl.llm.columns import (
    text_update_columns,
    unused_column_name,
    with_struct_fields,
)
from snowtrawl.llm.fm_index import FMIndex
from snowtrawl.llm.tasks import Columns, make_arrow_udf
from snowtrawl.llm.words import NOT_SPACE_OR_PUNCTUATION, Words, split_words
from snowtrawl.plans.scratch import materialise

_SPANS_TYPE = "array<struct<first_word: bigint, end_word: bigint, first_byte: bigint, end_byte: bigint>>"
_RESULT_SCHEMA = f"n_words bigint, n_hit bigint, contaminated boolean, item_ids array<string>, spans {_SPANS_TYPE}"

# Symbol ids in a shard's index: the document separator, out-of-vocabulary words, and the first vocabulary word.
_SEPARATOR, _ABSENT, _FIRST_WORD = 1, 2, 3


@dataclass(frozen=True)
class MatchConfig:
    """Contamination thresholds and memory limits.

    Attributes:
        window: The n-gram size, in words.
        min_percent: A document is contaminated if it has matches covering at least this percentage of its words.
        shard_bytes: The amount of document text per index.
        block_bytes: The maximum benchmark text per broadcast, plus one item of any length. A
            larger benchmark is matched block by block, with the same result.
    """

    window: int = 13
    min_percent: int = 5
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20


@dataclass(frozen=True)
class _Phrases:
    """The n-grams of benchmark items: phrase ``i`` is ``words[ends[i] - lengths[i] : ends[i]]``, from ``items[i]``."""

    vocabulary: pa.Array
    words: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    items: np.ndarray
    item_ids: list[str | None]

    @classmethod
    def of(cls, block: pa.Table, ngram_size: int) -> _Phrases:
        words = _tokenize(block["text"].combine_chunks())
        word_ids, vocabulary = words.numbered()
        lengths = np.minimum(words.counts, ngram_size)
        nr_phrases = np.where(lengths > 0, words.counts - lengths + 1, 0)
        items = np.repeat(np.arange(len(lengths), dtype=np.int32), nr_phrases)
        ends = concat_ranges(words.bounds[:-1] + lengths, nr_phrases).astype(np.int32)
        return cls(
            vocabulary,
            word_ids,
            ends,
            lengths[items].astype(np.int32),
            items,
            block["item_id"].to_pylist(),
        )


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add columns describing each row's overlap with a benchmark of ``item_id`` and ``text``.

    The columns are ``n_words``; ``n_hit``, the number of words covered by any matching phrase;
    ``contaminated``; the distinct ``item_ids`` of those phrases, as sorted strings; and the merged
    ``spans``, as half-open ranges of words and of UTF-8 bytes.

    A document or item whose text is null or has no words matches nothing, and matches never cross document
    boundaries. An item with a null id still matches but is omitted from ``item_ids``. Duplicate documents are each
    evaluated, duplicate items count once, and an empty benchmark flags no documents. Texts are never truncated.
    Existing columns with these names are overwritten, all others are preserved, and empty input gives empty output.
    """
    df, result_col = _match_benchmark(documents, benchmark, matching)
    return with_struct_fields(df, col(result_col)).drop(result_col)


def decontaminate(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop contaminated rows and remove matched spans from the rest. Rows without a match are unchanged."""
    df, result_col = _match_benchmark(documents, benchmark, matching)
    gap_sql = (
        "string(substring(utf8, edges[2 * i] + 1, edges[2 * i + 1] - edges[2 * i]))"
    )
    cleaned_sql = let(
        f"array_join(transform(sequence(0, size({result_col}.spans)), i -> {gap_sql}), '')",
        utf8="binary(text)",
        inner_edges=f"flatten(transform({result_col}.spans, span -> array(span.first_byte, span.end_byte)))",
        edges="concat(array(0), inner_edges, array(length(utf8)))",
    )
    has_hits = col(result_col)["n_hit"] > 0
    text = when(has_hits, expr(cleaned_sql)).otherwise(col("text"))
    updates = text_update_columns(documents, text, has_hits, col("n_chars"))
    return (
        df.filter(f"NOT {result_col}.contaminated")
        .withColumns(updates)
        .drop(result_col)
    )


def _match_benchmark(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> tuple[DataFrame, str]:
    """Add a struct column of match results, and return the DataFrame and that column's name."""
    spark = documents.sparkSession
    result_col = unused_column_name(documents)
    empty_result_sql = f"CAST(struct(array(), array()) AS struct<spans: {_SPANS_TYPE}, item_ids: array<string>>)"
    df = documents.withColumn(result_col, expr(empty_result_sql))
    for i, block in enumerate(_blocks(benchmark, matching.block_bytes)):
        df = materialise(df, "benchmark-hits") if i else df
        phrases = spark.sparkContext.broadcast(_Phrases.of(block, matching.window))
        search_udf = make_arrow_udf(
            spark,
            partial(_search_shard, phrases, matching),
            _RESULT_SCHEMA,
            matching.shard_bytes,
        )
        df = df.withColumn(
            result_col,
            search_udf("text", f"{result_col}.spans", f"{result_col}.item_ids"),
        )
    return df, result_col


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    """Deduplicate the items and hash-partition them into one or more blocks, checking sizes before collecting any."""
    items = (
        benchmark.selectExpr("string(item_id) AS item_id", "text")
        .filter("text <> ''")
        .distinct()
    )
    size_sql = "octet_length(concat_ws('', item_id, text))"
    nr_blocks = 1
    while True:
        block_id = expr(f"pmod(xxhash64(item_id, text), {nr_blocks})")
        sizes = items.groupBy(block_id).agg(
            expr(f"sum({size_sql}) - max({size_sql}) AS size")
        )
        max_size = sizes.agg(F.max("size")).first()[0] or 0
        if max_size <= block_bytes:
            return (items.filter(block_id == i).toArrow() for i in range(nr_blocks))
        nr_blocks = math.ceil(nr_blocks * max_size / block_bytes)


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, NOT_SPACE_OR_PUNCTUATION, lower=True)


def _search_shard(
    block: Broadcast,
    matching: MatchConfig,
    texts: pa.Array,
    known_spans: pa.Array,
    known_ids: pa.Array,
) -> Columns:
    """Match a shard against one benchmark block, and merge the results with those of earlier blocks."""
    phrases, words = block.value, _tokenize(texts)
    starts, ends, text_indices, item_indices = _find_occurrences(phrases, words)

    item_ids = [set(ids) for ids in known_ids.to_pylist()]
    for text_index, item_index in zip(text_indices.tolist(), item_indices.tolist()):
        item_ids[text_index].add(phrases.item_ids[item_index])

    prior_spans = known_spans.flatten()
    text_offsets = np.repeat(words.bounds[:-1], known_spans.value_lengths().to_numpy())
    coverage_deltas = np.zeros(len(words.values) + 1, np.int64)
    np.add.at(
        coverage_deltas,
        np.append(starts, text_offsets + prior_spans.field("first_word").to_numpy()),
        1,
    )
    np.add.at(
        coverage_deltas,
        np.append(ends, text_offsets + prior_spans.field("end_word").to_numpy()),
        -1,
    )
    is_hit = np.cumsum(coverage_deltas[:-1]) > 0
    nr_hit = row_sums(is_hit, words.bounds)
    return {
        "n_words": words.counts,
        "n_hit": nr_hit,
        "contaminated": (nr_hit > 0)
        & (100 * nr_hit >= matching.min_percent * words.counts),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "spans": _merge_spans(words, is_hit),
    }


def _find_occurrences(
    phrases: _Phrases, words: Words
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each occurrence's start and end word offsets, and the text and item indices of distinct matching pairs."""
    word_ids, vocabulary = words.numbered()
    index = FMIndex(
        np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _SEPARATOR),
        len(vocabulary) + _FIRST_WORD,
    )
    symbols = (
        pc.add(pc.index_in(phrases.vocabulary, vocabulary), _FIRST_WORD)
        .fill_null(_ABSENT)
        .to_numpy()
    )
    first_rows, nr_rows = index.search(
        symbols[phrases.words], phrases.ends, phrases.lengths
    )

    # Duplicate phrases have the same index rows and length. Group them so that each is located only once.
    matched = np.flatnonzero(nr_rows)
    keys = (first_rows[matched] << 32) + phrases.lengths[matched]
    _, first_indices, matched_groups = np.unique(
        keys, return_index=True, return_inverse=True
    )
    distinct = matched[first_indices]
    groups = np.repeat(np.arange(len(distinct)), nr_rows[distinct])
    positions = index.locate(concat_ranges(first_rows[distinct], nr_rows[distinct]))
    text_indices = np.searchsorted(
        words.bounds[1:] + np.arange(len(words.counts)), positions
    )
    starts = positions - text_indices

    text_groups, group_texts = _distinct_pairs(groups, text_indices)
    item_groups, group_items = _distinct_pairs(matched_groups, phrases.items[matched])
    item_bounds = np.searchsorted(item_groups, np.arange(len(distinct) + 1))
    nr_items = np.diff(item_bounds)[text_groups]
    pairs = _distinct_pairs(
        np.repeat(group_texts, nr_items),
        group_items[concat_ranges(item_bounds[text_groups], nr_items)],
    )
    return starts, starts + phrases.lengths[distinct][groups], *pairs


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((left << 32) + right), 1 << 32)


def _merge_spans(words: Words, is_hit: np.ndarray) -> pa.Array:
    """Merge consecutive matched words into spans within each text."""
    starts, ends = runs(is_hit, words.bounds)
    bounds = np.searchsorted(starts, words.bounds)
    text_indices = row_numbers(bounds)
    last_word_lengths = pc.binary_length(words.values.take(ends - 1)).to_numpy()
    spans = {
        "first_word": starts - words.bounds[text_indices],
        "end_word": ends - words.bounds[text_indices],
        "first_byte": words.starts[starts] - words.text_bounds[text_indices],
        "end_byte": words.starts[ends - 1]
        + last_word_lengths
        - words.text_bounds[text_indices],
    }
    return to_list_array(pa.record_batch(spans).to_struct_array(), bounds)

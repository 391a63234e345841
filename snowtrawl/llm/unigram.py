"""A word unigram model with add-one smoothing, used as a baseline for language model scores.

The vocabulary grows with the corpus, so it is kept as a table. A bounded set of the most frequent
words is broadcast, which covers most tokens with a map-side lookup. Only the remaining words are joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    row_sums,
    run_bounds,
)
from snowtrawl.llm.columns import KEY, KEY_SQL, with_struct_fields
from snowtrawl.llm.tasks import (
    BATCH_BYTES,
    Batches,
    Columns,
    make_arrow_udf,
    map_partitions,
    slice_by_bytes,
)
from snowtrawl.llm.words import SPACE, normalise_case_and_whitespace
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

# Limits on the number of broadcast words and on the byte length of each.
BROADCAST_WORDS = 1 << 18
_BROADCAST_WORD_BYTES = 32
# Each task pre-aggregates about this many bytes of words at a time and emits one row per distinct word.
_COUNTED_BYTES = 32 << 20

_SPACES = np.frombuffer(b" " * 8, "<u8")[0]
_MASKS = np.array([256**length - 1 for length in range(9)], "<u8")


def unigram_scores(
    documents: DataFrame,
    training_documents: DataFrame,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Score documents using word counts from all ``training_documents``, returning one row per distinct ``KEY``.

    Texts are split on ASCII whitespace, with A-Z lowercased, and each gets one end-of-text token.
    A null or blank text has only that token. The output columns are ``n_tokens``; ``n_known``, the number
    of tokens seen in training; ``train_tokens``; and ``base_score``, the sum over all tokens of
    ``log10((count + 1) / (train_tokens + distinct training tokens + 1))``, or 0 if there are no training rows.
    """
    with ScratchDir(documents.sparkSession, "unigrams") as scratch:
        partial_counts = map_partitions(
            training_documents.select("text"), _count_words, "word binary, count bigint"
        )
        vocabulary, totals = scratch.measure(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count")),
            "coalesce(sum(count), 0) AS tokens",
            "count(*) AS kinds",
            "coalesce(sum(if(length(word) = 0, count, 0)), 0) AS ends",
        )
        frequent_scores = scratch.keep(
            _score_frequent_words(
                documents, _get_most_frequent_words(vocabulary, broadcast_words)
            )
        )
        rare_words = skew_join(
            frequent_scores.selectExpr("row_id", "explode(rare) AS word"),
            vocabulary,
            "word",
            spread_by=["row_id"],
        )
        rare_scores = rare_words.groupBy("row_id").agg(
            *exprs("count(*) AS n_found", "sum(log10(count + 1)) AS rare_log_sum")
        )
        log_end_count = math.log10(totals["ends"] + 1)
        log_denominator = math.log10(totals["tokens"] + totals["kinds"] + 1)
        scores = frequent_scores.join(rare_scores, "row_id", "left").selectExpr(
            *KEY,
            "n_words + 1 AS n_tokens",
            f"n_frequent + coalesce(n_found, 0) + {min(totals['ends'], 1)} AS n_known",
            f"{totals['tokens']}L AS train_tokens",
            f"log_sum + coalesce(rare_log_sum, 0) + {log_end_count!r}D - (n_words + 1) * {log_denominator!r}D AS base_score",
        )
        return materialise(scores.dropDuplicates(KEY), "unigram-scores")


class _PackedWords(NamedTuple):
    """A tokenised batch of texts. Words of up to 8 bytes are packed into integers for faster counting and lookup.

    Attributes:
        spaced: All words, each prefixed with one space.
        bounds: Offsets delimiting the words of each text.
        short: The packed bytes of each ``is_short`` word, XORed with spaces so that zero bytes only occur as padding.
        long: Words longer than 8 bytes.
    """

    spaced: pa.Array
    bounds: np.ndarray
    is_short: np.ndarray
    short: np.ndarray
    long: pa.Array


def _split_and_pack_words(texts: pa.Array) -> _PackedWords:
    data, text_bounds = normalise_case_and_whitespace(texts)
    padded = np.pad(data, (0, 8), constant_values=SPACE)
    word_bounds = np.flatnonzero(padded[: len(data) + 1] == SPACE)
    lengths = np.diff(word_bounds) - 1
    spaced = to_binary_array(data, word_bounds)
    packed = sliding_window_view(padded, 8).view("<u8")[1:, 0][word_bounds[:-1]]
    packed ^= _SPACES
    packed &= _MASKS.take(lengths, mode="clip")
    is_short = lengths <= 8
    long_words = _take_words(spaced, np.flatnonzero(~is_short))
    return _PackedWords(
        spaced,
        np.searchsorted(word_bounds, text_bounds),
        is_short,
        packed[is_short],
        long_words,
    )


def _take_words(spaced: pa.Array, places: np.ndarray) -> pa.Array:
    """Return the words at the given indices, without their leading space."""
    return pc.binary_replace_slice(spaced.take(places), 0, 1, b"")


def _decode_short_words(packed: np.ndarray) -> pa.Array:
    """Decode packed integers back into words."""
    data = packed.view(np.uint8)
    return to_binary_array(
        data[data != 0] ^ SPACE, lengths_to_bounds(np.searchsorted(_MASKS, packed))
    )


def _count_words(batches: Batches) -> Iterator[Columns]:
    """Yield partial word counts, representing the end-of-text token as the empty word."""
    short_chunks = []
    long_chunks = []
    buffered_bytes = 0
    for batch in batches:
        yield {"word": [b""], "count": [len(batch)]}
        for row_slice in slice_by_bytes(batch["text"]):
            words = _split_and_pack_words(batch["text"][row_slice])
            short_chunks.append(words.short)
            long_chunks.append(words.long)
            buffered_bytes += words.short.nbytes + words.long.nbytes
        if buffered_bytes >= _COUNTED_BYTES:
            yield from _emit_word_counts(short_chunks, long_chunks)
            short_chunks = []
            long_chunks = []
            buffered_bytes = 0
    if short_chunks:
        yield from _emit_word_counts(short_chunks, long_chunks)


def _emit_word_counts(
    short_chunks: list[np.ndarray], long_chunks: list[pa.Array]
) -> Iterator[Columns]:
    packed = np.concatenate(short_chunks)
    packed.sort()
    bounds = run_bounds(packed)
    yield {"word": _decode_short_words(packed[bounds[:-1]]), "count": np.diff(bounds)}
    long_counts = pc.value_counts(pa.chunked_array(long_chunks))
    yield {"word": long_counts.field("values"), "count": long_counts.field("counts")}


def _get_most_frequent_words(vocabulary: DataFrame, max_words: int) -> pa.Table:
    """Return up to ``max_words`` of the most frequent words, using a histogram of counts to avoid a sort."""
    candidates = vocabulary.where(f"length(word) <= {_BROADCAST_WORD_BYTES}")
    count_bin = expr("int(8 * log2(count))")
    histogram = sorted(candidates.groupBy(count_bin).count().collect(), reverse=True)
    cumulative_sizes = accumulate(size for _, size in histogram)
    selected_bins = [
        bin_id
        for (bin_id, _), size in zip(histogram, cumulative_sizes)
        if size <= max_words
    ]
    return candidates.where(count_bin.isin(selected_bins)).toArrow().combine_chunks()


def _score_frequent_words(documents: DataFrame, frequent_words: pa.Table) -> DataFrame:
    """Sum the log counts of each row's frequent words, and list the remaining words in ``rare``."""
    broadcast_lookup = documents.sparkSession.sparkContext.broadcast(
        _FrequentWords(frequent_words)
    )
    schema = "n_words bigint, n_frequent bigint, log_sum double, rare array<binary>"
    score_udf = make_arrow_udf(
        documents.sparkSession,
        lambda texts: _score_texts(broadcast_lookup.value, texts),
        schema,
        BATCH_BYTES,
    )
    keyed_texts = documents.selectExpr(
        *KEY_SQL, "monotonically_increasing_id() AS row_id", "text"
    )
    return with_struct_fields(keyed_texts, score_udf("text")).drop("text")


class _FrequentWords:
    """A lookup table of log word counts. The short-word index is built once per process, not once per batch."""

    def __init__(self, frequent_words: pa.Table):
        words = _split_and_pack_words(frequent_words["word"].combine_chunks())
        # This drops the empty word, which represents the end-of-text token.
        log_counts = np.log10(frequent_words["count"].to_numpy() + 1).repeat(
            np.diff(words.bounds)
        )
        self._short = pd.Index(words.short)
        self._long = words.long
        self._short_logs = np.append(log_counts[words.is_short], 0)
        self._long_logs = np.append(log_counts[~words.is_short], 0)

    def logs(self, words: _PackedWords) -> np.ndarray:
        """Return ``log10(count + 1)`` for each word. Only words missing from the table get 0."""
        log_counts = np.empty(len(words.is_short))
        long_indices = pc.index_in(words.long, self._long).fill_null(-1).to_numpy()
        log_counts[words.is_short] = self._short_logs[
            self._short.get_indexer(words.short)
        ]
        log_counts[~words.is_short] = self._long_logs[long_indices]
        return log_counts


def _score_texts(frequent_words: _FrequentWords, texts: pa.Array) -> Columns:
    words = _split_and_pack_words(texts)
    log_counts = frequent_words.logs(words)
    words_per_text = np.diff(words.bounds)
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_bounds = np.searchsorted(rare_indices, words.bounds)
    return {
        "n_words": words_per_text,
        "n_frequent": words_per_text - np.diff(rare_bounds),
        "log_sum": row_sums(log_counts, words.bounds),
        "rare": to_list_array(_take_words(words.spaced, rare_indices), rare_bounds),
    }

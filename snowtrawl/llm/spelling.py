"""Group rare spelling variants under a frequent word at edit distance 1.

Two words are *neighbors* if they differ by the insertion, deletion or substitution of one code point. The
edit falls in one half of the longer word, so the other half matches exactly and serves as a blocking key.
Words that share a key go to the same vocabulary shard, which is searched with a bidirectional FM-index.
Insertions are detected as deletions from the longer word.

Oversized blocks are split by repeatedly halving the window that contains the edit, which bounds shard
size without dropping any words. Matching pairs are never shuffled: each shard emits only the neighbor
count and the most frequent neighbor of each word.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    make_valid_utf8,
    regexp_extract_all,
)

from snowtrawl.functions.columns import exprs, union_all
from snowtrawl.llm.arrays import lengths_to_bounds, flatten_bytes, slice_by_size
from snowtrawl.llm.bidirectional_index import (
    LEFT,
    RIGHT,
    BidirectionalIndex,
    search_one_error,
)
from snowtrawl.llm.columns import ascii_lower
from snowtrawl.llm.tasks import Columns, map_groups
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join
from snowtrawl.session import get_shuffle_partitions

LATIN_LETTER = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
MIN_RATIO = 10
SHARD_CODE_POINTS = 1 << 20

_WINDOW_CODE_POINTS_PER_BATCH = 1 << 15
_MIDPOINT_EXPR = "(first + end) DIV 2"


def count_words(
    documents: DataFrame,
    letter_pattern: str = LATIN_LETTER,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
) -> DataFrame:
    """Return each ``word`` with at least ``min_length`` code points whose count ``n`` is at least ``min_count``.

    Words are maximal runs of the character class ``letter_pattern`` in the full text, with A-Z lowercased.
    Null or empty texts yield no words, and duplicate rows are each counted. Other columns are ignored.
    """
    matches = regexp_extract_all("text", lit(f"{letter_pattern}{{{min_length},}}"), 0)
    grouped = documents.select(explode(matches).alias("run")).groupBy(
        ascii_lower("run").alias("word")
    )
    return grouped.agg(expr("count(*) AS n")).filter(col("n") >= min_count)


def group_spellings(
    vocabulary: DataFrame,
    min_ratio: int = MIN_RATIO,
    shard_code_points: int = SHARD_CODE_POINTS,
) -> DataFrame:
    """Return one row per vocabulary word: ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    ``form`` is the word's most frequent neighbor, provided it is at least ``min_ratio`` times as frequent;
    otherwise ``form`` and ``form_n`` are null. Ties go to the first word in code point order. ``root`` is the
    end of the ``form`` chain, or the word itself if it has no form. ``n_near`` is the total neighbor count.

    Args:
        vocabulary: ``word`` and its count ``n``. Counts of duplicate words are summed. Rows with a null or
            empty word or without a positive count are dropped. Word length is unrestricted. Other columns
            are ignored regardless of name, and empty input produces empty output.
        shard_code_points: Approximate size of each index, in code points. Does not affect the result.
    """
    if min_ratio <= 1:
        raise ValueError(
            "a form must be more frequent than its variants, or forms could lead in a circle"
        )
    grouped = vocabulary.filter("word <> '' AND n > 0").groupBy(
        make_valid_utf8("word").alias("word")
    )
    with ScratchDir(vocabulary.sparkSession, "spellings") as scratch:
        words = scratch.keep(grouped.agg(F.sum("n").alias("n")))
        schema = "word string, n_near bigint, best string, best_n bigint"
        neighbors = map_groups(
            _build_search_shards(words, shard_code_points, scratch),
            ["shard"],
            _search_shard,
            schema,
        )
        totals = neighbors.groupBy("word").agg(
            *exprs(
                "sum(n_near) AS n_near",
                "min(struct(-best_n, best AS form, best_n AS form_n)) AS best",
            )
        )
        form_exprs = (
            f"if(best.form_n DIV {min_ratio} >= n, best.{name}, NULL) AS {name}"
            for name in ("form", "form_n")
        )
        with_forms = scratch.keep(
            words.join(totals, "word", "left").selectExpr(
                "word", "n", "n_near", *form_exprs
            )
        )
        with_roots = with_forms.join(
            _resolve_roots(with_forms, scratch), "word", "left"
        ).selectExpr(
            "word",
            "form",
            "nvl(root, word) AS root",
            "n",
            "nvl(n_near, 0) AS n_near",
            "form_n",
        )
        return materialise(with_roots, "spelling-groups")


def _build_search_shards(
    words: DataFrame, shard_code_points: int, scratch: ScratchDir
) -> DataFrame:
    """Assign each word a ``shard`` for every window ``[first, end)`` outside which it matches another word.

    A word is a query in searches at its own ``length``, and only a match candidate in searches for words
    one code point longer.
    """
    pending = words.selectExpr(
        "word",
        "n",
        "explode(array(length(word), length(word) + 1)) AS length",
        "0L AS first",
    ).selectExpr("*", "bigint(length) AS end")
    is_oversized = f"group_size > {shard_code_points // 8} AND end - first > 1"
    completed, num_code_points = [], 0
    while True:
        half_windows = (
            pending.selectExpr(
                "word",
                "n",
                "length",
                f"stack(2, first, {_MIDPOINT_EXPR}, {_MIDPOINT_EXPR}, end) AS (first, end)",
            )
            .filter("first < end")
            .selectExpr(
                "*",
                "xxhash64(length, first, end, left(word, first), right(word, length - end)) AS outside",
            )
        )
        block_stats = half_windows.groupBy("outside").agg(
            *exprs(
                "sum(length) AS group_size",
                "count(*) > 1 AND any(length = length(word)) AS may_pair",
            )
        )
        candidates, metrics = scratch.measure(
            skew_join(
                half_windows,
                block_stats.filter("may_pair").drop("may_pair"),
                "outside",
                spread_by=["word"],
            ),
            f"count_if({is_oversized}) AS crowded",
            f"nvl(sum(if({is_oversized}, 0, length)), 0) AS settled",
        )
        completed.append(candidates.filter(f"NOT ({is_oversized})"))
        num_code_points += metrics["settled"]
        if not metrics["crowded"]:
            num_shards = max(
                math.ceil(num_code_points / shard_code_points),
                2 * get_shuffle_partitions(words.sparkSession),
            )
            return union_all(*completed).selectExpr(
                f"pmod(outside, {num_shards}) AS shard",
                "word",
                "n",
                "first",
                "end",
                "length = length(word) AS searches",
            )
        pending = candidates.filter(is_oversized)


def _search_shard(shard: pa.RecordBatch) -> Columns:
    """Return the neighbor count and most frequent neighbor of each word matched within a shard."""
    distinct = pa.table(shard).group_by(["word", "n"], use_threads=False).aggregate([])
    ranked = distinct.sort_by([("n", "descending"), ("word", "ascending")])
    words, counts = (ranked[name].combine_chunks() for name in ("word", "n"))
    lengths = pc.utf8_length(words).to_numpy()
    code_points = np.frombuffer(
        flatten_bytes(words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    index = BidirectionalIndex(code_points, lengths_to_bounds(lengths))

    queries = shard.filter(shard["searches"])
    word_ids = pc.index_in(queries["word"], words).to_numpy().astype(np.intp)
    starts = queries["first"].to_numpy()
    ends = queries["end"].to_numpy()
    directions = np.where(starts >= lengths[word_ids] - ends, RIGHT, LEFT)
    neighbor_counts = np.zeros(len(words), np.int64)
    best_ids = np.full(len(words), len(words))
    for direction in (LEFT, RIGHT):
        query_rows = np.flatnonzero(directions == direction)
        for rows in (
            query_rows[batch]
            for batch in slice_by_size(
                (ends - starts)[query_rows], _WINDOW_CODE_POINTS_PER_BATCH
            )
        ):
            pairs = search_one_error(
                index, word_ids[rows], starts[rows], ends[rows], direction
            )
            for source_ids, neighbor_ids in (pairs, pairs[::-1]):
                np.add.at(neighbor_counts, source_ids, 1)
                np.minimum.at(best_ids, source_ids, neighbor_ids)
    matched_ids = np.flatnonzero(neighbor_counts)
    return {
        "word": words.take(matched_ids),
        "n_near": neighbor_counts[matched_ids],
        "best": words.take(best_ids[matched_ids]),
        "best_n": counts.take(best_ids[matched_ids]),
    }


def _resolve_roots(with_forms: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Resolve the ``root`` of each word that has a form by pointer jumping, doubling the hops in each pass."""
    pointers = with_forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
    while True:
        next_hops = pointers.selectExpr("word AS root", "root AS further")
        joined = skew_join(pointers, next_hops, "root", "left", spread_by=["word"])
        joined, metrics = scratch.measure(joined, "count(further) AS moved")
        pointers = joined.selectExpr("word", "nvl(further, root) AS root")
        if not metrics["moved"]:
            return pointers

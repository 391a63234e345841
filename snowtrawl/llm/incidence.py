"""Build a reduced document by n-gram incidence matrix for multiplication with its own transpose.

The off-diagonal entries of that product are the pairwise document overlaps. Four reductions shrink
the matrix while preserving every overlap that can reach the similarity threshold:

* Documents with the same n-gram set are deduplicated into one row.
* Columns with a single entry contribute to no overlap and are dropped.
* Identical columns are merged into one, weighted by their count. A shared passage becomes one cell.
* Rows with too many unshared n-grams for their size are pruned. A leading range of the columns is
  enough to prune most rows, so their other n-grams are never shuffled.

Entries are partitioned into blocks by column. Entries of a frequent (``crowded``) column, such as a line
found in a third of the corpus, are partitioned by row instead, since it is already known to be shared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from snowtrawl.functions.columns import exprs
from snowtrawl.llm.arrays import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    row_sums,
    run_bounds,
    is_run_start,
)
from snowtrawl.llm.bloom_cascade import BloomFilter
from snowtrawl.llm.columns import KEY, KEY_SQL, with_struct_fields
from snowtrawl.llm.shingle_sets import ShingleSets, splitmix64
from snowtrawl.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_groups,
    make_arrow_udf,
    map_partitions,
    slice_by_bytes,
)
from snowtrawl.plans.scratch import ScratchDir

# Maximum number of frequent columns to broadcast, at 16 bytes each. Any others are partitioned by column.
MAX_CROWDED_COLUMNS = 1 << 20

# Maximum number of candidate rows whose texts are selected with a Bloom filter (4.5 MB). Above this, use a join.
MAX_FILTERED_ROWS = 1 << 22

_MIN_ROWS_IN_SLICE = 3
_PACKED_TEXT_BYTES = 12 << 20
_CELLS = "set_id bigint, frequency bigint, column bigint, weight bigint"


@dataclass(frozen=True)
class SimilarityConfig:
    """Two sets of ``shingle_words``-grams match if their Jaccard similarity is at least ``percent`` percent."""

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be from 1 to 100 percent"
            )

    @property
    def slack(self) -> str:
        """SQL expression for how many of a set's ``n_shingles`` may be missing from a matching set."""
        return f"(n_shingles * {100 - self.percent} DIV 100)"

    @property
    def leading_share(self) -> float:
        """Fraction of the columns within which a row with no matches nearly always exceeds its slack."""
        return min(1.5 * (1 - self.percent / 100) + 0.02, 1)


@dataclass(frozen=True)
class BlockingConfig:
    """Sizes for partitioning the matrix into blocks. They bound task memory and do not affect the result.

    Attributes:
        entries: Target number of entries per column block.
        crowded_rows: Observed row count at which a column is treated as frequent and partitioned by row.
        cells: Target number of cells per row block.
        rows: Approximate maximum number of rows per row block, however short they are.
    """

    entries: int = 1_500_000
    crowded_rows: int = 1 << 10
    cells: int = 1 << 19
    rows: int = 1 << 9


class IncidenceTables(NamedTuple):
    """Materialized tables that describe a corpus.

    Attributes:
        members: Each input row's ``doc_id``, ``set_id`` and ``n_shingles``.
        sets: Each non-empty set's ``set_id``, document count ``n_docs`` and lowest document id ``first_id``.
        rows: Candidate sets that may have a match, with their ``cells`` and the ``n_shared`` n-grams in those
            cells. Each cell has a ``frequency``, a ``column`` and a ``weight``. Rare columns come first.
    """

    members: DataFrame
    sets: DataFrame
    rows: DataFrame


def build_incidence(
    documents: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
    scratch: ScratchDir,
) -> IncidenceTables:
    """Build the incidence tables in three document scans: shingle sets, leading columns, then candidate rows."""
    spark = documents.sparkSession
    keyed_docs = documents.selectExpr(*KEY_SQL, "doc_id", "text")
    schema = "set_id bigint, n_shingles bigint, n_leading bigint, repeats array<struct<gram: bigint, count: bigint>>"
    summarize_udf = make_arrow_udf(
        spark, partial(_summarize_shingle_sets, similarity), schema
    )
    members = scratch.keep(
        with_struct_fields(keyed_docs, summarize_udf("text")).drop("text")
    )
    frequent_columns = spark.sparkContext.broadcast(
        _find_frequent_columns(members, blocking)
    )

    def build_shared_cells(
        texts: DataFrame, share: float, nr_entries: int | None
    ) -> DataFrame:
        nr_blocks = max(
            math.ceil((nr_entries or 0) / blocking.entries),
            2 * spark.sparkContext.defaultParallelism,
        )
        assign_blocks = partial(
            _partition_entries,
            similarity.shingle_words,
            share,
            frequent_columns,
            nr_blocks,
        )
        entries = map_partitions(
            texts.select("text"),
            assign_blocks,
            "block int, grams binary, set_ids binary",
        )
        partitioned = entries.repartitionById(nr_blocks, "block")
        return map_groups(
            partitioned, ["block"], partial(_merge_columns, frequent_columns), _CELLS
        )

    sets, set_metrics = scratch.measure(
        members.filter("n_shingles > 0")
        .groupBy("set_id", "n_shingles", "n_leading")
        .agg(
            *exprs(
                "count(*) AS n_docs",
                "min(doc_id) AS first_id",
                f"min(struct({', '.join(KEY)})) AS holder",
            )
        ),
        "sum(n_leading) AS entries",
    )
    leading_cells = build_shared_cells(
        keyed_docs, similarity.leading_share, set_metrics["entries"]
    )
    candidates, metrics = scratch.measure(
        sets.join(
            leading_cells.groupBy("set_id").agg(F.sum("weight").alias("n_found")),
            "set_id",
            "left",
        )
        .filter(f"n_leading - coalesce(n_found, 0) <= {similarity.slack}")
        .select("set_id", "n_shingles", "n_docs", "first_id", "holder.*"),
        "sum(n_shingles) AS entries",
        "count(*) AS nr_rows",
    )
    rows = (
        build_shared_cells(
            _prefilter_documents(keyed_docs, candidates, metrics["nr_rows"]),
            1,
            metrics["entries"],
        )
        .repartition("set_id")
        .groupBy("set_id", "frequency", "column")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("set_id")
        .agg(
            *exprs(
                "sum(weight) AS n_shared",
                "sort_array(collect_list(struct(frequency, column, weight))) AS cells",
            )
        )
        .join(candidates.drop(*KEY), "set_id")
        .filter(f"n_shingles - n_shared <= {similarity.slack}")
    )
    rows = scratch.keep(rows)
    frequent_columns.unpersist()
    return IncidenceTables(
        members.select("doc_id", "set_id", "n_shingles"),
        sets.select("set_id", "n_docs", "first_id"),
        rows,
    )


def _prefilter_documents(
    docs: DataFrame, candidates: DataFrame, nr_keys: int
) -> DataFrame:
    """Filter documents by the candidate keys. False positives add rows to the matrix but do not change overlaps."""
    if nr_keys > MAX_FILTERED_ROWS:
        return docs.join(candidates, KEY, "left_semi")
    key = xxhash64(*KEY)
    return docs.filter(
        BloomFilter.build(
            candidates.select(key.alias("key")), nr_keys, 1 / 64, seed=0
        ).accepts(key)
    )


def _is_leading(grams: np.ndarray, share: float) -> np.ndarray:
    return grams >> 32 < round(share * 2**32)


def _summarize_shingle_sets(similarity: SimilarityConfig, texts: pa.Array) -> Columns:
    """Summarize each text's shingle set. The first row also lists the n-grams shared by several distinct sets."""
    sets = ShingleSets.of(texts, similarity.shingle_words)
    grams, counts = np.unique(
        sets.entries(seen=set())[0].view(np.int64), return_counts=True
    )
    frequent = np.flatnonzero(counts >= _MIN_ROWS_IN_SLICE)
    repeats = pa.StructArray.from_arrays(
        [grams[frequent], counts[frequent]], ["gram", "count"]
    )
    return {
        "set_id": sets.ids,
        "n_shingles": sets.sizes,
        "n_leading": row_sums(
            _is_leading(sets.grams, similarity.leading_share), sets.bounds
        ),
        "repeats": to_list_array(
            repeats, np.minimum(np.arange(len(texts) + 1), 1) * len(frequent)
        ),
    }


def _find_frequent_columns(members: DataFrame, blocking: BlockingConfig) -> pa.Table:
    counts = (
        members.selectExpr("inline(repeats)")
        .groupBy("gram")
        .agg(F.sum("count").alias("frequency"))
    )
    frequent_columns = counts.filter(col("frequency") >= blocking.crowded_rows)
    return (
        frequent_columns.orderBy(desc("frequency"), "gram")
        .limit(MAX_CROWDED_COLUMNS)
        .toArrow()
    )


def _partition_entries(
    shingle_words: int,
    share: float,
    crowded: Broadcast,
    nr_blocks: int,
    batches: Batches,
) -> Iterator[Columns]:
    """Yield one packed record per block for every few megabytes of text, deduplicating sets within the task.

    Blocks of frequent columns have negative ids.
    """
    seen: set[int] = set()

    def extract_entries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        grams, set_ids = ShingleSets.of(texts, shingle_words).entries(seen)
        selected = np.flatnonzero(_is_leading(grams, share))
        return grams[selected].view(np.int64), set_ids[selected]

    for batch in coalesce_batches(batches, _PACKED_TEXT_BYTES):
        grams, set_ids = map(
            np.concatenate,
            zip(
                *(
                    extract_entries(batch["text"][rows])
                    for rows in slice_by_bytes(batch["text"])
                )
            ),
        )
        blocks = grams % nr_blocks
        frequent = pc.indices_nonzero(pc.is_in(grams, crowded.value["gram"])).to_numpy()
        blocks[frequent] = ~(set_ids[frequent] % nr_blocks)
        # Sort by a packed (block, position) key to keep each row's entries adjacent, so that its id compresses well.
        keys = np.sort(blocks << 32 | np.arange(len(blocks)))
        order = keys & 0xFFFFFFFF
        bounds = run_bounds(keys >> 32)
        yield {
            "block": keys[bounds[:-1]] >> 32,
            "grams": to_binary_array(grams[order], bounds),
            "set_ids": to_binary_array(set_ids[order], bounds),
        }


def _merge_columns(crowded: Broadcast, block: pa.RecordBatch) -> Columns:
    """Return the cells of a block's shared columns. A merged column is identified by a hash of its rows."""
    grams, set_ids = (
        flatten_bytes(block[name])[0].view(np.int64) for name in ("grams", "set_ids")
    )
    if block["block"][0].as_py() < 0:
        columns, set_ids = _distinct_entries(grams, set_ids)
        frequencies = crowded.value["frequency"].take(
            pc.index_in(columns, crowded.value["gram"])
        )
    else:
        order = np.argsort(grams)
        # Drop singletons (nearly all entries) first. Deduplicate and refilter, as several tasks may emit the same set.
        grams, set_ids = _filter_shared_columns(
            *_distinct_entries(*_filter_shared_columns(grams[order], set_ids[order]))
        )
        bounds = run_bounds(grams)
        counts = np.diff(bounds)
        columns = np.repeat(
            row_sums(splitmix64(set_ids.view(np.uint64)).view(np.int64), bounds), counts
        )
        frequencies = np.repeat(counts, counts)
    entries = pa.table({"set_id": set_ids, "frequency": frequencies, "column": columns})
    cells = entries.group_by(entries.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    cells = cells.rename_columns({"count_all": "weight"})
    return {name: cells[name].combine_chunks() for name in cells.column_names}


def _distinct_entries(
    grams: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((set_ids, grams))
    order = order[is_run_start(grams[order], set_ids[order])]
    return grams[order], set_ids[order]


def _filter_shared_columns(
    sorted_grams: np.ndarray, set_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_first = np.append(is_run_start(sorted_grams), True)
    shared = np.flatnonzero(~(is_first[:-1] & is_first[1:]))
    return sorted_grams[shared], set_ids[shared]

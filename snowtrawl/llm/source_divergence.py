"""Vocabulary divergence between corpus sources, for detecting mislabelled, templated or duplicated sources.

Each source is modelled as a distribution over its language's frequent terms. Term shares (relative frequencies)
are smoothed and stored as integer parts per billion, so all sums are exact and order-independent.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from snowtrawl.functions.columns import exprs, union_all, with_exprs
from snowtrawl.llm.iceberg import (
    count_terms_by_source,
    find_frequent_terms,
    build_term_postings,
)
from snowtrawl.llm.tasks import Columns, map_groups
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

SCALE = 1_000_000_000

_GROUP_COLUMNS = ["lang", "source"]


@dataclass(frozen=True)
class DivergenceConfig:
    """Settings for the source divergence computation.

    Attributes:
        min_documents: Minimum document frequency for a term to be included in a language's vocabulary.
        smoothing: Pseudocount added to every vocabulary term.
        nr_terms: Maximum number of terms reported per source.
        tile_terms: Approximate number of terms per tile. Does not affect results.
        tile_sources: Approximate number of sources on each side of a tile. Does not affect results.
    """

    min_documents: int = 30
    smoothing: int = 5
    nr_terms: int = 50
    tile_terms: int = 2048
    tile_sources: int = 32

    def share(self, count_expr: str, total_expr: str) -> str:
        """Return SQL for a term's smoothed share in a vocabulary of ``nr_kept`` terms; null if it is empty."""
        denominator = f"nullif({total_expr} + {self.smoothing} * nr_kept, 0)"
        long_expr, decimal_expr = (
            f"CAST({count_expr} + {self.smoothing} AS {sql_type}) * {SCALE} DIV {denominator}"
            for sql_type in ("long", "dec(20)")
        )
        # Both are exact. Decimal arithmetic is slow, so use it only where the product would overflow a long.
        return f"1 + if({count_expr} < {2**62 // SCALE}L, {long_expr}, {decimal_expr})"


def compute_source_divergence(
    documents: DataFrame, config: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Return rows of ``part``, ``item``, ``value`` and ``rank`` for each (``lang``, ``source``) in the input.

    A term's share is ``1 + floor(SCALE * (count + smoothing) / (total count + smoothing * vocabulary size))``.

    * Part ``pair`` has one item per other source of the language. The value is the L1 distance between the two
      sources' shares over the vocabulary: 0 for identical distributions, and at most about ``2 * SCALE``.
    * Part ``term`` lists the source's most overrepresented terms relative to the whole language.
      The value is the source's share minus the language's share.

    Ranks start at 1 within each group and part, by descending value, with ties broken by the item's UTF-8 bytes.
    A null text, language or source is treated as empty. Every row counts as a document, including duplicates.
    Texts and terms are never truncated. A source without terms is compared using smoothing alone,
    and all values are 0 for a language with an empty vocabulary. Other columns are ignored regardless
    of name. Empty input returns no rows.
    """
    with ScratchDir(documents.sparkSession, "divergence") as scratch:
        postings = scratch.keep(build_term_postings(documents))
        terms = find_frequent_terms(postings, config.min_documents, scratch)
        counts = scratch.keep(count_terms_by_source(postings, terms))
        group_stats = scratch.keep(
            _compute_group_stats(documents, counts, terms, config)
        )
        shares = with_exprs(
            skew_join(counts, group_stats, _GROUP_COLUMNS, spread_by=["term"]),
            share=config.share("count", "source_total"),
        )
        pairs = _rank_items(_distances(shares, group_stats, config), "pair")
        share_diffs = with_exprs(
            shares,
            item="term",
            value=f"share - ({config.share('total', 'lang_total')})",
        )
        top_terms = _rank_items(share_diffs.filter("value > 0"), "term").filter(
            col("rank") <= config.nr_terms
        )
        return materialise(pairs.union(top_terms), "source-divergence")


def _compute_group_stats(
    documents: DataFrame, counts: DataFrame, terms: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Return each group's total count, language-level statistics and ``floor`` (the share of a zero-count term)."""
    zero_counts = documents.selectExpr(
        *(f"nvl(string({name}), '') AS {name}" for name in _GROUP_COLUMNS),
        "0L AS count",
    )
    totals = (
        zero_counts.union(counts.select(*_GROUP_COLUMNS, "count"))
        .groupBy(*_GROUP_COLUMNS)
        .agg(F.sum("count").alias("source_total"))
    )
    language_stats = (
        totals.selectExpr("lang", "source", "bigint(NULL) AS total")
        .union(terms.selectExpr("lang", "NULL", "total"))
        .groupBy("lang")
        .agg(
            *exprs(
                "count(source) AS nr_sources",
                "count(total) AS nr_kept",
                "sum(total) AS lang_total",
            )
        )
    )
    return with_exprs(
        totals.join(language_stats, "lang"),
        floor=f"nvl({config.share('0', 'source_total')}, 0)",
        nr_term_blocks=f"nr_kept DIV {config.tile_terms} + 1",
        nr_source_blocks=f"ceil(nr_sources / {config.tile_sources})",
    )


def _distances(
    shares: DataFrame, group_stats: DataFrame, config: DivergenceConfig
) -> DataFrame:
    """Compute pairwise L1 distances between sources of the same language, emitting both directions.

    Work is partitioned into tiles of one term block and two source blocks. Each tile receives those sources'
    shares for those terms, plus one row per source with a null term that carries the source's floor.
    """
    block_expr = "pmod(xxhash64(source), nr_source_blocks) AS block"
    observed = shares.selectExpr(
        "*", "pmod(xxhash64(term), nr_term_blocks) AS term_block"
    )
    floors = group_stats.selectExpr(
        "*", "floor AS share", "explode(sequence(0L, nr_term_blocks - 1)) AS term_block"
    )
    replicated = union_all(observed, floors).selectExpr(
        "*", block_expr, "explode(sequence(0L, nr_source_blocks - 1)) AS other"
    )
    tiles = replicated.selectExpr(
        "xxhash64(term_block, least(block, other), greatest(block, other)) AS tile",
        *_GROUP_COLUMNS,
        "int(sign(block - other)) AS side",
        "if(term_block = 0, nr_kept, 0) AS nr_kept",
        "term",
        "share",
    )
    return (
        map_groups(
            tiles,
            ["lang", "tile"],
            _compute_tile_distances,
            "lang string, one string, other string, value bigint",
        )
        .groupBy("lang", "one", "other")
        .agg(F.sum("value").alias("value"))
        .selectExpr(
            "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
        )
    )


def _compute_tile_distances(tile: pa.RecordBatch) -> Columns:
    """Compute one tile's contribution to the pairwise distances between its sources.

    The first term block adds a baseline: the difference between two floors times the vocabulary size. Each tile
    then adds only a correction for the terms it received, so terms absent from its sources need no work.
    """
    floors = tile.filter(tile["term"].is_null()).sort_by("source")
    observed = tile.drop_null()
    terms = observed["term"].dictionary_encode()
    sides = floors["side"].to_numpy()
    # The last column holds each source's floor.
    shares = np.repeat(
        floors["share"].to_numpy()[:, None], len(terms.dictionary) + 1, axis=1
    )
    shares[pc.index_in(observed["source"], floors["source"]), terms.indices] = observed[
        "share"
    ]
    weights = np.ones(shares.shape[1], np.int64)
    weights[-1] = tile["nr_kept"][0].as_py() - len(terms.dictionary)
    distances = np.stack([np.abs(shares - row) @ weights for row in shares])
    left, right = np.nonzero(np.triu(sides[:, None] + sides == 0, 1))
    return {
        "lang": floors["lang"].take(left),
        "one": floors["source"].take(left),
        "other": floors["source"].take(right),
        "value": distances[left, right],
    }


def _rank_items(items: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return items.selectExpr(
        *_GROUP_COLUMNS, f"'{part}' AS part", "item", "value", rank_expr
    )

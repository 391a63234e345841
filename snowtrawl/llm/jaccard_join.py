"""Exact Jaccard self-join on documents' word n-grams, computed as a blocked sparse matrix product.

If A is the document by n-gram incidence matrix, A times its transpose holds all pairwise overlaps. The
rows of A, as reduced by ``incidence``, are partitioned so that similar rows tend to share a block. Each
task multiplies a tile of bounded size, accumulates the overlaps, and discards pairs below the minimum
overlap for their set sizes.

Most tiles are pruned by size and prefix filtering. Two blocks are compared only if their set sizes allow a
match and their rows' prefixes share a column. A row's prefix is its rarest ``slack + 1`` n-grams. Similar
rows always share a prefix column (Bayardo, Ma and Srikant, 2007), so no match is lost. Matching pairs stay
within their task, which emits only each row's match count and enough edges to preserve connected components.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, xxhash64

from snowtrawl.functions.columns import exprs
from snowtrawl.graph.components import label_components
from snowtrawl.llm.arrays import flatten_lists, row_numbers, spanning_forest
from snowtrawl.llm.incidence import BlockingConfig, SimilarityConfig, build_incidence
from snowtrawl.llm.sparse_product import SparseMatrix, multiply_transposed
from snowtrawl.llm.tasks import Columns, map_groups
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

_ROW = (
    "pattern",
    "n_shingles",
    "n_docs",
    "block",
    "cells.column AS columns",
    "cells.weight AS weights",
)


def jaccard_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    blocking: BlockingConfig = BlockingConfig(),
) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity, returning one row per input row.

    Words are split on ASCII whitespace, with A to Z lowercased. A text's shingle set holds its distinct
    runs of ``shingle_words`` words, or a single shingle of all its words if it has fewer. The columns are:

    * ``doc_id`` and ``n_shingles``, the size of the set;
    * ``component_id``: the lowest id in the document's connected component, including its own;
    * ``n_links``: the number of other rows that it matches. The threshold is inclusive.

    Texts are never truncated. A null or blank text has an empty set and matches nothing, not even another
    such text. Duplicate rows match each other, and different texts with the same id are compared separately.
    A component whose ids are all null has a null ``component_id``. Other columns are ignored regardless of
    name, and empty input produces empty output. N-grams and sets are identified by 64-bit hashes.
    """
    with ScratchDir(documents.sparkSession, "jaccard") as scratch:
        members, sets, rows = build_incidence(documents, similarity, blocking, scratch)
        matched_sets = _find_similar_sets(rows, similarity, blocking, scratch)
        set_results = sets.join(matched_sets, "set_id", "left").selectExpr(
            "set_id",
            "coalesce(component_id, first_id) AS component_id",
            "n_docs - 1 + coalesce(n_partners, 0) AS n_links",
        )
        joined = skew_join(members, set_results, "set_id", "left", spread_by=["doc_id"])
        result_exprs = (
            "coalesce(component_id, doc_id) AS component_id",
            "coalesce(n_links, 0) AS n_links",
        )
        return materialise(
            joined.selectExpr("doc_id", "n_shingles", *result_exprs), "jaccard-groups"
        )


def _find_similar_sets(
    rows: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return each set that matches another, with its ``component_id`` and the document count of its matches.

    Sets with the same size and cells, such as a template filled in with different names, have the same
    overlap with every other set. They are deduplicated into one *pattern* and multiplied once.
    """
    rows = rows.withColumn("pattern", xxhash64("n_shingles", "cells"))
    patterns = rows.groupBy("pattern", "n_shingles", "n_shared").agg(
        *exprs(
            "sum(n_docs) AS n_docs",
            "min(first_id) AS first_id",
            "first(cells) AS cells",
        )
    )
    patterns = scratch.keep(_with_prefix(patterns, similarity, blocking))
    tiles = _tiles(_assign_blocks(patterns, blocking), similarity, blocking, scratch)
    match_fn = partial(_match_tile, similarity.percent)
    edges = scratch.keep(
        map_groups(
            tiles,
            ["home", "strip"],
            match_fn,
            "source bigint, target bigint, n_met bigint",
        )
    )

    pattern_labels = _label_patterns(edges, scratch)
    is_clique = f"100 * n_shared >= {similarity.percent} * (2 * n_shingles - n_shared)"
    labelled = (
        patterns.selectExpr(
            "pattern", "first_id", "n_docs AS n_alike", f"{is_clique} AS is_clique"
        )
        .join(pattern_labels, "pattern", "left")
        .filter("is_clique OR n_met > 0")
        .withColumn("label", coalesce("label", "pattern"))
    )
    components = labelled.groupBy("label").agg(F.min("first_id").alias("component_id"))
    joined = skew_join(
        labelled.drop("first_id"), components, "label", spread_by=["pattern"]
    )
    return skew_join(
        rows.select("set_id", "n_docs", "pattern"),
        joined,
        "pattern",
        spread_by=["set_id"],
    ).selectExpr(
        "set_id",
        "component_id",
        "if(is_clique, n_alike - n_docs, 0) + coalesce(n_met, 0) AS n_partners",
    )


def _label_patterns(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each matched ``pattern`` with its matching document count across tiles and its component ``label``.

    Most components lie within one tile and are labelled by their lowest pattern. Only the few tile-local roots
    of components that span several tiles go through the connected components algorithm.
    """
    patterns = edges.groupBy(col("source").alias("pattern")).agg(
        *exprs(
            "sum(n_met) AS n_met", "min(target) AS id", "collect_set(target) AS targets"
        )
    )
    labels = label_components(
        patterns.selectExpr("id AS source", "explode(targets) AS target"), scratch
    )
    joined = skew_join(
        patterns.drop("targets"), labels, "id", "left", spread_by=["pattern"]
    )
    return joined.selectExpr("pattern", "n_met", "coalesce(label, id) AS label")


def _with_prefix(
    patterns: DataFrame, similarity: SimilarityConfig, blocking: BlockingConfig
) -> DataFrame:
    """Add each row's ``prefix`` columns, its ``load`` on a block, and its blocking key, ``leader``.

    The key is one of the most frequent prefix columns, chosen by hash, so candidate pairs tend to share it.
    """
    initial = "named_struct('length', 0, 'passed', n_shingles - n_shared)"
    merge = f"""named_struct('length', so_far.length + int(so_far.passed <= {similarity.slack}),
                            'passed', so_far.passed + cell.weight)"""
    blocking_key = "array_max(transform(prefix, cell -> struct(int(log(8, cell.frequency)), cell.column AS id))).id"
    return patterns.selectExpr(
        "*",
        f"slice(cells, 1, aggregate(cells, {initial}, (so_far, cell) -> {merge}).length) AS prefix",
    ).selectExpr(
        "* EXCEPT (prefix)",
        "prefix.column AS prefix",
        f"{blocking_key} AS leader",
        f"greatest(size(cells), {blocking.cells // blocking.rows}) AS load",
    )


def _assign_blocks(patterns: DataFrame, blocking: BlockingConfig) -> DataFrame:
    """Add each row's ``block``. Rows with the same blocking key are split into as many blocks as their load needs."""
    part_counts = patterns.groupBy("leader").agg(
        expr(f"ceil(sum(load) / {blocking.cells}) AS nr_parts")
    )
    joined = skew_join(
        patterns,
        part_counts.filter("nr_parts > 1"),
        "leader",
        "left",
        spread_by=["pattern"],
    )
    return joined.withColumn(
        "block", expr("xxhash64(leader, pmod(pattern, coalesce(nr_parts, 1)))")
    )


def _tiles(
    placed: DataFrame,
    similarity: SimilarityConfig,
    blocking: BlockingConfig,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the rows of each tile: a ``home`` block and a batch (``strip``) of the blocks to compare it with.

    The smaller block of a pair is replicated to the larger one's tile. A block with several rows is also self-joined.
    """
    placed = scratch.keep(placed.selectExpr(*_ROW, "prefix", "load"))
    size_bounds = "min(n_shingles) AS least, max(n_shingles) AS most"
    blocks = placed.groupBy("block").agg(
        *exprs(
            f"struct(sum(load) AS load, block, count(*) AS nr_rows, {size_bounds}) AS about",
            "array_distinct(flatten(collect_list(prefix))) AS prefix",
        )
    )
    left, right = (
        blocks.selectExpr("explode(prefix) AS column", f"about AS {side}")
        for side in ("home", "guest")
    )
    preceding_load = "sum(load) OVER (PARTITION BY home ORDER BY block) - load"
    block_pairs = scratch.keep(
        skew_join(right, left, "column", spread_by=["guest.block"])
        .filter("guest < home OR (guest = home AND home.nr_rows > 1)")
        .filter(
            f"100 * least(home.most, guest.most) >= {similarity.percent} * greatest(home.least, guest.least)"
        )
        .selectExpr("home.block AS home", "guest.block", "guest.load")
        .distinct()
        .selectExpr(
            "block",
            "home",
            f"({preceding_load}) DIV {blocking.cells} AS strip",
            "false AS is_home",
        )
    )
    left_assignments = block_pairs.selectExpr(
        "home AS block", "home", "strip", "true"
    ).distinct()
    return placed.drop("prefix", "load").join(
        block_pairs.union(left_assignments), "block"
    )


def _match_tile(percent: int, tile: pa.RecordBatch) -> Columns:
    """Return each matched pattern's matching document count and lowest connected pattern within a tile."""
    sides = left_rows, right_rows = tile.filter(tile["is_home"]), tile.filter(
        pc.invert(tile["is_home"])
    )
    (left_ids, right_ids), (left_sizes, right_sizes), (left_docs, right_docs) = (
        [side[name].to_numpy() for side in sides]
        for name in ("pattern", "n_shingles", "n_docs")
    )
    left, right = map(_to_sparse_matrix, sides)
    overlaps = multiply_transposed(
        left, right._replace(values=np.ones_like(right.values))
    )
    is_match = (100 + percent) * overlaps >= percent * (
        left_sizes[:, None] + right_sizes
    )
    is_match &= (right_rows["block"].to_numpy() != right_rows["home"].to_numpy()) | (
        right_ids < left_ids[:, None]
    )

    ids = np.concatenate([left_ids, right_ids])
    counts = np.concatenate([is_match @ right_docs, left_docs @ is_match])
    sources = ids[counts > 0].tolist()
    left_indices, right_indices = np.nonzero(is_match)
    roots = dict(
        spanning_forest(
            np.stack([left_ids[left_indices], right_ids[right_indices]])
        ).T.tolist()
    )
    return {
        "source": sources,
        "target": [roots.get(node, node) for node in sources],
        "n_met": counts[counts > 0],
    }


def _to_sparse_matrix(rows: pa.RecordBatch) -> SparseMatrix:
    columns, bounds = flatten_lists(rows["columns"])
    return SparseMatrix(
        len(rows),
        row_numbers(bounds),
        columns.to_numpy(),
        rows["weights"].flatten().to_numpy(),
    )

"""Parallel Louvain community detection (Blondel, Guillaume, Lambiotte and Lefebvre, 2008).

Every vertex starts as a singleton community. The algorithm alternates between moving single vertices
and whole communities to their best neighbour, so an early mistake can be undone, until modularity
stops improving. These moves cannot split two groups that have merged, so each community is then
reclustered on its induced subgraph, for as long as that helps. Finally, communities are split into
connected components, and neighbours are merged until no merge has a positive gain. That last step
guarantees two properties:

* every community is connected, because a connected part is only ever merged with its neighbours;
* modularity is at least that of the connected components, because merging all communities of a
  component would add up pairwise gains of which none is positive.

With ``total`` the sum of all degrees and a community's *volume* the sum of its members' degrees,
the gain from merging two communities is proportional to ``total * edges between them - volume * volume``.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from itertools import count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.graph.adjacency import Adjacency, symmetrize_edges
from snowtrawl.graph.blocks import BlockGraph
from snowtrawl.graph.components import label_components
from snowtrawl.graph.contraction import (
    join_edge_endpoints,
    resolve_final_labels,
    with_group_aggregates,
)
from snowtrawl.plans.scratch import ScratchDir, loop_scratch, materialise
from snowtrawl.plans.sizes import is_tiny
from snowtrawl.plans.skew import skew_join
from snowtrawl.session import temporary_settings

# Convergence tolerance: a smaller modularity gain does not count as an improvement.
MIN_GAIN = 1e-3
# If all vertices moved at once, neighbours would keep swapping labels.
MOVING_PERCENT = 70
# Use one core per MIN_BLOCK_EDGES edges. Once all cores are in use, blocks grow to about MAX_BLOCK_EDGES.
MIN_BLOCK_EDGES = 250_000
MAX_BLOCK_EDGES = 1_000_000

_LABELS = ("id", "label", "volume")


def communities(edges: DataFrame) -> DataFrame:
    """Return every non-isolated vertex with its community's id (the lowest member id) and size."""
    with loop_scratch(edges.sparkSession, "communities") as scratch:
        graph, total = scratch.count(
            symmetrize_edges(edges).selectExpr("*", "1L AS weight")
        )
        degrees = graph.groupBy("source").count()
        labels = scratch.keep(
            degrees.selectExpr("source AS id", "source AS label", "count AS volume")
        )
        labels = _LocalMoveOptimizer(total, scratch).optimise(
            scratch.keep(_contract(graph, labels, total)), labels
        )
        levels = _merge_communities(
            graph,
            _split_disconnected_communities(graph, labels, scratch),
            total,
            scratch,
        )
        members = materialise(resolve_final_labels(levels, scratch), "members")
    return with_group_aggregates(
        members, "min(id) AS community_id", "count(*) AS community_size"
    )


class _CommunityAssignment(NamedTuple):
    """(id, label, volume) rows, their modularity up to a constant, and the gain from the latest moves."""

    labels: DataFrame
    score: float
    gain: float


class _LocalMoveOptimizer:
    """Optimises modularity by moving vertices between communities, on graphs built by ``_contract``."""

    def __init__(self, total: int, scratch: ScratchDir):
        self._total = total
        self._scratch = scratch
        self._seeds = count()

    def optimise(self, graph: DataFrame, singles: DataFrame) -> DataFrame:
        """Return the best labels found, starting from the singleton communities in ``singles``."""
        with _prepare_graph(graph, singles) as edges:
            best = self._take_turns(graph, edges, self._move(edges, singles))
            while True:
                with _prepare_graph(
                    self._scratch.keep(_get_intra_community_edges(graph, best.labels)),
                    singles,
                ) as intra_edges:
                    refined = self._take_turns(
                        graph, edges, self._move(intra_edges, singles)
                    )
                if refined.score <= best.score + MIN_GAIN:
                    return max(
                        best, refined, key=lambda assignment: assignment.score
                    ).labels
                best = refined

    def _take_turns(
        self,
        graph: DataFrame,
        edges: Adjacency | BlockGraph,
        assignment: _CommunityAssignment,
    ) -> _CommunityAssignment:
        while True:
            labels = assignment.labels
            supernodes = (
                labels.groupBy("label")
                .agg(expr("sum(volume) AS volume"))
                .withColumn("id", col("label"))
            )
            supernodes = self._scratch.keep(supernodes)
            with _prepare_graph(
                self._scratch.keep(_contract(graph, labels, self._total)), supernodes
            ) as contracted_graph:
                merged = self._move(contracted_graph, supernodes)
            label_mapping = merged.labels.selectExpr("id AS label", "label AS host")
            new_labels = skew_join(
                labels, label_mapping, "label", spread_by=["id"]
            ).selectExpr("id", "host AS label", "volume")
            assignment = self._move(edges, self._scratch.keep(new_labels))
            if merged.gain + assignment.gain <= MIN_GAIN:
                return assignment

    def _move(
        self, graph: Adjacency | BlockGraph, labels: DataFrame
    ) -> _CommunityAssignment:
        """Run sweeps and return the best assignment. Both graph representations give the same result."""
        if isinstance(graph, Adjacency):
            best = self._climb(
                labels,
                lambda state: self._sweep(graph, state.select(*_LABELS)),
                self._scratch,
            )
            return best._replace(labels=best.labels.select(*_LABELS))
        spark = labels.sparkSession
        # Blocks already fix the partitioning, so AQE would only split each sweep into several jobs.
        with temporary_settings(
            spark, {"spark.sql.adaptive.enabled": "false"}
        ), ScratchDir(spark, "letters") as scratch:
            best = self._climb(
                scratch.keep(graph.announce(labels)),
                lambda messages: graph.sweep(
                    messages, self._total, next(self._seeds), MOVING_PERCENT
                ),
                scratch,
            )
            return best._replace(
                labels=(
                    self._scratch.keep(graph.labels(best.labels))
                    if best.gain
                    else labels
                )
            )

    def _climb(
        self,
        labels: DataFrame,
        sweep: Callable[[DataFrame], DataFrame],
        scratch: ScratchDir,
    ) -> _CommunityAssignment:
        """Sweep until modularity fails to improve twice in a row, and return the best assignment seen."""
        best_labels = labels
        scores = []
        nr_stalled_sweeps = 0
        while nr_stalled_sweeps < 2:
            new_labels, metrics = scratch.measure(
                sweep(labels),
                "sum(CAST(fit AS decimal(38, 0))) AS fit",
                "any(would_move) AS would_move",
            )
            score = float(metrics["fit"] or 0) / max(self._total, 1) ** 2
            best_score = max(scores, default=-math.inf)
            scores.append(score)
            best_labels = labels if score > best_score else best_labels
            nr_stalled_sweeps = (
                0 if score > best_score + MIN_GAIN else nr_stalled_sweeps + 1
            )
            labels = new_labels
            if not metrics["would_move"]:
                break
        return _CommunityAssignment(best_labels, max(scores), max(scores) - scores[0])

    def _sweep(self, graph: Adjacency, labels: DataFrame) -> DataFrame:
        """Return new labels and each vertex's ``fit`` to its old label. Fits sum to modularity, up to a constant."""
        seed = next(self._seeds)
        current_labels = _with_label_volume(labels)
        neighbour_labels = graph.follow(current_labels.drop("volume")).selectExpr(
            "id",
            "target_volume AS volume",
            "label",
            "label_volume",
            "weight",
            "false AS is_own",
        )
        fit_expr = f"double(weight) * {self._total} - double(volume) * (label_volume - if(is_own, volume, 0))"
        candidates = neighbour_labels.unionByName(
            with_exprs(current_labels, weight="0L", is_own="true")
        )
        scored_candidates = (
            (candidates.coalesce(1) if is_tiny(candidates) else candidates)
            .groupBy("id", "volume", "label", "label_volume")
            .agg(*exprs("sum(weight) AS weight", "any(is_own) AS is_own"))
            .withColumn("fit", expr(fit_expr))
        )
        best_moves = scored_candidates.groupBy("id", "volume").agg(
            *exprs(
                f"max(struct(fit, is_own, xxhash64(id, label, '{seed}'), label)).label AS wanted",
                "max(if(is_own, label, NULL)) AS label",
                "max(if(is_own, fit, NULL)) AS fit",
            )
        )
        is_sampled = f"pmod(xxhash64(id, '{seed}'), 100) < {MOVING_PERCENT}"
        return with_exprs(
            best_moves,
            label=f"if({is_sampled}, wanted, label)",
            would_move="wanted <> label",
        )


def _prepare_graph(graph: DataFrame, vertices: DataFrame) -> Adjacency | BlockGraph:
    """Build the most efficient representation for sweeping a materialised graph.

    Use blocks unless the graph needs no shuffle, has non-bigint ids, or has a hub whose edges must be spread over tasks.
    """
    if (is_tiny(graph) and is_tiny(vertices)) or dict(vertices.dtypes)[
        "id"
    ] != "bigint":
        return Adjacency(graph)
    degrees = vertices.select("id").union(graph.select("target")).groupBy("id").count()
    nr_edges, max_degree = degrees.selectExpr("sum(count)", "max(count)").first()
    if not nr_edges or max_degree > MAX_BLOCK_EDGES:
        return Adjacency(graph)
    parallelism = min(
        nr_edges / MIN_BLOCK_EDGES, graph.sparkSession.sparkContext.defaultParallelism
    )
    return BlockGraph(
        graph, vertices, math.ceil(max(parallelism, nr_edges / MAX_BLOCK_EDGES))
    )


def _with_label_volume(labels: DataFrame) -> DataFrame:
    if is_tiny(labels):
        return labels.selectExpr(
            "*", "sum(volume) OVER (PARTITION BY label) AS label_volume"
        )
    volumes = labels.groupBy("label").agg(expr("sum(volume) AS label_volume"))
    return skew_join(labels, volumes, "label", spread_by=["id"])


def _get_intra_community_edges(graph: DataFrame, labels: DataFrame) -> DataFrame:
    return (
        join_edge_endpoints(graph, labels)
        .filter("at_source.label = at_target.label")
        .select(*graph.columns)
    )


def _split_disconnected_communities(
    graph: DataFrame, labels: DataFrame, scratch: ScratchDir
) -> DataFrame:
    components = labels.drop("label").join(
        label_components(_get_intra_community_edges(graph, labels), scratch),
        "id",
        "left",
    )
    return scratch.keep(with_exprs(components, label="coalesce(label, id)"))


def _merge_communities(
    graph: DataFrame, labels: DataFrame, total: int, scratch: ScratchDir
) -> list[DataFrame]:
    """Merge communities until no gain remains. Return the labels of each level, starting with the input."""
    levels = [labels]
    while True:
        graph, metrics = scratch.measure(
            _contract(graph, levels[-1], total), "any(gain > 0) AS gains"
        )
        if not metrics["gains"]:
            return levels
        levels.append(scratch.keep(_choose_merges(graph, seed=len(levels))))


def _contract(graph: DataFrame, labels: DataFrame, total: int) -> DataFrame:
    """Return the inter-community edges with their weight, endpoint volumes and merge gain."""
    vertex_communities = _with_label_volume(labels).selectExpr(
        "id", "label", "label_volume AS volume"
    )
    return (
        join_edge_endpoints(graph, vertex_communities)
        .filter("at_source.label <> at_target.label")
        .groupBy(
            *exprs(
                "at_source.label AS source",
                "at_target.label AS target",
                "at_source.volume AS volume",
                "at_target.volume AS target_volume",
            )
        )
        .agg(expr("sum(weight) AS weight"))
        .selectExpr(
            "*", f"double(weight) * {total} - double(volume) * target_volume AS gain"
        )
    )


def _choose_merges(graph: DataFrame, seed: int) -> DataFrame:
    """Return (id, label, volume) for each community, where the label is the community it merges into.

    A community proposes to merge into its best neighbour if that one is larger, and can be accepted
    only if the neighbour does not move. Each merge lowers the gain of the next, so proposals are
    ordered by hash and accepted while their gain covers the volume expected ahead of them. The
    first is always accepted, which guarantees progress at every level.
    """

    def uniform_hash(*columns: str) -> str:
        return f"(0.5 + xxhash64({', '.join(columns)}, '{seed}') / pow(2, 64))"

    # Gains are integers, so the fraction only breaks ties, and does so identically at both endpoints.
    score_expr = f"gain + {uniform_hash('least(source, target)', 'greatest(source, target)')} / 2"
    best_neighbours = graph.groupBy("source", "volume").agg(
        expr(f"max(struct({score_expr}, target, target_volume, gain)) AS best")
    )
    is_smaller = f"(volume, {uniform_hash('source')}, source) < (best.target_volume, {uniform_hash('best.target')}, best.target)"
    proposals = best_neighbours.selectExpr(
        "source AS id",
        "volume",
        "best.gain",
        f"if(best.gain > 0 AND {is_smaller}, best.target, source) AS host",
        f"{uniform_hash('source')} AS ticket",
    )
    target_stats = proposals.groupBy("host").agg(
        *exprs(
            "any(id = host) AS stays",
            "sum(if(id = host, 0, volume)) AS queue_volume",
            "min(if(id = host, NULL, ticket)) AS first_ticket",
        )
    )
    expected_volume_ahead = "ticket * (queue_volume - volume)"
    is_accepted = (
        f"stays AND (ticket = first_ticket OR gain > volume * {expected_volume_ahead})"
    )
    return skew_join(proposals, target_stats, "host", spread_by=["id"]).selectExpr(
        "id", f"if({is_accepted}, host, id) AS label", "volume"
    )

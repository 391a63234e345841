"""Incremental shortest paths on a growing graph (Ramalingam and Reps, 1996)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from snowtrawl.functions.columns import exprs
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join


def relax_distances(
    vertices: DataFrame,
    edges: DataFrame,
    changed_vertices: DataFrame,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the ``id`` and new ``distance`` of each vertex that has a shorter path through a changed vertex.

    Each iteration relaxes only the outgoing edges of vertices updated by the previous one, so the work
    scales with the affected subgraph rather than the whole graph. The result is backed by ``scratch``.

    Args:
        vertices: One row per ``id`` with its ``distance``, or null if unreached. Paths use only these vertices.
        edges: ``source``, ``target`` and a non-negative ``length``. Duplicates are allowed.
        changed_vertices: The subset of ``vertices`` whose outgoing edges may reduce a target's distance.
    """
    with ScratchDir(vertices.sparkSession, "waves") as updates_scratch:
        updates, known_distances = (
            changed_vertices.filter("distance IS NOT NULL"),
            vertices,
        )
        while True:
            sources = updates.selectExpr("id AS source", "distance")
            outgoing_edges = skew_join(
                prune_to_keys(edges, "source", sources),
                sources,
                "source",
                spread_by=["target"],
            )
            candidates = outgoing_edges.groupBy(col("target").alias("id")).agg(
                expr("min(distance + length) AS offer")
            )
            candidates = scratch.keep(candidates)
            grouped = (
                prune_to_keys(known_distances, "id", candidates)
                .join(candidates, "id")
                .groupBy("id")
            )
            min_distances = grouped.agg(
                *exprs("min(offer) AS distance", "min(distance) AS before")
            )
            updates, nr_updates = updates_scratch.count(
                min_distances.filter("before IS NULL OR distance < before").drop(
                    "before"
                )
            )
            all_updates = updates_scratch.read_all(like=updates)
            if not nr_updates:
                return scratch.keep(
                    all_updates.groupBy("id").agg(F.min("distance").alias("distance"))
                )
            known_distances = vertices.unionByName(all_updates)

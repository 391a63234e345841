"""Shortest distances from a set of seeds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import exprs
from snowtrawl.graph.adjacency import Adjacency, simplify_edges
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.sizes import is_small


def breadth_first_search(
    seeds: DataFrame, edges: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Every ``id`` reachable from the seeds, with its ``hops`` and its lowest ``nearest_seed``.

    Each vertex is expanded once, and the search ends only when a hop finds nothing new.

    Args:
        per: Seed columns that name separate searches, which all advance in the same jobs.
    """
    key = [*per, "id"]
    levels = ScratchDir(seeds.sparkSession, "levels")
    with ScratchDir(seeds.sparkSession, "edges") as scratch, Adjacency(
        scratch.keep(simplify_edges(edges))
    ) as graph:
        level, size = levels.count(
            seeds.selectExpr(*key, "0 AS hops", "id AS nearest_seed")
        )
        hops = 0
        while size:
            hops += 1
            arrivals = graph.follow(level).selectExpr(
                *key, "hops + 1 AS hops", "nearest_seed"
            )
            visited = levels.read_all(level)
            if not is_small(visited):
                # Late hops reach few vertices, and then need not shuffle all that were visited.
                arrivals = scratch.keep(_aggregate_nearest_seed(arrivals, key))
                visited = prune_to_keys(visited, "id", arrivals)
            # Vertices seen before take part with their smaller hop count, and so drop out.
            level, size = levels.count(
                _aggregate_nearest_seed(arrivals.union(visited), key).filter(
                    f"hops = {hops}"
                )
            )
    return levels.read_all(level)


def _aggregate_nearest_seed(reached: DataFrame, key: Sequence[str]) -> DataFrame:
    return reached.groupBy(*key).agg(
        *exprs("min(hops) AS hops", "min(nearest_seed) AS nearest_seed")
    )

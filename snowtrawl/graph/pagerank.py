"""PageRank.

An iteration propagates rank along the edges and then adds the same amount to every vertex: the
teleport term plus the mass redistributed from dangling vertices. That amount needs a global
sum, which would force a separate action and a join with all vertices in every iteration.

The iteration is linear, though. Let *mass vector* ``k`` be what is left of unit mass on every vertex
after ``k`` damped steps. The result is the sum of these vectors, each scaled by the amount that was
added ``k`` iterations before the end, and those amounts follow from the vectors' totals. So each step
is one join and one aggregation, and on a small graph several steps share a query plan.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import union_all
from snowtrawl.graph.adjacency import Adjacency, simplify_edges
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

STEPS_PER_PLAN = 5


def pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each vertex's ``in_degree`` and its ``rank`` after a fixed number of iterations from a
    uniform distribution. Self-loops and duplicate edges are ignored."""
    spark = edges.sparkSession
    with ScratchDir(spark, "edges") as scratch, ScratchDir(
        spark, "waves"
    ) as mass_scratch:
        simple_edges = scratch.keep(simplify_edges(edges))
        transition_weights = simple_edges.groupBy("source").agg(
            expr(f"{damping}D / count(*) AS share")
        )
        weighted_edges = scratch.keep(
            skew_join(simple_edges, transition_weights, "source", spread_by=["target"])
        )
        vertices = simple_edges.selectExpr(
            "explode(array(source, target)) AS id"
        ).distinct()
        with Adjacency(weighted_edges) as graph:
            mass_vectors = _propagate_mass(vertices, graph, iterations, mass_scratch)

        scales = _compute_scale_factors(
            dict(mass_vectors.groupBy("step").sum("mass").collect()), iterations
        )
        scale_expr = f"array({', '.join(f'{scale!r}D' for scale in scales)})[step]"
        ranks = mass_vectors.groupBy("id").agg(
            expr(f"sum(mass * {scale_expr}) AS rank")
        )
        in_degrees = simple_edges.groupBy(expr("target AS id")).agg(
            expr("count(*) AS in_degree")
        )
        return materialise(
            ranks.join(in_degrees, "id", "left").fillna({"in_degree": 0}), "ranks"
        )


def _propagate_mass(
    vertices: DataFrame, graph: Adjacency, nr_steps: int, scratch: ScratchDir
) -> DataFrame:
    """Return (id, mass, step) rows for all steps, starting from unit mass on every vertex at step 0."""
    mass = scratch.keep(vertices.selectExpr("id", "1D AS mass", "0 AS step"))
    # Batching steps into one plan relies on exchange reuse, which Spark does not apply above a cached relation.
    batch_size = 1 if graph.is_cached else STEPS_PER_PLAN
    for completed_steps in range(0, nr_steps, batch_size):
        last_step = min(completed_steps + batch_size, nr_steps)
        step_results = []
        for step in range(completed_steps + 1, last_step + 1):
            mass = (
                graph.follow(mass).groupBy("id").agg(expr("sum(mass * share) AS mass"))
            )
            # The next join implies this filter. Making it explicit lets both consumers reuse one shuffle.
            mass = mass.filter("id IS NOT NULL")
            step_results.append(mass.selectExpr("*", f"{step} AS step"))
        mass = scratch.keep(union_all(*step_results)).filter(f"step = {last_step}")
    return scratch.read_all(mass)


def _compute_scale_factors(
    mass_by_step: Mapping[int, float], iterations: int
) -> list[float]:
    """Return each mass vector's scale factor. An iteration adds uniform mass to bring the total back to 1."""
    scales: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            scale * mass_by_step.get(step, 0.0)
            for step, scale in enumerate(scales, start=1)
        )
        scales.insert(0, (1 - propagated_mass) / mass_by_step.get(0, 1.0))
    return scales

"""Connected components by randomised contraction (Boegeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from snowtrawl.graph.adjacency import symmetrize_edges, simplify_edges
from snowtrawl.graph.contraction import (
    join_edge_endpoints,
    resolve_final_labels,
    with_group_aggregates,
)
from snowtrawl.plans.scratch import ScratchDir, materialise


def label_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return an (id, label) row for each non-isolated vertex, with one label per connected component.

    Every vertex is labelled with the lowest-hashing id among itself and its neighbours, using a new
    hash seed at each level. Vertices with the same label are contracted, so the graph shrinks by a
    constant factor in expectation: the number of levels is logarithmic even for long chains.
    """
    graph = scratch.keep(symmetrize_edges(edges))
    levels: list[DataFrame] = []
    while True:
        source_hash, target_hash = (
            f"xxhash64({endpoint}, '{len(levels)}')"
            for endpoint in ("source", "target")
        )
        label_expr = f"if({source_hash} < min({target_hash}), source, min_by(target, {target_hash})) AS label"
        labels = scratch.keep(
            graph.groupBy("source").agg(expr(label_expr)).toDF("id", "label")
        )
        levels.append(labels)
        contracted_edges = join_edge_endpoints(graph, labels).selectExpr(
            "at_source.label AS source", "at_target.label AS target"
        )
        graph, nr_edges = scratch.count(simplify_edges(contracted_edges))
        if not nr_edges:
            return resolve_final_labels(levels, scratch)


def channel_components(frontier: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the component of every frontier channel and edge endpoint, and whether it contains a core channel."""
    endpoints = edges.selectExpr(
        "explode(array(source, target)) AS id", "false AS is_core"
    )
    vertices = (
        endpoints.union(frontier.selectExpr("id", "distance_from_core <=> 0"))
        .groupBy("id")
        .agg(expr("any(is_core) AS is_core"))
    )
    with ScratchDir(edges.sparkSession, "components") as scratch:
        labelled = vertices.join(label_components(edges, scratch), "id", "left")
        members = materialise(
            labelled.withColumn("label", coalesce("label", "id")), "members"
        )
    return with_group_aggregates(
        members,
        "min(id) AS component_id",
        "count(*) AS component_size",
        "any(is_core) AS has_core",
    )

"""Helpers for multilevel graph contraction."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import exprs
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import find_hot_keys, skew_join

# Number of contraction levels joined in one query plan before the result is materialised.
LEVELS_PER_PLAN = 6


def join_edge_endpoints(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Add the structs ``at_source`` and ``at_target`` to edges that are stored in both directions.

    Args:
        vertices: One row per ``id``; the whole row becomes the struct.
    """
    hot_keys = find_hot_keys(edges, ["source"])
    for endpoint, other_endpoint in (("source", "target"), ("target", "source")):
        vertex_attrs = vertices.selectExpr(
            f"id AS {endpoint}", f"struct(*) AS at_{endpoint}"
        )
        edges = skew_join(
            edges, vertex_attrs, endpoint, spread_by=[other_endpoint], hot=hot_keys
        )
    return edges


def resolve_final_labels(levels: Sequence[DataFrame], scratch: ScratchDir) -> DataFrame:
    """Resolve labels through successive (id, label) mappings; a label absent from the next level is final.

    The mappings are composed in reverse order, so the largest one is joined only once.
    """
    labels = levels[-1].select("id", "label")
    for depth, level in enumerate(reversed(levels[:-1]), start=1):
        label_mapping = labels.selectExpr("id AS label", "label AS later_label")
        joined = skew_join(level, label_mapping, "label", "left", spread_by=["id"])
        labels = joined.selectExpr("id", "coalesce(later_label, label) AS label")
        if depth % LEVELS_PER_PLAN == 0:
            labels = scratch.keep(labels)
    return labels


def with_group_aggregates(members: DataFrame, *aggregates: str) -> DataFrame:
    """Return each ``id`` with aggregates over its ``label`` group, using a skew join to handle large groups."""
    group_stats = members.groupBy("label").agg(*exprs(*aggregates))
    return skew_join(
        members.select("id", "label"), group_stats, "label", spread_by=["id"]
    ).drop("label")

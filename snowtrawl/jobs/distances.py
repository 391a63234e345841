"""Propagate shorter distances to channels downstream of those already collected.

Profiling and collection propagate a distance by only one hop, using the source's distance at that time. If a
shorter path from the core to the source is found later, downstream distances become stale and the result
depends on crawl order. After this job, no stored edge can be relaxed further.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame

from snowtrawl.functions.columns import union_all, with_exprs
from snowtrawl.graph.shortest_paths import relax_distances
from snowtrawl.operators.edges import forward_pairs
from snowtrawl.operators.frontier import recompute_priority
from snowtrawl.plans.pruning import prune_to_keys, filter_by_keys
from snowtrawl.plans.skew import skew_join
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import (
    COUNTED_RECOMMENDATIONS,
    FORWARD_EDGES,
    FRONTIER,
    FRONTIER_CHANGES,
    NESTED_CHANNELS,
    URL_EDGES,
)

SHORTENED_DISTANCES = Table(
    "shortened_distances",
    {"id": "bigint", "old_distance": "int", "distance_from_core": "int"},
)

# Checkpoint that records the last propagated part of the frontier change log.
PROGRESS_DOCUMENT = "distance_progress"


def update_distances(workspace: Workspace, priority: Column | None = None) -> DataFrame:
    """Relax distances over the stored edges, recompute the updated channels' priorities and return those channels.

    The first call on a store starts from all channels; later calls start from those changed since the checkpoint.
    """
    store = workspace.store
    checkpoint = store.read_document(PROGRESS_DOCUMENT)
    new_parts = store.additions(FRONTIER_CHANGES, after=checkpoint)
    if checkpoint is not None and not new_parts:
        return SHORTENED_DISTANCES.empty(workspace.spark)

    frontier_df = workspace.state(FRONTIER)
    edges_df = read_stored_edges(workspace)
    vertices_df = frontier_df.selectExpr("id", "distance_from_core AS distance")
    with store.begin("distances") as run:
        active_df = vertices_df
        if checkpoint is not None:
            active_df = filter_by_keys(
                vertices_df,
                "id",
                _include_predecessors(
                    run, store.load(FRONTIER_CHANGES, new_parts), edges_df
                ),
            )
        relaxed_df = relax_distances(
            vertices_df, edges_df, run.scratch.keep(active_df), run.scratch
        )
        updates_df = prune_to_keys(frontier_df, "id", relaxed_df).join(relaxed_df, "id")
        updates_df = with_exprs(
            updates_df, old_distance="distance_from_core", distance_from_core="distance"
        )
        run.append(SHORTENED_DISTANCES, updates_df)
        run.upsert(
            FRONTIER,
            recompute_priority(updates_df, "true", priority),
            base=workspace.initial_state(FRONTIER),
        )
        run.put_document(PROGRESS_DOCUMENT, max(new_parts, default=""))
        return run.written(SHORTENED_DISTANCES)


def read_stored_edges(workspace: Workspace) -> DataFrame:
    """Return forward, resolved link and recommendation edges (``length`` 1) and linked chat edges (``length`` 0)."""
    unit_edges_df = union_all(
        forward_pairs(workspace.state(FORWARD_EDGES)),
        forward_pairs(workspace.state(URL_EDGES)),
        workspace.store.read(COUNTED_RECOMMENDATIONS).toDF("source", "target"),
    )
    chat_edges_df = workspace.store.read(NESTED_CHANNELS).selectExpr(
        "channel_id", "explode(chats.id)", "0"
    )
    return (
        unit_edges_df.selectExpr("*", "1 AS length")
        .union(chat_edges_df)
        .filter("source <> target")
    )


def _include_predecessors(
    run: Run, changes_df: DataFrame, edges_df: DataFrame
) -> DataFrame:
    """Return the ids of changed channels and their predecessors, as an edge may predate its target's frontier row."""
    ids_df = run.scratch.keep(changes_df.selectExpr("id AS target").distinct())
    inbound_df = skew_join(
        prune_to_keys(edges_df, "target", ids_df),
        ids_df,
        "target",
        "left_semi",
        spread_by=["source"],
    )
    return run.scratch.keep(
        inbound_df.selectExpr("source AS id").union(ids_df).distinct()
    )

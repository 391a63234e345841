"""Discover channels by breadth-first search (BFS) over recommendations, starting from unqueried channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from snowtrawl.functions.columns import exprs
from snowtrawl.graph.adjacency import Adjacency
from snowtrawl.operators.frontier import build_discovery_events
from snowtrawl.operators.snapshots import latest_snapshots
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import COUNTED_RECOMMENDATIONS, FETCHES, FRONTIER, OUTBOX

_WAVE_COLUMNS = {
    "id": "bigint",
    "round_nr": "int",
    "access_hash": "bigint",
    "distance_from_core": "int",
}
DISCOVERED = Table(
    "discovered_channels", {**_WAVE_COLUMNS, "nr_recommending_channels": "int"}
)
UNREACHABLE = Table(
    "recommended_without_hash", {"id": "bigint", "nr_recommending_channels": "int"}
)


def discover_by_recommendation(
    workspace: Workspace, owner: str, name: str
) -> DataFrame:
    """Traverse recommendations until no new channels are found, and return the discovered channels.

    BFS level 0 holds the frontier's unqueried channels; each later level holds the unknown channels that
    the previous level recommends with an access hash. Channels with no access hash in any recommendation
    cannot be fetched and are stored separately. Each level is committed, so restarting with the same
    ``name`` resumes after the last committed level.
    """
    store = workspace.store
    if not store.has_run(name):
        edges_df = _extract_recommendations(workspace.landed.read(FETCHES))
        with ScratchDir(workspace.spark, "recommendations") as scratch, Adjacency(
            scratch.keep(edges_df)
        ) as graph:
            frontier_df = workspace.state(FRONTIER)
            unqueried_df = frontier_df.filter(
                "channel_last_queried_at IS NULL"
            ).selectExpr("id", "coalesce(distance_from_core, 0) AS distance_from_core")
            discovered_df = _expand_frontier(workspace, graph, unqueried_df, name)
            traversed_df = graph.follow(
                unqueried_df.select("id").union(discovered_df.select("id"))
            )
            with store.begin(name) as run:
                _insert(run, workspace, discovered_df, traversed_df, owner)
    return store.read_run(DISCOVERED, name)


def _extract_recommendations(fetches_df: DataFrame) -> DataFrame:
    recommended_df = latest_snapshots(fetches_df, "recommended").selectExpr(
        "channel_id", "inline(recommended)"
    )
    grouped_edges = recommended_df.filter("id IS NOT NULL").groupBy(
        *exprs("channel_id AS source", "id AS target")
    )
    return grouped_edges.agg(expr("min(access_hash) AS access_hash"))


def _expand_frontier(
    workspace: Workspace, graph: Adjacency, unqueried_df: DataFrame, name: str
) -> DataFrame:
    """Commit BFS levels until one is empty, and return the channels from all committed levels."""
    store = workspace.store
    levels_table = Table(f"discovery_waves/{name}", _WAVE_COLUMNS)
    existing_ids_df = workspace.state(FRONTIER).select("id")
    checkpoint_name = f"discovery_progress/{name}"
    level_sizes = store.read_document(checkpoint_name) or []
    while 0 not in level_sizes:
        level = len(level_sizes) + 1
        previous_df = (
            store.read_run(levels_table, f"{name}-{level - 1}")
            if level_sizes
            else unqueried_df
        )
        level_df = (
            graph.follow(previous_df.select("id", "distance_from_core"))
            .groupBy("id")
            .agg(
                *exprs(
                    f"{level} AS round_nr",
                    "min(distance_from_core) + 1 AS distance_from_core",
                    "min(access_hash) AS access_hash",
                )
            )
            .filter("access_hash IS NOT NULL")
            .join(
                existing_ids_df.union(store.read(levels_table).select("id")),
                "id",
                "left_anti",
            )
        )
        with store.begin(f"{name}-{level}") as run:
            level_sizes.append(run.append_and_count(levels_table, level_df))
            run.put_document(checkpoint_name, level_sizes)
    return store.read(levels_table)


def _insert(
    run: Run,
    workspace: Workspace,
    discovered_df: DataFrame,
    traversed_df: DataFrame,
    owner: str,
) -> None:
    """Insert discovered channels into the frontier with their recommender counts, and emit discovery events."""
    frontier_df = workspace.state(FRONTIER)
    inbound_df = skew_join(
        traversed_df,
        discovered_df.select("id"),
        "id",
        "left_semi",
        spread_by=["source"],
    )
    run.append(
        COUNTED_RECOMMENDATIONS, inbound_df.withColumnRenamed("source", "source_id")
    )
    counts_df = traversed_df.groupBy("id").agg(
        expr("count(*) AS nr_recommending_channels")
    )
    run.append(DISCOVERED, discovered_df.join(counts_df, "id"))
    run.append(
        UNREACHABLE,
        counts_df.join(
            frontier_df.select("id").union(discovered_df.select("id")),
            "id",
            "left_anti",
        ),
    )
    # Another job may have inserted some of these channels between an interruption and the restart.
    new_channels_df = run.written(DISCOVERED).join(frontier_df, "id", "left_anti")
    inserts_df = FRONTIER.conform(new_channels_df.withColumn("data_owner", lit(owner)))
    run.upsert(FRONTIER, inserts_df, base=workspace.initial_state(FRONTIER))
    run.append(OUTBOX, build_discovery_events(inserts_df))

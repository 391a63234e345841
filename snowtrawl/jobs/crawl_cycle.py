"""Orchestrate a full crawl: search, schedule, then profile and collect until no work remains."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.text import LINK_HOST
from snowtrawl.jobs.channel_profile import ATTEMPTS, ChannelProfiler
from snowtrawl.jobs.distances import update_distances
from snowtrawl.jobs.keyword_search import search_keywords
from snowtrawl.jobs.message_collection import OUTCOMES, MessageCollector
from snowtrawl.jobs.requery import schedule_requeries
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER


def crawl(
    workspace: Workspace,
    vault: Vault,
    owner: str,
    as_of: datetime,
    priority: Column | None = None,
    link_host: str = LINK_HOST,
) -> None:
    """Run the four jobs over shared state until no channels are left to profile or collect.

    The next step depends only on persisted state, so repeating the call resumes an interrupted crawl.
    The loop terminates because each channel is profiled and collected at most once per ``as_of``. Distances
    are then relaxed to convergence, so that neither they nor the priorities depend on discovery order.
    """
    search_keywords(workspace, owner, as_of)
    schedule_requeries(workspace, as_of)
    profiler = ChannelProfiler(
        workspace, vault, owner, as_of, priority, exhaustive=True
    )
    collector = MessageCollector(workspace, vault, owner, as_of, priority, link_host)
    profiler.run()
    while True:
        run_count = len(workspace.store.runs())
        profiler.run_if_waiting(f"profile-{run_count}")
        # Profiling leaves no pending channels, so only collection can discover more.
        if not collector.run_if_due(f"collect-{run_count}"):
            break
    update_distances(workspace, priority)


def crawl_status(workspace: Workspace) -> DataFrame:
    """Return every known channel with its latest profile outcome, collected message count and progress."""
    attempts_by_id = workspace.store.read(ATTEMPTS).groupBy("id")
    outcomes_by_id = workspace.store.read(OUTCOMES).groupBy("id")
    initial_channels_df = workspace.initial_state(FRONTIER).selectExpr(
        "id", "true AS was_known"
    )
    return (
        workspace.state(FRONTIER)
        .join(initial_channels_df, "id", "left")
        .join(
            attempts_by_id.agg(
                expr("max_by(outcome, attempted_at) AS profile_outcome")
            ),
            "id",
            "left",
        )
        .join(
            outcomes_by_id.agg(expr("sum(nr_ordinary + nr_service) AS nr_collected")),
            "id",
            "left",
        )
        .selectExpr(
            "id",
            "was_known IS NULL AS is_new",
            "profile_outcome",
            "coalesce(nr_collected, 0) AS nr_collected",
            "last_queried_message_id",
            "messages_last_queried_at",
            "language_code",
            "nr_forwarding_channels",
            "nr_recommending_channels",
            "nr_linking_channels",
            "distance_from_core",
            "collection_priority",
        )
    )

"""Incrementally collect new messages from all due channels."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame

from snowtrawl.functions.columns import exprs, flatten, with_exprs
from snowtrawl.functions.pseudonyms import JsonIdentifiers
from snowtrawl.functions.text import LINK_HOST
from snowtrawl.functions.time import sql_timestamp, run_name
from snowtrawl.jobs import graph_updates
from snowtrawl.jobs.message_backlog import read_pending_messages
from snowtrawl.operators import incremental, privacy
from snowtrawl.operators.edges import extract_message_targets
from snowtrawl.operators.frontier import (
    upsert_candidates,
    get_forward_discoveries,
    get_link_discoveries,
)
from snowtrawl.operators.messages import (
    extract_page_occurrences,
    split_messages,
    aggregate_web_pages,
)
from snowtrawl.operators.resolution import filter_open_channels
from snowtrawl.operators.scheduling import dequeue, due_channels, within_budget
from snowtrawl.operators.snapshots import (
    OWN_CHAT,
    filter_fetches_by_channel,
    latest_snapshots,
)
from snowtrawl.plans.pruning import prune_to_keys, filter_by_keys
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import (
    DIRECTORY,
    FETCHES,
    FRONTIER,
    MESSAGE_TABLES,
    PAGE_SIGHTINGS,
    QUERY_LOG,
    QUEUE,
    UPDATED_FORWARD_EDGES,
    UPDATED_URL_EDGES,
    WEB_PAGES,
    MessageTables,
)

OUTCOMES = Table(
    "collection_outcomes",
    {
        "id": "bigint",
        "outcome": "string",
        "reject_reason": "string",
        "nr_ordinary": "bigint",
        "nr_service": "bigint",
        "nr_forward_targets": "bigint",
        "last_id": "bigint",
        "until": "timestamp",
    },
)


def write_messages(
    run: Run, messages_df: DataFrame, tables: MessageTables = MESSAGE_TABLES
) -> None:
    """Append ordinary messages to the nested and flat tables, and service messages to their own table."""
    ordinary_df, service_df = split_messages(messages_df)
    run.append(tables.nested, ordinary_df)
    run.append(tables.flat, flatten(ordinary_df))
    run.append(tables.service, service_df)


@dataclass(frozen=True)
class MessageCollector:
    """Writes pseudonymised messages, updates the graph and the frontier, and checkpoints progress.

    A due channel is rejected, and remains due, if it is not open or has no known start time. Cursors and
    the queue are committed atomically with the messages, so a failure causes no data loss or duplicates.

    Attributes:
        budget: Optional limit on the channels collected per run, taking queued channels first and
            then by priority. The rest remain due.
        action_users: The service action fields that contain user ids.
    """

    workspace: Workspace
    vault: Vault
    owner: str
    as_of: datetime
    priority: Column | None = None
    link_host: str = LINK_HOST
    budget: int | None = None
    action_users: JsonIdentifiers = privacy.ACTION_USERS

    def run(self, step: str = "collect") -> DataFrame:
        """Collect due messages and return each due channel's outcome, counts and cursors."""
        store = self.workspace.store
        name = run_name(step, self.as_of)
        store.run_once(
            name,
            lambda run: self._collect(run, run.scratch.keep(self.plan(run.scratch))),
        )
        cursors_df = self.workspace.state(FRONTIER).select(
            "id", "last_queried_message_id", "messages_last_queried_at"
        )
        return (
            store.read_run(OUTCOMES, name)
            .drop("last_id", "until")
            .join(cursors_df, "id")
        )

    def run_if_due(self, step: str) -> bool:
        """Like ``run``, but commit only if a due channel is readable. Return whether any was."""
        with ScratchDir(self.workspace.spark, "plan") as scratch:
            plan_df, metrics = scratch.measure(
                self.plan(scratch), "count_if(reject_reason IS NULL) AS nr_readable"
            )
            if metrics["nr_readable"]:
                self.workspace.store.run_once(
                    run_name(step, self.as_of), lambda run: self._collect(run, plan_df)
                )
        return metrics["nr_readable"] > 0

    def plan(self, scratch: ScratchDir) -> DataFrame:
        """Return the due channels with their cursors, and a ``reject_reason`` for unreadable ones."""
        landed = self.workspace.landed
        due_df = due_channels(
            self.workspace.state(FRONTIER), self.workspace.state(QUEUE)
        )
        due_df = scratch.keep(
            due_df.select(
                "id",
                "tier",
                "collection_priority",
                "messages_last_queried_at",
                "last_queried_message_id",
            )
        )
        fetches_df = filter_fetches_by_channel(
            landed.read(FETCHES), due_df.filter("messages_last_queried_at IS NULL")
        )
        created_at_df = latest_snapshots(
            fetches_df, f"{OWN_CHAT}.created_at AS created_at"
        )
        open_df = filter_open_channels(
            prune_to_keys(landed.read(DIRECTORY), "id", due_df)
        ).selectExpr("id", "true AS is_open")
        return (
            due_df.join(
                created_at_df.selectExpr("channel_id AS id", "created_at"), "id", "left"
            )
            .join(open_df, "id", "left")
            .selectExpr(
                "* EXCEPT (is_open)",
                """CASE WHEN is_open IS NULL THEN 'not_open'
                        WHEN coalesce(messages_last_queried_at, created_at) IS NULL THEN 'no_start'
                   END AS reject_reason""",
            )
        )

    def within_budget(self, plan_df: DataFrame, scratch: ScratchDir) -> DataFrame:
        """Limit the plan's readable channels to the budget, keeping all rejected channels."""
        if self.budget is None:
            return plan_df
        selected_df = within_budget(
            plan_df.filter("reject_reason IS NULL"), self.budget, scratch
        )
        return selected_df.unionByName(plan_df.filter("reject_reason IS NOT NULL"))

    def due_messages(self, run: Run, cursors_df: DataFrame) -> DataFrame:
        """Return the landed messages due from the given resume points, with their month indexes and query ids."""
        due_df = incremental.due_messages(
            read_pending_messages(run, self.workspace.landed, cursors_df),
            cursors_df,
            self.as_of,
        )
        return privacy.scan_actions(due_df, self.action_users)

    def write(
        self, run: Run, plan_df: DataFrame, due_df: DataFrame, queries_df: DataFrame
    ) -> None:
        """Write a materialised batch of due messages, its query log and all derived tables.

        Args:
            plan_df: The channels in this batch, each with the time it has been collected up to in ``until``.
                Channels that have reached ``as_of`` are dequeued.
        """
        # Extract links before pseudonymisation, because resolving them requires the original names.
        targets_df = extract_message_targets(due_df, self.link_host)
        run.append(OUTCOMES, _build_outcomes(plan_df, targets_df))
        run.append(
            PAGE_SIGHTINGS, extract_page_occurrences(due_df.filter("NOT is_service"))
        )
        graph_updates.write_forward_edges(run, self.workspace, targets_df)

        with self.vault.extending(privacy.message_originals(due_df, self.action_users)):
            write_messages(
                run,
                privacy.pseudonymise_messages(
                    due_df, self.vault.key, self.action_users
                ),
            )
            run.append(QUERY_LOG, queries_df)
            graph_updates.write_url_edges(run, self.workspace, targets_df)
            _update_web_pages(run)
            self._save_progress(run)

    def _collect(self, run: Run, plan_df: DataFrame) -> None:
        plan_df = with_exprs(
            self.within_budget(plan_df, run.scratch), until=sql_timestamp(self.as_of)
        )
        cursors_df = incremental.get_resume_points(
            plan_df.filter("reject_reason IS NULL")
        )
        due_df = run.scratch.keep(self.due_messages(run, cursors_df))
        self.write(
            run,
            plan_df,
            due_df,
            incremental.build_monthly_queries(
                cursors_df, due_df, self.as_of, self.owner
            ),
        )

    def _save_progress(self, run: Run) -> None:
        collected_df = run.written(OUTCOMES).filter("outcome = 'collected'")
        run.replace(
            QUEUE,
            dequeue(
                self.workspace.state(QUEUE),
                collected_df.filter(f"until = {sql_timestamp(self.as_of)}"),
            ),
        )

        forwards_df = get_forward_discoveries(run.written(UPDATED_FORWARD_EDGES))
        links_df = get_link_discoveries(run.written(UPDATED_URL_EDGES))
        candidates_df = run.scratch.keep(
            graph_updates.message_offers(self.workspace, forwards_df.union(links_df))
        )
        affected_df = graph_updates.touched_channels(
            self.workspace, collected_df, candidates_df
        )
        updated_df = incremental.advance_cursors(affected_df, collected_df)
        graph_updates.write_frontier(
            run,
            self.workspace,
            upsert_candidates(updated_df, candidates_df, self.owner, self.priority),
        )


def _update_web_pages(run: Run) -> None:
    """Upsert the web pages seen in this run, with their statistics aggregated over all runs."""
    new_df = run.written(PAGE_SIGHTINGS)
    existing_df = filter_by_keys(
        run.store.read(PAGE_SIGHTINGS), "page_id", new_df.select("page_id").distinct()
    )
    run.upsert(WEB_PAGES, aggregate_web_pages(new_df.union(existing_df)))


def _build_outcomes(plan_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    counts_df = targets_df.groupBy("channel_id").agg(
        *exprs(
            "count_if(NOT is_service) AS nr_ordinary",
            "count_if(is_service) AS nr_service",
            "count(DISTINCT if(is_service, NULL, linked_channel_id)) AS nr_forward_targets",
            "max(id) AS last_id",
        )
    )
    joined_df = plan_df.join(
        counts_df.withColumnRenamed("channel_id", "id"), "id", "left"
    )
    filled_df = joined_df.fillna(0, ["nr_ordinary", "nr_service", "nr_forward_targets"])
    return with_exprs(
        filled_df, outcome="if(reject_reason IS NULL, 'collected', 'rejected')"
    )

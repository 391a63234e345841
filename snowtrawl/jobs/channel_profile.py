"""Profile announced channels and their linked chats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import union_all, with_exprs
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.functions.time import sql_timestamp, run_name
from snowtrawl.jobs.profile_writer import ProfileWriter, profiles_of
from snowtrawl.jobs.quarantine import quarantine
from snowtrawl.models.language import LanguageModel
from snowtrawl.operators import work_list
from snowtrawl.operators.messages import CONTENT_TYPES
from snowtrawl.operators.records import aggregate_events_by_id, decode_events_lenient
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FETCHES, FRONTIER, FRONTIER_CHANGES, OUTBOX, RECORDS

ATTEMPTS = Table(
    "profile_attempts",
    {
        "id": "bigint",
        "outcome": "string",
        "announced_at": "timestamp",
        "attempted_at": "timestamp",
    },
)

# Checkpoint that records the last consumed outbox part.
PROGRESS_DOCUMENT = "profile_progress"


@dataclass(frozen=True)
class ChannelProfiler:
    """Profiles pending channels and writes the results with ``ProfileWriter``.

    Attributes:
        exhaustive: Profile every unqueried channel. This includes stored channels whose discovery event
            was lost, and follows recommendations from profiled channels until no new ones are found.
    """

    workspace: Workspace
    vault: Vault
    owner: str
    as_of: datetime
    priority: Column | None = None
    exhaustive: bool = False
    content_types: Sequence[str] = CONTENT_TYPES
    split_member_lists: bool = False

    def run(self, step: str = "profile") -> DataFrame:
        """Profile pending channels and return their frontier rows with the outcome."""
        store = self.workspace.store
        name = run_name(step, self.as_of)
        if not store.has_run(name):
            self._take_waiting(name, commit_idle=True)
        outcomes_df = store.read_run(ATTEMPTS, name).select("id", "outcome")
        return outcomes_df.join(
            FRONTIER.conform(store.read_run(FRONTIER_CHANGES, name)), "id"
        )

    def run_if_waiting(self, step: str) -> None:
        """Like ``run``, but skip the commit if no channels are pending."""
        self._take_waiting(run_name(step, self.as_of), commit_idle=False)

    def waiting(self) -> DataFrame:
        """Return the channels announced since their last profiling attempt."""
        return self._waiting(self._events(self._unread_parts()))

    def _take_waiting(self, name: str, commit_idle: bool) -> None:
        unread_parts = self._unread_parts()
        with ScratchDir(self.workspace.spark, "events") as scratch:
            events_df = scratch.keep(self._events(unread_parts))
            pending_df, pending_count = scratch.count(self._waiting(events_df))
            if pending_count or commit_idle:
                with self.workspace.store.begin(name) as run:
                    quarantine(run, events_df)
                    self._profile(run, pending_df)
                    if unread_parts:
                        run.put_document(PROGRESS_DOCUMENT, unread_parts[-1])

    def _unread_parts(self) -> list[str]:
        return self.workspace.store.additions(
            OUTBOX, after=self.workspace.store.read_document(PROGRESS_DOCUMENT)
        )

    def _events(self, outbox_parts: list[str]) -> DataFrame:
        """Decode events from the given outbox parts, plus the broker records on the first run for an ``as_of``."""
        already_consumed = self.workspace.store.has_run(run_name("profile", self.as_of))
        landed_df = (
            RECORDS.empty(self.workspace.spark)
            if already_consumed
            else self.workspace.landed.read(RECORDS)
        )
        return decode_events_lenient(
            union_all(landed_df, self.workspace.store.load(OUTBOX, outbox_parts))
        )

    def _waiting(self, events_df: DataFrame) -> DataFrame:
        if self.exhaustive:
            unqueried_df = self.workspace.state(FRONTIER).filter(
                "channel_last_queried_at IS NULL"
            )
            events_df = union_all(
                events_df, unqueried_df.select("id", "distance_from_core")
            )
        return self._not_yet_attempted(aggregate_events_by_id(events_df))

    def _not_yet_attempted(self, channels_df: DataFrame) -> DataFrame:
        # Outbox events have no timestamp. There is only one per channel, so any attempt marks it as processed.
        attempts_df = prune_to_keys(
            self.workspace.store.read(ATTEMPTS), "id", channels_df
        )
        join_cond = f"""id = attempted_id AND (event.announced_at IS NULL
            OR event.announced_at <= announced_at OR attempted_at >= {sql_timestamp(self.as_of)})"""
        return channels_df.join(
            attempts_df.withColumnRenamed("id", "attempted_id"),
            expr(join_cond),
            "left_anti",
        )

    def _profile(self, run: Run, pending_df: DataFrame) -> None:
        writer = ProfileWriter(
            self.workspace,
            self.vault,
            self.owner,
            self.priority,
            self.content_types,
            self.split_member_lists,
        )
        expand = (
            work_list.with_all_they_lead_to
            if self.exhaustive
            else work_list.with_linked_chats
        )
        fetches_df = self.workspace.landed.read(FETCHES)
        as_of_sql = sql_timestamp(self.as_of)
        work_list_df = expand(
            pending_df, self.workspace.state(FRONTIER), fetches_df, run.scratch
        )
        responses_df = writer.answers(run, self._not_yet_attempted(work_list_df))
        run.append(
            ATTEMPTS,
            with_exprs(
                responses_df, announced_at="event.announced_at", attempted_at=as_of_sql
            ),
        )

        def add_query_metadata(df: DataFrame) -> DataFrame:
            return with_exprs(
                df,
                query_id=stable_uuid(run_name("profile", self.as_of), "channel_id"),
                query_date=as_of_sql,
            )

        with writer.writing_metadata(run, responses_df, add_query_metadata):
            model = LanguageModel.saved_or_trained(run, fetches_df, self.as_of)
            writer.update_frontier(
                run,
                responses_df,
                profiles_of(responses_df, model),
                queried_at=as_of_sql,
            )

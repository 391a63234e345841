"""Backfill message history in batches of months, so that a failure loses at most one batch of work."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs, union_all
from snowtrawl.functions.time import to_utc
from snowtrawl.operators import edges, incremental
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FORWARD_EDGES, FRONTIER, MESSAGES, RESTRICTED_DIR

HISTORY = Table(
    "history_messages", {**MESSAGES.columns, "bin_nr": "int", "query_id": "string"}
).under(RESTRICTED_DIR)
HISTORY_EDGES = Table("history_forward_links", FORWARD_EDGES.columns)
HISTORY_CURSORS = Table(
    "history_cursors", {"channel_id": "bigint", "last_queried_message_id": "bigint"}
)
PROGRESS_DOCUMENT = "history_progress"


@dataclass(frozen=True)
class Backfill:
    """Backfills the pending messages of every frontier channel, month by month.

    Month indexes are relative to each channel's resume point in the landed frontier, which stays fixed:
    advancing it between batches would shift the indexes, and advancing the id cursor would skip
    late-arriving messages with low ids. Messages are stored raw, in the restricted directory.
    """

    workspace: Workspace
    as_of: datetime

    def run(self, months_per_step: int | None = 1) -> None:
        """Process all remaining months from the last checkpoint; ``None`` processes them in one batch."""
        remaining_months = range(self.next_month(), self._nr_months())
        if not remaining_months:
            return
        batch_size = months_per_step or len(remaining_months)
        with ScratchDir(self.workspace.spark, "backfill") as scratch:
            due_df = self.due_messages().filter(f"bin_nr >= {remaining_months.start}")
            if batch_size < len(remaining_months):
                # Partition by month once to avoid rescanning the full history in every batch.
                due_df = scratch.keep(due_df, partition_by=["bin_nr"])
            for start_month in remaining_months[::batch_size]:
                with self.workspace.store.begin(f"backfill-{start_month}") as run:
                    self.write_months(
                        run, due_df, range(start_month, start_month + batch_size)
                    )
                    self.save_progress(run, next_month=start_month + batch_size)

    def due_messages(self) -> DataFrame:
        """Return all messages to backfill, with their month index as ``bin_nr``."""
        return incremental.due_messages(
            self.workspace.landed.read(MESSAGES), self._points(), self.as_of
        )

    def next_month(self) -> int:
        """Return the index of the first month not covered by a committed batch."""
        checkpoint = self.workspace.store.read_document(PROGRESS_DOCUMENT)
        if checkpoint is None:
            return 0
        if checkpoint["as_of"] != to_utc(self.as_of).isoformat():
            raise ValueError(f"this store holds a backfill up to {checkpoint['as_of']}")
        return checkpoint["next_month"]

    def write_months(self, run: Run, due_df: DataFrame, months: range) -> None:
        """Append all messages in the given months and merge their forward edges into the stored ones."""
        run.append(
            HISTORY,
            due_df.filter(f"bin_nr >= {months.start} AND bin_nr < {months.stop}"),
        )
        targets_df = edges.extract_message_targets(run.written(HISTORY))
        run.replace(
            HISTORY_EDGES,
            edges.merge_forward_edges(run.store.read(HISTORY_EDGES), targets_df),
        )

    def save_progress(self, run: Run, next_month: int) -> None:
        """Checkpoint the channel cursors and the month to resume from."""
        message_ids_df = run.written(HISTORY).selectExpr(
            "channel_id", "id AS last_queried_message_id"
        )
        ids_by_channel = message_ids_df.union(run.store.read(HISTORY_CURSORS)).groupBy(
            "channel_id"
        )
        max_id = expr("max(last_queried_message_id) AS last_queried_message_id")
        run.replace(HISTORY_CURSORS, ids_by_channel.agg(max_id))
        run.put_document(
            PROGRESS_DOCUMENT,
            {"as_of": to_utc(self.as_of).isoformat(), "next_month": next_month},
        )

    def summary(self) -> DataFrame:
        """Return each channel's cursor and its counts of stored messages, forward edges and forwards."""
        store = self.workspace.store
        combined_df = union_all(
            store.read(HISTORY).select("channel_id", "id"),
            store.read(HISTORY_CURSORS),
            store.read(HISTORY_EDGES).selectExpr(
                "linking_channel_id AS channel_id", "nr_messages"
            ),
        )
        return combined_df.groupBy("channel_id").agg(
            *exprs(
                "count(id) AS nr_written",
                "max(last_queried_message_id) AS last_queried_message_id",
                "count(nr_messages) AS nr_edges",
                "coalesce(sum(nr_messages), 0) AS nr_forwards",
            )
        )

    def _points(self) -> DataFrame:
        return incremental.get_resume_points(self.workspace.initial_state(FRONTIER))

    def _nr_months(self) -> int:
        return (
            self._points()
            .select(F.max(incremental.last_month_index(self.as_of) + 1))
            .first()[0]
            or 0
        )

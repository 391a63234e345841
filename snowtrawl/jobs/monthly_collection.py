"""Full message collection with one commit per month, so completed months survive a failure."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit

from snowtrawl.functions.columns import exprs, union_all, with_exprs
from snowtrawl.functions.time import sql_timestamp, plus_months, run_name
from snowtrawl.jobs.message_collection import OUTCOMES, MessageCollector
from snowtrawl.operators import incremental
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.sources.store import ConcurrentRunError, Run
from snowtrawl.sources.table import Table
from snowtrawl.tables import MESSAGE_TABLES, QUERY_LOG

# Snapshot of the channels that were due when a collection started. Later steps advance the frontier's
# cursors, but month indexes and the messages assigned to them stay relative to this snapshot.
PLANS = Table(
    "collection_plans",
    {
        "id": "bigint",
        "created_at": "timestamp",
        "messages_last_queried_at": "timestamp",
        "last_queried_message_id": "bigint",
        "reject_reason": "string",
    },
)
COLLECTED_MONTHS = Table(
    "collected_months",
    {**QUERY_LOG.columns, "bin_nr": "int", "attempt": "int", "saved_cursor": "bigint"},
)

# Number of steps to stage messages for initially, and the growth factor for each later batch. Staged data
# contains personal data and is discarded after each attempt, so starting small limits waste on an early failure.
LOOKAHEAD_STEPS = 8


@dataclass(frozen=True)
class MonthlyCollection:
    """Runs a ``MessageCollector`` in steps, each covering a range of months for every channel.

    Months are indexed from each channel's own resume point. A step atomically commits its messages, log rows,
    edges, new channels and cursors, and a channel is dequeued with its last month. After an interruption, the
    same call resumes from the checkpoint. Any other collection starts from the saved cursors
    instead, after which the interrupted collection can no longer be resumed.

    Attributes:
        before_commit: Hook called with a step's run and months while its output is being written. If it raises,
            the step is not committed.
    """

    collector: MessageCollector
    before_commit: Callable[[Run, range], None] | None = None

    def run(self, months_per_step: int | None = 1) -> None:
        """Collect and commit the remaining months; ``None`` processes them all in one step."""
        if months_per_step is not None and months_per_step < 1:
            raise ValueError("a step must cover at least one month")
        store = self.collector.workspace.store
        as_of = self.collector.as_of
        last_outcomes = max(store.additions(OUTCOMES, after=None), default=None)
        initial_progress = {
            "next_month": 0,
            "nr_months": 1,
            "attempt": 0,
            "last_outcomes": last_outcomes,
        }
        progress = store.read_document(self._name) or initial_progress
        if progress["next_month"] >= progress["nr_months"]:
            return
        if progress["attempt"] and self._is_overtaken(progress["last_outcomes"]):
            raise ConcurrentRunError(
                f"another collection has taken over from {self._name}"
            )
        with store.begin(f"{self._name}-attempt-{progress['attempt'] + 1}") as run:
            if not progress["attempt"]:
                run.append(
                    PLANS,
                    self.collector.within_budget(
                        self.collector.plan(run.scratch), run.scratch
                    ),
                )
            plan = (
                store.read_run(PLANS, f"{self._name}-attempt-1")
                if progress["attempt"]
                else run.written(PLANS)
            )
            resume_points = incremental.get_resume_points(
                plan.filter("reject_reason IS NULL")
            )
            pending_messages = self.collector.due_messages(run, resume_points)
            last_month = (
                resume_points.select(
                    F.max(incremental.last_month_index(as_of))
                ).first()[0]
                or 0
            )
            progress |= {
                "attempt": progress["attempt"] + 1,
                "nr_months": max(last_month, 0) + 1,
            }
            run.put_document(self._name, progress)

        remaining_months = range(progress["next_month"], progress["nr_months"])
        step = months_per_step or len(remaining_months)
        for month_range in _split_month_ranges(remaining_months, step):
            with ScratchDir(store.spark, "months") as scratch:
                # Partition by month up front so that each step avoids rescanning the full history.
                messages = pending_messages.filter(
                    col("bin_nr").between(month_range[0], month_range[-1])
                )
                messages = scratch.keep(
                    messages, partition_by=["bin_nr"] if len(month_range) > step else []
                )
                for start in month_range[::step]:
                    with store.begin(f"{self._name}-month-{start}") as run:
                        self._write_months(
                            run,
                            plan,
                            messages,
                            range(start, start + step),
                            progress["attempt"],
                        )
                        run.put_document(
                            self._name, progress | {"next_month": start + step}
                        )

    def summary(self) -> DataFrame:
        """Return the attempt, cursor and stored message statistics for each channel and committed month."""
        store = self.collector.workspace.store
        tables = MESSAGE_TABLES.nested, MESSAGE_TABLES.service
        messages = union_all(
            *(store.read(table).select("query_id", "from_id") for table in tables)
        )
        stats = messages.groupBy("query_id").agg(
            *exprs("count(*) AS nr_messages", "min(from_id) AS min_sender")
        )
        return (
            self._committed_months()
            .join(stats, "query_id", "left")
            .fillna({"nr_messages": 0})
            .select(
                "channel_id",
                "bin_nr",
                "attempt",
                "nr_messages",
                "saved_cursor",
                "min_sender",
            )
        )

    @property
    def _name(self) -> str:
        return run_name("monthly", self.collector.as_of)

    def _committed_months(self) -> DataFrame:
        months = self.collector.workspace.store.read(COLLECTED_MONTHS)
        return months.filter(f"query_date = {sql_timestamp(self.collector.as_of)}")

    def _is_overtaken(self, last_outcomes: str | None) -> bool:
        new_parts = self.collector.workspace.store.additions(
            OUTCOMES, after=last_outcomes
        )
        return any(self._name not in part for part in new_parts)

    def _write_months(
        self,
        run: Run,
        plan: DataFrame,
        messages: DataFrame,
        months: range,
        attempt: int,
    ) -> None:
        as_of = self.collector.as_of
        in_step = col("bin_nr").between(months[0], months[-1])
        # The first step handles rejected channels and channels with no months to collect.
        channels = with_exprs(
            plan, resume_at="coalesce(messages_last_queried_at, created_at)"
        )
        if months.start:
            channels = channels.filter("reject_reason IS NULL").filter(
                incremental.last_month_index(as_of) >= months.start
            )
        until = least(
            plus_months("resume_at", str(months.stop)), expr(sql_timestamp(as_of))
        )

        cursors = (
            self._committed_months()
            .filter(col("bin_nr") == months.start - 1)
            .select("channel_id", "saved_cursor")
        )
        resume_points = incremental.get_resume_points(
            channels.filter("reject_reason IS NULL")
        ).join(cursors, "channel_id", "left")
        resume_points = with_exprs(
            resume_points, cursor_id="coalesce(saved_cursor, cursor_id)"
        ).drop("saved_cursor")
        queries = incremental.build_monthly_queries(
            resume_points, messages.filter(in_step), as_of, self.collector.owner, months
        )
        run.append(COLLECTED_MONTHS, queries.withColumn("attempt", lit(attempt)))

        self.collector.write(
            run,
            channels.withColumn("until", until),
            messages.filter(in_step),
            run.written(COLLECTED_MONTHS),
        )
        if self.before_commit:
            self.before_commit(run, months)


def _split_month_ranges(months: range, step: int) -> Iterator[range]:
    """Split ``months`` into exponentially growing ranges aligned to step boundaries."""
    length = step
    while months:
        length *= LOOKAHEAD_STEPS
        yield months[:length]
        months = months[length:]

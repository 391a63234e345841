"""Index uncollected messages so that collection can prune fully processed month partitions.

The backlog has a row per channel and fetch day, with that day's maximum message id and date.
It is updated incrementally from newly landed files, and a row is removed once the channel's cursor
reaches it. Its size therefore scales with the pending messages rather than the full history. The write
is skipped when a run has no rows to add or remove.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.functions.time import calendar_month
from snowtrawl.operators import incremental
from snowtrawl.operators.incremental import FETCH_MONTH
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.sizes import is_small
from snowtrawl.sources.arrivals import take_arrivals
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.tables import MESSAGES

BACKLOG = Table(
    "message_backlog",
    {
        "channel_id": "bigint",
        "month": "date",
        "day": "date",
        "last_id": "bigint",
        "last_date": "timestamp",
    },
)


def land_by_fetch_month(messages_df: DataFrame, landed: Landed) -> None:
    """Append messages to the landing zone, partitioned by fetch month and sorted by fetch time."""
    repartitioned_df = MESSAGES.conform(messages_df).repartitionByRange(
        "fetched_at", "channel_id", "id"
    )
    with_month_df = repartitioned_df.withColumn(
        FETCH_MONTH, calendar_month("fetched_at")
    )
    writer = with_month_df.sortWithinPartitions(
        FETCH_MONTH, "fetched_at"
    ).write.partitionBy(FETCH_MONTH)
    writer.parquet(landed.path(MESSAGES), mode="append")


def read_pending_messages(run: Run, landed: Landed, cursors_df: DataFrame) -> DataFrame:
    """Return a superset of the landed messages due from the given resume points, including their latest versions.

    Pruning is skipped when the messages fit within the broadcast threshold.
    """
    raw_df = landed.read_laid_out(MESSAGES)
    if not is_small(raw_df):
        raw_df = incremental.prune_processed_history(
            raw_df, cursors_df, _update_backlog(run, landed, cursors_df)
        )
    return raw_df.select(*MESSAGES.columns)


def _update_backlog(run: Run, landed: Landed, cursors_df: DataFrame) -> DataFrame:
    new_messages_df, is_full_load = take_arrivals(run, landed, MESSAGES, "collection")
    backlog_df = (
        BACKLOG.empty(landed.spark) if is_full_load else run.store.read(BACKLOG)
    )
    if new_messages_df is not None:
        backlog_df = backlog_df.unionByName(
            incremental.summarise_fetch_days(new_messages_df)
        )
    elif (
        prune_to_keys(backlog_df, "channel_id", cursors_df)
        .join(cursors_df, "channel_id")
        .filter("last_id <= cursor_id")
        .isEmpty()
    ):
        return backlog_df
    run.replace(
        BACKLOG,
        backlog_df.join(cursors_df, "channel_id", "left").filter(
            "cursor_id IS NULL OR last_id > cursor_id"
        ),
    )
    return run.written(BACKLOG)

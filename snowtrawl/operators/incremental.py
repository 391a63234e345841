"""Incrementally select each channel's uncollected messages, in monthly bins.

A *resume point* is a row with ``channel_id``, ``resume_at`` (the start of the uncollected period)
and ``cursor_id`` (the last message id read). Months are counted from ``resume_at``, not from the
first of a calendar month, and the last one ends at the time of the run.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, explode, expr, least, lit, sequence, to_date

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.functions.time import (
    calendar_month,
    sql_timestamp,
    plus_months,
    run_name,
    whole_months_between,
)
from snowtrawl.operators.messages import latest_messages
from snowtrawl.plans.pruning import (
    MAX_LISTED_KEYS,
    build_day_range_filter,
    prune_to_keys,
)
from snowtrawl.plans.skew import skew_join

# Optional partition column of the landed messages.
FETCH_MONTH = "fetch_month"

_CURSOR_EXPR = "coalesce(last_queried_message_id, 0) AS cursor_id"


def get_resume_points(channels: DataFrame) -> DataFrame:
    """Return resume points at each channel's last collection or else creation time, skipping those with neither."""
    resume_points = channels.selectExpr(
        "id AS channel_id",
        "coalesce(messages_last_queried_at, created_at) AS resume_at",
        _CURSOR_EXPR,
    )
    return resume_points.filter("resume_at IS NOT NULL")


def _get_messages_after_cursor(
    raw: DataFrame, cursors: DataFrame, how: str
) -> DataFrame:
    """Return the latest version of each message after its channel's cursor, with the cursor columns.

    All versions of a message share its id, so the cursor filter can run before the deduplication
    shuffle. Dates may differ between versions and must be filtered afterwards.
    """
    joined = skew_join(raw, cursors, "channel_id", how, spread_by=["id", "fetched_at"])
    return latest_messages(joined.filter("id > coalesce(cursor_id, 0)"))


def unread_messages(raw: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return messages after their channel's cursor, regardless of date. Unknown channels start at 0."""
    cursors = frontier.selectExpr("id AS channel_id", _CURSOR_EXPR)
    return _get_messages_after_cursor(raw, cursors, "left").drop("cursor_id")


def summarise_fetch_days(raw: DataFrame) -> DataFrame:
    """Return the maximum message id and date per channel, ``month`` partition and fetch ``day``."""
    month = (
        to_date(FETCH_MONTH)
        if FETCH_MONTH in raw.columns
        else calendar_month("fetched_at")
    )
    grouped = raw.groupBy(
        "channel_id", month.alias("month"), expr("date(fetched_at) AS day")
    )
    return grouped.agg(*exprs("max(id) AS last_id", "max(message_date) AS last_date"))


def prune_processed_history(
    raw: DataFrame, resume_points: DataFrame, day_stats: DataFrame | None = None
) -> DataFrame:
    """Skip the fetch days that cannot contain a due message or a later version of one.

    The remaining days become predicates pushed down to Parquet. If messages are partitioned by
    ``FETCH_MONTH``, partition pruning also skips fully processed months. Channels that were never read
    get a separate filter, so their backfill does not force a scan of every other channel's history.

    Args:
        day_stats: ``summarise_fetch_days`` output covering at least the messages after the cursors.
            Computed from ``raw`` by default.
    """
    day_stats = (
        summarise_fetch_days(prune_to_keys(raw, "channel_id", resume_points))
        if day_stats is None
        else day_stats
    )
    unread_days = day_stats.join(resume_points, "channel_id").filter(
        "last_id > cursor_id"
    )
    first_due_expr = (
        "min(if(last_date >= resume_at, day, NULL)) OVER (PARTITION BY channel_id)"
    )
    scan_days = unread_days.selectExpr("*", f"{first_due_expr} AS first_due").filter(
        "day >= first_due"
    )
    day_rows = (
        scan_days.selectExpr(
            "cursor_id > 0 AS was_read", "month", "unix_date(day) AS day"
        )
        .distinct()
        .collect()
    )

    def build_scan_filter(rows: list[Row]) -> Column:
        partition_filter = (
            col(FETCH_MONTH).cast("date").isin({row.month for row in rows})
        )
        day_filter = expr(
            build_day_range_filter("fetched_at", {row.day for row in rows})
        )
        return (
            day_filter & partition_filter if FETCH_MONTH in raw.columns else day_filter
        )

    incremental_days, backfill_days = (
        [row for row in day_rows if row.was_read == was_read]
        for was_read in (True, False)
    )
    if not backfill_days:
        return raw.filter(build_scan_filter(incremental_days))
    new_channels = resume_points.filter("cursor_id <= 0")
    if new_channels.limit(MAX_LISTED_KEYS + 1).count() > MAX_LISTED_KEYS:
        # Too many ids to push down to Parquet, and a separate scan would decode the same rows again.
        return raw.filter(
            build_scan_filter(incremental_days) | build_scan_filter(backfill_days)
        )
    backfill = raw.filter(
        build_scan_filter(backfill_days) & ~build_scan_filter(incremental_days)
    )
    return raw.filter(build_scan_filter(incremental_days)).union(
        prune_to_keys(backfill, "channel_id", new_channels)
    )


def _query_id(as_of: datetime) -> Column:
    return stable_uuid(
        run_name("month", as_of), "channel_id", "unix_micros(resume_at)", "bin_nr"
    )


def due_messages(
    raw: DataFrame, resume_points: DataFrame, as_of: datetime
) -> DataFrame:
    """Return messages after the cursor and dated in [resume_at, as_of), with ``bin_nr`` and ``query_id``.

    A message's bin is computed from its date, which avoids a range join with the monthly bins.
    """
    messages = _get_messages_after_cursor(
        prune_to_keys(raw, "channel_id", resume_points), resume_points, "inner"
    ).filter(f"message_date >= resume_at AND message_date < {sql_timestamp(as_of)}")
    binned = messages.withColumn(
        "bin_nr", whole_months_between("resume_at", "message_date")
    )
    return binned.withColumn("query_id", _query_id(as_of)).drop(
        "resume_at", "cursor_id"
    )


def last_month_index(as_of: datetime) -> Column:
    """Return the index of the last month that starts before ``as_of``; negative if there is none."""
    return whole_months_between(
        "resume_at", f"({sql_timestamp(as_of)} - INTERVAL 1 MICROSECOND)"
    )


def build_month_bins(
    resume_points: DataFrame, as_of: datetime, months: range | None = None
) -> DataFrame:
    """Split each uncollected period into contiguous, non-overlapping monthly bins, limited to ``months`` if given."""
    first_bin = lit(0)
    last_bin = last_month_index(as_of)
    if months is not None:
        first_bin = lit(months.start)
        last_bin = least(last_bin, lit(months.stop - 1))
    pending = resume_points.filter(f"resume_at < {sql_timestamp(as_of)}").filter(
        first_bin <= last_bin
    )
    bins = pending.withColumn("bin_nr", explode(sequence(first_bin, last_bin)))
    return with_exprs(
        bins,
        bin_start=plus_months("resume_at", "bin_nr"),
        bin_end=least(
            plus_months("resume_at", "bin_nr + 1"), expr(sql_timestamp(as_of))
        ),
    )


def build_monthly_queries(
    resume_points: DataFrame,
    messages: DataFrame,
    as_of: datetime,
    owner: str,
    months: range | None = None,
) -> DataFrame:
    """Build one query per channel and month, from the last message id read before it to its ``saved_cursor``.

    Most months are empty, so each channel is joined to an array of its non-empty months before exploding into bins.

    Args:
        months: If given, build queries only for these consecutive months.
    """
    monthly_stats = (
        messages.groupBy("channel_id", "bin_nr")
        .agg(*exprs("count(*) AS nr_messages", "max(id) AS last_id"))
        .groupBy("channel_id")
        .agg(expr("collect_list(struct(bin_nr, nr_messages, last_id)) AS found"))
    )

    def build_cursor_expr(before_bin: str) -> str:
        return f"greatest(cursor_id, array_max(filter(found, each -> each.bin_nr < {before_bin}).last_id))"

    return with_exprs(
        build_month_bins(
            resume_points.join(monthly_stats, "channel_id", "left"), as_of, months
        ),
        nr_messages="coalesce(get(found.nr_messages, int(array_position(found.bin_nr, bin_nr)) - 1), 0)",
        message_offset_id=build_cursor_expr("bin_nr"),
        saved_cursor=build_cursor_expr("bin_nr + 1"),
        query_id=_query_id(as_of),
        query_date=sql_timestamp(as_of),
        data_owner=lit(owner),
    ).drop("resume_at", "cursor_id", "found")


def advance_cursors(frontier: DataFrame, progress: DataFrame) -> DataFrame:
    """Advance the message id and time cursors of collected channels. Neither cursor ever decreases.

    Args:
        progress: One row per channel with ``id``, ``last_id`` (the highest message id read) and the time ``until``.
    """
    return with_exprs(
        frontier.join(progress.select("id", "last_id", "until"), "id", "left"),
        last_queried_message_id="greatest(nvl(last_queried_message_id, nvl2(until, 0, NULL)), last_id)",
        messages_last_queried_at="greatest(messages_last_queried_at, until)",
    ).drop("last_id", "until")


def find_missed_messages(raw: DataFrame, frontier: DataFrame) -> DataFrame:
    """Summarise each channel's unread messages dated before its time cursor, which no run would fetch.

    Resetting the time cursor to the returned ``resume_at`` makes them due again.
    """
    resume_points = get_resume_points(
        frontier.filter("messages_last_queried_at IS NOT NULL")
    )
    return (
        _get_messages_after_cursor(raw, resume_points, "inner")
        .filter("message_date < resume_at")
        .groupBy("channel_id")
        .agg(
            *exprs(
                "count(*) AS nr_missed",
                "min(id) AS first_missed_id",
                "max(id) AS last_missed_id",
                "min(message_date) AS resume_at",
            )
        )
    )

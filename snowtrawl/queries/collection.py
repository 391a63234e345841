"""Queries that schedule and run message collection."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.jobs.backfill import Backfill
from snowtrawl.jobs.message_collection import MessageCollector
from snowtrawl.jobs.monthly_collection import MonthlyCollection
from snowtrawl.jobs.requery import schedule_requeries
from snowtrawl.operators import edges, incremental, scheduling
from snowtrawl.plans.scratch import scratch_path
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import load_latest_targets, create_example_vault
from snowtrawl.queries.settings import AS_OF, OWNER
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.store import Run
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER, MESSAGES, QUERY_LOG, QUEUE

_WORK_DETAILS = (
    "access_hash",
    "username",
    "messages_last_queried_at",
    "last_queried_message_id",
    "distance_from_core",
)


def requery_schedule_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue the channels last collected more than a day ago; return the queue with details."""
    workspace = Workspace.trial(spark, data_dir)
    details = workspace.state(FRONTIER).select(
        "id", *_WORK_DETAILS, "collection_priority"
    )
    return schedule_requeries(workspace, AS_OF).join(
        details.drop("last_queried_message_id"), "id", "left"
    )


REQUERY_SCHEDULE_JOB_SQL = f"""
SELECT id, q.id IS NULL AS newly_queued, access_hash, username, messages_last_queried_at,
       distance_from_core, collection_priority
FROM channels_to_query FULL JOIN channels_to_requery q USING (id)
WHERE q.id IS NOT NULL OR messages_last_queried_at < {sql.AS_OF_LITERAL} - INTERVAL 24 HOURS"""


def top_priority_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-priority channel in the frontier."""
    top_channel = scheduling.top_channels(Landed(spark, data_dir).read(FRONTIER), k=1)
    return top_channel.select("id", *_WORK_DETAILS, "collection_priority")


TOP_PRIORITY_CHANNEL_SQL = f"""
SELECT id, {", ".join(_WORK_DETAILS)}, collection_priority FROM channels_to_query
ORDER BY collection_priority NULLS LAST, id LIMIT 1"""


def collection_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all due channels for collection: queued channels first, then by priority within each tier."""
    landed = Landed(spark, data_dir)
    frontier = landed.read(FRONTIER).select("id", "collection_priority", *_WORK_DETAILS)
    ordered = scheduling.collection_order(frontier, landed.read(QUEUE))
    return ordered.select(
        "id", "position", "tier", "collection_priority", *_WORK_DETAILS
    )


COLLECTION_ORDER_SQL = f"""
SELECT id, row_number() OVER (ORDER BY q.id IS NULL, collection_priority NULLS LAST, id) AS position,
       if(q.id IS NULL, 'new', 'requery') AS tier, collection_priority, {", ".join(_WORK_DETAILS)}
FROM channels_to_query LEFT JOIN channels_to_requery q USING (id)
WHERE q.id IS NOT NULL OR messages_last_queried_at IS NULL"""


def next_channels_to_collect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next ten due channels and their cursors, without a full sort."""
    landed = Landed(spark, data_dir)
    next_channels = scheduling.next_channels(
        landed.read(FRONTIER), landed.read(QUEUE), k=10
    )
    return next_channels.select(
        "id", "position", "tier", "collection_priority", *_WORK_DETAILS
    )


NEXT_CHANNELS_TO_COLLECT_SQL = f"{COLLECTION_ORDER_SQL} QUALIFY position <= 10"


def rank_channels_from_forwards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next 20 channels to collect, ranked using the forward edges in the landed messages."""
    landed = Landed(spark, data_dir)
    pairs = edges.forward_pairs(edges.build_forward_edges(load_latest_targets(landed)))
    return scheduling.rank_by_forwards(landed.read(FRONTIER), pairs, k=20)


RANK_CHANNELS_FROM_FORWARDS_SQL = f"""
WITH {sql.MESSAGES_CTE},
sources AS (
    SELECT fwd_from.channel_id AS id, count(DISTINCT channel_id) AS n, min(distance_from_core + 1) AS offered
    FROM ordinary LEFT JOIN channels_to_query c ON c.id = channel_id GROUP BY 1),
inputs AS (
    SELECT *, coalesce(n, 0) AS inbound, greatest(least(distance_from_core, offered), 0) AS distance
    FROM channels_to_query LEFT JOIN sources USING (id))
SELECT id, row_number() OVER (ORDER BY priority, id)::INT AS position, inbound, distance, priority
FROM {sql.score_channels_sql("inputs")} WHERE priority IS NOT NULL QUALIFY position <= 20"""


def incremental_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's uncollected messages with their monthly query id."""
    landed = Landed(spark, data_dir)
    resume_points = incremental.get_resume_points(landed.read(FRONTIER))
    due_messages = incremental.due_messages(landed.read(MESSAGES), resume_points, AS_OF)
    return due_messages.select(
        "channel_id", "id", "message_date", "is_service", "bin_nr", "query_id"
    )


INCREMENTAL_MESSAGES_SQL = f"WITH {sql.DUE_CTE} SELECT channel_id, id, message_date, is_service, bin_nr FROM due"


def message_query_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log one query per channel and pending month, with its starting message id."""
    workspace = Workspace.trial(spark, data_dir)
    resume_points = incremental.get_resume_points(workspace.state(FRONTIER))
    due_messages = incremental.due_messages(
        workspace.landed.read(MESSAGES), resume_points, AS_OF
    )
    bin_schema = {
        "bin_nr": "int",
        "bin_start": "timestamp",
        "bin_end": "timestamp",
        "nr_messages": "bigint",
    }
    queries = incremental.build_monthly_queries(
        resume_points, due_messages, AS_OF, OWNER
    )
    query_log = workspace.store.write(
        QUERY_LOG.extended(**bin_schema), queries, append=True
    )
    return query_log.select("channel_id", *bin_schema, "message_offset_id", "query_id")


MESSAGE_QUERY_LOG_SQL = f"""
WITH {sql.DUE_CTE}
SELECT channel_id, b.bin_nr, bin_start, bin_end, count(*) FILTER (d.bin_nr = b.bin_nr) AS nr_messages,
       greatest(min(cursor_id), max(d.id) FILTER (d.bin_nr < b.bin_nr)) AS message_offset_id
FROM bins b LEFT JOIN due d USING (channel_id) GROUP BY 1, 2, 3, 4"""


def missed_message_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise messages that would never be collected because a channel's time cursor is ahead of its id cursor."""
    landed = Landed(spark, data_dir)
    return incremental.find_missed_messages(
        landed.read(MESSAGES), landed.read(FRONTIER)
    )


MISSED_MESSAGE_BACKFILL_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, count(*) AS nr_missed, min(m.id) AS first_missed_id, max(m.id) AS last_missed_id,
       min(message_date) AS resume_at
FROM messages m JOIN channels_to_query c ON c.id = channel_id
WHERE m.id > coalesce(last_queried_message_id, 0) AND message_date < messages_last_queried_at GROUP BY ALL"""


def message_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect new messages from all due channels; return each channel's outcome and progress."""
    collector = MessageCollector(
        Workspace.trial(spark, data_dir), create_example_vault(spark), OWNER, AS_OF
    )
    return collector.run().drop("reject_reason")


MESSAGE_COLLECTION_JOB_SQL = f"""
WITH {sql.COLLECTED_CTE}
SELECT c.id, if(is_readable, 'collected', 'rejected') AS outcome,
       count(*) FILTER (NOT is_service) AS nr_ordinary, count(*) FILTER (is_service) AS nr_service,
       count(DISTINCT fwd_from.channel_id) FILTER (NOT is_service) AS nr_forward_targets,
       if(is_readable, greatest(coalesce(cursor_id, 0), max(m.id)), cursor_id) AS last_queried_message_id,
       if(is_readable, greatest(cursor_time, {sql.AS_OF_LITERAL}), cursor_time) AS messages_last_queried_at
FROM chosen c LEFT JOIN collected m ON m.channel_id = c.id
GROUP BY c.id, is_readable, cursor_id, cursor_time"""


def message_collection_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a backfill before it saves progress, resume it, and return the totals.

    The second attempt completes the backfill, and the third is a no-op.
    """
    store_root = scratch_path(spark, "store")
    first, second, third = (
        Backfill(Workspace(spark, data_dir, store_root), AS_OF) for _ in range(3)
    )
    with suppress(InterruptedError), first.workspace.store.begin("backfill-0") as run:
        first.write_months(run, first.due_messages(), range(1))
        run.wait()
        raise InterruptedError(
            "stopped between writing the first month and saving progress"
        )
    second.run(months_per_step=None)
    third.run()
    return third.summary()


MESSAGE_COLLECTION_RESTART_SQL = f"""
WITH {sql.DUE_CTE}
SELECT channel_id, count(*) AS nr_written, max(id) AS last_queried_message_id,
       count(DISTINCT fwd_from.channel_id) FILTER (NOT is_service) AS nr_edges,
       count(fwd_from.channel_id) FILTER (NOT is_service) AS nr_forwards
FROM due GROUP BY channel_id"""


def monthly_collection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: commit month by month, fail in the fourth, resume, and return a monthly summary.

    The second attempt starts from the stored state alone, and catches up on the remaining months in one commit.
    """
    store_root = scratch_path(spark, "store")
    vault = create_example_vault(spark)
    first, second = (
        MessageCollector(Workspace(spark, data_dir, store_root), vault, OWNER, AS_OF)
        for _ in range(2)
    )

    def fail_in_fourth_month(run: Run, months: range) -> None:
        if 3 in months:
            raise InterruptedError("stopped with the month partly written")

    with suppress(InterruptedError):
        MonthlyCollection(first, before_commit=fail_in_fourth_month).run()
    resumed = MonthlyCollection(second)
    resumed.run(months_per_step=None)
    return resumed.summary()


MONTHLY_COLLECTION_JOB_SQL = f"""
WITH {sql.COLLECTED_CTE},
months AS (
    SELECT id, cursor_id, n::INT AS bin_nr, start + to_months(n::INT) AS since, start + to_months(n::INT + 1) AS until
    FROM (SELECT *, unnest(range(date_diff('month', start, {sql.AS_OF_LITERAL}) + 2)) AS n FROM chosen WHERE is_readable)
    WHERE since < {sql.AS_OF_LITERAL})
SELECT b.id AS channel_id, bin_nr, if(bin_nr < 3, 1, 2) AS attempt, count(m.id) AS nr_messages,
       greatest(coalesce(cursor_id, 0), max(max(m.id)) OVER (PARTITION BY b.id ORDER BY bin_nr)) AS saved_cursor,
       min({sql.hmac_sql("from_id")}) AS min_sender
FROM months b LEFT JOIN collected m ON m.channel_id = b.id AND message_date >= since AND message_date < until
GROUP BY b.id, bin_nr, cursor_id"""

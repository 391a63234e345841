"""Registry of job output tables, looked up by name for SQL queries and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl import tables
from snowtrawl.jobs import (
    channel_profile,
    comment_flow,
    content_counts,
    discovery_loop,
    distances,
    keyword_search,
    message_collection,
    monthly_collection,
    name_profile,
    training,
)
from snowtrawl.jobs.compaction import TARGET_FILE_BYTES, CompactionReport, compact
from snowtrawl.lake import loading
from snowtrawl.lake.rewriting import rewrite_table
from snowtrawl.lake.sql import run_sql
from snowtrawl.lake.tables import Lake
from snowtrawl.operators.snapshots import NestedSnapshots
from snowtrawl.sources.store import Store
from snowtrawl.streaming import comments, frontier, messages, records

OUTPUT_TABLES = {
    table.name: table
    for table in (
        tables.FRONTIER,
        tables.FRONTIER_CHANGES,
        tables.QUEUE,
        tables.FORWARD_EDGES,
        tables.URL_EDGES,
        tables.COUNTED_RECOMMENDATIONS,
        *tables.MESSAGE_TABLES,
        tables.NESTED_CHANNELS,
        tables.OVERFLOW_PARTICIPANTS,
        tables.FLAT_CHANNELS,
        tables.WEB_PAGES,
        tables.PAGE_SIGHTINGS,
        tables.QUERY_LOG,
        tables.OUTBOX,
        tables.REJECTED_RECORDS,
        tables.PAIRED_COMMENTS,
        keyword_search.SEEDS,
        keyword_search.REJECTED_KEYWORDS,
        channel_profile.ATTEMPTS,
        discovery_loop.UNREACHABLE,
        name_profile.NAME_LOOKUPS,
        name_profile.UNUSABLE_NAMES,
        content_counts.CONTENT_COUNTS,
        distances.SHORTENED_DISTANCES,
        message_collection.OUTCOMES,
        monthly_collection.COLLECTED_MONTHS,
        comment_flow.LABELLED_CSV,
        training.CHANNEL_LANGUAGES,
        training.COMMENT_SCORES,
        loading.FIELD_STATS,
        loading.LAKE_REJECTS,
        frontier.STREAMED_PROFILES,
        frontier.CHANNELS_AWAITING_HASH,
        messages.LIVE_EDGES,
        messages.FIRST_SEEN_CHANNELS,
        records.THROUGHPUT,
        comments.ROUTED_COMMENTS,
        comments.LABELLED_COMMENTS,
        comments.THUMBNAIL_DETAILS,
    )
}

# One row per member of each stored snapshot, including overflow chunks, with the member's position.
PARTICIPANTS_VIEW = "channel_participants"


def query_store(store: Store, statement: str) -> DataFrame:
    """Run SQL on a store's job outputs and lake tables. Only tables named in the statement are opened."""
    lake, sql = Lake(store), statement.lower()
    views = {name: lake.read(name) for name in lake.table_names() if name in sql}
    views |= {
        name: store.read(table)
        for name, table in OUTPUT_TABLES.items()
        if name in sql and store.parts(table)
    }
    if PARTICIPANTS_VIEW in sql:
        nested = NestedSnapshots(
            store.read(tables.NESTED_CHANNELS), store.read(tables.OVERFLOW_PARTICIPANTS)
        )
        views[PARTICIPANTS_VIEW] = nested.participants()
    return run_sql(store.spark, views, statement)


def compact_by_name(
    store: Store, name: str, target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionReport]:
    """Compact a job output table, or fully rewrite a lake table using its most recent clustering columns."""
    lake, reports = Lake(store), []
    if name in lake.table_names():
        report = rewrite_table(
            store,
            name,
            target_bytes,
            (lake.entry(name).rewritten_with or {}).get("cluster_by", ()),
        )
        before, after = report.before, report.after
        reports.append(
            CompactionReport(
                before.nr_files, before.nr_bytes, after.nr_files, after.nr_bytes
            )
        )
    if name in OUTPUT_TABLES:
        reports.append(compact(store, OUTPUT_TABLES[name], target_bytes))
    if not reports:
        raise ValueError(f"{store.folder.path} has no table {name!r}")
    return reports

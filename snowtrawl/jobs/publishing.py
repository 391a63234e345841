"""Publish the collected crawl data and ingest it into the lake.

Only the pseudonymised output tables are read, so neither the key nor the original values can leak to a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, struct

from snowtrawl.functions.columns import union_all
from snowtrawl.functions.json import to_lake_json
from snowtrawl.jobs.relay import relay_outbox
from snowtrawl.lake.routing import ROUTE_FIELD
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import DOCUMENT_CODEC
from snowtrawl.sources.topics import to_outbox_records, filter_by_topics
from snowtrawl.streaming.job import read_file_stream
from snowtrawl.streaming.records import lake_sink
from snowtrawl.tables import (
    FLAT_CHANNELS,
    OVERFLOW_PARTICIPANTS,
    MESSAGE_TABLES,
    NESTED_CHANNELS,
    OUTBOX,
    QUERY_LOG,
    RECORDS,
)

# Each topic is also the name of its lake table.
PUBLISHED_TABLES = {
    "raw_messages": MESSAGE_TABLES.nested,
    "messages": MESSAGE_TABLES.flat,
    "raw_service_messages": MESSAGE_TABLES.service,
    "raw_channel_metadata": NESTED_CHANNELS,
    "raw_channel_participants": OVERFLOW_PARTICIPANTS,
    "channel_metadata": FLAT_CHANNELS,
    "queries": QUERY_LOG,
}
# Actions have too many schemas for typed columns, and access hashes are keyed by account owner.
VARIANT_PATHS = ("action", "access_hashes")

PROGRESS_DOCUMENT = "publish_progress"
_TOPICS_FOLDER = "_topics"


def publish_collected(store: Store) -> None:
    """Append all unpublished messages, snapshots and log rows to the outbox as unkeyed JSON."""
    progress = store.read_document(PROGRESS_DOCUMENT) or {}
    unpublished = {
        topic: store.additions(table, progress.get(topic))
        for topic, table in PUBLISHED_TABLES.items()
    }
    pending = {topic: parts for topic, parts in unpublished.items() if parts}
    if pending:
        records = (
            _to_lake_records(store.load(PUBLISHED_TABLES[topic], parts), topic)
            for topic, parts in pending.items()
        )
        with store.begin("publish") as run:
            run.append(OUTBOX, union_all(*records))
            run.put_document(
                PROGRESS_DOCUMENT,
                progress | {topic: parts[-1] for topic, parts in pending.items()},
            )


def land_collected(store: Store) -> None:
    """Publish new records and stream the topics into the store's own lake, using a folder in place of a broker.

    Every step resumes from its checkpoint and the sink deduplicates by offset, so rerunning after
    a failure at any point ingests each record exactly once.
    """
    publish_collected(store)
    topics = list(PUBLISHED_TABLES)
    folder = f"{store.folder.path}/{_TOPICS_FOLDER}"

    def write_to_topics(records: DataFrame) -> None:
        filter_by_topics(records, *topics).write.parquet(
            folder, mode="append", compression=DOCUMENT_CODEC
        )

    relay_outbox(store, write_to_topics, "deliver")
    if store.folder.exists(_TOPICS_FOLDER):
        stream = read_file_stream(store.spark, RECORDS, folder)
        sink = lake_sink(
            store, stream, topics, variant_paths=VARIANT_PATHS, name="land-collected"
        )
        sink.start(commit_interval=None).awaitTermination()


def _to_lake_records(df: DataFrame, topic: str) -> DataFrame:
    payload = to_lake_json(struct("*", lit(topic).alias(ROUTE_FIELD)))
    return to_outbox_records(df.drop("action_json"), topic, payload)

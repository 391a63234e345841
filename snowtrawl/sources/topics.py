"""Helpers for publishing to and consuming from topics.

Jobs publish through a transactional outbox in their store: each record is committed with the state
change it describes, so a restart neither loses nor duplicates records. The Kafka functions require
the ``spark-sql-kafka`` package on the classpath.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct

from snowtrawl.functions.json import to_event_json
from snowtrawl.session import get_shuffle_partitions

DISCOVERY_TOPIC = "chans_to_query"
COMMENTS_TOPIC = "comments"
LABELS_TOPIC = "comment_labels"
IMAGES_TOPIC = "comment_images"
UNIFIED_TOPIC = "unified_comments"
METADATA_TOPIC = "collected_metadata"
LAKE_TOPICS = (METADATA_TOPIC, "collected_comments", "sync")

BATCH_RECORDS_PER_PARTITION = 500_000


def to_outbox_records(
    df: DataFrame, topic: str, payload: Column | None = None
) -> DataFrame:
    """Convert each row to an unkeyed outbox record. The payload defaults to the whole row as JSON."""
    payload = to_event_json(struct("*")) if payload is None else payload
    return df.select(lit(topic).alias("topic"), payload.alias("payload"))


def filter_by_topics(records: DataFrame, *topics: str) -> DataFrame:
    """Return the records that belong to the given topics."""
    return records.filter(col("topic").isin(*topics))


def from_kafka_columns(df: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records with string keys and payloads."""
    return df.selectExpr(
        "topic",
        "partition AS partition_nr",
        "offset AS record_offset",
        "timestamp AS record_ts",
        "CAST(key AS string) AS record_key",
        "CAST(value AS string) AS payload",
    )


def to_kafka_columns(records: DataFrame, prefix: str = "") -> DataFrame:
    """Convert outbox records to the schema expected by Spark's Kafka sink."""
    return records.select(
        concat(lit(prefix), "topic").alias("topic"),
        col("record_key").alias("key"),
        col("payload").alias("value"),
    )


def read_kafka_stream(
    spark: SparkSession, servers: str, topics: Sequence[str]
) -> DataFrame:
    """Subscribe to topics, starting from the earliest offsets."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": BATCH_RECORDS_PER_PARTITION
        * get_shuffle_partitions(spark),
    }
    return from_kafka_columns(
        spark.readStream.format("kafka").options(**options).load()
    )


def send_to_kafka(records: DataFrame, servers: str, prefix: str = "") -> None:
    """Send outbox records to Kafka with at-least-once delivery."""
    writer = to_kafka_columns(records, prefix).write.format("kafka")
    writer.option("kafka.bootstrap.servers", servers).save()

"""Queries that decode, transform and audit broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from snowtrawl.jobs.quarantine import quarantine
from snowtrawl.operators import records
from snowtrawl.queries import sql_parts as sql
from snowtrawl.reports.history import audit_delivery
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming.job import COMMIT_INTERVAL_SECONDS
from snowtrawl.tables import RECORDS


def decode_discovery_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode discovery events into typed rows with defaults, flagging and quarantining invalid records."""
    workspace = Workspace.trial(spark, data_dir)
    decoded = records.decode_events_strict(
        records.deduplicate_records(workspace.landed.read(RECORDS))
    )
    with workspace.store.begin("decode") as run:
        quarantine(run, decoded)
    return decoded.drop("topic", "record_ts", "record_key", "payload")


_IDENTITY = {"id": "BIGINT", "access_hash": "BIGINT", "username": "VARCHAR"}
_FIGURES = dict.fromkeys(
    (
        "distance_from_core",
        "nr_forwarding_channels",
        "nr_recommending_channels",
        "nr_linking_channels",
    ),
    "INT",
)
_MISTYPED = " OR ".join(
    f"(json_type(doc, '$.{name}') <> 'NULL' AND {sql.field(name, sql_type)} IS NULL)"
    for name, sql_type in (_IDENTITY | _FIGURES).items()
)
_EVENT_COLUMNS = ", ".join(
    f"if(reject_reason IS NULL, coalesce({sql.field(name, sql_type)}, {default}), NULL) AS {name}"
    for fields, default in ((_IDENTITY, "NULL"), (_FIGURES, "0"))
    for name, sql_type in fields.items()
)
DECODE_DISCOVERY_EVENTS_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT partition_nr, record_offset,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN {_MISTYPED} THEN 'bad_type' END AS reject_reason,
       {_EVENT_COLUMNS}
FROM records WHERE topic = 'chans_to_query'"""


def reshape_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap each payload in a struct, insert timestamp and constant fields, then drop the wrapped payload."""
    transforms = [
        records.wrap_in_struct("originalValue"),
        records.insert_record_time("timestamp"),
        records.insert_constant("message", "Hello World"),
    ]
    reshaped = (
        records.deduplicate_records(Landed(spark, data_dir).read(RECORDS))
        .withColumn("stamped", records.reshape(col("payload"), transforms))
        .withColumn(
            "value",
            records.reshape(col("stamped"), [records.drop_field("originalValue")]),
        )
    )
    field_names = ",".join(reshaped.schema["value"].dataType.fieldNames())
    return reshaped.withColumn("field_names", lit(field_names)).selectExpr(
        *records.RECORD_KEY,
        "record_key",
        "stamped.originalValue AS wrapped_value",
        "field_names",
        "value.timestamp AS inserted_timestamp",
        "value.message AS inserted_message",
    )


RESHAPE_TOPIC_RECORDS_SQL = """
SELECT DISTINCT topic, partition_nr, record_offset, record_key, payload AS wrapped_value,
       'timestamp,message' AS field_names, record_ts AS inserted_timestamp, 'Hello World' AS inserted_message
FROM topic_records"""


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count redelivered, missing, late and malformed records per topic partition."""
    return audit_delivery(
        Landed(spark, data_dir).read(RECORDS), COMMIT_INTERVAL_SECONDS
    )


TOPIC_DELIVERY_AUDIT_SQL = f"""
WITH {sql.RECORDS_CTE},
timed AS (
    SELECT *, max(record_ts) OVER (PARTITION BY topic, partition_nr ORDER BY record_offset) AS newest
    FROM records),
delivered AS (SELECT topic, partition_nr, count(*) AS nr_rows FROM topic_records GROUP BY ALL)
SELECT topic, partition_nr, count(*) AS nr_records, nr_rows - nr_records AS nr_redelivered,
       min(record_offset) AS first_offset, max(record_offset) AS last_offset,
       last_offset - first_offset + 1 - nr_records AS nr_missing,
       count(*) FILTER (record_ts < newest - INTERVAL 300 SECONDS) AS nr_late,
       count(*) FILTER (doc IS NULL) AS nr_malformed
FROM timed JOIN delivered USING (topic, partition_nr) GROUP BY topic, partition_nr, nr_rows"""

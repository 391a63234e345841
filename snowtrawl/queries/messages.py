"""Queries that transform messages for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json

from snowtrawl.jobs.archives import archive_messages, archive_service_messages
from snowtrawl.operators import messages
from snowtrawl.queries import sql_parts as sql
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import MESSAGES, OUTBOX, WEB_PAGES


def flatten_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write non-service messages in nested and flattened form, and return the flattened rows with reaction totals."""
    workspace = Workspace.trial(spark, data_dir)
    flattened_df = archive_messages(workspace.store, workspace.landed.read(MESSAGES))
    return flattened_df.selectExpr(
        "* EXCEPT (reactions)", f"{messages.TOTAL_REACTIONS} AS nr_reactions"
    )


FLATTEN_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, id, fetched_at, message_date, from_id, post_author, text,
       fwd_from.channel_id AS fwd_from_channel_id, fwd_from.channel_post AS fwd_from_channel_post,
       fwd_from.user_id AS fwd_from_user_id, fwd_from.from_name AS fwd_from_from_name,
       fwd_from.sent_at AS fwd_from_sent_at, reply_to.msg_id AS reply_to_msg_id,
       media.kind AS media_kind, media.mime_type AS media_mime_type, media.size_bytes AS media_size_bytes,
       media.webpage.id AS media_webpage_id, media.webpage.url AS media_webpage_url,
       media.webpage.site_name AS media_webpage_site_name, media.webpage.title AS media_webpage_title,
       media.webpage.description AS media_webpage_description, view_count,
       coalesce(list_sum([r.total FOR r IN reactions]), 0)::BIGINT AS nr_reactions
FROM ordinary"""


def service_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write service messages with their full action payload, and return each action's type and field names."""
    workspace = Workspace.trial(spark, data_dir)
    stored_df = archive_service_messages(
        workspace.store, workspace.landed.read(MESSAGES)
    )
    return messages.describe_actions(stored_df)


SERVICE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE},
actions AS (
    SELECT *, CASE WHEN json_valid(action_json)
                   THEN if(json_type(action_json) = 'OBJECT', action_json, NULL) END AS doc
    FROM messages WHERE is_service)
SELECT channel_id, id, message_date, from_id, doc IS NOT NULL AS is_readable,
       {sql.field("kind")} AS action_kind,
       if(is_readable, coalesce(array_to_string(list_sort(list_distinct(json_keys(doc))), ','), ''), NULL)
           AS action_fields
FROM actions"""


def publish_messages_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish messages as unkeyed JSON records, and return them with selected fields parsed from the payload."""
    workspace = Workspace.trial(spark, data_dir)
    records_df = messages.build_message_records(
        messages.latest_messages(workspace.landed.read(MESSAGES))
    )
    published_df = workspace.store.write(OUTBOX, records_df, append=True)
    return published_df.withColumn(
        "fields", from_json("payload", "map<string, string>")
    ).selectExpr(
        "bigint(fields.channel_id) AS channel_id",
        "bigint(fields.id) AS id",
        "topic",
        "payload",
        "fields.fetched_at AS fetched_at_text",
        "fields.message_date AS message_date_text",
        "fields.text AS text",
        "size(filter(map_values(fields), value -> value IS NULL)) AS nr_null_fields",
    )


PUBLISH_MESSAGES_JSON_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, id, if(is_service, 'raw_service_messages', 'raw_messages') AS topic,
       strftime(fetched_at, '%Y-%m-%dT%H:%M:%SZ') AS fetched_at_text,
       strftime(message_date, '%Y-%m-%dT%H:%M:%SZ') AS message_date_text, text,
       {" + ".join(f"({name} IS NULL)::INT" for name in MESSAGES.columns)} AS nr_null_fields
FROM messages"""


def extract_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate embedded web pages, write them as JSON, and return the stored pages."""
    workspace = Workspace.trial(spark, data_dir)
    raw_df = workspace.landed.read(MESSAGES)
    messages_with_pages_df = messages.latest_messages_where(
        raw_df, "NOT is_service AND media.webpage.id IS NOT NULL"
    )
    return workspace.store.write(
        WEB_PAGES,
        messages.aggregate_web_pages(
            messages.extract_page_occurrences(messages_with_pages_df)
        ),
    )


EXTRACT_WEB_PAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT media.webpage.id AS page_id, media.webpage.url, media.webpage.site_name, media.webpage.title,
       media.webpage.description, count(*) OVER page AS nr_messages,
       count(DISTINCT channel_id) OVER page AS nr_channels, min(message_date) OVER page AS first_message_date
FROM ordinary WHERE page_id IS NOT NULL
WINDOW page AS (PARTITION BY media.webpage.id)
QUALIFY row_number() OVER (
    page ORDER BY media.webpage.url IS NULL, message_date DESC, channel_id DESC, id DESC) = 1"""


def content_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's messages, with one column per content type."""
    return messages.content_type_counts(Landed(spark, data_dir).read(MESSAGES))


_TYPE_COUNTS = ", ".join(
    f"count(*) FILTER (NOT is_service AND media.kind = '{kind}') AS {kind}_count"
    for kind in messages.CONTENT_TYPES
)
CONTENT_TYPE_COUNTS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, count(*) AS message_count, {_TYPE_COUNTS} FROM messages GROUP BY channel_id"""

"""Streaming jobs that replay the landed tables and restart from their checkpoint halfway through."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.jobs.profile_writer import ProfileWriter
from snowtrawl.jobs.training import detect_languages, train_hate_speech
from snowtrawl.operators.messages import MESSAGE_HEADER
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import create_example_vault
from snowtrawl.queries.settings import HATE_SPEECH_TEST_FROM, LANGUAGE_TEST_FROM, OWNER
from snowtrawl.sources.topics import IMAGES_TOPIC, LABELS_TOPIC, filter_by_topics
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming import comments, messages, records
from snowtrawl.streaming.frontier import (
    STREAMED_PROFILES,
    frontier_updates,
    profile_channels,
)
from snowtrawl.streaming.replay import replay, replay_multi_source
from snowtrawl.tables import (
    COMMENTS,
    FRONTIER,
    MESSAGES,
    OUTBOX,
    PAIRED_COMMENTS,
    RECORDS,
)


def stream_link_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update forward and link edges as messages arrive; return the stored edges."""
    workspace = Workspace.trial(spark, data_dir)
    raw_messages = workspace.landed.read(MESSAGES).select(
        *MESSAGE_HEADER, "fwd_from", "text"
    )
    replay(raw_messages, "fetched_at", partial(messages.link_stats, workspace.store))
    return workspace.store.read(messages.LIVE_EDGES)


STREAM_LINK_STATS_SQL = f"""
SELECT channel_id AS linking_channel_id, kind, target, count(DISTINCT id) AS nr_messages,
       min(message_date) AS first_message_date, max(message_date) AS last_message_date
FROM (SELECT *, 'forward' AS kind, fwd_from.channel_id::VARCHAR AS target FROM raw_messages
      UNION ALL SELECT *, 'link', unnest({sql.LINKED_NAMES_EXPR}) FROM raw_messages)
WHERE NOT is_service AND target IS NOT NULL GROUP BY ALL"""


def stream_first_seen_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a discovery event on the first forward from each unknown channel; return the events."""
    workspace = Workspace.trial(spark, data_dir)
    raw_messages = workspace.landed.read(MESSAGES).select(*MESSAGE_HEADER, "fwd_from")
    replay(
        raw_messages,
        "fetched_at",
        partial(messages.first_seen_channels, workspace, owner=OWNER),
    )
    return workspace.store.read(messages.FIRST_SEEN_CHANNELS)


STREAM_FIRST_SEEN_CHANNELS_SQL = f"""
WITH {sql.PEERS_CTE}
SELECT id, access_hash, '{OWNER}' AS data_owner FROM open_peers ANTI JOIN channels_to_query USING (id)
WHERE id IN (SELECT fwd_from.channel_id FROM raw_messages WHERE NOT is_service)"""


def stream_message_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the message stream into nested, flat and service tables; return counts and cursors."""
    workspace = Workspace.trial(spark, data_dir)
    replay(
        workspace.landed.read(MESSAGES),
        "fetched_at",
        partial(messages.fan_out, workspace),
    )
    return messages.summarize_fan_out(workspace)


STREAM_MESSAGE_FANOUT_SQL = """
SELECT channel_id, count(*) FILTER (NOT is_service) AS nr_nested, nr_nested AS nr_flat,
       count(*) FILTER (is_service) AS nr_service,
       greatest(max(m.id), coalesce(max(c.last_queried_message_id), 0)) AS last_queried_message_id
FROM (SELECT DISTINCT channel_id, id, fetched_at, is_service FROM raw_messages) m
LEFT JOIN channels_to_query c ON c.id = channel_id GROUP BY channel_id"""


def stream_frontier_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile channels as their discovery events arrive; return the final frontier."""
    workspace = Workspace.trial(spark, data_dir)
    replay(
        workspace.landed.read(RECORDS),
        "record_ts",
        partial(frontier_updates, workspace, owner=OWNER),
    )
    known_channels = workspace.initial_state(FRONTIER).selectExpr(
        "id", "true AS was_known"
    )
    return (
        workspace.state(FRONTIER)
        .join(known_channels, "id", "left")
        .selectExpr(
            "id",
            "was_known IS NULL AS is_new",
            "channel_last_queried_at",
            "nr_messages",
            "coalesce(nr_recommending_channels, 0) AS nr_recommending_channels",
            "distance_from_core",
        )
    )


STREAM_FRONTIER_UPDATES_SQL = f"""
WITH {sql.RECORDS_CTE}, {sql.FETCHES_CTE},
announced AS (
    SELECT {sql.field("id", "BIGINT")} AS id, max(record_ts) AS last_event,
           min(coalesce({sql.field("distance_from_core", "INT")}, 0)) AS distance,
           min({sql.field("access_hash", "BIGINT")}) AS event_hash
    FROM records WHERE topic = 'chans_to_query' AND id IS NOT NULL GROUP BY 1),
offers AS (
    SELECT r.id, count(DISTINCT channel_id) AS nr_sources, min(distance + 1) AS offered,
           min(r.access_hash) AS listed_hash
    FROM last_recommendations r JOIN announced a ON a.id = channel_id GROUP BY 1)
SELECT id, c.id IS NULL AS is_new, greatest(channel_last_queried_at, last_event) AS channel_last_queried_at,
       if(s.channel_id IS NULL, nr_messages, message_count) AS nr_messages,
       (coalesce(nr_recommending_channels, 0) + coalesce(nr_sources, 0))::INT AS nr_recommending_channels,
       least(distance_from_core, distance, offered) AS distance_from_core
FROM channels_to_query c FULL JOIN announced a USING (id) FULL JOIN offers USING (id)
LEFT JOIN last_snapshots s ON s.channel_id = a.id
WHERE coalesce(c.id, event_hash, listed_hash) IS NOT NULL"""


def stream_profile_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build full channel profiles as events arrive, using a saved language model; return each query's outcome."""
    workspace = Workspace.trial(spark, data_dir)
    detect_languages(workspace, LANGUAGE_TEST_FROM)
    writer = ProfileWriter(workspace, create_example_vault(spark), OWNER)
    replay(
        workspace.landed.read(RECORDS), "record_ts", partial(profile_channels, writer)
    )
    return workspace.store.read(STREAMED_PROFILES).drop("query_date")


STREAM_PROFILE_CHANNELS_SQL = f"""
WITH {sql.RESPONSES_CTE},
asked AS (
    SELECT partition_nr, record_offset, id FROM announced
    UNION SELECT partition_nr, record_offset, unnest(chats).id
    FROM announced JOIN answers ON channel_id = id AND usable)
SELECT partition_nr, record_offset, id, coalesce(outcome, 'failed') AS outcome,
       if(usable, own.participants_count, NULL) AS nr_participants, if(usable, message_count, NULL) AS nr_messages
FROM asked LEFT JOIN answers ON channel_id = id WHERE id IS NOT NULL"""


def stream_topic_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute throughput and malformed record counts per topic in five-minute windows."""
    workspace = Workspace.trial(spark, data_dir)
    replay(
        workspace.landed.read(RECORDS),
        "record_ts",
        partial(records.topic_throughput, workspace.store),
    )
    return workspace.store.read(records.THROUGHPUT)


STREAM_TOPIC_THROUGHPUT_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT topic, time_bucket(INTERVAL 300 SECONDS, record_ts) AS window_start, count(*) AS nr_records,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       count(*) FILTER (doc IS NULL) AS nr_malformed
FROM records GROUP BY ALL"""


def stream_route_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route incoming comments to the keyword, liked and thumbnail outputs; return the routed comments."""
    workspace = Workspace.trial(spark, data_dir)
    replay(
        workspace.landed.read(COMMENTS),
        "fetched_at",
        partial(comments.route, workspace),
    )
    return workspace.store.read(comments.ROUTED_COMMENTS).select(
        "comment_id", "fetched_at", "route", "video_id"
    )


STREAM_ROUTE_COMMENTS_SQL = f"""
WITH {sql.PHRASES_CTE}
SELECT DISTINCT comment_id, fetched_at, route, video_id
FROM (SELECT *, unnest(['keyword', 'liked', 'thumbnail']) AS route, unnest([has_keyword, is_liked, true]) AS takes
      FROM {sql.flag_comments_sql("video_comments")})
WHERE takes"""


def stream_label_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a hate speech detector, then label streamed comments that are liked or match a keyword."""
    workspace = Workspace.trial(spark, data_dir)
    train_hate_speech(workspace, HATE_SPEECH_TEST_FROM)
    replay(
        workspace.landed.read(COMMENTS),
        "fetched_at",
        partial(comments.label, workspace),
    )
    return workspace.store.read(comments.LABELLED_COMMENTS).select(
        "comment_id", "fetched_at", "video_id", "label"
    )


STREAM_LABEL_COMMENTS_SQL = f"""
WITH {sql.PHRASES_CTE}
SELECT DISTINCT comment_id, fetched_at, video_id FROM {sql.flag_comments_sql("video_comments")}
WHERE has_keyword OR is_liked"""


def stream_attach_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store thumbnails as their videos' comments arrive; return the image records that were published."""
    workspace = Workspace.trial(spark, data_dir)
    raw_comments = workspace.landed.read(COMMENTS).select(
        "comment_id", "fetched_at", "video_id"
    )
    replay(raw_comments, "fetched_at", partial(comments.illustrate, workspace))
    schema = "comment_id string, fetched_at timestamp, video_id string, image_bytes bigint, image_sha256 string"
    return workspace.store.read(OUTBOX).selectExpr(
        f"inline(array(from_json(payload, '{schema}')))"
    )


STREAM_ATTACH_THUMBNAILS_SQL = """
SELECT DISTINCT comment_id, fetched_at, video_id, octet_length(thumbnail) AS image_bytes,
       sha256(thumbnail) AS image_sha256
FROM video_comments JOIN videos USING (video_id) WHERE image_bytes > 0"""


def stream_unify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join label and image records at most one hour apart, emitting each matched comment once."""
    workspace = Workspace.trial(spark, data_dir)
    sources = [
        filter_by_topics(workspace.landed.read(RECORDS), topic)
        for topic in (LABELS_TOPIC, IMAGES_TOPIC)
    ]
    replay_multi_source(sources, "record_ts", partial(comments.unify, workspace.store))
    return workspace.store.read(PAIRED_COMMENTS).select(
        "uuid", "video_id", "label", "image_path"
    )


STREAM_UNIFY_COMMENTS_SQL = f"""
WITH {sql.RECORDS_CTE}, halves AS (SELECT topic, record_ts, {sql.field("uuid")} AS uuid FROM records)
SELECT DISTINCT uuid FROM halves l JOIN halves i USING (uuid)
WHERE l.topic = 'comment_labels' AND i.topic = 'comment_images'
  AND abs(epoch_us(l.record_ts) - epoch_us(i.record_ts)) <= 3600000000"""

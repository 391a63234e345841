"""Queries for video comment enrichment and hate speech classification."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.jobs import comment_flow, training
from snowtrawl.operators import comments
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.settings import (
    AS_OF,
    BATCH,
    HATE_SPEECH_TEST_FROM,
    NR_VIDEOS,
    REGION,
)
from snowtrawl.reports import videos
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import COMMENTS, RECORDS, VIDEOS

COMMENT_ARCHIVE = Table(
    "comment_archive",
    {
        name: COMMENTS.columns[name]
        for name in ("comment_id", "video_id", *comments.COMMENT_FIELDS)
    },
    file_format="csv",
)

_FIELDS = ", ".join(comments.COMMENT_FIELDS)


def comment_hate_speech_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route, label and merge the comments on a country's most viewed videos, and return the CSV rows."""
    workspace = Workspace.trial(spark, data_dir)
    return comment_flow.label_top_comments(
        workspace, REGION, NR_VIDEOS, HATE_SPEECH_TEST_FROM, AS_OF
    )


COMMENT_HATE_SPEECH_JOB_SQL = f"""
WITH {sql.COMMENTS_CTE}, {sql.TOP_VIDEOS_CTE}, {sql.PHRASES_CTE}
SELECT comment_id, video_id, {_FIELDS}, has_keyword, is_liked, octet_length(thumbnail) AS image_bytes
FROM {sql.flag_comments_sql("comments")} JOIN top_videos USING (video_id)
WHERE (has_keyword OR is_liked) AND image_bytes > 0"""


def top_video_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the comments on a country's most viewed videos, each with a UUID."""
    landing_zone = Landed(spark, data_dir)
    return comments.top_video_comments(
        landing_zone.read(VIDEOS), landing_zone.read(COMMENTS), REGION, NR_VIDEOS
    )


TOP_VIDEO_COMMENTS_SQL = f"""
WITH {sql.COMMENTS_CTE}, {sql.TOP_VIDEOS_CTE}
SELECT comment_id, video_id, video_rank, {_FIELDS} FROM comments JOIN top_videos USING (video_id)"""


def attach_thumbnails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one thumbnail per commented video and join its metadata to each comment."""
    workspace = Workspace.trial(spark, data_dir)
    latest_comments_df = comments.latest_comments(workspace.landed.read(COMMENTS))
    with workspace.store.begin("thumbnails") as run:
        images_df = comment_flow.store_thumbnails(
            run, workspace.landed.read(VIDEOS), latest_comments_df
        )
    return comments.attach_images(latest_comments_df, images_df).select(
        "comment_id",
        "video_id",
        "has_image",
        "image_bytes",
        "image_sha256",
        "image_path",
    )


ATTACH_THUMBNAILS_SQL = f"""
WITH {sql.COMMENTS_CTE}
SELECT comment_id, video_id, thumbnail IS NOT NULL AS has_image, octet_length(thumbnail) AS image_bytes,
       sha256(thumbnail) AS image_sha256
FROM comments LEFT JOIN (FROM videos WHERE octet_length(thumbnail) > 0) USING (video_id)"""


def unify_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join label and image records on UUID and publish one row per matched UUID."""
    workspace = Workspace.trial(spark, data_dir)
    return comment_flow.unify_records(
        workspace.store, workspace.landed.read(RECORDS), BATCH
    )


UNIFY_COMMENTS_SQL = f"""
WITH {sql.RECORDS_CTE},
halves AS (
    SELECT *, {sql.field("uuid")} AS uuid FROM records
    QUALIFY row_number() OVER (PARTITION BY uuid, topic {sql.LATEST_RECORD_ORDER}) = 1),
images AS (
    SELECT uuid, record_ts AS image_ts, {sql.field("image_path")} AS image_path,
           {sql.field("image_bytes", "BIGINT")} AS image_bytes
    FROM halves WHERE topic = 'comment_images')
SELECT uuid, {sql.field("video_id")} AS video_id, {sql.field("user_id")} AS user_id,
       {sql.field("text")} AS text, {sql.field("likes", "INT")} AS likes,
       TRY_CAST({sql.field("date")} AS TIMESTAMPTZ) AS comment_date, {sql.field("replies", "INT")} AS replies,
       {sql.field("label")} AS label, image_path, image_bytes, greatest(record_ts, image_ts) AS unified_at
FROM halves JOIN images USING (uuid) WHERE topic = 'comment_labels'"""


def unpaired_comment_halves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return comments that cannot be merged yet because their label or image record is missing."""
    return comments.find_unmatched_enrichments(
        comments.decode_enrichment_records(Landed(spark, data_dir).read(RECORDS))
    )


UNPAIRED_COMMENT_HALVES_SQL = f"""
WITH {sql.RECORDS_CTE}
SELECT {sql.field("uuid")} AS uuid, if(min(topic) = 'comment_labels', 'image', 'label') AS missing_half,
       min(record_ts) AS waiting_since
FROM records WHERE topic IN ('comment_labels', 'comment_images') AND uuid IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT topic) = 1"""


def hate_speech_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write merged comments to CSV and count the hate speech labels in the written files."""
    workspace = Workspace.trial(spark, data_dir)
    merged_df = comments.merge_enrichments(
        comments.decode_enrichment_records(workspace.landed.read(RECORDS))
    )
    return comments.count_hate_speech(
        workspace.store.write(comment_flow.UNIFIED_CSV, merged_df)
    )


HATE_SPEECH_COUNT_SQL = f"""
SELECT count(*) AS nr_comments, count(*) FILTER (label = 'hate speech') AS nr_hate_speech
FROM ({UNIFY_COMMENTS_SQL})"""


def comments_csv_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write comments to CSV and read them back in a lossless round trip."""
    workspace = Workspace.trial(spark, data_dir)
    return workspace.store.write(
        COMMENT_ARCHIVE, comments.latest_comments(workspace.landed.read(COMMENTS))
    )


COMMENTS_CSV_ARCHIVE_SQL = (
    f"WITH {sql.COMMENTS_CTE} SELECT comment_id, video_id, {_FIELDS} FROM comments"
)


def classify_hate_speech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on hand-labelled comments before the test cutoff, then score and label all comments."""
    scored_df = training.classify_comments(
        Workspace.trial(spark, data_dir), HATE_SPEECH_TEST_FROM
    )
    return scored_df.drop("hate_label")


CLASSIFY_HATE_SPEECH_SQL = f"""
WITH {sql.COMMENTS_CTE}
SELECT comment_id, CASE WHEN hate_label IS NULL THEN 'unlabelled'
                        WHEN comment_date < '{HATE_SPEECH_TEST_FROM}' THEN 'train' ELSE 'test' END AS role
FROM comments"""


def hate_speech_by_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hate speech comments and their distinct authors per video."""
    landing_zone = Landed(spark, data_dir)
    return videos.summarize_hate_speech_by_video(
        landing_zone.read(RECORDS), landing_zone.read(VIDEOS)
    )


HATE_SPEECH_BY_VIDEO_SQL = f"""
WITH {sql.RECORDS_CTE},
verdicts AS (
    SELECT {sql.field("uuid")} AS uuid, {sql.field("video_id")} AS video_id,
           {sql.field("user_id")} AS user_id, {sql.field("label")} = 'hate speech' AS hateful
    FROM records WHERE topic = 'comment_labels' AND uuid IS NOT NULL AND video_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY uuid {sql.LATEST_RECORD_ORDER}) = 1)
SELECT video_id, region_code, count(*) AS nr_labelled, count(*) FILTER (hateful) AS nr_hate_speech,
       count(DISTINCT user_id) FILTER (hateful) AS nr_hate_users, nr_hate_speech / nr_labelled AS hate_share
FROM verdicts LEFT JOIN videos USING (video_id) GROUP BY 1, 2"""


def video_collection_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the collection status of each video's thumbnail, comments, metadata and transcript."""
    return videos.get_collection_status(
        *map(Landed(spark, data_dir).read, (VIDEOS, COMMENTS, RECORDS))
    )


VIDEO_COLLECTION_STATUS_SQL = f"""
WITH {sql.COMMENTS_CTE}, {sql.RECORDS_CTE},
collected AS (
    SELECT {sql.field("video_id")} AS id, lower({sql.field("table")}) AS kind, record_ts,
           {sql.field("statistics.views", "BIGINT")} AS nr_views, length({sql.field("transcript")}) AS chars
    FROM records WHERE topic = 'collected_metadata'
    QUALIFY row_number() OVER (PARTITION BY id, kind {sql.LATEST_RECORD_ORDER}) = 1)
SELECT video_id, coalesce(octet_length(thumbnail) > 0, false) AS has_thumbnail,
       (SELECT count(*) FROM comments c WHERE c.video_id = v.video_id) AS nr_comments,
       m.record_ts AS metadata_at, m.nr_views AS collected_views, t.chars::INT AS transcript_chars
FROM videos v LEFT JOIN collected m ON m.id = video_id AND m.kind = 'video-metadata'
LEFT JOIN collected t ON t.id = video_id AND t.kind = 'video-transcripts'"""

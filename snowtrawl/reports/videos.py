"""Per-video reports on collection status and hate speech."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, lower

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.json import json_field, json_fields, with_parsed_json
from snowtrawl.operators.comments import HATE_SPEECH, latest_comments
from snowtrawl.operators.records import ARRIVAL_ORDER
from snowtrawl.plans.versions import keep_latest
from snowtrawl.sources.topics import LABELS_TOPIC, METADATA_TOPIC, filter_by_topics


def get_collection_status(
    videos: DataFrame, fetched_comments: DataFrame, records: DataFrame
) -> DataFrame:
    """Return each video's thumbnail status, comment count, latest metadata and latest transcript length."""
    parsed_records = with_parsed_json(filter_by_topics(records, METADATA_TOPIC)).select(
        *ARRIVAL_ORDER,
        *json_fields(video_id="string"),
        lower(json_field("table", "string")).alias("table_name"),
        json_field("statistics.views", "bigint").alias("views"),
        length(json_field("transcript", "string")).alias("chars"),
    )

    def build_latest_record_expr(table_name: str, value_col: str) -> str:
        record = f"struct({', '.join(ARRIVAL_ORDER)}, {value_col})"
        return f"max({record}) FILTER (WHERE table_name = '{table_name}')"

    latest_records = parsed_records.groupBy("video_id").agg(
        *exprs(
            f"{build_latest_record_expr('video-metadata', 'views')} AS metadata",
            f"{build_latest_record_expr('video-transcripts', 'chars')} AS transcript",
        )
    )
    comment_counts = latest_comments(fetched_comments).groupBy("video_id").count()
    return (
        videos.selectExpr(
            "video_id", "(length(thumbnail) > 0) IS TRUE AS has_thumbnail"
        )
        .join(comment_counts, "video_id", "left")
        .join(latest_records, "video_id", "left")
        .selectExpr(
            "video_id",
            "has_thumbnail",
            "coalesce(count, 0) AS nr_comments",
            "metadata.record_ts AS metadata_at",
            "metadata.views AS collected_views",
            "transcript.chars AS transcript_chars",
        )
    )


def summarize_hate_speech_by_video(records: DataFrame, videos: DataFrame) -> DataFrame:
    """Aggregate the latest comment labels per video and count the distinct users who posted hate speech."""
    labels = with_parsed_json(filter_by_topics(records, LABELS_TOPIC)).select(
        *ARRIVAL_ORDER,
        *json_fields(uuid="string", video_id="string", user_id="string"),
        (json_field("label", "string") == HATE_SPEECH).alias("is_hateful"),
    )
    counts = (
        keep_latest(labels.dropna(subset=["uuid", "video_id"]), ["uuid"], ARRIVAL_ORDER)
        .groupBy("video_id")
        .agg(
            *exprs(
                "count(*) AS nr_labelled",
                "count_if(is_hateful) AS nr_hate_speech",
                "count(DISTINCT if(is_hateful, user_id, NULL)) AS nr_hate_users",
            )
        )
    )
    return counts.join(videos, "video_id", "left").selectExpr(
        "video_id",
        "region_code",
        "nr_labelled",
        "nr_hate_speech",
        "nr_hate_users",
        "nr_hate_speech / nr_labelled AS hate_share",
    )

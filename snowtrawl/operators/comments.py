"""Select and route video comments, attach thumbnails, and merge enrichments by UUID."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc_nulls_last, struct, when

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.functions.json import json_field, json_fields, with_parsed_json
from snowtrawl.operators.keywords import find_phrase_matches
from snowtrawl.operators.records import ARRIVAL_ORDER
from snowtrawl.plans.ordering import top_k_rows
from snowtrawl.plans.skew import skew_join
from snowtrawl.plans.versions import keep_latest, drop_superseded
from snowtrawl.sources.topics import IMAGES_TOPIC, LABELS_TOPIC, filter_by_topics

HATE_SPEECH = "hate speech"
NEUTRAL = "neutral"

VERSION_KEY = ("comment_id", "fetched_at")
COMMENT_FIELDS = ("user_id", "text", "likes", "comment_date", "replies")


def latest_comments(fetched_comments: DataFrame) -> DataFrame:
    """Return the most recently fetched version of each comment."""
    return keep_latest(fetched_comments, ["comment_id"], ["fetched_at"])


def with_uuid(comments: DataFrame) -> DataFrame:
    """Add the deterministic UUID used as the key for merging a comment's enrichments."""
    return comments.withColumn("uuid", stable_uuid("comment", "comment_id"))


def top_video_comments(
    videos: DataFrame, fetched_comments: DataFrame, region: str, k: int
) -> DataFrame:
    """Return the comments on a region's ``k`` most viewed videos, with a UUID and the video's rank."""
    regional_videos = videos.filter(col("region_code") == region).select(
        "video_id", "view_count"
    )
    top_videos = top_k_rows(
        regional_videos, [desc_nulls_last("view_count"), "video_id"], k, "video_rank"
    )
    candidates = skew_join(
        fetched_comments, top_videos, "video_id", spread_by=VERSION_KEY
    )
    current_comments = drop_superseded(
        latest_comments(candidates), fetched_comments, ["comment_id"], "fetched_at"
    )
    return with_uuid(current_comments).select(
        "comment_id", "uuid", "video_id", "video_rank", *COMMENT_FIELDS
    )


def flag_comments(
    comments: DataFrame, keywords: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    """Add ``has_keyword`` and ``is_liked`` to comments uniquely identified by ``key_cols``."""
    matches = find_phrase_matches(
        comments.select(*key_cols, "text"), keywords.select("keyword")
    )
    matched_keys = matches.selectExpr(*key_cols, "true AS has_keyword").distinct()
    return with_exprs(
        comments.join(matched_keys, list(key_cols), "left"),
        has_keyword="has_keyword IS TRUE",
        is_liked="(likes > 0) IS TRUE",
    )


def route_comments(flagged_comments: DataFrame) -> DataFrame:
    """Return one row per comment and applicable ``route``. Every comment gets the thumbnail route."""
    routes_expr = "array(if(has_keyword, 'keyword', NULL), if(is_liked, 'liked', NULL), 'thumbnail')"
    return flagged_comments.selectExpr("*", f"explode({routes_expr}) AS route").filter(
        "route IS NOT NULL"
    )


def commented_thumbnails(videos: DataFrame, comments: DataFrame) -> DataFrame:
    """Return one thumbnail per video that has comments, skipping empty thumbnails."""
    commented_video_ids = comments.select("video_id").distinct()
    thumbnails = videos.filter("length(thumbnail) > 0").select("video_id", "thumbnail")
    return thumbnails.join(commented_video_ids, "video_id", "left_semi")


def extract_image_metadata(stored_thumbnails: DataFrame) -> DataFrame:
    """Return the size, digest and path (``<data file>#<video id>``) of thumbnails read from storage."""
    return stored_thumbnails.selectExpr(
        "video_id",
        "bigint(length(thumbnail)) AS image_bytes",
        "sha2(thumbnail, 256) AS image_sha256",
        "_metadata.file_path || '#' || video_id AS image_path",
    )


def attach_images(comments: DataFrame, images: DataFrame) -> DataFrame:
    """Add ``has_image`` and the image metadata of each comment's video."""
    joined = skew_join(comments, images, "video_id", "left", spread_by=["comment_id"])
    return with_exprs(joined, has_image="image_path IS NOT NULL")


def decode_enrichment_records(records: DataFrame) -> DataFrame:
    """Decode the comment enrichment records produced by the classifier and the thumbnail step.

    Adds ``uuid``, a ``label_half`` or ``image_half`` struct, and a ``reject_reason`` for invalid records.
    """
    label_struct = struct(
        *json_fields(video_id="string", user_id="string", text="string", likes="int"),
        json_field("date", "timestamp").alias("comment_date"),
        *json_fields(replies="int", label="string"),
    )
    image_struct = struct(*json_fields(image_path="string", image_bytes="bigint"))
    enrichments = with_exprs(
        with_parsed_json(filter_by_topics(records, LABELS_TOPIC, IMAGES_TOPIC)),
        uuid=json_field("uuid", "string"),
        label_half=when(col("topic") == LABELS_TOPIC, label_struct),
        image_half=when(col("topic") == IMAGES_TOPIC, image_struct),
    )
    reason_expr = "CASE WHEN document IS NULL THEN 'malformed' WHEN uuid IS NULL THEN 'no_uuid' END"
    return enrichments.selectExpr(
        "* EXCEPT (document)", f"{reason_expr} AS reject_reason"
    )


def merge_enrichments(enrichments: DataFrame) -> DataFrame:
    """Merge the latest label and image records into one row for each UUID that has both.

    Uses a single aggregation instead of a join, so duplicate records cannot cause fan-out.
    """
    arrival_order = f"struct({', '.join(ARRIVAL_ORDER)})"
    merged = (
        enrichments.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(
            *exprs(
                f"max_by(label_half, if(label_half IS NULL, NULL, {arrival_order})) AS label_half",
                f"max_by(image_half, if(image_half IS NULL, NULL, {arrival_order})) AS image_half",
                "max(record_ts) AS unified_at",
            )
        )
    )
    complete = merged.filter("label_half IS NOT NULL AND image_half IS NOT NULL")
    return complete.select("uuid", "label_half.*", "image_half.*", "unified_at")


def find_unmatched_enrichments(enrichments: DataFrame) -> DataFrame:
    """Return the UUIDs that have records on only one of the two topics, with their earliest timestamp."""
    uuid_stats = (
        enrichments.filter("uuid IS NOT NULL")
        .groupBy("uuid")
        .agg(
            *exprs(
                f"count_if(topic = '{LABELS_TOPIC}') AS nr_labels",
                "count(*) AS nr_records",
                "min(record_ts) AS waiting_since",
            )
        )
    )
    return uuid_stats.filter("nr_labels IN (0, nr_records)").selectExpr(
        "uuid", "if(nr_labels = 0, 'label', 'image') AS missing_half", "waiting_since"
    )


def count_hate_speech(labelled_comments: DataFrame) -> DataFrame:
    """Return one row with the total comment count and the count whose label equals ``HATE_SPEECH``."""
    return labelled_comments.selectExpr(
        "count(*) AS nr_comments",
        f"count_if(label = '{HATE_SPEECH}') AS nr_hate_speech",
    )

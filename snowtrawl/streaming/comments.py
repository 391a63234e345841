"""Streaming jobs for video comments and their label and image enrichments."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, window

from snowtrawl.functions.columns import exprs
from snowtrawl.models.hate_speech import HateSpeechModel
from snowtrawl.operators import comments
from snowtrawl.operators.comments import VERSION_KEY
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import (
    IMAGES_TOPIC,
    LABELS_TOPIC,
    UNIFIED_TOPIC,
    to_outbox_records,
)
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming.fetches import deduplicate_fetches
from snowtrawl.streaming.job import StreamJob
from snowtrawl.tables import COMMENTS, KEYWORDS, OUTBOX, PAIRED_COMMENTS, VIDEOS

JOIN_WINDOW = timedelta(hours=1)

ROUTED_COMMENTS = Table(
    "routed_comments", {**COMMENTS.columns, "route": "string"}, partition_by=("route",)
)
LABELLED_COMMENTS = Table(
    "labelled_comments", {**COMMENTS.columns, "score": "double", "label": "string"}
)
STREAMED_THUMBNAILS = Table(
    "streamed_thumbnails", {"video_id": "string", "thumbnail": "binary"}
)
THUMBNAIL_DETAILS = Table(
    "thumbnail_details",
    {
        "video_id": "string",
        "image_bytes": "bigint",
        "image_sha256": "string",
        "image_path": "string",
    },
)


def route(workspace: Workspace, fetched: DataFrame) -> StreamJob:
    """Write each fetched comment version exactly once to every matching route.

    Keywords are reloaded for every batch, so changes to the list apply without a restart.
    """

    def write_batch(run: Run, batch: DataFrame) -> None:
        keywords = workspace.landed.read(KEYWORDS)
        flagged = comments.flag_comments(
            deduplicate_fetches(run, batch, VERSION_KEY, "route"), keywords, VERSION_KEY
        )
        run.append(ROUTED_COMMENTS, comments.route_comments(flagged))

    return StreamJob("route-comments", workspace.store, fetched, write_batch)


def label(workspace: Workspace, fetched: DataFrame) -> StreamJob:
    """Label each version of a liked or keyword-matching comment once, using the saved hate speech model."""
    model = HateSpeechModel.load(workspace.store)

    def write_batch(run: Run, batch: DataFrame) -> None:
        keywords = workspace.landed.read(KEYWORDS)
        flagged = comments.flag_comments(
            deduplicate_fetches(run, batch, VERSION_KEY, "label"), keywords, VERSION_KEY
        )
        routed = run.scratch.keep(flagged.filter("has_keyword OR is_liked"))
        labels = model.label(routed.select(*VERSION_KEY, "text"))
        run.append(LABELLED_COMMENTS, routed.join(labels, [*VERSION_KEY]))
        enrichments = comments.with_uuid(
            run.written(LABELLED_COMMENTS)
        ).withColumnRenamed("comment_date", "date")
        run.append(
            OUTBOX, to_outbox_records(enrichments.drop("hate_label"), LABELS_TOPIC)
        )

    return StreamJob("label-comments", workspace.store, fetched, write_batch)


def illustrate(workspace: Workspace, fetched: DataFrame) -> StreamJob:
    """Store a video's thumbnail when its first comment arrives, and publish each comment's image record."""

    def write_batch(run: Run, batch: DataFrame) -> None:
        new_comments = deduplicate_fetches(run, batch, VERSION_KEY, "illustrate")
        existing = run.store.read(THUMBNAIL_DETAILS)
        thumbnails = comments.commented_thumbnails(
            workspace.landed.read(VIDEOS), new_comments
        )
        run.append(
            STREAMED_THUMBNAILS, thumbnails.join(existing, "video_id", "left_anti")
        )
        run.append(
            THUMBNAIL_DETAILS,
            comments.extract_image_metadata(run.written(STREAMED_THUMBNAILS)),
        )
        with_images = comments.attach_images(
            new_comments, existing.union(run.written(THUMBNAIL_DETAILS))
        )
        enrichments = comments.with_uuid(
            with_images.filter("has_image").drop("has_image")
        )
        run.append(OUTBOX, to_outbox_records(enrichments, IMAGES_TOPIC))

    return StreamJob(
        "illustrate-comments",
        workspace.store,
        fetched.select(*VERSION_KEY, "video_id"),
        write_batch,
    )


def unify(
    store: Store,
    label_records: DataFrame,
    image_records: DataFrame,
    holding_time: timedelta = JOIN_WINDOW,
) -> StreamJob:
    """Publish each comment once, as soon as its label and image records match within ``holding_time``.

    State is evicted only after both streams' watermarks have passed it, so either stream may lag indefinitely.
    """
    pairs = _join_within_window(
        comments.decode_enrichment_records(label_records),
        comments.decode_enrichment_records(image_records),
        holding_time,
    )

    def write_batch(run: Run, batch: DataFrame) -> None:
        matched = run.scratch.keep(
            batch.groupBy("uuid").agg(expr("min(struct(label, image)) AS pair"))
        )
        published = run.store.read(PAIRED_COMMENTS).join(matched, "uuid", "left_semi")
        unpublished = matched.join(published, "uuid", "left_anti")
        run.append(
            PAIRED_COMMENTS,
            unpublished.select("uuid", "pair.label.half.*", "pair.image.half.*"),
        )
        run.append(
            OUTBOX, to_outbox_records(run.written(PAIRED_COMMENTS), UNIFIED_TOPIC)
        )

    return StreamJob("unify-comments", store, pairs, write_batch, "update")


def _join_within_window(
    labels: DataFrame, images: DataFrame, holding_time: timedelta
) -> DataFrame:
    """Return at least one (uuid, label, image) row per UUID whose label and image match within ``holding_time``.

    A stream-stream join would produce the cross product of the duplicates on each side, so records
    are aggregated by UUID and sliding window instead. Each window spans twice ``holding_time``, and
    only the records closest to its midpoint on either side are needed to detect a match.
    This keeps the state size per window constant, and the watermark evicts expired windows.
    """
    holding_micros = holding_time // timedelta(microseconds=1)
    if holding_micros <= 0:
        raise ValueError("the holding time must be positive")
    holding_interval = f"{holding_micros} microseconds"
    window_duration = f"{2 * holding_micros} microseconds"

    def build_candidates_expr(column: str) -> str:
        timestamped = f"struct(unix_micros(record_ts) AS at, {column} AS half)"
        is_before_midpoint = (
            f"unix_micros(record_ts) < unix_micros(window.start) + {holding_micros}"
        )
        last_before = f"max(if({column} IS NOT NULL AND {is_before_midpoint}, {timestamped}, NULL))"
        first_after = f"min(if({column} IS NOT NULL AND NOT {is_before_midpoint}, {timestamped}, NULL))"
        return f"array({last_before}, {first_after})"

    # Watermark each stream separately so that Spark's global watermark follows the slower one.
    labels, images = (
        df.filter("uuid IS NOT NULL").withWatermark("record_ts", holding_interval)
        for df in (labels, images)
    )
    return (
        labels.unionByName(images)
        .withColumn("window", window("record_ts", window_duration, holding_interval))
        .groupBy("uuid", "window")
        .agg(
            *exprs(
                f"{build_candidates_expr('label_half')} AS labels",
                f"{build_candidates_expr('image_half')} AS images",
            )
        )
        .selectExpr("uuid", "images", "explode(labels) AS label")
        .selectExpr("uuid", "label", "explode(images) AS image")
        .filter(f"abs(label.at - image.at) <= {holding_micros}")
    )

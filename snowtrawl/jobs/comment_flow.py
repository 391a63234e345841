"""Detect and count hate speech in the comments on a country's most viewed videos."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snowtrawl.functions.time import run_name
from snowtrawl.jobs.quarantine import quarantine
from snowtrawl.jobs.training import train_hate_speech
from snowtrawl.operators import comments
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import COMMENTS_TOPIC, UNIFIED_TOPIC, to_outbox_records
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import COMMENTS, KEYWORDS, OUTBOX, PAIRED_COMMENTS, VIDEOS

_COMMENT_COLUMNS = {
    "comment_id": "string",
    "uuid": "string",
    "video_id": "string",
    "user_id": "string",
    "text": "string",
    "likes": "int",
    "comment_date": "timestamp",
    "replies": "int",
    "has_keyword": "boolean",
    "is_liked": "boolean",
}

ROUTES = Table(
    "comment_routes", {**_COMMENT_COLUMNS, "route": "string"}, partition_by=("route",)
)
THUMBNAILS = Table("thumbnails", {"video_id": "string", "thumbnail": "binary"})
LABELLED_CSV = Table(
    "labelled_top_comments",
    {**_COMMENT_COLUMNS, "image_bytes": "bigint", "label": "string"},
    file_format="csv",
)
UNIFIED_CSV = Table(
    "unified_comments",
    {**PAIRED_COMMENTS.columns, "unified_at": "timestamp"},
    file_format="csv",
)
COUNT_DOCUMENT = "hate_speech_count"


def store_thumbnails(
    run: Run, videos_df: DataFrame, comments_df: DataFrame
) -> DataFrame:
    """Store one thumbnail per commented video and return the metadata of the stored images.

    Images are packed into Parquet files, since one object per image would overwhelm the store.
    """
    run.replace(THUMBNAILS, comments.commented_thumbnails(videos_df, comments_df))
    return comments.extract_image_metadata(run.written(THUMBNAILS))


def label_top_comments(
    workspace: Workspace,
    region: str,
    nr_videos: int,
    train_before: datetime,
    as_of: datetime,
) -> DataFrame:
    """Route comments, enrich them with labels and thumbnails, and return the rows read back from CSV.

    Only comments with a keyword or a like are labelled, and only those that also have a thumbnail
    are included in the output. The hate speech count is stored in the ``hate_speech_count`` document.

    Args:
        train_before: The classifier is trained on hand-labelled comments dated before this cutoff.
    """
    landed, store = workspace.landed, workspace.store
    comments_df = landed.read(COMMENTS)
    videos_df = landed.read(VIDEOS)
    model = train_hate_speech(workspace, train_before)

    def process_comments(run: Run) -> None:
        selected_df = run.scratch.keep(
            comments.top_video_comments(videos_df, comments_df, region, nr_videos)
        )
        run.append(OUTBOX, to_outbox_records(selected_df, COMMENTS_TOPIC))
        flagged_df = comments.flag_comments(
            selected_df, landed.read(KEYWORDS), ("uuid",)
        )
        run.replace(ROUTES, comments.route_comments(flagged_df))
        image_metadata_df = store_thumbnails(run, videos_df, selected_df)

        routed_df = run.written(ROUTES)
        unlabelled_df = (
            routed_df.filter("route <> 'thumbnail'")
            .select("uuid", "text")
            .dropDuplicates(["uuid"])
        )
        enriched_df = comments.attach_images(
            routed_df.filter("route = 'thumbnail'"), image_metadata_df
        )
        run.replace(
            LABELLED_CSV,
            enriched_df.filter("has_image").join(model.label(unlabelled_df), "uuid"),
        )
        run.put_document(
            COUNT_DOCUMENT,
            comments.count_hate_speech(run.written(LABELLED_CSV)).first().asDict(),
        )

    name = run_name(f"comments-{region}-{nr_videos}", as_of)
    store.run_once(name, process_comments)
    return store.read_run(LABELLED_CSV, name)


def unify_records(store: Store, records_df: DataFrame, batch_name: str) -> DataFrame:
    """Merge the label and image records in a batch of broker records. Idempotent per batch name.

    The merged comments are written as CSV, published to the output topic and returned as read back
    from the files. Records that are not valid enrichment records are quarantined.
    """

    def merge_batch(run: Run) -> None:
        enrichments_df = comments.decode_enrichment_records(records_df)
        run.append(UNIFIED_CSV, comments.merge_enrichments(enrichments_df))
        quarantine(run, enrichments_df)
        run.append(OUTBOX, to_outbox_records(run.written(UNIFIED_CSV), UNIFIED_TOPIC))

    name = f"unify-{batch_name}"
    store.run_once(name, merge_batch)
    return store.read_run(UNIFIED_CSV, name)

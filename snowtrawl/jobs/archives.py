"""Rewrite all landed messages or snapshots in the formats used by analysts and downstream systems.

Nothing here is pseudonymised, so it is all written to the store's restricted directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import flatten, union_all
from snowtrawl.operators import messages, snapshots
from snowtrawl.operators.scheduling import due_channels
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import Table
from snowtrawl.tables import (
    ARCHIVE_DIR,
    ARCHIVED_MESSAGES,
    FETCHES,
    FLAT_CHANNELS,
    NESTED_CHANNELS,
)

ARCHIVED_SNAPSHOTS = Table(
    NESTED_CHANNELS.name, {**FETCHES.columns, "query_id": "string"}
).under(ARCHIVE_DIR)
ARCHIVED_METADATA = FLAT_CHANNELS.under(ARCHIVE_DIR)
SNAPSHOTS_WITH_MEMBERS = Table("snapshots_with_members").under(ARCHIVE_DIR)
SNAPSHOT_DOCUMENTS = Table(
    "snapshot_documents", FETCHES.columns, file_format="json"
).under(ARCHIVE_DIR)
FAILED_FETCHES = Table(
    "failed_fetches",
    {
        "channel_id": "bigint",
        "fetched_at": "timestamp",
        "data_owner": "string",
        "status": "string",
    },
)


def archive_messages(store: Store, raw_messages: DataFrame) -> DataFrame:
    """Write the latest non-service messages to nested and flat tables, and return the flat table.

    The flat table is derived from the written nested table, so the messages are shuffled only once.
    """
    regular_messages, _ = messages.split_messages(
        messages.latest_messages(raw_messages)
    )
    with store.begin("archive-messages") as run:
        run.replace(ARCHIVED_MESSAGES.nested, regular_messages)
        run.replace(
            ARCHIVED_MESSAGES.flat, flatten(run.written(ARCHIVED_MESSAGES.nested))
        )
        return run.written(ARCHIVED_MESSAGES.flat)


def archive_service_messages(store: Store, raw_messages: DataFrame) -> DataFrame:
    """Write the latest service messages with their full action payload, and return them."""
    _, service_messages = messages.split_messages(
        messages.latest_messages_where(raw_messages, "is_service")
    )
    return store.write(ARCHIVED_MESSAGES.service, service_messages)


def archive_members(store: Store, fetches: DataFrame, members: DataFrame) -> DataFrame:
    """Write all snapshots with their visible members nested, and return them."""
    with store.begin("archive-members") as run:
        run.replace(
            SNAPSHOTS_WITH_MEMBERS,
            snapshots.attach_participants(fetches, members, run.scratch).whole(),
        )
        return run.written(SNAPSHOTS_WITH_MEMBERS)


def archive_channels(
    store: Store, fetches: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Write snapshots to nested and flat tables with the same query ids, and return the flat table.

    Private channels get a marker row in the flat table; other failures go to a separate table.
    """
    successful_fetches = snapshots.with_query_id(snapshots.get_snapshots(fetches))
    failed_fetches = snapshots.deduplicate_fetches(
        fetches.filter("status <> 'ok'"), "data_owner", "status"
    )
    with store.begin("archive-channels") as run:
        run.replace(ARCHIVED_SNAPSHOTS, successful_fetches)
        run.replace(FAILED_FETCHES, failed_fetches.filter("status <> 'private'"))
        private_markers = snapshots.build_private_markers(
            snapshots.with_query_id(failed_fetches), frontier
        )
        flat_metadata = snapshots.flatten_metadata(run.written(ARCHIVED_SNAPSHOTS))
        run.replace(ARCHIVED_METADATA, union_all(flat_metadata, private_markers))
        return run.written(ARCHIVED_METADATA)


def store_snapshot_documents(store: Store, fetches: DataFrame) -> DataFrame:
    """Write each channel's latest snapshot as one line of nested JSON, and read them back."""
    return store.write(SNAPSHOT_DOCUMENTS, snapshots.latest_snapshots(fetches))


def get_resume_points_from_documents(
    documents: DataFrame, frontier: DataFrame, queue: DataFrame
) -> DataFrame:
    """Return each due channel's username and resume point, using its stored snapshot document."""
    stored_chats = documents.selectExpr(
        "channel_id AS id", "true AS is_stored", f"{snapshots.OWN_CHAT} AS own"
    )
    return (
        due_channels(frontier, queue)
        .join(stored_chats, "id", "left")
        .selectExpr(
            "id",
            "access_hash",
            "coalesce(last_queried_message_id, 0) AS last_queried_message_id",
            "is_stored IS NOT NULL AS has_snapshot",
            "own.username",
            "coalesce(messages_last_queried_at, own.created_at) AS resume_at",
        )
    )

"""Schema definitions for landed tables and for output tables shared by multiple jobs."""

from __future__ import annotations

from typing import NamedTuple

from snowtrawl.sources.table import DOCUMENT_CODEC, Table

# Store subdirectory for messages and snapshots that are not pseudonymised.
RESTRICTED_DIR = "restricted"
ARCHIVE_DIR = f"{RESTRICTED_DIR}/archive"

# Raw data ingested from the platforms and the broker.

KEYWORDS = Table(
    "search_keywords",
    {
        "keyword_id": "string",
        "keyword": "string",
        "lang": "string",
        "data_owner": "string",
        "topic": "string",
    },
)

DIRECTORY = Table(
    "peer_directory",
    {
        "id": "bigint",
        "access_hash": "bigint",
        "username": "string",
        "title": "string",
        "status": "string",
        "peer_type": "string",
    },
)

FETCHES = Table(
    "channel_fetches",
    {
        "channel_id": "bigint",
        "fetched_at": "timestamp",
        "data_owner": "string",
        "status": "string",
        "full_chat": """struct<id: bigint, about: string, can_view_participants: boolean,
            linked_chat_id: bigint>""",
        "chats": """array<struct<id: bigint, access_hash: bigint, username: string, title: string,
            created_at: timestamp, participants_count: int, megagroup: boolean>>""",
        "recommended": "array<struct<id: bigint, access_hash: bigint>>",
        "message_count": "int",
        "language_label": "string",
    },
)

MEMBERS = Table(
    "chat_members",
    {
        "channel_id": "bigint",
        "fetched_at": "timestamp",
        "user_id": "bigint",
        "username": "string",
        "first_name": "string",
        "last_name": "string",
        "phone": "string",
        "is_bot": "boolean",
    },
)

MESSAGES = Table(
    "raw_messages",
    {
        "channel_id": "bigint",
        "id": "bigint",
        "fetched_at": "timestamp",
        "message_date": "timestamp",
        "is_service": "boolean",
        "from_id": "bigint",
        "post_author": "string",
        "text": "string",
        "fwd_from": """struct<channel_id: bigint, channel_post: bigint, user_id: bigint,
            from_name: string, sent_at: timestamp>""",
        "reply_to": "struct<msg_id: bigint>",
        "media": """struct<kind: string, mime_type: string, size_bytes: bigint,
            webpage: struct<id: bigint, url: string, site_name: string, title: string,
            description: string>>""",
        "reactions": "array<struct<emoticon: string, total: int>>",
        "view_count": "int",
        "action_json": "string",
    },
)

RECORDS = Table(
    "topic_records",
    {
        "topic": "string",
        "partition_nr": "int",
        "record_offset": "bigint",
        "record_ts": "timestamp",
        "record_key": "string",
        "payload": "string",
    },
)

VIDEOS = Table(
    "videos",
    {
        "video_id": "string",
        "region_code": "string",
        "title": "string",
        "published_at": "timestamp",
        "view_count": "bigint",
        "thumbnail_url": "string",
        "thumbnail": "binary",
    },
)

COMMENTS = Table(
    "video_comments",
    {
        "comment_id": "string",
        "fetched_at": "timestamp",
        "video_id": "string",
        "user_id": "string",
        "text": "string",
        "likes": "int",
        "comment_date": "timestamp",
        "replies": "int",
        "hate_label": "boolean",
    },
)

# Crawl state. Jobs start from the landed copy and write new versions to their store.

FRONTIER = Table(
    "channels_to_query",
    {
        "id": "bigint",
        "access_hash": "bigint",
        "username": "string",
        "data_owner": "string",
        "search_date": "timestamp",
        "created_at": "timestamp",
        "channel_last_queried_at": "timestamp",
        "messages_last_queried_at": "timestamp",
        "last_queried_message_id": "bigint",
        "query_id": "string",
        "search_keyword": "string",
        "search_topic": "string",
        "language_code": "string",
        "nr_participants": "int",
        "nr_messages": "int",
        "nr_forwarding_channels": "int",
        "nr_recommending_channels": "int",
        "nr_linking_channels": "int",
        "distance_from_core": "int",
        "collection_priority": "decimal(10,9)",
    },
    key=("id",),
    defaults={
        "last_queried_message_id": "0",
        "nr_forwarding_channels": "0",
        "nr_recommending_channels": "0",
        "nr_linking_channels": "0",
        "distance_from_core": "0",
    },
)

QUEUE = Table("channels_to_requery", {"id": "bigint"}, key=("id",))

EDGE_STATISTICS = {
    "nr_messages": "bigint",
    "first_message_date": "timestamp",
    "last_message_date": "timestamp",
}

FORWARD_EDGES = Table(
    "message_forward_links",
    {"linking_channel_id": "bigint", "linked_channel_id": "bigint", **EDGE_STATISTICS},
    key=("linking_channel_id", "linked_channel_id"),
)

URL_EDGES = Table(
    "message_url_links",
    {
        "linking_channel_id": "bigint",
        "linked_channel_id": "bigint",
        "linked_channel_username": "string",
        **EDGE_STATISTICS,
    },
    key=("linking_channel_id", "linked_channel_username"),
)

# Recommendations already included in the frontier's counters.
COUNTED_RECOMMENDATIONS = Table(
    "counted_recommendations", {"source_id": "bigint", "id": "bigint"}
)

# Frontier rows inserted or updated by each run.
FRONTIER_CHANGES = Table(
    "frontier_changes", {**FRONTIER.columns, "is_new": "boolean", "rescored": "boolean"}
)

# Stored edges also record the delta from the run that wrote them.
UPDATED_FORWARD_EDGES = FORWARD_EDGES.extended(is_new="boolean", nr_added="bigint")
UPDATED_URL_EDGES = URL_EDGES.extended(is_new="boolean", nr_added="bigint")

# Output tables that multiple jobs append to.

OUTBOX = Table(
    "outbox",
    {"record_key": "string", "payload": "string", "topic": "string"},
    partition_by=("topic",),
    compression=DOCUMENT_CODEC,
)

REJECTED_RECORDS = Table(
    "rejected_records", {**RECORDS.columns, "reject_reason": "string"}
)

QUERY_LOG = Table(
    "query_log",
    {
        "query_id": "string",
        "query_date": "timestamp",
        "data_owner": "string",
        "channel_id": "bigint",
        "result_path": "string",
        "message_offset_id": "bigint",
    },
)


class MessageTables(NamedTuple):
    """The three tables that messages are split into."""

    nested: Table
    flat: Table
    service: Table

    def under(self, folder: str) -> MessageTables:
        return MessageTables(*(table.under(folder) for table in self))


def _build_message_tables(user_id_type: str, **audit_columns: str) -> MessageTables:
    """Build the message table definitions with the given data type for user ids."""
    base_columns = {
        "channel_id": "bigint",
        "id": "bigint",
        "fetched_at": "timestamp",
        "message_date": "timestamp",
    }
    content_columns = {
        "from_id": user_id_type,
        "post_author": "string",
        "text": "string",
    }
    metric_columns = {
        name: MESSAGES.columns[name] for name in ("reactions", "view_count")
    }
    struct_columns = {
        name: MESSAGES.columns[name] for name in ("fwd_from", "reply_to", "media")
    }
    struct_columns["fwd_from"] = struct_columns["fwd_from"].replace(
        "user_id: bigint", f"user_id: {user_id_type}"
    )
    flattened_columns = {
        "fwd_from_channel_id": "bigint",
        "fwd_from_channel_post": "bigint",
        "fwd_from_user_id": user_id_type,
        "fwd_from_from_name": "string",
        "fwd_from_sent_at": "timestamp",
        "reply_to_msg_id": "bigint",
        "media_kind": "string",
        "media_mime_type": "string",
        "media_size_bytes": "bigint",
        "media_webpage_id": "bigint",
        **{
            f"media_webpage_{name}": "string"
            for name in ("url", "site_name", "title", "description")
        },
    }
    action_columns = {"action_json": "string", "action": "variant"}
    return MessageTables(
        Table(
            "nested_messages",
            base_columns
            | content_columns
            | struct_columns
            | metric_columns
            | audit_columns,
        ),
        Table(
            "flat_messages",
            base_columns
            | content_columns
            | flattened_columns
            | metric_columns
            | audit_columns,
        ),
        Table(
            "service_messages",
            base_columns
            | content_columns
            | struct_columns
            | metric_columns
            | action_columns
            | audit_columns,
        ),
    )


# Pseudonymised user ids are strings. query_id is null for messages ingested by a stream rather than a query.
MESSAGE_TABLES = _build_message_tables("string", query_id="string")
CLEARTEXT_MESSAGE_TABLES = _build_message_tables("bigint").under(RESTRICTED_DIR)
ARCHIVED_MESSAGES = _build_message_tables("bigint").under(ARCHIVE_DIR)

_PARTICIPANTS_TYPE = """array<struct<user_id: string, username: string, first_name: string, last_name: string,
    phone: string, is_bot: boolean>>"""

# One row per pseudonymised snapshot.
NESTED_CHANNELS = Table(
    "nested_channel_metadata",
    {
        **FETCHES.columns,
        "nr_participants": "bigint",
        "participants": _PARTICIPANTS_TYPE,
        "content_counts": "map<string, bigint>",
        "access_hashes": "map<string, bigint>",
        "query_id": "string",
    },
)

# Overflow from long participant lists, written only by jobs configured to split them.
OVERFLOW_PARTICIPANTS = Table(
    "further_participants",
    {
        "channel_id": "bigint",
        "fetched_at": "timestamp",
        "participants_offset": "bigint",
        "participants": _PARTICIPANTS_TYPE,
        "query_id": "string",
    },
)

FLAT_CHANNELS = Table(
    "flat_channel_metadata",
    {
        "id": "bigint",
        "last_queried_at": "timestamp",
        "is_private": "boolean",
        "username": "string",
        "title": "string",
        "created_at": "timestamp",
        "participants_count": "int",
        "megagroup": "boolean",
        "about": "string",
        "linked_chat_id": "bigint",
        "message_count": "int",
        "nr_recommended": "int",
        "query_id": "string",
    },
)

WEB_PAGES = Table(
    "web_pages",
    {
        "page_id": "bigint",
        "url": "string",
        "site_name": "string",
        "title": "string",
        "description": "string",
        "nr_messages": "bigint",
        "nr_channels": "bigint",
        "first_message_date": "timestamp",
    },
    key=("page_id",),
    file_format="json",
)

# Page occurrences per collection run and channel, used to update the page's row in web_pages.
PAGE_SIGHTINGS = Table(
    "page_sightings",
    {
        "page_id": "bigint",
        "channel_id": "bigint",
        "seen": """struct<has_url: boolean, message_date: timestamp, channel_id: bigint, id: bigint,
            webpage: struct<id: bigint, url: string, site_name: string, title: string, description: string>>""",
        "nr_messages": "bigint",
        "first_date": "timestamp",
    },
)

PAIRED_COMMENTS = Table(
    "paired_comments",
    {
        "uuid": "string",
        "video_id": "string",
        "user_id": "string",
        "text": "string",
        "likes": "int",
        "comment_date": "timestamp",
        "replies": "int",
        "label": "string",
        "image_path": "string",
        "image_bytes": "bigint",
    },
)

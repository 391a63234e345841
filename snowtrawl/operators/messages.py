"""Deduplicate, split and serialise channel messages, and aggregate their embedded web pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, count_if, expr, struct

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.json import (
    json_field,
    json_field_names,
    to_lake_json,
    with_parsed_json,
)
from snowtrawl.plans.versions import keep_latest, drop_superseded

MESSAGE_KEY = ("channel_id", "id")
MESSAGE_HEADER = (*MESSAGE_KEY, "fetched_at", "message_date", "is_service")

CONTENT_TYPES = ("photo", "video", "webpage", "document", "voice", "gif", "music")
CONTENT_KIND = "if(is_service, NULL, media.kind)"

TOTAL_REACTIONS = (
    "coalesce(aggregate(reactions.total, 0L, (sum, each) -> sum + nvl(each, 0)), 0)"
)


def latest_messages(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the most recently fetched version of each message.

    If ``columns`` are given, only they and the header columns are kept. They are evaluated before
    the shuffle, so derived values are shuffled instead of the full message text.
    """
    if columns:
        raw = raw.select(*MESSAGE_HEADER, *exprs(*columns))
    return keep_latest(raw, MESSAGE_KEY, ["fetched_at"])


def ordinary_messages(raw: DataFrame, *columns: str | Column) -> DataFrame:
    """Return ``latest_messages``, excluding those whose latest version is a service message."""
    return latest_messages(raw, *columns).filter("NOT is_service")


def latest_messages_where(raw: DataFrame, condition: str) -> DataFrame:
    """Return the latest message versions that meet a SQL condition.

    Use this for selective conditions: only matching rows are shuffled with all their columns.
    """
    return drop_superseded(
        latest_messages(raw.filter(condition)), raw, MESSAGE_KEY, "fetched_at"
    )


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Separate ordinary messages from service messages.

    Actions vary too much to share a schema, so a service message keeps its full action: verbatim
    in ``action_json`` and, if that is a JSON object, in the variant column ``action``.
    """
    ordinary = messages.filter("NOT is_service").drop("is_service", "action_json")
    service = with_parsed_json(
        messages.filter("is_service").drop("is_service"), "action_json", "action"
    )
    return ordinary, service


def describe_actions(service_messages: DataFrame) -> DataFrame:
    """Return the parse status, kind and field names of each service message's action."""
    return service_messages.select(
        *MESSAGE_KEY,
        "message_date",
        "from_id",
        expr("action IS NOT NULL AS is_readable"),
        json_field("kind", "string", "action").alias("action_kind"),
        array_join(json_field_names("action"), ",").alias("action_fields"),
    )


def build_message_records(messages: DataFrame) -> DataFrame:
    """Build unkeyed JSON records for the data lake, with the ``table`` field set to the topic."""
    topic = expr("if(is_service, 'raw_service_messages', 'raw_messages')")
    payload = to_lake_json(struct("*", topic.alias("table")))
    return messages.select(topic.alias("topic"), payload.alias("payload"))


def extract_page_occurrences(messages: DataFrame) -> DataFrame:
    """Pre-aggregate ordinary messages by embedded page and channel, so a popular page is not a hot key."""
    previews = messages.filter("media.webpage.id IS NOT NULL").selectExpr(
        "media.webpage.id AS page_id",
        "channel_id",
        "struct(media.webpage.url IS NOT NULL AS has_url, message_date, channel_id, id, media.webpage) AS seen",
        "1L AS nr_messages",
        "message_date AS first_date",
    )
    return _aggregate_by_page_and_channel(previews)


def _aggregate_by_page_and_channel(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("page_id", "channel_id").agg(
        *exprs(
            "max(seen) AS seen",
            "sum(nr_messages) AS nr_messages",
            "min(first_date) AS first_date",
        )
    )


def aggregate_web_pages(occurrences: DataFrame) -> DataFrame:
    """Aggregate occurrences across batches by page, taking metadata from the latest message with the page's URL."""
    return (
        _aggregate_by_page_and_channel(occurrences)
        .groupBy("page_id")
        .agg(
            *exprs(
                "max(seen).webpage.url AS url",
                "max(seen).webpage.site_name AS site_name",
                "max(seen).webpage.title AS title",
                "max(seen).webpage.description AS description",
                "sum(nr_messages) AS nr_messages",
                "count(*) AS nr_channels",
                "min(first_date) AS first_message_date",
            )
        )
    )


def content_type_counts(
    raw: DataFrame, content_types: Sequence[str] = CONTENT_TYPES
) -> DataFrame:
    """Count each channel's total messages and its non-service messages of each content type."""
    messages = latest_messages(raw, f"{CONTENT_KIND} AS kind")
    return messages.groupBy("channel_id").agg(
        expr("count(*) AS message_count"),
        *(
            count_if(col("kind") == kind).alias(f"{kind}_count")
            for kind in content_types
        ),
    )

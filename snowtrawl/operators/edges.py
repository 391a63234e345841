"""Build the channel graph's edges from forwards, text links and recommendations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.text import LINK_HOST, extract_linked_usernames
from snowtrawl.operators.messages import MESSAGE_HEADER
from snowtrawl.operators.snapshots import RECOMMENDED_IDS, get_snapshots
from snowtrawl.plans.skew import skew_join
from snowtrawl.tables import FORWARD_EDGES, URL_EDGES

_EDGE_AGGREGATES = (
    "count(*) AS nr_messages",
    "min(message_date) AS first_message_date",
    "max(message_date) AS last_message_date",
)


def extract_message_targets(
    messages: DataFrame, link_host: str = LINK_HOST
) -> DataFrame:
    """Select each message's header columns, forwarded-from channel id and linked usernames."""
    return messages.select(
        *MESSAGE_HEADER,
        expr("fwd_from.channel_id AS linked_channel_id"),
        extract_linked_usernames("text", link_host).alias("linked_usernames"),
    )


def extract_forwards(targets: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per non-service message that was forwarded from a channel."""
    return targets.filter(
        "NOT is_service AND linked_channel_id IS NOT NULL"
    ).selectExpr(
        "channel_id AS linking_channel_id",
        "linked_channel_id",
        "message_date",
        *extra_columns,
    )


def extract_links(targets: DataFrame) -> DataFrame:
    """Return one row per non-service message and distinct linked username."""
    return targets.filter("NOT is_service").selectExpr(
        "channel_id AS linking_channel_id",
        "explode(linked_usernames) AS linked_channel_username",
        "message_date",
    )


def build_forward_edges(targets: DataFrame) -> DataFrame:
    """Aggregate forwards into a message count and date range per channel pair."""
    return (
        extract_forwards(targets)
        .groupBy(*FORWARD_EDGES.key)
        .agg(*exprs(*_EDGE_AGGREGATES))
    )


def build_url_edges(targets: DataFrame) -> DataFrame:
    """Aggregate links into a message count and date range per channel and linked username."""
    return extract_links(targets).groupBy(*URL_EDGES.key).agg(*exprs(*_EDGE_AGGREGATES))


def merge_edges(
    stored_edges: DataFrame, batch_edges: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Merge a batch's edge statistics into the stored edges, using one aggregation and no join.

    Duplicate stored edges contribute their maximum count, not their sum. ``is_new`` flags edges
    that were not stored, and ``nr_added`` is the batch's contribution to ``nr_messages``.
    """
    common_columns = (*key_columns, "first_message_date", "last_message_date")
    combined = stored_edges.selectExpr(
        *common_columns, "nr_messages AS nr_stored", "0L AS nr_added", "false AS is_new"
    )
    combined = combined.union(
        batch_edges.selectExpr(*common_columns, "NULL", "nr_messages", "true")
    )
    return combined.groupBy(*key_columns).agg(
        *exprs(
            "coalesce(max(nr_stored), 0) + sum(nr_added) AS nr_messages",
            "min(first_message_date) AS first_message_date",
            "max(last_message_date) AS last_message_date",
            "every(is_new) AS is_new",
            "sum(nr_added) AS nr_added",
        )
    )


def normalise_url_edges(stored_edges: DataFrame) -> DataFrame:
    """Drop link edges with a null username and lowercase the remaining usernames."""
    with_username = stored_edges.filter("linked_channel_username IS NOT NULL")
    return with_exprs(
        with_username, linked_channel_username="lower(linked_channel_username)"
    )


def merge_forward_edges(stored_edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge the forward edges from a batch of messages into the stored edges."""
    return merge_edges(stored_edges, build_forward_edges(targets), FORWARD_EDGES.key)


def merge_url_edges(stored_edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Merge the link edges from a batch of messages into the normalised stored edges."""
    return merge_edges(
        normalise_url_edges(stored_edges), build_url_edges(targets), URL_EDGES.key
    )


def cumulative_forward_edges(binned_targets: DataFrame) -> DataFrame:
    """Return each forward edge's running totals for every month in which it has messages.

    The window runs over monthly aggregates, so it holds one row per month even for high-volume edges.
    """
    monthly_totals = (
        extract_forwards(binned_targets, "bin_nr")
        .groupBy(*FORWARD_EDGES.key, "bin_nr")
        .agg(*exprs(*_EDGE_AGGREGATES))
    )
    cumulative_window = (
        "OVER (PARTITION BY linking_channel_id, linked_channel_id ORDER BY bin_nr)"
    )
    return monthly_totals.selectExpr(
        *FORWARD_EDGES.key,
        "bin_nr",
        "nr_messages AS nr_in_bin",
        f"sum(nr_messages) {cumulative_window} AS nr_messages",
        f"min(first_message_date) {cumulative_window} AS first_message_date",
        f"max(last_message_date) {cumulative_window} AS last_message_date",
    )


def recommendation_lists(fetches: DataFrame) -> DataFrame:
    """Return the distinct recommended ids of each snapshot."""
    return get_snapshots(fetches, f"{RECOMMENDED_IDS} AS recommended_ids")


def recommendation_pairs(fetches: DataFrame) -> DataFrame:
    """Return a (source, target) row per snapshot and recommended id, without deduplicating pairs."""
    return fetches.filter("status = 'ok'").selectExpr(
        "channel_id AS source", f"explode({RECOMMENDED_IDS}) AS target"
    )


def forward_pairs(edges: DataFrame) -> DataFrame:
    """Return edges between channel ids as (source, target) rows."""
    return edges.selectExpr(
        "linking_channel_id AS source", "linked_channel_id AS target"
    )


def recommendation_edges(snapshots: DataFrame) -> DataFrame:
    """Return each recommendation's count and date range, and whether it is in the latest snapshot."""
    edges = (
        snapshots.selectExpr(
            "channel_id", "explode(recommended_ids) AS recommended_id", "fetched_at"
        )
        .groupBy("channel_id", "recommended_id")
        .agg(
            *exprs(
                "count(*) AS nr_sightings",
                "min(fetched_at) AS first_seen",
                "max(fetched_at) AS last_seen",
            )
        )
    )
    latest_fetches = snapshots.groupBy("channel_id").agg(
        expr("max(fetched_at) AS newest")
    )
    joined = skew_join(
        edges, latest_fetches, "channel_id", spread_by=["recommended_id"]
    )
    return with_exprs(joined, is_current="last_seen = newest").drop("newest")

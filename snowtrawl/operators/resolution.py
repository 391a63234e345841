"""Resolve ids and usernames to channels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.operators.edges import (
    forward_pairs,
    normalise_url_edges,
    recommendation_pairs,
)
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join
from snowtrawl.tables import URL_EDGES

IS_OPEN = "status = 'ok' AND peer_type = 'channel'"


def filter_open_channels(directory: DataFrame) -> DataFrame:
    """Return the crawlable peers: channels that are neither private nor invalid."""
    return directory.filter(IS_OPEN)


def build_username_index(frontier: DataFrame, directory: DataFrame) -> DataFrame:
    """Build a lookup table from lowercase username to channel id.

    The frontier takes precedence over the directory; ties are broken by the lowest id.
    """
    username_expr = "lower(username) AS linked_channel_username"
    frontier_usernames = frontier.selectExpr(
        username_expr, "id AS stored_id", "NULL AS listed_id"
    )
    directory_usernames = filter_open_channels(directory).selectExpr(
        username_expr, "NULL", "id"
    )
    return (
        frontier_usernames.union(directory_usernames)
        .filter("linked_channel_username IS NOT NULL")
        .groupBy("linked_channel_username")
        .agg(
            *exprs(
                "coalesce(min(stored_id), min(listed_id)) AS linked_channel_id",
                "min(stored_id) IS NOT NULL AS is_stored_name",
            )
        )
    )


def resolve_announced_names(usernames: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up the channel ``id``, ``status`` and ``access_hash`` for distinct lowercase ``announced_name`` values.

    Open channels take precedence over private ones, then the lowest id. If neither matches, all three are null.
    """
    channels = directory.filter(
        "peer_type = 'channel' AND status IN ('ok', 'private') AND username IS NOT NULL"
    )
    best_matches = channels.groupBy(expr("lower(username) AS announced_name")).agg(
        expr("min(struct(status = 'private', id, status, access_hash)) AS holder")
    )
    details = best_matches.select(
        "announced_name", "holder.id", "holder.status", "holder.access_hash"
    )
    return usernames.join(details, "announced_name", "left")


def with_link_targets(
    edges: DataFrame, username_index: DataFrame, scratch: ScratchDir | None = None
) -> DataFrame:
    """Look up ``linked_channel_id`` for edges with lowercase usernames; null if a username is unknown."""
    return skew_join(
        edges.drop("linked_channel_id"),
        username_index,
        "linked_channel_username",
        "left",
        spread_by=["linking_channel_id"],
        scratch=scratch,
    )


def link_pairs(
    stored_edges: DataFrame, frontier: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return the stored link edges whose username resolves, as (source, target) rows."""
    resolved = with_link_targets(
        normalise_url_edges(stored_edges), build_username_index(frontier, directory)
    )
    return resolved.filter("linked_channel_id IS NOT NULL").selectExpr(
        "linking_channel_id AS source", "linked_channel_id AS target"
    )


def resolve_usernames(
    stored_edges: DataFrame, frontier: DataFrame, directory: DataFrame
) -> DataFrame:
    """Resolve each distinct link edge's target and classify it as stored, renamed, new or unresolved."""
    known_channels = frontier.selectExpr("id AS linked_channel_id", "true AS is_known")
    username_index = build_username_index(frontier, directory).join(
        known_channels, "linked_channel_id", "left"
    )
    distinct_edges = normalise_url_edges(stored_edges).select(*URL_EDGES.key).distinct()
    return with_link_targets(distinct_edges, username_index).selectExpr(
        *URL_EDGES.key,
        "linked_channel_id",
        """CASE WHEN linked_channel_id IS NULL THEN 'unresolved'
                WHEN is_stored_name THEN 'stored'
                WHEN is_known THEN 'renamed'
                ELSE 'new' END AS resolution""",
    )


def resolve_ids(ids: DataFrame, frontier: DataFrame, directory: DataFrame) -> DataFrame:
    """Classify each distinct id as known, new, private or invalid, and add any access hash and profile data."""
    profile_columns = (
        "language_code",
        "nr_participants",
        "nr_messages",
        "distance_from_core",
    )
    known_channels = frontier.selectExpr(
        "id", "true AS is_known", "access_hash AS stored_hash", *profile_columns
    )
    peers = directory.select("id", "access_hash", "status", "peer_type")
    joined = (
        ids.select("id")
        .distinct()
        .join(known_channels, "id", "left")
        .join(peers, "id", "left")
    )
    return joined.select(
        "id",
        expr(f"""CASE WHEN is_known THEN 'known'
                     WHEN {IS_OPEN} THEN 'new'
                     WHEN status = 'private' THEN 'private'
                     ELSE 'invalid' END AS resolution"""),
        expr(
            f"CASE WHEN is_known THEN stored_hash WHEN {IS_OPEN} THEN access_hash END AS access_hash"
        ),
        *profile_columns,
    )


def build_crawl_edges(
    frontier: DataFrame,
    directory: DataFrame,
    forward_edges: DataFrame,
    url_edges: DataFrame,
    fetches: DataFrame,
) -> DataFrame:
    """Return the (source, target) edges that the crawl can follow.

    These are forwards from known or open channels, links that resolve, and all recommendations.
    """
    reachable = frontier.selectExpr("id AS target").union(
        filter_open_channels(directory).select("id")
    )
    forwards = skew_join(
        forward_pairs(forward_edges),
        reachable,
        "target",
        "left_semi",
        spread_by=["source"],
    )
    links = link_pairs(url_edges, frontier, directory)
    return forwards.unionByName(links).unionByName(recommendation_pairs(fetches))

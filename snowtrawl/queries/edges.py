"""Queries that build, upsert and resolve the edges of the channel graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.jobs import graph_updates
from snowtrawl.operators import edges, resolution
from snowtrawl.operators.incremental import due_messages, get_resume_points
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import load_latest_targets, load_unread_targets
from snowtrawl.queries.settings import AS_OF, BATCH
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import (
    DIRECTORY,
    FETCHES,
    FORWARD_EDGES,
    FRONTIER,
    MESSAGES,
    URL_EDGES,
)

RECOMMENDATION_LISTS = Table(
    "recommendation_lists",
    {
        "channel_id": "bigint",
        "fetched_at": "timestamp",
        "recommended_ids": "array<bigint>",
    },
)

_STATISTICS = """count(*) AS nr_messages, min(message_date) AS first_message_date,
       max(message_date) AS last_message_date"""
_MERGED_STATISTICS = """coalesce(s.n, 0) + coalesce(f.nr_messages, 0) AS nr_messages,
       least(s.first_date, f.first_message_date) AS first_message_date,
       greatest(s.last_date, f.last_message_date) AS last_message_date,
       s.linking_channel_id IS NULL AS is_new"""
_STORED_STATISTICS = """max(nr_messages) AS n, min(first_message_date) AS first_date,
       max(last_message_date) AS last_date"""


def forward_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and date range of forwarded messages per channel and origin channel."""
    return edges.build_forward_edges(load_latest_targets(Landed(spark, data_dir)))


FORWARD_EDGE_STATS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id AS linking_channel_id, fwd_from.channel_id AS linked_channel_id, {_STATISTICS}
FROM ordinary WHERE linked_channel_id IS NOT NULL GROUP BY ALL"""


def url_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and date range per channel and username linked in its message text."""
    return edges.build_url_edges(load_latest_targets(Landed(spark, data_dir)))


URL_EDGE_STATS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id AS linking_channel_id, linked_channel_username, {_STATISTICS}
FROM (SELECT *, unnest({sql.LINKED_NAMES_EXPR}) AS linked_channel_username FROM ordinary) GROUP BY ALL"""


def recommendation_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each snapshot's recommended ids, and return the recommendation graph."""
    workspace = Workspace.trial(spark, data_dir)
    recommendations_df = edges.recommendation_lists(workspace.landed.read(FETCHES))
    return edges.recommendation_edges(
        workspace.store.write(RECOMMENDATION_LISTS, recommendations_df)
    )


RECOMMENDATION_EDGES_SQL = f"""
WITH {sql.FETCHES_CTE}
SELECT channel_id, r.id AS recommended_id, count(DISTINCT r.fetched_at) AS nr_sightings,
       min(r.fetched_at) AS first_seen, max(r.fetched_at) AS last_seen,
       bool_or(r.fetched_at = s.fetched_at) AS is_current
FROM recommendations r JOIN last_snapshots s USING (channel_id) GROUP BY ALL"""


def forward_edges_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert forward edges from unprocessed messages into the edge table, and return all edges."""
    workspace = Workspace.trial(spark, data_dir)
    return graph_updates.upsert_forward_edges(
        workspace, load_unread_targets(workspace), BATCH
    ).drop("nr_added")


FORWARD_EDGES_UPSERT_SQL = f"""
WITH {sql.UNREAD_CTE},
s AS (
    SELECT linking_channel_id, linked_channel_id, {_STORED_STATISTICS}
    FROM message_forward_links GROUP BY ALL),
f AS (
    SELECT channel_id AS linking_channel_id, fwd_from.channel_id AS linked_channel_id, {_STATISTICS}
    FROM unread WHERE linked_channel_id IS NOT NULL GROUP BY ALL)
SELECT linking_channel_id, linked_channel_id, {_MERGED_STATISTICS}
FROM s FULL JOIN f USING (linking_channel_id, linked_channel_id)"""


def url_edges_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert URL edges from unprocessed messages into the edge table, and return all edges."""
    workspace = Workspace.trial(spark, data_dir)
    merged_df = graph_updates.upsert_url_edges(
        workspace, load_unread_targets(workspace), BATCH
    )
    return merged_df.drop("linked_channel_id", "nr_added")


URL_EDGES_UPSERT_SQL = f"""
WITH {sql.UNREAD_CTE},
s AS (
    SELECT linking_channel_id, lower(linked_channel_username) AS name, {_STORED_STATISTICS}
    FROM message_url_links WHERE name IS NOT NULL GROUP BY ALL),
f AS (
    SELECT channel_id AS linking_channel_id, name, {_STATISTICS}
    FROM (SELECT *, unnest({sql.LINKED_NAMES_EXPR}) AS name FROM unread) GROUP BY ALL)
SELECT linking_channel_id, name AS linked_channel_username, {_MERGED_STATISTICS}
FROM s FULL JOIN f USING (linking_channel_id, name)"""


def running_edge_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forward edge's cumulative message count and date range per month of a collection run."""
    landing_zone = Landed(spark, data_dir)
    targets_df = edges.extract_message_targets(landing_zone.read(MESSAGES))
    resume_points_df = get_resume_points(landing_zone.read(FRONTIER))
    return edges.cumulative_forward_edges(
        due_messages(targets_df, resume_points_df, AS_OF)
    )


RUNNING_EDGE_STATS_SQL = f"""
WITH {sql.DUE_CTE},
forwards AS (
    SELECT channel_id AS linking_channel_id, fwd_from.channel_id AS linked_channel_id, bin_nr, message_date
    FROM due WHERE NOT is_service)
SELECT linking_channel_id, linked_channel_id, b.bin_nr, count(*) FILTER (f.bin_nr = b.bin_nr) AS nr_in_bin,
       {_STATISTICS}
FROM (SELECT DISTINCT * EXCLUDE (message_date) FROM forwards) b
JOIN forwards f USING (linking_channel_id, linked_channel_id)
WHERE f.bin_nr <= b.bin_nr GROUP BY 1, 2, 3"""


def resolve_linked_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve URL edge targets to channel ids, detecting renames; users and inaccessible channels stay unresolved."""
    landing_zone = Landed(spark, data_dir)
    return resolution.resolve_usernames(
        landing_zone.read(URL_EDGES),
        landing_zone.read(FRONTIER),
        landing_zone.read(DIRECTORY),
    )


RESOLVE_LINKED_USERNAMES_SQL = f"""
WITH {sql.PEERS_CTE},
pairs AS (SELECT DISTINCT linking_channel_id, lower(linked_channel_username) AS name FROM message_url_links)
SELECT linking_channel_id, name AS linked_channel_username, n.id AS linked_channel_id,
       CASE WHEN lower(c.username) = name THEN 'stored' WHEN c.id IS NOT NULL THEN 'renamed'
            WHEN n.id IS NOT NULL THEN 'new' ELSE 'unresolved' END AS resolution
FROM pairs LEFT JOIN names n USING (name) LEFT JOIN channels_to_query c ON c.id = n.id
WHERE name IS NOT NULL"""


def resolve_forward_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each forwarded-from channel as known, new (and accessible), private or invalid."""
    landing_zone = Landed(spark, data_dir)
    target_ids_df = landing_zone.read(FORWARD_EDGES).selectExpr(
        "linked_channel_id AS id"
    )
    return resolution.resolve_ids(
        target_ids_df, landing_zone.read(FRONTIER), landing_zone.read(DIRECTORY)
    )


RESOLVE_FORWARD_TARGETS_SQL = f"""
WITH {sql.PEERS_CTE}
SELECT id, CASE WHEN c.id IS NOT NULL THEN 'known' WHEN o.id IS NOT NULL THEN 'new'
                WHEN p.status = 'private' THEN 'private' ELSE 'invalid' END AS resolution,
       coalesce(c.access_hash, o.access_hash) AS access_hash,
       language_code, nr_participants, nr_messages, distance_from_core
FROM (SELECT DISTINCT linked_channel_id AS id FROM message_forward_links)
LEFT JOIN channels_to_query c USING (id) LEFT JOIN open_peers o USING (id)
LEFT JOIN peer_directory p USING (id)"""

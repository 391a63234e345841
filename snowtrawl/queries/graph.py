"""Queries that compute metrics over the full channel graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.graph import components
from snowtrawl.graph.communities import communities
from snowtrawl.graph.overlap import find_similar_audiences
from snowtrawl.graph.pagerank import pagerank
from snowtrawl.graph.traversal import breadth_first_search
from snowtrawl.operators.edges import forward_pairs, recommendation_pairs
from snowtrawl.operators.frontier import core_channels
from snowtrawl.operators.resolution import build_crawl_edges
from snowtrawl.operators.snapshots import visible_members
from snowtrawl.queries import sql_parts as sql
from snowtrawl.reports.crawl import audit_in_degrees
from snowtrawl.sources.landed import Landed
from snowtrawl.tables import (
    DIRECTORY,
    FETCHES,
    FORWARD_EDGES,
    FRONTIER,
    MEMBERS,
    URL_EDGES,
)

_GRAPH_TABLES = (FRONTIER, DIRECTORY, FORWARD_EDGES, URL_EDGES, FETCHES)


def channel_in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each known channel's in-degrees and flag stored counters that have drifted."""
    return audit_in_degrees(*map(Landed(spark, data_dir).read, _GRAPH_TABLES))


CHANNEL_IN_DEGREES_SQL = f"""
WITH {sql.FETCHES_CTE}, {sql.PEERS_CTE},
counted AS (
    SELECT *,
           (SELECT count(DISTINCT linking_channel_id) FROM message_forward_links
            WHERE linked_channel_id = c.id)::INT AS f,
           (SELECT count(DISTINCT channel_id) FROM recommendations WHERE id = c.id)::INT AS r,
           (SELECT count(*) FROM link_pairs WHERE target = c.id)::INT AS l,
           (SELECT count(DISTINCT (channel_id, fetched_at)) FROM recommendations WHERE id = c.id) AS n
    FROM channels_to_query c)
SELECT id, f AS nr_forwarding_channels, r AS nr_recommending_channels, l AS nr_linking_channels,
       n AS nr_recommendations,
       f <> coalesce(c.nr_forwarding_channels, 0) OR r <> coalesce(c.nr_recommending_channels, 0)
           OR l <> coalesce(c.nr_linking_channels, 0) AS has_drifted
FROM counted c"""


def snowball_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest-path distances from the core channels over forward, URL and recommendation edges."""
    frontier_df, *other_dfs = map(Landed(spark, data_dir).read, _GRAPH_TABLES)
    edges_df = build_crawl_edges(frontier_df, *other_dfs)
    reachable_df = breadth_first_search(core_channels(frontier_df), edges_df)
    return reachable_df.join(frontier_df, "id", "left").selectExpr(
        "id", "hops AS distance", "distance_from_core AS stored_distance"
    )


SNOWBALL_DISTANCES_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE}, {sql.PEERS_CTE},
edges AS MATERIALIZED (
    SELECT linking_channel_id AS source, linked_channel_id AS target FROM message_forward_links
    WHERE target IN (SELECT id FROM channels_to_query) OR target IN (SELECT id FROM open_peers)
    UNION ALL SELECT * FROM link_pairs UNION ALL SELECT channel_id, id FROM recommendations),
reached(id, distance) USING KEY (id) AS (
    SELECT id, 0 FROM channels_to_query WHERE distance_from_core = 0
    UNION ALL
    SELECT DISTINCT target, distance + 1 FROM reached JOIN edges ON source = id
    WHERE target NOT IN (SELECT id FROM recurring.reached))
SELECT id, distance, distance_from_core AS stored_distance
FROM reached LEFT JOIN channels_to_query USING (id)"""


def topic_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the channels reachable over forward edges from each search topic's core channels, with hop counts."""
    landing_zone = Landed(spark, data_dir)
    seeds_df = core_channels(landing_zone.read(FRONTIER)).filter(
        "search_topic IS NOT NULL"
    )
    reachable_df = breadth_first_search(
        seeds_df, forward_pairs(landing_zone.read(FORWARD_EDGES)), per=["search_topic"]
    )
    return reachable_df.withColumnRenamed("nearest_seed", "nearest_core_id")


TOPIC_REACH_SQL = """
WITH RECURSIVE reached(search_topic, id, hops, nearest_core_id) USING KEY (search_topic, id) AS (
    SELECT search_topic, id, 0, id FROM channels_to_query
    WHERE distance_from_core = 0 AND search_topic IS NOT NULL
    UNION ALL
    SELECT r.search_topic, linked_channel_id, min(r.hops) + 1, min(r.nearest_core_id)
    FROM reached r JOIN message_forward_links ON linking_channel_id = r.id
    ANTI JOIN recurring.reached seen ON seen.search_topic = r.search_topic AND seen.id = linked_channel_id
    GROUP BY 1, 2)
SELECT * FROM reached"""


def channel_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components over forward and recommendation edges, flagging those with a core channel."""
    landing_zone = Landed(spark, data_dir)
    edges_df = forward_pairs(landing_zone.read(FORWARD_EDGES)).union(
        recommendation_pairs(landing_zone.read(FETCHES))
    )
    return components.channel_components(landing_zone.read(FRONTIER), edges_df)


CHANNEL_COMPONENTS_SQL = f"""
WITH RECURSIVE {sql.FETCHES_CTE},
pairs(a, b) AS (
    SELECT linking_channel_id, linked_channel_id FROM message_forward_links
    UNION ALL SELECT channel_id, id FROM recommendations UNION ALL SELECT id, id FROM channels_to_query),
edges AS MATERIALIZED (SELECT a, b FROM pairs UNION ALL SELECT b, a FROM pairs),
lowest(id, component_id) USING KEY (id) AS (
    SELECT DISTINCT a, a FROM edges
    UNION ALL
    SELECT b, min(l.component_id) FROM lowest l JOIN edges ON a = l.id JOIN recurring.lowest o ON o.id = b
    WHERE l.component_id < o.component_id GROUP BY b)
SELECT id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size,
       bool_or(distance_from_core IS NOT DISTINCT FROM 0) OVER (PARTITION BY component_id) AS has_core
FROM lowest LEFT JOIN channels_to_query USING (id)"""


def channel_influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's PageRank in the forward graph, using 20 iterations and a damping factor of 0.85."""
    ranks_df = pagerank(
        forward_pairs(Landed(spark, data_dir).read(FORWARD_EDGES)),
        iterations=20,
        damping=0.85,
    )
    return ranks_df.selectExpr(
        "id", "rank AS influence", "in_degree AS nr_forwarding_channels"
    )


CHANNEL_INFLUENCE_RANK_SQL = """
WITH RECURSIVE
edges AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY a) AS out_degree
    FROM (SELECT DISTINCT linking_channel_id AS a, linked_channel_id AS b FROM message_forward_links)
    WHERE a <> b),
vertices AS MATERIALIZED (
    SELECT id, count(*) OVER () AS n FROM (SELECT DISTINCT unnest([a, b]) AS id FROM edges)),
ranks(step, id, influence) AS (
    SELECT 0, id, 1 / n FROM vertices
    UNION ALL
    SELECT r.step + 1, r.id,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(has_edges, 0, r.influence)) OVER () / n)
    FROM ranks r JOIN vertices USING (id)
    LEFT JOIN (SELECT DISTINCT a, true AS has_edges FROM edges) o ON o.a = r.id
    LEFT JOIN (SELECT b, sum(influence / out_degree) AS received FROM ranks JOIN edges ON a = id GROUP BY b) i
        ON i.b = r.id
    WHERE r.step < 20)
SELECT id, influence, (SELECT count(*) FROM edges WHERE b = id) AS nr_forwarding_channels
FROM ranks WHERE step = 20"""


def channel_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities: connected groups of channels that mostly forward from each other."""
    return communities(forward_pairs(Landed(spark, data_dir).read(FORWARD_EDGES)))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chat pairs whose visible non-bot members have a Jaccard similarity of at least 0.5."""
    landing_zone = Landed(spark, data_dir)
    non_bot_members_df = landing_zone.read(MEMBERS).filter("is_bot IS NOT TRUE")
    return find_similar_audiences(
        visible_members(landing_zone.read(FETCHES), non_bot_members_df), threshold=0.5
    )


APPROX_AUDIENCE_OVERLAP_SQL = f"""
WITH {sql.PARTICIPANTS_CTE},
audiences AS (
    SELECT *, count(*) OVER (PARTITION BY channel_id) AS n
    FROM (SELECT DISTINCT channel_id, user_id FROM participants WHERE is_bot IS NOT TRUE))
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) / (a.n + b.n - count(*)) AS similarity
FROM audiences a JOIN audiences b ON a.user_id = b.user_id AND a.channel_id < b.channel_id
GROUP BY 1, 2, a.n, b.n HAVING similarity >= 0.5"""

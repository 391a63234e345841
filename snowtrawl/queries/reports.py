"""Reports and estimates on the crawl and its messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.operators import edges
from snowtrawl.plans.frequent import frequent_items
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import load_latest_targets
from snowtrawl.queries.settings import AS_OF
from snowtrawl.reports import content, coordination, crawl, estimates, history, threads
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FORWARD_EDGES, FRONTIER, KEYWORDS, MESSAGES, QUEUE

_MONTH = "date_trunc('month', message_date)::DATE AS month"


def crawl_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report crawl progress and message backlog by language and distance from the core."""
    landing_zone = Landed(spark, data_dir)
    return crawl.compute_coverage(
        landing_zone.read(FRONTIER),
        landing_zone.read(QUEUE),
        landing_zone.read(MESSAGES),
        AS_OF,
    )


CRAWL_COVERAGE_SQL = f"""
SELECT coalesce(language_code, 'unknown') AS language_code,
       coalesce(distance_from_core, -1) AS distance_from_core,
       count(*) AS nr_channels, count(created_at) AS nr_profiled,
       count(channel_last_queried_at) FILTER (created_at IS NULL) AS nr_failed,
       count(messages_last_queried_at) AS nr_collected,
       count(*) FILTER (messages_last_queried_at < {sql.AS_OF_LITERAL} - INTERVAL 24 HOURS) AS nr_stale,
       count(q.id) AS nr_queued,
       sum((SELECT count(DISTINCT m.id) FROM raw_messages m
            WHERE m.channel_id = c.id AND m.id > coalesce(last_queried_message_id, 0)))::BIGINT AS nr_backlog
FROM channels_to_query c LEFT JOIN channels_to_requery q USING (id) GROUP BY 1, 2"""


def keyword_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the channels, messages and forward targets discovered through each search keyword."""
    tables = (KEYWORDS, FRONTIER, MESSAGES, FORWARD_EDGES)
    return crawl.compute_keyword_yield(*map(Landed(spark, data_dir).read, tables))


KEYWORD_YIELD_SQL = """
WITH core AS (SELECT *, lower(search_keyword) AS term FROM channels_to_query)
SELECT keyword, count(id) AS nr_channels, count(messages_last_queried_at) AS nr_collected,
       coalesce(sum(nr_participants), 0)::BIGINT AS nr_participants,
       (SELECT count(DISTINCT (channel_id, m.id)) FROM raw_messages m JOIN core c ON c.id = channel_id
        WHERE c.term = k.keyword) AS nr_messages,
       (SELECT count(DISTINCT linked_channel_id) FROM message_forward_links
        JOIN core s ON s.id = linking_channel_id LEFT JOIN core t ON t.id = linked_channel_id
        WHERE s.term = k.keyword AND t.term IS DISTINCT FROM s.term) AS nr_forward_targets
FROM (SELECT DISTINCT lower(keyword) AS keyword FROM search_keywords WHERE keyword IS NOT NULL) k
LEFT JOIN core ON term = keyword GROUP BY keyword"""


def message_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the message id ranges missing from each channel's landed history."""
    return history.find_message_id_gaps(Landed(spark, data_dir).read(MESSAGES))


MESSAGE_ID_GAPS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, id + 1 AS gap_start, lead(id) OVER w - 1 AS gap_end, gap_end - id AS nr_missing,
       message_date AS date_before, lead(message_date) OVER w AS date_after
FROM messages WINDOW w AS (PARTITION BY channel_id ORDER BY id) QUALIFY nr_missing > 0"""


def channel_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate posts, forwards and engagement per channel and calendar month."""
    return content.compute_monthly_activity(Landed(spark, data_dir).read(MESSAGES))


CHANNEL_MONTHLY_ACTIVITY_SQL = f"""
WITH {sql.MESSAGES_CTE},
activity AS (
    SELECT channel_id, {_MONTH}, count(*) AS nr_messages, count(fwd_from.channel_id) AS nr_forwards,
           count(DISTINCT from_id) AS nr_senders, coalesce(sum(view_count), 0)::BIGINT AS total_views,
           coalesce(sum(list_sum([r.total FOR r IN reactions])), 0)::BIGINT AS total_reactions
    FROM ordinary GROUP BY 1, 2)
SELECT a.*, a.nr_messages - coalesce(b.nr_messages, 0) AS message_change
FROM activity a LEFT JOIN activity b ON b.channel_id = a.channel_id AND b.month + INTERVAL 1 MONTH = a.month"""


def language_forward_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate forwards by the languages of the origin and forwarding channels."""
    landing_zone = Landed(spark, data_dir)
    return content.compute_language_flows(
        edges.build_forward_edges(load_latest_targets(landing_zone)),
        landing_zone.read(FRONTIER),
    )


LANGUAGE_FORWARD_FLOWS_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT coalesce(o.language_code, 'unknown') AS origin_language,
       coalesce(f.language_code, 'unknown') AS forwarding_language,
       count(*) AS nr_messages, count(DISTINCT (channel_id, fwd_from.channel_id)) AS nr_edges,
       count(*) / sum(count(*)) OVER (PARTITION BY forwarding_language) AS share
FROM ordinary LEFT JOIN channels_to_query o ON o.id = fwd_from.channel_id
LEFT JOIN channels_to_query f ON f.id = channel_id
WHERE fwd_from.channel_id <> channel_id GROUP BY 1, 2"""


def topic_mentions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that mention each search topic's keywords per month."""
    landing_zone = Landed(spark, data_dir)
    return content.count_topic_mentions(
        landing_zone.read(MESSAGES), landing_zone.read(KEYWORDS)
    )


TOPIC_MENTIONS_BY_MONTH_SQL = f"""
WITH {sql.MESSAGES_CTE}, {sql.PHRASES_CTE},
mentions AS (
    SELECT DISTINCT topic, {_MONTH}, channel_id, id, fwd_from.channel_id AS origin
    FROM (SELECT *, {sql.padded_tokens_sql("text")} AS words FROM ordinary) JOIN phrases ON contains(words, phrase)
    WHERE topic IS NOT NULL)
SELECT topic, month, count(*) AS nr_messages, count(DISTINCT channel_id) AS nr_channels,
       count(origin) AS nr_forwards
FROM mentions GROUP BY ALL"""


def forwarded_post_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each forwarded post's channel count, first forwarder and time to first forward."""
    return content.compute_post_spread(Landed(spark, data_dir).read(MESSAGES))


FORWARDED_POST_SPREAD_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT f.fwd_from.channel_id AS origin_channel_id, f.fwd_from.channel_post AS origin_message_id,
       count(*) AS nr_forwards, count(DISTINCT f.channel_id) AS nr_channels,
       min(f.message_date) AS first_forward_at,
       first(f.channel_id ORDER BY f.message_date, f.channel_id) AS first_channel_id,
       floor((epoch_us(first_forward_at) - epoch_us(min(o.message_date))) / 1e6)::BIGINT AS seconds_to_first
FROM ordinary f
LEFT JOIN ordinary o ON o.channel_id = f.fwd_from.channel_id AND o.id = f.fwd_from.channel_post
WHERE origin_channel_id IS NOT NULL AND origin_message_id IS NOT NULL GROUP BY 1, 2"""


def message_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize text edits and views gained for messages fetched more than once."""
    return content.summarize_revisions(Landed(spark, data_dir).read(MESSAGES))


MESSAGE_REVISIONS_SQL = """
SELECT channel_id, id, count(DISTINCT [text]) AS nr_texts, min(fetched_at) AS first_fetched_at,
       max(fetched_at) AS last_fetched_at,
       last(view_count ORDER BY fetched_at)::BIGINT - first(view_count ORDER BY fetched_at) AS views_gained
FROM raw_messages GROUP BY channel_id, id HAVING count(DISTINCT fetched_at) > 1"""


def reply_threads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the reply count, depth and distinct sender count of each thread in collected chats."""
    return threads.summarize_reply_threads(Landed(spark, data_dir).read(MESSAGES))


REPLY_THREADS_SQL = f"""
WITH RECURSIVE {sql.MESSAGES_CTE},
linked AS MATERIALIZED (
    SELECT m.channel_id, m.id, m.message_date, m.from_id, p.id AS parent
    FROM ordinary m LEFT JOIN ordinary p ON p.channel_id = m.channel_id AND p.id = m.reply_to.msg_id AND p.id < m.id),
placed AS (
    SELECT *, id AS root_id, 0 AS steps FROM linked WHERE parent IS NULL
    UNION ALL
    SELECT l.*, root_id, steps + 1 FROM linked l JOIN placed p ON p.channel_id = l.channel_id AND p.id = l.parent)
SELECT channel_id, root_id, max(message_date) FILTER (steps = 0) AS started_at,
       max(message_date) FILTER (steps > 0) AS last_reply_at, count(*) - 1 AS nr_replies, max(steps) AS depth,
       count(DISTINCT from_id) AS nr_senders
FROM placed GROUP BY ALL HAVING nr_replies > 0"""


def coordinated_page_sharing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find channel pairs that post the same web pages within a week, excluding forwards, and which posts first."""
    return coordination.detect_coordinated_sharing(
        Landed(spark, data_dir).read(MESSAGES)
    )


COORDINATED_PAGE_SHARING_SQL = f"""
WITH {sql.MESSAGES_CTE},
shares AS (
    SELECT channel_id, media.webpage.id AS page_id, min(message_date) AS shared_at,
           count(*) OVER (PARTITION BY channel_id) AS total
    FROM ordinary WHERE fwd_from IS NULL AND page_id IS NOT NULL GROUP BY 1, 2)
SELECT a.channel_id AS channel_a, b.channel_id AS channel_b, count(*) AS nr_pages,
       count(*) FILTER (a.shared_at < b.shared_at) AS nr_a_first,
       count(*) FILTER (b.shared_at < a.shared_at) AS nr_b_first, a.total AS nr_pages_a, b.total AS nr_pages_b
FROM shares a JOIN shares b USING (page_id)
WHERE a.channel_id < b.channel_id AND abs(epoch_us(a.shared_at) - epoch_us(b.shared_at)) <= 168 * 3600e6
GROUP BY ALL"""


def shared_web_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages, pages and channels for each shared external website."""
    return content.summarize_shared_sites(Landed(spark, data_dir).read(MESSAGES))


SHARED_WEB_SITES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT regexp_extract(lower(media.webpage.url), '{content.SITE_PATTERN}', 1) AS site,
       count(*) AS nr_messages, count(DISTINCT media.webpage.id) AS nr_pages,
       count(DISTINCT channel_id) AS nr_channels, min(message_date) AS first_message_date,
       max(message_date) AS last_message_date
FROM ordinary WHERE site <> '' GROUP BY site"""


def approx_forwarding_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly sketches and use them to estimate each channel's distinct forwarder count."""
    workspace = Workspace.trial(spark, data_dir)
    sketches = estimates.build_forwarder_sketches(workspace.landed.read(MESSAGES))
    return estimates.estimate_distinct_forwarders(
        workspace.store.write(estimates.FORWARDER_SKETCHES, sketches)
    )


def approx_monthly_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct senders per month and channel language."""
    landing_zone = Landed(spark, data_dir)
    return estimates.estimate_monthly_senders(
        landing_zone.read(MESSAGES), landing_zone.read(FRONTIER)
    )


def approx_priority_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of channel priority per language."""
    return estimates.estimate_priority_quantiles(Landed(spark, data_dir).read(FRONTIER))


def approx_top_linked_usernames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the usernames that account for about 0.4% or more of all links, with estimated counts."""
    links = edges.extract_links(load_latest_targets(Landed(spark, data_dir)))
    top_usernames = frequent_items(links, "linked_channel_username", min_share=0.004)
    return top_usernames.toDF("username", "approx_messages")

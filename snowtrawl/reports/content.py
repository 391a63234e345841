"""Reports on channel content and how it spreads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.time import calendar_month
from snowtrawl.operators.keywords import find_phrase_matches
from snowtrawl.operators.messages import MESSAGE_KEY, TOTAL_REACTIONS, ordinary_messages
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join
from snowtrawl.plans.versions import drop_superseded

_IS_FORWARD_EXPR = "fwd_from.channel_id IS NOT NULL AS is_forward"

SITE_PATTERN = r"^ *[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#: ]+)"


def compute_monthly_activity(raw_df: DataFrame) -> DataFrame:
    """Aggregate posts, forwards, senders, views and reactions per channel and calendar month."""
    messages = ordinary_messages(
        raw_df,
        "from_id",
        "view_count",
        _IS_FORWARD_EXPR,
        f"{TOTAL_REACTIONS} AS reactions",
    )
    monthly_stats = messages.groupBy(
        "channel_id", calendar_month("message_date").alias("month")
    ).agg(
        *exprs(
            "count(*) AS nr_messages",
            "count_if(is_forward) AS nr_forwards",
            "count(DISTINCT from_id) AS nr_senders",
            "coalesce(sum(view_count), 0) AS total_views",
            "sum(reactions) AS total_reactions",
        )
    )
    window_spec = "OVER (PARTITION BY channel_id ORDER BY month)"
    prev_month_count = f"if(lag(month) {window_spec} = add_months(month, -1), lag(nr_messages) {window_spec}, 0)"
    return monthly_stats.selectExpr(
        "*", f"nr_messages - {prev_month_count} AS message_change"
    )


def compute_language_flows(forward_edges: DataFrame, frontier: DataFrame) -> DataFrame:
    """Aggregate cross-channel forwards by origin language and forwarding language."""
    origins = frontier.selectExpr(
        "id AS linked_channel_id", "language_code AS origin_language"
    )
    forwarders = frontier.selectExpr(
        "id AS linking_channel_id", "language_code AS forwarding_language"
    )
    edges = forward_edges.filter("linking_channel_id <> linked_channel_id")
    scratch = ScratchDir(edges.sparkSession, "forward-edges")
    # Pre-aggregate to one row per channel and language so the second join cannot be skewed.
    per_channel = (
        skew_join(
            edges,
            origins,
            "linked_channel_id",
            "left",
            spread_by=["linking_channel_id"],
            scratch=scratch,
        )
        .groupBy("linking_channel_id", "origin_language")
        .agg(*exprs("sum(nr_messages) AS nr_messages", "count(*) AS nr_edges"))
    )
    return (
        per_channel.join(forwarders, "linking_channel_id", "left")
        .fillna("unknown")
        .groupBy("origin_language", "forwarding_language")
        .agg(*exprs("sum(nr_messages) AS nr_messages", "sum(nr_edges) AS nr_edges"))
        .selectExpr(
            "*",
            "nr_messages / sum(nr_messages) OVER (PARTITION BY forwarding_language) AS share",
        )
    )


def count_topic_mentions(raw_df: DataFrame, keywords: DataFrame) -> DataFrame:
    """Count the messages, channels and forwards that mention each topic's keywords per calendar month.

    Keyword matching runs map-side; only matches and message keys are shuffled.
    """
    month = calendar_month("message_date").alias("month")
    texts = raw_df.filter("NOT is_service").select(
        *MESSAGE_KEY, "fetched_at", month, expr(_IS_FORWARD_EXPR), "text"
    )
    terms = keywords.filter("topic IS NOT NULL").select("keyword", "topic")
    mentions = drop_superseded(
        find_phrase_matches(texts, terms).distinct(), raw_df, MESSAGE_KEY, "fetched_at"
    )
    return mentions.groupBy("topic", "month").agg(
        *exprs(
            "count(*) AS nr_messages",
            "count(DISTINCT channel_id) AS nr_channels",
            "count_if(is_forward) AS nr_forwards",
        )
    )


def compute_post_spread(raw_df: DataFrame) -> DataFrame:
    """Compute each forwarded post's forward and channel counts, first forwarder and time to first forward."""
    origin_key = ["origin_channel_id", "origin_message_id"]
    messages = ordinary_messages(
        raw_df,
        "fwd_from.channel_id AS origin_channel_id",
        "fwd_from.channel_post AS origin_message_id",
    )
    forward_stats = (
        messages.dropna(subset=origin_key)
        .groupBy(*origin_key, "channel_id")
        .agg(*exprs("count(*) AS nr_forwards", "min(message_date) AS first_at"))
        .groupBy(*origin_key)
        .agg(
            *exprs(
                "sum(nr_forwards) AS nr_forwards",
                "count(*) AS nr_channels",
                "min(first_at) AS first_forward_at",
                "min(struct(first_at, channel_id)).channel_id AS first_channel_id",
            )
        )
    )
    original_posts = messages.select(*MESSAGE_KEY, "message_date").toDF(
        *origin_key, "posted_at"
    )
    delay_micros = "(unix_micros(first_forward_at) - unix_micros(posted_at))"
    return forward_stats.join(original_posts, origin_key, "left").selectExpr(
        "* EXCEPT (posted_at)",
        f"({delay_micros} - pmod({delay_micros}, 1000000)) div 1000000 AS seconds_to_first",
    )


def summarize_revisions(raw_df: DataFrame) -> DataFrame:
    """Count distinct text versions and views gained for messages fetched more than once.

    Texts are compared by hash to avoid shuffling them. A null text counts as a distinct version.
    """
    summary = raw_df.groupBy(*MESSAGE_KEY).agg(
        *exprs(
            "count(DISTINCT xxhash64(text IS NULL, text)) AS nr_texts",
            "min(fetched_at) AS first_fetched_at",
            "max(fetched_at) AS last_fetched_at",
            "bigint(max_by(view_count, fetched_at)) - min_by(view_count, fetched_at) AS views_gained",
        )
    )
    return summary.filter("first_fetched_at < last_fetched_at")


def summarize_shared_sites(raw_df: DataFrame) -> DataFrame:
    """Aggregate embedded web pages by lowercase hostname, without the ``www.`` prefix."""
    # Use a regex: a strict URL parser would reject spaces in the path and hosts with underscores or accents.
    site_expr = (
        f"regexp_extract(lower(media.webpage.url), r'{SITE_PATTERN}', 1) AS site"
    )
    messages = ordinary_messages(
        raw_df, site_expr, "media.webpage.id AS page_id"
    ).filter("site <> ''")
    return messages.groupBy("site").agg(
        *exprs(
            "count(*) AS nr_messages",
            "count(DISTINCT page_id) AS nr_pages",
            "count(DISTINCT channel_id) AS nr_channels",
            "min(message_date) AS first_message_date",
            "max(message_date) AS last_message_date",
        )
    )

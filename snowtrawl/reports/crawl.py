"""Crawl progress reports and state consistency checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, lower, struct

from snowtrawl.functions.columns import exprs, union_all
from snowtrawl.operators.edges import forward_pairs, recommendation_lists
from snowtrawl.operators.frontier import COUNTER_COLUMNS
from snowtrawl.operators.messages import MESSAGE_KEY
from snowtrawl.operators.resolution import link_pairs
from snowtrawl.operators.scheduling import is_stale
from snowtrawl.plans.skew import skew_join


def compute_coverage(
    frontier: DataFrame, queue: DataFrame, raw_df: DataFrame, as_of: datetime
) -> DataFrame:
    """Count channels in each crawl state and the message backlog, by language and distance from the core."""
    cursors = frontier.selectExpr("id AS channel_id", "last_queried_message_id")
    backlog = (
        skew_join(raw_df, cursors, "channel_id", spread_by=["id", "fetched_at"])
        .filter("id > coalesce(last_queried_message_id, 0)")
        .groupBy("channel_id")
        .agg(expr("count(DISTINCT id) AS nr_backlog"))
        .withColumnRenamed("channel_id", "id")
    )
    return (
        frontier.join(queue.selectExpr("id", "true AS is_queued"), "id", "left")
        .join(backlog, "id", "left")
        .groupBy(
            *exprs(
                "coalesce(language_code, 'unknown') AS language_code",
                "coalesce(distance_from_core, -1) AS distance_from_core",
            )
        )
        .agg(
            *exprs(
                "count(*) AS nr_channels",
                "count(created_at) AS nr_profiled",
                "count_if(channel_last_queried_at IS NOT NULL AND created_at IS NULL) AS nr_failed",
                "count(messages_last_queried_at) AS nr_collected",
                count_if(is_stale(as_of)).alias("nr_stale"),
                "count(is_queued) AS nr_queued",
                "coalesce(sum(nr_backlog), 0) AS nr_backlog",
            )
        )
    )


def compute_keyword_yield(
    keywords: DataFrame,
    frontier: DataFrame,
    raw_df: DataFrame,
    forward_edges: DataFrame,
) -> DataFrame:
    """Count each lowercase keyword's core channels, their messages and the other channels they forward from."""
    terms = keywords.selectExpr("lower(keyword) AS keyword").dropna().distinct()
    core_channels = frontier.filter("search_keyword IS NOT NULL").withColumn(
        "keyword", lower("search_keyword")
    )
    message_counts = (
        raw_df.select(*MESSAGE_KEY)
        .distinct()
        .groupBy("channel_id")
        .count()
        .toDF("id", "nr_landed")
    )
    channel_stats = core_channels.join(message_counts, "id", "left").select(
        "keyword", "id", "messages_last_queried_at", "nr_participants", "nr_landed"
    )
    sources = core_channels.selectExpr("id AS source", "keyword")
    targets = (
        skew_join(forward_pairs(forward_edges), sources, "source", spread_by=["target"])
        .select("keyword", "target")
        .distinct()
        .join(
            sources.withColumnRenamed("source", "target"),
            ["keyword", "target"],
            "left_anti",
        )
    )
    totals = (
        union_all(channel_stats, targets)
        .groupBy("keyword")
        .agg(
            *exprs(
                "count(id) AS nr_channels",
                "count(messages_last_queried_at) AS nr_collected",
                "sum(nr_participants) AS nr_participants",
                "sum(nr_landed) AS nr_messages",
                "count(target) AS nr_forward_targets",
            )
        )
    )
    return terms.join(totals, "keyword", "left").fillna(0)


def audit_in_degrees(
    frontier: DataFrame,
    peer_directory: DataFrame,
    forward_edges: DataFrame,
    url_edges: DataFrame,
    fetches: DataFrame,
) -> DataFrame:
    """Recompute each known channel's in-degrees and flag mismatches with the stored counters."""
    recommendations = recommendation_lists(fetches).selectExpr(
        "channel_id AS source", "explode(recommended_ids) AS target"
    )
    pairs_by_kind = {
        "forward": forward_pairs(forward_edges),
        "recommendation": recommendations,
        "link": link_pairs(url_edges, frontier, peer_directory),
    }
    edges = union_all(
        *(df.withColumn("kind", lit(kind)) for kind, df in pairs_by_kind.items())
    )
    in_degrees = (
        edges.groupBy("target", "kind", "source")
        .count()
        .groupBy(expr("target AS id"))
        .agg(
            *exprs(
                *(
                    f"int(count_if(kind = '{kind}')) AS {name}"
                    for kind, name in COUNTER_COLUMNS.items()
                )
            ),
            expr("sum(if(kind = 'recommendation', count, 0)) AS nr_recommendations"),
        )
    )
    counter_cols = list(COUNTER_COLUMNS.values())
    stored_counts = frontier.select("id", struct(*counter_cols).alias("stored"))
    drift_condition = " OR ".join(
        f"{name} <> coalesce(stored.{name}, 0)" for name in counter_cols
    )
    comparison = stored_counts.join(in_degrees, "id", "left").fillna(0)
    return comparison.selectExpr(
        "id", *counter_cols, "nr_recommendations", f"{drift_condition} AS has_drifted"
    )

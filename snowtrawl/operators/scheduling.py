"""Select and prioritise the channels that are due for message collection."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, asc_nulls_last, expr

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.scoring import default_priority
from snowtrawl.functions.time import to_utc, sql_timestamp
from snowtrawl.plans.ordering import with_global_row_number, top_k_rows
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import skew_join

REQUERY_AFTER = timedelta(days=1)


def is_stale(as_of: datetime, max_age: timedelta = REQUERY_AFTER) -> Column:
    """Return whether a frontier row was last collected strictly more than ``max_age`` before ``as_of``."""
    return expr(f"messages_last_queried_at < {sql_timestamp(to_utc(as_of) - max_age)}")


def enqueue(queue: DataFrame, channels: DataFrame) -> DataFrame:
    """Add channels to the queue, deduplicating by id. ``newly_queued`` flags the additions."""
    entries = queue.selectExpr("id", "false AS is_added").union(
        channels.selectExpr("id", "true")
    )
    return entries.groupBy("id").agg(expr("every(is_added) AS newly_queued"))


def dequeue(queue: DataFrame, completed: DataFrame) -> DataFrame:
    """Remove completed channels from the queue."""
    return queue.join(completed, "id", "left_anti")


def due_channels(frontier: DataFrame, queue: DataFrame) -> DataFrame:
    """Return frontier rows that are queued (``tier`` requery) or have never been collected (``tier`` new)."""
    queued = queue.selectExpr("id", "'requery' AS tier")
    joined = frontier.join(queued, "id", "left")
    return joined.filter("tier IS NOT NULL OR messages_last_queried_at IS NULL").fillna(
        {"tier": "new"}
    )


def _priority_order() -> list[Column]:
    return [asc_nulls_last("collection_priority"), asc("id")]


def _tier_and_priority_order() -> list[Column]:
    return [expr("tier <> 'requery'"), *_priority_order()]


def top_channels(frontier: DataFrame, k: int) -> DataFrame:
    """Return the ``k`` channels with the lowest ``collection_priority`` values, whether or not they are due."""
    return frontier.orderBy(*_priority_order()).limit(k)


def next_channels(frontier: DataFrame, queue: DataFrame, k: int) -> DataFrame:
    """Return the first ``k`` rows of ``collection_order`` without a global sort."""
    top_k = top_k_rows(
        due_channels(frontier, queue), _tier_and_priority_order(), k, "position"
    )
    return with_exprs(top_k, position="bigint(position)")


def collection_order(frontier: DataFrame, queue: DataFrame) -> DataFrame:
    """Return all due channels with a 1-based ``position``: queued channels first, then by priority."""
    scratch = ScratchDir(frontier.sparkSession, "collection-order")
    numbered = with_global_row_number(
        due_channels(frontier, queue), _tier_and_priority_order(), "position", scratch
    )
    return with_exprs(numbered, position="position + 1")


def within_budget(channels: DataFrame, budget: int, scratch: ScratchDir) -> DataFrame:
    """Return the first ``budget`` of the given due channels. Rows stay distributed, so ``budget`` may be large."""
    return (
        with_global_row_number(channels, _tier_and_priority_order(), "place", scratch)
        .filter(f"place < {budget}")
        .drop("place")
    )


def rank_by_forwards(frontier: DataFrame, pairs: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` channels after recomputing in-degree and distance from the given forwards.

    Args:
        pairs: Distinct (source, target) rows.
    """
    sources = frontier.selectExpr("id AS source", "distance_from_core + 1 AS offered")
    scratch = ScratchDir(pairs.sparkSession, "forward-pairs")
    inbound_stats = (
        skew_join(
            pairs, sources, "source", "left", spread_by=["target"], scratch=scratch
        )
        .groupBy(expr("target AS id"))
        .agg(*exprs("count(*) AS inbound", "min(offered) AS offered"))
    )
    profiled = frontier.dropna(subset=["created_at", "channel_last_queried_at"])
    updated = with_exprs(
        profiled.join(inbound_stats, "id", "left"),
        nr_forwarding_channels="coalesce(inbound, 0)",
        nr_recommending_channels="0",
        nr_linking_channels="0",
        distance_from_core="greatest(least(distance_from_core, offered), 0)",
    )
    scored = updated.select(
        "id",
        *exprs("nr_forwarding_channels AS inbound", "distance_from_core AS distance"),
        default_priority().alias("priority"),
    )
    ranked = top_k_rows(scored, ["priority", "id"], k, "position")
    return ranked.select("id", "position", "inbound", "distance", "priority")

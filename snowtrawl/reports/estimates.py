"""Approximate aggregations using bounded-size sketches that can be merged across tasks and months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.time import calendar_month
from snowtrawl.sources.table import Table

# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
_REGISTER_BITS = 14
# Limits the rank error of approximate quantiles to 0.1% of the row count.
_QUANTILE_ACCURACY = 1000

FORWARDER_SKETCHES = Table(
    "forwarder_sketches",
    {"linked_channel_id": "bigint", "month": "date", "forwarders": "binary"},
)


def build_forwarder_sketches(raw_messages: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of forwarding channels per source channel and month."""
    month = calendar_month("message_date").alias("month")
    return (
        raw_messages.filter("NOT is_service AND fwd_from.channel_id IS NOT NULL")
        .groupBy(expr("fwd_from.channel_id AS linked_channel_id"), month)
        .agg(expr(f"hll_sketch_agg(channel_id, {_REGISTER_BITS}) AS forwarders"))
    )


def estimate_distinct_forwarders(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches to estimate the number of distinct forwarders per channel."""
    return sketches.groupBy("linked_channel_id").agg(
        *exprs(
            "count(*) AS nr_months",
            "hll_sketch_estimate(hll_union_agg(forwarders)) AS approx_channels",
        )
    )


def estimate_monthly_senders(raw_messages: DataFrame, frontier: DataFrame) -> DataFrame:
    """Estimate the number of distinct senders per language and month.

    Sketches are pre-aggregated by channel and month, so high-volume channels add only a few rows to the join.
    """
    sketches = (
        raw_messages.filter("NOT is_service AND from_id IS NOT NULL")
        .groupBy("channel_id", calendar_month("message_date").alias("month"))
        .agg(expr(f"hll_sketch_agg(from_id, {_REGISTER_BITS}) AS senders"))
    )
    return (
        sketches.join(
            frontier.selectExpr("id AS channel_id", "language_code"),
            "channel_id",
            "left",
        )
        .groupBy(expr("coalesce(language_code, 'unknown') AS language_code"), "month")
        .agg(expr("hll_sketch_estimate(hll_union_agg(senders)) AS approx_senders"))
    )


def estimate_priority_quantiles(frontier: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of stored collection priorities per language."""
    # Scale priorities by 1e9 to integers so that the sketch loses no precision.
    scaled_priority = "bigint(collection_priority * 1000000000)"
    quantiles = f"percentile_approx({scaled_priority}, array(0.1, 0.5, 0.9), {_QUANTILE_ACCURACY})"
    return (
        frontier.filter("collection_priority IS NOT NULL")
        .groupBy(expr("coalesce(language_code, 'unknown') AS language_code"))
        .agg(
            expr("count(*) AS nr_channels"),
            *(
                expr(
                    f"CAST({quantiles}[{index}] * 0.000000001 AS decimal(10, 9)) AS {name}"
                )
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )

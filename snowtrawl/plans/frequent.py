"""Approximate frequent items of a column, computed in one pass without counting every value."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from snowtrawl.functions.columns import exprs

# Per-partition sketches are first merged in this many groups, to avoid merging them all in one task.
_MERGE_GROUPS = 256
# Spark's limit on tracked items. Estimates are less accurate for shares below 1 in 50,000.
_MAX_TRACKED = 1_000_000


def frequent_items(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Return the values (``item``) whose estimated ``count`` is at least ``min_share`` of all rows.

    The sketch tracks 20 times as many values as can qualify, which keeps the error of a count
    below a seventh of ``min_share`` times the number of rows.
    """
    nr_reported = min(math.ceil(2 / min_share), _MAX_TRACKED)
    nr_tracked = min(10 * nr_reported, _MAX_TRACKED)
    return (
        df.selectExpr(
            f"{column} AS item", f"spark_partition_id() % {_MERGE_GROUPS} AS part"
        )
        .groupBy("part")
        .agg(
            *exprs(
                f"approx_top_k_accumulate(item, {nr_tracked}) AS sketch",
                "count(*) AS total",
            )
        )
        # Unlike a global aggregate, grouping by a constant returns no rows when there are no sketches.
        .groupBy(lit(True))
        .agg(
            *exprs(
                f"approx_top_k_combine(sketch, {nr_tracked}) AS sketch",
                "sum(total) AS total",
            )
        )
        .selectExpr("total", f"inline(approx_top_k_estimate(sketch, {nr_reported}))")
        .filter(f"count >= total * {min_share}D")
        .drop("total")
    )

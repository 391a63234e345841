"""Size estimates from query plan statistics. They guide the choice of plan and never affect results."""

from __future__ import annotations

from pyspark.sql import DataFrame

# A single task processes this much data faster than Spark can schedule a shuffle.
TINY_BYTES = 256 * 1024


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of a plan's inputs in bytes. Sources of unknown size count as very large."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def _broadcast_limit(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether a plan's total input size is within the session's broadcast threshold."""
    return input_bytes(rows) <= _broadcast_limit(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimiser's estimate of a plan's output size is within the broadcast threshold."""
    estimate = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= _broadcast_limit(rows)


def is_tiny(rows: DataFrame) -> bool:
    """Return whether a plan's total input size is within both ``TINY_BYTES`` and the broadcast threshold."""
    return input_bytes(rows) <= min(TINY_BYTES, _broadcast_limit(rows))

"""Order-dependent computations that never process a whole table or a hot group in a single task."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import is_hot_key, skew_join

# A block holds up to 16,384 values, and the top level of a group up to about a million blocks.
_BLOCK_BITS = 14
_TOP_LEVEL_BITS = 20

_COMBINE_TEMPLATES = {
    "max": "greatest({}, {})",
    "min": "least({}, {})",
    "sum": "coalesce({}, 0) + coalesce({}, 0)",
}


def top_k_rows(
    rows: DataFrame, order_by: Sequence[Column | str], k: int, output_col: str
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.withColumn(
        output_col, F.row_number().over(Window.orderBy(*order_by))
    )


def with_global_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    scratch: ScratchDir,
) -> DataFrame:
    """Add a zero-based global row number. The ordering must have no ties.

    Rows are range-partitioned, then sorted and numbered within each partition. One count per partition
    is collected to compute the partition offsets. The result reads from ``scratch``.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # The low 33 bits of this id are the row's index within its partition.
    local_index = "monotonically_increasing_id() & (shiftleft(1L, 33) - 1)"
    indexed_df = scratch.keep(
        with_exprs(sorted_df, _range="spark_partition_id()", _slot=local_index)
    )
    counts = dict(indexed_df.groupBy("_range").count().collect())
    offsets = accumulate(
        (counts.get(partition_id, 0) for partition_id in range(max(counts, default=0))),
        initial=0,
    )
    row_number = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + _slot"
    )
    return indexed_df.withColumn(output_col, expr(row_number)).drop("_range", "_slot")


def with_group_row_number(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    hot: Sequence[int],
    scratch: ScratchDir,
) -> DataFrame:
    """Add a zero-based row number within each group.

    The ``hot`` groups, as returned by ``find_hot_keys``, are range-partitioned; the others use a window.
    """
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*group_by).orderBy(*order_by))
        .cast("bigint")
        - 1
    )
    if not hot:
        return rows.withColumn(output_col, row_number)

    numbered = with_global_row_number(
        rows.filter(is_hot_key(group_by, hot)),
        [*group_by, *order_by],
        output_col,
        scratch,
    )
    group_offsets = numbered.groupBy(*group_by).agg(F.min(output_col).alias("_start"))
    hot_df = skew_join(
        numbered, group_offsets, group_by, spread_by=[output_col], hot=hot
    )
    hot_df = hot_df.withColumn(output_col, expr(f"{output_col} - _start")).drop(
        "_start"
    )
    return (
        rows.filter(~is_hot_key(group_by, hot))
        .withColumn(output_col, row_number)
        .unionByName(hot_df)
    )


def compute_block_levels(rows: DataFrame, column: str) -> list[int]:
    """Compute ``with_prefix_aggregates`` levels that bound every window's size, even for a sparse integer column."""
    min_value, max_value = rows.selectExpr(f"min({column})", f"max({column})").first()
    excess_bits = ((max_value or 0) - (min_value or 0)).bit_length() - _TOP_LEVEL_BITS
    return [_BLOCK_BITS] * max(1, math.ceil(excess_bits / _BLOCK_BITS))


def with_prefix_aggregates(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    levels: Sequence[int],
    **aggregates: tuple[str, str],
) -> DataFrame:
    """Add running aggregates over the preceding rows of each group, excluding the current row.

    Each group is split into blocks of consecutive order values. A window runs within each block, and
    the block totals are accumulated recursively, so a hot group is distributed across many tasks.

    Args:
        order_by: An integer SQL expression that is unique within a group.
        levels: A block spans ``2 ** levels[0]`` order values, a second-level block ``2 ** levels[1]``
            blocks, and so on.
        aggregates: Maps each new column name to (``max``, ``min`` or ``sum``, SQL expression). With no
            preceding rows the result is null, or 0 for a sum.
    """
    if not levels:
        return _accumulate_in_window(
            with_exprs(rows, **dict.fromkeys(aggregates, "NULL")),
            group_by,
            order_by,
            aggregates,
        )

    block_col = f"_block_{len(levels)}"
    keys = [*group_by, block_col]
    blocks = rows.withColumn(block_col, expr(f"shiftright({order_by}, {levels[0]})"))
    totals = blocks.groupBy(*keys).agg(
        *exprs(
            *(
                f"{function}({value}) AS _total_{name}"
                for name, (function, value) in aggregates.items()
            )
        )
    )
    block_aggs = {
        name: (function, f"_total_{name}") for name, (function, _) in aggregates.items()
    }
    prefixes = with_prefix_aggregates(
        totals, group_by, block_col, levels[1:], **block_aggs
    ).select(*keys, *aggregates)
    return _accumulate_in_window(
        blocks.join(prefixes, keys), keys, order_by, aggregates
    ).drop(block_col)


def _accumulate_in_window(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: str,
    aggregates: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Combine each aggregate column's initial value with the aggregate over preceding rows with the same keys."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    over_clause = f"OVER (PARTITION BY {', '.join(keys)} ORDER BY {order_by} {frame})"
    combined = {
        name: _COMBINE_TEMPLATES[function].format(
            name, f"{function}({value}) {over_clause}"
        )
        for name, (function, value) in aggregates.items()
    }
    return with_exprs(rows, **combined)

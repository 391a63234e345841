"""Filters that reduce how much of a large table is scanned when only a few keys are needed."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

from pyspark.sql import DataFrame

from snowtrawl.plans.sizes import is_small, will_be_broadcast

MAX_LISTED_KEYS = 1000
MAX_TIME_RANGES = 32


def prune_to_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop rows that cannot match before a join on an integer column, when it is cheap to do so.

    Up to a thousand keys are pushed down as an IN filter that Parquet checks against statistics and
    dictionaries, so most of the table is skipped. Larger key sets within the broadcast threshold use a
    semi join to drop rows before any shuffle. Beyond that, the input is returned unchanged.
    """
    if is_small(df):
        return df
    keys = keys.select(column).dropna()
    key_rows = keys.take(MAX_LISTED_KEYS + 1)
    if len(key_rows) > MAX_LISTED_KEYS:
        can_broadcast = is_small(keys) or will_be_broadcast(keys)
        return (
            df.join(keys, column, "left_semi").select(*df.columns)
            if can_broadcast
            else df
        )
    return df.filter(
        f"{column} IN ({', '.join(f'{key}L' for (key,) in key_rows)})"
        if key_rows
        else "false"
    )


def filter_by_keys(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Return the rows whose integer ``column`` matches a value in the same column of ``keys``."""
    return (
        prune_to_keys(df, column, keys)
        .join(keys, column, "left_semi")
        .select(*df.columns)
    )


def build_day_range_filter(column: str, days: Iterable[int]) -> str:
    """Build a SQL timestamp predicate that covers at least the given days, counted from the Unix epoch.

    It uses a limited number of ranges, which Parquet checks against its statistics. The widest gaps are excluded.
    """
    days = sorted(days)
    if not days:
        return "false"
    gaps = sorted(pairwise(days), key=lambda gap: gap[0] - gap[1])[
        : MAX_TIME_RANGES - 1
    ]
    gap_bounds = [
        bound
        for before, after in sorted(gaps)
        if after > before + 1
        for bound in (before + 1, after)
    ]
    bounds = [
        f"timestamp_seconds({day * 86_400}L)"
        for day in (days[0], *gap_bounds, days[-1] + 1)
    ]
    return " OR ".join(
        f"({column} >= {start} AND {column} < {end})"
        for start, end in zip(bounds[::2], bounds[1::2])
    )

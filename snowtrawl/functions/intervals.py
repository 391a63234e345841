"""Integer sets encoded as arrays of merged intervals. The functions take and return SQL expression strings."""

from __future__ import annotations

from snowtrawl.functions.columns import let

INTERVALS_TYPE = "array<struct<first: int, last: int>>"


def to_intervals(numbers: str) -> str:
    """Merge an array of distinct integers into the minimal set of closed intervals, in ascending order."""
    return let(
        "zip_with(firsts, lasts, (first, last) -> named_struct('first', first, 'last', last))",
        sorted=f"sort_array({numbers})",
        firsts="filter(sorted, (number, i) -> NOT get(sorted, i - 1) <=> number - 1)",
        lasts="filter(sorted, (number, i) -> NOT get(sorted, i + 1) <=> number + 1)",
    )


def expand_intervals(intervals: str) -> str:
    """Expand intervals into an array of integers; null input yields an empty array."""
    return f"coalesce(flatten(transform({intervals}, each -> sequence(each.first, each.last))), array())"

"""Select which JSON paths in the field statistics become typed fields.

Spark's planner and the Parquet writer limit schema depth and width. Data nested beyond the depth limit stays
in a variant at that level. A row that may have a path beyond the width limit keeps its full payload
alongside its columns. No data is lost in either case, and the statistics collected to the driver are bounded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, expr

from snowtrawl.lake.schema import DiscoveredField
from snowtrawl.plans.sizes import is_small
from snowtrawl.session import get_shuffle_partitions

# An array counts as two levels. Spark overflows the default stack at 320 nested structs or 200 nested arrays.
MAX_TYPED_DEPTH = 160
# Per table. A batch may use only half the remaining capacity, so one wide record cannot block later fields.
MAX_TYPED_PATHS = 1 << 13


class DiscoveredFields(NamedTuple):
    """A table's fields after merging a batch (existing fields first), and whether they cover all its paths."""

    table_name: str
    merged: list[DiscoveredField]
    is_complete: bool


def discover_fields_by_table(
    field_stats: DataFrame, get_known_fields: Callable[[str], list[DiscoveredField]]
) -> Iterator[DiscoveredFields]:
    """Merge new fields into each table's known fields, prioritising frequent paths and then shallow ones."""
    candidates = field_stats.filter(
        f"2 * size(path) - size(array_compact(path)) <= {MAX_TYPED_DEPTH}"
    )
    # For large inputs, take the top paths per hash bucket first, so no single task sorts all of a table's paths.
    bucket = f"pmod(xxhash64(path), {get_shuffle_partitions(field_stats.sparkSession)})"
    top_paths = _select_top_paths(
        (
            candidates
            if is_small(candidates)
            else _select_top_paths(candidates, f"table_name, {bucket}")
        ),
        "table_name",
    )
    sorted_rows = top_paths.sortWithinPartitions("table_name", "rank").toLocalIterator()
    for name, group in groupby(sorted_rows, attrgetter("table_name")):
        rows, known = list(group), get_known_fields(name)
        paths, is_truncated = (
            _select_typed_paths(known, rows),
            len(rows) > MAX_TYPED_PATHS,
        )
        if is_truncated:
            # A typed path needs all its kinds, including those too rare to be among the collected rows.
            paths_df = field_stats.sparkSession.createDataFrame(
                pa.table({"path": list(paths)}), "path array<string>"
            )
            rows = (
                candidates.filter(col("table_name") == name)
                .join(paths_df, "path", "left_semi")
                .collect()
            )
        selected_rows = sorted(
            (row for row in rows if tuple(row.path) in paths), key=_column_sort_key
        )
        merged = dict.fromkeys(
            [*known, *((tuple(row.path), row.kind) for row in selected_rows)]
        )
        is_complete = not is_truncated and len(selected_rows) == len(rows)
        if not is_complete:
            # A container with no typed children is stored as a variant. It must stay one, as its schema is unknown.
            parent_paths = {path[:-1] for path in paths}
            variant_paths = [
                path
                for path, kind in merged
                if kind in ("object", "array") and path not in parent_paths
            ]
            merged |= dict.fromkeys((path, "mixed") for path in variant_paths)
        yield DiscoveredFields(name, list(merged), is_complete)


def _select_top_paths(field_stats: DataFrame, partition_by: str) -> DataFrame:
    rank = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY nr_values DESC, size(path), path, kind)"
    return field_stats.withColumn("rank", expr(rank)).filter(
        col("rank") <= MAX_TYPED_PATHS + 1
    )


def _select_typed_paths(known: list[DiscoveredField], rows: list[Row]) -> set[tuple]:
    paths = {path for path, _ in known}
    new_paths = [
        path
        for path in dict.fromkeys(tuple(row.path) for row in rows)
        if path not in paths
    ]
    for path in sorted(new_paths[: (MAX_TYPED_PATHS - len(paths)) // 2], key=len):
        if len(path) == 1 or path[:-1] in paths:
            paths.add(path)
    return paths


def _column_sort_key(row: Row) -> tuple:
    return len(row.path), -row.nr_values, [name or "" for name in row.path], row.kind

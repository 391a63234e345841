"""Field statistics for schema inference: value counts by JSON path and type across all records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.json import MAX_DEPTH, depth_bound, json_type
from snowtrawl.plans.scratch import ScratchDir

# Spark infers variant schemas recursively, so records that may exceed this depth are grouped by payload instead.
_MAX_SHAPE_DEPTH = 256

_NODES_TYPE = "array<struct<path: array<string>, kind: string, value: variant>>"
_LEVELS_TYPE = "array<array<struct<path: array<string>, kind: string>>>"


def _child(name_sql: str, value_sql: str) -> str:
    kind_sql = f"replace(lower(substring_index({json_type(value_sql)}, '(', 1)), 'decimal', 'double')"
    return f"named_struct('path', array_append(node.path, {name_sql}), 'kind', {kind_sql}, 'value', {value_sql})"


_CHILDREN_SQL = f"""CASE node.kind
    WHEN 'object' THEN transform(
        map_entries(CAST(node.value AS map<string, variant>)), entry -> {_child("entry.key", "entry.value")})
    WHEN 'array' THEN transform(CAST(node.value AS array<variant>), element -> {_child("NULL", "element")})
    ELSE array() END"""

# Breadth-first traversal in a single expression. Each step emits the open nodes and replaces them with their children.
_TRAVERSAL_SQL = f"""flatten(aggregate(
    sequence(0, depth_bound),
    named_struct('open', CAST(array(struct(array(), 'object', document)) AS {_NODES_TYPE}),
                 'levels', CAST(array() AS {_LEVELS_TYPE})),
    (walk, step) -> if(size(walk.open) = 0, walk, named_struct(
        'open', flatten(transform(walk.open, node -> {_CHILDREN_SQL})),
        'levels', walk.levels || array(transform(walk.open, node -> struct(node.path, node.kind)))))).levels)"""


def compute_field_stats(
    records: DataFrame, group_cols: Sequence[str], scratch: ScratchDir
) -> DataFrame:
    """Count values (``nr_values``) by ``group_cols``, ``path`` and ``kind``.

    Each record's ``payload`` must be a JSON object, already parsed into ``document``. A path is a list
    of field names, with null denoting array elements. The kinds are bigint, double, boolean, string,
    object, array and void (JSON null). Records are pre-aggregated by schema, so only one record per
    schema is traversed. The query plan does not depend on the nesting depth.
    """
    schema_hash = f"xxhash64(if(depth_bound <= {_MAX_SHAPE_DEPTH}, schema_of_variant(document), payload))"
    schema_groups = (
        records.withColumn(
            "depth_bound", expr(f"least({depth_bound('payload')}, {MAX_DEPTH})")
        )
        .groupBy(*group_cols, expr(schema_hash))
        .agg(
            *exprs(
                "count(*) AS nr_values",
                "first(document) AS document",
                "max(depth_bound) AS depth_bound",
            )
        )
    )
    nodes = schema_groups.selectExpr(
        *group_cols, "nr_values", f"inline({_TRAVERSAL_SQL})"
    ).filter("size(path) > 0")
    return scratch.keep(
        nodes.groupBy(*group_cols, "path", "kind").agg(
            F.sum("nr_values").alias("nr_values")
        )
    )


def describe_fields(field_stats: DataFrame) -> DataFrame:
    """Return the type and non-null count for each table's dotted field paths, excluding paths inside arrays."""
    kinds = "collect_set(nullif(kind, 'void'))"
    field_type = f"""CASE WHEN size({kinds}) <= 1 THEN replace(get({kinds}, 0), 'object', 'struct')
                          WHEN sort_array({kinds}) = array('bigint', 'double') THEN 'double'
                          ELSE 'string' END"""
    return (
        field_stats.filter("path = array_compact(path)")
        .groupBy("table_name", expr("array_join(path, '.') AS field_path"))
        .agg(
            *exprs(
                f"{field_type} AS field_type",
                "sum(if(kind = 'void', 0, nr_values)) AS nr_values",
            )
        )
    )

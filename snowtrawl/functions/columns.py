"""Helpers for SQL expressions and nested columns."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def exprs(*expressions: str | Column) -> list[Column]:
    """Parse SQL expressions into columns; existing columns are returned unchanged."""
    return [F.expr(expr) if isinstance(expr, str) else expr for expr in expressions]


def with_exprs(rows: DataFrame, /, **expressions: str | Column) -> DataFrame:
    """Add or replace columns, evaluating every expression against the input values."""
    return rows.withColumns(dict(zip(expressions, exprs(*expressions.values()))))


def let(body: str, /, **bindings: str) -> str:
    """Build a SQL expression in which each binding is evaluated once and may reference earlier bindings.

    A column is unsuitable for an array that a lambda reads: the optimiser may inline its definition
    into the lambda, and the array is then rebuilt for every element.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def quoted(name: str) -> str:
    """Escape and quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def sql_type(data_type: DataType) -> str:
    """Return the DDL string for a data type, with struct field names quoted."""
    if isinstance(data_type, StructType):
        return f"struct<{', '.join(f'{quoted(field.name)}: {sql_type(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{sql_type(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<{sql_type(data_type.keyType)}, {sql_type(data_type.valueType)}>"
    return data_type.simpleString()


def flatten(rows: DataFrame) -> DataFrame:
    """Recursively flatten struct fields into columns named by their path; arrays are left unchanged."""
    paths = list(_leaf_paths(rows.schema))
    names = ["_".join(path) for path in paths]
    duplicate_names = [
        name for name, count in Counter(map(str.lower, names)).items() if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"flattening gives several columns the same name: {duplicate_names}"
        )
    return rows.selectExpr(
        *(
            f"{'.'.join(map(quoted, path))} AS {quoted(name)}"
            for path, name in zip(paths, names)
        )
    )


def _leaf_paths(
    schema: StructType, parent_path: tuple[str, ...] = ()
) -> Iterator[tuple[str, ...]]:
    for field in schema:
        if isinstance(field.dataType, StructType):
            yield from _leaf_paths(field.dataType, (*parent_path, field.name))
        else:
            yield (*parent_path, field.name)

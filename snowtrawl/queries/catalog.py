"""Look up predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.queries import (
    channels,
    collection,
    comments,
    edges,
    frontier,
    graph,
    lake,
    messages,
    privacy,
    records,
    reports,
    streams,
)

MODULES = (
    frontier,
    channels,
    collection,
    messages,
    privacy,
    edges,
    graph,
    reports,
    comments,
    records,
    lake,
    streams,
)


class Query(NamedTuple):
    """A query function and its equivalent DuckDB SQL, if any."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None


def all_queries() -> dict[str, Query]:
    """Return every function in the query modules with the signature ``(spark, data_dir)``, and its SQL, if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and tuple(inspect.signature(function).parameters) == ("spark", "data_dir")
    }


def describe_queries() -> str:
    """Return one line per query, with its name and the first line of its docstring."""
    return "\n".join(
        f"{name:31} {query.run.__doc__.splitlines()[0]}"
        for name, query in all_queries().items()
    )

"""Deduplication and upserts for versioned rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowtrawl.functions.columns import exprs, quoted


def keep_latest(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the row with the greatest ``order_by`` values for each key.

    These columns must not be null, and tied rows must be exact duplicates. Partial aggregation
    also drops old versions before the shuffle, no matter how many a key has.
    """
    version = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [quoted(name) for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        *exprs(*(f"max_by({name}, {version}) AS {name}" for name in value_cols))
    )
    return latest.selectExpr(*map(quoted, df.columns))


def drop_superseded(
    candidates: DataFrame,
    all_versions: DataFrame,
    key_cols: Sequence[str],
    version_col: str,
) -> DataFrame:
    """Drop the candidates that are superseded by a later version in ``all_versions``.

    This lets a selective filter run first: for all other rows, only the key and version columns are shuffled.
    """
    latest = all_versions.groupBy(*key_cols).agg(F.max(version_col).alias(version_col))
    return candidates.join(latest, [*key_cols, version_col], "left_semi")


def upsert_rows(
    target: DataFrame, updates: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert ``updates`` into ``target``: replace rows with matching keys and insert the rest."""
    return updates.unionByName(target.join(updates, list(key_cols), "left_anti"))

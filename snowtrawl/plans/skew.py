"""Joins for skewed data, where one key may account for a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, expr, lit, sequence, when

from snowtrawl.plans.frequent import frequent_items
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.sizes import is_small, will_be_broadcast
from snowtrawl.session import get_shuffle_partitions

SALTS_PER_PARTITION = 4
TILE_ROWS = 1024


def find_hot_keys(df: DataFrame, key_cols: Sequence[str]) -> list[int]:
    """Return the hashes of keys that would each fill more than half a shuffle partition.

    Makes one pass over the key columns with a frequent-items sketch, whose size scales with the number
    of partitions. Input that is small enough to be broadcast cannot overload a task, and is not scanned.
    """
    if is_small(df):
        return []
    min_share = 1 / (2 * get_shuffle_partitions(df.sparkSession))
    frequent = frequent_items(df, f"xxhash64({', '.join(key_cols)})", min_share)
    return sorted(row.item for row in frequent.collect())


def is_hot_key(key_cols: Sequence[str], hot: Sequence[int]) -> Column:
    """Return a predicate that checks whether a row's key hash is in ``hot``, which must not be empty."""
    return expr(
        f"xxhash64({', '.join(key_cols)}) IN ({', '.join(f'{key_hash}L' for key_hash in hot)})"
    )


@dataclass(frozen=True)
class KeySalting:
    """Salts the ``hot`` values of a join key to spread them across partitions. A no-op if there are none."""

    key: Sequence[str]
    hot: Sequence[int]
    partitions: int

    @property
    def join_key(self) -> list[str]:
        return [*self.key, "_salt"] if self.hot else [*self.key]

    def deal(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a salt column: a hash bucket of ``spread_by`` for hot keys, and 0 for all other keys."""
        if not self.hot:
            return df
        salt = expr(
            f"int(pmod(xxhash64({', '.join(spread_by)}), {SALTS_PER_PARTITION * self.partitions}))"
        )
        return df.withColumn(
            "_salt", when(is_hot_key(self.key, self.hot), salt).otherwise(0)
        )

    def join(self, salted_df: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
        """Join salted rows to a lookup table, replicating its hot-key rows for every salt value."""
        if not self.hot:
            return salted_df.join(lookup, self.join_key, how)
        left_types = dict(salted_df.dtypes)
        right_types = dict(lookup.dtypes)
        if any(left_types[name] != right_types[name] for name in self.key):
            raise TypeError(
                f"{self.key} must have the same types on both sides, or equal keys hash differently"
            )
        max_salt = when(
            is_hot_key(self.key, self.hot), SALTS_PER_PARTITION * self.partitions - 1
        ).otherwise(0)
        replicated = lookup.withColumn("_salt", explode(sequence(lit(0), max_salt)))
        return salted_df.join(replicated, self.join_key, how).drop("_salt")


def skew_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: Sequence[int] | None = None,
    scratch: ScratchDir | None = None,
) -> DataFrame:
    """Join ``df``, whose join key may be skewed, to a ``lookup`` with few rows per key.

    Spark broadcasts a lookup within the session's broadcast threshold, which avoids a shuffle.
    Otherwise the rows of each hot key are salted across all partitions, and only the lookup rows for
    those keys are replicated. Either way the result is the same as a regular join.

    Args:
        on: Join key columns, which must have the same types on both sides.
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns that vary among rows with the same key. Their hash is the salt, so
            salting is deterministic across task retries.
        hot: Precomputed result of ``find_hot_keys``, for callers that join the same rows many times.
        scratch: Where to materialise an expensive ``df`` if it must first be scanned for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched lookup rows")
    key_cols = [on] if isinstance(on, str) else list(on)
    if hot is None and not is_small(df) and not will_be_broadcast(lookup):
        df = scratch.keep(df) if scratch else df
        hot = find_hot_keys(df, key_cols)
    salting = KeySalting(key_cols, hot or [], get_shuffle_partitions(df.sparkSession))
    return salting.join(salting.deal(df, spread_by), lookup, how)


def tiled_join(
    left: DataFrame,
    right: DataFrame,
    key_cols: Sequence[str],
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on both sides.

    Rows of a skewed key are hashed into buckets of about ``tile_rows``, and each pair of left and right
    buckets gets its own join key. The result is the same as a regular join. Both sides are read twice.
    """
    sides = {"_left": left, "_right": right}
    tagged = left.select(*key_cols, lit("_left").alias("_side")).union(
        right.select(*key_cols, lit("_right"))
    )
    bucket_counts = tagged.groupBy(*key_cols).agg(
        *(
            expr(f"ceil(count_if(_side = '{side}') / {tile_rows}) AS {side}_parts")
            for side in sides
        )
    )
    skewed_keys = bucket_counts.filter("_left_parts * _right_parts > 1")

    def assign_tiles(side: str, other_side: str) -> DataFrame:
        columns = sides[side].columns
        return skew_join(
            sides[side], skewed_keys, key_cols, "left", spread_by=columns
        ).selectExpr(
            *columns,
            f"pmod(xxhash64({', '.join(columns)}), nvl({side}_parts, 1)) AS {side}",
            f"explode(sequence(0L, nvl({other_side}_parts, 1) - 1)) AS {other_side}",
        )

    return (
        assign_tiles("_left", "_right")
        .join(assign_tiles("_right", "_left"), [*key_cols, *sides])
        .drop(*sides)
    )

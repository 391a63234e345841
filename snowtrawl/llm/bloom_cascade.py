"""Exact set membership as a column expression, using a Bloom filter cascade (Larisch et al., 2017).

The first filter holds the member keys. The second holds the first filter's false positives, the
third holds the members that are false positives of the second, and so on until no false positives
remain. For any key known at build time, the first filter that rejects it determines its
membership. All filters are built and evaluated in Spark SQL, without joins.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    forall,
    get,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from snowtrawl.plans.scratch import ScratchDir

# A false positive rate of 1/2 would give the smallest cascade, but each level costs two Spark jobs.
_LATER_ERROR_RATE = 1 / 64
# This keeps the first filter under 35 bits per key, regardless of the size of the universe.
_LOWEST_ERROR_RATE = 2**-24


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]
    nr_hashes: int
    seed: int

    @classmethod
    def build(
        cls, keys: DataFrame, nr_keys: int, error_rate: float, seed: int
    ) -> BloomFilter:
        """Build a filter from the ``key`` column. Only the filter's 64-bit words are collected to the driver."""
        nr_hashes = max(1, round(-math.log2(error_rate)))
        nr_words = math.ceil(max(nr_keys, 1) * nr_hashes / math.log(2) / 64)
        bits = transform(
            _hash_indices(nr_hashes),
            lambda i: _bit_index(col("key"), seed, i, nr_words),
        )
        bits_by_word = keys.select(explode(bits).alias("bit")).groupBy(
            expr("bit DIV 64")
        )
        nonzero_words = dict(
            bits_by_word.agg(expr("bit_or(shiftleft(1L, int(bit % 64)))")).collect()
        )
        return cls(
            tuple(nonzero_words.get(i, 0) for i in range(nr_words)), nr_hashes, seed
        )

    def accepts(self, key: Column) -> Column:
        # One string, which the optimiser constant-folds into an array, is far cheaper than a literal per word.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = _bit_index(key, self.seed, hash_index, len(self.words))
            return (
                getbit(
                    get(words, shiftright(bit, 6).cast("int")), (bit % 64).cast("int")
                )
                == 1
            )

        return forall(_hash_indices(self.nr_hashes), is_bit_set)


def _hash_indices(nr_hashes: int) -> Column:
    return sequence(lit(1), lit(nr_hashes))


def _bit_index(key: Column, seed: int, hash_index: Column, nr_words: int) -> Column:
    # Hash the key last, so that two keys that collide at one level do not collide at the next.
    return pmod(xxhash64(lit(seed), hash_index, key), lit(64 * nr_words))


@dataclass(frozen=True)
class BloomCascade:
    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, members: DataFrame, universe: DataFrame) -> BloomCascade:
        """Build a cascade that distinguishes ``members`` from all other keys in ``universe``.

        Both have a non-null string column ``key`` that may contain duplicates. The universe is only
        scanned; just the keys that pass the first filter are shuffled. That filter yields about as many
        false positives as there are members, so the cascade's size scales with the members, not the universe.
        """
        with ScratchDir(members.sparkSession, "cascade") as scratch:
            members, nr_members = scratch.count(members.select("key").distinct())
            error_rate = min(
                max(nr_members / max(universe.count(), 1), _LOWEST_ERROR_RATE),
                _LATER_ERROR_RATE,
            )
            levels = [BloomFilter.build(members, nr_members, error_rate, seed=0)]
            accepted = universe.filter(levels[0].accepts(col("key"))).selectExpr(
                "key", "false AS is_listed"
            )
            labelled_keys = accepted.union(members.selectExpr("key", "true"))
            candidates = labelled_keys.groupBy("key").agg(
                F.max("is_listed").alias("is_listed")
            )
            while True:
                is_false_positive = "NOT is_listed" if len(levels) % 2 else "is_listed"
                candidates, metrics = scratch.measure(
                    candidates, f"count_if({is_false_positive}) AS mistakes"
                )
                if not metrics["mistakes"]:
                    return cls(tuple(levels))
                false_positives = candidates.filter(is_false_positive)
                levels.append(
                    BloomFilter.build(
                        false_positives,
                        metrics["mistakes"],
                        _LATER_ERROR_RATE,
                        seed=len(levels),
                    )
                )
                candidates = candidates.filter(levels[-1].accepts(col("key")))

    def contains(self, key: Column) -> Column:
        """Return whether a key is a member. Keys outside the universe may yield false positives."""
        is_member = lit(len(self.levels) % 2 == 1)
        for depth in reversed(range(len(self.levels))):
            is_member = when(self.levels[depth].accepts(key), is_member).otherwise(
                depth % 2 == 1
            )
        return is_member

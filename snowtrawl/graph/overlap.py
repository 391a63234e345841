"""Find pairs of chats with similar audiences using banded MinHash LSH (Broder, 1997; Indyk and Motwani, 1998).

Each hash selects one member of a chat, and two chats select the same one with probability equal to their
Jaccard similarity. Chats that collide on a whole band become candidate pairs and are then compared exactly.

A user who belongs to a third of all chats would dominate whole bands of many small ones. However, two
similar chats have a known minimum overlap, so most of their colliding bands select a member outside the
most popular half of that overlap. Only those bands generate candidates, and extra bands preserve recall.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

# Users are ordered by tier: log-scale popularity buckets, each subdivided by hash. A member's rank
# is derived from the counts per tier, so a huge chat is never sorted in a single task.
TIERS_PER_DOUBLING = 2
SLICES_PER_TIER = 1024

# The band width is chosen so that a pair at the threshold collides with about this probability.
BAND_COLLISION_PROBABILITY = 1 / 8
MAX_BAND_WIDTH = 8

# Keeps floating-point rounding from excluding a pair that is exactly at the threshold.
_EPSILON = 1e-9


def find_similar_audiences(
    memberships: DataFrame, threshold: float = 0.5, miss_rate: float = 0.001
) -> DataFrame:
    """Return pairs ``channel_a < channel_b`` whose exact Jaccard ``similarity`` is at least the threshold.

    Args:
        memberships: (channel_id, user_id) rows; duplicates are allowed.
        miss_rate: Maximum false negative rate for pairs at the threshold. It drops quickly above the threshold.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError(
            "the threshold must be above 0 and at most 1, and the miss rate between 0 and 1"
        )
    with ScratchDir(memberships.sparkSession, "audiences") as scratch:
        members = rank_members(memberships, scratch)
        candidates = scratch.keep(
            find_candidate_pairs(members, threshold, miss_rate, scratch)
        )
        similar_pairs = _compute_similarities(
            candidates, members.filter("nr_chats > 1")
        ).filter(f"similarity >= {threshold}D")
        return materialise(similar_pairs, "similar-audiences")


def rank_members(memberships: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Deduplicate memberships and add the user's ``nr_chats``, the chat's ``size``, and ``rank``:
    the number of the chat's members in the user's tier or a more popular one."""
    members = scratch.keep(memberships.select("channel_id", "user_id").distinct())
    popularity = members.groupBy("user_id").agg(expr("count(*) AS nr_chats"))
    bucket_expr = f"floor(log2(nr_chats) * {TIERS_PER_DOUBLING})"
    tier_expr = f"{bucket_expr} * {SLICES_PER_TIER} + pmod(xxhash64(user_id), {SLICES_PER_TIER}) AS tier"
    tiered_members = skew_join(
        members,
        popularity.selectExpr("*", tier_expr),
        "user_id",
        spread_by=["channel_id"],
    )
    tier_ranks = (
        tiered_members.groupBy("channel_id", "tier")
        .count()
        .selectExpr(
            "channel_id",
            "tier",
            "sum(count) OVER (PARTITION BY channel_id) AS size",
            "sum(count) OVER (PARTITION BY channel_id ORDER BY tier DESC) AS rank",
        )
    )
    return scratch.keep(
        tiered_members.join(tier_ranks, ["channel_id", "tier"]).drop("tier")
    )


def find_candidate_pairs(
    members: DataFrame, threshold: float, miss_rate: float, scratch: ScratchDir
) -> DataFrame:
    """Return the pairs that collide on an eligible band of the smaller chat, which is ``channel_id``."""
    min_similarity = threshold - _EPSILON
    band_width = min(
        max(round(math.log(BAND_COLLISION_PROBABILITY, min_similarity)), 1),
        MAX_BAND_WIDTH,
    )
    nr_bands = math.ceil(
        math.log(miss_rate, 1 - min_similarity**band_width * (1 - 0.5**band_width))
    )

    # The lowest bit of each hash flags whether its member makes a band eligible.
    min_overlap = f"ceil({2 * min_similarity / (1 + min_similarity)}D * size)"
    flagged_members = members.selectExpr(
        "channel_id", "size", "user_id", f"bigint(2 * rank > {min_overlap}) AS counts"
    )
    minhash_exprs = ", ".join(
        f"min(xxhash64({seed}, user_id) & -2 | counts)"
        for seed in range(band_width * nr_bands)
    )
    signatures = flagged_members.groupBy("channel_id", "size").agg(
        expr(f"array({minhash_exprs}) AS picks")
    )
    bands_expr = f"posexplode(transform(sequence(0, {nr_bands - 1}), nr -> slice(picks, nr * {band_width} + 1, {band_width})))"
    band_keys = scratch.keep(
        signatures.selectExpr(
            "struct(size, channel_id) AS chat", f"{bands_expr} AS (band_nr, band)"
        ).selectExpr(
            "chat",
            "xxhash64(band_nr, transform(band, pick -> pick | 1)) AS band_key",
            "exists(band, pick -> pick & 1 = 1) AS counts",
        )
    )
    eligible_bands = band_keys.filter("counts").selectExpr("band_key", "chat AS small")
    return (
        skew_join(
            band_keys.selectExpr("band_key", "chat AS large"),
            eligible_bands,
            "band_key",
            spread_by=["large"],
        )
        .filter(f"small < large AND small.size >= {min_similarity}D * large.size")
        .selectExpr(
            "small.channel_id",
            "large.channel_id AS other_id",
            "small.size + large.size AS sizes",
        )
        .distinct()
    )


def _compute_similarities(
    candidates: DataFrame, shared_members: DataFrame
) -> DataFrame:
    """Compute each pair's exact Jaccard similarity by looking up the smaller chat's members in the larger one."""
    members = shared_members.select("channel_id", "user_id")
    probes = skew_join(members, candidates, "channel_id", spread_by=["user_id"])
    other_members = members.withColumnRenamed("channel_id", "other_id")
    return (
        probes.join(other_members, ["other_id", "user_id"], "left_semi")
        .groupBy("channel_id", "other_id", "sizes")
        .count()
        .selectExpr(
            "least(channel_id, other_id) AS channel_a",
            "greatest(channel_id, other_id) AS channel_b",
            "count / (sizes - count) AS similarity",
        )
    )

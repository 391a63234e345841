"""Expand and rescore the frontier, the table of all known channels.

A *discovery* records that one channel references another. It has the columns ``kind`` (forward, link
or recommendation), ``source_id``, ``id`` (the target), ``source_distance`` and ``is_new_edge``.
Discoveries are aggregated into one *candidate* per target before the join with the frontier, so a
heavily referenced channel does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.scoring import default_priority
from snowtrawl.operators.resolution import filter_open_channels
from snowtrawl.plans.skew import skew_join
from snowtrawl.sources.topics import DISCOVERY_TOPIC, to_outbox_records
from snowtrawl.tables import FRONTIER

COUNTER_COLUMNS = {
    "forward": "nr_forwarding_channels",
    "recommendation": "nr_recommending_channels",
    "link": "nr_linking_channels",
}


def core_channels(frontier: DataFrame) -> DataFrame:
    """Return the seed channels that the crawl started from."""
    return frontier.filter("distance_from_core = 0")


def get_forward_discoveries(merged_edges: DataFrame) -> DataFrame:
    """Return a discovery for each merged forward edge with messages in the batch."""
    return merged_edges.filter("nr_added > 0").selectExpr(
        "'forward' AS kind",
        "linking_channel_id AS source_id",
        "linked_channel_id AS id",
        "is_new AS is_new_edge",
    )


def get_link_discoveries(resolved_edges: DataFrame) -> DataFrame:
    """Return discoveries for the merged, resolved link edges with messages in the batch.

    Edges are grouped by channel ids, so a source that links to a channel's old and new username counts once.
    """
    return (
        resolved_edges.filter("linked_channel_id IS NOT NULL")
        .groupBy(*exprs("linking_channel_id AS source_id", "linked_channel_id AS id"))
        .agg(*exprs("every(is_new) AS is_new_edge", "sum(nr_added) AS nr_added"))
        .filter("nr_added > 0")
        .selectExpr("'link' AS kind", "source_id", "id", "is_new_edge")
    )


def get_recommendation_discoveries(
    sources: DataFrame, counted_pairs: DataFrame, require_hash: bool = True
) -> DataFrame:
    """Return a discovery for each distinct recommendation, with its minimum access hash.

    Args:
        sources: One row per channel with ``id``, ``distance_from_core`` and ``recommended``.
        counted_pairs: The (``source_id``, ``id``) pairs already included in the counters.
    """
    recommendations = sources.selectExpr(
        "id AS source_id",
        "distance_from_core AS source_distance",
        "inline(recommended)",
    ).dropna(subset=["id", "access_hash"] if require_hash else ["id"])
    return (
        recommendations.groupBy("source_id", "id")
        .agg(
            *exprs(
                "min(source_distance) AS source_distance",
                "min(access_hash) AS access_hash",
            )
        )
        .join(
            counted_pairs.selectExpr("source_id", "id", "true AS is_old"),
            ["source_id", "id"],
            "left",
        )
        .selectExpr(
            "'recommendation' AS kind",
            "* EXCEPT (is_old)",
            "is_old IS NULL AS is_new_edge",
        )
    )


def filter_to_frontier_sources(
    discoveries: DataFrame, frontier: DataFrame
) -> DataFrame:
    """Keep the discoveries whose source is in the frontier, and add the source's stored distance."""
    sources = frontier.selectExpr(
        "id AS source_id", "distance_from_core AS source_distance"
    )
    return skew_join(discoveries, sources, "source_id", spread_by=["id"])


def aggregate_candidates(discoveries: DataFrame) -> DataFrame:
    """Build one ``offer`` struct per target: source counts by kind, minimum distance and any access hash."""
    access_hash_expr = (
        "min(access_hash)" if "access_hash" in discoveries.columns else "bigint(NULL)"
    )
    fields = [
        "min(source_distance) + 1 AS distance",
        f"{access_hash_expr} AS access_hash",
        "string(NULL) AS username",
    ]
    for kind in COUNTER_COLUMNS:
        fields.append(f"count_if(kind = '{kind}') AS all_{kind}")
        fields.append(f"count_if(kind = '{kind}' AND is_new_edge) AS new_{kind}")
    return discoveries.groupBy("id").agg(expr(f"struct({', '.join(fields)}) AS offer"))


def with_directory_details(candidates: DataFrame, directory: DataFrame) -> DataFrame:
    """Look up each candidate's access hash among open channels, and its username if found by a link."""
    open_channels = filter_open_channels(directory).select(
        "id", "access_hash", "username"
    )
    enriched_candidate = (
        col("offer")
        .withField("access_hash", col("access_hash"))
        .withField("username", expr("if(offer.all_link > 0, lower(username), NULL)"))
    )
    return candidates.join(open_channels, "id", "left").select(
        "id", enriched_candidate.alias("offer")
    )


def upsert_candidates(
    frontier: DataFrame,
    candidates: DataFrame,
    owner: str,
    priority: Column | None = None,
    require_hash: bool = True,
) -> DataFrame:
    """Upsert a batch of candidates into the frontier, adding the flags ``is_new`` and ``rescored``.

    An existing target adds its new edges to its counters, keeps the shorter distance and, if it has
    been queried, is rescored. A new target is inserted with its full source counts, provided that it
    has an access hash or ``require_hash`` is false. Other rows and extra columns pass through.
    """
    merged = frontier.selectExpr("*", "false AS is_new").join(candidates, "id", "full")
    merged = merged.fillna({"is_new": True})
    if require_hash:
        merged = merged.filter("NOT is_new OR offer.access_hash IS NOT NULL")
    counter_exprs = {
        column: f"""if(offer IS NULL, {column},
                       int(coalesce({column}, 0) + if(is_new, offer.all_{kind}, offer.new_{kind})))"""
        for kind, column in COUNTER_COLUMNS.items()
    }
    updated = with_exprs(
        merged,
        access_hash="coalesce(access_hash, offer.access_hash)",
        username="if(is_new, offer.username, username)",
        data_owner=when(col("is_new"), owner).otherwise(col("data_owner")),
        last_queried_message_id="if(is_new, 0, last_queried_message_id)",
        distance_from_core="least(distance_from_core, offer.distance)",
        rescored="offer IS NOT NULL AND channel_last_queried_at IS NOT NULL",
        **counter_exprs,
    )
    return recompute_priority(updated.drop("offer"), "rescored", priority)


def recompute_priority(
    frontier: DataFrame, condition: str, priority: Column | None = None
) -> DataFrame:
    """Recompute the stored priority of the queried channels that meet a SQL condition."""
    priority = default_priority() if priority is None else priority
    new_priority = priority.cast(FRONTIER.columns["collection_priority"])
    should_rescore = expr(f"({condition}) AND channel_last_queried_at IS NOT NULL")
    return frontier.withColumn(
        "collection_priority",
        when(should_rescore, new_priority).otherwise(col("collection_priority")),
    )


def insert_announced_channels(
    frontier: DataFrame, announced_channels: DataFrame, owner: str
) -> DataFrame:
    """Join announced channels to the frontier, inserting rows for those that are missing.

    Args:
        announced_channels: One row per ``id`` with an ``event`` struct, from ``aggregate_events_by_id``.
            Its columns are kept, and are null for channels that were not announced.
    """
    merged = frontier.selectExpr("*", "true AS _stored").join(
        announced_channels, "id", "full"
    )
    return with_exprs(
        merged,
        access_hash="coalesce(access_hash, event.access_hash)",
        data_owner=when(col("_stored"), col("data_owner")).otherwise(owner),
        distance_from_core="coalesce(distance_from_core, event.distance)",
        **{
            column: f"if(_stored, {column}, 0)"
            for column in ("last_queried_message_id", *COUNTER_COLUMNS.values())
        },
    ).drop("_stored")


def build_discovery_events(new_channels: DataFrame) -> DataFrame:
    """Build one outbox record per new frontier row to request profiling of the channel."""
    fields = (
        "id",
        "access_hash",
        "username",
        "data_owner",
        *COUNTER_COLUMNS.values(),
        "distance_from_core",
    )
    return to_outbox_records(new_channels.select(*fields), DISCOVERY_TOPIC)


def relax_distances(frontier: DataFrame, pairs: DataFrame) -> DataFrame:
    """Propagate stored distances one hop along (source, target) pairs. Distances never increase."""
    sources = frontier.filter("distance_from_core IS NOT NULL").selectExpr(
        "id AS source", "distance_from_core + 1 AS offered"
    )
    candidate_distances = skew_join(pairs, sources, "source", spread_by=["target"])
    stored_distances = frontier.selectExpr(
        "id", "distance_from_core AS stored", "NULL AS offered"
    )
    return (
        stored_distances.union(
            candidate_distances.selectExpr("target", "NULL", "offered")
        )
        .groupBy("id")
        .agg(
            *exprs(
                "min(stored) AS old_distance",
                "least(min(stored), min(offered)) AS distance_from_core",
            )
        )
    )

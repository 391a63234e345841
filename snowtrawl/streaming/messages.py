"""Streaming jobs for fetched messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from snowtrawl.functions.columns import exprs, union_all, with_exprs
from snowtrawl.functions.intervals import INTERVALS_TYPE, to_intervals, expand_intervals
from snowtrawl.functions.text import LINK_HOST
from snowtrawl.jobs.message_collection import write_messages
from snowtrawl.operators import privacy
from snowtrawl.operators.edges import extract_message_targets
from snowtrawl.operators.messages import MESSAGE_KEY
from snowtrawl.operators.resolution import filter_open_channels
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.skew import skew_join
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import DISCOVERY_TOPIC, to_outbox_records
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming.fetches import deduplicate_fetches
from snowtrawl.streaming.job import StreamJob
from snowtrawl.tables import (
    CLEARTEXT_MESSAGE_TABLES,
    DIRECTORY,
    EDGE_STATISTICS,
    FRONTIER,
    OUTBOX,
    MessageTables,
)

LIVE_EDGES = Table(
    "live_edges",
    {
        "linking_channel_id": "bigint",
        "kind": "string",
        "target": "string",
        **EDGE_STATISTICS,
    },
    key=("linking_channel_id", "kind", "target"),
)
# Message ids already counted for each edge, stored as intervals within blocks of 4,096 ids.
COUNTED_MESSAGE_IDS = Table(
    "live_edge_messages",
    {
        "linking_channel_id": "bigint",
        "kind": "string",
        "target": "string",
        "block": "bigint",
        "ids": INTERVALS_TYPE,
    },
    key=(*LIVE_EDGES.key, "block"),
)
FIRST_SEEN_CHANNELS = Table(
    "first_seen_channels",
    {
        "id": "bigint",
        "access_hash": "bigint",
        "data_owner": "string",
        "found_by": "bigint",
        "found_at": "timestamp",
    },
)
CURSORS = Table(
    "message_cursors",
    {"channel_id": "bigint", "last_queried_message_id": "bigint"},
    key=("channel_id",),
)

_BLOCK_BITS = 12
_SPAN_EXPR = "xxhash64(linking_channel_id, block) AS span"
_MESSAGE_EDGES_EXPR = """inline(
    array(struct('forward' AS kind, string(linked_channel_id) AS target)) ||
    transform(coalesce(linked_usernames, array()), name -> struct('link' AS kind, name AS target)))"""


def link_stats(
    store: Store, messages: DataFrame, link_host: str = LINK_HOST
) -> StreamJob:
    """Incrementally update forward and link edge statistics in ``live_edges``.

    A message is counted once per edge however often it is fetched. An edit can add an edge but not
    remove one. Each batch is pre-aggregated by edge and id block before any shuffle to avoid skew from
    duplicates or hot edges. State is pruned to the channels and blocks in the batch.
    """
    message_edges = (
        extract_message_targets(messages.filter("NOT is_service"), link_host)
        .selectExpr(
            "channel_id AS linking_channel_id",
            "id",
            "message_date",
            _MESSAGE_EDGES_EXPR,
        )
        .filter("target IS NOT NULL")
    )
    edge_key = list(LIVE_EDGES.key)

    def write_batch(run: Run, batch: DataFrame) -> None:
        blocks = batch.groupBy(
            *edge_key, expr(f"shiftright(id, {_BLOCK_BITS}) AS block")
        ).agg(
            expr(f"collect_set(int(id & {2**_BLOCK_BITS - 1})) AS arrived"),
            *exprs(
                "min(message_date) AS first_message_date",
                "max(message_date) AS last_message_date",
            ),
        )
        blocks = run.scratch.keep(blocks)
        channels = blocks.select("linking_channel_id").distinct()
        block_hashes = blocks.selectExpr(_SPAN_EXPR).distinct()
        counted_ids, edges = (
            prune_to_keys(store.read(table), edge_key[0], channels)
            for table in (COUNTED_MESSAGE_IDS, LIVE_EDGES)
        )
        counted_ids = prune_to_keys(
            counted_ids.selectExpr("*", _SPAN_EXPR), "span", block_hashes
        )
        merged = with_exprs(
            blocks.join(counted_ids, list(COUNTED_MESSAGE_IDS.key), "left"),
            known=expand_intervals("ids"),
        )
        merged = with_exprs(
            merged,
            ids=to_intervals("array_union(known, arrived)"),
            nr_messages="size(array_except(arrived, known))",
        )
        run.upsert(COUNTED_MESSAGE_IDS, merged.filter("nr_messages > 0"))
        # A refetched message is not counted again, but it may extend the edge's date range.
        partial_stats = edges.join(blocks, edge_key, "left_semi").unionByName(
            merged.select(*LIVE_EDGES.columns)
        )
        agg_exprs = (
            expr(f"{agg_func}({name}) AS {name}")
            for agg_func, name in zip(("sum", "min", "max"), EDGE_STATISTICS)
        )
        run.upsert(LIVE_EDGES, partial_stats.groupBy(*edge_key).agg(*agg_exprs))

    return StreamJob("link-stats", store, message_edges, write_batch)


def first_seen_channels(
    workspace: Workspace, messages: DataFrame, owner: str
) -> StreamJob:
    """Publish a discovery event on the first forward from an open channel that is not in the frontier.

    Each batch is aggregated to one row per channel before any lookups. A stateful
    ``dropDuplicates`` would instead shuffle every forward from a popular channel to one task.
    """
    forwards = messages.filter(
        "NOT is_service AND fwd_from.channel_id IS NOT NULL"
    ).selectExpr(
        "fwd_from.channel_id AS id",
        "struct(message_date AS found_at, channel_id AS found_by) AS seen",
    )

    def write_batch(run: Run, batch: DataFrame) -> None:
        first_forwards = run.scratch.keep(
            batch.groupBy("id").agg(expr("min(seen) AS seen"))
        )
        frontier = workspace.state(FRONTIER)
        known_ids = frontier.select("id").union(
            run.store.read(FIRST_SEEN_CHANNELS).select("id")
        )
        new_channels = (
            first_forwards.join(
                filter_open_channels(workspace.landed.read(DIRECTORY)), "id"
            )
            .join(prune_to_keys(known_ids, "id", first_forwards), "id", "left_anti")
            .select("id", "access_hash", lit(owner).alias("data_owner"), "seen.*")
        )
        run.append(FIRST_SEEN_CHANNELS, new_channels)
        run.append(
            OUTBOX,
            to_outbox_records(
                _with_distance(run.written(FIRST_SEEN_CHANNELS), frontier),
                DISCOVERY_TOPIC,
            ),
        )

    return StreamJob("first-seen", workspace.store, forwards, write_batch)


def _with_distance(new_channels: DataFrame, frontier: DataFrame) -> DataFrame:
    """Set each channel's distance to its referrer's plus one; events without a distance are treated as core."""
    referrers = prune_to_keys(
        frontier.selectExpr("id AS found_by", "distance_from_core"),
        "found_by",
        new_channels,
    )
    joined = skew_join(new_channels, referrers, "found_by", "left", spread_by=["id"])
    return with_exprs(joined, distance_from_core="coalesce(distance_from_core, 0) + 1")


def fan_out(
    workspace: Workspace, messages: DataFrame, vault: Vault | None = None
) -> StreamJob:
    """Append each fetched message version once to the nested and flat tables, or to the service table.

    Cursors advance in the same commit. If ``vault`` is given, the messages are pseudonymised; otherwise
    they are written to the store's restricted directory.
    """

    def write_batch(run: Run, batch: DataFrame) -> None:
        new_messages = deduplicate_fetches(
            run, batch, [*MESSAGE_KEY, "fetched_at"], "fan-out"
        )
        if vault is None:
            write_messages(run, new_messages, CLEARTEXT_MESSAGE_TABLES)
        else:
            write_messages(run, privacy.pseudonymise_messages(new_messages, vault.key))
            vault.extend(privacy.message_originals(new_messages))
        batch_cursors = new_messages.groupBy("channel_id").agg(
            expr("max(id) AS last_id")
        )
        run.upsert(CURSORS, _advance_cursors(workspace, batch_cursors))

    return StreamJob("fan-out", workspace.store, messages, write_batch)


def _advance_cursors(workspace: Workspace, batch_cursors: DataFrame) -> DataFrame:
    """Return the greatest of the batch, saved and frontier cursors for each channel in the batch."""
    frontier_cursors = workspace.state(FRONTIER).selectExpr(
        "id AS channel_id", "last_queried_message_id AS first_id"
    )
    saved_cursors = workspace.store.read(CURSORS).toDF("channel_id", "saved_id")
    return (
        batch_cursors.join(
            prune_to_keys(saved_cursors, "channel_id", batch_cursors),
            "channel_id",
            "left",
        )
        .join(
            prune_to_keys(frontier_cursors, "channel_id", batch_cursors),
            "channel_id",
            "left",
        )
        .selectExpr(
            "channel_id",
            "greatest(last_id, saved_id, nvl(first_id, 0)) AS last_queried_message_id",
        )
    )


def summarize_fan_out(
    workspace: Workspace, message_tables: MessageTables = CLEARTEXT_MESSAGE_TABLES
) -> DataFrame:
    """Return each channel's row counts in the three message tables, along with its saved cursor."""
    tables_by_metric = {
        "nr_nested": message_tables.nested,
        "nr_flat": message_tables.flat,
        "nr_service": message_tables.service,
    }
    dfs = (
        workspace.store.read(table).selectExpr("channel_id", f"1 AS {name}")
        for name, table in tables_by_metric.items()
    )
    return (
        union_all(*dfs, workspace.store.read(CURSORS))
        .groupBy("channel_id")
        .agg(
            *exprs(*(f"count({name}) AS {name}" for name in tables_by_metric)),
            expr("max(last_queried_message_id) AS last_queried_message_id"),
        )
    )

"""Streaming jobs that update the frontier from discovery events."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from snowtrawl.functions.columns import with_exprs
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.jobs.graph_updates import (
    recommendation_offers,
    touched_channels,
    write_frontier,
)
from snowtrawl.jobs.profile_writer import ProfileWriter, profiles_of
from snowtrawl.jobs.quarantine import quarantine
from snowtrawl.models.language import CHANNEL_TEXT, LanguageModel
from snowtrawl.operators.frontier import (
    insert_announced_channels,
    upsert_candidates,
    recompute_priority,
)
from snowtrawl.operators.records import aggregate_events_by_id, decode_events_lenient
from snowtrawl.operators.snapshots import (
    OWN_CHAT,
    filter_fetches_by_channel,
    latest_snapshots,
)
from snowtrawl.operators.work_list import with_linked_chats
from snowtrawl.plans.pruning import filter_by_keys
from snowtrawl.plans.skew import skew_join
from snowtrawl.plans.versions import upsert_rows
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import DISCOVERY_TOPIC, filter_by_topics
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming.job import StreamJob
from snowtrawl.streaming.offsets import first_deliveries
from snowtrawl.tables import FETCHES, FRONTIER

_OFFSET_COLUMNS = ["partition_nr", "record_offset"]

# One row per event and chat queried for that event.
STREAMED_PROFILES = Table(
    "streamed_profiles",
    {
        "partition_nr": "int",
        "record_offset": "bigint",
        "id": "bigint",
        "outcome": "string",
        "nr_participants": "int",
        "nr_messages": "int",
        "language_code": "string",
        "query_id": "string",
        "query_date": "timestamp",
    },
)

# Frontier rows for channels that cannot be fetched yet. Rows with an access hash have already been admitted.
CHANNELS_AWAITING_HASH = Table(
    "channels_awaiting_hash", FRONTIER.columns, key=FRONTIER.key
)


def profile_channels(writer: ProfileWriter, records: DataFrame) -> StreamJob:
    """Build full profiles for each event's channel and its linked chats, as the profiling job does.

    Each event is a separate query with the event's timestamp and its own snapshots and log rows.
    Languages are detected with the model saved in the store.
    """
    workspace = writer.workspace
    model = LanguageModel.load(writer.workspace.store)
    if model is None:
        raise FileNotFoundError(
            f"no language model has been saved in {workspace.store.folder.path}"
        )

    def write_batch(run: Run, batch: DataFrame) -> None:
        events = run.scratch.keep(
            decode_events_lenient(first_deliveries(run, batch, "profile-channels"))
        )
        quarantine(run, events)
        frontier = workspace.state(FRONTIER)
        fetches = workspace.landed.read(FETCHES)
        responses = writer.answers(
            run,
            with_linked_chats(
                aggregate_events_by_id(events), frontier, fetches, run.scratch
            ),
        )
        profiles = run.scratch.keep(profiles_of(responses, model))
        run.append(STREAMED_PROFILES, _queries(events, responses, profiles))
        queries = run.written(STREAMED_PROFILES).selectExpr(
            "id AS channel_id", "query_id", "query_date"
        )

        def add_query_metadata(df: DataFrame) -> DataFrame:
            return skew_join(queries, df, "channel_id", spread_by=["query_id"])

        with writer.writing_metadata(run, responses, add_query_metadata):
            writer.update_frontier(
                run,
                responses,
                profiles,
                "greatest(channel_last_queried_at, event.announced_at)",
            )

    return StreamJob(
        "profile-channels",
        workspace.store,
        filter_by_topics(records, DISCOVERY_TOPIC),
        write_batch,
    )


def _queries(events: DataFrame, responses: DataFrame, profiles: DataFrame) -> DataFrame:
    chat_ids_expr = "array_union(array(id), if(outcome = 'profiled', array_compact(chats.id), array())) AS chat_ids"
    valid_events = events.filter("reject_reason IS NULL").select(
        *_OFFSET_COLUMNS, "record_ts", "id"
    )
    events_with_chats = skew_join(
        valid_events,
        responses.selectExpr("id", chat_ids_expr),
        "id",
        spread_by=_OFFSET_COLUMNS,
    )
    chats = events_with_chats.selectExpr(
        *_OFFSET_COLUMNS, "record_ts AS query_date", "explode(chat_ids) AS id"
    )
    chat_profiles = skew_join(
        chats,
        profiles.select("id", "outcome", "profile.*"),
        "id",
        spread_by=_OFFSET_COLUMNS,
    )
    return chat_profiles.withColumn(
        "query_id",
        when(col("outcome") != "failed", stable_uuid("event", *_OFFSET_COLUMNS, "id")),
    )


def frontier_updates(
    workspace: Workspace, records: DataFrame, owner: str, priority: Column | None = None
) -> StreamJob:
    """Update each announced channel's query timestamp, profile and priority, and add its recommended channels.

    Unlike ``profile_channels``, this writes no metadata and needs no pseudonymisation key. Every update is a
    minimum, a maximum or a count of distinct pairs, so redelivery, ordering and batch boundaries do not
    affect the result. If no language model is saved, the first batch trains one on all labelled data.

    A new channel is added to the frontier once an event or recommendation provides its access hash. Until
    then its row is maintained in ``channels_awaiting_hash``.
    """

    def write_batch(run: Run, batch: DataFrame) -> None:
        events = run.scratch.keep(batch)
        fetches = workspace.landed.read(FETCHES)
        quarantine(run, events)
        announced = run.scratch.keep(_join_snapshots(events, fetches))
        sources = announced.selectExpr(
            "id", "event.distance AS distance_from_core", "recommended"
        )
        candidates = run.scratch.keep(
            recommendation_offers(run, sources, require_hash=False)
        )

        model = LanguageModel.saved_or_trained(run, fetches, before=datetime.max)
        languages = model.detect(
            announced.filter("own IS NOT NULL").select("id", "text")
        ).toDF("id", "detected")
        enriched = announced.drop("recommended", "text").join(languages, "id", "left")
        profiled = _apply_events(
            insert_announced_channels(
                _read_stored_or_pending(workspace, announced, candidates),
                enriched,
                owner,
            )
        )
        merged = upsert_candidates(
            profiled, candidates, owner, priority, require_hash=False
        )
        _admit_channels(
            run, workspace, recompute_priority(merged, "own IS NOT NULL", priority)
        )

    return StreamJob(
        "frontier", workspace.store, decode_events_lenient(records), write_batch
    )


def _read_stored_or_pending(
    workspace: Workspace, announced: DataFrame, candidates: DataFrame
) -> DataFrame:
    stored = touched_channels(workspace, announced, candidates)
    pending = filter_by_keys(
        workspace.store.read(CHANNELS_AWAITING_HASH),
        "id",
        announced.select("id").union(candidates.select("id")),
    )
    return upsert_rows(
        pending.selectExpr("*", "false AS is_stored"),
        stored.selectExpr("*", "true AS is_stored"),
        ["id"],
    )


def _admit_channels(run: Run, workspace: Workspace, channels: DataFrame) -> None:
    """Write channels that are already stored or have an access hash. Announce new ones not admitted by an event."""
    is_pending = "coalesce(NOT is_stored, access_hash IS NULL)"
    channels, metrics = run.scratch.measure(
        channels, f"count_if({is_pending}) AS nr_awaited"
    )
    if metrics["nr_awaited"]:
        run.upsert(CHANNELS_AWAITING_HASH, channels.filter(is_pending))
    admitted = with_exprs(
        channels.filter("is_stored OR access_hash IS NOT NULL"),
        access_hash="coalesce(access_hash, own.access_hash)",
        is_new="is_stored IS NOT TRUE AND event.access_hash IS NULL",
    )
    write_frontier(run, workspace, admitted)


def _join_snapshots(events: DataFrame, fetches: DataFrame) -> DataFrame:
    announced = aggregate_events_by_id(events)
    snapshots = latest_snapshots(
        filter_fetches_by_channel(fetches, announced),
        "message_count",
        "recommended",
        f"{OWN_CHAT} AS own",
        f"{CHANNEL_TEXT} AS text",
    )
    return announced.join(snapshots.withColumnRenamed("channel_id", "id"), "id", "left")


def _apply_events(channels: DataFrame) -> DataFrame:
    return with_exprs(
        channels,
        channel_last_queried_at="greatest(channel_last_queried_at, event.announced_at)",
        distance_from_core="least(distance_from_core, event.distance)",
        nr_messages="nvl2(fetched_at, message_count, nr_messages)",
        username="nvl2(own, own.username, username)",
        created_at="nvl2(own, own.created_at, created_at)",
        nr_participants="nvl2(own, own.participants_count, nr_participants)",
        language_code="nvl2(own, detected, language_code)",
    )

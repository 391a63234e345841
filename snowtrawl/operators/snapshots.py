"""Responses to profile requests. A response with status ok is a snapshot of the channel."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.functions.identifiers import result_path, stable_uuid
from snowtrawl.plans.ordering import with_group_row_number
from snowtrawl.plans.pruning import prune_to_keys
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.skew import find_hot_keys, skew_join
from snowtrawl.plans.versions import keep_latest
from snowtrawl.session import get_shuffle_partitions

FETCH_KEY = ("channel_id", "fetched_at")

# A snapshot lists the channel's own chat and any linked ones, in any order.
OWN_CHAT = "get(filter(chats, chat -> chat.id = channel_id), 0)"
IS_USABLE = f"status = 'ok' AND {OWN_CHAT} IS NOT NULL"
RECOMMENDED_IDS = "coalesce(array_distinct(array_compact(recommended.id)), array())"

# Member lists are split into chunks of this size so they can be sorted and pseudonymised in parallel.
PARTICIPANTS_PER_PART = 10_000


def deduplicate_fetches(fetches: DataFrame, *columns: str | Column) -> DataFrame:
    """Deduplicate fetches by key. If ``columns`` are given, only they and the key are shuffled."""
    if columns:
        fetches = fetches.select(*FETCH_KEY, *exprs(*columns))
    return fetches.dropDuplicates(list(FETCH_KEY))


def get_snapshots(fetches: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the successful fetches, deduplicated."""
    return deduplicate_fetches(fetches.filter("status = 'ok'"), *columns)


def latest_fetches(fetches: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest fetch for each channel, regardless of status."""
    if columns:
        fetches = fetches.select(*FETCH_KEY, *exprs(*columns))
    return keep_latest(fetches, ["channel_id"], ["fetched_at"])


def latest_snapshots(fetches: DataFrame, *columns: str | Column) -> DataFrame:
    """Return the latest successful fetch for each channel."""
    return latest_fetches(fetches.filter("status = 'ok'"), *columns)


def filter_fetches_by_channel(fetches: DataFrame, channels: DataFrame) -> DataFrame:
    """Return the fetches whose ``channel_id`` matches an ``id`` in ``channels``."""
    channel_ids = channels.selectExpr("id AS channel_id")
    candidates = prune_to_keys(fetches, "channel_id", channel_ids)
    return skew_join(
        candidates, channel_ids, "channel_id", "left_semi", spread_by=["fetched_at"]
    )


def visible_members(fetches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the member rows of snapshots whose channel allows viewing its members."""
    viewable = fetches.filter("status = 'ok' AND full_chat.can_view_participants")
    viewable_keys = viewable.select(*FETCH_KEY).distinct()
    return skew_join(
        members, viewable_keys, FETCH_KEY, "left_semi", spread_by=["user_id"]
    )


class NestedSnapshots(NamedTuple):
    """Snapshots with their visible members, sorted by ascending user id.

    Attributes:
        rows: One row per snapshot, with ``nr_participants`` and the first chunk of the ``participants`` array.
        further: Overflow chunks of long arrays, with the snapshot's key but none of its other columns.
            ``participants_offset`` is the position of a chunk's first member.
    """

    rows: DataFrame
    further: DataFrame

    def whole(self) -> DataFrame:
        """Return snapshots with full participant arrays. This only concatenates processed chunks, so call it last."""
        sorted_chunks = "array_sort(collect_list(struct(participants_offset, participants))).participants"
        overflow = self.further.groupBy(*FETCH_KEY).agg(
            expr(f"flatten({sorted_chunks}) AS rest")
        )
        joined = self.rows.join(overflow, list(FETCH_KEY), "left")
        return with_exprs(
            joined, participants="nvl(participants || rest, participants)"
        ).select(*self.rows.columns)

    def parts(self) -> DataFrame:
        """Return all participant chunks, with the schema of ``further``."""
        first_chunks = self.rows.withColumn("participants_offset", lit(0))
        return first_chunks.select(*self.further.columns).union(self.further)

    def participants(self) -> DataFrame:
        """Explode the participant arrays into one row per member, with its ``position`` in the full array."""
        key_cols = [
            name for name in self.further.columns if not name.startswith("participants")
        ]
        exploded = self.parts().selectExpr(
            "*", "posexplode(participants) AS (place, person)"
        )
        return exploded.selectExpr(
            *key_cols, "int(participants_offset + place) AS position", "person.*"
        )


def attach_participants(
    fetches: DataFrame,
    members: DataFrame,
    scratch: ScratchDir,
    per_row: int = PARTICIPANTS_PER_PART,
) -> NestedSnapshots:
    """Add a participants array to each snapshot, empty if members are hidden. The result reads from ``scratch``."""
    detail_cols = [
        name for name in members.columns if name not in (*FETCH_KEY, "user_id")
    ]
    participants = visible_members(fetches, members).dropDuplicates(
        [*FETCH_KEY, "user_id"]
    )
    chunks, metrics = scratch.measure(
        with_group_row_number(
            participants,
            FETCH_KEY,
            ["user_id"],
            "position",
            find_hot_keys(members, FETCH_KEY),
            scratch,
        )
        .groupBy(
            *FETCH_KEY,
            expr(f"position div {per_row} * {per_row} AS participants_offset"),
        )
        .agg(
            expr(
                f"sort_array(collect_list(struct(user_id, {', '.join(detail_cols)}))) AS participants"
            )
        ),
        "count_if(participants_offset > 0) AS nr_further",
    )
    member_lists = chunks.groupBy(*FETCH_KEY).agg(
        *exprs(
            "sum(size(participants)) AS length",
            "min_by(participants, participants_offset) AS first_part",
        )
    )
    snapshots = (
        get_snapshots(fetches)
        .join(member_lists, list(FETCH_KEY), "left")
        .selectExpr(
            *fetches.columns,
            "nvl(length, 0) AS nr_participants",
            "nvl(first_part, array()) AS participants",
        )
    )
    if not metrics["nr_further"]:
        return NestedSnapshots(snapshots, chunks.limit(0))
    overflow = chunks.filter("participants_offset > 0")
    return NestedSnapshots(
        snapshots,
        overflow.repartition(
            min(metrics["nr_further"], get_shuffle_partitions(scratch.spark))
        ),
    )


def participant_counts(nested_snapshots: DataFrame) -> DataFrame:
    """Return the participant count, bot count and user id range of each snapshot's ``participants``."""
    return nested_snapshots.selectExpr(
        *FETCH_KEY,
        "bigint(size(participants)) AS nr_participants",
        "bigint(size(filter(participants.is_bot, is_bot -> is_bot))) AS nr_bots",
        "array_min(participants.user_id) AS min_user_id",
        "array_max(participants.user_id) AS max_user_id",
    )


def with_query_id(fetches: DataFrame) -> DataFrame:
    """Add the ``query_id`` that ``build_chat_queries`` assigns to each fetch's first chat."""
    return fetches.withColumn(
        "query_id", stable_uuid("chat", "channel_id", "unix_micros(fetched_at)", "0")
    )


def flatten_metadata(snapshots: DataFrame) -> DataFrame:
    """Flatten each snapshot into one metadata row. The input must have a ``query_id`` column."""
    return snapshots.withColumn("own", expr(OWN_CHAT)).selectExpr(
        "channel_id AS id",
        "fetched_at AS last_queried_at",
        "false AS is_private",
        "own.username",
        "own.title",
        "own.created_at",
        "own.participants_count",
        "own.megagroup",
        "full_chat.about",
        "full_chat.linked_chat_id",
        "message_count",
        f"size({RECOMMENDED_IDS}) AS nr_recommended",
        "query_id",
    )


def build_private_markers(fetches: DataFrame, frontier: DataFrame) -> DataFrame:
    """Build a marker row for each fetch with status private, using the username stored in the frontier."""
    markers = fetches.filter("status = 'private'").selectExpr(
        "channel_id AS id",
        "fetched_at AS last_queried_at",
        "true AS is_private",
        "query_id",
    )
    usernames = frontier.select("id", "username")
    return skew_join(markers, usernames, "id", "left", spread_by=["last_queried_at"])


def build_chat_queries(fetches: DataFrame) -> DataFrame:
    """Build one query per chat in each snapshot: the channel's own chat first, then the others in list order."""
    ids_expr = "array_compact(chats.id)"
    ordered_ids = f"filter({ids_expr}, id -> id = channel_id) || filter({ids_expr}, id -> id <> channel_id)"
    chats = get_snapshots(
        fetches, "data_owner", f"{ordered_ids} AS chat_ids"
    ).selectExpr(
        "channel_id AS parent_id",
        "fetched_at AS query_date",
        "posexplode(chat_ids) AS (position, channel_id)",
        "data_owner",
    )
    return with_exprs(
        chats,
        result_path=result_path("channel_id"),
        query_id=stable_uuid(
            "chat", "parent_id", "unix_micros(query_date)", "position"
        ),
    )


def latest_access_hashes(fetches: DataFrame) -> DataFrame:
    """Return the latest access hash per channel and account owner, since hashes differ by account."""
    fetched_hashes = fetches.filter("status = 'ok'").selectExpr(
        *FETCH_KEY, "data_owner", f"{OWN_CHAT}.access_hash AS access_hash"
    )
    distinct_hashes = (
        fetched_hashes.filter("access_hash IS NOT NULL")
        .groupBy("channel_id", "data_owner", "access_hash")
        .agg(expr("max(fetched_at) AS last_seen"))
    )
    return distinct_hashes.groupBy("channel_id", "data_owner").agg(
        *exprs(
            "max_by(access_hash, last_seen) AS access_hash",
            "max(last_seen) AS recorded_at",
            "count(*) AS nr_hashes",
        )
    )


def find_retry_accounts(fetches: DataFrame) -> DataFrame:
    """For channels whose latest fetch failed, find the other account owners that have an access hash.

    A hash is valid for one account only, so another account may succeed. Private channels are
    inaccessible to all accounts and are excluded.
    """
    latest = latest_fetches(fetches, "status", "data_owner AS failed_owner")
    failed = latest.filter("status NOT IN ('ok', 'private')").withColumnRenamed(
        "fetched_at", "failed_at"
    )
    candidates = failed.join(
        latest_access_hashes(fetches).drop("nr_hashes"), "channel_id"
    )
    return candidates.filter("data_owner <> failed_owner")

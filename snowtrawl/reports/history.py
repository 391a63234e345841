"""Reports that depend on row order within a channel or a topic partition."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import exprs
from snowtrawl.functions.json import with_parsed_json
from snowtrawl.operators.messages import latest_messages
from snowtrawl.operators.records import RECORD_KEY
from snowtrawl.operators.snapshots import FETCH_KEY, OWN_CHAT, deduplicate_fetches
from snowtrawl.plans.ordering import compute_block_levels, with_prefix_aggregates
from snowtrawl.plans.scratch import materialise
from snowtrawl.plans.skew import skew_join

# Blocks of 2^32 microseconds (about 72 minutes), giving fewer than a million blocks per century.
_TIME_LEVELS = [32]


def find_message_id_gaps(raw_messages: DataFrame) -> DataFrame:
    """Find ranges of missing message ids in each channel, which indicate deleted or lost messages."""
    messages = latest_messages(raw_messages).select("channel_id", "id", "message_date")
    with_previous = with_prefix_aggregates(
        messages,
        ["channel_id"],
        "id",
        compute_block_levels(raw_messages, "id"),
        previous=("max", "struct(id, message_date)"),
    )
    return with_previous.filter("previous.id + 1 < id").selectExpr(
        "channel_id",
        "previous.id + 1 AS gap_start",
        "id - 1 AS gap_end",
        "id - 1 - previous.id AS nr_missing",
        "previous.message_date AS date_before",
        "message_date AS date_after",
    )


def audit_delivery(records: DataFrame, late_after_seconds: int) -> DataFrame:
    """Count redelivered, missing, late and malformed records per topic partition.

    A record is late if one with a lower offset was produced more than ``late_after_seconds`` after it.
    """
    deliveries = (
        with_parsed_json(records)
        .groupBy(*RECORD_KEY)
        .agg(
            *exprs(
                "count(*) AS nr_deliveries",
                "min(unix_micros(record_ts)) AS produced",
                "any(document IS NULL) AS is_malformed",
            )
        )
    )
    partition_cols = ["topic", "partition_nr"]
    levels = compute_block_levels(records, "record_offset")
    return (
        with_prefix_aggregates(
            deliveries,
            partition_cols,
            "record_offset",
            levels,
            newest=("max", "produced"),
        )
        .groupBy(*partition_cols)
        .agg(
            *exprs(
                "count(*) AS nr_records",
                "sum(nr_deliveries) - count(*) AS nr_redelivered",
                "min(record_offset) AS first_offset",
                "max(record_offset) AS last_offset",
                "max(record_offset) - min(record_offset) - (count(*) - 1) AS nr_missing",
                f"count_if(newest - produced > {late_after_seconds * 1_000_000}) AS nr_late",
                "count_if(is_malformed) AS nr_malformed",
            )
        )
    )


def build_change_history(fetches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each channel's username and public/private status."""
    valid_fetches = fetches.filter(
        f"status = 'private' OR (status = 'ok' AND {OWN_CHAT} IS NOT NULL)"
    )
    state = f"""struct(status = 'private' AS is_private,
                       if(status = 'ok', {OWN_CHAT}.username, NULL) AS username) AS state"""
    snapshots = deduplicate_fetches(valid_fetches, state)
    # A null-state sentinel row after each channel's last fetch closes the final period without a special case.
    sentinels = valid_fetches.groupBy("channel_id").agg(
        *exprs("max(fetched_at) + INTERVAL 1 SECOND", "NULL")
    )
    numbered = with_prefix_aggregates(
        snapshots.union(sentinels),
        ["channel_id"],
        "unix_micros(fetched_at)",
        _TIME_LEVELS,
        previous=("max", "struct(fetched_at, state)"),
        nr_before=("sum", "1"),
    )
    changes = materialise(
        numbered.filter("NOT state <=> previous.state").drop("previous"), "changes"
    )
    periods = with_prefix_aggregates(
        changes,
        ["channel_id"],
        "-unix_micros(fetched_at)",
        _TIME_LEVELS,
        later=("min", "struct(fetched_at, state, nr_before)"),
    )
    return periods.filter("state IS NOT NULL").selectExpr(
        "channel_id",
        "fetched_at AS valid_from",
        "nvl2(later.state, later.fetched_at, NULL) AS valid_to",
        "state.is_private",
        "state.username",
        "later.nr_before - nr_before AS nr_fetches",
    )


def compute_member_turnover(fetches: DataFrame, members: DataFrame) -> DataFrame:
    """Return the size of each visible member snapshot and how many joined or left since the channel's previous one."""
    visible = (
        fetches.filter("status = 'ok' AND full_chat.can_view_participants")
        .select(*FETCH_KEY)
        .distinct()
    )
    users = materialise(members.select(*FETCH_KEY, "user_id").distinct(), "members")
    member_counts = visible.join(
        users.groupBy(*FETCH_KEY).count(), list(FETCH_KEY), "left"
    )
    snapshots = with_prefix_aggregates(
        member_counts.selectExpr(*FETCH_KEY, "coalesce(count, 0) AS nr_members"),
        ["channel_id"],
        "unix_micros(fetched_at)",
        _TIME_LEVELS,
        previous=("max", "struct(fetched_at, nr_members)"),
    )
    snapshots = materialise(snapshots, "member-lists")
    next_fetches = snapshots.selectExpr(
        "channel_id", "previous.fetched_at", "fetched_at AS next_at"
    ).dropna()
    expected = skew_join(users, next_fetches, FETCH_KEY, spread_by=["user_id"])
    retained = expected.selectExpr(
        "channel_id", "next_at AS fetched_at", "user_id"
    ).join(users, users.columns, "semi")
    return snapshots.join(
        retained.groupBy(*FETCH_KEY).count(), list(FETCH_KEY), "left"
    ).selectExpr(
        *FETCH_KEY,
        "previous.fetched_at AS previous_at",
        "nr_members",
        "nvl2(previous, nr_members - coalesce(count, 0), NULL) AS nr_joined",
        "previous.nr_members - coalesce(count, 0) AS nr_left",
    )

"""All names, IDs, phone numbers and keys in these tests are synthetic."""

from __future__ import annotations

import json
import time

import pytest
from snowtrawl.operators.snapshots import attach_participants, participant_counts
from snowtrawl.tables import FETCHES, MEMBERS, MESSAGES
from tests.support import at, fetch, make_df, message, collect_tuples, values


def make_members(channel_id, user_ids):
    return [
        {"channel_id": channel_id, "fetched_at": at("2024-06-01"), "user_id": user_id}
        for user_id in user_ids
    ]


def test_participants_are_attached_only_when_viewable(spark, scratch):
    can_view_by_channel = {1: True, 2: False, 3: None}
    fetches = [
        fetch(id, full_chat={"can_view_participants": can_view})
        for id, can_view in can_view_by_channel.items()
    ]
    members = [member for id in (1, 2, 3, 4) for member in make_members(id, [8, 7, 8])]
    snapshots = attach_participants(
        make_df(spark, FETCHES, fetches), make_df(spark, MEMBERS, members), scratch
    )
    assert collect_tuples(snapshots.rows, "channel_id", "participants.user_id") == [
        (1, [7, 8]),
        (2, []),
        (3, []),
    ]


def test_large_participant_list_is_chunked_and_reassembled_in_order(
    spark, large_scale, scratch
):
    fetches = [fetch(id, full_chat={"can_view_participants": True}) for id in (1, 2)]
    members = make_members(1, range(99, -1, -1)) + make_members(2, range(4))
    snapshots = attach_participants(
        make_df(spark, FETCHES, fetches),
        make_df(spark, MEMBERS, members),
        scratch,
        per_row=4,
    )
    assert collect_tuples(snapshots.rows, "channel_id", "nr_participants") == [
        (1, 100),
        (2, 4),
    ]
    chunks = collect_tuples(
        snapshots.parts(), "channel_id", "participants_offset", "participants.user_id"
    )
    assert chunks == [
        *((1, offset, list(range(offset, offset + 4))) for offset in range(0, 100, 4)),
        (2, 0, [0, 1, 2, 3]),
    ]
    assert values(snapshots.whole(), "participants.user_id") == [
        list(range(4)),
        list(range(100)),
    ]
    assert values(participant_counts(snapshots.whole()), "nr_participants") == [4, 100]

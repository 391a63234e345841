"""All names and phone numbers in these tests are synthetic."""

from __future__ import annotations

from decimal import Decimal

import pytest

from snowtrawl import tables
from snowtrawl.jobs import archives
from snowtrawl.jobs.training import detect_languages
from snowtrawl.operators.snapshots import build_chat_queries
from snowtrawl.streaming.frontier import STREAMED_PROFILES
from tests.support import (
    NOW,
    at,
    channel,
    fetch,
    make_df,
    message,
    peer,
    record,
    collect_tuples,
    values,
)

OLD_PRIORITY = Decimal("0.9")


@pytest.fixture
def landed():
    primary_chat = {
        "id": 1,
        "username": "real_name",
        "title": "Bonjour",
        "created_at": at("2024-01-01"),
    }
    full_chat = {"about": "ask @an_admin", "can_view_participants": True}
    payloads = [
        {"id": 1},
        {"id": 1},
        {"id": 3},
        {"id": 4},
        {"username": "no_id"},
        "cut off {",
    ]
    return {
        "topic_records": [
            record("chans_to_query", offset, payload)
            for offset, payload in enumerate(payloads)
        ],
        "channels_to_query": [
            channel(1, distance_from_core=2),
            channel(
                3,
                username="hidden_name",
                created_at=at("2024-01-01"),
                collection_priority=OLD_PRIORITY,
            ),
        ],
        "channel_fetches": [
            fetch(
                1,
                recommends=(3, 5),
                chats=[{"id": 2}, primary_chat],
                full_chat=full_chat,
                language_label="FR",
            ),
            fetch(
                2,
                chats=[
                    {"id": 2, "access_hash": 22, "created_at": at("2024-01-01")},
                    {"id": 6},
                ],
            ),
            fetch(3, "2024-05-01"),
            fetch(3, status="private"),
        ],
        "chat_members": [
            {
                "channel_id": 1,
                "fetched_at": at("2024-06-01"),
                "user_id": 77,
                "phone": "+000111",
            }
        ],
    }


def test_archived_snapshot_query_ids_match_query_log(spark, store, landed):
    fetches_df = make_df(
        spark,
        tables.FETCHES,
        [*landed["channel_fetches"] * 2, fetch(7, status="error")],
    )
    flat_df = archives.archive_channels(store, fetches_df, tables.FRONTIER.empty(spark))

    snapshot_query_ids = values(store.read(archives.ARCHIVED_SNAPSHOTS), "query_id")
    assert snapshot_query_ids == values(flat_df.filter("NOT is_private"), "query_id")
    assert snapshot_query_ids == values(
        build_chat_queries(fetches_df).filter("position = 0"), "query_id"
    )
    assert len(set(values(flat_df, "query_id"))) == 4
    assert len(set(values(build_chat_queries(fetches_df), "query_id"))) == 5
    assert values(store.read(archives.FAILED_FETCHES), "channel_id") == [7]

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal

import pytest

from snowtrawl import tables
from snowtrawl.jobs.backfill import HISTORY, Backfill
from snowtrawl.jobs.crawl_cycle import crawl, crawl_status
from snowtrawl.jobs.requery import schedule_requeries
from snowtrawl.operators import incremental, scheduling
from snowtrawl.operators.messages import build_message_records
from snowtrawl.tables import FRONTIER, MESSAGE_TABLES, MESSAGES, QUEUE
from tests.support import (
    NOW,
    at,
    channel,
    fetch,
    make_df,
    message,
    peer,
    stopped_before_commit,
    collect_tuples,
    values,
)


def test_queues_only_channels_last_queried_over_a_day_ago(workspace_with):
    queried_channels = [
        channel(hours, messages_last_queried_at=NOW - timedelta(hours=hours))
        for hours in (23, 24, 25)
    ]
    workspace = workspace_with(
        channels_to_query=[channel(1), *queried_channels],
        channels_to_requery=[{"id": 99}],
    )
    with stopped_before_commit("schedule"):
        schedule_requeries(workspace, NOW)
    assert values(workspace.state(QUEUE), "id") == [99]
    assert collect_tuples(schedule_requeries(workspace, NOW)) == [
        (25, True),
        (99, False),
    ]


def test_orders_queued_channels_first_and_null_priorities_last(spark):
    priorities = {1: Decimal("0.9"), 2: None, 3: Decimal("0.1"), 4: Decimal("0.1")}
    rows = [
        channel(id, collection_priority=priority) for id, priority in priorities.items()
    ]
    frontier_df = make_df(
        spark, FRONTIER, [*rows, channel(5, messages_last_queried_at=NOW)]
    )
    queue_df = make_df(spark, QUEUE, [(1,)])
    order = collect_tuples(
        scheduling.collection_order(frontier_df, queue_df), "position", "id"
    )
    assert order == [(1, 1), (2, 3), (3, 4), (4, 2)]
    assert (
        collect_tuples(
            scheduling.next_channels(frontier_df, queue_df, 2), "position", "id"
        )
        == order[:2]
    )


def test_monthly_queries_forward_fill_offset_across_empty_months(spark):
    resume_points_df = incremental.get_resume_points(
        make_df(spark, FRONTIER, [channel(1, created_at=at("2024-01-31"))])
    )
    dates = {1: "2024-02-01", 2: "2024-02-28", 7: "2024-03-31"}
    raw_df = make_df(
        spark, MESSAGES, [message(1, id, date) for id, date in dates.items()]
    )
    as_of = at("2024-04-15")
    pending_df = incremental.due_messages(raw_df, resume_points_df, as_of)
    queries_df = incremental.build_monthly_queries(
        resume_points_df, pending_df, as_of, "me"
    )

    expected = [(at("2024-02-29"), 2, 0), (at("2024-03-31"), 0, 2), (as_of, 1, 2)]
    assert (
        collect_tuples(queries_df, "bin_end", "nr_messages", "message_offset_id")
        == expected
    )
    query_ids = dict(collect_tuples(queries_df, "bin_nr", "query_id"))
    assert len(set(query_ids.values())) == 3
    assert collect_tuples(pending_df, "id", "query_id") == [
        (1, query_ids[0]),
        (2, query_ids[0]),
        (7, query_ids[2]),
    ]


def test_prunes_days_without_pending_fetches(spark, large_scale):
    frontier = [
        channel(1, messages_last_queried_at=at("2024-06-01"), last_queried_message_id=2)
    ]
    resume_points_df = incremental.get_resume_points(make_df(spark, FRONTIER, frontier))
    old_messages = [
        message(1, 1, "2024-06-02"),
        message(1, 3, "2024-05-01"),
        message(7, 9, "2024-06-02"),
    ]
    recent_messages = [message(1, 4, "2024-07-01 12:00"), message(1, 2, "2024-08-01")]
    assert values(
        incremental.prune_processed_history(
            make_df(spark, MESSAGES, old_messages + recent_messages), resume_points_df
        ),
        "id",
    ) == [4]
    assert incremental.prune_processed_history(
        make_df(spark, MESSAGES, old_messages), resume_points_df
    ).isEmpty()


def test_new_channel_does_not_prevent_pruning_of_other_channels(spark, large_scale):
    existing_channel = channel(
        1, messages_last_queried_at=at("2024-06-01"), last_queried_message_id=2
    )
    resume_points_df = incremental.get_resume_points(
        make_df(
            spark, FRONTIER, [existing_channel, channel(2, created_at=at("2024-01-01"))]
        )
    )
    messages = [
        message(2, 1, "2024-02-01"),
        message(1, 2, "2024-03-01"),
        message(1, 3, "2024-07-01"),
    ]
    raw_df = make_df(spark, MESSAGES, messages)
    assert collect_tuples(
        incremental.prune_processed_history(raw_df, resume_points_df),
        "channel_id",
        "id",
    ) == [(1, 3), (2, 1)]


def test_message_payload_includes_all_columns_and_table_name(spark):
    row = message(1, 2**53 + 1, "2024-01-01 01:02:03.9", origin=5, text='"é"\n')
    ((topic, payload),) = collect_tuples(
        build_message_records(make_df(spark, MESSAGES, [row]))
    )
    origin = {
        "channel_id": 5,
        "channel_post": None,
        "user_id": None,
        "from_name": None,
        "sent_at": None,
    }
    timestamps = dict.fromkeys(("fetched_at", "message_date"), "2024-01-01T01:02:03Z")
    assert json.loads(payload) == dict.fromkeys(MESSAGES.columns) | row | timestamps | {
        "fwd_from": origin,
        "table": topic,
    }


def test_backfill_resumes_and_keeps_late_messages_with_low_ids(workspace_with):
    dates = {5: "2024-10-10", 2: "2024-11-10", 6: "2024-12-10"}
    workspace = workspace_with(
        channels_to_query=[channel(1, created_at=at("2024-10-01"))],
        raw_messages=[message(1, id, date, origin=9) for id, date in dates.items()],
    )
    backfill = Backfill(workspace, NOW)
    with stopped_before_commit("backfill-1"):
        backfill.run()
    assert values(workspace.store.read(HISTORY), "id") == [5]

    backfill.run()
    committed_runs = workspace.store.runs()
    backfill.run()
    assert workspace.store.runs() == committed_runs
    assert collect_tuples(backfill.summary()) == [(1, 3, 6, 1, 3)]
    with pytest.raises(ValueError, match="holds a backfill"):
        Backfill(workspace, at("2025-02-01")).run()


@pytest.fixture
def three_months(workspace_with):
    """Build a workspace with four queued channels.

    Channel 1 has three pending months and a late message with a low ID. Channel 2 has one
    pending month, channel 3 has none, and channel 4 is inaccessible.
    """
    cursors = {1: "2024-10-01", 2: "2024-12-15", 3: "2025-02-01", 4: "2024-10-01"}
    media = {"webpage": {"id": 5, "url": "https://news.example/a"}}
    return workspace_with(
        channels_to_query=[
            channel(id, messages_last_queried_at=at(date))
            for id, date in cursors.items()
        ],
        channels_to_requery=[{"id": id} for id in cursors],
        peer_directory=[peer(1), peer(2), peer(3), peer(9, username="linked")],
        raw_messages=[
            message(
                1,
                5,
                "2024-10-10",
                origin=9,
                from_id=77,
                text="msg.example/linked",
                media=media,
            ),
            message(
                1, 2, "2024-11-10", origin=9, text="msg.example/linked", media=media
            ),
            message(1, 6, "2024-12-10", is_service=True, from_id=78),
            message(2, 1, "2024-12-20", origin=9),
        ],
    )

from __future__ import annotations

from decimal import Decimal

import pytest
from snowtrawl.jobs.discovery_loop import UNREACHABLE, discover_by_recommendation
from snowtrawl.jobs.keyword_search import REJECTED_KEYWORDS, search_keywords
from snowtrawl.operators import edges
from snowtrawl.tables import FETCHES, FORWARD_EDGES, FRONTIER, MESSAGES, URL_EDGES
from tests.support import (
    NOW,
    at,
    channel,
    fetch,
    make_df,
    message,
    peer,
    read_published_payloads,
    stopped_before_commit,
    collect_tuples,
)

OLD, NEW = Decimal("0.9"), Decimal("0.1")
QUERIED_FIELDS = {
    "created_at": at("2024-01-01"),
    "channel_last_queried_at": at("2024-02-01"),
}


def get_message_targets(spark, *messages):
    return edges.extract_message_targets(make_df(spark, MESSAGES, list(messages)))


def test_search_inserts_and_publishes_new_channels_exactly_once(workspace_with):
    workspace = workspace_with(
        search_keywords=[
            {
                "keyword_id": "k2",
                "keyword": "CLIMA",
                "lang": "Italian",
                "topic": "later",
            },
            {"keyword_id": "k1", "keyword": "a n", "lang": "GREEK", "topic": "first"},
            {"keyword_id": "k0", "keyword": "clima", "lang": "Dutch"},
            {"keyword_id": "k3", "keyword": " ", "lang": "English"},
        ],
        peer_directory=[
            peer(1, title="Clima", access_hash=11),
            peer(2, title="Clima news"),
            peer(3, title="clima", status="private"),
        ],
        channels_to_query=[channel(1)],
    )
    with stopped_before_commit("search"):
        search_keywords(workspace, "me", NOW)
    seeds_df = search_keywords(workspace, "me", NOW)
    assert search_keywords(workspace, "me", at("2025-01-02")).isEmpty()

    assert collect_tuples(seeds_df, "id", "search_topic", "language_code") == [
        (2, "first", "EL")
    ]
    frontier_rows = collect_tuples(
        workspace.state(FRONTIER),
        "id",
        "access_hash",
        "last_queried_message_id",
        "nr_linking_channels",
    )
    assert frontier_rows == [(1, 10, None, None), (2, 20, 0, 0)]
    (event,) = read_published_payloads(workspace.store, "chans_to_query")
    assert event["producer"] == f"channels_to_query.{event['query_id']}"
    assert event["search_date"] == "2025-01-01T00:00:00.000000Z"
    rejected_rows = collect_tuples(
        workspace.store.read(REJECTED_KEYWORDS), "keyword_id", "reject_reason"
    )
    assert rejected_rows == [("k0", "unknown_language"), ("k3", "blank_keyword")]


def test_discovery_resumes_after_last_committed_iteration(workspace_with):
    recommendations = {1: (2, 3), 2: (9,), 3: (4, 3), 4: (5, 3)}
    fetch_without_access_hash = fetch(5, recommended=[{"id": 6}])
    workspace = workspace_with(
        channels_to_query=[
            channel(1, distance_from_core=2),
            channel(2, **QUERIED_FIELDS),
        ],
        channel_fetches=[
            fetch(id, recommends=targets) for id, targets in recommendations.items()
        ]
        + [fetch_without_access_hash],
    )
    with stopped_before_commit("loop-3"):
        discover_by_recommendation(workspace, "me", "loop")
    committed_runs = workspace.store.runs()
    for _ in range(2):
        discovered_df = discover_by_recommendation(workspace, "me", "loop")

    assert workspace.store.runs()[:2] == committed_runs
    assert collect_tuples(
        discovered_df, "id", "distance_from_core", "nr_recommending_channels"
    ) == [(3, 3, 3), (4, 4, 1), (5, 5, 1)]
    assert workspace.state(FRONTIER).count() == 5
    assert collect_tuples(workspace.store.read(UNREACHABLE)) == [(6, 1)]
    assert sorted(
        event["id"]
        for event in read_published_payloads(workspace.store, "chans_to_query")
    ) == [3, 4, 5]

"""Test that an incremental run's I/O scales with the new data rather than the size of the existing state."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

from snowtrawl.graph.shortest_paths import relax_distances
from snowtrawl.jobs.message_backlog import (
    BACKLOG,
    land_by_fetch_month,
    read_pending_messages,
)
from snowtrawl.operators import incremental
from snowtrawl.operators.edges import extract_message_targets
from snowtrawl.operators.messages import content_type_counts
from snowtrawl.plans.pruning import (
    MAX_LISTED_KEYS,
    MAX_TIME_RANGES,
    build_day_range_filter,
)
from snowtrawl.sources import store as stores
from snowtrawl.sources.files import Folder
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER, MESSAGES
from tests.support import (
    NOW,
    at,
    channel,
    dijkstra,
    make_df,
    message,
    collect_tuples,
    unreadable,
    values,
)

MEDIA_KINDS = ("photo", "gif")


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "landed here"), str(tmp_path / "store"))


def append_landed_messages(workspace: Workspace, rows: list[dict]) -> set[Path]:
    """Append messages to the landing zone and return the paths of the new files."""
    existing_files = set(Path(workspace.landed.root).rglob("part-*"))
    land_by_fetch_month(make_df(workspace.spark, MESSAGES, rows), workspace.landed)
    return set(Path(workspace.landed.root).rglob("part-*")) - existing_files


def test_incremental_collection_skips_processed_months_and_reads_late_arriving_rows(
    spark, large_scale, workspace
):
    def collect_due_messages(*cursors: tuple[int, int]) -> list[tuple]:
        frontier = [
            channel(id, created_at=at("2024-01-01"), last_queried_message_id=last_id)
            for id, last_id in cursors
        ]
        resume_points_df = incremental.get_resume_points(
            make_df(spark, FRONTIER, frontier)
        )
        with workspace.store.begin("collect") as run:
            pending_df = read_pending_messages(run, workspace.landed, resume_points_df)
            return collect_tuples(
                incremental.due_messages(pending_df, resume_points_df, NOW),
                "channel_id",
                "id",
                "text",
            )

    january_files = append_landed_messages(
        workspace, [message(1, 1, "2024-01-10"), message(3, 1, "2024-01-10")]
    )
    append_landed_messages(
        workspace, [message(1, 2, "2024-02-10"), message(2, 1, "2024-02-10")]
    )
    march_files = append_landed_messages(workspace, [message(1, 3, "2024-03-10")])
    assert len(collect_due_messages((1, 0), (2, 0))) == 4

    late = message(2, 2, "2024-02-20", text="late")
    refetched = message(1, 3, "2024-04-01")
    # A later fetch backdates this message to before the collection window.
    backdated = [
        message(2, 3, "2024-04-02"),
        message(2, 3, "2024-04-03", message_date=at("2020-01-01")),
    ]
    append_landed_messages(
        workspace,
        [late, refetched, message(1, 4, "2024-04-01", text="new"), *backdated],
    )
    with unreadable(january_files | march_files):
        assert collect_due_messages((1, 3), (2, 1)) == [(1, 4, "new"), (2, 2, "late")]
    with unreadable(march_files):
        assert collect_due_messages((1, 4), (2, 3), (3, 0)) == [(3, 1, None)]
    assert collect_tuples(workspace.store.read(BACKLOG), "channel_id", "last_id") == [
        (3, 1)
    ]


def test_day_range_filter_covers_all_days_within_range_limit(spark):
    days = {*range(0, 300, 3), 1000, -5}
    timestamps_df = spark.range(-10, 1100).selectExpr(
        "id", "timestamp_seconds(id * 86400 + 86399) AS time"
    )
    matched_days = set(
        values(timestamps_df.filter(build_day_range_filter("time", days)), "id")
    )
    assert (
        days <= matched_days <= {*range(300), 1000, -5}
        and build_day_range_filter("time", days).count("OR") < MAX_TIME_RANGES
    )


def test_store_lists_runs_once_and_detects_commits_from_other_writers(
    spark, store, monkeypatch
):
    listed_dirs, original_names = [], Folder.names
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder, name: listed_dirs.append(name) or original_names(folder, name),
    )
    for step in range(5):
        store.run_once(
            f"step-{step}", lambda run: run.put_document("progress", run.number)
        )
    assert store.read_document("progress") == 5 and listed_dirs.count("_runs") == 1
    Store(spark, store.folder.path).run_once("other", lambda run: None)
    assert store.has_run("other")


def test_incremental_distance_relaxation_matches_dijkstra(spark, large_scale, scratch):
    rng = random.Random(0)
    edges = [
        (rng.randrange(70), rng.randrange(70), rng.choice([0, 1, 1]))
        for _ in range(220)
    ]
    initial_distances = dijkstra(dict.fromkeys(range(60)) | {0: 5}, edges) | {7: 2}
    vertices_df = make_df(
        spark, "id bigint, distance int", list(initial_distances.items())
    )
    edges_df = make_df(spark, "source bigint, target bigint, length int", edges)
    updates = dict(
        collect_tuples(
            relax_distances(
                vertices_df, edges_df, vertices_df.filter("id = 7"), scratch
            )
        )
    )
    assert (
        updates
        == dict(dijkstra(initial_distances, edges).items() - initial_distances.items())
        and 5 < len(updates) < 59
    )


def test_unchanged_backlog_is_not_rewritten(spark, large_scale, workspace):
    append_landed_messages(workspace, [message(1, 1), message(2, 1)])
    for id in (1, 2):
        resume_points_df = incremental.get_resume_points(
            make_df(spark, FRONTIER, [channel(id, created_at=at("2024-01-01"))])
        )
        with workspace.store.begin(f"collect-{id}") as run:
            due_df = incremental.due_messages(
                read_pending_messages(run, workspace.landed, resume_points_df),
                resume_points_df,
                NOW,
            )
            assert collect_tuples(due_df, "channel_id", "id") == [(id, 1)]
    assert ["collect-1" in part for part in workspace.store.parts(BACKLOG)] == [True]


def test_many_new_channels_share_one_scan_with_existing_channels(
    spark, large_scale, workspace, capsys
):
    append_landed_messages(
        workspace,
        [
            message(0, 1, "2024-01-10"),
            message(0, 2, "2024-05-10"),
            message(7, 1, "2024-01-10"),
        ],
    )
    ids = range(MAX_LISTED_KEYS + 2)
    frontier = [
        channel(id, created_at=at("2024-01-01"), last_queried_message_id=int(id == 0))
        for id in ids
    ]
    resume_points_df = incremental.get_resume_points(make_df(spark, FRONTIER, frontier))
    pruned_df = incremental.prune_processed_history(
        workspace.landed.read(MESSAGES), resume_points_df
    )
    pruned_df.explain()
    assert capsys.readouterr().out.count("FileScan") == 1
    assert collect_tuples(
        incremental.due_messages(pruned_df, resume_points_df, NOW), "channel_id", "id"
    ) == [(0, 2), (7, 1)]


def test_oversized_deltas_are_compacted_instead_of_merged_on_every_read(
    spark, store, monkeypatch
):
    monkeypatch.setattr(stores, "MIN_OUTGROWN_BYTES", 1000)
    table = Table("versions", {"id": "bigint", "version": "int"}, key=("id",))
    part_counts = []
    for version, nr_rows in enumerate((5000, 4000, 2, 1)):
        with store.begin("upsert") as run:
            run.upsert(
                table,
                spark.range(0, nr_rows, 1, 1).selectExpr("id", f"{version} AS version"),
            )
        part_counts.append(len(store.parts(table)))
    assert part_counts == [1, 2, 1, 2]
    assert collect_tuples(store.read(table).groupBy("version").count()) == [
        (0, 1000),
        (1, 3998),
        (2, 1),
        (3, 1),
    ]

"""Test streaming jobs with late data, redelivery, restarts and replayed micro-batches."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path

import pytest

from snowtrawl.jobs.comment_flow import unify_records
from snowtrawl.jobs.training import train_hate_speech
from snowtrawl.plans.sizes import input_bytes
from snowtrawl.sources import store as stores
from snowtrawl.streaming import comments, messages, records, replay
from snowtrawl.streaming.fetches import deduplicate_fetches
from snowtrawl.streaming.frontier import CHANNELS_AWAITING_HASH, frontier_updates
from snowtrawl.streaming.job import StreamJob, read_file_stream
from snowtrawl.streaming.offsets import SEEN_OFFSETS, first_deliveries
from snowtrawl.tables import (
    COMMENTS,
    FRONTIER,
    MESSAGE_TABLES,
    MESSAGES,
    OUTBOX,
    PAIRED_COMMENTS,
    RECORDS,
    REJECTED_RECORDS,
)
from tests.support import (
    CUTOFF,
    TRAINING_COMMENTS,
    StreamFeeder,
    at,
    channel,
    comment,
    count_jobs,
    fetch,
    make_df,
    get_max_shuffle_read,
    message,
    peer,
    read_published_payloads,
    record,
    stopped_before_commit,
    collect_tuples,
    values,
)


@pytest.fixture
def feed(spark, tmp_path):
    return partial(StreamFeeder, spark, tmp_path)


def test_replayed_micro_batch_is_written_and_counted_exactly_once(store, feed):
    stream = feed(MESSAGES, partial(messages.link_stats, store))
    stream.deliver(message(1, 1, origin=2))
    # Simulate a crash after the store commit but before Spark's checkpoint commit.
    Path(store.folder.path, "_checkpoints/link-stats/commits/0").unlink()
    Path(store.folder.path, "_checkpoints/link-stats/commits/.0.crc").unlink(
        missing_ok=True
    )
    stream.deliver(
        message(1, 1, origin=2, text="msg.example/added"),
        message(1, 2, "2024-01-01", origin=2),
    )

    assert len(store.runs()) == 2
    edges = collect_tuples(
        store.read(messages.LIVE_EDGES), "target", "nr_messages", "first_message_date"
    )
    assert edges == [("2", 2, at("2024-01-01")), ("added", 1, at("2024-06-01"))]


def test_link_stats_stores_counted_message_ids_as_intervals(store, feed):
    message_ids = [*range(-5, 9000), *range(9000, 10_000, 2), 2**40]
    random.Random(0).shuffle(message_ids)
    stream = feed(MESSAGES, partial(messages.link_stats, store))
    for incoming_ids in (message_ids[:6000], message_ids[3000:]):
        stream.deliver(*(message(1, id, origin=2) for id in incoming_ids))
    assert values(store.read(messages.LIVE_EDGES), "nr_messages") == [len(message_ids)]
    state = collect_tuples(
        store.read(messages.COUNTED_MESSAGE_IDS), "block", "size(ids)"
    )
    assert state == [(-1, 1), (0, 1), (1, 1), (2, 500), (2**28, 1)]


def test_heavily_duplicated_row_does_not_cause_task_skew(spark, store, scratch):
    skewed_df = spark.range(0, 30_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS id"
    )
    column_exprs = (
        "id DIV 3 AS channel_id",
        "timestamp_seconds(id) AS fetched_at",
        "false AS is_service",
    )
    batch_df = scratch.keep(
        MESSAGES.conform(
            skewed_df.selectExpr("id", *column_exprs, "'msg.example/name' AS text")
        )
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        with count_jobs(spark) as jobs, store.begin("batch") as run:
            assert (
                deduplicate_fetches(
                    run, batch_df, ["channel_id", "id", "fetched_at"], "test"
                ).count()
                == 20_001
            )
            link_stats_job = messages.link_stats(store, batch_df)
            link_stats_job.write_batch(run, link_stats_job.rows)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert 2000 < get_max_shuffle_read(spark, jobs) < 3000


def test_fetches_are_deduplicated_across_days_and_state_compaction(
    spark, store, monkeypatch
):
    def process_batch(*days: int) -> list[str]:
        batch_df = make_df(
            spark,
            COMMENTS,
            [comment(str(day), None, f"2024-06-{day:02}") for day in days],
        )
        with store.begin("batch") as run:
            return values(
                deduplicate_fetches(
                    run, batch_df, ["comment_id", "fetched_at"], "test"
                ),
                "comment_id",
            )

    monkeypatch.setattr(stores, "MAX_PENDING_UPSERTS", 2)
    actual = [process_batch(*days) for days in ((1, 1, 5), (), (9, 5), (1, 2, 5, 9))]
    assert actual == [["1", "5"], [], ["9"], ["2"]]


def test_channel_and_metrics_are_buffered_until_access_hash_arrives(
    workspace_with, feed
):
    workspace = workspace_with(
        channel_fetches=[fetch(1, recommended=[{"id": 3}]), fetch(2, recommends=(3,))]
    )
    stream = feed(RECORDS, partial(frontier_updates, workspace, owner="me"))
    stream.deliver(record("chans_to_query", 1, {"id": 1}))
    assert workspace.state(FRONTIER).isEmpty() and values(
        workspace.store.read(CHANNELS_AWAITING_HASH), "id"
    ) == [1, 3]

    stream.deliver(
        record(
            "chans_to_query", 2, {"id": 2, "access_hash": 20, "distance_from_core": 5}
        )
    )
    columns = ("id", "access_hash", "nr_recommending_channels", "distance_from_core")
    assert collect_tuples(workspace.state(FRONTIER), *columns) == [
        (2, 20, 0, 5),
        (3, 30, 2, 1),
    ]
    assert values(
        workspace.store.read(CHANNELS_AWAITING_HASH).filter("access_hash IS NULL"), "id"
    ) == [1]
    assert [
        event["id"]
        for event in read_published_payloads(workspace.store, "chans_to_query")
    ] == [3]


def test_channel_is_published_only_when_first_seen(workspace_with, feed):
    workspace = workspace_with(
        channels_to_query=[channel(1, distance_from_core=2), channel(2)],
        peer_directory=[peer(2), peer(3), peer(4, peer_type="user")],
    )
    stream = feed(
        MESSAGES, partial(messages.first_seen_channels, workspace, owner="me")
    )
    with stopped_before_commit("first-seen"):
        stream.deliver(*(message(1, origin, origin=origin) for origin in (2, 3, 4)))
    stream.deliver(message(7, 1, "2024-01-01", origin=3))
    (event,) = read_published_payloads(workspace.store, "chans_to_query")
    assert (event["id"], event["found_by"], event["found_at"]) == (
        3,
        1,
        "2024-06-01T00:00:00.000000Z",
    )
    assert event["distance_from_core"] == 3


def test_repeated_events_reduce_distance_without_double_counting(workspace_with, feed):
    workspace = workspace_with(
        channel_fetches=[fetch(1, recommends=(2,), message_count=8)]
    )
    stream = feed(RECORDS, partial(frontier_updates, workspace, owner="me"))
    invalid_record = record("chans_to_query", 1, {"id": "text"})
    stream.deliver(
        invalid_record,
        record(
            "chans_to_query", 2, {"id": 1, "access_hash": 10, "distance_from_core": 4}
        ),
    )
    stream.deliver(
        invalid_record,
        record("chans_to_query", 3, {"id": 1, "distance_from_core": 1}, "2024-03-01"),
    )

    columns = (
        "id",
        "channel_last_queried_at",
        "nr_messages",
        "nr_recommending_channels",
        "distance_from_core",
    )
    assert collect_tuples(workspace.state(FRONTIER), *columns) == [
        (1, at("2024-06-01"), 8, 0, 1),
        (2, None, None, 1, 2),
    ]
    assert [
        event["id"]
        for event in read_published_payloads(workspace.store, "chans_to_query")
    ] == [2]
    assert workspace.store.read(REJECTED_RECORDS).count() == 1


def test_late_record_is_counted_in_its_event_time_window(store, feed):
    stream = feed(RECORDS, partial(records.topic_throughput, store))
    early_record = record("sync", 1, "{}", "2024-01-01 00:04:59")
    stream.deliver(early_record, record("sync", 2, None, "2024-06-01"))
    stream.deliver(early_record, record("sync", 3, "é", "2024-01-01"))
    expected = [
        ("sync", at("2024-01-01"), 2, 4, 1),
        ("sync", at("2024-06-01"), 1, 0, 1),
    ]
    assert collect_tuples(store.read(records.THROUGHPUT)) == expected


def test_running_stream_commits_new_files_and_preserves_session_config(
    spark, store, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    job = records.topic_throughput(
        store, read_file_stream(spark, RECORDS, str(input_dir))
    )
    query = job.start(commit_interval=1, settings={"spark.sql.shuffle.partitions": "1"})
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == original_partitions
        for offset in (1, 2):
            make_df(spark, RECORDS, [record("sync", offset, "{}")]).write.mode(
                "append"
            ).parquet(str(input_dir))
            query.processAllAvailable()
            assert values(store.read(records.THROUGHPUT), "nr_records") == [offset]
    finally:
        query.stop()


def test_routing_uses_updated_keyword_list(workspace_with, feed):
    workspace = workspace_with()
    stream = feed(COMMENTS, partial(comments.route, workspace))
    stream.deliver(comment("a", "clima", likes=1))
    workspace_with(search_keywords=[{"keyword": "clima"}, {"keyword": "CLIMA!"}])
    stream.deliver(comment("a", "clima", likes=1), comment("b", "clima clima"))
    routed_comments = collect_tuples(
        workspace.store.read(comments.ROUTED_COMMENTS), "comment_id", "route"
    )
    assert routed_comments == [
        ("a", "liked"),
        ("a", "thumbnail"),
        ("b", "keyword"),
        ("b", "thumbnail"),
    ]


def test_streaming_labels_match_batch_labels(spark, workspace_with, feed):
    workspace = workspace_with(
        video_comments=TRAINING_COMMENTS, search_keywords=[{"keyword": "clima"}]
    )
    model = train_hate_speech(workspace, CUTOFF)
    # Synthetic test data; "grzk" is a placeholder for a slur.
    routed_comments = [
        comment("both", "clima grzk", likes=1),
        comment("liked", None, likes=1),
    ]
    stream = feed(COMMENTS, partial(comments.label, workspace))
    stream.deliver(routed_comments[0], comment("neither", "grzk"))
    stream.deliver(*routed_comments)

    batch_labels = collect_tuples(
        model.label(make_df(spark, COMMENTS, routed_comments)), "comment_id", "label"
    )
    streaming_labels = sorted(
        (payload["comment_id"], payload["label"])
        for payload in read_published_payloads(workspace.store, "comment_labels")
    )
    assert (
        streaming_labels
        == batch_labels
        == [("both", "hate speech"), ("liked", "neutral")]
    )


def test_unify_records_joins_streamed_labels_and_images(workspace_with, feed):
    workspace = workspace_with(
        video_comments=TRAINING_COMMENTS,
        videos=[{"video_id": "v1", "thumbnail": b"\x89PNG"}],
    )
    store = workspace.store
    train_hate_speech(workspace, CUTOFF)
    stream = feed(COMMENTS, partial(comments.illustrate, workspace))
    stream.deliver(
        comment("a", "nice", likes=1),
        comment("no_image", "nice", likes=1, video_id="v2"),
    )
    stream.deliver(comment("a", "nice", likes=1), comment("not_liked", "nice"))
    stream.make_job = partial(comments.label, workspace)
    stream.resume()

    assert collect_tuples(store.read(comments.STREAMED_THUMBNAILS)) == [
        ("v1", b"\x89PNG")
    ]
    assert len(read_published_payloads(store, "comment_images")) == 2
    published_records = [
        record(topic, offset, payload)
        for offset, (_, payload, topic) in enumerate(collect_tuples(store.read(OUTBOX)))
    ]
    unified_df = unify_records(
        store,
        make_df(
            store.spark,
            RECORDS,
            [*published_records, record("comment_images", 9, "{}")],
        ),
        "all",
    )
    assert collect_tuples(unified_df, "comment_date", "label", "image_bytes") == [
        (at("2024-06-01"), "neutral", 4)
    ]
    assert len(read_published_payloads(store, "unified_comments")) == 1
    assert values(store.read(REJECTED_RECORDS), "reject_reason") == ["no_uuid"]


def test_unify_joins_once_within_time_bound_and_evicts_expired_state(store, feed):
    def make_record(topic, uuid, event_time):
        return record(
            f"comment_{topic}",
            0,
            {"uuid": uuid, "label": event_time, "image_path": event_time},
            event_time,
        )

    stream = feed(RECORDS, lambda df: comments.unify(store, df, df))
    start = "2024-06-01 10:30"
    at_limit = "2024-06-01 11:30"
    past_limit = "2024-06-01 11:30:00.000001"
    stream.deliver(
        *(
            make_record("labels", uuid, start)
            for uuid in ("in_time", "in_time", "too_late")
        )
    )
    stream.deliver(
        make_record("images", "in_time", at_limit),
        make_record("images", "too_late", past_limit),
    )
    stream.deliver(
        make_record("labels", "in_time", "2024-06-09"),
        make_record("images", "in_time", "2024-06-09"),
    )

    assert collect_tuples(
        store.read(PAIRED_COMMENTS), "uuid", "label", "image_path"
    ) == [("in_time", start, at_limit)]
    assert len(read_published_payloads(store, "unified_comments")) == 1
    assert stream.query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_unify_joins_images_when_label_stream_lags_six_hours(spark, store, tmp_path):
    def append_records(topic, **times_by_uuid):
        rows = [
            record(f"comment_{topic}", 0, {"uuid": uuid}, f"2024-06-01 {time}")
            for uuid, time in times_by_uuid.items()
        ]
        make_df(spark, RECORDS, rows).write.parquet(
            str(tmp_path / topic), mode="append"
        )

    def run_and_count_state_rows():
        sources = (
            read_file_stream(spark, RECORDS, str(tmp_path / topic))
            for topic in ("labels", "images")
        )
        query = comments.unify(store, *sources).start(
            None, {"spark.sql.shuffle.partitions": "1"}
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    (tmp_path / "labels").mkdir()
    append_records("images", early="10:00", lonely="10:01", late="16:00")
    assert run_and_count_state_rows() == 6
    append_records("labels", early="10:05", late="16:05")
    append_records("images", later="22:00")
    assert run_and_count_state_rows() == 4
    assert values(store.read(PAIRED_COMMENTS), "uuid") == ["early", "late"]


def test_seen_offsets_are_stored_as_one_row_per_block(spark, store):
    def process_batch(offsets):
        with store.begin("batch") as run:
            batch_df = make_df(
                spark, RECORDS, [record("sync", offset, None) for offset in offsets]
            )
            return values(first_deliveries(run, batch_df, "test"), "record_offset")

    initial_offsets = [-1, *range(0, 40_000, 2)]
    assert process_batch(initial_offsets * 2) == initial_offsets
    assert process_batch([-1, 7, 32_767, 32_768, 2**62]) == [7, 32_767, 2**62]
    assert process_batch([6, 7, 2**62]) == []
    assert store.read(SEEN_OFFSETS.under("consumers/test")).count() == 4


def test_replay_preserves_event_time_order_and_splits_skewed_timestamp(
    spark, store, scratch, monkeypatch
):
    history_df = scratch.keep(
        spark.range(600).selectExpr(
            "id", "timestamp_seconds(greatest(id, 400)) AS time"
        )
    )
    monkeypatch.setattr(
        replay, "batch_bytes", lambda _: input_bytes(history_df) // 3 + 1
    )
    batches = []

    def make_job(df):
        return StreamJob(
            "test",
            store,
            df,
            lambda _, batch_df: batches.append(values(batch_df, "time")),
        )

    replay.replay(history_df, "time", make_job)
    assert [event_time for batch in batches for event_time in batch] == values(
        history_df, "time"
    )
    assert len(batches) == 3 and max(map(len, batches)) < 300

from __future__ import annotations

import random
from pathlib import Path

import pytest

from snowtrawl.jobs.compaction import compact
from snowtrawl.jobs.relay import relay_outbox
from snowtrawl.sources import store as store_module
from snowtrawl.sources.store import ConcurrentRunError, Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import (
    to_outbox_records,
    from_kafka_columns,
    to_kafka_columns,
)
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER, OUTBOX, RECORDS
from tests.support import (
    at,
    channel,
    collect_dicts,
    make_df,
    stopped_before_commit,
    collect_tuples,
    values,
)

LOG = Table("log", {"id": "bigint"})
STATE = Table("state", {"id": "bigint", "value": "string"}, key=("id",))


def test_appends_accumulate_until_overwrite(spark, store):
    store.write(LOG, spark.range(2), append=True)
    store.write(LOG, spark.range(1), append=True)
    assert values(store.read(LOG), "id") == [0, 0, 1]
    store.write(LOG, spark.range(5, 6))
    store.write(LOG, spark.range(1), append=True)
    assert values(store.read(LOG, base=spark.range(9, 10)), "id") == [0, 5]


def test_run_once_is_atomic_and_idempotent_across_restarts(spark, store):
    def write_outputs(run):
        run.append(LOG, spark.range(2))
        run.put_document("note", {"done": True})

    with stopped_before_commit("job"):
        store.run_once("job", write_outputs)
    assert store.read(LOG).isEmpty()
    assert store.read_document("note") is None

    store.run_once("job", write_outputs)
    store.run_once("job", write_outputs)
    assert values(store.read(LOG), "id") == [0, 1]
    assert store.read_document("note") == {"done": True}


def test_failed_write_aborts_entire_run(spark, store):
    with pytest.raises(Exception, match="made-up failure"), store.begin("job") as run:
        run.append(LOG, spark.range(2))
        run.append(
            STATE,
            spark.range(1).selectExpr(
                "id", "string(raise_error('made-up failure')) AS value"
            ),
        )
    assert store.read(LOG).isEmpty()


def test_commit_fails_after_concurrent_write(spark, store):
    with pytest.raises(ConcurrentRunError), store.begin("slow") as run:
        run.replace(LOG, spark.range(1))
        store.write(LOG, spark.range(7, 8))
    assert values(store.read(LOG), "id") == [7]


def test_store_accepts_uri_with_spaces_and_commas(spark, tmp_path):
    store = Store(spark, f"file://{tmp_path}/a store, spaced/")
    for topic in ("first", "second"):
        store.write(OUTBOX, to_outbox_records(spark.range(1), topic), append=True)
    assert values(store.read(OUTBOX), "topic") == ["first", "second"]


def test_rejects_path_traversal_in_run_name(store):
    with pytest.raises(ValueError, match="run name"):
        store.begin("../elsewhere")


def test_upserts_replace_rows_by_key_and_are_periodically_compacted(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_PENDING_UPSERTS", 3)
    base_df = make_df(spark, STATE, [(1, "base"), (2, "base")])
    expected = {1: "base", 2: "base"}
    for updates in ({1: "a", 3: "a"}, {}, {3: None}, {4: "d"}, {1: "e"}):
        with store.begin("upsert") as run:
            run.upsert(STATE, make_df(spark, STATE, list(updates.items())), base_df)
        expected |= updates
        assert collect_tuples(store.read(STATE, base_df)) == sorted(expected.items())
    assert len(store.parts(STATE)) == 2


def test_compaction_after_upsert_preserves_base_rows(spark, store):
    base_df = make_df(spark, STATE, [(1, "base")])
    for id in (2, 3):
        with store.begin("upsert") as run:
            run.upsert(STATE, make_df(spark, STATE, [(id, "new")]), base_df)
    compact(store, STATE)
    assert values(store.read(STATE, base_df), "id") == [1, 2, 3]


def test_frontier_defaults_to_empty_without_initial_state(spark, tmp_path):
    frontier_df = Workspace(spark, str(tmp_path), str(tmp_path / "store")).state(
        FRONTIER
    )
    assert frontier_df.columns == list(FRONTIER.columns)
    assert frontier_df.isEmpty()


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_text_formats_round_trip_losslessly(spark, store, file_format):
    fragments = [
        '"',
        ",",
        "\\",
        "\r",
        "\n",
        "\r\n",
        "\t",
        " ",
        "#",
        "'",
        "\0",
        "﻿",
        " ",
        "é́",
        "😀",
        "a",
    ]
    rng = random.Random(0)
    texts = [None, "", "null", "\\N", '""', "x" * 50_000, *fragments]
    texts += ["".join(rng.choices(fragments, k=rng.randint(2, 6))) for _ in range(2000)]
    rows = [
        (text, index, at("2024-03-31 01:02:03.000004"), text)
        for index, text in enumerate(texts)
    ]
    columns = {
        "first": "string",
        "place": "int",
        "moment": "timestamp",
        "last": "string",
    }
    table = Table("texts", columns, file_format=file_format)
    stored_rows = collect_tuples(store.write(table, make_df(spark, table, rows)))
    assert sorted(stored_rows, key=lambda row: row[1]) == rows


def test_read_fails_on_malformed_csv_record(spark, tmp_path):
    # The last record is intentionally malformed.
    Path(tmp_path / "part.csv").write_text("id\n1\nnot a number\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        Table("broken", {"id": "int"}, file_format="csv").load(
            spark, [str(tmp_path)]
        ).collect()


def test_relay_retries_failed_records_and_skips_sent_records(spark, store):
    def raise_connection_error(records_df):
        raise ConnectionError

    sent_records = []
    store.write(OUTBOX, to_outbox_records(spark.range(1), "first"), append=True)
    with pytest.raises(ConnectionError):
        relay_outbox(store, raise_connection_error)
    for topic in ("second", "third"):
        store.write(OUTBOX, to_outbox_records(spark.range(1), topic), append=True)
        relay_outbox(
            store,
            lambda records_df: sent_records.extend(
                collect_tuples(to_kafka_columns(records_df, "crawl."))
            ),
        )
    relay_outbox(store, raise_connection_error)
    assert sent_records == [
        (f"crawl.{topic}", None, '{"id":0}') for topic in ("first", "second", "third")
    ]


def test_from_kafka_columns_converts_to_records_schema(spark):
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp"
    records_df = from_kafka_columns(
        make_df(spark, schema, [(None, "é".encode(), "sync", 2, 7, at("2024-01-01"))])
    )
    assert dict(records_df.dtypes) == RECORDS.columns
    assert collect_dicts(records_df)[0]["payload"] == "é"

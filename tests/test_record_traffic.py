"""Check that full records, which are large, are rarely shuffled and are stored well compressed."""

from __future__ import annotations

from pathlib import Path

from snowtrawl.jobs.publishing import land_collected
from snowtrawl.lake.tables import Lake
from snowtrawl.streaming.offsets import first_deliveries
from snowtrawl.tables import OUTBOX, QUERY_LOG, RECORDS
from tests.support import count_jobs, make_df, get_max_shuffle_read, record, values


def test_batch_without_internal_duplicates_is_not_shuffled(spark, store):
    for offsets, new_offsets in (
        (range(500), range(500)),
        (range(400, 900), range(500, 900)),
    ):
        with store.begin("batch") as run, count_jobs(spark) as jobs:
            batch_df = make_df(
                spark,
                RECORDS,
                [record("sync", offset, {"nr": offset}) for offset in offsets],
            )
            assert values(
                first_deliveries(run, batch_df, "test"), "record_offset"
            ) == list(new_offsets)
        assert get_max_shuffle_read(spark, jobs) < 200


def test_outbox_and_topic_files_use_zstd_compression(spark, store):
    store.write(
        QUERY_LOG,
        make_df(spark, QUERY_LOG, [{"channel_id": id} for id in range(3)]),
        append=True,
    )
    land_collected(store)
    for subdir in (OUTBOX.name, "_topics"):
        assert {
            path.suffixes[-2]
            for path in Path(store.folder.path, subdir).rglob("part-*")
        } == {".zstd"}
    assert values(Lake(store).read("queries"), "channel_id") == [0, 1, 2]

from __future__ import annotations

import json
from collections import Counter
from functools import partial

import pytest

from snowtrawl.jobs import compaction
from snowtrawl.lake import findings
from snowtrawl.lake.census import compute_field_stats
from snowtrawl.lake.loading import (
    LAKE_REJECTS,
    get_record_outcomes,
    load_by_month,
    load_records,
)
from snowtrawl.lake.rewriting import count_file_schemas, rewrite_lake, rewrite_table
from snowtrawl.lake.routing import route_records
from snowtrawl.lake.tables import Lake
from snowtrawl.outputs import compact_by_name
from snowtrawl.queries.lake import (
    lake_evolve_table,
    lake_infer_schemas,
    lake_sink_job,
    lake_sql_preview,
)
from snowtrawl.streaming.comments import ROUTED_COMMENTS
from snowtrawl.streaming.messages import fan_out
from snowtrawl.streaming.records import lake_sink
from snowtrawl.tables import COMMENTS, MESSAGE_TABLES, MESSAGES, RECORDS
from tests.support import (
    NOW,
    StreamFeeder,
    channel,
    comment,
    count_jobs,
    collect_dicts,
    fetch,
    make_df,
    message,
    peer,
    record,
    collect_scan_metrics,
    stopped_before_commit,
    collect_tuples,
    values,
)


def load(store, *batches):
    """Load batches of payloads into table `t` and return its rows in offset order, without metadata columns."""
    for batch_id, payloads in enumerate(batches):
        rows = [
            record("sync", batch_id * 100 + i, {"table": "t"} | payload)
            for i, payload in enumerate(payloads)
        ]
        with store.begin("load") as run:
            load_records(run, make_df(store.spark, RECORDS, rows))
    return (
        Lake(store).read("t").orderBy("_record.record_offset").drop("_record", "table")
    )


def test_new_fields_are_null_in_old_rows_and_integers_widen(store):
    df = load(
        store,
        [{"n": 1, "author": {"name": "a"}, "tags": [], "later": None}],
        [
            {"n": 0.5, "author": {"verified": True}, "tags": [{"k": 1}], "later": 3},
            {"author": None},
        ],
    )
    assert dict(df.dtypes) == {
        "n": "double",
        "author": "struct<name:string,verified:boolean>",
        "tags": "array<struct<k:bigint>>",
        "later": "bigint",
    }
    assert collect_dicts(df) == [
        {
            "n": 1.0,
            "author": {"name": "a", "verified": None},
            "tags": [],
            "later": None,
        },
        {
            "n": 0.5,
            "author": {"name": None, "verified": True},
            "tags": [{"k": 1}],
            "later": 3,
        },
        {"n": None, "author": None, "tags": None, "later": None},
    ]


@pytest.mark.parametrize("batch_size", [1, 3])
def test_conflicting_types_fall_back_to_string_regardless_of_batch_size(
    store, batch_size
):
    payloads = [
        {"a": 30, "b": {"x y": 1}, "c": [1], "d": {}},
        {"a": "PT30S", "b": 5, "c": ["two"], "d": {"e": 1}},
        {"a": True, "b": [1], "c": [], "d": {"e": "f"}},
    ]
    df = load(
        store,
        *(payloads[start : start + batch_size] for start in range(0, 3, batch_size)),
    )
    assert collect_dicts(df) == [
        {"a": "30", "b": '{"x y":1}', "c": ["1"], "d": {"e": None}},
        {"a": "PT30S", "b": "5", "c": ["two"], "d": {"e": "1"}},
        {"a": "true", "b": "[1]", "c": [], "d": {"e": "f"}},
    ]
    typed_df = Lake(store).select(
        "t", number=("a", "bigint"), text=("d.e", "string"), absent=("z", "int")
    )
    assert collect_tuples(typed_df, "number", "text", "absent") == [
        (None, None, None),
        (None, "f", None),
        (30, None, None),
    ]


def test_integer_type_is_preserved_when_widened_column_becomes_mixed_type(store):
    assert values(load(store, [{"n": 3}, {"n": 2.5}], [{"n": "4"}]), "n") == [
        "2.5",
        "3",
        "4",
    ]
    assert values(Lake(store).select("t", n=("n", "bigint")), "n") == [None, None, 3]


def test_every_json_key_maps_to_a_distinct_column(store):
    keys = ["text", "Text", "a b", "a.b", "`", "", "_record", "${x}"]
    (row,) = collect_dicts(load(store, [{key: i for i, key in enumerate(keys)}]))
    assert sorted(row.values()) == list(range(len(keys)))


def test_raw_payload_is_retained_when_number_exceeds_double_precision(store):
    load(store, [{"n": 0.5}, {"n": 2**63 - 1}])
    assert values(Lake(store).read("t"), "_record.payload") == [
        None,
        json.dumps({"table": "t", "n": 2**63 - 1}),
    ]


def test_integers_in_double_column_retain_precision_and_type(store):
    df = load(store, [{"n": 2**53 + 1}], [{"n": 1.5}, {"n": 3.0}, {"n": 2**53 + 3}])
    assert dict(df.dtypes) == {"n": "double"}
    typed_df = Lake(store).select("t", whole=("n", "bigint"), any=("n", "double"))
    assert values(typed_df, "whole") == [None, None, 2**53 + 1, 2**53 + 3]
    assert values(typed_df, "any")[:2] == [1.5, 3.0]


def test_infers_types_for_new_and_deeply_nested_fields_after_wide_record(store):
    nested_payload = 7
    for _ in range(20):
        nested_payload = {"d": nested_payload}
    df = load(
        store,
        [{"wide": {f"user_{i}": i for i in range(1000)}}],
        [{"text": "later"} | nested_payload],
    )
    path = ".".join("d" * 20)
    assert collect_tuples(df, "wide.user_999", "text", path) == [
        (None, "later", 7),
        (999, None, None),
    ]
    assert values(Lake(store).select("t", text=("text", "string")), "text") == [
        None,
        "later",
    ]
    assert values(get_record_outcomes(store), "nr_fields") == [2, 3]


def nested(depth: int, leaf: str, opening: str = '{"d":', closing: str = "}") -> str:
    return opening * depth + leaf + closing * depth


def make_sync_record(
    offset: int, fields: str, date: str = "2024-06-01", table: str = "t"
) -> dict:
    return record("sync", offset, f'{{"table":"{table}",{fields}}}', date)


def load_texts(store, *batches: list[dict]) -> Lake:
    for rows in batches:
        with store.begin("load") as run:
            load_records(run, make_df(store.spark, RECORDS, rows))
    return Lake(store)


def test_values_beyond_spark_nesting_limit_survive_schema_evolution_and_rewrite(store):
    first_batch = [
        make_sync_record(1, f'"d":{nested(349, "7")},"a":{nested(350, "1", "[", "]")}'),
        make_sync_record(2, '"n":1'),
    ]
    second_batch = [
        make_sync_record(3, f'"d":{nested(150, '{"d":"text","e":true}')}'),
        make_sync_record(4, f'"z":{nested(511, "8")}'),
    ]
    fields = {
        "deepest": (".".join("d" * 350), "bigint"),
        "midway": (".".join("d" * 152), "string"),
        "abyss": (".".join("z" + "d" * 511), "bigint"),
        "n": ("n", "bigint"),
    }
    expected = [(1, 7, None, None, None), (2, None, None, None, 1)]
    assert (
        collect_tuples(
            load_texts(store, first_batch).select("t", **fields),
            "_record.record_offset",
            *fields,
        )
        == expected
    )

    load_texts(store, second_batch)
    rewrite_table(store, "t")
    expected += [(3, None, "text", None, None), (4, None, None, 8, None)]
    assert (
        collect_tuples(
            Lake(store).select("t", **fields), "_record.record_offset", *fields
        )
        == expected
    )
    assert values(Lake(store).read("t").filter("a IS NOT NULL"), "string(a)") == [
        nested(350, "1", "[", "]")
    ]


def test_field_stats_job_count_is_independent_of_nesting_depth(spark, scratch):
    def measure_jobs_and_depth(depth: int) -> tuple[int, int]:
        routed_df = route_records(
            make_df(
                spark, RECORDS, [make_sync_record(1, f'"d":{nested(depth - 1, "7")}')]
            )
        )
        with count_jobs(spark) as jobs:
            stats_df = compute_field_stats(routed_df, ["table_name"], scratch)
        return len(jobs), max(values(stats_df, "size(path)"))

    assert measure_jobs_and_depth(500) == (measure_jobs_and_depth(2)[0], 500)


def test_lake_queries_handle_deep_and_wide_records_alongside_regular_records(
    spark, workspace_with
):
    wide_fields = ",".join(f'"k{i}":{i}' for i in range(20_000))
    texts = [
        '"uuid":"a"',
        f'"uuid":"b","d":{nested(349, "7")}',
        f'{wide_fields},"uuid":"c","likes":3',
        '"text":"later"',
    ]
    dates = ["2024-01-01", "2024-02-01", "2024-02-02", "2024-03-01"]
    rows = [
        make_sync_record(offset, text, date, "video-comments")
        for offset, (text, date) in enumerate(zip(texts, dates))
    ]
    rows += [
        make_sync_record(offset, f'"d":{nested(depth, "1")}')
        for offset, depth in ((4, 997), (5, 100_000))
    ]
    landing_dir = workspace_with(topic_records=rows).landed.root

    outcomes = collect_tuples(
        lake_sink_job(spark, landing_dir), "record_offset", "nr_fields", "reject_reason"
    )
    assert outcomes[:4] == [(0, 2, None), (1, 3, None), (2, 20_003, None), (3, 2, None)]
    assert outcomes[4:] == [(4, None, "malformed"), (5, None, "malformed")]
    assert lake_infer_schemas(spark, landing_dir).count() == 4 + 350 + 20_000
    evolved_rows = collect_tuples(
        lake_evolve_table(spark, landing_dir), "record_offset", "uuid", "likes", "text"
    )
    assert evolved_rows == [
        (0, "a", None, None),
        (1, "b", None, None),
        (2, "c", 3, None),
        (3, None, None, "later"),
    ]


def test_paths_beyond_typed_path_limit_stay_readable_and_leave_capacity_for_new_fields(
    large_scale, store, monkeypatch
):
    monkeypatch.setattr(findings, "MAX_TYPED_PATHS", 12)
    wide_fields = {f"k{i:02}": i for i in range(30)}
    df = load(
        store,
        [{"z": 1}, {"z": 2}, {"z": "three", "a": {"x": "text"}} | wide_fields],
        [{"a": {"x": 5}, "new": 6}],
    )
    assert df.columns == ["z", "a", "k00", "k01", "k02", "new"]
    typed_df = Lake(store).select(
        "t",
        z=("z", "string"),
        k=("k29", "bigint"),
        x=("a.x", "string"),
        y=("a.x", "bigint"),
    )
    assert collect_tuples(typed_df.drop("_record"))[2:] == [
        (None, None, None, 5),
        ("three", 29, "text", None),
    ]
    assert values(get_record_outcomes(store), "nr_fields") == [2, 2, 3, 33]


def test_rewrite_merges_schema_generations_into_one_scan_with_file_skipping(
    spark, store
):
    def make_payload(month: int, index: int) -> dict:
        drifting_value = [index, index + 0.5, str(index)][month // 20]
        return {
            "table": "t",
            "id": index * 50 + month,
            "drifting": drifting_value,
            "more": {f"since_{month}": index},
        }

    history = [
        record(
            "sync",
            month * 200 + i,
            make_payload(month, i),
            f"{2020 + month // 12}-{month % 12 + 1:02}-01",
        )
        for month in range(50)
        for i in range(200)
    ]
    load_by_month(store, route_records(make_df(spark, RECORDS, history)))
    rows_before = collect_tuples(Lake(store).read("t"), "id", "to_json(struct(*))")
    rows_per_scan = collect_scan_metrics(
        Lake(store).read("t").filter("id = 5000"), "numOutputRows"
    )
    assert len(rows_per_scan) == 2 and sum(rows_per_scan) > len(history) / 2

    (report,) = rewrite_lake(
        store, target_bytes=50_000, cluster_by={"t": ["id", "absent"]}
    )
    assert (report.before.nr_generations, report.after.nr_generations) == (50, 1)
    assert 3 < report.after.nr_files < 20 and count_file_schemas(Lake(store), "t") == 1
    assert (
        collect_tuples(Lake(store).read("t"), "id", "to_json(struct(*))") == rows_before
    )
    (nr_rows_scanned,) = collect_scan_metrics(
        Lake(store).read("t").filter("id = 5000"), "numOutputRows"
    )
    assert nr_rows_scanned < 2 * len(history) / report.after.nr_files


def test_rewrite_is_atomic_idempotent_and_allows_later_appends(store, monkeypatch):
    rows_before = collect_dicts(
        load(store, [{"v": "b", "n": 1}], [{"v": "a", "n": "x", "tags": [1]}])
    )
    with stopped_before_commit("rewrite"):
        rewrite_table(store, "t", cluster_by=["v"])
    with monkeypatch.context() as patch, pytest.raises(compaction.CompactionError):
        original_save = type(COMMENTS).save
        patch.setattr(
            type(COMMENTS),
            "save",
            lambda table, df, path: original_save(table, df.limit(1), path),
        )
        rewrite_table(store, "t")
    assert (
        collect_dicts(load(store)) == rows_before
        and count_file_schemas(Lake(store), "t") == 2
    )

    report = rewrite_table(store, "t", cluster_by=["v", "n"])
    committed_runs = store.runs()
    assert (
        rewrite_table(store, "t", cluster_by=["v", "n"]).before == report.after
        and store.runs() == committed_runs
    )
    assert [row.v for row in Lake(store).read("t").collect()] == ["a", "b"]
    assert collect_tuples(
        load(store, [{"v": "c"}], [{"v": "d", "tags": ["y"]}]), "v", "tags"
    ) == [
        ("a", ["1"]),
        ("b", None),
        ("c", None),
        ("d", ["y"]),
    ]
    assert rewrite_table(store, "t", cluster_by=["v", "n"]).before.nr_generations == 2


def test_objects_with_dynamic_keys_can_be_stored_as_variants(spark, store):
    payload = {"table": "t", "stats": {"by_user": {"a": 1, "b": {"c": 2}}, "total": 3}}
    with store.begin("load") as run:
        load_records(
            run,
            make_df(spark, RECORDS, [record("sync", 0, payload)]),
            variant_paths=["stats.by_user"],
        )
    assert values(Lake(store).read("t"), "stats") == [
        {"by_user": '{"a":1,"b":{"c":2}}', "total": 3}
    ]


def test_sink_writes_exactly_once_across_restart_and_redelivery(spark, store, tmp_path):
    feeder = StreamFeeder(spark, tmp_path, RECORDS, partial(lake_sink, store))
    first_record = record("sync", 1, {"table": "007", "n": 1})
    # The second payload is intentionally malformed.
    feeder.deliver(
        first_record,
        record("sync", 2, '{"table": "007'),
        record("elsewhere", 3, {"table": "other"}),
    )
    with stopped_before_commit("lake-sink-1"):
        feeder.deliver(
            first_record,
            record("sync", 4, {"table": "007", "n": "x"}),
            record("sync", 5, {"table": "../up"}),
        )
    assert values(Lake(store).read("007"), "n") == [1]

    feeder.resume()
    assert Lake(store).table_names() == ["007"]
    assert values(Lake(store).read("007"), "n") == ["1", "x"]
    rejected_rows = collect_tuples(store.read(LAKE_REJECTS), "reject_reason", "payload")
    assert rejected_rows == [
        ("bad_table", '{"table": "../up"}'),
        ("malformed", '{"table": "007'),
    ]


@pytest.mark.parametrize("nr_rows", [3, 30])
def test_preview_returns_up_to_ten_stored_rows(spark, workspace_with, nr_rows):
    landing_zone = workspace_with(
        video_comments=[comment(f"c{i // 2}", None) for i in range(nr_rows)]
    ).landed
    preview = collect_tuples(lake_sql_preview(spark, landing_zone.root))
    assert len(preview) == min(nr_rows, 10)
    assert Counter(preview) <= Counter(collect_tuples(landing_zone.read(COMMENTS)))


@pytest.fixture
def small_files(spark, store):
    for text in ("a", None, "a"):
        store.write(
            COMMENTS,
            make_df(spark, COMMENTS, [comment("c", text)] * 4).repartition(2),
            append=True,
        )
    return collect_tuples(store.read(COMMENTS))


def test_compaction_preserves_rows_and_reduces_file_count(store, small_files):
    usage_before = store.usage(COMMENTS)
    with stopped_before_commit("compact"):
        compaction.compact(store, COMMENTS)
    assert store.usage(COMMENTS) == usage_before

    report = compaction.compact(
        store, COMMENTS, target_bytes=usage_before.nr_bytes // 2 + 1
    )
    assert (report.files_before, report.bytes_before) == usage_before
    assert report.files_after <= 2 < report.files_before
    assert collect_tuples(store.read(COMMENTS)) == small_files
    assert compaction.compact(store, COMMENTS).files_after == 1
    committed_runs = store.runs()
    compaction.compact(store, COMMENTS)
    assert store.runs() == committed_runs


def test_compaction_keeps_original_table_on_row_mismatch(
    store, small_files, monkeypatch
):
    original_save = type(COMMENTS).save
    monkeypatch.setattr(
        type(COMMENTS),
        "save",
        lambda table, df, path: original_save(table, df.fillna(""), path),
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(store, COMMENTS)
    assert collect_tuples(store.read(COMMENTS)) == small_files


def test_lake_tables_are_compacted_by_name(store):
    rows_before = collect_dicts(load(store, [{"a": 1}, {"a": [1]}], [{"a": 2}]))
    (report,) = compact_by_name(store, "t")
    assert report.files_after == 1 < report.files_before
    assert collect_dicts(load(store)) == rows_before
    with pytest.raises(ValueError, match="no table"):
        compact_by_name(store, "missing")


def test_compaction_preserves_undeclared_columns_and_rejects_type_conflicts(
    spark, store, small_files
):
    extended_df = make_df(spark, COMMENTS, [comment("d", "b")]).selectExpr(
        "*", "5 AS extra"
    )
    store.write(COMMENTS.extended(extra="int"), extended_df, append=True)
    compaction.compact(store, COMMENTS)
    assert values(store.read(COMMENTS.extended(extra="int")), "extra") == [None] * len(
        small_files
    ) + [5]

    store.write(COMMENTS.extended(extra="string"), extended_df, append=True)
    with pytest.raises(compaction.CompactionError, match="one schema"):
        compaction.compact(store, COMMENTS)


def test_partitioned_table_is_compacted_to_one_file_per_partition(spark, store):
    df = make_df(
        spark,
        ROUTED_COMMENTS,
        [comment("c", "a", route=route) for route in ("liked", "keyword")],
    )
    for _ in range(3):
        store.write(ROUTED_COMMENTS, df, append=True)
    rows_before = collect_tuples(store.read(ROUTED_COMMENTS))
    assert compaction.compact(store, ROUTED_COMMENTS).files_after == 2
    assert collect_tuples(store.read(ROUTED_COMMENTS)) == rows_before
    assert (
        compaction.compact(store, ROUTED_COMMENTS).files_before == 2
        and len(store.runs()) == 4
    )

"""Test data builders and helpers for inspecting results. All example data is synthetic."""

from __future__ import annotations

import heapq
import hmac
import json
import os
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowtrawl import tables
from snowtrawl.sources.files import Folder
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import Table
from snowtrawl.streaming.job import StreamJob, read_file_stream

# Dummy key for tests; not a real secret.
HMAC_KEY = "made-up-key"

LANDED_TABLES = (
    tables.KEYWORDS,
    tables.DIRECTORY,
    tables.FRONTIER,
    tables.QUEUE,
    tables.FORWARD_EDGES,
    tables.URL_EDGES,
    tables.FETCHES,
    tables.MEMBERS,
    tables.MESSAGES,
    tables.RECORDS,
    tables.VIDEOS,
    tables.COMMENTS,
)


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


NOW = at("2025-01-01")


def expected_pseudonym(value: object, key: str = HMAC_KEY) -> str:
    return hmac.new(key.encode(), str(value).encode(), "sha256").hexdigest()


def channel(id: int, **fields) -> dict:
    return {"id": id, "access_hash": id * 10, **fields}


def peer(id: int, **fields) -> dict:
    return {
        "id": id,
        "access_hash": id * 10,
        "status": "ok",
        "peer_type": "channel",
        **fields,
    }


def message(
    channel_id: int,
    id: int,
    date: str = "2024-06-01",
    origin: int | None = None,
    **fields,
) -> dict:
    header = {
        "channel_id": channel_id,
        "id": id,
        "message_date": at(date),
        "fetched_at": at(date),
    }
    return {
        **header,
        "is_service": False,
        "fwd_from": origin and {"channel_id": origin},
        **fields,
    }


def fetch(
    channel_id: int,
    date: str = "2024-06-01",
    recommends: tuple[int, ...] = (),
    **fields,
) -> dict:
    channel_chat = {
        "id": channel_id,
        "username": f"chan_{channel_id}",
        "created_at": at("2024-01-01"),
    }
    return {
        "channel_id": channel_id,
        "fetched_at": at(date),
        "data_owner": "owner",
        "status": "ok",
        "chats": [channel_chat],
        "recommended": [
            {"id": target_id, "access_hash": target_id * 10} for target_id in recommends
        ],
        **fields,
    }


def record(
    topic: str, offset: int, payload: dict | str | None, date: str = "2024-06-01"
) -> dict:
    text = json.dumps(payload) if isinstance(payload, dict) else payload
    return {
        "topic": topic,
        "partition_nr": 0,
        "record_offset": offset,
        "record_ts": at(date),
        "payload": text,
    }


def comment(
    comment_id: str, text: str | None, date: str = "2024-06-01", **fields
) -> dict:
    timestamps = {"fetched_at": at(date), "comment_date": at(date)}
    return {
        "comment_id": comment_id,
        "video_id": "v1",
        "text": text,
        **timestamps,
        **fields,
    }


# Synthetic hand-labelled comments; "grzk" is a placeholder for a slur.
TRAINING_COMMENTS = [
    *(
        comment(f"h{i}", f"you grzk {i}", hate_label=True, video_id="old")
        for i in range(10)
    ),
    *(
        comment(f"n{i}", f"you nice {i}", hate_label=False, video_id="old")
        for i in range(30)
    ),
]
CUTOFF = at("2024-09-01")


@cache
def _ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(ddl))


def make_df(
    spark: SparkSession, table: Table | str, rows: list[dict] | list[tuple]
) -> DataFrame:
    """Create a DataFrame using a table's schema or a DDL string. Omitted columns are null."""
    return spark.createDataFrame(_make_arrow_table(table, rows))


def _make_arrow_table(table: Table | str, rows: list[dict] | list[tuple]) -> pa.Table:
    schema = _ddl_to_arrow_schema(table if isinstance(table, str) else table.ddl)
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(row_dicts, schema)


def write_landed(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> str:
    assert set(rows_by_table) <= {table.name for table in LANDED_TABLES}
    folder.mkdir(exist_ok=True)
    for table in LANDED_TABLES:
        pq.write_table(
            _make_arrow_table(table, rows_by_table.get(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    return str(folder)


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *expressions: str) -> list[tuple]:
    """Collect all columns, or the given SQL expressions, as tuples sorted with nulls first."""
    selected_df = df.selectExpr(*expressions) if expressions else df
    rows = zip(*(column.to_pylist() for column in selected_df.toArrow().columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def values(df: DataFrame, expression: str) -> list:
    return [value for (value,) in collect_tuples(df, expression)]


def read_published_payloads(store: Store, topic: str) -> list[dict]:
    return [
        json.loads(payload)
        for payload in values(
            store.read(tables.OUTBOX).where(f"topic = '{topic}'"), "payload"
        )
    ]


def run_duckdb(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL on a folder of landed tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in LANDED_TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
            )
        return connection.sql(statement).to_arrow_table()


def dijkstra(
    distances: dict[int, int | None], edges: list[tuple]
) -> dict[int, int | None]:
    """Compute shortest distances from the initial `distances` over (source, target, weight) edges.

    Only vertices in `distances` are visited.
    """
    adjacency = defaultdict(list)
    shortest_distances = {}
    for source, target, weight in edges:
        if target in distances:
            adjacency[source].append((target, weight))
    heap = sorted(
        (distance, id) for id, distance in distances.items() if distance is not None
    )
    while heap:
        distance, id = heapq.heappop(heap)
        if id not in shortest_distances:
            shortest_distances[id] = distance
            for target, weight in adjacency[id]:
                heapq.heappush(heap, (distance + weight, target))
    return {id: shortest_distances.get(id) for id in distances}


@contextmanager
def stopped_before_commit(run_name: str) -> Iterator[None]:
    """Inject a failure after a run writes its output but before it commits, and assert that the block raises."""
    original_create = Folder.create

    def create_or_fail(folder: Folder, name: str, text: str = "") -> None:
        if name.startswith("_runs/") and f".{run_name}" in name:
            raise InterruptedError("stopped by the test")
        original_create(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "create", create_or_fail)
        yield


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill the files so that reads fail, preserving their size and modification time."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in files}
    assert originals

    def overwrite_files(zero_fill: bool) -> None:
        for path, (content, mtime_ns) in originals.items():
            path.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(path, ns=(mtime_ns, mtime_ns))

    overwrite_files(zero_fill=True)
    try:
        yield
    finally:
        overwrite_files(zero_fill=False)


@contextmanager
def count_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the IDs of the Spark jobs run in the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_max_shuffle_read(spark: SparkSession, job_ids: Iterable[int]) -> int:
    """Return the maximum number of shuffle records read by any task in the given completed jobs."""
    tracker = spark.sparkContext.statusTracker()
    status_store = spark.sparkContext._jsc.sc().statusStore()
    task_lists = (
        status_store.taskList(stage_id, 0, 1000)
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    )
    tasks = (
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    )
    return max(
        task.taskMetrics().get().shuffleReadMetrics().recordsRead() for task in tasks
    )


def collect_scan_metrics(df: DataFrame, metric: str) -> list[int]:
    """Execute the DataFrame and return the given metric for each file scan. The plan must have no shuffles."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return [
        leaves.apply(i).metrics().apply(metric).value() for i in range(leaves.size())
    ]


class StreamFeeder:
    """Feed rows to a streaming job, restarting the job for each input batch."""

    def __init__(
        self,
        spark: SparkSession,
        folder: Path,
        table: Table,
        make_job: Callable[..., StreamJob],
    ):
        self.spark = spark
        self.inbox = folder / "inbox"
        self.table = table
        self.make_job = make_job
        self.inbox.mkdir()

    def deliver(self, *rows: dict) -> None:
        pq.write_table(
            _make_arrow_table(self.table, list(rows)),
            self.inbox / f"{uuid.uuid4().hex}.parquet",
        )
        self.resume()

    def resume(self) -> None:
        job = self.make_job(read_file_stream(self.spark, self.table, str(self.inbox)))
        self.query = job.start(None, {"spark.sql.shuffle.partitions": "2"})
        self.query.awaitTermination()

"""Job output storage with atomic commits.

Each run attempt writes standard Spark output to its own directories and commits by creating an
empty marker file. Readers skip directories that have no commit marker::

    <root>/_runs/00000007.collect-20250101.3fa85f64
    <root>/channels_to_query/run_id=00000007.collect-20250101.3fa85f64.all/   full snapshot
    <root>/query_log/run_id=00000007.collect-20250101.3fa85f64.add/           delta (appended rows)

This keeps messages, edges, events and cursors consistent no matter where a job is interrupted.
Files in a store are never overwritten or deleted. A store supports one writer at a time.
"""

from __future__ import annotations

import json
import logging
import re
import uuid
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.versions import keep_latest, upsert_rows
from snowtrawl.session import configure
from snowtrawl.sources.files import Folder, DiskUsage
from snowtrawl.sources.table import Table

logger = logging.getLogger(__name__)

_MARKERS = "_runs"
# A run records its sequence number here before committing. Unlike the commit marker, this file has a predictable name.
_NUMBERS = "_run_numbers"
_RUN_COLUMN = "run_id"
_WHOLE, _ADDED, _DOCUMENT = "all", "add", "json"
_RUN_NAME = re.compile(r"[A-Za-z0-9_-]+")

MAX_PENDING_UPSERTS = 24
# Deltas up to this total size are cheap to merge on read, no matter how small the table is.
MIN_OUTGROWN_BYTES = 1024 * 1024
PARALLEL_WRITES = 8


class ConcurrentRunError(RuntimeError):
    """Raised when another run committed after this one started, so this run read stale state."""


def _build_entry_path(table_name: str, run_id: str, kind: str) -> str:
    return f"{table_name}/{_RUN_COLUMN}={run_id}.{kind}"


def _parse_run_id(entry: str) -> str:
    return entry.rpartition("=")[2].rpartition(".")[0]


def _parse_run_name(run_id: str) -> str:
    return run_id.split(".")[1]


class Store:
    """Tables and small JSON documents written under ``root`` by committed runs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self._listed_runs: tuple[str, ...] | None = None

    def runs(self) -> tuple[str, ...]:
        """Return committed run ids, oldest first. The listing is cached until another writer is detected."""
        if self._listed_runs is None or self.folder.exists(
            f"{_NUMBERS}/{len(self._listed_runs) + 1}"
        ):
            self._listed_runs = tuple(
                name for name in self.folder.names(_MARKERS) if not name.startswith(".")
            )
        return self._listed_runs

    def has_run(self, name: str) -> bool:
        """Return whether a run with this name has been committed."""
        return any(_parse_run_name(run_id) == name for run_id in self.runs())

    def begin(self, name: str) -> Run:
        """Start a run attempt, to be used as a context manager."""
        if not _RUN_NAME.fullmatch(name):
            raise ValueError(
                f"a run name may hold letters, digits, '_' and '-', not {name!r}"
            )
        return Run(self, name, len(self.runs()) + 1)

    def run_once(self, name: str, job_fn: Callable[[Run], None]) -> None:
        """Call ``job_fn`` and commit its output as the named run, unless that run is already committed."""
        if self.has_run(name):
            logger.info("run %s has finished before and is skipped", name)
            return
        with self.begin(name) as run:
            job_fn(run)

    def write(self, table: Table, rows: DataFrame, append: bool = False) -> DataFrame:
        """Replace or append to a table in a dedicated run, and read back the written rows."""
        with self.begin("write") as run:
            (run.append if append else run.replace)(table, rows)
            return run.written(table)

    def read(self, table: Table, base: DataFrame | None = None) -> DataFrame:
        """Read the table's current rows, using ``base`` as the snapshot until a run has written one.

        In a keyed table, a row from a later run replaces the earlier row with the same key.
        """
        return self._stacked(table, self.parts(table), base)

    def read_run(self, table: Table, name: str) -> DataFrame:
        """Read the rows that the named run wrote to a table."""
        return self.load(table, self._finished(table.name, name))

    def read_document(self, name: str, run_name: str | None = None) -> Any:
        """Return the latest version of a JSON document, optionally filtered by run name, or ``None`` if absent."""
        versions = self._finished(name, run_name)
        return json.loads(self.folder.read(versions[-1])) if versions else None

    def parts(self, table: Table) -> list[str]:
        """List the table's current directories: its latest full snapshot and all subsequent deltas."""
        entries = self._finished(table.name)
        snapshot_indices = [
            index for index, entry in enumerate(entries) if entry.endswith(_WHOLE)
        ]
        return entries[max(snapshot_indices, default=0) :]

    def additions(self, table: Table, after: str | None) -> list[str]:
        """List the delta directories appended after the given one, including any that have since been compacted."""
        return [
            entry
            for entry in self._finished(table.name)
            if entry.endswith(_ADDED) and entry > (after or "")
        ]

    def usage(self, table: Table) -> DiskUsage:
        """Return the count and total size of the table's current data files."""
        usages = [self.folder.usage(part) for part in self.parts(table)]
        return DiskUsage(
            sum(usage.nr_files for usage in usages),
            sum(usage.nr_bytes for usage in usages),
        )

    def is_outgrown(self, table: Table) -> bool:
        """Return whether the deltas merged on every read are large enough to require compaction.

        Their total size must exceed both half the size of the first part and ``MIN_OUTGROWN_BYTES``.
        """
        parts = self.parts(table)
        if len(parts) < 2:
            return False
        base_size, *delta_sizes = (self.folder.usage(part).nr_bytes for part in parts)
        return sum(delta_sizes) > max(base_size / 2, MIN_OUTGROWN_BYTES)

    def load(self, table: Table, parts: list[str]) -> DataFrame:
        """Read the given directories of a table."""
        if not parts:
            return table.empty(self.spark)
        paths = [f"{self.folder.path}/{part}" for part in parts]
        needs_dedup = bool(table.key) and len(parts) > 1
        if not (table.partition_by or needs_dedup):
            return table.load(self.spark, paths, recursiveFileLookup="true")
        df = table.load(self.spark, paths, basePath=f"{self.folder.path}/{table.name}")
        if needs_dedup:
            df = keep_latest(df, table.key, [_RUN_COLUMN])
        return df.drop(_RUN_COLUMN)

    def _stacked(
        self, table: Table, parts: list[str], base: DataFrame | None
    ) -> DataFrame:
        if parts and parts[0].endswith(_WHOLE):
            base = self.load(table, parts[:1])
            parts = parts[1:]
        if not parts:
            return table.empty(self.spark) if base is None else base
        deltas = self.load(table, parts)
        if base is None:
            return deltas
        return (
            upsert_rows(base, deltas, table.key)
            if table.key
            else base.unionByName(deltas)
        )

    def _commit(self, run_id: str, number: int) -> None:
        committed_runs = self.runs()
        if len(committed_runs) != number - 1:
            raise ConcurrentRunError(f"{self.folder.path} changed during run {run_id}")
        if not self.folder.exists(f"{_NUMBERS}/{number}"):
            self.folder.create(f"{_NUMBERS}/{number}")
        self.folder.create(f"{_MARKERS}/{run_id}")
        self._listed_runs = (*committed_runs, run_id)

    def _finished(self, table_name: str, run_name: str | None = None) -> list[str]:
        names = self.folder.names(table_name)
        run_ids = (
            {
                run_id
                for run_id in self.runs()
                if run_name in (None, _parse_run_name(run_id))
            }
            if names
            else set()
        )
        return [
            f"{table_name}/{name}" for name in names if _parse_run_id(name) in run_ids
        ]


class _PendingWrite(NamedTuple):
    table: Table
    entry: str
    done: Future


class Run:
    """A single run attempt, whose writes execute concurrently and are committed atomically.

    Exiting the ``with`` block commits, unless the block raised or a write failed. The intermediate
    tables in ``scratch``, which may contain personal data, are always removed.
    """

    def __init__(self, store: Store, name: str, number: int):
        self.store = store
        self.number = number
        self.scratch = ScratchDir(store.spark, name)
        self._id = f"{number:08d}.{name}.{uuid.uuid4().hex[:8]}"
        self._pool = ThreadPoolExecutor(PARALLEL_WRITES)
        self._writes: dict[str, _PendingWrite] = {}

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append rows to a table asynchronously."""
        self._start_write(table, rows, _ADDED)

    def append_and_count(self, table: Table, rows: DataFrame) -> int:
        """Append rows, wait for the write and return the row count."""
        observation = Observation()
        self.append(table, rows.observe(observation, expr("count(*) AS nr_rows")))
        self._wait_for(table.name)
        return observation.get["nr_rows"]

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Write a new full snapshot of a table asynchronously."""
        self._start_write(table, rows, _WHOLE)

    def upsert(
        self, table: Table, rows: DataFrame, base: DataFrame | None = None
    ) -> None:
        """Upsert rows by key, writing only a delta unless a rewrite is due or the existing deltas are too large."""
        if self.is_rewrite_due(
            table, has_base=base is not None
        ) or self.store.is_outgrown(table):
            self.replace(
                table,
                upsert_rows(
                    self.store.read(table, base), table.conform(rows), table.key
                ),
            )
        else:
            self.append(table, rows)

    def is_rewrite_due(self, table: Table, has_base: bool) -> bool:
        """Return whether a keyed table should be written as a full snapshot instead of a delta.

        Tables are compacted periodically to keep reads cheap. The first write on top of an external
        base is also a full snapshot, so that the store holds every row from then on.
        """
        nr_parts = len(self.store.parts(table))
        return nr_parts >= MAX_PENDING_UPSERTS or (has_base and not nr_parts)

    def put_document(self, name: str, document: Any) -> None:
        """Write a new version of a small JSON document."""
        self.store.folder.create(
            _build_entry_path(name, self._id, _DOCUMENT), json.dumps(document)
        )

    def written(self, table: Table) -> DataFrame:
        """Wait for this run's write to a table and read it back."""
        entry = self._wait_for(table.name)
        return self.store.load(self._writes[table.name].table, [entry])

    def current(self, table: Table) -> DataFrame:
        """Wait for this run's write to a table, if any, and read the table including those uncommitted changes."""
        staged_parts = (
            [self._wait_for(table.name)] if table.name in self._writes else []
        )
        is_snapshot = staged_parts and staged_parts[0].endswith(_WHOLE)
        return self.store._stacked(
            table,
            staged_parts if is_snapshot else self.store.parts(table) + staged_parts,
            None,
        )

    def usage(self, table: Table) -> DiskUsage:
        """Wait for this run's write to a table and return the disk usage of the written files."""
        return self.store.folder.usage(self._wait_for(table.name))

    def wait(self) -> None:
        """Wait for all pending writes to complete."""
        for table_name in self._writes:
            self._wait_for(table_name)

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self._pool.shutdown(cancel_futures=exc_value is not None)
        self.scratch.remove()
        if exc_value is not None:
            return
        self.wait()
        self.store._commit(self._id, self.number)
        logger.info(
            "committed run %s with %s", self._id, ", ".join(self._writes) or "no tables"
        )

    def _start_write(self, table: Table, rows: DataFrame, kind: str) -> None:
        if table.name in self._writes:
            raise ValueError(f"this run has already written {table.name}")
        entry = _build_entry_path(table.name, self._id, kind)
        save = inheritable_thread_target(self.store.spark)(table.save)
        future = self._pool.submit(
            save, table.conform(rows), f"{self.store.folder.path}/{entry}"
        )
        self._writes[table.name] = _PendingWrite(
            table.declared_like(rows), entry, future
        )

    def _wait_for(self, table_name: str) -> str:
        pending_write = self._writes[table_name]
        pending_write.done.result()
        return pending_write.entry

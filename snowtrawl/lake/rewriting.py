"""Compact a lake table into a few large files with a single schema, clustering rows for lookups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column
from pyspark.sql.functions import col

from snowtrawl.jobs.compaction import TARGET_FILE_BYTES, CompactionError, fingerprint
from snowtrawl.lake.schema import RECORD_COLUMN, Field
from snowtrawl.lake.tables import Lake, resolve_field_path
from snowtrawl.operators.records import RECORD_KEY
from snowtrawl.sources.store import Store

REPORTS_DOCUMENT = "lake_rewrites"


@dataclass(frozen=True)
class FileLayout:
    """Statistics for a table's current data files."""

    nr_files: int
    nr_bytes: int
    nr_generations: int

    @classmethod
    def of(cls, lake: Lake, name: str) -> FileLayout:
        usages = [lake.store.usage(table) for table in lake.generations(name)]
        return cls(
            sum(usage.nr_files for usage in usages),
            sum(usage.nr_bytes for usage in usages),
            len(usages),
        )

    def files_needed(self, target_bytes: int) -> int:
        return max(1, math.ceil(self.nr_bytes / target_bytes))


@dataclass(frozen=True)
class RewriteReport:
    table_name: str
    before: FileLayout
    after: FileLayout


def rewrite_lake(
    store: Store,
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: Sequence[str] | Mapping[str, Sequence[str]] = (),
) -> list[RewriteReport]:
    """Apply ``rewrite_table`` to every table, committing each separately.

    Args:
        cluster_by: Dotted JSON paths, either shared by all tables or keyed by table name.
    """
    table_names = Lake(store).table_names()
    paths_by_table = (
        cluster_by
        if isinstance(cluster_by, Mapping)
        else dict.fromkeys(table_names, cluster_by)
    )
    return [
        rewrite_table(store, name, target_bytes, paths_by_table.get(name, ()))
        for name in table_names
    ]


def rewrite_table(
    store: Store,
    name: str,
    target_bytes: int = TARGET_FILE_BYTES,
    cluster_by: Sequence[str] = (),
) -> RewriteReport:
    """Compact all generations of a table into files of about ``target_bytes`` using its current schema.

    Rows are sorted by the ``cluster_by`` paths present in the table, then by record key. Each file thus
    covers a narrow range, which enables data skipping on file statistics, while skewed values can still
    span multiple files. Readers see the old files until the new ones have been read back and validated,
    and sinks can keep appending afterwards. A table already compacted with these settings is skipped.
    The report is also stored as the document ``lake_rewrites/<table>``.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    lake = Lake(store)
    if name not in lake.table_names():
        raise ValueError(f"{store.folder.path} has no table {name!r}")
    entry = lake.entry(name)
    table = lake.generations(name)[-1]
    keys = _cluster_keys(lake.schema(name), cluster_by)
    settings = {"cluster_by": list(keys), "target_bytes": target_bytes}
    new_entry = replace(
        entry, first_live=len(entry.generations) - 1, rewritten_with=settings
    )
    sort_cols = [*keys.values(), *(col(RECORD_COLUMN)[column] for column in RECORD_KEY)]
    report = RewriteReport(name, *[FileLayout.of(lake, name)] * 2)
    is_compacted = new_entry == entry and len(store.parts(table)) == 1
    while not is_compacted:
        df = Lake(store).read(name, plain=False)
        nr_files = report.after.files_needed(target_bytes)
        with store.begin("rewrite") as run:
            run.replace(
                table,
                df.repartitionByRange(nr_files, *sort_cols).sortWithinPartitions(
                    *sort_cols
                ),
            )
            if fingerprint(df) != fingerprint(run.written(table)):
                raise CompactionError(
                    f"the rewritten rows of {name} differ from the stored ones"
                )
            report = replace(
                report, after=FileLayout(*run.usage(table), nr_generations=1)
            )
            lake.put_entry(run, name, new_entry)
            run.put_document(f"{REPORTS_DOCUMENT}/{name}", asdict(report))
        # Small files are mostly footer overhead, so their total size can greatly overestimate the compacted size.
        is_compacted = report.after.nr_files <= 2 * report.after.files_needed(
            target_bytes
        )
    return report


def count_file_schemas(lake: Lake, name: str) -> int:
    """Count the distinct Parquet schemas in a table's current files. Files from the same write share a schema."""
    store = lake.store
    folders = (
        f"{store.folder.path}/{part}"
        for table in lake.generations(name)
        for part in store.parts(table)
    )
    return len(
        {
            store.spark.read.parquet(folder)._jdf.schema().catalogString()
            for folder in folders
        }
    )


def _cluster_keys(schema: Field, paths: Sequence[str]) -> dict[str, Column]:
    resolved = {path: resolve_field_path(schema, path) for path in paths}
    return {
        path: col(column).cast(field.ddl(plain=True))
        for path, (field, column, unresolved) in resolved.items()
        if not unresolved
    }

"""Compact the small files left in a table by frequent commits into fewer, larger files."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr
from pyspark.sql.types import AtomicType, VariantType

from snowtrawl.functions.columns import quoted, sql_type
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import Table

TARGET_FILE_BYTES = 128 * 1024 * 1024


class CompactionError(RuntimeError):
    """Raised when compaction cannot preserve a table's rows; the original table is left unchanged."""


@dataclass(frozen=True)
class CompactionReport:
    """A table's data file count and size before and after compaction."""

    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def compact(
    store: Store, table: Table, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionReport:
    """Rewrite a table into at most ``ceil(bytes / target_bytes)`` files with the same rows.

    A partitioned table may need one extra file per additional partition. Columns present in the files
    but missing from the declared schema are preserved. Readers see the old files until the new ones
    have been read back and validated. Tables already within the file limit are skipped. The report is
    also stored in the ``compactions/<table>`` document.
    """
    if target_bytes <= 0:
        raise ValueError("the target file size must be positive")
    usage_before = store.usage(table)
    nr_files = max(1, math.ceil(usage_before.nr_bytes / target_bytes))
    nr_partitions = (
        store.read(table).select(*table.partition_by).distinct().count()
        if table.partition_by
        else 1
    )
    if usage_before.nr_files <= nr_files + max(nr_partitions - 1, 0):
        return CompactionReport(*usage_before, *usage_before)

    with store.begin("compact") as run:
        table = _with_merged_schema(store, table)
        source_df = store.read(table)
        run.replace(
            table, _repartition_for_write(source_df, nr_files, table.partition_by)
        )
        if fingerprint(source_df) != fingerprint(run.written(table)):
            raise CompactionError(
                f"the rewritten rows of {table.name} differ from the stored ones"
            )
        report = CompactionReport(*usage_before, *run.usage(table))
        run.put_document(f"compactions/{table.name}", asdict(report))
    return report


def _with_merged_schema(store: Store, table: Table) -> Table:
    """Return the table extended with the merged schema of its Parquet files, including struct fields."""
    if table.file_format != "parquet":
        return table
    reader = store.spark.read.options(mergeSchema=True, recursiveFileLookup=True)
    try:
        schema = reader.parquet(
            *(f"{store.folder.path}/{part}" for part in store.parts(table))
        ).schema
    except Py4JJavaError as error:
        raise CompactionError(
            f"the files of {table.name} cannot be read under one schema"
        ) from error
    return replace(
        table,
        columns={
            **table.columns,
            **{field.name: sql_type(field.dataType) for field in schema},
        },
    )


def _repartition_for_write(
    df: DataFrame, nr_files: int, partition_by: Sequence[str]
) -> DataFrame:
    if partition_by:
        # Range partitioning co-locates each partition's rows; the row hash splits large partitions across tasks.
        return df.repartitionByRange(nr_files, *partition_by, expr(_row_hash(df)))
    # Coalescing avoids a shuffle, but leaves cores idle when there are few output files.
    uses_all_cores = nr_files >= df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(nr_files) if uses_all_cores else df.repartition(nr_files)


def fingerprint(df: DataFrame) -> Row:
    """Return the row count and an order-independent checksum sensitive to duplicates and null positions."""
    checksum = f"sum(CAST({_row_hash(df)} AS decimal(38, 0)))"
    return df.selectExpr("count(*) AS nr_rows", f"{checksum} AS checksum").first()


def _row_hash(df: DataFrame) -> str:
    hash_inputs = []
    for field in df.schema:
        name = quoted(field.name)
        data_type = field.dataType
        is_hashable = isinstance(data_type, AtomicType) and not isinstance(
            data_type, VariantType
        )
        hash_inputs += [f"{name} IS NULL", name if is_hashable else f"string({name})"]
    return f"xxhash64({', '.join(hash_inputs)})"

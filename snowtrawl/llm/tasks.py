"""Helpers for running NumPy code in Spark tasks on size-bounded Arrow batches."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snowtrawl.llm.arrays import slice_by_size
from snowtrawl.plans.shipping import ship_library
from snowtrawl.plans.sizes import input_bytes

Columns = Mapping[str, Any]
Batches = Iterator[pa.RecordBatch]

# Size limits for the batches a task receives and the slices it processes. Only a single oversized text exceeds them.
BATCH_BYTES = 4 << 20
SLICE_BYTES = 1 << 20

_MIN_TASK_BYTES = 2 << 20


def slice_by_bytes(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split rows into consecutive slices of about ``max_bytes`` of text each."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate consecutive batches until they reach ``min_bytes``, for steps that benefit from larger batches."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= min_bytes:
            combined = pa.concat_batches(buffer)
            buffer = []
            buffered_bytes = 0
            yield combined
    if buffer:
        yield pa.concat_batches(buffer)


def make_arrow_udf(
    spark: SparkSession,
    kernel: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one struct per row with the given DDL ``schema``.

    Args:
        kernel: Takes one Arrow array per UDF argument, the first of which must be string or binary, and
            returns an array of the same length for each output field.
    """
    _prepare_session(spark)
    return_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(return_type)

    def evaluate(*columns: pa.Array) -> pa.Array:
        results = (
            kernel(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic, or Spark would re-evaluate it for each filter on its result.
    return arrow_udf(evaluate, return_type).asNondeterministic()


def map_partitions(
    rows: DataFrame, kernel: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Stream each partition through a generator that yields batches with the given DDL ``schema``."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        return (_to_record_batch(result, arrow_schema) for result in kernel(batches))

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to one batch with the given DDL ``schema``. The caller must bound the group size."""
    _prepare_session(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        return pa.Table.from_batches(
            [
                _to_record_batch(
                    kernel(pa.concat_batches(group.to_batches())), arrow_schema
                )
            ]
        )

    return rows.groupBy(*group_cols).applyInArrow(process_group, schema)


def sum_vectors(
    rows: DataFrame, kernel: Callable[[Batches], Iterator[np.ndarray]], size: int
) -> np.ndarray:
    """Sum the vectors that ``kernel`` yields across all partitions.

    Each task computes a partial sum and Spark aggregates them, so at most ``size`` values reach the driver.
    """

    def sum_partition(batches: Batches) -> Iterator[Columns]:
        total = np.zeros(size)
        for vector in kernel(batches):
            total += vector
        indices = np.flatnonzero(total)
        yield {"place": indices, "value": total[indices]}

    partial_sums = map_partitions(rows, sum_partition, "place int, value double")
    sums = partial_sums.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(sums["place"].to_numpy(), sums["value"].to_numpy(), size).astype(
        np.float64
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Evenly repartition an input of up to a few megabytes per core, regardless of its file layout.

    Larger inputs are returned without a shuffle.
    """
    num_partitions = max(1, math.ceil(input_bytes(rows) / _MIN_TASK_BYTES))
    return (
        rows.repartition(num_partitions)
        if num_partitions <= rows.sparkSession.sparkContext.defaultParallelism
        else rows
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch({name: columns[name] for name in schema.names}).cast(schema)


def _prepare_session(spark: SparkSession) -> None:
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    ship_library(spark)

"""Deduplicate redelivered broker records, however late, using offset bitmaps instead of per-record keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from snowtrawl.functions.columns import exprs
from snowtrawl.operators.records import deduplicate_records
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table

# Each row is a bitmap of 32,768 consecutive offsets in a topic partition.
SEEN_OFFSETS = Table(
    "seen_offsets",
    {"topic": "string", "partition_nr": "int", "block": "bigint", "seen": "binary"},
    key=("topic", "partition_nr", "block"),
)

_BLOCK_EXPR = "shiftright(record_offset, 15)"
_BIT_EXPR = "int(record_offset & 32767)"
_IS_SEEN_EXPR = f"getbit(int(conv(hex(substring(seen, {_BIT_EXPR} DIV 8 + 1, 1)), 16, 10)), {_BIT_EXPR} % 8) = 1"


def first_deliveries(run: Run, batch: DataFrame, consumer: str) -> DataFrame:
    """Return the batch's distinct records that the consumer has not seen. They are marked seen when the run commits.

    Duplicates within a batch are detected from offsets alone, so payloads are shuffled only if there are any.
    """
    state_table = SEEN_OFFSETS.under(f"consumers/{consumer}")
    key_columns = list(SEEN_OFFSETS.key)
    records = batch.withColumn("block", expr(_BLOCK_EXPR))
    block_stats = run.scratch.keep(
        records.groupBy(*key_columns).agg(
            *exprs(
                f"bitmap_construct_agg({_BIT_EXPR}) AS seen", "count(*) AS nr_records"
            )
        )
    )
    batch_bitmaps = block_stats.drop("nr_records")
    is_distinct = block_stats.filter("nr_records > bitmap_count(seen)").isEmpty()
    stored_bitmaps = run.store.read(state_table)
    grouped = batch_bitmaps.union(
        stored_bitmaps.join(batch_bitmaps, key_columns, "left_semi")
    ).groupBy(*key_columns)
    run.upsert(state_table, grouped.agg(expr("bitmap_or_agg(seen) AS seen")))
    unseen = (
        records.join(stored_bitmaps, key_columns, "left")
        .filter(f"seen IS NULL OR NOT {_IS_SEEN_EXPR}")
        .select(*batch.columns)
    )
    return unseen if is_distinct else deduplicate_records(unseen)

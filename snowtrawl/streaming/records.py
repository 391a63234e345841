"""Streaming jobs for broker records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snowtrawl.functions.json import with_parsed_json
from snowtrawl.lake.loading import load_records
from snowtrawl.lake.routing import ROUTE_FIELD
from snowtrawl.operators.records import RECORD_KEY
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import LAKE_TOPICS, filter_by_topics
from snowtrawl.streaming.job import COMMIT_INTERVAL_SECONDS, StreamJob
from snowtrawl.streaming.offsets import first_deliveries

THROUGHPUT = Table(
    "topic_throughput",
    {
        "topic": "string",
        "window_start": "timestamp",
        "nr_records": "bigint",
        "payload_bytes": "bigint",
        "nr_malformed": "bigint",
    },
    key=("topic", "window_start"),
)


def lake_sink(
    store: Store,
    records: DataFrame,
    topics: Sequence[str] = LAKE_TOPICS,
    route_field: str = ROUTE_FIELD,
    variant_paths: Sequence[str] = (),
    name: str = "lake-sink",
) -> StreamJob:
    """Load each record from the given topics exactly once into the lake table that it specifies.

    Args:
        variant_paths: See ``load_records``.
        name: Distinguishes sinks that write to the same store from different sources.
    """

    def write_batch(run: Run, batch: DataFrame) -> None:
        load_records(
            run, first_deliveries(run, batch, name), route_field, variant_paths
        )

    return StreamJob(name, store, filter_by_topics(records, *topics), write_batch)


def topic_throughput(
    store: Store, records: DataFrame, window_seconds: int = COMMIT_INTERVAL_SECONDS
) -> StreamJob:
    """Track record counts, payload bytes and malformed payload counts per topic and time window.

    Each batch is merged into the stored totals, so records that arrive days late still count in the correct window.
    """
    key_columns = list(THROUGHPUT.key)
    metric_columns = [name for name in THROUGHPUT.columns if name not in THROUGHPUT.key]

    def sum_metrics(df: DataFrame) -> DataFrame:
        return df.groupBy(*key_columns).agg(
            *(F.sum(name).alias(name) for name in metric_columns)
        )

    def write_batch(run: Run, batch: DataFrame) -> None:
        record_metrics = with_parsed_json(batch).selectExpr(
            *RECORD_KEY,
            f"window(record_ts, '{window_seconds} seconds').start AS window_start",
            "1L AS nr_records",
            "coalesce(octet_length(payload), 0) AS payload_bytes",
            "int(document IS NULL) AS nr_malformed",
        )
        batch_totals = sum_metrics(first_deliveries(run, record_metrics, "throughput"))
        run.upsert(
            THROUGHPUT,
            sum_metrics(
                batch_totals.union(
                    store.read(THROUGHPUT).join(batch_totals, key_columns, "left_semi")
                )
            ),
        )

    return StreamJob("throughput", store, records, write_batch)

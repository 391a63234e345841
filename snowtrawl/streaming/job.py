"""Exactly-once streaming output: each micro-batch is committed as one run in the store."""

from __future__ import annotations

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from snowtrawl.session import get_shuffle_partitions, temporary_settings
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import Table

COMMIT_INTERVAL_SECONDS = 300
BATCH_BYTES_PER_PARTITION = 128 * 1024 * 1024

# Use RocksDB because state buffered while waiting for a lagging stream may exceed the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_START_LOCK = threading.Lock()


def batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch, so that backlogs are processed incrementally."""
    return BATCH_BYTES_PER_PARTITION * get_shuffle_partitions(spark)


def read_file_stream(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Stream Parquet files from a directory, oldest first, using the table's declared schema."""
    return (
        spark.readStream.schema(table.ddl)
        .option("maxBytesPerTrigger", batch_bytes(spark))
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that writes each of its micro-batches.

    Attributes:
        name: Identifies the job's checkpoint and runs within the store.
    """

    name: str
    store: Store
    rows: DataFrame
    write_batch: Callable[[Run, DataFrame], None]
    output_mode: str = "append"

    def start(
        self,
        commit_interval: int | None = COMMIT_INTERVAL_SECONDS,
        settings: Mapping[str, str] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job.

        Args:
            commit_interval: Seconds between micro-batches. If ``None``, the job processes all
                available data and then stops.
            settings: SQL settings for this stream only.
        """
        trigger = {"availableNow": True}
        if commit_interval is not None:
            trigger = {"processingTime": f"{commit_interval} seconds"}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .option(
                "checkpointLocation",
                f"{self.store.folder.path}/_checkpoints/{self.name}",
            )
            .trigger(**trigger)
            .foreachBatch(self.commit_batch)
        )
        # A streaming query copies the session's settings on start, so they can be restored immediately.
        with _START_LOCK, temporary_settings(
            self.store.spark, {**STATE_SETTINGS, **(settings or {})}
        ):
            return writer.start()

    def commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Commit a micro-batch, unless Spark is replaying an already committed batch after a restart."""
        run_name = f"{self.name}-{batch_id}"
        if self.store.has_run(run_name):
            # The output already exists, but Spark's state advances only if the batch is computed.
            batch.write.format("noop").mode("append").save()
        else:
            with self.store.begin(run_name) as run:
                self.write_batch(run, batch)

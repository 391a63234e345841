"""Backfill a streaming job's output by replaying landed tables through it."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, xxhash64

from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.plans.sizes import input_bytes
from snowtrawl.session import get_shuffle_partitions
from snowtrawl.sources.files import Folder
from snowtrawl.streaming.job import StreamJob, batch_bytes

# Each state partition is a separate database with its own checkpoint files, and adaptive query execution
# does not coalesce them. Small inputs therefore use fewer partitions than the session's shuffle setting.
MIN_BYTES_PER_STATE_PARTITION = 1024 * 1024


def replay(
    history: DataFrame, time_column: str, make_job: Callable[[DataFrame], StreamJob]
) -> None:
    """Replay all rows of a stored table unchanged and in time order, split into periods of equal row count.

    Uses enough periods for each to fit in a micro-batch, with a minimum of two. The job stops
    after each period and resumes from its checkpoint for the next.
    """
    replay_multi_source([history], time_column, make_job)


def replay_multi_source(
    histories: Sequence[DataFrame], time_column: str, make_job: Callable[..., StreamJob]
) -> None:
    """Like ``replay``, for a job with one source per table. Each table has its own period boundaries."""
    spark = histories[0].sparkSession
    total_bytes = sum(map(input_bytes, histories))
    nr_partitions = min(
        total_bytes // MIN_BYTES_PER_STATE_PARTITION + 1, get_shuffle_partitions(spark)
    )
    nr_periods = max(2, math.ceil(total_bytes / batch_bytes(spark)))
    with ScratchDir(spark, "replay") as scratch:
        sources = [
            _ReplaySource(Folder(spark, f"{scratch.path}/{i}"), history)
            for i, history in enumerate(histories)
        ]
        for source in sources:
            source.stage(time_column, nr_periods, nr_partitions)
        for period in range(nr_periods):
            job = make_job(*(source.deliver(period) for source in sources))
            job.start(
                None, {"spark.sql.shuffle.partitions": str(nr_partitions)}
            ).awaitTermination()


class _ReplaySource:
    """A file source that stages a table once, partitioned by period, then moves each period to its input directory."""

    def __init__(self, folder: Folder, history: DataFrame):
        self._folder, self._history = folder, history
        folder.create("inbox/_created")

    def stage(self, time_column: str, nr_periods: int, files_per_period: int) -> None:
        # Use the row hash as a tiebreaker so that rows with the same timestamp can be split across periods.
        range_keys = time_column, xxhash64(*self._history.columns)
        partitioned = self._history.repartitionByRange(
            nr_periods * files_per_period, *range_keys
        )
        with_period = partitioned.withColumn(
            "_period", expr(f"spark_partition_id() DIV {files_per_period}")
        )
        with_period.write.partitionBy("_period").parquet(f"{self._folder.path}/staged")

    def deliver(self, period: int) -> DataFrame:
        """Move a staged period to the input directory and return a stream of all periods delivered so far."""
        if self._folder.exists(f"staged/_period={period}"):
            self._folder.move(f"staged/_period={period}", f"inbox/{period}")
        reader = self._history.sparkSession.readStream.schema(self._history.schema)
        return reader.parquet(f"{self._folder.path}/inbox", recursiveFileLookup=True)

"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, survives executor loss and, unlike ``checkpoint()``, gives the
optimiser accurate size statistics, so later joins broadcast it only if it really is small.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession

from snowtrawl.functions.columns import exprs
from snowtrawl.plans.sizes import TINY_BYTES, is_tiny
from snowtrawl.session import temporary_settings
from snowtrawl.sources.files import Folder
from snowtrawl.sources.table import Table

_PROCESS_FOLDER = f"snowtrawl-{uuid.uuid4().hex}"


def scratch_root(spark: SparkSession) -> str:
    """The folder in ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root and context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return (root or Path(tempfile.gettempdir()).as_uri()).rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in this process's scratch directory, which is deleted on exit."""
    process_dir = Folder(spark, f"{scratch_root(spark)}/{_PROCESS_FOLDER}")
    path = process_dir.hadoop_path()
    process_dir.file_system.mkdirs(path)
    process_dir.file_system.deleteOnExit(path)
    return f"{process_dir.path}/{label}-{uuid.uuid4().hex}"


class ScratchDir:
    """A temporary directory for intermediate tables. When used as a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.path = scratch_path(spark, label)

    def keep(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Materialise ``df`` to Parquet and return a DataFrame that reads it back."""
        table = Table(
            uuid.uuid4().hex, partition_by=tuple(partition_by), compression=compression
        )
        path = f"{self.path}/{table.name}"
        table.save(df, path)
        return self.spark.read.schema(df.schema).parquet(path)

    def measure(
        self, df: DataFrame, *aggregates: str
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Materialise ``df`` with ``keep`` and evaluate named SQL aggregates in the same pass."""
        observation = Observation()
        materialised = self.keep(df.observe(observation, *exprs(*aggregates)))
        return materialised, observation.get

    def count(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Materialise ``df`` with ``keep`` and count its rows in the same pass."""
        materialised, metrics = self.measure(df, "count(*) AS nr_rows")
        return materialised, metrics["nr_rows"]

    def read_all(self, like: DataFrame) -> DataFrame:
        """Read all tables materialised so far as one DataFrame. Each must have the schema of ``like``."""
        reader = self.spark.read.schema(like.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.path)

    def remove(self) -> None:
        """Delete the uniquely named directory that this instance created."""
        folder = Folder(self.spark, self.path)
        folder.file_system.delete(folder.hadoop_path(), True)

    def __enter__(self) -> ScratchDir:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        self.remove()


class _LoopScratchDir(ScratchDir):
    def keep(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        materialised = super().keep(df, partition_by, compression)
        return (
            materialised.coalesce(1).hint("merge")
            if is_tiny(materialised)
            else materialised
        )


@contextmanager
def loop_scratch(spark: SparkSession, label: str) -> Iterator[ScratchDir]:
    """Yield a scratch directory for iterative algorithms that coalesces tiny tables to a single partition.

    Iterations over such tables need no exchange. Otherwise each shuffle and broadcast of a few hundred rows
    would launch a separate Spark job.
    """
    # Spark estimates a join's size as the product of its input sizes, and would otherwise repartition the result.
    settings = {"spark.sql.maxSinglePartitionBytes": str(TINY_BYTES**3)}
    with temporary_settings(spark, settings), _LoopScratchDir(spark, label) as scratch:
        yield scratch


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Materialise ``df`` to a table that lasts until the process exits, for results that are read later."""
    return ScratchDir(df.sparkSession, label).keep(df)

"""Read-only access to landing zone tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.session import configure
from snowtrawl.sources.files import Folder
from snowtrawl.sources.table import Table


class Landed:
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = configure(spark)
        self.root = str(root).rstrip("/")

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        return Folder(self.spark, self.root).exists(f"{table.name}.parquet")

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema."""
        return self.read_laid_out(table).select(*table.columns or "*")

    def read_laid_out(self, table: Table, files: Sequence[str] = ()) -> DataFrame:
        """Read a table, or a subset of its files, including any discovered partition columns."""
        if files:
            return table.load(self.spark, files, basePath=self.path(table))
        return table.load(self.spark, [self.path(table)])

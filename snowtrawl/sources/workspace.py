"""Input and output locations for a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.plans.scratch import scratch_path
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.store import Store
from snowtrawl.sources.table import Table


class Workspace:
    """A read-only landing zone for input and a store for all job output."""

    def __init__(self, spark: SparkSession, landed_root: str, store_root: str):
        self.spark = spark
        self.landed = Landed(spark, landed_root)
        self.store = Store(spark, store_root)

    @classmethod
    def trial(cls, spark: SparkSession, landed_root: str) -> Workspace:
        """Create a workspace with a new, empty store in the cluster's checkpoint directory."""
        return cls(spark, landed_root, scratch_path(spark, "store"))

    def initial_state(self, table: Table) -> DataFrame:
        """Read a state table from the landing zone, or return an empty DataFrame if the crawl has no initial state."""
        return (
            self.landed.read(table)
            if self.landed.has(table)
            else table.empty(self.spark)
        )

    def state(self, table: Table) -> DataFrame:
        """Read a state table as of the last committed run."""
        return self.store.read(table, self.initial_state(table))

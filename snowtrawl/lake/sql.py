"""Ad hoc SQL for analysts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.functions.columns import quoted


def run_sql(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Register ``tables`` as temp views and run a SQL statement. Hyphenated names need backticks in the statement."""
    for name, df in tables.items():
        df.createOrReplaceTempView(quoted(name))
    return spark.sql(statement)


def preview_statement(name: str, nr_rows: int = 10) -> str:
    """Return a query that selects up to ``nr_rows`` rows from a table."""
    return f"SELECT * FROM {quoted(name)} LIMIT {nr_rows}"

"""Route records to their target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, when

from snowtrawl.functions.json import json_field, with_parsed_json

ROUTE_FIELD = "table"

# Table names become folder names, so restrict them to prevent path traversal.
_TABLE_NAME_PATTERN = r"\A[a-z0-9][a-z0-9_-]{0,127}\z"


def route_records(records: DataFrame, route_field: str = ROUTE_FIELD) -> DataFrame:
    """Add the parsed ``document`` and ``table_name`` (the lowercased route field), or a ``reject_reason``."""
    table_name = lower(json_field(route_field, "string"))
    return (
        with_parsed_json(records)
        .withColumn(
            "table_name", when(table_name.rlike(_TABLE_NAME_PATTERN), table_name)
        )
        .selectExpr(
            "*",
            """CASE WHEN document IS NULL THEN 'malformed'
                    WHEN table_name IS NULL THEN 'bad_table' END AS reject_reason""",
        )
    )

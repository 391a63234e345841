"""Load batches of broker records into the lake."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, size

from snowtrawl.functions.columns import union_all
from snowtrawl.functions.time import calendar_month
from snowtrawl.lake.census import compute_field_stats
from snowtrawl.lake.routing import ROUTE_FIELD, route_records
from snowtrawl.lake.schema import RECORD_COLUMN
from snowtrawl.lake.tables import Lake
from snowtrawl.operators.records import RECORD_KEY
from snowtrawl.plans.scratch import ScratchDir
from snowtrawl.sources.store import Run, Store
from snowtrawl.sources.table import DOCUMENT_CODEC, Table
from snowtrawl.tables import REJECTED_RECORDS

FIELD_STATS = Table(
    "lake_field_census",
    {
        "table_name": "string",
        "path": "array<string>",
        "kind": "string",
        "nr_values": "bigint",
    },
)
LAKE_REJECTS = Table("lake_rejects", REJECTED_RECORDS.columns)


def load_records(
    run: Run,
    records: DataFrame,
    route_field: str = ROUTE_FIELD,
    variant_paths: Sequence[str] = (),
) -> None:
    """Append already deduplicated records to their target tables and quarantine invalid ones.

    The batch is parsed once and staged partitioned by table, so each table reads only its own partition.

    Args:
        variant_paths: Dotted paths of objects with dynamic keys. Each is stored in a single
            variant column instead of being expanded into typed columns.
    """
    routed = run.scratch.keep(
        route_records(records, route_field), ["table_name"], DOCUMENT_CODEC
    )
    run.append(LAKE_REJECTS, routed.filter("table_name IS NULL"))
    accepted = routed.filter("table_name IS NOT NULL")
    field_stats = compute_field_stats(accepted, ["table_name"], run.scratch)
    run.append(FIELD_STATS, field_stats)
    for segments in (path.split(".") for path in variant_paths):
        is_descendant = F.slice("path", 1, len(segments)).eqNullSafe(lit(segments)) & (
            size("path") > len(segments)
        )
        field_stats = field_stats.filter(~is_descendant)
    Lake(run.store).append(run, accepted, field_stats)


def load_by_month(store: Store, routed: DataFrame) -> None:
    """Backfill already deduplicated and routed records with one run per month, oldest first.

    Field statistics are computed for all months in one pass, but each append sees only its own month's
    fields. Months that are already loaded are skipped.
    """
    with ScratchDir(store.spark, "months") as scratch:
        accepted = routed.filter("table_name IS NOT NULL").withColumn(
            "month", calendar_month("record_ts")
        )
        history = scratch.keep(accepted, partition_by=["month"])
        field_stats = compute_field_stats(history, ["table_name", "month"], scratch)
        for (month,) in sorted(field_stats.select("month").distinct().collect()):
            name, month_filter = f"lake-{month:%Y-%m}", f"month = DATE '{month}'"
            if not store.has_run(name):
                with store.begin(name) as run:
                    Lake(store).append(
                        run,
                        history.filter(month_filter),
                        field_stats.filter(month_filter),
                    )


def get_record_outcomes(store: Store) -> DataFrame:
    """Return each record's target table and populated field count, or its reject reason."""
    lake = Lake(store)
    outcomes = [
        store.read(LAKE_REJECTS).selectExpr(
            *RECORD_KEY,
            "string(NULL) AS table_name",
            "reject_reason",
            "int(NULL) AS nr_fields",
        )
    ]
    for name in lake.table_names():
        df = lake.select(
            name,
            lit(name).alias("table_name"),
            lake.filled_fields(name).alias("nr_fields"),
        )
        outcomes.append(
            df.select(
                *(f"{RECORD_COLUMN}.{column}" for column in RECORD_KEY),
                "table_name",
                "nr_fields",
            )
        )
    return union_all(*outcomes)

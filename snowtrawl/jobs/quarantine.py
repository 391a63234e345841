"""Quarantine invalid broker records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from snowtrawl.operators.records import RECORD_KEY, deduplicate_records
from snowtrawl.sources.store import Run
from snowtrawl.tables import REJECTED_RECORDS


def quarantine(run: Run, records: DataFrame) -> None:
    """Store records that have a ``reject_reason``, including their payload and skipping duplicates."""
    rejected = records.filter("reject_reason IS NOT NULL").select(
        *REJECTED_RECORDS.columns
    )
    new_rejects = deduplicate_records(rejected).join(
        run.store.read(REJECTED_RECORDS), list(RECORD_KEY), "left_anti"
    )
    run.append(REJECTED_RECORDS, new_rejects)

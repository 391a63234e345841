"""Deduplicate streamed fetches, regardless of how late or how often duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from snowtrawl.plans.pruning import build_day_range_filter
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table


def deduplicate_fetches(
    run: Run, batch: DataFrame, key_columns: Sequence[str], consumer: str
) -> DataFrame:
    """Return the batch's distinct rows that the consumer has not seen. They are marked seen when the run commits.

    A stateful ``dropDuplicates`` would shuffle all duplicates of a row to one task. Here each task deduplicates
    locally first. The key includes ``fetched_at``, so stored keys are read only for the dates in the batch.
    The result is backed by the run's scratch directory.
    """
    state_table = Table(
        f"consumers/{consumer}/seen_fetches", dict(batch.select(*key_columns).dtypes)
    )
    deduplicated, metrics = run.scratch.measure(
        batch.dropDuplicates([*key_columns]),
        "collect_set(unix_date(date(fetched_at))) AS days",
    )
    seen_keys = run.store.read(state_table)
    if run.store.parts(state_table):
        deduplicated = run.scratch.keep(
            deduplicated.join(
                seen_keys.filter(build_day_range_filter("fetched_at", metrics["days"])),
                [*key_columns],
                "left_anti",
            )
        )
    if run.is_rewrite_due(state_table, has_base=False):
        all_keys = seen_keys.unionByName(deduplicated.select(*key_columns))
        run.replace(
            state_table,
            all_keys.repartitionByRange(
                "fetched_at", *key_columns
            ).sortWithinPartitions("fetched_at"),
        )
    else:
        run.append(state_table, deduplicated)
    return deduplicated.select(*batch.columns)

"""Relay outbox records to a broker."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from snowtrawl.functions.columns import with_exprs
from snowtrawl.sources.store import Store
from snowtrawl.tables import OUTBOX, RECORDS

# The run ID is the topic partition. The offset packs the file number (high bits) and the row index (low bits).
_FILE_NUMBER_SQL = (
    r"bigint(regexp_extract(_metadata.file_name, r'^part-(\d+)-.*c(\d+)\.', {}))"
)
_POSITION_EXPRS = {
    "partition_nr": r"int(regexp_extract(_metadata.file_path, r'.*/run_id=(\d+)'))",
    "record_offset": f"shiftleft({_FILE_NUMBER_SQL.format(1)} * 1000 + {_FILE_NUMBER_SQL.format(2)}, 32) + _metadata.row_index",
    "record_ts": "_metadata.file_modification_time",
}


def relay_outbox(
    store: Store, send: Callable[[DataFrame], None], name: str = "relay"
) -> None:
    """Call ``send`` with the records published since the named relay's last checkpoint.

    Delivery is at-least-once, because the checkpoint is saved after sending. A redelivered
    record keeps its partition and offset, since both are derived from its storage location.
    """
    pending_parts = store.additions(
        OUTBOX, after=store.read_document(f"{name}_progress")
    )
    if pending_parts:
        send(
            RECORDS.conform(
                with_exprs(store.load(OUTBOX, pending_parts), **_POSITION_EXPRS)
            )
        )
        with store.begin(name) as run:
            run.put_document(f"{name}_progress", pending_parts[-1])

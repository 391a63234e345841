"""Requeue channels whose messages are stale."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from snowtrawl.functions.time import run_name
from snowtrawl.operators.scheduling import REQUERY_AFTER, enqueue, is_stale
from snowtrawl.sources.store import Run
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER, QUEUE

UPDATED_QUEUE = QUEUE.extended(newly_queued="boolean")


def schedule_requeries(
    workspace: Workspace, as_of: datetime, max_age: timedelta = REQUERY_AFTER
) -> DataFrame:
    """Enqueue stale channels and return the queue with new entries flagged as ``newly_queued``."""

    def enqueue_stale_channels(run: Run) -> None:
        stale_channels = workspace.state(FRONTIER).filter(is_stale(as_of, max_age))
        run.replace(UPDATED_QUEUE, enqueue(workspace.state(QUEUE), stale_channels))

    name = run_name("schedule", as_of)
    workspace.store.run_once(name, enqueue_stale_channels)
    return workspace.store.read_run(UPDATED_QUEUE, name)

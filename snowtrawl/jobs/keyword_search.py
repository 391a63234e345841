"""Find core channels by keyword, add them to the frontier and emit discovery events for profiling."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from snowtrawl.functions.time import run_name
from snowtrawl.operators.keywords import validate_keywords, seed_channels
from snowtrawl.sources.store import Run
from snowtrawl.sources.table import Table
from snowtrawl.sources.topics import DISCOVERY_TOPIC, to_outbox_records
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import DIRECTORY, FRONTIER, KEYWORDS, OUTBOX

SEEDS = Table(
    "seed_channels",
    {
        "id": "bigint",
        "access_hash": "bigint",
        "search_keyword": "string",
        "search_topic": "string",
        "language_code": "string",
        "search_date": "timestamp",
        "data_owner": "string",
        "distance_from_core": "int",
        "query_id": "string",
        "producer": "string",
    },
)
REJECTED_KEYWORDS = Table(
    "rejected_keywords", {**KEYWORDS.columns, "reject_reason": "string"}
)


def search_keywords(workspace: Workspace, owner: str, as_of: datetime) -> DataFrame:
    """Search for all keywords in one batch and return the channels added by this run.

    Existing channels are left unchanged. Invalid keyword rows are stored separately with a reject reason.
    """

    def search(run: Run) -> None:
        valid_df, rejected_df = validate_keywords(workspace.landed.read(KEYWORDS))
        run.replace(REJECTED_KEYWORDS, rejected_df)
        frontier_df = workspace.state(FRONTIER)
        directory_df = workspace.landed.read(DIRECTORY)
        run.append(
            SEEDS, seed_channels(valid_df, directory_df, frontier_df, owner, as_of)
        )
        seeds_df = run.written(SEEDS)
        run.upsert(FRONTIER, seeds_df, base=workspace.initial_state(FRONTIER))
        run.append(OUTBOX, to_outbox_records(seeds_df, DISCOVERY_TOPIC))

    name = run_name("search", as_of)
    workspace.store.run_once(name, search)
    return workspace.store.read_run(SEEDS, name)

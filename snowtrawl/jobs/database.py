"""Import and export crawl state between a relational database and files."""

from __future__ import annotations

from collections.abc import Mapping

from snowtrawl.sources.jdbc import DatabaseTable
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FORWARD_EDGES, FRONTIER, KEYWORDS, QUEUE, URL_EDGES

STATE_TABLES = (KEYWORDS, FRONTIER, QUEUE, FORWARD_EDGES, URL_EDGES)


def import_state(
    landed: Landed, url: str, properties: Mapping[str, str] | None = None
) -> None:
    """Import a crawl's keywords, frontier, queue and edges from a database into the landing zone."""
    if existing_tables := [table.name for table in STATE_TABLES if landed.has(table)]:
        raise FileExistsError(
            f"{landed.root} already holds {', '.join(existing_tables)}"
        )
    for table in STATE_TABLES:
        table.save(
            DatabaseTable(landed.spark, url, table, properties).read(),
            landed.path(table),
        )


def export_frontier(
    workspace: Workspace, url: str, properties: Mapping[str, str] | None = None
) -> None:
    """Insert missing channels into the database's frontier table, creating the table if needed."""
    db_table = DatabaseTable(workspace.spark, url, FRONTIER, properties)
    db_table.create()
    db_table.append_new(workspace.state(FRONTIER))

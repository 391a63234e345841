"""Shared inputs for the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.operators.edges import extract_message_targets
from snowtrawl.operators.incremental import unread_messages
from snowtrawl.operators.messages import latest_messages
from snowtrawl.plans.scratch import scratch_path
from snowtrawl.queries.settings import EXAMPLE_KEY
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FRONTIER, MESSAGES


def create_example_vault(spark: SparkSession) -> Vault:
    """Create an empty pseudonym vault in a new scratch directory, using the example key."""
    return Vault(spark, scratch_path(spark, "vault"), EXAMPLE_KEY)


def load_latest_targets(landing_zone: Landed) -> DataFrame:
    """Load the forward and link targets of the latest version of each message in the landing zone."""
    return latest_messages(extract_message_targets(landing_zone.read(MESSAGES)))


def load_unread_targets(workspace: Workspace) -> DataFrame:
    """Load the forward and link targets of unprocessed messages (those past their channel's cursor)."""
    return unread_messages(
        extract_message_targets(workspace.landed.read(MESSAGES)),
        workspace.state(FRONTIER),
    )

"""Command-line interface with one subcommand per job.

A command's docstring is its help text, and its parameter names select its options from ``OPTIONS``.
"""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from snowtrawl import tables
from snowtrawl.functions.text import LINK_HOST
from snowtrawl.jobs import comment_flow, crawl_cycle, database, training
from snowtrawl.jobs.backfill import Backfill
from snowtrawl.jobs.channel_profile import ChannelProfiler
from snowtrawl.jobs.compaction import TARGET_FILE_BYTES
from snowtrawl.jobs.discovery_loop import discover_by_recommendation
from snowtrawl.jobs.distances import update_distances
from snowtrawl.jobs.graph_updates import rescore_frontier
from snowtrawl.jobs.keyword_search import search_keywords
from snowtrawl.jobs.message_backlog import land_by_fetch_month
from snowtrawl.jobs.message_collection import MessageCollector
from snowtrawl.jobs.monthly_collection import MonthlyCollection
from snowtrawl.jobs.name_profile import NameProfiler
from snowtrawl.jobs.profile_writer import ProfileWriter
from snowtrawl.jobs.publishing import land_collected, publish_collected
from snowtrawl.jobs.relay import relay_outbox
from snowtrawl.jobs.requery import schedule_requeries
from snowtrawl.lake.rewriting import rewrite_lake
from snowtrawl.outputs import compact_by_name, query_store
from snowtrawl.queries.catalog import all_queries, describe_queries
from snowtrawl.session import build_session
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.store import Store
from snowtrawl.sources.topics import (
    DISCOVERY_TOPIC,
    IMAGES_TOPIC,
    LABELS_TOPIC,
    LAKE_TOPICS,
    read_kafka_stream,
    filter_by_topics,
    send_to_kafka,
)
from snowtrawl.sources.vault import Vault
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming import comments, messages, records
from snowtrawl.streaming.frontier import frontier_updates, profile_channels
from snowtrawl.streaming.job import COMMIT_INTERVAL_SECONDS, StreamJob, read_file_stream

# Secrets come from the environment, because arguments show up in process lists and event logs.
KEY_ENV_VAR = "SNOWTRAWL_KEY"
PASSWORD_ENV_VAR = "SNOWTRAWL_DATABASE_PASSWORD"

_TIME_OPTION = {"type": datetime.fromisoformat, "required": True, "metavar": "TIME"}

OPTIONS = {
    "landed": {"required": True, "help": "folder of landed tables, which is only read"},
    "store": {"required": True, "help": "folder for everything that jobs write"},
    "vault": {
        "required": True,
        "help": f"folder of the pseudonym map; the key is read from ${KEY_ENV_VAR}",
    },
    "owner": {
        "required": True,
        "help": "the account on whose behalf channels are added",
    },
    "as_of": {
        **_TIME_OPTION,
        "help": "the run's ISO time, UTC by default; repeat it to resume a stopped run",
    },
    "train_before": {
        **_TIME_OPTION,
        "help": "learn from labels before this ISO time, and test on later ones",
    },
    "link_host": {
        "default": LINK_HOST,
        "help": "host name in links to channels (default: %(default)s)",
    },
    "budget": {
        "type": int,
        "help": "take only this many channels, by priority (default: all that are due)",
    },
    "months_per_step": {
        "type": int,
        "default": 1,
        "help": "months per commit (default: %(default)s)",
    },
    "name": {"required": True, "help": "a name for this run; repeat it to resume"},
    "region": {
        "default": "IT",
        "help": "country code of the videos (default: %(default)s)",
    },
    "nr_videos": {
        "type": int,
        "default": 50,
        "help": "how many videos to take (default: %(default)s)",
    },
    "table": {
        "required": True,
        "help": "a lake table, or a table that a job has written",
    },
    "target_bytes": {
        "type": int,
        "default": TARGET_FILE_BYTES,
        "help": "file size (default: %(default)s)",
    },
    "cluster_by": {
        "nargs": "*",
        "default": [],
        "help": "dotted paths to order rows by, where a table has them",
    },
    "statement": {
        "required": True,
        "help": "SQL text; table names with a hyphen go in backticks",
    },
    "output": {
        "help": "a new folder to write the result to as Parquet, instead of showing it"
    },
    "url": {
        "required": True,
        "help": f"JDBC URL; any password is read from ${PASSWORD_ENV_VAR}",
    },
    "into": {
        "required": True,
        "help": "folder of landed tables that does not hold these tables yet",
    },
    "fetched": {"required": True, "help": "Parquet files of newly fetched messages"},
    "destination": {
        "required": True,
        "help": "folder of landed tables whose messages, if any, are laid out by month",
    },
    "servers": {"required": True, "help": "Kafka bootstrap servers"},
    "inbox": {
        "required": True,
        "help": "folder in which Parquet files of new rows arrive",
    },
    "source": {
        "required": True,
        "help": "kafka://HOST:PORT, or a folder in which topic records arrive",
    },
    "topics": {
        "nargs": "+",
        "default": list(LAKE_TOPICS),
        "help": "topics to read (default: %(default)s)",
    },
    "variant_paths": {
        "nargs": "*",
        "default": [],
        "help": "dotted paths of objects to store whole, as variants",
    },
    "interval": {
        "type": int,
        "default": COMMIT_INTERVAL_SECONDS,
        "help": "seconds between commits; 0 processes what has arrived and exits (default: %(default)s)",
    },
    "query": {
        "required": True,
        "choices": sorted(all_queries()),
        "metavar": "NAME",
        "help": "see the list below",
    },
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as the subcommand of the same name."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def search(
    spark: SparkSession, landed: str, store: str, owner: str, as_of: datetime
) -> None:
    """Find core channels by keyword, add them to the frontier and publish discovery events."""
    print(
        f"added {search_keywords(Workspace(spark, landed, store), owner, as_of).count()} core channels"
    )


@command
def profile(
    spark: SparkSession,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    as_of: datetime,
) -> None:
    """Profile discovered channels, follow their recommendations and write their metadata."""
    profiler = ChannelProfiler(
        Workspace(spark, landed, store), _open_vault(spark, vault), owner, as_of
    )
    profiler.run().groupBy("outcome").count().show()


@command
def profile_names(
    spark: SparkSession,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    as_of: datetime,
) -> None:
    """Look up and profile the channels that were discovered by username only."""
    writer = ProfileWriter(
        Workspace(spark, landed, store), _open_vault(spark, vault), owner
    )
    NameProfiler(writer, as_of).run().groupBy("outcome").count().show()


@command
def schedule(spark: SparkSession, landed: str, store: str, as_of: datetime) -> None:
    """Queue the channels whose messages were last collected more than a day ago."""
    schedule_requeries(Workspace(spark, landed, store), as_of).groupBy(
        "newly_queued"
    ).count().show()


@command
def collect(
    spark: SparkSession,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    as_of: datetime,
    link_host: str,
    budget: int | None,
) -> None:
    """Collect new messages from channels that are due, and extend the graph and the frontier."""
    workspace = Workspace(spark, landed, store)
    pseudonym_vault = _open_vault(spark, vault)
    collector = MessageCollector(
        workspace, pseudonym_vault, owner, as_of, link_host=link_host, budget=budget
    )
    collector.run().groupBy("outcome", "reject_reason").count().show()


@command
def collect_monthly(
    spark: SparkSession,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    as_of: datetime,
    link_host: str,
    months_per_step: int,
) -> None:
    """Like collect, but commit in batches of months so that completed batches survive a failure."""
    workspace = Workspace(spark, landed, store)
    pseudonym_vault = _open_vault(spark, vault)
    MonthlyCollection(
        MessageCollector(workspace, pseudonym_vault, owner, as_of, link_host=link_host)
    ).run(months_per_step)


@command
def file_messages(spark: SparkSession, fetched: str, destination: str) -> None:
    """Append fetched messages to a landing zone, partitioned by month so that collection skips completed months."""
    land_by_fetch_month(
        tables.MESSAGES.load(spark, [fetched]), Landed(spark, destination)
    )


@command
def crawl(
    spark: SparkSession,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    as_of: datetime,
    link_host: str,
) -> None:
    """Search, schedule, profile and collect until no channel is new or due."""
    workspace = Workspace(spark, landed, store)
    crawl_cycle.crawl(
        workspace, _open_vault(spark, vault), owner, as_of, link_host=link_host
    )
    crawl_cycle.crawl_status(workspace).groupBy(
        "is_new", "profile_outcome"
    ).count().show()


@command
def backfill(
    spark: SparkSession, landed: str, store: str, as_of: datetime, months_per_step: int
) -> None:
    """Backfill missing history, saving progress after each batch of months."""
    Backfill(Workspace(spark, landed, store), as_of).run(months_per_step)


@command
def discover(
    spark: SparkSession, landed: str, store: str, owner: str, name: str
) -> None:
    """Follow recommendations from unqueried channels until no new channels are found."""
    discovered_df = discover_by_recommendation(
        Workspace(spark, landed, store), owner, name
    )
    print(f"added {discovered_df.count()} channels")


@command
def rescore(spark: SparkSession, landed: str, store: str) -> None:
    """Recompute the priority of every queried channel."""
    rescore_frontier(Workspace(spark, landed, store))


@command
def settle(spark: SparkSession, landed: str, store: str) -> None:
    """Propagate shorter distances along all stored edges, and rescore the channels whose distance decreases."""
    print(
        f"shortened {update_distances(Workspace(spark, landed, store)).count()} distances"
    )


@command
def import_state(spark: SparkSession, url: str, into: str) -> None:
    """Copy keywords, frontier, queue and edges from a relational database into a landing zone."""
    database.import_state(Landed(spark, into), url, _database_properties())


@command
def export_frontier(spark: SparkSession, landed: str, store: str, url: str) -> None:
    """Append missing channels to the frontier table of a relational database."""
    database.export_frontier(
        Workspace(spark, landed, store), url, _database_properties()
    )


@command
def relay(spark: SparkSession, store: str, servers: str) -> None:
    """Send the events, messages, snapshots and log rows added since the last relay to Kafka."""
    publish_collected(Store(spark, store))
    relay_outbox(Store(spark, store), partial(send_to_kafka, servers=servers))


@command
def land(spark: SparkSession, store: str) -> None:
    """Publish new messages, snapshots and log rows, and ingest them into the store's lake without a broker."""
    land_collected(Store(spark, store))


@command
def detect_languages(
    spark: SparkSession, landed: str, store: str, train_before: datetime
) -> None:
    """Train and save the language detection model, and report its accuracy."""
    workspace = Workspace(spark, landed, store)
    training.detect_languages(workspace, train_before)
    print(workspace.store.read_document(training.LANGUAGE_REPORT))


@command
def classify_comments(
    spark: SparkSession, landed: str, store: str, train_before: datetime
) -> None:
    """Train and save the hate speech detector, label all comments and report classification errors."""
    workspace = Workspace(spark, landed, store)
    training.classify_comments(workspace, train_before)
    print(workspace.store.read_document(training.HATE_SPEECH_REPORT))


@command
def top_comments(
    spark: SparkSession,
    landed: str,
    store: str,
    region: str,
    nr_videos: int,
    train_before: datetime,
    as_of: datetime,
) -> None:
    """Label the comments of a country's most viewed videos, store them as CSV and count hate speech."""
    workspace = Workspace(spark, landed, store)
    comment_flow.label_top_comments(workspace, region, nr_videos, train_before, as_of)
    print(workspace.store.read_document(comment_flow.COUNT_DOCUMENT))


@command
def compact(spark: SparkSession, store: str, table: str, target_bytes: int) -> None:
    """Compact a table's small files into fewer, larger files."""
    for report in compact_by_name(Store(spark, store), table, target_bytes):
        print(report)


@command
def rewrite(
    spark: SparkSession, store: str, target_bytes: int, cluster_by: list[str]
) -> None:
    """Merge all schema generations of every lake table into a few large, clustered files."""
    for report in rewrite_lake(Store(spark, store), target_bytes, cluster_by):
        print(report)


@command
def sql(spark: SparkSession, store: str, statement: str, output: str | None) -> None:
    """Run a SQL statement against the lake tables and job outputs."""
    _write_or_show(query_store(Store(spark, store), statement), output)


@command
def run(spark: SparkSession, query: str, landed: str, output: str | None) -> None:
    """Run one of the predefined queries on the landed tables."""
    _write_or_show(all_queries()[query].run(spark, landed), output)


@command
def stream_lake(
    spark: SparkSession,
    source: str,
    topics: list[str],
    variant_paths: list[str],
    store: str,
    interval: int,
) -> None:
    """Ingest JSON records into the lake tables that they specify."""
    stream_df = _read_topic_stream(spark, source, topics)
    _run_streaming_job(
        records.lake_sink(
            Store(spark, store), stream_df, topics, variant_paths=variant_paths
        ),
        interval,
    )


@command
def stream_throughput(
    spark: SparkSession, source: str, topics: list[str], store: str, interval: int
) -> None:
    """Track each topic's volume and malformed record rate in five-minute windows."""
    _run_streaming_job(
        records.topic_throughput(
            Store(spark, store), _read_topic_stream(spark, source, topics)
        ),
        interval,
    )


@command
def stream_frontier(
    spark: SparkSession, source: str, landed: str, store: str, owner: str, interval: int
) -> None:
    """Update the frontier as discovery events arrive."""
    events_df = _read_topic_stream(spark, source, [DISCOVERY_TOPIC])
    _run_streaming_job(
        frontier_updates(Workspace(spark, landed, store), events_df, owner), interval
    )


@command
def stream_profiles(
    spark: SparkSession,
    source: str,
    landed: str,
    store: str,
    vault: str,
    owner: str,
    interval: int,
) -> None:
    """Build full channel profiles as discovery events arrive, using the stored language detection model."""
    writer = ProfileWriter(
        Workspace(spark, landed, store), _open_vault(spark, vault), owner
    )
    _run_streaming_job(
        profile_channels(writer, _read_topic_stream(spark, source, [DISCOVERY_TOPIC])),
        interval,
    )


@command
def stream_messages(
    spark: SparkSession, inbox: str, landed: str, store: str, vault: str, interval: int
) -> None:
    """Pseudonymise incoming messages and write them to the nested, flat and service tables."""
    stream_df = read_file_stream(spark, tables.MESSAGES, inbox)
    _run_streaming_job(
        messages.fan_out(
            Workspace(spark, landed, store), stream_df, _open_vault(spark, vault)
        ),
        interval,
    )


@command
def stream_edges(
    spark: SparkSession, inbox: str, store: str, link_host: str, interval: int
) -> None:
    """Update forward and link statistics as messages arrive."""
    stream_df = read_file_stream(spark, tables.MESSAGES, inbox)
    _run_streaming_job(
        messages.link_stats(Store(spark, store), stream_df, link_host), interval
    )


@command
def stream_first_seen(
    spark: SparkSession, inbox: str, landed: str, store: str, owner: str, interval: int
) -> None:
    """Publish a discovery event when the first message forwarded from an unknown channel arrives."""
    stream_df = read_file_stream(spark, tables.MESSAGES, inbox)
    _run_streaming_job(
        messages.first_seen_channels(Workspace(spark, landed, store), stream_df, owner),
        interval,
    )


@command
def stream_routes(
    spark: SparkSession, inbox: str, landed: str, store: str, interval: int
) -> None:
    """Route incoming comments to the keyword, liked and thumbnail outputs."""
    stream_df = read_file_stream(spark, tables.COMMENTS, inbox)
    _run_streaming_job(
        comments.route(Workspace(spark, landed, store), stream_df), interval
    )


@command
def stream_labels(
    spark: SparkSession, inbox: str, landed: str, store: str, interval: int
) -> None:
    """Label incoming liked and keyword comments with the detector saved in the store."""
    stream_df = read_file_stream(spark, tables.COMMENTS, inbox)
    _run_streaming_job(
        comments.label(Workspace(spark, landed, store), stream_df), interval
    )


@command
def stream_thumbnails(
    spark: SparkSession, inbox: str, landed: str, store: str, interval: int
) -> None:
    """Store the video thumbnails for incoming comments, and publish each comment's image record."""
    stream_df = read_file_stream(spark, tables.COMMENTS, inbox)
    _run_streaming_job(
        comments.illustrate(Workspace(spark, landed, store), stream_df), interval
    )


@command
def stream_unify(spark: SparkSession, source: str, store: str, interval: int) -> None:
    """Publish each comment once its label and its image record have both arrived."""
    labels_df, images_df = (
        _read_topic_stream(spark, source, [topic])
        for topic in (LABELS_TOPIC, IMAGES_TOPIC)
    )
    _run_streaming_job(
        comments.unify(Store(spark, store), labels_df, images_df), interval
    )


def _open_vault(spark: SparkSession, root: str) -> Vault:
    if not os.environ.get(KEY_ENV_VAR):
        raise SystemExit(f"set {KEY_ENV_VAR} to the pseudonym key")
    return Vault(spark, root, os.environ[KEY_ENV_VAR])


def _database_properties() -> dict[str, str]:
    return (
        {"password": os.environ[PASSWORD_ENV_VAR]}
        if PASSWORD_ENV_VAR in os.environ
        else {}
    )


def _read_topic_stream(
    spark: SparkSession, source: str, topics: Sequence[str]
) -> DataFrame:
    if source.startswith("kafka://"):
        return read_kafka_stream(spark, source.removeprefix("kafka://"), topics)
    return filter_by_topics(read_file_stream(spark, tables.RECORDS, source), *topics)


def _run_streaming_job(job: StreamJob, interval: int) -> None:
    job.start(interval or None).awaitTermination()


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(
        prog="snowtrawl", description="Jobs of the channel crawl and its lake."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name,
            help=function.__doc__,
            description=function.__doc__,
            epilog=describe_queries() if function is run else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for option in list(inspect.signature(function).parameters)[1:]:
            subparser.add_argument(f"--{option.replace('_', '-')}", **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the process arguments."""
    options = vars(build_parser().parse_args(argv))
    name = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("snowtrawl").setLevel(logging.INFO)
    COMMANDS[name](build_session(f"snowtrawl {name}"), **options)

"""Queries that build data lake tables from schemaless records."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from snowtrawl.functions.columns import union_all, with_exprs
from snowtrawl.jobs.channel_profile import ChannelProfiler
from snowtrawl.jobs.message_collection import MessageCollector
from snowtrawl.jobs.publishing import land_collected
from snowtrawl.lake import loading
from snowtrawl.lake.census import describe_fields
from snowtrawl.lake.rewriting import count_file_schemas, rewrite_lake
from snowtrawl.lake.routing import route_records
from snowtrawl.lake.schema import RECORD_COLUMN
from snowtrawl.lake.sql import preview_statement, run_sql
from snowtrawl.lake.tables import Lake
from snowtrawl.operators.messages import CONTENT_TYPES
from snowtrawl.operators.records import RECORD_KEY, deduplicate_records
from snowtrawl.plans.skew import skew_join
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import create_example_vault
from snowtrawl.queries.settings import AS_OF, OWNER
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.topics import LAKE_TOPICS, filter_by_topics
from snowtrawl.sources.workspace import Workspace
from snowtrawl.streaming.records import lake_sink
from snowtrawl.streaming.replay import replay
from snowtrawl.tables import COMMENTS, RECORDS

COMMENTS_TABLE = "video-comments"

# Field paths read back from nested messages. Flattened messages use underscores instead of dots.
_MESSAGE_FIELDS = {
    "channel_id": "bigint",
    "id": "bigint",
    "message_date": "string",
    "from_id": "string",
    "post_author": "string",
    "fwd_from.user_id": "string",
    "fwd_from.from_name": "string",
    "fwd_from.channel_id": "bigint",
    "media.webpage.id": "bigint",
    "view_count": "bigint",
    "query_id": "string",
}

_ROUTED = f"""{sql.RECORDS_CTE},
routed AS (
    SELECT *, lower({sql.field("table")}) AS name,
           if(regexp_full_match(name, '[a-z0-9][a-z0-9_-]{{0,127}}'), name, NULL) AS table_name
    FROM records WHERE topic IN {LAKE_TOPICS})"""


def _read_lake_records(workspace: Workspace) -> DataFrame:
    return deduplicate_records(
        filter_by_topics(workspace.landed.read(RECORDS), *LAKE_TOPICS)
    )


def lake_sink_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream records into their target tables across a restart, and return each record's load outcome."""
    workspace = Workspace.trial(spark, data_dir)
    replay(
        workspace.landed.read(RECORDS), "record_ts", partial(lake_sink, workspace.store)
    )
    return loading.get_record_outcomes(workspace.store)


LAKE_SINK_JOB_SQL = f"""
WITH {_ROUTED}
SELECT topic, partition_nr, record_offset, table_name,
       CASE WHEN doc IS NULL THEN 'malformed' WHEN table_name IS NULL THEN 'bad_table' END AS reject_reason,
       if(table_name IS NULL, NULL, len([t FOR t IN json_type(doc, '$.*') IF t <> 'NULL']))::INT AS nr_fields
FROM routed"""


def lake_infer_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create each lake table from its records, and return each field's inferred type and non-null count."""
    workspace = Workspace.trial(spark, data_dir)
    with workspace.store.begin("lake") as run:
        loading.load_records(run, _read_lake_records(workspace))
    return describe_fields(workspace.store.read(loading.FIELD_STATS))


LAKE_INFER_SCHEMAS_SQL = f"""
WITH RECURSIVE {_ROUTED},
nodes(table_name, field_path, node) AS (
    SELECT table_name, NULL::VARCHAR, doc::JSON FROM routed WHERE table_name IS NOT NULL
    UNION ALL
    SELECT table_name, concat_ws('.', field_path, unnest(json_keys(node))), unnest(json_extract(node, '$.*'))
    FROM nodes WHERE json_type(node) = 'OBJECT'),
kinds AS (
    SELECT *, CASE WHEN json_type(node) LIKE '%BIGINT' AND TRY_CAST(node::VARCHAR AS BIGINT) IS NOT NULL
                   THEN 'bigint'
                   WHEN json_type(node) IN ('UBIGINT', 'DOUBLE') THEN 'double'
                   WHEN json_type(node) = 'OBJECT' THEN 'struct'
                   WHEN json_type(node) = 'VARCHAR' THEN 'string'
                   ELSE lower(nullif(json_type(node), 'NULL')) END AS kind
    FROM nodes WHERE field_path IS NOT NULL)
SELECT table_name, field_path,
       CASE WHEN count(DISTINCT kind) <= 1 THEN min(kind)
            WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS field_type,
       count(kind) AS nr_values
FROM kinds GROUP BY 1, 2"""


def lake_evolve_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append comment records in monthly batches with schema evolution, and read all rows with the final schema."""
    workspace = Workspace.trial(spark, data_dir)
    routed_df = route_records(_read_lake_records(workspace)).filter(
        f"table_name = '{COMMENTS_TABLE}'"
    )
    loading.load_by_month(workspace.store, routed_df)
    fields = {
        "uuid": ("uuid", "string"),
        "text": ("text", "string"),
        "likes": ("likes", "bigint"),
        "relevance": ("relevance", "double"),
        "author_handle": ("author.handle", "string"),
        "author_verified": ("author.verified", "boolean"),
    }
    comments_df = Lake(workspace.store).select(COMMENTS_TABLE, **fields)
    return comments_df.select(
        *(f"{RECORD_COLUMN}.{name}" for name in RECORD_KEY), *fields
    )


LAKE_EVOLVE_TABLE_SQL = f"""
WITH {_ROUTED}
SELECT topic, partition_nr, record_offset, {sql.field("uuid")} AS uuid, {sql.field("text")} AS text,
       {sql.field("likes", "BIGINT")} AS likes, {sql.field("relevance", "DOUBLE")} AS relevance,
       {sql.field("author.handle")} AS author_handle,
       {sql.field("author.verified", "BOOLEAN")} AS author_verified
FROM routed WHERE table_name = '{COMMENTS_TABLE}'"""


def lake_rewrite_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly batches, rewrite each table with a single schema, clustered by video, and return the rows."""
    workspace = Workspace.trial(spark, data_dir)
    loading.load_by_month(workspace.store, route_records(_read_lake_records(workspace)))
    rewrite_lake(workspace.store, cluster_by=["video_id"])
    lake = Lake(workspace.store)

    def read_rewritten_table(table_name: str) -> DataFrame:
        return lake.select(
            table_name,
            lit(table_name).alias("table_name"),
            lake.filled_fields(table_name).alias("nr_fields"),
            lit(count_file_schemas(lake, table_name)).alias("nr_schemas"),
            video_id=("video_id", "string"),
            duration=("duration", "string"),
            seconds=("duration", "bigint"),
            relevance=("relevance", "double"),
            rating_mean=("statistics.rating.mean", "double"),
        )

    return union_all(
        *map(read_rewritten_table, lake.table_names() or [COMMENTS_TABLE])
    ).selectExpr(
        *(f"{RECORD_COLUMN}.{name}" for name in RECORD_KEY),
        "table_name",
        "nr_fields",
        "video_id",
        "coalesce(duration, string(seconds)) AS duration",
        "relevance",
        "rating_mean",
        "nr_schemas",
    )


LAKE_REWRITE_JOB_SQL = f"""
WITH {_ROUTED}
SELECT topic, partition_nr, record_offset, table_name,
       len([t FOR t IN json_type(doc, '$.*') IF t <> 'NULL'])::INT AS nr_fields, {sql.field("video_id")} AS video_id,
       coalesce({sql.field("duration")}, {sql.field("duration", "BIGINT")}::VARCHAR) AS duration,
       {sql.field("relevance", "DOUBLE")} AS relevance, {sql.field("statistics.rating.mean", "DOUBLE")} AS rating_mean,
       1 AS nr_schemas
FROM routed WHERE table_name IS NOT NULL"""


def messages_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect, pseudonymise and publish due messages, load the topics into the lake, and return its messages."""
    workspace = Workspace.trial(spark, data_dir)
    MessageCollector(workspace, create_example_vault(spark), OWNER, AS_OF).run()
    land_collected(workspace.store)
    lake = Lake(workspace.store)

    def read_messages(table_name: str, separator: str) -> DataFrame:
        fields = {
            path.replace(".", "_"): (path.replace(".", separator), dtype)
            for path, dtype in _MESSAGE_FIELDS.items()
        }
        return lake.select(table_name, **fields).selectExpr(
            f"'{table_name}' AS table_name", *fields
        )

    messages_df = union_all(
        read_messages("raw_messages", "."),
        read_messages("messages", "_"),
        read_messages("raw_service_messages", "."),
    )
    log_counts_df = (
        lake.select("queries", query_id=("query_id", "string"))
        .groupBy("query_id")
        .count()
    )
    joined_df = skew_join(
        messages_df, log_counts_df, "query_id", "left", spread_by=["id"]
    )
    typed_df = with_exprs(
        joined_df, message_date="timestamp(message_date)", view_count="int(view_count)"
    )
    return typed_df.selectExpr(
        *messages_df.columns, "coalesce(count, 0) AS nr_log_rows"
    )


MESSAGES_TO_LAKE_JOB_SQL = f"""
WITH {sql.COLLECTED_CTE}
SELECT unnest(if(is_service, ['raw_service_messages'], ['raw_messages', 'messages'])) AS table_name, channel_id, id,
       date_trunc('second', message_date) AS message_date, {sql.hmac_sql("from_id")} AS from_id,
       {sql.hmac_sql("post_author")} AS post_author, {sql.hmac_sql("fwd_from.user_id")} AS fwd_from_user_id,
       {sql.hmac_sql("fwd_from.from_name")} AS fwd_from_from_name, fwd_from.channel_id AS fwd_from_channel_id,
       media.webpage.id AS media_webpage_id, view_count, 1::BIGINT AS nr_log_rows
FROM collected"""


def snapshots_to_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile announced channels, publish snapshots, load the topics into the lake, and return its snapshots."""
    workspace = Workspace.trial(spark, data_dir)
    ChannelProfiler(workspace, create_example_vault(spark), OWNER, AS_OF).run()
    land_collected(workspace.store)
    count_fields = {
        f"{content_type}_count": (f"content_counts.{content_type}", "bigint")
        for content_type in CONTENT_TYPES
    }
    snapshots_df = Lake(workspace.store).select(
        "raw_channel_metadata",
        id=("channel_id", "bigint"),
        chats=("chats", "array<struct<id: bigint, title: string>>"),
        message_count=("message_count", "bigint"),
        access_hashes=("access_hashes", "map<string, bigint>"),
        query_id=("query_id", "string"),
        **count_fields,
    )
    access_hashes_expr = "transform(sort_array(map_entries(access_hashes)), each -> each.key || ':' || each.value)"
    return snapshots_df.selectExpr(
        "id",
        "get(filter(chats, chat -> chat.id = id), 0).title AS title",
        "int(message_count) AS message_count",
        *count_fields,
        f"concat_ws(',', {access_hashes_expr}) AS access_hashes",
        "query_id",
    )


SNAPSHOTS_TO_LAKE_JOB_SQL = f"""
WITH {sql.RESPONSES_CTE}, {sql.MESSAGES_CTE},
hashes AS (
    SELECT channel_id, string_agg(data_owner || ':' || access_hash, ',' ORDER BY data_owner) AS access_hashes
    FROM (SELECT channel_id, data_owner, arg_max(own.access_hash, fetched_at) AS access_hash
          FROM snapshots WHERE own.access_hash IS NOT NULL GROUP BY ALL)
    GROUP BY ALL)
SELECT channel_id AS id, {sql.hmac_sql("own.title")} AS title, message_count,
       {", ".join(f"count(*) FILTER (media.kind = '{kind}') AS {kind}_count" for kind in CONTENT_TYPES)},
       coalesce(access_hashes, '') AS access_hashes
FROM answers LEFT JOIN hashes USING (channel_id) LEFT JOIN ordinary USING (channel_id)
WHERE usable AND channel_id IN (SELECT id FROM listed) GROUP BY ALL"""


def lake_sql_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview ten comments using a SQL statement that references the lake table by name."""
    tables = {COMMENTS_TABLE: Landed(spark, data_dir).read(COMMENTS)}
    return run_sql(spark, tables, preview_statement(COMMENTS_TABLE))

"""Queries that pseudonymise personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snowtrawl.functions.columns import union_all
from snowtrawl.functions.pseudonyms import Pseudonymiser
from snowtrawl.operators import privacy
from snowtrawl.operators.messages import (
    MESSAGE_KEY,
    latest_messages,
    latest_messages_where,
    ordinary_messages,
    split_messages,
)
from snowtrawl.operators.snapshots import FETCH_KEY, attach_participants
from snowtrawl.queries import sql_parts as sql
from snowtrawl.queries.inputs import create_example_vault
from snowtrawl.queries.settings import EXAMPLE_KEY
from snowtrawl.sources.landed import Landed
from snowtrawl.sources.workspace import Workspace
from snowtrawl.tables import FETCHES, MEMBERS, MESSAGE_TABLES, MESSAGES, NESTED_CHANNELS


def pseudonymise_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal identifiers in message fields with deterministic pseudonyms usable as join keys."""
    messages_df = latest_messages(Landed(spark, data_dir).read(MESSAGES))
    return privacy.pseudonymise_message_fields(
        messages_df, Pseudonymiser(spark, EXAMPLE_KEY)
    ).selectExpr(
        *MESSAGE_KEY,
        "message_date",
        "from_id",
        "post_author",
        "fwd_from.user_id AS fwd_user_id",
        "fwd_from.from_name AS fwd_from_name",
        "fwd_from.channel_id AS fwd_channel_id",
    )


PSEUDONYMISE_MESSAGES_SQL = f"""
WITH {sql.MESSAGES_CTE}
SELECT channel_id, id, message_date, {sql.hmac_sql("from_id")} AS from_id,
       {sql.hmac_sql("post_author")} AS post_author, {sql.hmac_sql("fwd_from.user_id")} AS fwd_user_id,
       {sql.hmac_sql("fwd_from.from_name")} AS fwd_from_name, fwd_from.channel_id AS fwd_channel_id
FROM messages"""


def pseudonymise_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymise @mentions so that message text does not leak identities masked in other fields."""
    messages_df = ordinary_messages(Landed(spark, data_dir).read(MESSAGES)).select(
        *MESSAGE_KEY, "text"
    )
    return privacy.pseudonymise_mentions(messages_df, Pseudonymiser(spark, EXAMPLE_KEY))


# Tokenise the text into runs of word characters and individual non-word characters.
PSEUDONYMISE_MENTIONS_SQL = rf"""
WITH {sql.MESSAGES_CTE},
cut AS (
    SELECT channel_id, id, text, [' ', ' '] || regexp_extract_all(text, '(?s)\w+|.') AS p FROM ordinary),
found AS (
    SELECT *, [i FOR i IN range(3, len(p) + 1)
               IF regexp_full_match(p[i], '[A-Za-z]\w{{3,31}}') AND p[i - 1] = '@'
                  AND NOT regexp_matches(p[i - 2], '\w')] AS mentions
    FROM cut)
SELECT channel_id, id,
       if(len(mentions) > 0,
          array_to_string([if(i IN mentions, {sql.hmac_sql("p[i]")}, p[i]) FOR i IN range(3, len(p) + 1)], ''),
          text) AS text,
       coalesce(len(mentions), 0)::INT AS nr_mentions
FROM found"""


def pseudonymise_service_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write service messages with the user ids in their actions pseudonymised, and return the stored actions."""
    workspace = Workspace.trial(spark, data_dir)
    vault = create_example_vault(spark)
    with workspace.store.begin("service-actions") as run:
        messages_df = run.scratch.keep(
            privacy.scan_actions(
                latest_messages_where(workspace.landed.read(MESSAGES), "is_service")
            )
        )
        masked_df = privacy.pseudonymise_messages(
            privacy.with_action_pseudonyms(messages_df, vault.key), vault.key
        )
        run.append(
            MESSAGE_TABLES.service.extended(replaced="array<string>"),
            split_messages(masked_df)[1],
        )
        vault.extend(privacy.message_originals(messages_df))
        stored_df = run.written(MESSAGE_TABLES.service)
    return stored_df.selectExpr(
        *MESSAGE_KEY,
        "from_id",
        "action_json IS NOT NULL AS is_readable",
        "action_json",
        "coalesce(array_size(replaced), 0) AS nr_replaced",
        "concat_ws(',', sort_array(replaced)) AS pseudonyms",
    )


PSEUDONYMISE_SERVICE_ACTIONS_SQL = f"""
WITH {sql.MESSAGES_CTE},
actions AS (
    SELECT *, CASE WHEN json_valid(action_json)
                   THEN if(json_type(action_json) = 'OBJECT', action_json, NULL) END AS doc
    FROM messages WHERE is_service),
nodes AS MATERIALIZED (
    SELECT a.channel_id, a.id, t.id AS node, t.parent, t.type, t.atom ->> '$' AS original,
           t.key IN {privacy.ACTION_USERS.fields} AS is_named
    FROM actions a, json_tree(doc) t),
found AS (
    SELECT n.channel_id, n.id, {sql.hmac_sql("n.original")} AS pseudonym
    FROM nodes n JOIN nodes p ON (p.channel_id, p.id, p.node) = (n.channel_id, n.id, n.parent)
    WHERE n.type IN ('VARCHAR', 'BIGINT', 'UBIGINT') AND (n.is_named OR p.is_named AND p.type = 'ARRAY'))
SELECT channel_id, id, {sql.hmac_sql("from_id")} AS from_id, doc IS NOT NULL AS is_readable,
       count(pseudonym)::INT AS nr_replaced, coalesce(string_agg(pseudonym, ',' ORDER BY pseudonym), '') AS pseudonyms
FROM actions LEFT JOIN found USING (channel_id, id) GROUP BY ALL"""


def pseudonymise_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pseudonymised nested snapshots, and return one row per stored chat or participant."""
    workspace = Workspace.trial(spark, data_dir)
    fetches_df = workspace.landed.read(FETCHES)
    members_df = workspace.landed.read(MEMBERS)
    with workspace.store.begin("snapshots") as run:
        nested_snapshots = attach_participants(fetches_df, members_df, run.scratch)
        masked_snapshots = privacy.pseudonymise_snapshots(
            nested_snapshots, Pseudonymiser(spark, EXAMPLE_KEY)
        )
        run.append(NESTED_CHANNELS, masked_snapshots.whole())
        stored_df = run.written(NESTED_CHANNELS)
    chats_df, participants_df = (
        stored_df.selectExpr(
            *FETCH_KEY,
            f"'{name}' AS list_name",
            f"posexplode({name}) AS (position, each)",
        )
        for name in ("chats", "participants")
    )
    chats_df = chats_df.selectExpr(
        "* EXCEPT (each)",
        "string(each.id) AS element_id",
        "each.username",
        "each.title",
    )
    member_columns = (f"each.{name}" for name in privacy.MEMBER_FIELDS[1:])
    participants_df = participants_df.selectExpr(
        "* EXCEPT (each)", "each.user_id AS element_id", *member_columns
    )
    return union_all(chats_df, participants_df)


PSEUDONYMISE_SNAPSHOTS_SQL = f"""
WITH {sql.PARTICIPANTS_CTE}
SELECT channel_id, fetched_at, 'chats' AS list_name, place::INT - 1 AS position,
       chat.id::VARCHAR AS element_id, {sql.hmac_sql("chat.username")} AS username,
       {sql.hmac_sql("chat.title")} AS title
FROM (SELECT *, unnest(chats) AS chat, generate_subscripts(chats, 1) AS place FROM snapshots)
UNION ALL BY NAME
SELECT channel_id, fetched_at, 'participants' AS list_name,
       row_number() OVER (PARTITION BY channel_id, fetched_at ORDER BY user_id)::INT - 1 AS position,
       {sql.hmac_sql("user_id")} AS element_id, {sql.hmac_sql("username")} AS username,
       {sql.hmac_sql("first_name")} AS first_name, {sql.hmac_sql("last_name")} AS last_name,
       {sql.hmac_sql("phone")} AS phone
FROM participants"""


def pseudonym_map_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert identifiers from chat members and then messages into an empty pseudonym map, and return the map."""
    landing_zone = Landed(spark, data_dir)
    vault = create_example_vault(spark)
    vault.extend(privacy.member_originals(landing_zone.read(MEMBERS)))
    vault.extend(privacy.message_field_originals(landing_zone.read(MESSAGES)))
    return vault.read()


PSEUDONYM_MAP_UPSERT_SQL = f"""
SELECT original, {sql.hmac_sql("original")} AS anonymised, min(run) AS first_run FROM (
    SELECT unnest([user_id::VARCHAR, username, first_name, last_name, phone]) AS original, 1 AS run
    FROM chat_members
    UNION ALL
    SELECT unnest([from_id::VARCHAR, post_author, fwd_from.user_id::VARCHAR, fwd_from.from_name]), 2
    FROM raw_messages)
WHERE original IS NOT NULL GROUP BY original"""

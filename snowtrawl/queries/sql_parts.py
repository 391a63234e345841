"""DuckDB SQL fragments, mostly CTEs, shared by the ``*_SQL`` statements."""

from snowtrawl.queries.settings import AS_OF, EXAMPLE_KEY, NR_VIDEOS, REGION

AS_OF_LITERAL = f"TIMESTAMPTZ '{AS_OF.isoformat()}'"

MESSAGES_CTE = """
messages AS (
    SELECT * FROM raw_messages
    QUALIFY row_number() OVER (PARTITION BY channel_id, id ORDER BY fetched_at DESC) = 1),
ordinary AS (SELECT * FROM messages WHERE NOT is_service)"""

LINKED_NAMES_EXPR = r"""list_filter(
    list_distinct(regexp_extract_all(lower(text), '\bmsg\.example/(?:s/)?([a-z][a-z0-9_]{3,31})\b', 1)),
    lambda name: name <> 'joinchat')"""

UNREAD_CTE = f"""{MESSAGES_CTE},
unread AS (
    SELECT m.*, c.id IS NOT NULL AS is_known, c.distance_from_core AS source_distance
    FROM ordinary m LEFT JOIN channels_to_query c ON c.id = m.channel_id
    WHERE m.id > coalesce(c.last_queried_message_id, 0))"""

DUE_CTE = f"""{MESSAGES_CTE},
starts AS (
    SELECT id AS channel_id, coalesce(messages_last_queried_at, created_at) AS start,
           coalesce(last_queried_message_id, 0) AS cursor_id
    FROM channels_to_query),
bins AS (
    SELECT channel_id, cursor_id, n::INT AS bin_nr, start + to_months(n::INT) AS bin_start,
           least(start + to_months(n::INT + 1), {AS_OF_LITERAL}) AS bin_end
    FROM (SELECT *, unnest(range(date_diff('month', start, {AS_OF_LITERAL}) + 2)) AS n FROM starts)
    WHERE bin_start < {AS_OF_LITERAL}),
due AS (
    SELECT m.*, b.bin_nr FROM messages m JOIN bins b USING (channel_id)
    WHERE m.id > b.cursor_id AND m.message_date >= b.bin_start AND m.message_date < b.bin_end)"""

FETCHES_CTE = """
fetches AS (
    SELECT DISTINCT ON (channel_id, fetched_at) *, list_filter(chats, lambda c: c.id = channel_id)[1] AS own
    FROM channel_fetches),
snapshots AS (SELECT * FROM fetches WHERE status = 'ok'),
last_snapshots AS (
    SELECT * FROM snapshots QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY channel_id)),
recommendations AS (
    SELECT channel_id, fetched_at, r.id, r.access_hash
    FROM (SELECT channel_id, fetched_at, unnest(recommended) AS r FROM snapshots) WHERE r.id IS NOT NULL),
last_recommendations AS (
    SELECT * FROM recommendations SEMI JOIN last_snapshots USING (channel_id, fetched_at))"""

PARTICIPANTS_CTE = f"""{FETCHES_CTE},
participants AS (
    SELECT DISTINCT m.* FROM chat_members m JOIN snapshots s USING (channel_id, fetched_at)
    WHERE s.full_chat.can_view_participants)"""

PEERS_CTE = """
open_peers AS (SELECT * FROM peer_directory WHERE status = 'ok' AND peer_type = 'channel'),
names AS (
    SELECT lower(username) AS name, id FROM (
        SELECT username, id, 1 AS choice FROM channels_to_query
        UNION ALL SELECT username, id, 2 FROM open_peers)
    QUALIFY row_number() OVER (PARTITION BY lower(username) ORDER BY choice, id) = 1),
link_pairs AS (
    SELECT DISTINCT l.linking_channel_id AS source, n.id AS target
    FROM message_url_links l JOIN names n ON n.name = lower(l.linked_channel_username))"""

RECORDS_CTE = """
records AS (
    SELECT DISTINCT ON (topic, partition_nr, record_offset) *,
           CASE WHEN json_valid(payload) THEN if(json_type(payload) = 'OBJECT', payload, NULL) END AS doc
    FROM topic_records)"""

LATEST_RECORD_ORDER = "ORDER BY record_ts DESC, partition_nr DESC, record_offset DESC"

COMMENTS_CTE = """
comments AS (
    SELECT * FROM video_comments
    QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY fetched_at DESC) = 1)"""

TOP_VIDEOS_CTE = f"""
top_videos AS (
    SELECT *, row_number() OVER (ORDER BY view_count DESC NULLS LAST, video_id)::INT AS video_rank
    FROM videos WHERE region_code = '{REGION}' QUALIFY video_rank <= {NR_VIDEOS})"""

_JSON_TYPES = {
    "VARCHAR": "'VARCHAR'",
    "BOOLEAN": "'BOOLEAN'",
    "INT": "'BIGINT', 'UBIGINT'",
    "BIGINT": "'BIGINT', 'UBIGINT'",
    "DOUBLE": "'BIGINT', 'UBIGINT', 'DOUBLE'",
}


def field(path: str, sql_type: str = "VARCHAR") -> str:
    """Build an expression that extracts a field from ``doc``, yielding null on a JSON type mismatch."""
    cast_expr = f"TRY_CAST(json_extract_string(doc, '$.{path}') AS {sql_type})"
    return f"if(json_type(doc, '$.{path}') IN ({_JSON_TYPES[sql_type]}), {cast_expr}, NULL)"


RESPONSES_CTE = f"""{RECORDS_CTE}, {FETCHES_CTE},
answers AS (
    SELECT *, status = 'ok' AND own IS NOT NULL AS usable,
           CASE WHEN usable THEN 'profiled' WHEN status = 'private' THEN 'private' END AS outcome
    FROM fetches QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY channel_id)),
announced AS (
    SELECT partition_nr, record_offset, {field("id", "BIGINT")} AS id FROM records WHERE topic = 'chans_to_query'),
listed AS (
    SELECT id FROM announced
    UNION SELECT unnest(chats).id FROM answers WHERE usable AND channel_id IN (SELECT id FROM announced))"""

COLLECTED_CTE = f"""{MESSAGES_CTE}, {FETCHES_CTE}, {PEERS_CTE},
chosen AS (
    SELECT id, last_queried_message_id AS cursor_id, messages_last_queried_at AS cursor_time,
           coalesce(messages_last_queried_at, own.created_at) AS start,
           start IS NOT NULL AND id IN (SELECT id FROM open_peers) AS is_readable
    FROM channels_to_query LEFT JOIN last_snapshots ON channel_id = id
    WHERE id IN (FROM channels_to_requery) OR messages_last_queried_at IS NULL),
collected AS (
    SELECT m.* FROM chosen c JOIN messages m ON m.channel_id = c.id
    WHERE is_readable AND m.id > coalesce(cursor_id, 0) AND message_date >= start AND message_date < {AS_OF_LITERAL})"""


def padded_tokens_sql(text_expr: str) -> str:
    """Build an expression that lowercases and tokenizes text, with one space around each token."""
    return rf"(' ' || array_to_string(regexp_extract_all(lower({text_expr}), '[\pL\pN]+'), ' ') || ' ')"


PHRASES_CTE = f"""
phrases AS (
    SELECT DISTINCT {padded_tokens_sql("keyword")} AS phrase, topic FROM search_keywords
    WHERE trim(phrase) <> '')"""


def flag_comments_sql(relation: str) -> str:
    """Build a subquery that adds ``has_keyword`` and ``is_liked`` to comments. Requires ``PHRASES_CTE``."""
    return f"""(
    SELECT *, EXISTS (FROM phrases WHERE contains(words, phrase)) AS has_keyword,
           coalesce(likes > 0, false) AS is_liked
    FROM (SELECT *, {padded_tokens_sql("text")} AS words FROM {relation}))"""


def hmac_sql(value_expr: str) -> str:
    """Build an expression that pseudonymizes a value with HMAC-SHA256 and the example key."""
    padded_key = EXAMPLE_KEY.encode().ljust(64, b"\0")
    inner_key, outer_key = (
        bytes(byte ^ pad for byte in padded_key).hex() for pad in (0x36, 0x5C)
    )
    return f"sha256(unhex('{outer_key}') || unhex(sha256(unhex('{inner_key}') || encode(({value_expr})::VARCHAR))))"


def score_channels_sql(relation: str) -> str:
    """Build a subquery that adds the default priority. Requires ``inbound`` and ``distance`` columns."""
    return f"""(
    SELECT *,
           (epoch_us(created_at) - epoch_us(channel_last_queried_at)) / 1e6 AS lifespan_seconds,
           if(language_code IN ('EN', 'FR', 'ES', 'DE', 'EL', 'IT', 'PL', 'RO'), 1e-3, 1e0) AS weight,
           greatest(nr_messages, 0) / greatest(abs(lifespan_seconds) / 86400, 1) AS rate,
           weight * (1e0 + distance) / ((1e0 + inbound) * (1 + rate / (rate + 5))
               * (1 + greatest(nr_participants, 0) / 1000)) AS expense,
           if(lifespan_seconds IS NULL, NULL, expense / (1 + expense)) AS priority
    FROM {relation})"""

"""Match search keywords against channel titles and free text.

Both matches use an equi-join on a short blocking key followed by an exact check, so the cost scales
with the amount of text rather than with the cross product of texts and keywords.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_union, concat, explode, expr, lit, split

from snowtrawl.functions.columns import with_exprs
from snowtrawl.functions.identifiers import stable_uuid
from snowtrawl.functions.scoring import language_code
from snowtrawl.functions.text import char_ngrams, tokenize
from snowtrawl.functions.time import sql_timestamp
from snowtrawl.operators.resolution import filter_open_channels
from snowtrawl.plans.skew import skew_join
from snowtrawl.tables import FRONTIER

_IS_BLANK = "coalesce(trim(keyword), '') = ''"
_ANCHOR_LENGTH = 4


def validate_keywords(keywords: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split keywords into valid rows with a ``language_code`` and rejected rows with a ``reject_reason``."""
    validated = with_exprs(
        keywords.withColumn("language_code", language_code("lang")),
        reject_reason=f"""CASE WHEN {_IS_BLANK} THEN 'blank_keyword'
                               WHEN language_code IS NULL THEN 'unknown_language' END""",
    )
    valid_keywords = validated.filter("reject_reason IS NULL").drop("reject_reason")
    return valid_keywords, validated.filter("reject_reason IS NOT NULL")


def search_titles(directory: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return (keyword, id, access_hash) for each open channel whose title contains a keyword.

    Matching is case-insensitive, with no trimming or wildcards. The blocking key, ``anchor``, is the
    keyword's first four characters, or its first character if the keyword is shorter than that.
    """
    search_terms = (
        keywords.filter(f"NOT {_IS_BLANK}")
        .selectExpr("keyword", "lower(keyword) AS needle")
        .distinct()
        .selectExpr(
            "*",
            f"left(needle, if(length(needle) < {_ANCHOR_LENGTH}, 1, {_ANCHOR_LENGTH})) AS anchor",
        )
    )
    blocking_keys = array_union(
        char_ngrams("title", _ANCHOR_LENGTH), split("title", "")
    )
    titles = filter_open_channels(directory).selectExpr(
        "id", "access_hash", "lower(title) AS title"
    )
    keyed_titles = titles.withColumn("anchor", explode(blocking_keys))
    candidates = skew_join(keyed_titles, search_terms, "anchor", spread_by=["id"])
    return candidates.filter("contains(title, needle)").select(
        "keyword", "id", "access_hash"
    )


def classify_hits(hits: DataFrame, frontier: DataFrame) -> DataFrame:
    """Classify each search hit as known, stored under another access hash, or new."""
    stored_channels = frontier.selectExpr(
        "id", "access_hash AS stored_hash", "true AS is_stored"
    )
    return hits.join(stored_channels, "id", "left").selectExpr(
        "keyword",
        "id",
        "access_hash",
        """CASE WHEN access_hash = stored_hash THEN 'known'
                WHEN is_stored THEN 'other_hash'
                ELSE 'new' END AS state""",
    )


def seed_channels(
    valid_keywords: DataFrame,
    directory: DataFrame,
    frontier: DataFrame,
    owner: str,
    as_of: datetime,
) -> DataFrame:
    """Build a core channel row for each hit not in the frontier, attributed to the first matching keyword row."""
    sort_keys = ", ".join(
        f"{name} IS NULL, {name}"
        for name in ("keyword_id", "keyword", "language_code", "topic")
    )
    deduplicated_keywords = valid_keywords.groupBy("keyword").agg(
        expr(f"min(struct({sort_keys})) AS winner")
    )
    hits = search_titles(directory, valid_keywords)
    new_channels = (
        skew_join(hits, deduplicated_keywords, "keyword", spread_by=["id"])
        .groupBy("id")
        .agg(expr("min(access_hash) AS access_hash"), expr("min(winner) AS winner"))
        .join(frontier, "id", "left_anti")
    )
    query_id = stable_uuid("search", "to_json(winner)", sql_timestamp(as_of))
    return new_channels.select(
        "id",
        "access_hash",
        expr("winner.keyword AS search_keyword"),
        expr("winner.topic AS search_topic"),
        "winner.language_code",
        expr(f"{sql_timestamp(as_of)} AS search_date"),
        lit(owner).alias("data_owner"),
        expr("0 AS distance_from_core"),
        query_id.alias("query_id"),
        concat(lit(f"{FRONTIER.name}."), query_id).alias("producer"),
    )


def find_phrase_matches(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """Return one row per occurrence of a keyword as a consecutive token sequence in a text.

    Args:
        texts: A ``text`` column and the columns to pass through to each match.
        keywords: A ``keyword`` column and any columns to pass through to each match.
    """
    phrases = (
        keywords.withColumn("phrase", tokenize("keyword"))
        .filter("size(phrase) > 0")
        .selectExpr("* EXCEPT (keyword)", "get(phrase, 0) AS token")
        .distinct()
    )
    max_phrase_length = phrases.selectExpr("max(size(phrase))").scalar()
    output_columns = [name for name in texts.columns if name != "text"]
    # Keep only enough lookahead per token to match the longest phrase.
    token_positions = (
        texts.select(*output_columns, tokenize("text").alias("tokens"))
        .selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
        .select(
            *output_columns,
            "token",
            F.slice("tokens", expr("place + 1"), max_phrase_length).alias("ahead"),
        )
    )
    candidates = skew_join(token_positions, phrases, "token", spread_by=output_columns)
    return candidates.filter("slice(ahead, 1, size(phrase)) = phrase").drop(
        "token", "ahead", "phrase"
    )

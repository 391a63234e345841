"""Deterministic identifiers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, md5, overlay


def stable_uuid(namespace: str, *values: str) -> Column:
    """Build a name-based (version 3) UUID, so that task retries and reruns produce the same id.

    Every value is length-prefixed to avoid collisions between ('ab', 'c'), ('a', 'bc') and nulls.
    """
    parts = [
        f"coalesce(length(string({value})) || ':' || string({value}), '-')"
        for value in values
    ]
    digest = md5(
        concat(lit(namespace), expr(f"concat_ws('|', '', {', '.join(parts)})"))
    )
    # Overwrite two hash digits with the fixed UUID version and variant digits.
    for replacement, position, replace_length in (
        ("-", 21, 0),
        ("-a", 17, 1),
        ("-3", 13, 1),
        ("-", 9, 0),
    ):
        digest = overlay(digest, lit(replacement), position, replace_length)
    return digest


def result_path(channel_id: str) -> Column:
    """Return the path of a channel's document as recorded in the query log, relative to the storage root."""
    return expr(f"'channels/' || string({channel_id}) || '.json'")

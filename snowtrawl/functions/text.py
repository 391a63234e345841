"""Extract tokens, character n-grams and channel links from text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import array_except, expr, lit, regexp_extract_all, when

LINK_HOST = "msg.example"

# Link paths that match the username pattern but are not usernames.
RESERVED_PATHS = ("joinchat",)


def tokenize(text: str) -> Column:
    """Split text into lowercase tokens of consecutive Unicode letters and numbers; null yields an empty array."""
    return expr(
        rf"regexp_extract_all(lower(coalesce({text}, '')), r'[\p{{L}}\p{{N}}]+', 0)"
    )


def char_ngrams(text: str, length: int) -> Column:
    """Extract all overlapping character n-grams of the given length in a single pass over the text."""
    return expr(f"regexp_extract_all({text}, '(?s)(?=(.{{{length}}}))', 1)")


def extract_linked_usernames(text: str, host: str = LINK_HOST) -> Column:
    """Extract the distinct lowercase usernames that a text links to; null or empty if there are none."""
    prefix = re.escape(host.lower()) + "/"
    # Word boundaries use explicit ASCII classes, since the meaning of \b varies between JVMs. The
    # left boundary is checked after the host, so that the regex engine can scan for a literal prefix.
    pattern = (
        f"{prefix}(?<![a-z0-9_]{prefix})(?:s/)?([a-z][a-z0-9_]{{3,31}})(?![a-z0-9_])"
    )
    usernames = regexp_extract_all(expr(f"lower({text})"), lit(pattern), 1)
    return when(
        expr(f"contains({text}, '/')"),
        array_except(usernames, lit(list(RESERVED_PATHS))),
    )

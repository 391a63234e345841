"""URL filtering by allow/block rules and a domain blocklist, in pure Spark SQL and without a join.

Each URL is expanded into all lookup keys that could match a rule or a blocked domain. The keys of all
URLs form the universe of a Bloom filter cascade, which gives exact membership tests for them. Pages
are scanned but never shuffled, so skewed hosts add no cost.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, expr, lit, pmod, xxhash64

from snowtrawl.functions.columns import let, with_exprs
from snowtrawl.llm.bloom_cascade import BloomCascade
from snowtrawl.llm.columns import unused_column_name
from snowtrawl.plans.scratch import materialise

# Each cascade is embedded in the query plan. With this many keys it takes 2 to 12 MB.
KEYS_PER_CASCADE = 2_000_000

_LOWER_TEMPLATE = f"translate({{}}, '{ascii_uppercase}', '{ascii_lowercase}')"
_HOST_EXPR = _LOWER_TEMPLATE.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)')")
_PATH_EXPR = "regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)')"

# One-letter prefixes that identify the key type.
_ALLOW, _BLOCK, _DOMAIN = "a", "b", "d"


def with_url_verdicts(
    pages: DataFrame,
    rules: DataFrame,
    blocked_domains: DataFrame,
    keys_per_cascade: int = KEYS_PER_CASCADE,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``blocked_domain`` and ``verdict`` based on each row's ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.

    A rule matches its host and all subdomains if its path is a prefix of the URL's path. The longest
    matching ``rule`` (host and path) takes precedence, and block rules win ties. If no rule matches,
    a page is blocked if its host is a ``blocked_domain`` or a subdomain of one, and allowed otherwise.
    Duplicate pages, rules and domains do not affect verdicts, and either list may be empty. Existing
    columns with these five names are replaced and the rest are preserved. Empty input yields no rows.

    Args:
        rules: ``host``, ``path`` (empty, null, or starting with a slash) and ``verdict``. Rows without
            a host, or whose verdict is neither ``allow`` nor ``block``, are ignored.
        blocked_domains: ``host``; rows without one are ignored.
        keys_per_cascade: Larger key sets are hash-partitioned and applied in one pass per partition.
    """
    rule_keys = _build_rule_keys(rules, blocked_domains)
    nr_keys, max_labels, path_lengths = rule_keys.selectExpr(
        "count(*)", "max(size(split(host, '[.]')))", "collect_set(length(path))"
    ).first()
    url_keys = expr(_url_keys_expr(max_labels or 1, path_lengths))
    universe = pages.select(explode(url_keys).alias("key"))

    matches_col = unused_column_name(pages)
    with_matches = pages.withColumn(matches_col, expr("CAST(array() AS array<string>)"))
    nr_partitions = math.ceil(nr_keys / keys_per_cascade)
    for partition in range(nr_partitions):
        with_matches = (
            materialise(with_matches, "url-hits") if partition else with_matches
        )
        with_matches = with_matches.withColumn(
            matches_col,
            concat(
                matches_col,
                _filter_listed_keys(
                    url_keys, rule_keys, universe, partition, nr_partitions
                ),
            ),
        )

    matching_rules = f"filter({matches_col}, key -> NOT startswith(key, '{_DOMAIN}'))"
    best_rule = f"array_max(transform({matching_rules}, key -> named_struct('length', length(key), 'key', key))).key"
    matching_domain = (
        f"get(filter({matches_col}, key -> startswith(key, '{_DOMAIN}')), 0)"
    )
    is_blocked = (
        f"coalesce(startswith({best_rule}, '{_BLOCK}'), {matching_domain} IS NOT NULL)"
    )
    return with_exprs(
        with_matches,
        host=_HOST_EXPR,
        path=_PATH_EXPR,
        rule=f"substring({best_rule}, 2)",
        blocked_domain=f"substring({matching_domain}, 2)",
        verdict=f"if({is_blocked}, 'block', 'allow')",
    ).drop(matches_col)


def _build_rule_keys(rules: DataFrame, blocked_domains: DataFrame) -> DataFrame:
    """Return the lookup ``key`` and ``host`` of each rule and blocked domain, plus each rule's ``path``."""
    host_expr = f"{_LOWER_TEMPLATE.format('host')} AS host"
    kind_expr = f"CASE verdict WHEN 'allow' THEN '{_ALLOW}' WHEN 'block' THEN '{_BLOCK}' END AS kind"
    domains = blocked_domains.selectExpr(f"'{_DOMAIN}'", host_expr, "NULL")
    entries = rules.selectExpr(
        kind_expr, host_expr, "coalesce(path, '') AS path"
    ).union(domains)
    return entries.filter("kind IS NOT NULL AND host <> ''").selectExpr(
        "*", "concat_ws('', kind, host, path) AS key"
    )


def _url_keys_expr(max_labels: int, path_lengths: list[int]) -> str:
    """Build SQL for a URL's lookup keys, skipping longer host suffixes and other path lengths, which cannot match."""
    lengths_expr = (
        f"CAST(array({', '.join(map(str, sorted(path_lengths)))}) AS array<int>)"
    )
    return let(
        f"""concat(
            transform(domains, domain -> '{_DOMAIN}' || domain),
            transform(places, place -> '{_ALLOW}' || place),
            transform(places, place -> '{_BLOCK}' || place))""",
        parts=f"array({_HOST_EXPR}, {_PATH_EXPR})",
        domains=f"array_distinct(transform(sequence(1, {max_labels}), n -> substring_index(parts[0], '.', -n)))",
        prefixes=f"array_distinct(transform({lengths_expr}, n -> left(parts[1], n)))",
        places="flatten(transform(domains, domain -> transform(prefixes, prefix -> domain || prefix)))",
    )


def _filter_listed_keys(
    url_keys: Column,
    rule_keys: DataFrame,
    universe: DataFrame,
    partition: int,
    nr_partitions: int,
) -> Column:
    """Filter an array of keys to those that are in the given hash partition and in ``rule_keys``."""

    def in_partition(key: Column) -> Column:
        return pmod(xxhash64(key), lit(nr_partitions)) == partition

    cascade = BloomCascade.build(
        rule_keys.filter(in_partition(col("key"))),
        universe.filter(in_partition(col("key"))),
    )
    return F.filter(url_keys, lambda key: in_partition(key) & cascade.contains(key))

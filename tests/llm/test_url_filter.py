from __future__ import annotations

import random
import re

import duckdb
import pytest
from pyspark.sql.functions import col

from snowtrawl.llm import queries
from snowtrawl.llm.bloom_cascade import BloomCascade
from snowtrawl.llm.url_filter import with_url_verdicts
from tests.llm.support import (
    ascii_lower,
    get_final_plan,
    sort_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic test cases: (url, host, path, rule, verdict).
CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "HTTP://WWW.Example.ORG/es/A?x=/y#z",
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
    ("http://example.org/EN/12", "example.org", "/EN/12", "org/", "allow"),
    ("http://myexample.org/es/", "myexample.org", "/es/", "org/", "allow"),
    ("http://example.org?/es/", "example.org", "", None, "allow"),
    ("http://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
    ("://com/de/\nhttp://org/", "com", "/de/\nhttp://org/", "com/de/", "block"),
    (
        "http://É.free-bets.example.net#top",
        "É.free-bets.example.net",
        "",
        None,
        "block",
    ),
    (
        "http://free-bets.example.com/fr/1",
        "free-bets.example.com",
        "/fr/1",
        "com/fr/",
        "allow",
    ),
    (
        f"http://{'a.' * 50_000}com/de/",
        f"{'a.' * 50_000}com",
        "/de/",
        "com/de/",
        "block",
    ),
]


def test_url_verdicts_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{sample_dir}/pages.parquet'")
        expected = connection.sql(queries.URL_VERDICTS_SQL).fetchall()
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    assert collect_tuples(verdicts_df) == sort_rows(expected)
    assert not re.search("Join|Exchange|Python|Arrow", get_final_plan(verdicts_df))


def test_handles_edge_case_and_duplicate_urls(spark, tmp_path):
    pages_df = make_df(
        spark, "page_id bigint, url string", [(None, case[0]) for case in CASES * 2]
    )
    with_conflicting_columns(pages_df, "host").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    actual = collect_tuples(
        queries.url_verdicts(spark, str(tmp_path)), "host", "path", "rule", "verdict"
    )
    assert actual == sort_rows(case[1:] for case in CASES * 2)


def test_bloom_cascade_eliminates_first_level_false_positives(spark):
    universe_df = spark.range(60_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(universe_df.filter("id % 7 = 0"), universe_df)
    assert len(cascade.levels) > 2
    assert (
        universe_df.filter(cascade.levels[0].accepts(col("key"))).count()
        > 60_000 / 7 + 100
    )
    assert values(universe_df.filter(cascade.contains(col("key"))), "id") == list(
        range(0, 60_000, 7)
    )


@pytest.mark.parametrize("keys_per_cascade", [1000, 60])
def test_verdicts_are_independent_of_cascade_count(spark, keys_per_cascade):
    pages_df = spark.range(300).selectExpr(
        "id", "'http://www.s' || id || '.example/p' AS url"
    )
    domains_df = make_df(
        spark,
        "host string",
        [(None,), ("",), *((f"S{i}.example",) for i in range(0, 300, 3))],
    )
    tied_rules = [("allow", "s1.example", "/p"), ("block", "s1.example", "/p")]
    rules_df = make_df(
        spark,
        RULES_SCHEMA,
        [
            *tied_rules,
            ("allow", "s3.example", None),
            ("block", None, "/"),
            (None, "example", "/"),
        ],
    )
    verdicts_df = with_url_verdicts(
        with_conflicting_columns(pages_df, "verdict", "key", "parts"),
        rules_df,
        domains_df,
        keys_per_cascade,
    )
    assert values(verdicts_df.filter("verdict = 'block'"), "id") == [
        0,
        1,
        *range(6, 300, 3),
    ]


def test_empty_lists_allow_all_urls_and_empty_input_returns_no_rows(spark):
    pages_df = make_df(spark, "url string", [("http://a.example/",)])
    empty_domains_df = make_df(spark, "host string", [])
    assert values(
        with_url_verdicts(pages_df, make_df(spark, RULES_SCHEMA, []), empty_domains_df),
        "verdict",
    ) == ["allow"]
    assert (
        collect_tuples(
            with_url_verdicts(
                pages_df.limit(0),
                make_df(spark, RULES_SCHEMA, [("block", "a", "/")]),
                empty_domains_df,
            )
        )
        == []
    )


def reference_verdict(url: str | None, rules: list[tuple], domains: list[str]) -> tuple:
    host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = ascii_lower(host), slash + path
    matching_rules = [
        (len(rule_host + path_prefix), verdict, rule_host + path_prefix)
        for verdict, rule_host, path_prefix in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(path_prefix)
    ]
    is_blocklisted = any(f".{host}".endswith(f".{domain}") for domain in domains)
    _, verdict, rule = max(
        matching_rules, default=(0, "block" if is_blocklisted else "allow", None)
    )
    return url, host, path, rule, verdict


def test_random_url_verdicts_match_brute_force_reference(spark):
    rng = random.Random(0)

    def random_host() -> str:
        """Generate a synthetic hostname."""
        labels = [f"s{rng.randrange(30)}" for _ in range(rng.randint(0, 2))]
        return ".".join([*labels, "example", rng.choice(["com", "net", "org"])])

    domains = [
        host for host in (random_host() for _ in range(120)) if host.startswith("s")
    ]
    suffixes = ["", "/", "/es/x", "/en/12?q=/de/", "/de/#top", "/fr/", "?/es/", "/DE/"]
    urls = [
        f"{rng.choice(['http://', 'HTTP://W.', ''])}{random_host()}{rng.choice(suffixes)}"
        for _ in range(3000)
    ]
    rules_df = make_df(spark, RULES_SCHEMA, list(queries.URL_RULES))
    domains_df = make_df(spark, "host string", [*zip(domains)])
    verdicts_df = with_url_verdicts(
        make_df(spark, "url string", [*zip(urls)]), rules_df, domains_df
    )
    expected = sort_rows(
        reference_verdict(url, queries.URL_RULES, domains) for url in urls
    )
    assert (
        collect_tuples(verdicts_df, "url", "host", "path", "rule", "verdict")
        == expected
    )

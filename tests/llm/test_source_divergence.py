from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from snowtrawl.llm import iceberg, queries
from snowtrawl.llm.source_divergence import (
    SCALE,
    DivergenceConfig,
    compute_source_divergence,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    sort_rows,
    generate_text,
    query_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples

TEXTS_SCHEMA = "lang string, source string, text string"


def extract_terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_audit(rows: list[tuple], config: DivergenceConfig) -> list[tuple]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    result = []
    for lang, source, text in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_frequencies[lang or ""].update(set(extract_terms(text)))

    def compute_distribution(counts: Counter, vocabulary: list[str]) -> dict[str, int]:
        total = sum(counts[term] + config.smoothing for term in vocabulary)
        return {
            term: 1 + SCALE * (counts[term] + config.smoothing) // total
            for term in vocabulary
        }

    for lang, counts_by_source in term_counts.items():
        vocabulary = [
            term
            for term, n_docs in doc_frequencies[lang].items()
            if n_docs >= config.min_documents
        ]
        q = compute_distribution(sum(counts_by_source.values(), Counter()), vocabulary)
        distributions = {
            source: compute_distribution(counts, vocabulary)
            for source, counts in counts_by_source.items()
        }
        for source, p in distributions.items():
            l1_distances = {
                other_source: sum(abs(p[t] - other_p[t]) for t in vocabulary)
                for other_source, other_p in distributions.items()
            }
            del l1_distances[source]
            overrepresented_terms = {
                term: p[term] - q[term]
                for term in vocabulary
                if counts_by_source[source][term] and p[term] > q[term]
            }
            for part, scores, limit in (
                ("pair", l1_distances, None),
                ("term", overrepresented_terms, config.nr_terms),
            ):
                ranked = sorted(
                    scores.items(), key=lambda item: (-item[1], item[0].encode())
                )[:limit]
                result += [
                    (lang, source, part, *item, rank)
                    for rank, item in enumerate(ranked, start=1)
                ]
    return sort_rows(result)


def make_mixed_corpus() -> list[tuple]:
    """Build a corpus with edge-case rows and terms that end at or near each prefix length or are truncated mid-character."""
    rng = random.Random(0)
    boundary_terms = ["x" * length for length in (3, 4, 5, 7, 8, 9, 16, 17, 300)] + [
        "aééé",
        "aééê",
        "日本語",
        "😀",
        "ÿ",
        "Σ",
    ]
    rows = [
        (
            rng.choice(["en", "en", "el", None, ""]),
            rng.choice([f"s{rng.randrange(9)}", "hot", None]),
            f"{generate_text(i, 25)}, {'1'.join(rng.choices(boundary_terms, k=2))}",
        )
        for i in range(300)
    ]
    out_of_vocabulary_rows = [
        ("en", "digits", "1 2 3"),
        ("rare", "a", "one"),
        ("rare", "b", None),
        ("alone", "a", "word"),
    ]
    tied_rows = [("twins", source, "a b") for source in "abc" * 4]
    return [
        *rows,
        *out_of_vocabulary_rows,
        *tied_rows,
        *(("en", "odd", text) for _, text in EDGE_CASE_ROWS),
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    result_df = queries.source_divergence_audit(spark, sample_dir)
    assert result_df.dtypes[3:] == [
        ("item", "string"),
        ("value", "bigint"),
        ("rank", "int"),
    ]
    assert collect_tuples(result_df) == query_sample_rows(
        sample_dir, queries.SOURCE_DIVERGENCE_AUDIT_SQL
    )


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceConfig(min_documents=8),
        DivergenceConfig(3, 0, nr_terms=4, tile_terms=16, tile_sources=3),
    ],
)
def test_divergence_matches_python_reference(spark, large_scale, audit):
    rows = [row for row in make_mixed_corpus() if audit.smoothing or row[1] != "digits"]
    texts_df = with_conflicting_columns(
        make_df(spark, TEXTS_SCHEMA, rows).repartition(3), "term", "count", "value"
    )
    assert collect_tuples(
        compute_source_divergence(texts_df, audit)
    ) == reference_audit(rows, audit)


def test_counts_distinct_documents_per_prefix_at_each_level(spark, scratch):
    rows = make_mixed_corpus()
    postings_df = scratch.keep(
        iceberg.build_term_postings(make_df(spark, TEXTS_SCHEMA, rows).repartition(3))
    )
    for level, (min_length, prefix_length) in enumerate([(0, 4), (4, 8), (8, 16)]):
        expected = Counter(
            (lang or "", prefix)
            for lang, _, text in rows
            for prefix in {
                term[:prefix_length]
                for term in map(str.encode, extract_terms(text))
                if len(term) >= min_length
            }
        )
        actual = collect_tuples(
            iceberg.prefix_counts(postings_df, level), "lang", "prefix", "n_docs"
        )
        assert actual == sort_rows((*key, n) for key, n in expected.items())


@pytest.mark.parametrize("capacity", [1, 1 << 22])
def test_rare_prefixes_are_pruned_and_saturated_filter_preserves_results(
    spark, scratch, monkeypatch, capacity
):
    rng = random.Random(1)
    prefixes_per_level = []
    original_prefix_counts = iceberg.prefix_counts
    common_terms = ["".join(rng.choices("abcdefgh", k=10)) for _ in range(500)]
    rare_terms = ["".join(rng.choices("ijklmnopqrstuvwxyz", k=10)) for _ in range(3000)]
    rows = [("en", "s", " ".join(common_terms + rare_terms[i::10])) for i in range(10)]

    def spy_prefix_counts(*args):
        prefixes_per_level.append(original_prefix_counts(*args).count())
        return original_prefix_counts(*args)

    monkeypatch.setattr(iceberg, "prefix_counts", spy_prefix_counts)
    monkeypatch.setattr(iceberg, "MAX_SIEVE_WORDS", capacity)
    frequent_terms_df = iceberg.find_frequent_terms(
        scratch.keep(iceberg.build_term_postings(make_df(spark, TEXTS_SCHEMA, rows))),
        10,
        scratch,
    )
    assert collect_tuples(frequent_terms_df, "string(term)", "n_docs") == [
        (term, 10) for term in sorted(common_terms)
    ]
    assert (
        prefixes_per_level[1] == 3500 if capacity == 1 else prefixes_per_level[1] < 700
    )


def test_shares_are_exact_beyond_64_bits_and_empty_input_returns_no_rows(spark):
    count, total = 3 * 10**15 + 7, 9 * 10**15 + 1
    share_df = spark.sql(
        f"SELECT {DivergenceConfig().share(str(count), str(total))} FROM VALUES (7) AS t(nr_kept)"
    )
    assert collect_tuples(share_df) == [(1 + SCALE * (count + 5) // (total + 35),)]
    assert (
        collect_tuples(compute_source_divergence(make_df(spark, TEXTS_SCHEMA, [])))
        == []
    )

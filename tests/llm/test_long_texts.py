"""Test every operator and stage on a 20 MB document, many times what a task normally holds in memory at once."""

from __future__ import annotations

import random
import string

import pytest

import corpus_pipeline
from snowtrawl.llm import queries
from snowtrawl.llm.source_divergence import DivergenceConfig, compute_source_divergence
from snowtrawl.llm.spelling import count_words, group_spellings
from tests.llm.support import generate_text
from tests.support import make_df, collect_tuples, values

NR_LINES, LINE_WORDS = 20_000, 100
LAST_LINE = f"{generate_text(1, 59)} strangeword"
ITEM = generate_text(2, 13)
NR_WORDS = NR_LINES * LINE_WORDS + 13 + 60


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a synthetic dataset whose long document ends with a benchmark item and the full text of another document."""
    rng = random.Random(0)
    path = tmp_path_factory.mktemp("long")
    vocabulary = [
        "".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(5000)
    ]
    lines = [" ".join(rng.choices(vocabulary, k=LINE_WORDS)) for _ in range(NR_LINES)]
    text = "\n".join([*lines, ITEM, LAST_LINE])
    assert len(text) > 20_000_000
    documents = [(1, LAST_LINE, "en", "short"), (2, text, "en", "long")]
    tables = {
        "documents": make_df(
            spark, "doc_id bigint, text string, lang string, source string", documents
        ),
        "labels": make_df(spark, "doc_id bigint, toxic int", [(1, 1), (2, 0)]),
        "benchmark": make_df(spark, "item_id bigint, text string", [(1, ITEM)]),
        "pages": make_df(
            spark, "page_id bigint, url string", [(2, f"https://a.com/de/{text}")]
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


@pytest.mark.parametrize(
    ("query", "condition"),
    [
        (queries.token_counts, f"n_words = {NR_WORDS}"),
        (queries.line_dedup, f"n_removed_lines = 1 AND endswith(text, '{ITEM}')"),
        (queries.toxicity, "doc_id = 2 AND score BETWEEN 0 AND 1"),
        (queries.quality_rules, f"n_words = {NR_WORDS} AND kept"),
        (
            queries.language_model_scores,
            f"n_tokens = {NR_WORDS + 1} AND score < -n_tokens",
        ),
        (
            queries.harmonic_packing,
            f"start + length = doc_tokens AND doc_tokens > {NR_WORDS}",
        ),
        (queries.simhash_groups, "component_id = 2"),
        (queries.url_verdicts, "verdict = 'block' AND endswith(path, 'strangeword')"),
        (
            queries.token_shards,
            f"start + length = doc_tokens AND doc_tokens > {NR_WORDS}",
        ),
        (queries.benchmark_contamination, f"n_words = {NR_WORDS} AND n_hit = 13"),
        (queries.ngram_jaccard_join, f"n_shingles = {NR_WORDS - 4} AND n_links = 0"),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_query_processes_long_text_without_truncation(spark, folder, query, condition):
    assert query(spark, folder).filter(condition).count() == 1


def test_vocabularies_include_last_word_of_long_text(spark, folder):
    documents_df = queries.read_parquet_table(spark, folder, "documents")
    assert values(
        group_spellings(count_words(documents_df)).filter("word = 'strangeword'"), "n"
    ) == [2]
    divergence_df = compute_source_divergence(
        documents_df, DivergenceConfig(min_documents=2, nr_terms=99)
    )
    assert values(divergence_df.filter("item = 'strangeword'"), "source") == [
        "long",
        "short",
    ]


def test_pipeline_removes_only_last_two_lines_of_long_text(spark, folder):
    output_lengths = dict(
        collect_tuples(
            corpus_pipeline.run(spark, folder).groupBy("doc_id").sum("length")
        )
    )
    input_lengths = dict(
        collect_tuples(
            queries.harmonic_packing(spark, folder).groupBy("doc_id").sum("length")
        )
    )
    assert (
        output_lengths[1] == input_lengths[1]
        and 13 + 60 <= input_lengths[2] - output_lengths[2] < 250
    )

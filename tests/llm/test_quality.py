from __future__ import annotations

import base64
import math
import random
import re
import string
from collections import Counter, defaultdict
from dataclasses import replace
from pydoc_data.topics import topics

import numpy as np
import pytest
import zstandard

from snowtrawl.llm import queries
from snowtrawl.llm.quality import (
    CompressionBands,
    fit_bands,
    filter_by_quality,
    with_quality,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_final_plan,
    sort_rows,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples, values

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id: int | None, text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [
        tuple(doc_words[start : start + 8]) for start in range(len(doc_words) - 7)
    ]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + k
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    base_failed = len(doc_words) < 20 or 100 * n_repeat_words > 30 * len(doc_words)
    return (
        doc_id,
        len(doc_words),
        len("".join(doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


class ReferenceBands:
    """Row-by-row reference implementation of the fitted compression-ratio filter."""

    def __init__(self, texts: list[str]):
        self.seen = defaultdict(list)
        for text in filter(None, set(texts)):
            bytes_per_char, script, letter_signature = self.traits(text)
            (length, ratio), *_ = parts = self.parts(text)
            if (
                self.default(length, 1) / bytes_per_char
                <= ratio
                <= self.default(length, 2)
            ):
                for part_index, (length, ratio) in enumerate(parts):
                    knot = min(
                        round(2 * math.log2(length)),
                        19 if part_index and length < 1024 else 62,
                    )
                    for signature in (letter_signature, None):
                        self.seen[part_index > 0, script, signature, knot].append(
                            round(ratio + 1e-12, 3)
                        )
        self.quartiles = {
            key: np.percentile(ratios, [25, 50, 75])
            for key, ratios in self.seen.items()
        }

    @staticmethod
    def traits(text: str) -> tuple[float, int, int]:
        data = text.encode().lower()
        counts = Counter(re.sub(rb"[^a-z\x80-\xBF]", b"", data))
        top_bytes = sorted(sorted(range(256), key=lambda byte: -counts[byte])[:4])
        return (
            len(data) / len(text),
            round(4 * len(data) / len(text)),
            int.from_bytes(top_bytes) % 251,
        )

    @staticmethod
    def parts(text: str) -> list[tuple[int, float]]:
        data = text.encode()
        segments = [
            data,
            *(data[start : start + 1024] for start in range(0, len(data), 1024)),
        ]
        return [
            (len(segment), min(len(zstandard.compress(segment, 3)) / len(segment), 1))
            for segment in segments
        ]

    @staticmethod
    def default(length: float, column: int) -> float:
        limits = np.array(CompressionBands().limits)
        return np.interp(math.log(length), np.log(limits[:, 0]), limits[:, column])

    def limit(
        self, is_chunk: bool, script: int, letter_signature: int | None, knot: int
    ) -> float:
        """Return the language's lower bound, or the script's upper bound if ``letter_signature`` is None."""
        key = (is_chunk, script, letter_signature, knot)
        length = 2 ** (knot / 2)
        q1, median, q3 = self.quartiles.get(key, (0, 0, 0))
        if letter_signature is None:
            estimate = median + median / max(len(self.seen[key]), 1)
            estimate += max(2.5 * (q3 - q1) + 32 / length, 0.08 * median)
            prior = min(
                self.default(length, 2),
                self.limit(is_chunk, script, None, knot - 1) if knot else 1,
            )
        else:
            estimate = median - max(2.5 * (q3 - q1), 0.06 * median)
            prior = self.default(length, 1) * 4 / script
        return (len(self.seen[key]) * estimate + 3 * prior) / (len(self.seen[key]) + 3)

    def keeps(self, text: str) -> bool:
        (bytes_per_char, script, letter_signature), outlier_bytes = (
            self.traits(text),
            [],
        )
        for part_index, (length, ratio) in enumerate(self.parts(text)):
            knot, fraction = divmod(2 * math.log2(length), 1)
            floor, ceiling = (
                np.interp(
                    fraction,
                    [0, 1],
                    [
                        self.limit(part_index > 0, script, signature, int(knot) + step)
                        for step in (0, 1)
                    ],
                )
                for signature in (letter_signature, None)
            )
            in_bounds = (
                max(floor, self.default(length, 1) / bytes_per_char)
                <= ratio
                <= min(ceiling, self.default(length, 2))
            )
            outlier_bytes.append(0 if in_bounds else length)
        return not outlier_bytes[0] and sum(outlier_bytes[1:]) <= 0.2 * len(
            text.encode()
        )


def test_kept_flags_match_reference(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    reference = ReferenceBands([text for _, text in rows])
    expected = [
        (doc_id, not reference_metrics(doc_id, text)[-1] and reference.keeps(text))
        for doc_id, text in rows
    ]
    assert collect_tuples(
        queries.quality_rules(spark, sample_dir), "doc_id", "kept"
    ) == sort_rows(expected)


def compute_retention_rates(spark, rows: list[tuple]) -> list[float]:
    """Return the retention rate under fitted bands for each negative doc_id, among texts that pass the word rules."""
    corpus_df = make_documents_df(spark, rows)
    quality_df = with_quality(corpus_df, fit_bands(corpus_df)).filter(
        "doc_id < 0 AND NOT base_failed"
    )
    return values(
        quality_df.selectExpr("doc_id", "int(kept) AS kept")
        .groupBy("doc_id")
        .avg("kept"),
        "`avg(kept)`",
    )


def test_retains_minority_scripts_at_two_percent_of_corpus(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    rows = read_sample_rows(large_sample_dir, "documents", "doc_id", "text")
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "quality"))
    clean_texts = [text.lower() for doc_id, text in rows if labels.get(doc_id) == 1]
    # Synthetic test data: map each Latin letter to a Greek, Cyrillic or CJK character.
    for script_id, first_char in enumerate("αа一", start=1):
        char_map = {ord("a") + offset: ord(first_char) + offset for offset in range(26)}
        rows += [
            (-script_id, text.translate(char_map))
            for text in clean_texts[script_id::3][: len(rows) // 50]
        ]
    retention_rates = compute_retention_rates(spark, rows)
    assert len(retention_rates) == 3 and min(retention_rates) >= 0.95


def test_real_english_is_not_filtered_by_other_languages_thresholds(spark, sample_dir):
    topics_without_tables = sorted(
        (text for text in topics.values() if "+--" not in text), key=len
    )
    english_rows = [
        (-1, " ".join(text.split())) for text in topics_without_tables[-20:]
    ]
    assert (
        compute_retention_rates(
            spark,
            read_sample_rows(sample_dir, "documents", "doc_id", "text") + english_rows,
        )[0]
        >= 0.9
    )


def test_ceilings_tighten_gradually_as_sample_grows(spark):
    rows = [(i, f"{generate_text(0, 200)} {i}") for i in range(10, 22)]
    ceilings = [
        dict(fit_bands(make_documents_df(spark, rows[:count])).ceilings)[4][20]
        for count in (1, 9, 10, 11)
    ]
    assert (
        ceilings == sorted(ceilings, reverse=True) and ceilings[1] - ceilings[3] < 0.02
    )


def test_query_matches_reference_metrics_and_retains_good_documents(spark, sample_dir):
    quality_df = queries.quality_rules(spark, sample_dir)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    assert collect_tuples(quality_df, *METRIC_COLUMNS) == sort_rows(
        reference_metrics(*row) for row in rows
    )

    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "quality"))
    results = collect_tuples(quality_df, "doc_id", "base_failed", "kept")
    assert not any(failed and kept for _, failed, kept in results)
    good_kept, bad_kept = (
        [
            kept
            for doc_id, failed, kept in results
            if not failed and labels.get(doc_id) == label
        ]
        for label in (1, 0)
    )
    assert sum(good_kept) > 0.99 * len(good_kept) and sum(bad_kept) < 0.7 * len(
        bad_kept
    )

    default_rejected_df = with_quality(
        queries.read_parquet_table(spark, sample_dir, "documents")
    ).filter("NOT (kept OR base_failed)")
    assert 1 not in map(labels.get, values(default_rejected_df, "doc_id"))


def test_fitted_bands_reject_padding_and_are_not_narrowed_by_duplicates(spark):
    clean_rows = [(i, generate_text(i, 400 + i)) for i in range(300)]
    duplicate_rows = [
        (1000 + i, f"{generate_text(0, 500)} {i % 200}") for i in range(600)
    ]
    docs_df = make_documents_df(
        spark,
        [
            *clean_rows,
            *duplicate_rows,
            (-1, generate_text(-1, 400).replace(" ", " | ")),
            *EDGE_CASE_ROWS,
        ],
    )
    assert (
        values(with_quality(docs_df).filter("NOT (kept OR base_failed)"), "doc_id")
        == []
    )
    assert values(
        with_quality(docs_df, fit_bands(docs_df)).filter("NOT (kept OR base_failed)"),
        "doc_id",
    ) == [-1]
    assert fit_bands(make_documents_df(spark, [])).floors == ()


def generate_random_words(alphabet: str, n_words: int, word_length: int) -> str:
    """Generate random fixed-length words to simulate corrupted text."""
    rng = random.Random(n_words)
    return " ".join(
        "".join(rng.choices(alphabet, k=word_length)) for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def fitted(spark):
    return fit_bands(
        make_documents_df(
            spark, [(i, generate_text(i, int(40 * 1.008**i))) for i in range(500)]
        )
    )


def test_fitted_ceilings_reject_random_letters_and_hex(spark, fitted):
    sizes = (150, 300, 600, 20_000)
    # Skip the smallest size: at about 1 KB, hex compresses like prose that quotes a key.
    texts = [generate_random_words("0123456789abcdef", size, 7) for size in sizes[1:]]
    texts += [generate_random_words(string.ascii_lowercase, size, 7) for size in sizes]
    noise_df = make_documents_df(spark, list(enumerate(texts)))
    assert all(values(with_quality(noise_df).filter("n_words <= 600"), "kept"))
    assert values(with_quality(noise_df, fitted), "reason") == ["incompressible"] * 7
    assert all(
        values(
            with_quality(
                make_documents_df(
                    spark, [(size, generate_text(-size, size)) for size in sizes]
                ),
                fitted,
            ),
            "kept",
        )
    )


def test_fitted_chunk_limits_detect_corruption_missed_by_document_ratio(spark, fitted):
    # Synthetic test data, deliberately corrupted.
    padded = generate_text(1, 330).replace(" ", " | ")
    noise = generate_random_words("0123456789abcdef", 330, 7)
    docs_df = make_documents_df(
        spark,
        list(
            enumerate(
                f"{prefix} {generate_text(2, 1200)}"
                for prefix in (generate_text(1, 330), padded, noise)
            )
        ),
    )
    assert all(
        values(
            with_quality(
                docs_df,
                replace(fitted, chunk_floors=(), chunk_ceilings=(), ceilings=()),
            ),
            "kept",
        )
    )
    chunk_quality_df = with_quality(docs_df, replace(fitted, floors=(), ceilings=()))
    assert collect_tuples(chunk_quality_df, "doc_id", "reason") == [
        (0, None),
        (1, "repetitive"),
        (2, "incompressible"),
    ]


def test_edge_case_metrics_match_reference(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a " * 8),
        (21, "a " * 9),
        (22, "x\n \n \nx\nx \n\x1c\n\x1c"),
        (23, "a b c d"),
    ]
    quality_df = with_quality(
        with_conflicting_columns(make_documents_df(spark, rows), "kept", "n_words")
    )
    assert collect_tuples(quality_df, *METRIC_COLUMNS) == sort_rows(
        reference_metrics(*row) for row in rows
    )
    assert collect_tuples(with_quality(make_documents_df(spark, []))) == []


def test_bands_reject_corrupted_texts_that_pass_word_rules(spark):
    # Synthetic test data, deliberately corrupted.
    noise = base64.encodebytes(random.Random(0).randbytes(3000)).decode()
    template = "\n".join(f"item {i} has the status ok" for i in range(200))
    texts = [generate_text(1, 25), generate_text(2, 5000), template, noise]
    texts += [
        f"{generate_text(3, 1500)}\n{noise}",
        f"{generate_text(4, 1500)} {template}",
    ]
    results = collect_tuples(
        with_quality(make_documents_df(spark, list(enumerate(texts)))),
        "doc_id",
        "reason",
        "compression_ratio",
    )

    assert [row[1] for row in results] == [
        None,
        None,
        "repetitive",
        "incompressible",
        "incompressible",
        "repetitive",
    ]
    assert [row[2] for row in results] == [
        len(zstandard.compress(text.encode(), 3)) / len(text) for text in texts
    ]
    assert all(0.25 < ratio < 0.6 for _, _, ratio in results[4:])


def test_filter_preserves_columns_and_evaluates_udf_once(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "kept")
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, -9, 6, 8, 8, 8)
    ]
    assert get_final_plan(filtered_df).count("ArrowEvalPython") == 1

from __future__ import annotations

import random
import re
import string
import zlib

import numpy as np
import pytest

from snowtrawl.llm import queries, toxicity
from snowtrawl.llm.toxicity import TrainingConfig, train_toxicity_model
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import make_df, collect_tuples, values

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Synthetic test data: "grzkwimp" is a placeholder for an insult.
EXAMPLES = [
    (100 + i, f"{generate_text(i, 40)} {'grzkwimp' * (i % 5 == 0)}") for i in range(200)
]
EXAMPLE_LABELS = [(doc_id, int("grzkwimp" in text)) for doc_id, text in EXAMPLES]


@pytest.fixture(scope="module")
def model(spark):
    edge_case_labels = [(1, 0), (8, 0), (8, 0), (None, 1), (4, None), (5, 7), (999, 1)]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, EXAMPLES + EDGE_CASE_ROWS), "toxic", "hash"
    )
    return train_toxicity_model(
        docs_df, make_df(spark, LABELS_SCHEMA, EXAMPLE_LABELS + edge_case_labels)
    )


def test_held_out_precision_and_recall_exceed_ninety_percent(spark, sample_dir):
    large_sample_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = dict(read_sample_rows(large_sample_dir, "labels", "doc_id", "toxic"))
    rows = collect_tuples(queries.toxicity(spark, large_sample_dir))
    assert [row[0] for row in rows] == sorted(
        doc_id
        for (doc_id,) in read_sample_rows(large_sample_dir, "documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)

    y_true, y_pred = np.array(
        [(labels[row[0]], row[3]) for row in rows if row[1] and row[0] in labels]
    ).T
    assert (y_true & y_pred).sum() > 0.9 * max(y_true.sum(), y_pred.sum())


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    def train_and_score(run_name: str, labels: list[tuple]) -> list[tuple]:
        make_documents_df(spark, EXAMPLES).write.parquet(
            f"{tmp_path}/{run_name}/documents.parquet"
        )
        make_df(spark, LABELS_SCHEMA, labels).write.parquet(
            f"{tmp_path}/{run_name}/labels.parquet"
        )
        return collect_tuples(queries.toxicity(spark, f"{tmp_path}/{run_name}"))

    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in EXAMPLE_LABELS
    ]
    assert train_and_score("true", EXAMPLE_LABELS) == train_and_score(
        "flipped", flipped_labels
    )


def test_detects_unseen_misspellings_of_toxic_word(spark, model):
    suffixes = ["GRZKWIMP!", "grzkwimps", "ggrzkwimp", "grzkwimb", "walnut"]
    docs_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(999, 30)} {suffix}")
            for i, suffix in enumerate(suffixes)
        ],
    )
    assert collect_tuples(model.score(docs_df), "doc_id", "predicted") == [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 0),
    ]


def test_learns_rare_words_in_large_toxic_vocabulary(spark):
    # Synthetic test data: random strings are placeholders for insults, and the last 100 occur less often.
    rng = random.Random(0)
    insults = ["".join(rng.choices(string.ascii_lowercase, k=10)) for _ in range(250)]
    suffixes = [*insults * 10, *insults[:150] * 5, *[""] * 8000]
    train_df = make_documents_df(
        spark,
        [(i, f"{generate_text(i, 12)} {suffix}") for i, suffix in enumerate(suffixes)],
    )
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [(i, int(bool(suffix))) for i, suffix in enumerate(suffixes)],
    )
    trained_model = train_toxicity_model(train_df, labels_df)
    test_df = make_documents_df(
        spark,
        [
            (i, f"{generate_text(20_000 + i, 12)} {word}")
            for i, word in enumerate(["", *insults])
        ],
    )
    assert values(trained_model.score(test_df).filter("predicted = 0"), "doc_id") == [0]


def test_edge_cases_are_non_toxic_and_blank_texts_get_bias_only_score(spark, model):
    scored_df = model.score(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS), "score")
    )
    assert values(scored_df, "predicted") == [0] * len(EDGE_CASE_ROWS)
    bias_only_score = np.exp(model.bias[1]) / np.exp(model.bias).sum()
    assert values(scored_df.filter("doc_id IN (1, 2, 3)"), "score") == pytest.approx(
        [bias_only_score] * 3
    )
    assert collect_tuples(model.score(make_documents_df(spark, []))) == []


def test_scores_are_one_half_without_training_data(spark):
    untrained_model = train_toxicity_model(
        make_documents_df(spark, []), make_df(spark, LABELS_SCHEMA, [])
    )
    assert set(
        values(untrained_model.score(make_documents_df(spark, EDGE_CASE_ROWS)), "score")
    ) == {0.5}


def test_training_sample_is_deduplicated_and_capped_per_label(spark, scratch):
    docs_df = make_documents_df(spark, EXAMPLES * 2)
    labels_df = make_df(spark, LABELS_SCHEMA, EXAMPLE_LABELS)
    sample_df, label_counts = toxicity._sample_training_data(
        docs_df, labels_df, TrainingConfig(max_per_label=50), scratch
    )
    assert values(sample_df, "label") == [0] * 50 + [1] * 40
    assert label_counts.tolist() == [160, 40]


def reference_score(model: toxicity.ToxicityModel, text: str | None) -> float:
    def hash_to_bucket(ngram: str) -> int:
        state = 0
        for character in ngram:
            state = (state ^ state >> 15 ^ ord(character)) * 0x9E3779B1 % 2**32
        return state >> (32 - toxicity.BUCKET_BITS)

    delimited_words = [
        f"<{word}>"
        for word in re.findall(r"[0-9a-z\x80-\U0010FFFF]+", (text or "").lower())
    ]
    ngrams = [
        word[start : start + n]
        for word in delimited_words
        for n in toxicity.NGRAM_LENGTHS
        for start in range(len(word) - n + 1)
    ]
    embeddings = dict(zip(model.buckets.tolist(), model.embeddings))
    zero_vector = np.zeros(len(model.layer))
    mean_embedding = sum(
        (embeddings.get(hash_to_bucket(ngram), zero_vector) for ngram in ngrams),
        zero_vector,
    ) / max(len(ngrams), 1)
    exp_logits = np.exp(mean_embedding @ model.layer + model.bias)
    return exp_logits[1] / exp_logits.sum()


def test_scores_match_reference_softmax_on_mean_ngram_embedding(spark, model):
    rows = [
        (1, None),
        (2, "a"),
        (3, "Ünï 日本語, GRZKWIMP's 😀 " + generate_text(3, 300)),
        *EXAMPLES[:12],
    ]
    expected = [
        (doc_id, pytest.approx(reference_score(model, text), rel=1e-4))
        for doc_id, text in rows
    ]
    assert (
        collect_tuples(model.score(make_documents_df(spark, rows)), "doc_id", "score")
        == expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    config = TrainingConfig(dimensions=3)
    features = rng.random((6, 4)) * (rng.random((6, 4)) < 0.6)
    labels = np.arange(6) % 2
    weights = rng.random(6)
    bounds = np.append(0, np.count_nonzero(features, axis=1).cumsum())
    examples = toxicity._TrainingExamples(
        features.nonzero()[1], features[features > 0], bounds, labels, weights
    )
    base_params = rng.random(20)

    def compute_loss(params: np.ndarray) -> float:
        logits = (
            features @ params[:12].reshape(4, 3) @ params[12:18].reshape(3, 2)
            + params[18:]
        )
        cross_entropy = (
            np.log(np.exp(logits).sum(axis=1)) - logits[np.arange(6), labels]
        )
        return (
            weights @ cross_entropy + config.penalty / 2 * np.square(params[:18]).sum()
        )

    expected = [
        (compute_loss(base_params + step) - compute_loss(base_params - step)) / 2e-6
        for step in np.eye(20) * 1e-6
    ]
    assert examples.gradient(base_params, config) == pytest.approx(expected, abs=1e-6)


def test_sharded_training_gives_same_predictions(spark, model):
    docs_df = make_documents_df(spark, EXAMPLES)
    sharded_model = train_toxicity_model(
        docs_df,
        make_df(spark, LABELS_SCHEMA, EXAMPLE_LABELS),
        TrainingConfig(shard_entries=200),
    )
    assert collect_tuples(
        sharded_model.score(docs_df), "doc_id", "predicted"
    ) == collect_tuples(model.score(docs_df), "doc_id", "predicted")

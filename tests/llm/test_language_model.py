from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from snowtrawl.llm import language_model, layers, queries, unigram
from snowtrawl.llm.attention import Architecture, Evaluation
from snowtrawl.llm.language_model import train_language_model, with_subwords
from snowtrawl.llm.rare_ids import IdEvaluation, RowAdagrad, HierarchicalSoftmaxTrees
from snowtrawl.llm.unigram import unigram_scores
from tests.llm.support import (
    EDGE_CASE_ROWS,
    ascii_lower,
    make_documents_df,
    sort_rows,
    reference_token_ids,
    read_sample_rows,
    with_conflicting_columns,
    words,
)
from tests.support import collect_tuples, values

TINY_ARCHITECTURE = Architecture(width=6, fan_out=3, window=5, stride=3)


def reference_baseline_scores(
    rows: list[tuple], train_rows: list[tuple]
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return [*words(ascii_lower(text)), ""]

    counts = Counter(token for _, text in train_rows for token in tokenize(text))
    total = counts.total()
    counts_per_doc = [
        (doc_id, [counts[token] for token in tokenize(text)]) for doc_id, text in rows
    ]
    denominator = total + len(counts) + 1
    return sort_rows(
        (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            total,
            sum(math.log10((count + 1) / denominator) for count in token_counts),
        )
        for doc_id, token_counts in counts_per_doc
    )


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 7 == 2


@pytest.fixture
def parameters() -> np.ndarray:
    return np.random.default_rng(1).normal(
        0, 0.7, len(TINY_ARCHITECTURE.initial_parameters(np.ones(9), seed=0))
    )


def reference_log_probability(
    parameters: np.ndarray, context: list[int], target: int
) -> float:
    def softmax(logits: np.ndarray) -> np.ndarray:
        return np.exp(logits) / np.exp(logits).sum()

    weights = TINY_ARCHITECTURE.unpack(parameters)
    embeddings = weights.embeddings[context]
    attention = softmax(
        embeddings @ (embeddings[-1] @ weights.query)
        + weights.distance_bias[: len(context)][::-1]
    )
    hidden = np.append(
        np.tanh(
            embeddings[-1] @ weights.from_token
            + attention @ embeddings @ weights.from_context
        )[:-1],
        1,
    )
    group, member = divmod(target, TINY_ARCHITECTURE.fan_out)
    return math.log(
        softmax(hidden @ weights.to_group)[group]
        * softmax(hidden @ weights.to_member[group])[member]
    )


def test_batched_windows_score_each_symbol_once_with_causal_context(parameters):
    sequences = [[4], [1, 2, 3], [0, 8, 7, 7, 2, 5, 1, 3, 6, 0]]
    windows = TINY_ARCHITECTURE.windows(
        np.concatenate(sequences), np.array([0, 1, 4, 14]), filler=8
    )
    log_probs = Evaluation(
        TINY_ARCHITECTURE, parameters, windows.symbols
    ).log_probabilities()
    expected = [
        reference_log_probability(
            parameters,
            [8, 8, 8, *symbols][position - position % 3 : position + 3],
            symbol,
        )
        for symbols in sequences
        for position, symbol in enumerate(symbols)
    ]
    assert log_probs[windows.is_target] == pytest.approx(expected)


def test_next_symbol_probabilities_sum_to_one(parameters):
    windows = np.array([[1, 5, 2, 7, 0, target] for target in range(9)])
    assert np.exp(
        Evaluation(TINY_ARCHITECTURE, parameters, windows).log_probabilities()[:, -1]
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(parameters):
    windows = TINY_ARCHITECTURE.windows(
        np.random.default_rng(2).integers(0, 9, 20), np.array([0, 7, 20]), filler=8
    )

    def loss(params: np.ndarray) -> float:
        return (
            -Evaluation(TINY_ARCHITECTURE, params, windows.symbols)
            .log_probabilities()[windows.is_target]
            .mean()
        )

    expected = [
        (loss(parameters + step) - loss(parameters - step)) / 2e-6
        for step in np.eye(len(parameters)) * 1e-6
    ]
    gradient = Evaluation(TINY_ARCHITECTURE, parameters, windows.symbols).gradient(
        windows.is_target
    )
    assert gradient == pytest.approx(expected, abs=1e-6)


@pytest.mark.parametrize("width", [5, 6])
def test_multi_block_batch_matches_per_window_evaluation(width):
    architecture = Architecture(width=width, fan_out=2, window=8, stride=6)
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, architecture.nr_parameters)
    symbols = rng.integers(0, architecture.nr_symbols, (512, 9))
    is_target = np.ones((512, 6), np.bool_)
    batched = Evaluation(architecture, parameters, symbols)
    per_window = [Evaluation(architecture, parameters, row[None]) for row in symbols]
    assert batched.log_probabilities() == pytest.approx(
        np.vstack([evaluation.log_probabilities() for evaluation in per_window])
    )
    assert batched.gradient(is_target) == pytest.approx(
        sum(evaluation.gradient(is_target[:1]) for evaluation in per_window) / 512
    )


@pytest.mark.parametrize(
    "power, to_exponent", [(np.exp, 1.0), (np.exp2, 1 / math.log(2))]
)
def test_uneven_blocks_match_per_window_evaluation_with_exp_and_exp2(
    monkeypatch, power, to_exponent
):
    architecture = Architecture()
    rng = np.random.default_rng(0)
    parameters = rng.normal(0, 0.5, architecture.nr_parameters)
    symbols = rng.integers(0, architecture.nr_symbols, (67, 33))
    is_target = rng.random((67, 24)) < 0.8
    per_window = [Evaluation(architecture, parameters, row[None]) for row in symbols]
    log_probs = np.vstack([evaluation.log_probabilities() for evaluation in per_window])
    gradient = sum(
        evaluation.gradient(mask) * mask.sum()
        for evaluation, mask in zip(per_window, is_target)
    )

    monkeypatch.setattr(layers, "_POWER", power)
    monkeypatch.setattr(layers, "_TO_EXPONENT", to_exponent)
    batched = Evaluation(architecture, parameters, symbols)
    assert batched.log_probabilities() == pytest.approx(log_probs)
    assert batched.gradient(is_target) * is_target.sum() == pytest.approx(gradient)
    step = rng.normal(0, 1e-7, architecture.nr_parameters)
    before, after = (
        Evaluation(architecture, parameters + delta, symbols).log_probabilities()
        for delta in (-step, step)
    )
    assert (before - after)[is_target].sum() == pytest.approx(
        2 * gradient @ step, rel=1e-5
    )


@pytest.mark.parametrize("learns, max_bytes", [(False, 300), (True, 700)])
def test_batch_peak_memory_per_position_is_bounded(learns, max_bytes):
    architecture = Architecture()
    is_target = np.ones((512, 24), np.bool_)
    parameters = architecture.initial_parameters(
        np.ones(architecture.nr_symbols), seed=0
    )
    symbols = np.random.default_rng(0).integers(
        0, architecture.nr_symbols, (512, 33), np.uint16
    )
    tracemalloc.start()
    try:
        evaluation = Evaluation(architecture, parameters, symbols)
        result = (
            evaluation.gradient(is_target) if learns else evaluation.log_probabilities()
        )
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.isfinite(result).all() and peak / is_target.size < max_bytes


def test_adagrad_sums_gradients_of_duplicate_rows_before_update():
    rng = np.random.default_rng(0)
    vectors = np.zeros((9, 6))
    expected = np.zeros((9, 6))
    squared_grad_sums = np.ones((9, 1))
    optimizer = RowAdagrad(vectors)
    for size in (20, 0, 3, 12):
        row_indices = rng.integers(0, 9, size)
        grads = rng.normal(size=(size, 6))
        summed_grads = np.zeros((9, 6))
        optimizer.step(row_indices, grads, 0.1)
        np.add.at(summed_grads, row_indices, grads)
        squared_grad_sums += np.square(summed_grads).mean(axis=1, keepdims=True)
        expected -= 0.1 * summed_grads / np.sqrt(squared_grad_sums)
    assert vectors == pytest.approx(expected)


def test_scores_are_finite_with_large_weights():
    parameters = (
        np.random.default_rng(0)
        .normal(0, 100, TINY_ARCHITECTURE.nr_parameters)
        .astype(np.float32)
    )
    TINY_ARCHITECTURE.unpack(parameters).distance_bias[:] = 0
    assert np.isfinite(
        Evaluation(
            TINY_ARCHITECTURE, parameters, np.arange(6)[None]
        ).log_probabilities()
    ).all()


def test_query_baseline_matches_reference_and_model_beats_subword_unigram_on_held_out_set(
    spark, sample_dir
):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    train_rows = [row for row in rows if not is_held_out(row[0])]
    scores_df = queries.language_model_scores(spark, sample_dir)
    actual = collect_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == [
        pytest.approx(row, rel=1e-9)
        for row in reference_baseline_scores(rows, train_rows)
    ]

    token_ids = {
        k: [
            *reference_token_ids(
                "".join(f" {word}" for word in words(ascii_lower(text)))
            ),
            -1,
        ]
        for k, text in rows
    }
    assert collect_tuples(scores_df, "doc_id", "held_out", "n_subwords") == [
        (k, is_held_out(k), len(token_ids[k])) for k in sorted(token_ids)
    ]
    counts = Counter(
        token_id for doc_id, _ in train_rows for token_id in token_ids[doc_id]
    )
    total = counts.total() + 50_257
    unigram_score = sum(
        math.log10((counts[token_id] + 1) / total)
        for k in token_ids
        if is_held_out(k)
        for token_id in token_ids[k]
    )
    assert 0.9 * unigram_score < sum(values(scores_df.filter("held_out"), "score")) < 0


def test_attention_learns_context_beyond_previous_word(spark, scratch):
    rng = random.Random(0)
    phrases = ["red and red", "blue and blue", "green and green"]
    rows = [(i, " so ".join(rng.choices(phrases, k=400))) for i in range(300)]
    model = train_language_model(
        scratch.keep(with_subwords(make_documents_df(spark, rows)))
    )
    eval_df = make_documents_df(
        spark,
        [(0, "red and red so blue and blue"), (1, "red and blue so blue and red")],
    )
    (_, consistent_score), (_, swapped_score) = collect_tuples(
        model.score(with_subwords(eval_df)), "doc_id", "score"
    )
    assert consistent_score > swapped_score + 2
    assert np.bincount(model.symbols, np.exp(model.log_shares)) == pytest.approx(1)


def test_distinguishes_words_sharing_a_symbol_as_inputs_and_targets(spark, scratch):
    rng = random.Random(0)
    phrases = ["red apple", "blue sky", "green grass"]
    rows = [(i, " so ".join(rng.choices(phrases, k=400))) for i in range(300)]
    model = train_language_model(
        scratch.keep(with_subwords(make_documents_df(spark, rows))),
        Architecture(fan_out=2),
    )
    assert len(set(model.symbols[reference_token_ids(" red apple blue sky")])) == 1
    eval_df = make_documents_df(
        spark, [(0, "red apple so blue sky"), (1, "red sky so blue apple")]
    )
    (_, consistent_score), (_, swapped_score) = collect_tuples(
        model.score(with_subwords(eval_df)), "doc_id", "score"
    )
    assert consistent_score > swapped_score + 2


def test_shared_symbols_have_normalized_probabilities_and_exact_gradients(parameters):
    rng = np.random.default_rng(3)
    symbols = np.array([*range(9), 7, 8, 8, 8, 8])
    counts = rng.integers(1, 9, 14)
    trees = HierarchicalSoftmaxTrees(
        symbols, np.log(counts / np.bincount(symbols, counts)[symbols])
    )
    all_params = np.append(parameters, rng.normal(0, 0.5, 28 * 6))
    windows = rng.integers(0, 14, (8, 6))

    def evaluate(params: np.ndarray, token_ids: np.ndarray) -> IdEvaluation:
        return IdEvaluation(
            TINY_ARCHITECTURE,
            params[: len(parameters)],
            trees,
            params[len(parameters) :].reshape(28, 6),
            token_ids,
        )

    completions = np.array([[1, 12, 2, 9, 10, target] for target in range(14)])
    assert np.exp(
        evaluate(all_params, completions).log_probabilities()[:, -1]
    ).sum() == pytest.approx(1)

    is_target = rng.random((8, 3)) < 0.8
    evaluation = evaluate(all_params, windows)
    vector_grads = np.zeros((28, 6))
    param_grads = evaluation.gradient(is_target) * is_target.sum()
    for row_indices, grads in evaluation.vector_slopes:
        np.add.at(vector_grads, row_indices, grads)

    def loss(params: np.ndarray) -> float:
        return -evaluate(params, windows).log_probabilities()[is_target].sum()

    expected = [
        (loss(all_params + step) - loss(all_params - step)) / 2e-6
        for step in np.eye(len(all_params)) * 1e-6
    ]
    assert np.append(param_grads, vector_grads) == pytest.approx(expected, abs=1e-6)


def test_training_is_partition_invariant_and_covers_all_tokens(
    spark, scratch, sample_dir, monkeypatch
):
    trained_tokens = []
    original_sum_vectors = language_model.sum_vectors

    def record_token_counts(*args):
        sums = original_sum_vectors(*args)
        trained_tokens.append(sums[-1])
        return sums

    monkeypatch.setattr(language_model, "SHARD_TOKENS", (1 << 16, 1 << 23))
    monkeypatch.setattr(language_model, "sum_vectors", record_token_counts)
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")[:300]
    encoded_df = scratch.keep(with_subwords(make_documents_df(spark, rows)))
    baseline, *repartitioned = (
        collect_tuples(
            train_language_model(encoded_df.repartition(num_partitions)).score(
                encoded_df
            ),
            "doc_id",
            "n_subwords",
            "score",
        )
        for num_partitions in (1, 4, 24)
    )
    assert repartitioned == [[pytest.approx(row, rel=1e-6) for row in baseline]] * 2
    assert len(trained_tokens) == 9 and sum(trained_tokens[1:3]) == sum(
        n_subwords for _, n_subwords, _ in baseline
    )


def test_shard_size_and_phase_count_are_bounded_at_any_scale():
    for num_tokens in (0, 10**5, 10**9, 10**13):
        phases = language_model.shards_by_phase(num_tokens)
        assert (
            num_tokens / sum(phases) <= language_model.SHARD_TOKENS[1]
            and len(phases) <= 12
        )


def test_document_score_is_sum_of_subword_log_probabilities(spark, scratch):
    text = "red and red so blue and blue so green and green"
    model = train_language_model(
        scratch.keep(with_subwords(make_documents_df(spark, [(1, text)] * 200))),
        TINY_ARCHITECTURE,
    )
    (symbols,), (eos,) = (
        model.symbols[[reference_token_ids(" red and so red red and so and")]],
        model.symbols[-1:],
    )
    assert np.bincount(model.symbols)[[*symbols, eos]].max() == 1
    expected = sum(
        reference_log_probability(
            model.parameters,
            [eos, eos, eos, *symbols][position - position % 3 : position + 3],
            symbol,
        )
        for position, symbol in enumerate([*symbols, eos])
    )
    scores_df = model.score(
        with_subwords(
            make_documents_df(spark, [(1, "Red and\nso red RED  and so and")])
        )
    )
    assert values(scores_df, "score") == [
        pytest.approx(expected / math.log(10), rel=1e-4)
    ]


def test_scores_all_edge_case_rows(spark, tmp_path):
    with_conflicting_columns(
        make_documents_df(spark, EDGE_CASE_ROWS), "score", "held_out"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    scores_df = queries.language_model_scores(spark, str(tmp_path))
    expected = reference_baseline_scores(
        EDGE_CASE_ROWS, [row for row in EDGE_CASE_ROWS if not is_held_out(row[0])]
    )
    actual = collect_tuples(
        scores_df, "doc_id", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert actual == [(*row[:-1], pytest.approx(row[-1], rel=1e-9)) for row in expected]
    assert all(-math.inf < score < 0 for score in values(scores_df, "score"))


def test_join_fallback_for_words_over_broadcast_limit_matches_reference(
    spark, large_scale
):
    rows = [(1, "a a a b c"), (2, f"a b d d {'x' * 50}"), (3, "e e A")]
    input_df = with_conflicting_columns(
        make_documents_df(spark, [*rows, rows[0]]), "rare", "row_id"
    )
    scores_df = unigram_scores(
        input_df, make_documents_df(spark, rows[:2]), broadcast_words=1
    )
    assert collect_tuples(scores_df.drop("doc_hash")) == [
        pytest.approx(row) for row in reference_baseline_scores(rows, rows[:2])
    ]


# Synthetic words that differ only in their length, their ninth byte or a control character.
SIMILAR_WORDS = "a a\x00 \x00 \x00\x00 ! abcdefg abcdefgh ABCDEFGH abcdefghi abcdefghj abcdefgh\x00 éééé ééééé 😀😀"


def collect_word_counts(texts: list[str | None]) -> list[tuple[bytes, int]]:
    """Return the (word, count) rows a task emits when each text arrives in a separate Arrow batch."""
    batches = unigram._count_words(
        pa.record_batch({"text": pa.array([text], pa.string())}) for text in texts
    )
    return [
        (row["word"], row["count"])
        for batch in batches
        for row in pa.table(batch).to_pylist()
    ]


def test_task_aggregates_word_counts_across_batches():
    expected = Counter(word.encode() for word in words(ascii_lower(SIMILAR_WORDS)) * 5)
    assert sorted(
        row for row in collect_word_counts([SIMILAR_WORDS, None, " "] * 5) if row[0]
    ) == sorted(expected.items())


def test_task_flushes_full_buffer_without_losing_counts(monkeypatch):
    monkeypatch.setattr(unigram, "_COUNTED_BYTES", 1)
    assert sorted(collect_word_counts([SIMILAR_WORDS] * 3)) == sorted(
        collect_word_counts([SIMILAR_WORDS]) * 3
    )


def test_lookup_distinguishes_similar_words(spark):
    rows = list(enumerate(SIMILAR_WORDS.split(" ")))
    train_rows = [(i, f"{word}\t" * i) for i, word in rows if i % 3]
    scores_df = unigram_scores(
        make_documents_df(spark, rows), make_documents_df(spark, train_rows)
    )
    assert collect_tuples(scores_df.drop("doc_hash")) == [
        pytest.approx(row) for row in reference_baseline_scores(rows, train_rows)
    ]


def test_empty_training_set_yields_uniform_distribution(spark):
    empty_df = make_documents_df(spark, [])
    single_doc_df = make_documents_df(spark, [(1, "the")])
    model = train_language_model(with_subwords(empty_df))
    assert values(model.score(with_subwords(single_doc_df)), "score") == [
        pytest.approx(-2 * math.log10(50_257), rel=1e-4)
    ]
    assert collect_tuples(model.score(with_subwords(empty_df))) == []
    assert collect_tuples(
        unigram_scores(single_doc_df, empty_df),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
    ) == [(2, 0, 0, 0)]

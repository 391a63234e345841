"""Train a self-attention language model on a corpus and score documents with it.

Training runs one epoch over every token of every training document. Documents are hash-partitioned into
equal-sized shards, which are grouped into phases. Within a phase, every shard starts from the same parameters
and Spark averages the results, weighted by token count (federated averaging; McMahan et al., 2017). The first
phase has one shard and each later phase has four times as many, so the replicas share a hidden representation
before many train independently. Shard assignment and order depend only on the data, so the input partitioning
and the number of cores do not affect the model.

Each frequent subword has a dedicated symbol. Rare subwords share symbols, but each has its own input embedding
and is also predicted from context within its symbol, so every text has a normalised, non-zero probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, make_valid_utf8

from snowtrawl.llm.adam import Adam
from snowtrawl.llm.arrays import to_binary_array, flatten_bytes, row_sums
from snowtrawl.llm.attention import Architecture, Windows
from snowtrawl.llm.columns import with_struct_fields
from snowtrawl.llm.rare_ids import IdEvaluation, RowAdagrad, HierarchicalSoftmaxTrees
from snowtrawl.llm.subwords import (
    byte_level_pieces,
    encoder_for,
    id_type,
    read_tokenizer,
)
from snowtrawl.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    make_arrow_udf,
    sum_vectors,
)
from snowtrawl.llm.words import normalise_case_and_whitespace

# Token limit per shard: the first value applies with one phase and doubles with each extra phase, up to the second.
SHARD_TOKENS = (1 << 19, 1 << 23)
MAX_WINDOWS_PER_BATCH = 512
# Scoring stores no activations for a backward pass, so larger batches fit in the same memory.
_SCORED_WINDOWS = 2048
_WORKING_BYTES = 28 << 20


@dataclass(frozen=True)
class LanguageModel:
    """A network and the mapping from vocabulary ids to its symbols. The last id is the end-of-text token.

    Attributes:
        symbols: The symbol of each id.
        log_shares: The natural log of each id's prior probability within its symbol.
        vectors: The vectors that distinguish ids sharing a symbol, as laid out by ``HierarchicalSoftmaxTrees``.
        nr_steps: The number of optimiser steps applied to the parameters, averaged over tasks.
    """

    shape: Architecture
    parameters: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    vectors: np.ndarray
    nr_steps: int = 0

    @cached_property
    def trees(self) -> HierarchicalSoftmaxTrees:
        return HierarchicalSoftmaxTrees(self.symbols, self.log_shares)

    def score(self, encoded: DataFrame) -> DataFrame:
        """Add ``n_subwords`` and ``score``, the log10 probability of the text including its end-of-text token.

        Existing columns with those names are replaced and all others are preserved. Empty input gives empty output.

        Args:
            encoded: The output of ``with_subwords``. Rows are scored independently, without a shuffle. Only
                the model is broadcast, and its size depends only on the architecture and the vocabulary.
        """
        spark = encoded.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        score_udf = make_arrow_udf(
            spark,
            lambda subwords: broadcast_model.value.score_batch(subwords),
            "n_subwords bigint, score double",
        )
        return with_struct_fields(encoded, score_udf("subwords"))

    def score_batch(self, subwords: pa.Array) -> Columns:
        _raise_malloc_trim_threshold()
        ids, offsets = _decode(subwords, len(self.symbols))
        windows = self.windows(ids, offsets)
        window_log_probs = np.zeros(len(windows.symbols))
        evaluate = partial(
            IdEvaluation, self.shape, self.parameters, self.trees, self.vectors
        )
        for start in range(0, len(window_log_probs), _SCORED_WINDOWS):
            rows = slice(start, start + _SCORED_WINDOWS)
            log_probs = evaluate(windows.symbols[rows]).log_probabilities()
            window_log_probs[rows] = (log_probs * windows.is_target[rows]).sum(
                axis=1, dtype=np.float64
            )
        doc_log_probs = row_sums(window_log_probs, windows.bounds)
        return {"n_subwords": np.diff(offsets), "score": doc_log_probs / math.log(10)}

    def windows(self, ids: np.ndarray, offsets: np.ndarray) -> Windows:
        return self.shape.windows(ids, offsets, filler=len(self.symbols) - 1)


def with_subwords(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add ``subwords``, a binary column of each text's token ids followed by a reserved end-of-text id.

    Text is split on ASCII whitespace, A to Z are lowercased, and each word is encoded with one leading
    space. A null or blank text encodes to just the end-of-text id. Persist the result before training on it.
    """
    spark = documents.sparkSession
    definition = read_tokenizer(tokenizer_path)
    broadcast_tokenizer = spark.sparkContext.broadcast(definition)
    end_id = len(byte_level_pieces(definition))

    def encode(texts: pa.Array) -> Columns:
        return {
            "subwords": to_binary_array(
                *encoder_for(broadcast_tokenizer.value).encode(
                    *normalise_case_and_whitespace(texts), end_id
                )
            )
        }

    return with_struct_fields(
        documents,
        make_arrow_udf(spark, encode, "subwords binary")(make_valid_utf8("text")),
    )


def shards_by_phase(nr_tokens: int) -> list[int]:
    """Return the number of shards per phase, using the fewest phases that keep shards within ``SHARD_TOKENS``."""
    shard_counts = [1]
    while nr_tokens > sum(shard_counts) * min(
        SHARD_TOKENS[0] << (len(shard_counts) - 1), SHARD_TOKENS[1]
    ):
        shard_counts.append(4 * shard_counts[-1])
    return shard_counts


def train_language_model(
    encoded: DataFrame,
    architecture: Architecture = Architecture(),
    *,
    tokenizer_path: str | None = None,
    seed: int = 0,
) -> LanguageModel:
    """Train on the output of ``with_subwords``, which is scanned once to count tokens and then once per phase.

    Rows are not deduplicated and texts are never truncated. With empty input, all ids are
    equally likely.
    """
    pieces = [*byte_level_pieces(read_tokenizer(tokenizer_path)), b""]
    vocab_size = len(pieces)

    def count_tokens(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.bincount(_decode(batch["subwords"], vocab_size)[0], minlength=vocab_size)
            for batch in batches
        )

    smoothed_counts = (
        sum_vectors(encoded.select("subwords"), count_tokens, vocab_size) + 1
    )
    symbols = _assign_symbols(
        smoothed_counts,
        np.array([piece.startswith(b" ") for piece in pieces]),
        architecture,
    )
    frequencies = np.maximum(
        np.bincount(symbols, smoothed_counts, architecture.nr_symbols), 1e-6
    )
    log_priors = np.log(smoothed_counts / frequencies[symbols])
    vectors = np.zeros((2 * vocab_size, architecture.width), np.float32)
    model = LanguageModel(
        architecture,
        architecture.initial_parameters(frequencies, seed),
        symbols,
        log_priors,
        vectors,
    )

    shard_counts = shards_by_phase(int(smoothed_counts.sum()) - vocab_size)
    shard_offset = 0
    hashed = encoded.selectExpr("xxhash64(doc_id, subwords) AS lot", "subwords")
    for nr_shards in shard_counts:
        shard_id = expr(f"int(pmod(lot, {sum(shard_counts)}) - {shard_offset})")
        partitioned = hashed.filter(shard_id.between(0, nr_shards - 1)).repartitionById(
            nr_shards, shard_id
        )
        rows = partitioned.sortWithinPartitions("lot").select("subwords")
        broadcast_model = encoded.sparkSession.sparkContext.broadcast(model)
        sums = sum_vectors(
            rows,
            partial(_train_shard, broadcast_model, seed + shard_offset),
            vectors.size + architecture.nr_parameters + 2,
        )
        broadcast_model.unpersist()
        if sums[-1]:
            vector_deltas, means = np.split(sums[:-1] / sums[-1], [vectors.size])
            vectors = vectors + vector_deltas.reshape(vectors.shape).astype(np.float32)
            model = replace(
                model,
                parameters=means[:-1].astype(np.float32),
                vectors=vectors,
                nr_steps=round(means[-1]),
            )
        shard_offset += nr_shards
    return model


def _raise_malloc_trim_threshold() -> None:
    """Stop malloc from releasing a batch's memory to the OS, which would cause page faults in the next batch.

    The allocator retains up to twice the size of the largest block freed so far.
    """
    np.empty(_WORKING_BYTES // 2, np.uint8)


def _decode(subwords: pa.Array, vocab_size: int) -> tuple[np.ndarray, np.ndarray]:
    dtype = id_type(vocab_size - 1)
    data, offsets = flatten_bytes(subwords)
    return data.view(dtype), offsets // dtype.itemsize


def _assign_symbols(
    counts: np.ndarray, starts_word: np.ndarray, architecture: Architecture
) -> np.ndarray:
    """Assign dedicated symbols to the end-of-text id and the most frequent ids, grouping word-initial ids together.

    The remaining ids share the symbols of the last group, with word-initial ids at odd indices.
    """
    ranked_ids = np.argsort(-np.append(counts[:-1], np.inf), kind="stable")
    nr_dedicated = architecture.nr_symbols - architecture.fan_out
    frequent_ids = ranked_ids[:nr_dedicated]
    rare_ids = ranked_ids[nr_dedicated:]
    symbols = np.empty(len(counts), np.uint16)
    symbols[frequent_ids[np.argsort(starts_word[frequent_ids], kind="stable")]] = (
        np.arange(len(frequent_ids))
    )
    symbols[rare_ids] = (
        nr_dedicated
        + np.arange(len(rare_ids)) % (architecture.fan_out // 2) * 2
        + starts_word[rare_ids]
    )
    return symbols


def _train_shard(
    shared: Broadcast, seed: int, batches: Batches
) -> Iterator[np.ndarray]:
    """Train on one shard and yield its vector deltas, parameters, step count and 1, all weighted by token count.

    Vectors that the shard's documents do not use have zero deltas, which are not transferred.
    The batch size grows and the learning rate decays as the step count increases.
    """
    _raise_malloc_trim_threshold()
    model: LanguageModel = shared.value
    parameters = model.parameters.copy()
    nr_steps = model.nr_steps
    nr_tokens = 0
    optimiser = Adam(parameters)
    relative_rates = model.shape.relative_rates()
    rng = np.random.default_rng(seed)
    vectors = model.vectors.copy()
    vector_optimiser = RowAdagrad(vectors)
    for batch in coalesce_batches(batches, 4 * SHARD_TOKENS[1]):
        ids, offsets = _decode(batch["subwords"], len(model.symbols))
        windows = model.windows(ids, offsets)
        remaining = rng.permutation(len(windows.symbols))
        while len(remaining):
            rows, remaining = np.split(
                remaining, [min(48 + nr_steps // 2, MAX_WINDOWS_PER_BATCH)]
            )
            learning_rate = 0.05 / math.sqrt(1 + nr_steps / 100)
            evaluation = IdEvaluation(
                model.shape, parameters, model.trees, vectors, windows.symbols[rows]
            )
            optimiser.step(
                evaluation.gradient(windows.is_target[rows]),
                learning_rate * relative_rates,
            )
            vector_optimiser.step(
                *map(np.concatenate, zip(*evaluation.vector_slopes)), learning_rate
            )
            nr_steps += 1
        nr_tokens += len(ids)
    yield np.concatenate(
        [(vectors - model.vectors).ravel(), parameters, [nr_steps, 1]], dtype=np.float64
    ) * nr_tokens

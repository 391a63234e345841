"""A toxicity classifier over bags of character n-grams (Joulin et al., 2017; Bojanowski et al., 2017).

Each word is wrapped in boundary markers, and each of its n-grams is hashed to an embedding. A text is
represented by the mean of its n-gram embeddings and classified by a linear softmax layer. The embeddings
and the layer are trained jointly. A misspelt insult retains some n-grams, so it still affects the score.

In a long text only a few words determine the label, and noise from the other n-grams would dominate
the mean. Only n-grams associated with the label therefore get an embedding; the rest stay zero.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from snowtrawl.llm.adam import Adam
from snowtrawl.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    flatten_lists,
    concat_ranges,
    row_numbers,
    row_sums,
)
from snowtrawl.llm.columns import with_struct_fields
from snowtrawl.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    make_arrow_udf,
    slice_by_bytes,
    sum_vectors,
)
from snowtrawl.llm.words import NOT_SPACE_OR_PUNCTUATION, STARTS_CHARACTER, split_words
from snowtrawl.plans.scratch import ScratchDir

NGRAM_LENGTHS = (3, 4, 5, 6)
BUCKET_BITS = 21
THRESHOLD = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training the classifier.

    Attributes:
        max_per_label: Maximum number of documents sampled per label. Documents are sampled by hash
            and reweighted to the original class distribution. The sample is never collected to the driver.
        min_evidence: Minimum log-likelihood ratio of the association between an n-gram and the label.
            Every n-gram that reaches it gets an embedding.
        shard_entries: Approximate number of (document, n-gram) pairs per task. One long document may exceed it.
        rounds: Number of parameter averaging rounds over the ``steps`` when there are multiple shards.
        penalty: L2 regularisation strength, relative to the summed loss.
    """

    max_per_label: int = 10_000
    min_evidence: float = 4.0
    shard_entries: int = 1 << 22
    rounds: int = 5
    dimensions: int = 8
    steps: int = 300
    learning_rate: float = 0.05
    penalty: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class _NgramBags:
    """A batch of texts as dictionary-encoded words, with the n-gram hash buckets of each distinct word."""

    words: np.ndarray
    text_bounds: np.ndarray
    buckets: np.ndarray
    word_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _NgramBags:
        words = split_words(pc.utf8_lower(texts), NOT_SPACE_OR_PUNCTUATION)
        word_ids, vocabulary = words.numbered()
        prefix, suffix, separator = (
            pa.scalar(marker, vocabulary.type) for marker in (b"<", b">", b"")
        )
        data, bounds = flatten_bytes(
            pc.binary_join_element_wise(prefix, vocabulary, suffix, separator)
        )
        lengths = row_sums(STARTS_CHARACTER.matches(data), bounds)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        padded = np.pad(code_points, (0, max(NGRAM_LENGTHS)))
        hashes = np.zeros(len(code_points), np.uint32)
        bucket_columns = []
        for length in range(1, max(NGRAM_LENGTHS) + 1):
            hashes = (
                hashes ^ (hashes >> 15) ^ padded[length - 1 : length - 1 + len(hashes)]
            ) * 0x9E3779B1
            if length in NGRAM_LENGTHS:
                bucket_columns.append(hashes >> (32 - BUCKET_BITS))
        remaining = np.repeat(lengths, lengths) - concat_ranges(0, lengths)
        within_word = np.column_stack([remaining >= length for length in NGRAM_LENGTHS])
        ngram_counts = sum(
            np.maximum(lengths - length + 1, 0) for length in NGRAM_LENGTHS
        )
        return cls(
            word_ids,
            words.bounds,
            np.column_stack(bucket_columns)[within_word],
            lengths_to_bounds(ngram_counts),
        )

    @property
    def sizes(self) -> np.ndarray:
        """The number of n-grams in each text, or 1 if it has none."""
        return np.maximum(
            row_sums(np.diff(self.word_bounds)[self.words], self.text_bounds), 1
        )

    def means(self, bucket_values: np.ndarray) -> np.ndarray:
        """Average the per-bucket values over each text's n-grams."""
        word_sums = row_sums(bucket_values[self.buckets], self.word_bounds)
        return row_sums(word_sums[self.words], self.text_bounds) / self.sizes

    def counts(
        self, bucket_mask: np.ndarray | None = None
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text indices, buckets and counts of the distinct (text, bucket) pairs, in sorted order."""
        buckets, bounds = self.buckets, self.word_bounds
        if bucket_mask is not None:
            indices = np.flatnonzero(bucket_mask[buckets])
            buckets = buckets[indices]
            bounds = np.searchsorted(indices, bounds)
        ngram_counts = np.diff(bounds)[self.words]
        pairs = np.repeat(row_numbers(self.text_bounds) << BUCKET_BITS, ngram_counts)
        pairs += buckets[concat_ranges(bounds[self.words], ngram_counts)]
        pairs, counts = np.unique(pairs, return_counts=True)
        return *np.divmod(pairs, 1 << BUCKET_BITS), counts


@dataclass(frozen=True)
class ToxicityModel:
    """The ``embeddings`` of the selected ``buckets``, and a softmax layer over labels 0 and 1."""

    buckets: np.ndarray
    embeddings: np.ndarray
    layer: np.ndarray
    bias: np.ndarray

    def score(self, documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Add ``score``, the probability of label 1 given only the full text, and ``predicted``.

        A score equal to the threshold predicts 1. A null text, or one without words, maps to the zero vector
        and is scored by the bias alone. Existing columns with these names are replaced and the rest are
        preserved. Empty input yields no rows. There is no shuffle, and the broadcast model has a fixed size.
        """
        # Mean pooling and the layer are both linear, so precompute each embedding's contribution to the log odds.
        bucket_log_odds = np.zeros(1 << BUCKET_BITS, np.float32)
        bucket_log_odds[self.buckets] = self.embeddings @ (
            self.layer[:, 1] - self.layer[:, 0]
        )
        broadcast_log_odds = documents.sparkSession.sparkContext.broadcast(
            bucket_log_odds
        )
        bias = self.bias[1] - self.bias[0]

        def classify(texts: pa.Array) -> Columns:
            scores = _sigmoid(
                _NgramBags.of(texts).means(broadcast_log_odds.value) + bias
            )
            return {"score": scores, "predicted": scores >= threshold}

        score_udf = make_arrow_udf(
            documents.sparkSession, classify, "score double, predicted int"
        )
        return with_struct_fields(documents, score_udf(make_valid_utf8("text")))


def train_toxicity_model(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a classifier on a bounded sample of the labelled documents.

    Args:
        labels: ``doc_id`` and ``toxic``. Values other than 0 and 1, null IDs and unknown IDs are
            ignored, and an ID with both values counts as toxic. Texts are deduplicated within each
            label. If there are no labels, every score is 0.5.
    """
    spark = documents.sparkSession
    with ScratchDir(spark, "toxicity") as scratch:
        sample, class_counts = _sample_training_data(
            documents, labels, training, scratch
        )
        frequencies = sum_vectors(
            sample, _count_document_frequencies, 2 << BUCKET_BITS
        ).reshape(2, -1)
        buckets, log_likelihood_ratios = _select_buckets(frequencies, training)
        features_udf = make_arrow_udf(
            spark,
            partial(_extract_features, buckets),
            "features array<int>, shares array<float>",
        )
        feature_rows = with_struct_fields(sample, features_udf("text")).selectExpr(
            "xxhash64(text, label) AS place", "* EXCEPT (text)"
        )
        return _fit_model(
            feature_rows,
            class_counts,
            buckets,
            log_likelihood_ratios,
            training,
            scratch,
        )


def _sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    training: TrainingConfig,
    scratch: ScratchDir,
) -> tuple[DataFrame, np.ndarray]:
    """Return a stratified sample of distinct (text, label) rows, and the class counts before sampling."""
    valid_labels = (
        labels.filter("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(expr("int(max(toxic)) AS label"))
    )
    hashed = documents.selectExpr("doc_id", "xxhash64(text) AS hash", "text")
    labelled = hashed.drop("text").distinct().join(valid_labels, "doc_id")
    deduplicated, class_counts = scratch.measure(
        labelled.groupBy("hash", "label").agg(F.min("doc_id").alias("doc_id")),
        "count_if(label = 0) AS clean",
        "count_if(label = 1) AS toxic",
    )

    def sample_class(label: int, nr_rows: int) -> DataFrame:
        """Take the rows with the lowest hash-based sampling keys, pre-filtering to limit the shuffle."""
        sample_key = pmod(xxhash64(lit(training.seed), "hash"), lit(nr_rows + 1))
        candidates = deduplicated.filter(
            (col("label") == label) & (sample_key < 2 * training.max_per_label + 100)
        )
        return candidates.orderBy(sample_key, "hash").limit(training.max_per_label)

    sampled_rows = hashed.join(
        broadcast(
            sample_class(0, class_counts["clean"]).union(
                sample_class(1, class_counts["toxic"])
            )
        ),
        ["doc_id", "hash"],
    )
    sample = sampled_rows.dropDuplicates(["hash", "label"]).selectExpr(
        "make_valid_utf8(text) AS text", "label"
    )
    return scratch.keep(sample), np.array(
        [class_counts["clean"], class_counts["toxic"]]
    )


def _count_document_frequencies(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the document frequency of each (label, bucket) pair as one flat vector."""
    frequencies = np.zeros(2 << BUCKET_BITS, np.int32)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], 1 << 18):
            text_indices, buckets, _ = _NgramBags.of(batch["text"][row_slice]).counts()
            np.add.at(
                frequencies,
                (batch["label"][row_slice].to_numpy()[text_indices] << BUCKET_BITS)
                + buckets,
                np.int32(1),
            )
    yield frequencies


def _select_buckets(
    frequencies: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted buckets that are associated with the label, and their log-likelihood ratios."""
    nonempty_buckets = np.flatnonzero(frequencies.any(axis=0))
    observed = frequencies[:, nonempty_buckets]
    expected = np.outer(
        observed.sum(axis=1) / max(observed.sum(), 1), observed.sum(axis=0)
    )
    log_likelihood_ratios = (
        observed * np.log(np.maximum(observed, 1e-9) / np.maximum(expected, 1e-9))
    ).sum(axis=0)
    selected = np.flatnonzero(log_likelihood_ratios >= training.min_evidence)
    return nonempty_buckets[selected], log_likelihood_ratios[selected]


def _extract_features(chosen: np.ndarray, texts: pa.Array) -> Columns:
    """Return each text's feature indices into ``chosen``, and their frequencies relative to all its n-grams."""
    bags = _NgramBags.of(texts)
    bucket_mask = np.zeros(1 << BUCKET_BITS, np.bool_)
    bucket_mask[chosen] = True
    text_indices, buckets, counts = bags.counts(bucket_mask)
    bounds = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    return {
        "features": to_list_array(np.searchsorted(chosen, buckets), bounds),
        "shares": to_list_array(
            (counts / bags.sizes[text_indices]).astype(np.float32), bounds
        ),
    }


def _compute_feature_scales(
    examples: DataFrame, log_likelihood_ratios: np.ndarray
) -> np.ndarray:
    """Compute the scale at which each embedding is trained and regularised.

    One occurrence in a typical text scales to about 1, or much less if the log-likelihood ratio is low.
    """

    def aggregate_log_frequencies(batches: Batches) -> Iterator[np.ndarray]:
        for batch in batches:
            features, frequencies = (
                batch[name].flatten().to_numpy() for name in ("features", "shares")
            )
            yield np.concatenate(
                [
                    np.bincount(features, weights, len(log_likelihood_ratios))
                    for weights in (None, np.log(frequencies))
                ]
            )

    doc_counts, log_sums = sum_vectors(
        examples, aggregate_log_frequencies, 2 * len(log_likelihood_ratios)
    ).reshape(2, -1)
    geometric_means = np.exp(log_sums / np.maximum(doc_counts, 1))
    return (log_likelihood_ratios / (log_likelihood_ratios + 25)) ** 2 / np.maximum(
        geometric_means, np.median(geometric_means) if len(log_likelihood_ratios) else 1
    )


def _fit_model(
    feature_rows: DataFrame,
    class_counts: np.ndarray,
    buckets: np.ndarray,
    log_likelihood_ratios: np.ndarray,
    training: TrainingConfig,
    scratch: ScratchDir,
) -> ToxicityModel:
    """Minimise the cross-entropy jointly over the embeddings, layer and bias.

    Each task trains on a hash shard of the examples, and only the averaged parameters are collected.
    """
    examples, metrics = scratch.measure(
        feature_rows, "nvl(sum(size(features)), 0) AS entries"
    )
    sample_counts = np.minimum(class_counts, training.max_per_label)
    nr_shards = metrics["entries"] // training.shard_entries + 1
    # Weight each shard to represent the full sample with the original class distribution.
    class_weights = (
        nr_shards
        * sample_counts.sum()
        * class_counts
        / np.maximum(sample_counts * class_counts.sum(), 1)
    )
    feature_scales = _compute_feature_scales(examples, log_likelihood_ratios)
    rng = np.random.default_rng(training.seed)
    parameters = np.concatenate(
        [
            rng.normal(0, 0.01, len(buckets) * training.dimensions),
            rng.normal(0, 0.1, training.dimensions * 2),
            np.log(class_counts + 1.0),
        ]
    )
    shards = examples.repartitionById(
        nr_shards, expr(f"int(pmod(place, {nr_shards}))")
    ).sortWithinPartitions("place")
    for steps in np.array_split(
        np.arange(training.steps), training.rounds if nr_shards > 1 else 1
    ):
        train_shard = partial(
            _train_on_shard, parameters, feature_scales, class_weights, training, steps
        )
        weighted_sums = sum_vectors(shards, train_shard, len(parameters) + 1)
        parameters = (
            weighted_sums[:-1] / weighted_sums[-1] if weighted_sums[-1] else parameters
        )
    embeddings, layer, bias = _unpack_parameters(parameters, training)
    return ToxicityModel(buckets, embeddings * feature_scales[:, None], layer, bias)


def _unpack_parameters(
    parameters: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    embeddings, layer, bias = np.split(parameters, [-2 * training.dimensions - 2, -2])
    return embeddings.reshape(-1, training.dimensions), layer.reshape(-1, 2), bias


class _TrainingExamples(NamedTuple):
    """Texts as sparse vectors of ``features`` and ``values``, with their labels and sample weights."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray
    weights: np.ndarray

    def gradient(self, parameters: np.ndarray, training: TrainingConfig) -> np.ndarray:
        """Return the gradient of the weighted cross-entropy plus an L2 term (``penalty / 2``) on embeddings and layer."""
        (embeddings, layer, bias), contrast = _unpack_parameters(
            parameters, training
        ), np.array([-1.0, 1.0])
        # With two classes, the softmax depends only on the difference between the logits.
        weight_diff = layer @ contrast
        log_odds = (
            row_sums(
                self.values * (embeddings @ weight_diff)[self.features], self.bounds
            )
            + bias @ contrast
        )
        errors = self.weights * (_sigmoid(log_odds) - self.labels)
        feature_gradients = np.bincount(
            self.features,
            self.values * np.repeat(errors, np.diff(self.bounds)),
            len(embeddings),
        )
        gradients = (
            np.outer(feature_gradients, weight_diff) + training.penalty * embeddings,
            np.outer(feature_gradients @ embeddings, contrast)
            + training.penalty * layer,
            errors.sum() * contrast,
        )
        return np.concatenate(gradients, axis=None)


def _train_on_shard(
    start: np.ndarray,
    units: np.ndarray,
    weights: np.ndarray,
    training: TrainingConfig,
    steps: np.ndarray,
    batches: Batches,
) -> Iterator[np.ndarray]:
    """Run Adam from ``start`` on each shard and yield ``[*parameters, 1]`` times its row count, for averaging."""
    for shard in coalesce_batches(batches, 32 * training.shard_entries):
        features, bounds = flatten_lists(shard["features"])
        features = features.to_numpy().astype(np.intp)
        labels = shard["label"].to_numpy()
        values = shard["shares"].flatten().to_numpy() * units[features]
        examples = _TrainingExamples(features, values, bounds, labels, weights[labels])
        parameters = start.copy()
        optimiser = Adam(parameters)
        for step in steps:
            learning_rate = training.learning_rate * (1 - step / training.steps)
            optimiser.step(examples.gradient(parameters, training), learning_rate)
        yield np.append(parameters, 1) * len(labels)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))

"""Find frequent terms per language with a prefix-pruned iceberg query (Beyer and Ramakrishnan, 1999).

Most distinct terms in a corpus are rare, and shuffling them just to count them is the main cost of building
a vocabulary. A term's document frequency cannot exceed that of any of its prefixes, so byte prefixes are
counted level by level, doubling in length each time, and only those that meet the threshold are extended.
A prefix shorter than its level's maximum length is a complete term.

The texts are scanned once. Each task sorts a document's terms and counts the document only for its first
term with each prefix. These counts (``credits``) sum to exact document frequencies at every level.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, size
from xxhash import xxh64_intdigest

from snowtrawl.functions.columns import exprs, union_all
from snowtrawl.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    row_numbers,
    row_sums,
    run_bounds,
    is_run_start,
)
from snowtrawl.llm.tasks import (
    Batches,
    Columns,
    coalesce_batches,
    map_partitions,
    slice_by_bytes,
)
from snowtrawl.llm.words import ByteClass, split_words
from snowtrawl.plans.scratch import ScratchDir

FIRST_PREFIX_BYTES = 4
MAX_SIEVE_WORDS = 1 << 21

_TERM_BYTES = ByteClass(rb"[A-Za-z\x80-\xFF]")
_SUMMARISED_BYTES = 32 << 20
_SPARK_HASH_SEED = 42
_POSTINGS = """lang string, terms binary, lengths binary, totals binary, credits array<binary>,
    sources array<string>, use_terms binary, use_sources binary, use_counts binary"""


class PrefixFilter:
    """A single-hash Bloom filter of frequent prefixes, broadcast to tasks in at most 16 MB.

    False positives are counted and then dropped by the threshold, so even a saturated filter
    does not affect the result.
    """

    def __init__(self, prefixes: DataFrame, column: str, nr_prefixes: int):
        words = np.zeros(min(nr_prefixes // 2 + 1, MAX_SIEVE_WORDS), np.int64)
        slots = prefixes.selectExpr(
            f"pmod(xxhash64(lang, {column}), {64 * len(words)}) AS slot"
        )
        masks = (
            slots.groupBy(expr("slot DIV 64"))
            .agg(expr("bit_or(shiftleft(1L, int(slot % 64)))"))
            .toArrow()
        )
        words[masks[0].to_numpy()] = masks[1].to_numpy()
        self._words = prefixes.sparkSession.sparkContext.broadcast(words)

    def passes(self, lang: pa.StringScalar, values: pa.Array) -> np.ndarray:
        words = self._words.value
        encoded = values.dictionary_encode()
        seeds = repeat(xxh64_intdigest(lang.as_buffer(), _SPARK_HASH_SEED))
        hashes = map(
            xxh64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False), seeds
        )
        slots = np.fromiter(hashes, np.uint64).view(np.int64) % (64 * len(words))
        return (words[slots >> 6] >> (slots & 63) & 1 == 1)[encoded.indices.to_numpy()]


def prefix_bytes(level: int) -> int:
    return FIRST_PREFIX_BYTES << level


def build_term_postings(documents: DataFrame) -> DataFrame:
    """Build one row of packed postings per language for every few dozen megabytes of text, without a shuffle.

    Terms are runs of ASCII letters and non-ASCII characters, with A to Z lowercased. Each row holds its
    distinct terms in byte order, their total and per-source occurrence counts, and for each level the
    ``credits`` of the terms not completed at an earlier level. A null text, language or source is treated
    as empty, and every input row counts as a document.
    """
    rows = documents.selectExpr(
        "nvl(string(lang), '') AS lang", "nvl(string(source), '') AS source", "text"
    )

    def build_partition_postings(batches: Batches) -> Iterator[Columns]:
        for batch in coalesce_batches(batches, _SUMMARISED_BYTES):
            yield from (
                _build_batch_postings(batch.filter(pc.equal(batch["lang"], lang)))
                for lang in batch["lang"].unique()
            )

    return map_partitions(rows, build_partition_postings, _POSTINGS)


def prefix_counts(
    postings: DataFrame, level: int, parents: PrefixFilter | None = None
) -> DataFrame:
    """Compute ``n_docs`` and ``total`` occurrences per ``lang`` and ``prefix`` extending ``parents`` at a level."""
    level_postings = postings.filter(size("credits") > level).withColumn(
        "credits", col("credits")[level]
    )
    partial_counts = map_partitions(
        level_postings.select("lang", "terms", "lengths", "totals", "credits"),
        partial(_count_prefixes, level, parents),
        "lang string, prefix binary, n_docs bigint, total bigint",
    )
    return partial_counts.groupBy("lang", "prefix").agg(
        *exprs("sum(n_docs) AS n_docs", "sum(total) AS total")
    )


def find_frequent_terms(
    postings: DataFrame, min_documents: int, scratch: ScratchDir
) -> DataFrame:
    """Return each ``lang`` and ``term`` with ``n_docs >= min_documents``, along with its ``total`` occurrences."""
    complete_terms, parents = [], None
    for level in count():
        is_extendable = f"length(prefix) = {prefix_bytes(level)}"
        frequent = prefix_counts(postings, level, parents).filter(
            col("n_docs") >= min_documents
        )
        prefixes, metrics = scratch.measure(
            frequent, f"count_if({is_extendable}) AS open"
        )
        complete_terms.append(
            prefixes.filter(f"NOT {is_extendable}").withColumnRenamed("prefix", "term")
        )
        if not metrics["open"]:
            return union_all(*complete_terms)
        parents = PrefixFilter(
            prefixes.filter(is_extendable), "prefix", metrics["open"]
        )


def count_terms_by_source(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Return the per-source ``count`` and overall ``total`` of each term from ``find_frequent_terms``."""
    partial_counts = map_partitions(
        postings.drop("totals", "credits"),
        partial(_emit_term_occurrences, PrefixFilter(terms, "term", terms.count())),
        "lang string, term binary, source string, count bigint",
    )
    counts = partial_counts.groupBy("lang", "term", "source").agg(
        F.sum("count").alias("count")
    )
    return counts.join(terms, ["lang", "term"]).selectExpr(
        "lang", "source", "string(term) AS term", "count", "total"
    )


def _pack_integers(numbers: np.ndarray) -> bytes:
    """Serialize as int32. Spark string lengths, and hence the counts within a batch, stay below 2 ** 31."""
    return numbers.astype(np.int32).tobytes()


def _numbers(row: pa.StructScalar, name: str) -> np.ndarray:
    return np.frombuffer(row[name].as_buffer(), np.int32)


def _iter_postings(batches: Batches) -> Iterator[tuple[pa.StructScalar, pa.Array]]:
    """Yield each postings row with its unpacked terms."""
    for batch in batches:
        for row in batch.to_struct_array():
            yield row, to_binary_array(
                np.frombuffer(row["terms"].as_buffer(), np.uint8),
                lengths_to_bounds(_numbers(row, "lengths")),
            )


def _count_prefixes(
    level: int, parents: PrefixFilter | None, batches: Batches
) -> Iterator[Columns]:
    for row, terms in _iter_postings(batches):
        is_active = _is_active_at_level(_numbers(row, "lengths"), level)
        encoded = pc.binary_slice(
            terms.filter(is_active), 0, prefix_bytes(level)
        ).dictionary_encode()
        prefixes = encoded.dictionary
        bounds = run_bounds(encoded.indices.to_numpy())
        selected = np.arange(len(prefixes))
        if parents:
            selected = selected[
                parents.passes(
                    row["lang"], pc.binary_slice(prefixes, 0, prefix_bytes(level - 1))
                )
            ]
        yield {
            "lang": pa.repeat(row["lang"], len(selected)),
            "prefix": prefixes.take(selected),
            "n_docs": row_sums(_numbers(row, "credits"), bounds)[selected],
            "total": row_sums(_numbers(row, "totals")[is_active], bounds)[selected],
        }


def _emit_term_occurrences(
    frequent: PrefixFilter, batches: Batches
) -> Iterator[Columns]:
    for row, terms in _iter_postings(batches):
        term_ids = _numbers(row, "use_terms")
        selected = np.flatnonzero(frequent.passes(row["lang"], terms)[term_ids])
        yield {
            "lang": pa.repeat(row["lang"], len(selected)),
            "term": terms.take(term_ids[selected]),
            "source": row["sources"].values.take(
                _numbers(row, "use_sources")[selected]
            ),
            "count": _numbers(row, "use_counts")[selected],
        }


def _is_active_at_level(lengths: np.ndarray, level: int) -> np.ndarray:
    """Given term lengths, return a mask of the terms not completed at an earlier level."""
    return lengths >= (prefix_bytes(level - 1) if level else 0)


def _build_batch_postings(batch: pa.RecordBatch) -> Columns:
    """Build a single postings row for a batch of documents in one language."""
    docs, terms, counts, vocabulary = _count_document_terms(batch["text"])
    sources, (data, bounds) = batch["source"].dictionary_encode(), flatten_bytes(
        vocabulary
    )
    term_source_keys, inverse = np.unique(
        terms << 32 | sources.indices.to_numpy()[docs], return_inverse=True
    )
    integer_columns = {
        "lengths": np.diff(bounds),
        "totals": np.bincount(terms, counts),
        "use_terms": term_source_keys >> 32,
        "use_sources": term_source_keys & 0xFFFFFFFF,
        "use_counts": np.bincount(inverse, counts),
    }
    return {
        "lang": batch["lang"][:1],
        "terms": [data.tobytes()],
        "credits": [
            [
                *map(
                    _pack_integers,
                    _count_first_prefix_occurrences(docs, terms, vocabulary),
                )
            ]
        ],
        "sources": pa.ListArray.from_arrays(
            [0, len(sources.dictionary)], sources.dictionary
        ),
        **{name: [_pack_integers(values)] for name, values in integer_columns.items()},
    }


def _count_document_terms(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the sorted distinct (document, term) pairs, their counts, and the vocabulary in byte order."""
    pairs = []
    counts = []
    dictionaries = []
    nr_entries = 0
    for rows in slice_by_bytes(texts):
        words = split_words(texts[rows], _TERM_BYTES, lower=True)
        ids, dictionary = words.numbered()
        unique = np.unique(
            (row_numbers(words.bounds) + rows.start) << 32 | (ids + nr_entries),
            return_counts=True,
        )
        pairs.append(unique[0])
        counts.append(unique[1])
        dictionaries.append(dictionary)
        nr_entries += len(dictionary)
    pairs = np.concatenate(pairs)
    encoded = pa.concat_arrays(dictionaries).dictionary_encode()
    vocabulary_order = pc.sort_indices(encoded.dictionary)
    ranks = np.argsort(vocabulary_order.to_numpy())[encoded.indices.to_numpy()]
    docs = pairs >> 32
    terms = ranks[pairs & 0xFFFFFFFF]
    order = np.argsort(docs << 32 | terms)
    return (
        docs,
        terms[order],
        np.concatenate(counts)[order],
        encoded.dictionary.take(vocabulary_order),
    )


def _count_first_prefix_occurrences(
    docs: np.ndarray, terms: np.ndarray, vocabulary: pa.Array
) -> Iterator[np.ndarray]:
    """Yield, per level, the number of documents in which each active term is the first with its prefix."""
    lengths = pc.binary_length(vocabulary).to_numpy()
    level = 0
    while (is_active := _is_active_at_level(lengths, level)).any():
        docs, terms = (ids.compress(is_active[terms]) for ids in (docs, terms))
        prefixes = pc.binary_slice(vocabulary.filter(is_active), 0, prefix_bytes(level))
        prefix_ids = np.zeros(len(vocabulary), np.int32)
        prefix_ids[is_active] = prefixes.dictionary_encode().indices
        yield np.bincount(
            terms[is_run_start(docs, prefix_ids[terms])], minlength=len(vocabulary)
        )[is_active]
        level += 1

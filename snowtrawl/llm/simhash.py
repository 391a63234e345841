"""Near-duplicate document detection with SimHash (Charikar, 2002).

Text is split on ASCII whitespace, with A to Z lowercased. Shingles are all space-joined windows of
``shingle_words`` words, including duplicates; a shorter text is a single shingle. A fingerprint bit is
set if it is set in the XXH64 hash of more than half the shingles. Two documents are linked if their
fingerprints are within Hamming distance ``max_distance``, and groups are the connected components.

Fingerprints are deduplicated before the search, so any number of exact duplicates costs only one row.
"""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh64_intdigest

from snowtrawl.graph.components import label_components
from snowtrawl.llm.arrays import concat_ranges
from snowtrawl.llm.columns import KEY, KEY_SQL, with_struct_fields
from snowtrawl.llm.pigeonhole import find_spanning_edges
from snowtrawl.llm.tasks import Columns, make_arrow_udf
from snowtrawl.llm.words import split_words
from snowtrawl.plans.scratch import ScratchDir, materialise
from snowtrawl.plans.skew import skew_join

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
HASH_SEED = 42

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a bigint ``fingerprint`` column computed from the full text. It is 0 for a null or blank text."""
    fingerprint_udf = make_arrow_udf(
        documents.sparkSession,
        partial(_compute_fingerprints, shingle_words),
        "fingerprint bigint",
    )
    return with_struct_fields(documents, fingerprint_udf("text"))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's lowest id) for each input row.

    Null and blank texts have fingerprint 0 and are matched like any other. Matching uses only fingerprints, so
    different texts with the same id may be in different groups. If every id in a group is null, so is its
    ``component_id``. Other columns are ignored regardless of name. Empty input returns no rows.
    """
    with ScratchDir(documents.sparkSession, "simhash") as scratch:
        fingerprints = scratch.keep(
            with_fingerprints(documents, shingle_words).select("doc_id", "fingerprint")
        )
        clusters = scratch.keep(
            _cluster_fingerprints(fingerprints, "doc_id", max_distance, scratch)
        )
        component_ids = clusters.groupBy("label").agg(
            F.min("first").alias("component_id")
        )
        component_lookup = skew_join(
            clusters, component_ids, "label", spread_by=["fingerprint"]
        )
        members = skew_join(
            fingerprints, component_lookup, "fingerprint", spread_by=["doc_id"]
        )
        return materialise(
            members.select("doc_id", "fingerprint", "component_id"), "simhash-groups"
        )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``near_duplicate_groups`` group, with the input columns unchanged.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by text hash,
    and the choice among rows with the same id and text is arbitrary.
    """
    with ScratchDir(documents.sparkSession, "simhash") as scratch:
        fingerprints = with_fingerprints(documents, shingle_words).selectExpr(
            *KEY_SQL, "fingerprint"
        )
        clusters = _cluster_fingerprints(
            fingerprints, f"struct({', '.join(KEY)})", max_distance, scratch
        )
        canonical_keys = materialise(
            clusters.groupBy("label")
            .agg(F.min("first").alias("first"))
            .select("first.*"),
            "originals",
        )
    keyed_documents = documents.selectExpr(*KEY_SQL, "struct(*) AS document")
    return (
        keyed_documents.join(canonical_keys, KEY, "left_semi")
        .dropDuplicates(KEY)
        .select("document.*")
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, order_expr: str, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its minimum ``order_expr`` as ``first`` and its component ``label``."""
    distinct = scratch.keep(
        fingerprints.groupBy("fingerprint").agg(expr(f"min({order_expr}) AS first"))
    )
    labels = label_components(
        find_spanning_edges(distinct, max_distance, scratch), scratch
    )
    labelled = distinct.join(
        labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left"
    )
    return labelled.withColumn("label", coalesce("label", "fingerprint"))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = split_words(texts, lower=True)
    joined_words, word_bounds = words.spaced()
    lengths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    shingle_starts = concat_ranges(words.bounds[:-1], shingle_counts)
    byte_starts = word_bounds[shingle_starts] + 1
    byte_ends = word_bounds[shingle_starts + np.repeat(lengths, shingle_counts)]
    shingles = map(
        joined_words.tobytes().__getitem__, map(slice, byte_starts.data, byte_ends.data)
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingle_starts)
    )

    # Building a histogram per hash byte is eight times less work than counting individual bits.
    bin_offsets = np.repeat(np.arange(len(texts)) * 256, shingle_counts)
    histograms = (
        np.bincount(bin_offsets + byte, minlength=256 * len(texts))
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    )
    bit_counts = np.hstack(
        [histogram.reshape(-1, 256) @ _BITS_OF_BYTE for histogram in histograms]
    )
    return {
        "fingerprint": np.packbits(
            2 * bit_counts > shingle_counts[:, None], bitorder="little"
        ).view("<i8")
    }

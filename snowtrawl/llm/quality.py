"""Compression-based text quality filters.

The compression ratio of prose depends mostly on its length. Repeated or templated text compresses far
better, and encoded or random data far worse. The whole-text ratio can mask such a section, or a
repetitive and a random section can cancel out, so ratios are also computed per chunk.

The default bands are wide enough for any script. Delimited word lists compress only slightly better
than prose, and random letters only slightly worse, so detecting them requires thresholds fitted to
texts of the same script or language in the corpus: see ``fit_bands``.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Row

from snowtrawl.functions.columns import exprs, with_exprs
from snowtrawl.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    row_numbers,
    row_sums,
)
from snowtrawl.llm.columns import with_struct_fields
from snowtrawl.llm.tasks import Columns, make_arrow_udf
from snowtrawl.llm.words import ByteClass, Words, split_words

MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
# Prior weight, in texts, used to shrink a fitted threshold towards its fallback.
PRIOR_TEXTS = 3
# Valid prose may quote a key or a few long numbers, so upper thresholds allow for this many incompressible bytes.
LITERAL_BYTES = 32

# Fitted thresholds are defined at lengths of 2 ** (knot / 2) bytes and interpolated in between.
_KNOTS = np.arange(63)
_LETTER_CLASSES = 251

_LETTER = ByteClass(rb"[a-z\x80-\xBF]").matches(np.arange(256, dtype=np.uint8))
_SYMBOL = ByteClass(rb"[#*$%&|<>]")
_STARTS_WORD_CHARACTER = ByteClass(rb"[^\x20\x09-\x0D\x80-\xBF]")

_RESULT_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    base_failed boolean, kept boolean, compression_ratio double, repetitive_share double,
    incompressible_share double, reason string"""

# Pairs of (script or language key, threshold at each knot).
Curves = tuple[tuple[int, tuple[float, ...]], ...]


class CompressionRatios(NamedTuple):
    """Compression ratios for a batch of texts or chunks. Chunks inherit the features of their parent text.

    Attributes:
        widths: UTF-8 bytes per code point: about 1 for Latin, 1.8 for Greek and Cyrillic, and 2.8 for ideographs.
        letters: Hash of the four most frequent letters, which distinguishes most languages within a script.
    """

    lengths: np.ndarray
    ratios: np.ndarray
    widths: np.ndarray
    letters: np.ndarray

    @property
    def scripts(self) -> np.ndarray:
        return np.rint(4 * self.widths).astype(np.int32)

    @property
    def languages(self) -> np.ndarray:
        return self.scripts * _LETTER_CLASSES + self.letters


@dataclass(frozen=True)
class CompressionBands:
    """Acceptable ranges for the compression ratio (compressed size / UTF-8 size).

    Attributes:
        limits: (bytes, min ratio, max ratio), interpolated on a logarithmic scale. The minimum is
            divided by a text's bytes per code point, since multi-byte letters carry no extra information.
        max_outside_share: Maximum fraction of a text's bytes in chunks outside their band.
        floors: Additional lower thresholds for whole texts, keyed by ``CompressionRatios.languages``.
        ceilings: Additional upper thresholds, keyed by ``CompressionRatios.scripts`` because noise has no language.
        chunk_floors: Like ``floors``, for chunks.
        chunk_ceilings: Like ``ceilings``, for chunks.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.50, 1.00),
        (256, 0.38, 1.00),
        (512, 0.33, 0.86),
        (1024, 0.28, 0.75),
        (4096, 0.22, 0.68),
        (16384, 0.18, 0.62),
        (65536, 0.15, 0.58),
    )
    chunk_bytes: int = 1024
    max_outside_share: float = 0.2
    level: int = 3
    floors: Curves = ()
    ceilings: Curves = ()
    chunk_floors: Curves = ()
    chunk_ceilings: Curves = ()

    def defaults(
        self, lengths: np.ndarray, widths: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum ratios allowed by ``limits``."""
        sizes, min_ratios, max_ratios = zip(*self.limits)
        log_sizes = np.log(sizes)
        log_lengths = np.log(np.maximum(lengths, 1))
        return np.interp(log_lengths, log_sizes, min_ratios) / widths, np.interp(
            log_lengths, log_sizes, max_ratios
        )

    def sides(
        self, stats: CompressionRatios, of_chunks: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return masks of the ratios below and above the band for their length, script and language."""
        floors, ceilings = (
            (self.chunk_floors, self.chunk_ceilings)
            if of_chunks
            else (self.floors, self.ceilings)
        )
        min_ratios, max_ratios = self.defaults(stats.lengths, stats.widths)
        min_ratios = np.fmax(
            min_ratios, _interpolate_curves(floors, stats.languages, stats.lengths)
        )
        max_ratios = np.fmin(
            max_ratios, _interpolate_curves(ceilings, stats.scripts, stats.lengths)
        )
        return stats.ratios < min_ratios, stats.ratios > max_ratios


def fit_bands(
    documents: DataFrame,
    bands: CompressionBands = CompressionBands(),
    iqr_multiplier: float = 2.5,
    floor_margin: float = 0.06,
    ceiling_margin: float = 0.08,
) -> CompressionBands:
    """Return ``bands`` with per-language floor and per-script ceiling curves fitted for texts and chunks.

    Thresholds are derived from the exact quartiles of all distinct texts within the bands, and of their chunks.
    Each text is compared only with its own group, so the majority's ratios do not penalise a minority language.
    The fewer texts a group has at a given length, the more its floor shrinks towards the default, and its ceiling
    towards that of the next shorter length. There is no hard cutoff on sample size.

    Args:
        iqr_multiplier: Distance from the median to a threshold, in interquartile ranges.
        floor_margin: Minimum distance to a floor, as a fraction of the median, however low the variance.
        ceiling_margin: The same for a ceiling. It is wider because valid mixed-language texts compress worse.
    """
    lengths = 2 ** (_KNOTS / 2)
    curves = defaultdict(tuple)
    for (is_chunk, script, language), buckets in groupby(
        _compute_quartiles(documents, bands), lambda row: row[:3]
    ):
        counts, q1, median, q3 = knot_stats = np.zeros((4, len(_KNOTS)))
        for bucket in buckets:
            knot_stats[:, bucket.knot] = bucket.nr_ratios, *bucket.quartiles
        weights = counts / (counts + PRIOR_TEXTS)
        spread = iqr_multiplier * (q3 - q1)
        min_ratios, max_ratios = bands.defaults(lengths, script / 4)
        if language is None:
            # Small samples underestimate the IQR, and the error would propagate to longer lengths.
            estimates = median + median / np.maximum(counts, 1)
            estimates += np.maximum(
                spread + LITERAL_BYTES / lengths, ceiling_margin * median
            )
            field_name, key, limits = "ceilings", script, []
            for weight, estimate, default in zip(weights, estimates, max_ratios):
                limits.append(
                    weight * estimate + (1 - weight) * min([default, *limits[-1:]])
                )
        else:
            estimates = median - np.maximum(spread, floor_margin * median)
            field_name = "floors"
            key = language
            limits = weights * estimates + (1 - weights) * min_ratios
        curves["chunk_" * is_chunk + field_name] += ((key, tuple(map(float, limits))),)
    return replace(bands, **curves)


def _compute_quartiles(documents: DataFrame, bands: CompressionBands) -> list[Row]:
    """Collect text and chunk ratio quartiles by script and knot, per language and across languages.

    The result is safe to collect because the grouping keys have bounded cardinality.
    """
    schema = """ratio double, is_within boolean, script int, language int,
        chunks array<struct<length: int, ratio: double>>"""
    ratio_udf = make_arrow_udf(
        documents.sparkSession, partial(_compute_ratio_columns, bands), schema
    )
    in_band = with_struct_fields(documents.select("text"), ratio_udf("text")).filter(
        "is_within AND text <> ''"
    )
    whole_text_expr = "named_struct('length', octet_length(text), 'ratio', ratio)"
    texts = in_band.selectExpr(
        "xxhash64(text)",
        "script",
        "language",
        f"array_prepend(chunks, {whole_text_expr}) AS parts",
    )
    parts = texts.distinct().selectExpr(
        "script", "language", "posexplode(parts) AS (place, part)"
    )
    # Reserve a knot for full chunks, so that partial trailing chunks do not distort their quartiles.
    knot_cap_expr = f"if(place > 0 AND part.length < {bands.chunk_bytes}, rint(2 * log2({bands.chunk_bytes})) - 1, NULL)"
    knot_expr = f"int(least(rint(2 * log2(part.length)), {knot_cap_expr}))"
    # Rounding limits the exact percentile to about a thousand distinct values per group.
    ratios = with_exprs(
        parts, is_chunk="place > 0", knot=knot_expr, ratio="round(part.ratio, 3)"
    )
    group_columns = ["is_chunk", "script", "language", "knot"]
    quartiles = ratios.groupingSets(
        [group_columns, ["is_chunk", "script", "knot"]], *group_columns
    ).agg(
        *exprs(
            "count(*) AS nr_ratios",
            "percentile(ratio, array(0.25, 0.5, 0.75)) AS quartiles",
        )
    )
    return sorted(
        quartiles.collect(),
        key=lambda row: (row.is_chunk, row.script, row.language or 0),
    )


def with_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Add quality metrics and a pass/fail result for each row's full text, without a shuffle.

    Words are split on ASCII whitespace. The added columns are:

    * ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (occurrences of ``#*$%&|<>``);
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    * ``n_repeat_words``: words in a window of ``REPEAT_WINDOW`` words that occurs more than once in the text;
    * ``base_failed``: fewer than ``MIN_WORDS`` words, or more than ``MAX_REPEAT_PERCENT`` of them repeated;
    * ``compression_ratio`` (capped at 1), and ``repetitive_share`` and ``incompressible_share``: the
      fraction of bytes in chunks below and above their band;
    * ``kept``, and the rejection ``reason`` if it is false.

    A null text is treated as empty: it has no words, a ratio of 1, and is too short. Rows are evaluated
    independently and at any length, so duplicates get the same result. Thresholds are inclusive.
    Existing columns with these names are overwritten and all others are preserved. Empty input returns no rows.
    """
    return with_struct_fields(documents, _build_quality_column(documents, bands))


def filter_by_quality(
    documents: DataFrame, bands: CompressionBands = CompressionBands()
) -> DataFrame:
    """Return the rows that pass the ``with_quality`` checks, with the input schema unchanged."""
    return documents.filter(_build_quality_column(documents, bands)["kept"])


def _build_quality_column(documents: DataFrame, bands: CompressionBands) -> Column:
    return make_arrow_udf(
        documents.sparkSession, partial(_evaluate_quality, bands), _RESULT_SCHEMA
    )("text")


def _compute_ratio_columns(bands: CompressionBands, texts: pa.Array) -> Columns:
    text_stats, chunk_stats, chunk_bounds = _measure_compression(
        *flatten_bytes(texts), bands
    )
    return {
        "ratio": text_stats.ratios,
        "is_within": ~np.logical_or(*bands.sides(text_stats, of_chunks=False)),
        "script": text_stats.scripts,
        "language": text_stats.languages,
        "chunks": to_list_array(
            pa.StructArray.from_arrays(chunk_stats[:2], ["length", "ratio"]),
            chunk_bounds,
        ),
    }


def _evaluate_quality(bands: CompressionBands, texts: pa.Array) -> Columns:
    data, bounds = flatten_bytes(texts)
    words = split_words(texts)
    repeat_counts = _count_repeated_words(words)
    text_stats, chunk_stats, chunk_bounds = _measure_compression(data, bounds, bands)
    is_below, is_above = bands.sides(text_stats, of_chunks=False)
    share_below, share_above = (
        row_sums(chunk_stats.lengths * mask, chunk_bounds)
        / np.maximum(text_stats.lengths, 1)
        for mask in bands.sides(chunk_stats, of_chunks=True)
    )
    exceeds_outlier_limit = share_below + share_above > bands.max_outside_share
    failures = {
        "too_short": words.counts < MIN_WORDS,
        "repeated_words": 100 * repeat_counts > MAX_REPEAT_PERCENT * words.counts,
        "repetitive": is_below | (exceeds_outlier_limit & (share_below >= share_above)),
        "incompressible": is_above | exceeds_outlier_limit,
    }
    reasons = np.select(list(failures.values()), list(failures), "")
    return {
        "n_words": words.counts,
        "word_chars": row_sums(_STARTS_WORD_CHARACTER.matches(data), bounds),
        "n_symbols": row_sums(_SYMBOL.matches(data), bounds),
        "n_dup_lines": [
            _count_repeated_lines(data[start:end].tobytes())
            for start, end in pairwise(bounds)
        ],
        "n_repeat_words": repeat_counts,
        "base_failed": failures["too_short"] | failures["repeated_words"],
        "kept": reasons == "",
        "compression_ratio": text_stats.ratios,
        "repetitive_share": share_below,
        "incompressible_share": share_above,
        "reason": pa.array(reasons, mask=reasons == ""),
    }


def _compression_ratios(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, level: int
) -> np.ndarray:
    compress = zstandard.ZstdCompressor(level=level).compress
    sizes = [
        len(compress(data[start:end]))
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    ]
    return np.minimum(np.array(sizes) / np.maximum(lengths, 1), 1)


def _measure_compression(
    data: np.ndarray, bounds: np.ndarray, bands: CompressionBands
) -> tuple[CompressionRatios, CompressionRatios, np.ndarray]:
    """Return per-text ratios, per-chunk ratios, and the offsets that map each text to its chunks."""
    lengths = np.diff(bounds)
    features = _compute_text_features(data, bounds)
    chunk_counts = -(-lengths // bands.chunk_bytes)
    text_stats = CompressionRatios(
        lengths, _compression_ratios(data, bounds[:-1], lengths, bands.level), *features
    )
    starts = (
        np.repeat(bounds[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * bands.chunk_bytes
    )
    lengths = np.minimum(
        np.repeat(bounds[1:], chunk_counts) - starts, bands.chunk_bytes
    )
    ratios = _compression_ratios(data, starts, lengths, bands.level)
    return (
        text_stats,
        CompressionRatios(
            lengths, ratios, *(np.repeat(feature, chunk_counts) for feature in features)
        ),
        lengths_to_bounds(chunk_counts),
    )


def _compute_text_features(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``widths`` and ``letters`` for each text. Non-ASCII letters are counted by their continuation bytes."""
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8)
    counts = np.zeros((len(bounds) - 1, 256), np.int32)
    for row, (start, end) in zip(counts, pairwise(bounds.tolist())):
        row[:] = np.bincount(lowercased[start:end], minlength=256)
    lengths = np.diff(bounds)
    widths = np.clip(
        lengths / np.maximum(lengths - counts[:, 0x80:0xC0].sum(axis=1), 1), 1, 4
    )
    top_letters = np.sort(
        np.argsort(-counts * _LETTER, axis=1, kind="stable")[:, :4], axis=1
    )
    return widths, top_letters @ [1 << 24, 1 << 16, 1 << 8, 1] % _LETTER_CLASSES


def _interpolate_curves(
    curves: Curves, keys: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the interpolated threshold for each key and length, or NaN if the key has no curve."""
    limits = np.full(len(keys), np.nan)
    curves_by_key = dict(curves)
    for key in curves_by_key.keys() & keys.tolist():
        mask = keys == key
        limits[mask] = np.interp(
            2 * np.log2(np.maximum(lengths[mask], 1)), _KNOTS, curves_by_key[key]
        )
    return limits


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    word_ids, _ = words.numbered()
    starts = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - REPEAT_WINDOW + 1, 0)
    )
    text_indices = row_numbers(words.bounds).astype(word_ids.dtype)
    windows = np.column_stack(
        [
            text_indices[starts],
            *(word_ids[offset:][starts] for offset in range(REPEAT_WINDOW)),
        ]
    )
    window_ids = (
        to_binary_array(windows, np.arange(len(windows) + 1) * windows.shape[1])
        .dictionary_encode()
        .indices.to_numpy()
    )
    repeat_starts = starts[np.bincount(window_ids)[window_ids] > 1]
    is_repeated = np.zeros(len(word_ids), np.bool_)
    for offset in range(REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return row_sums(is_repeated, words.bounds)

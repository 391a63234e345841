"""Pack documents into training sequences with Harmonic bin packing (Lee and Lee, 1985).

A chunk is in size class ``k`` if ``k`` such chunks fit into a sequence but ``k + 1`` do not. A sequence
holds exactly ``k`` chunks of a single class, except in the last class, whose very short chunks are
packed next-fit. Each worker therefore needs one open sequence per class and no data from other
workers: there is no shuffle, and memory does not grow with the input.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
from pyspark.sql import DataFrame

from snowtrawl.llm.arrays import to_binary_array, lengths_to_bounds
from snowtrawl.llm.subwords import TokenizedBatch, map_tokenized_partitions
from snowtrawl.llm.tasks import Columns

_OUTPUT_SCHEMA = """
    doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint,
    size_class int, ids binary"""


@dataclass(frozen=True)
class HarmonicClasses:
    """Settings for splitting documents into chunks and assigning their size classes.

    Attributes:
        capacity: Maximum number of tokens per sequence.
        min_fill: Minimum fraction of its slot that a chunk must fill. Below this, it is split to fill a slot of
            the next class exactly. With 0, only documents longer than a sequence are split, but padding is high.
    """

    capacity: int = 2048
    nr_classes: int = 12
    min_fill: float = 0.9

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.nr_classes < 1 or not 0 <= self.min_fill <= 1:
            raise ValueError(
                "capacity and nr_classes must be positive, and min_fill between 0 and 1"
            )

    def size_class(self, length: int) -> int:
        return min(self.capacity // length, self.nr_classes)

    def cut(self, length: int) -> Iterator[int]:
        """Yield the chunk lengths for a document of the given length."""
        while length:
            k = self.size_class(length)
            fits = k == self.nr_classes or (
                k > 0 and length >= self.min_fill * (self.capacity // k)
            )
            chunk_length = length if fits else self.capacity // (k + 1)
            yield chunk_length
            length -= chunk_length


@dataclass
class _Sequence:
    number: int
    nr_pieces: int = 0
    nr_tokens: int = 0


class _OpenSequences:
    """Tracks one worker's open sequence for each size class."""

    def __init__(self, classes: HarmonicClasses):
        self._classes = classes
        self._numbers = count()
        self._by_class: dict[int, _Sequence] = {}

    def place(self, length: int) -> tuple[int, int, int]:
        """Assign a chunk to a sequence and return its size class, sequence number and offset."""
        k = self._classes.size_class(length)
        sequence = self._by_class.get(k)
        is_complete = (
            sequence is None or sequence.nr_pieces == k < self._classes.nr_classes
        )
        if is_complete or sequence.nr_tokens + length > self._classes.capacity:
            sequence = self._by_class[k] = _Sequence(next(self._numbers))
        sequence.nr_pieces += 1
        sequence.nr_tokens += length
        return k, sequence.number, sequence.nr_tokens - length


def pack_harmonic(
    documents: DataFrame,
    classes: HarmonicClasses = HarmonicClasses(),
    *,
    tokenizer_path: str | None = None,
    end_id: int = 1,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per chunk. Every token belongs to exactly one chunk.

    Each row has the chunk's ``doc_id``, its ``start`` within the document's ``doc_tokens`` tokens, its
    ``length``, its token ``ids`` as little-endian unsigned 32-bit integers, its ``size_class``, and its
    ``offset`` in the sequence ``sequence_id``, where chunks are contiguous. Sequence ids are unique but not
    consecutive, and depend on the input partitioning. Each partition leaves one partial sequence per class.

    Every document ends with ``end_id``, which is the only token of a null or empty text. Long texts are
    split, never truncated. Rows with a null or duplicate id are packed normally, and columns other than
    ``doc_id`` and ``text`` are ignored regardless of name. Empty input produces empty output.
    """
    return map_tokenized_partitions(
        documents,
        partial(_pack_batches, classes),
        _OUTPUT_SCHEMA,
        tokenizer_path,
        end_id,
    )


def _pack_batches(
    classes: HarmonicClasses, batches: Iterator[TokenizedBatch]
) -> Iterator[Columns]:
    sequences = _OpenSequences(classes)
    for batch in batches:
        doc_lengths = np.diff(batch.bounds)
        chunks = [
            (row, length, *sequences.place(length))
            for row, doc_length in enumerate(doc_lengths.tolist())
            for length in classes.cut(doc_length)
        ]
        rows, lengths, size_classes, sequence_numbers, offsets = np.array(chunks).T
        bounds = lengths_to_bounds(lengths)
        yield {
            "doc_id": batch.doc_ids.take(rows),
            "start": bounds[:-1] - batch.bounds[rows],
            "length": lengths,
            "doc_tokens": doc_lengths[rows],
            "sequence_id": (batch.partition << 32) + sequence_numbers,
            "offset": offsets,
            "size_class": size_classes,
            "ids": to_binary_array(batch.ids.astype("<u4"), bounds),
        }

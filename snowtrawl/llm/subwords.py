"""Encode text as token ids using a byte-level BPE tokenizer file.

These tokenizers always start a new token at the whitespace character before a word. Texts are
split at those boundaries, and since most words recur, their ids come from a fixed-size cache. Only
cache misses go to the ``tokenizers`` library, and the ids are identical to those it produces for
the full text. Special token strings are treated as ordinary text.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from snowtrawl.llm.arrays import (
    to_binary_array,
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
)
from snowtrawl.llm.tasks import Batches, Columns, map_partitions, slice_by_bytes
from snowtrawl.llm.words import NOT_SPACE, ByteClass

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# The last four bytes listed are the UTF-8 lead bytes of all non-ASCII whitespace characters.
_NEVER_STARTS_SPACE = ByteClass(rb"[^\x00-\x20\xC2\xE1\xE2\xE3]")


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer file as a JSON string. Defaults to ``DEFAULT_TOKENIZER`` in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def byte_level_pieces(definition: str) -> list[bytes]:
    """Return the raw bytes of each token in a byte-level tokenizer, indexed by token id."""
    config = json.loads(definition)
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_supported = (
        pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
    )
    if pre_tokenizer.get("type") != "ByteLevel" or not is_supported:
        raise ValueError(
            "expected a byte-level tokenizer that neither normalises text nor adds a prefix"
        )
    # Byte-level vocabularies store visible Latin-1 bytes as is and remap the rest, in order, starting at U+0100.
    remapped_bytes = [
        byte for byte in range(256) if chr(byte) == " " or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=0x100))
    vocabulary = config["model"]["vocab"]
    pieces = [b""] * (max(vocabulary.values()) + 1)
    for piece, token_id in vocabulary.items():
        pieces[token_id] = piece.translate(byte_decoder).encode("latin-1")
    return pieces


class SubwordEncoder:
    """A tokenizer with a direct-mapped cache of token ids for recent words. Lookups compare the full key."""

    SLOT_BITS = 20
    KEY_BYTES = 24
    MAX_IDS = 10

    def __init__(self, definition: str):
        self._piece_bytes = np.array(
            [len(piece) for piece in byte_level_pieces(definition)]
        )
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.id_type = id_type(len(self._piece_bytes))
        self._keys = np.zeros((1 << self.SLOT_BITS, self.KEY_BYTES // 8), np.uint64)
        # Each cache slot stores the token count followed by the token ids.
        self._entries = np.zeros((1 << self.SLOT_BITS, 1 + self.MAX_IDS), self.id_type)
        # Row n is a mask that pads a key from byte n onward with 0xFF, which never occurs in UTF-8.
        self._filling = np.triu(
            np.full((self.KEY_BYTES + 1, self.KEY_BYTES), 0xFF, np.uint8)
        ).view(np.uint64)

    def encode(
        self, data: np.ndarray, text_bounds: np.ndarray, end_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending ``end_id`` to each, and return the token ids and per-text bounds."""
        is_boundary = np.zeros(len(data) + 1, np.bool_)
        is_boundary[:-2] = ~NOT_SPACE.matches(data[:-1]) & _NEVER_STARTS_SPACE.matches(
            data[1:]
        )
        is_boundary[text_bounds - 1] = False
        is_boundary[text_bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        ids, counts = self._encode_words(data, word_bounds)
        bounds = lengths_to_bounds(counts)[np.searchsorted(word_bounds, text_bounds)]
        return np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))

    def _encode_words(
        self, data: np.ndarray, word_bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids and per-word token counts, tokenizing cache misses and updating the cache."""
        lengths = np.diff(word_bounds)
        keys = sliding_window_view(np.pad(data, (0, self.KEY_BYTES)), self.KEY_BYTES)[
            word_bounds[:-1]
        ].view(np.uint64)
        keys |= self._filling.take(lengths, axis=0, mode="clip")
        hashes = np.zeros(len(keys), np.uint64)
        for lane in keys.T:
            hashes = (hashes ^ (hashes >> 29) ^ lane) * 0x9E3779B97F4A7C15
        slots = (hashes >> (64 - self.SLOT_BITS)).view(np.int64)
        is_hit = lengths < self.KEY_BYTES
        for lane in (self._keys.take(slots, axis=0) == keys).T:
            is_hit &= lane
        entries = self._entries.take(slots, axis=0)
        counts = entries[:, 0].astype(np.int64)
        starts = np.arange(1, entries.size, entries.shape[1])

        misses = np.flatnonzero(~is_hit)
        new_words = to_binary_array(data, word_bounds).take(misses).dictionary_encode()
        new_ids, new_bounds = self._tokenize(new_words.dictionary)
        dict_indices = new_words.indices.to_numpy()
        counts[misses], starts[misses] = (
            np.diff(new_bounds)[dict_indices],
            entries.size + new_bounds[dict_indices],
        )
        id_buffer = np.concatenate([entries.ravel(), new_ids])

        cacheable = misses[
            (lengths[misses] < self.KEY_BYTES) & (counts[misses] <= self.MAX_IDS)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        to_cache = cacheable[first_indices]
        self._keys[target_slots] = keys[to_cache]
        self._entries[target_slots, 0] = counts[to_cache]
        self._entries[target_slots, 1:] = id_buffer.take(
            starts[to_cache, None] + np.arange(self.MAX_IDS), mode="clip"
        )
        return id_buffer[concat_ranges(starts, counts)], counts

    def _tokenize(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode words with the ``tokenizers`` library and return the token ids and per-word bounds.

        Words that start at a whitespace boundary are concatenated to reduce the number of calls.
        """
        data, bounds = flatten_bytes(words)
        first_bytes = data[bounds[:-1]]
        second_bytes = data.take(bounds[:-1] + 1, mode="clip")
        can_concat = (
            ~NOT_SPACE.matches(first_bytes)
            & _NEVER_STARTS_SPACE.matches(second_bytes)
            & (np.diff(bounds) > 1)
        )
        can_concat[::128] = False
        texts = (
            to_binary_array(data, bounds[np.append(~can_concat, True)])
            .cast(pa.large_string())
            .to_pylist()
        )
        encodings = (
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0]
            for text in texts
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), self.id_type
        )
        return ids, np.searchsorted(lengths_to_bounds(self._piece_bytes[ids]), bounds)


def id_type(vocab_size: int) -> np.dtype:
    """Return the smaller of uint16 and uint32 that fits all vocabulary ids plus one extra id."""
    return np.dtype("<u2" if vocab_size < 1 << 16 else "<u4")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> SubwordEncoder:
    """Return the per-process encoder, reused so that its cache stays warm across tasks."""
    return SubwordEncoder(definition)


@dataclass(frozen=True)
class TokenizedBatch:
    """A batch of tokenized documents from a single partition."""

    partition: int
    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def map_tokenized_partitions(
    documents: DataFrame,
    kernel: Callable[[Iterator[TokenizedBatch]], Iterator[Columns]],
    schema: str,
    tokenizer_path: str | None,
    end_id: int,
) -> DataFrame:
    """Tokenize each partition and stream it through a generator, without a shuffle.

    Rows are first sorted within each partition so that a retried task sees them in the same order.
    """
    definition = documents.sparkSession.sparkContext.broadcast(
        read_tokenizer(tokenizer_path)
    )

    def tokenize(batches: Batches) -> Iterator[TokenizedBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids, bounds = encoder_for(definition.value).encode(
                    *flatten_bytes(batch["text"][rows]), end_id
                )
                yield TokenizedBatch(
                    batch["part"][0].as_py(), batch["doc_id"][rows], ids, bounds
                )

    texts = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "make_valid_utf8(text) AS text",
        "spark_partition_id() AS part",
    )
    return map_partitions(
        texts.sortWithinPartitions("doc_id", "text"),
        lambda batches: kernel(tokenize(batches)),
        schema,
    )

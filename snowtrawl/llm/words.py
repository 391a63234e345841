"""Vectorised tokenisation of text batches, without creating a Python object per word."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from snowtrawl.llm.arrays import to_binary_array, lengths_to_bounds, flatten_bytes, runs


class ByteClass:
    """A lookup table of the byte values that match a single-byte regex."""

    def __init__(self, pattern: bytes):
        self._table = bytes(
            bool(re.fullmatch(pattern, bytes([byte]))) for byte in range(256)
        )

    def matches(self, data: np.ndarray) -> np.ndarray:
        return np.frombuffer(data.tobytes().translate(self._table), np.bool_)


NOT_SPACE = ByteClass(rb"[^\x20\x09-\x0D]")
NOT_SPACE_OR_PUNCTUATION = ByteClass(rb"[0-9A-Za-z\x80-\xFF]")
STARTS_CHARACTER = ByteClass(rb"[^\x80-\xBF]")

SPACE = ord(" ")
_LOWER_OR_SPACE = re.sub(rb"[\x09-\x0D]", b" ", bytes(range(256)).lower())


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, in their original order.

    Attributes:
        values: Each word's UTF-8 bytes.
        bounds: Offsets delimiting the words of each text.
        starts: Each word's byte offset in the concatenated texts.
        text_bounds: Each text's byte offset in the concatenated texts.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    text_bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def numbered(self) -> tuple[np.ndarray, pa.Array]:
        """Dictionary-encode the words and return the indices and the dictionary."""
        encoded = self.values.dictionary_encode()
        return encoded.indices.to_numpy(), encoded.dictionary

    def spaced(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes of all words, each prefixed with one space, and the resulting word offsets."""
        data, bounds = flatten_bytes(self.values)
        return np.insert(data, bounds[:-1], ord(" ")), bounds + np.arange(len(bounds))


def split_words(
    texts: pa.Array, word_bytes: ByteClass = NOT_SPACE, *, lower: bool = False
) -> Words:
    """Split texts into maximal runs of ``word_bytes``. Null texts have no words; ``lower`` only affects A-Z."""
    data, text_bounds = flatten_bytes(texts)
    if lower:
        data = np.frombuffer(data.tobytes().lower(), np.uint8)
    is_word_byte = word_bytes.matches(data)
    starts, ends = runs(is_word_byte, text_bounds)
    values = to_binary_array(
        data.compress(is_word_byte), lengths_to_bounds(ends - starts)
    )
    return Words(values, np.searchsorted(starts, text_bounds), starts, text_bounds)


def normalise_case_and_whitespace(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the same bytes as ``split_words(texts, lower=True).spaced()``, plus text offsets, without tokenising."""
    data, bounds = flatten_bytes(
        pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, b" ")
    )
    data = np.frombuffer(data.tobytes().translate(_LOWER_OR_SPACE), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[:-1] &= data[1:] == SPACE
    return data[~is_extra_space], bounds - np.searchsorted(
        np.flatnonzero(is_extra_space), bounds
    )

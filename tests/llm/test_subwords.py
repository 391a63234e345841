from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snowtrawl.llm.arrays import flatten_bytes
from snowtrawl.llm.subwords import SubwordEncoder, byte_level_pieces, read_tokenizer
from snowtrawl.llm.tasks import slice_by_bytes
from snowtrawl.llm.words import normalise_case_and_whitespace, split_words
from tests.llm.support import EDGE_CASE_ROWS, ascii_lower, reference_token_ids, words

FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x0b\x1c\x00\x85\xa0 　aB1.'é。😀", " ", "'s", "the", "x" * 23]
)
TEXTS = st.lists(
    st.none() | st.lists(FRAGMENTS, max_size=25).map("".join) | st.text(max_size=20),
    max_size=6,
)


class SmallCacheEncoder(SubwordEncoder):
    """Encoder with a small word cache to force frequent evictions."""

    SLOT_BITS = 5


@pytest.fixture(scope="module", params=[SubwordEncoder, SmallCacheEncoder])
def encoder(request) -> SubwordEncoder:
    return request.param(read_tokenizer())


def encode(encoder: SubwordEncoder, texts: list[str | None]) -> list[list[int]]:
    ids, bounds = encoder.encode(*flatten_bytes(pa.array(texts, pa.string())), end_id=1)
    return [part.tolist() for part in np.split(ids, bounds[1:])[:-1]]


@settings(max_examples=300, deadline=None)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(encoder, texts):
    expected = [[*reference_token_ids(text), 1] for text in texts]
    assert encode(encoder, texts) == expected
    assert encode(encoder, texts) == expected


def test_encodes_long_and_edge_case_texts_without_truncation(encoder):
    texts = [text for _, text in EDGE_CASE_ROWS]
    assert encode(encoder, texts) == [[*reference_token_ids(text), 1] for text in texts]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        byte_level_pieces(
            read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")
        )


@settings(deadline=None)
@given(texts=TEXTS)
def test_split_words_respects_row_boundaries(texts):
    actual = split_words(pa.array(["skipped", *texts], pa.string())[1:], lower=True)
    expected = [words(ascii_lower(text)) for text in texts]
    assert actual.counts.tolist() == [len(doc_words) for doc_words in expected]
    assert actual.values.to_pylist() == [
        word.encode() for doc_words in expected for word in doc_words
    ]


@settings(deadline=None)
@given(texts=TEXTS)
def test_normalisation_prefixes_each_word_with_one_space(texts):
    data, bounds = normalise_case_and_whitespace(
        pa.array(["skipped", *texts], pa.string())[1:]
    )
    expected = [
        "".join(f" {word}" for word in words(ascii_lower(text))).encode()
        for text in texts
    ]
    assert [part.tobytes() for part in np.split(data, bounds)] == [b"", *expected, b""]


def test_slices_cover_all_rows_and_split_after_oversized_row():
    assert slice_by_bytes(pa.array(["ab", None, "c" * 50, "d", "e"]), 10) == [
        slice(0, 3),
        slice(3, 5),
    ]

"""Count greedy WordPiece tokens in linear time (LinMaxMatch; Song, Salcianu, Song, Dopson and Zhou, 2021).

Greedy tokenization repeatedly takes the longest vocabulary piece that is a prefix of the remaining
input. A naive implementation backtracks and rescans bytes after every piece. Here each node of the
vocabulary trie stores how many pieces to emit on a mismatch, and a failure link to the node where
matching resumes. Each byte is therefore read once, and the pieces are never materialized.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from snowtrawl.llm.arrays import row_sums
from snowtrawl.llm.columns import with_struct_fields
from snowtrawl.llm.subwords import byte_level_pieces, read_tokenizer
from snowtrawl.llm.tasks import BATCH_BYTES, Columns, make_arrow_udf
from snowtrawl.llm.words import split_words

_ROOT = 0
_WORD_START = 1


class LongestMatchAutomaton:
    """A trie with failure links. Word-initial pieces start with a space; all others are continuation pieces."""

    def __init__(self, pieces: Iterable[bytes]):
        self._children: list[dict[int, int]] = [{ord(" "): _WORD_START}, {}]
        terminal_nodes = {self._insert(piece) for piece in pieces}
        self._failure: list[int | None] = [None] * len(self._children)
        self._popped = [0] * len(self._children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self._children[parent].items():
                self._failure[node], self._popped[node] = (
                    (_ROOT, 1) if node in terminal_nodes else self._link(parent, byte)
                )
                queue.append(node)

    def _insert(self, piece: bytes) -> int:
        node = _ROOT
        for byte in piece:
            node = self._children[node].setdefault(byte, len(self._children))
            if node == len(self._children):
                self._children.append({})
        return node

    def _link(self, parent: int, byte: int) -> tuple[int | None, int]:
        """Return the failure link of a non-terminal child and the number of pieces emitted by following it."""
        node = self._failure[parent]
        popped = self._popped[parent]
        while node is not None and byte not in self._children[node]:
            node, popped = self._failure[node], popped + self._popped[node]
        return (None, 0) if node is None else (self._children[node][byte], popped)

    def count(self, word: bytes) -> int:
        """Return a word's greedy token count, or 0 if it cannot be tokenized with the vocabulary."""
        children = self._children
        failure = self._failure
        popped = self._popped
        node, count = _WORD_START, 0
        for byte in word:
            while byte not in children[node]:
                count += popped[node]
                if (node := failure[node]) is None:
                    return 0
            node = children[node][byte]
        while node != _ROOT:
            count += popped[node]
            if (node := failure[node]) is None:
                return 0
        return count


def read_pieces(tokenizer_path: str | None = None) -> list[bytes]:
    """Read a WordPiece or byte-level tokenizer's vocabulary in the format ``LongestMatchAutomaton`` expects."""
    definition = read_tokenizer(tokenizer_path)
    config = json.loads(definition)
    model = config["model"]
    special_ids = {token["id"] for token in config["added_tokens"] if token["special"]}
    if model["type"] != "WordPiece":
        return [
            piece
            for token_id, piece in enumerate(byte_level_pieces(definition))
            if token_id not in special_ids
        ]
    prefix = model["continuing_subword_prefix"]
    pieces = (
        piece
        for piece, token_id in model["vocab"].items()
        if token_id not in special_ids
    )
    return [
        (
            piece.removeprefix(prefix) if piece.startswith(prefix) else f" {piece}"
        ).encode()
        for piece in pieces
    ]


def with_token_counts(documents: DataFrame, pieces: Iterable[bytes]) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` to every row, without a shuffle.

    Words are split on ASCII whitespace and may have any length. A word that cannot be tokenized counts
    as one token and increments ``n_unknown``. All counts are 0 for null or blank text, and duplicate rows
    are each counted. Existing columns with these names are overwritten and all others are preserved. Empty
    input produces empty output. Only the automaton is broadcast; its size is bounded by the vocabulary.
    """
    spark = documents.sparkSession
    automaton = spark.sparkContext.broadcast(LongestMatchAutomaton(pieces))
    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    count_udf = make_arrow_udf(
        spark, lambda texts: _count_tokens(automaton.value, texts), schema, BATCH_BYTES
    )
    return with_struct_fields(documents, count_udf("text"))


def _count_tokens(automaton: LongestMatchAutomaton, texts: pa.Array) -> Columns:
    words = split_words(texts)
    word_ids, unique_words = words.numbered()
    counts = np.fromiter(
        map(automaton.count, unique_words.to_numpy(zero_copy_only=False)), np.int64
    )[word_ids]
    num_unknown = row_sums(counts == 0, words.bounds)
    return {
        "n_words": words.counts,
        "n_tokens": row_sums(counts, words.bounds) + num_unknown,
        "n_unknown": num_unknown,
    }

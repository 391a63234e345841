"""Embeddings and hierarchical softmax for rare token ids that share a symbol in the attention network.

As an input, a rare id adds its own vector to its symbol's embedding. As a target, it is a leaf of its
symbol's binary tree, and the hidden state predicts the branch at each node (Morin and Bengio, 2005).
All vectors are initialised to zero, where an id's conditional probability equals its share of the symbol.
A batch reads and updates only the vectors of its own ids, so its cost is independent of vocabulary size.
"""

from __future__ import annotations

import numpy as np

from snowtrawl.llm.arrays import lengths_to_bounds, concat_ranges
from snowtrawl.llm.attention import Architecture, Evaluation
from snowtrawl.llm.layers import Weights, add_rows


class HierarchicalSoftmaxTrees:
    """One binary tree per symbol over its token ids, using heap indexing.

    The vector table has two rows per id: the first half holds input vectors and the second half node vectors.
    """

    def __init__(self, symbols: np.ndarray, log_shares: np.ndarray):
        sizes = np.bincount(symbols)
        self.symbols = symbols
        self.is_shared = sizes[symbols] > 1
        self._starts = len(symbols) + lengths_to_bounds(sizes)
        self._depth = int(sizes.max()).bit_length()
        self._leaves = np.empty(len(symbols), np.intp)
        self._leaves[np.argsort(symbols, kind="stable")] = concat_ranges(sizes, sizes)
        nodes, directions = self.paths(np.arange(len(symbols)))
        left, right = (
            np.bincount(
                nodes.ravel(),
                ((directions == direction) * np.exp(log_shares)[:, None]).ravel(),
            )
            for direction in (1, -1)
        )
        self.log_odds = np.log(
            np.divide(left, right, out=np.ones_like(left), where=right > 0)
        ).astype(np.float32)

    def paths(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's ancestor nodes and branch directions: 1 (left), -1 (right) or 0 (padding past the root)."""
        children = self._leaves[ids, None] >> np.arange(self._depth)
        directions = (1 - 2 * (children & 1)) * (children > 1)
        return self._starts[self.symbols[ids], None] + (
            children >> 1
        ), directions.astype(np.int8)


class IdEvaluation(Evaluation):
    """Forward and backward pass over windows of token ids.

    Attributes:
        vector_slopes: Sparse gradients of the summed loss as (vector indices, gradients) pairs, set by ``gradient``.
    """

    def __init__(
        self,
        architecture: Architecture,
        parameters: np.ndarray,
        trees: HierarchicalSoftmaxTrees,
        vectors: np.ndarray,
        ids: np.ndarray,
    ):
        ids = ids.astype(np.intp)
        super().__init__(architecture, parameters, trees.symbols.take(ids))
        is_shared = trees.is_shared.take(ids)
        input_indices = np.flatnonzero(is_shared[:, :-1])
        self._scored = np.flatnonzero(is_shared[:, -architecture.stride :])
        self._vectors = vectors
        self._read_ids = ids[np.divmod(input_indices, architecture.window)]
        self.vector_slopes = []
        # Point each rare input at its own embedding row, appended after the symbol embeddings.
        self._read_symbols = self._inputs.take(input_indices)
        self._inputs.put(
            input_indices, architecture.nr_symbols + np.arange(len(input_indices))
        )
        self._nodes, directions = trees.paths(
            ids[:, -architecture.stride :][np.divmod(self._scored, architecture.stride)]
        )
        self._node_vectors, self._log_odds = vectors.take(
            self._nodes, axis=0
        ), trees.log_odds.take(self._nodes)
        self._turns = directions.astype(vectors.dtype)

    def _embeddings(self) -> np.ndarray:
        symbol_embeddings = super()._embeddings()
        id_embeddings = symbol_embeddings.take(
            self._read_symbols, axis=0
        ) + self._vectors.take(self._read_ids, axis=0)
        return np.concatenate([symbol_embeddings, id_embeddings])

    def _turn_logs(self, hidden: np.ndarray) -> np.ndarray:
        """Return the log probability of each branch, using a numerically stable log-sigmoid."""
        margins = self._turns * (
            (self._node_vectors @ hidden[..., None])[..., 0] + self._log_odds
        )
        return (np.minimum(margins, 0) - np.log1p(np.exp(-np.abs(margins)))) * np.abs(
            self._turns
        )

    def _output_logs(self, hidden: np.ndarray) -> np.ndarray:
        log_probs = super()._output_logs(hidden)
        log_probs[self._scored] += self._turn_logs(
            hidden.take(self._scored, axis=0)
        ).sum(axis=1)
        return log_probs

    def _through_outputs(
        self, hidden: np.ndarray, is_target: np.ndarray, grads: Weights
    ) -> np.ndarray:
        rare_hidden = hidden.take(self._scored, axis=0)
        d_hidden = super()._through_outputs(hidden, is_target, grads)
        d_logits = (
            self._turns
            * np.expm1(self._turn_logs(rare_hidden))
            * is_target[self._scored, None]
        )
        d_hidden[self._scored] += (d_logits[:, None] @ self._node_vectors)[:, 0]
        d_nodes = d_logits[..., None] * rare_hidden[:, None]
        self.vector_slopes = [
            (self._nodes.ravel(), d_nodes.reshape(-1, self._shape.width))
        ]
        return d_hidden

    def _through_embeddings(self, d_embeddings: np.ndarray, grads: Weights) -> None:
        super()._through_embeddings(d_embeddings[: self._shape.nr_symbols], grads)
        d_id_embeddings = d_embeddings[self._shape.nr_symbols :]
        add_rows(grads.embeddings, self._read_symbols, d_id_embeddings)
        self.vector_slopes.append((self._read_ids, d_id_embeddings))


class RowAdagrad:
    """Row-wise Adagrad optimizer that applies sparse updates to a matrix in place (Duchi et al., 2011)."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._squares = np.ones(len(vectors), vectors.dtype)
        self._places = np.zeros(len(vectors), np.intp)

    def step(self, rows: np.ndarray, grads: np.ndarray, learning_rate: float) -> None:
        # Deduplicate without sorting: the assignment stores only one position for each repeated row.
        self._places[rows] = positions = np.arange(len(rows))
        unique_rows = rows.compress(self._places.take(rows) == positions)
        self._places[unique_rows] = positions[: len(unique_rows)]
        row_grads = np.zeros((len(unique_rows), grads.shape[1]), grads.dtype)
        add_rows(row_grads, self._places.take(rows), grads)
        sum_squares = (
            self._squares.take(unique_rows)
            + np.einsum("ij,ij->i", row_grads, row_grads) / row_grads.shape[1]
        )
        self._squares[unique_rows] = sum_squares
        self._vectors[unique_rows] = (
            self._vectors.take(unique_rows, axis=0)
            - row_grads * (learning_rate / np.sqrt(sum_squares))[:, None]
        )

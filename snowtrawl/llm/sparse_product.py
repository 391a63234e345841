"""Sparse matrix multiplication of one block of rows by the transpose of another."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from snowtrawl.llm.arrays import lengths_to_bounds, slice_by_size, concat_ranges

# Approximate cost of one scatter-add into the accumulator, relative to one product in a dense multiplication.
_SCATTER_COST = 128
# Maximum number of partial products, or dense panel entries, held in memory at once.
_WORKSPACE = 1 << 20


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format. Column indices may be arbitrary integers."""

    nr_rows: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray | slice) -> SparseMatrix:
        return SparseMatrix(
            self.nr_rows,
            self.rows[indices],
            self.columns[indices],
            self.values[indices],
        )

    def panel(self, columns: np.ndarray) -> np.ndarray:
        """Return the given columns as a dense matrix. ``columns`` must be in ascending order."""
        entries = self.take(np.isin(self.columns, columns))
        dense = np.zeros((self.nr_rows, len(columns)))
        dense[entries.rows, np.searchsorted(columns, entries.columns)] = entries.values
        return dense


def multiply_transposed(left: SparseMatrix, right: SparseMatrix) -> np.ndarray:
    """Compute ``left @ right.T`` for integer matrices, accumulating into a dense result.

    Most columns have few nonzero entries, so their outer products are added directly. Columns shared by
    many rows on both sides, as happens with near-duplicates, are multiplied as dense panels.
    """
    unique_cols, col_ids = np.unique(
        np.concatenate([left.columns, right.columns]), return_inverse=True
    )
    left, right = left._replace(columns=col_ids[: len(left.rows)]), right._replace(
        columns=col_ids[len(left.rows) :]
    )
    left_nnz, right_nnz = (
        np.bincount(matrix.columns, minlength=len(unique_cols))
        for matrix in (left, right)
    )
    result = np.zeros((left.nr_rows, right.nr_rows))

    is_dense = left_nnz * right_nnz * _SCATTER_COST > result.size
    dense_cols = np.flatnonzero(is_dense)
    width = max(_WORKSPACE // max(result.shape), 1)
    for start in range(0, len(dense_cols), width):
        result += (
            left.panel(dense_cols[start : start + width])
            @ right.panel(dense_cols[start : start + width]).T
        )

    left = left.take(~is_dense[left.columns] & (right_nnz[left.columns] > 0))
    if len(left.rows):
        right, col_offsets = right.take(np.argsort(right.columns)), lengths_to_bounds(
            right_nnz
        )
        for chunk in map(left.take, slice_by_size(right_nnz[left.columns], _WORKSPACE)):
            counts = right_nnz[chunk.columns]
            matches = right.take(concat_ranges(col_offsets[chunk.columns], counts))
            flat_indices = np.repeat(chunk.rows, counts) * right.nr_rows + matches.rows
            result += np.bincount(
                flat_indices,
                np.repeat(chunk.values, counts) * matches.values,
                result.size,
            ).reshape(result.shape)
    return result.astype(np.int64)

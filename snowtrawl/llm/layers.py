"""Forward and backward passes for the attention network's layers.

The layers are narrow enough to be memory-bound rather than compute-bound. They therefore process each batch in
blocks that fit a core's cache, and use matrix multiplication to sum or repeat along short axes, where it is faster
than ``sum`` and broadcasting.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import cycle
from typing import NamedTuple

import numpy as np
from numpy.lib.introspect import opt_func_info

# Logits are clipped to this magnitude, which is cheaper than subtracting each row's maximum.
_MAX_LOGIT = 30
_BLOCK_ROWS = 1024
_BLOCK_WINDOWS = 32


def _select_exp_function() -> tuple[np.ufunc, float]:
    """Return the faster exponential function and the factor that converts natural logarithms to its base.

    ``exp2`` is twice as fast as ``exp`` on processors where numpy vectorises it, and slower elsewhere.
    """
    loops = opt_func_info("^exp2$", "float32").get("exp2", {}).values()
    is_vectorised = any(not loop["current"].startswith("baseline") for loop in loops)
    return (np.exp2, 1 / math.log(2)) if is_vectorised else (np.exp, 1.0)


_POWER, _TO_EXPONENT = _select_exp_function()


class Weights(NamedTuple):
    embeddings: np.ndarray
    query: np.ndarray
    distance_bias: np.ndarray
    from_token: np.ndarray
    from_context: np.ndarray
    to_group: np.ndarray
    to_member: np.ndarray


class AttentionLayer:
    """Map windows of ``inputs`` (row indices into ``embeddings``) to hidden states for their last ``stride`` positions.

    The projection matrices are applied once per embedding instead of once per position. The activations needed
    for the backward pass are only stored when ``learns`` is true.
    """

    def __init__(
        self,
        weights: Weights,
        embeddings: np.ndarray,
        inputs: np.ndarray,
        stride: int,
        *,
        learns: bool,
    ):
        self._embeddings = embeddings
        self._dtype = embeddings.dtype
        nr_blocks = -(-len(inputs) // _BLOCK_WINDOWS)
        block_size = -(-len(inputs) // nr_blocks)
        window = inputs.shape[1]
        width = embeddings.shape[1]
        self._sizes = block_size, window, stride, width
        self._inputs = np.zeros((nr_blocks, block_size, window), np.intp)
        self._inputs.reshape(-1, window)[: len(inputs)] = inputs
        self._tokens = self._inputs[..., -stride:].copy()

        # The last hidden unit is a constant bias input for the output layers: its context is 1, and tanh(1 + 29) is 1.
        self._matrices = np.array(
            [weights.from_context, weights.query, weights.from_token]
        )
        self._matrices[::2, :, -1] = 0
        self._values, self._queries, self._from_tokens = embeddings @ self._matrices
        self._values[:, -1], self._from_tokens[:, -1] = 1, 29
        distances = np.arange(window - stride, window)[:, None] - np.arange(window)
        self._factors = np.exp(weights.distance_bias)[distances] * (distances >= 0)
        self._distances = distances.ravel() % window

        saved_shape = (nr_blocks if learns else 1, block_size, stride)
        self._hidden, self._contexts, self._attention = _allocate_aligned(
            self._dtype,
            (nr_blocks, block_size, stride, width),
            (*saved_shape, width),
            (*saved_shape, window),
        )

    def forward(self) -> np.ndarray:
        """Return the hidden state of each position, followed by those of the windows that pad the last block."""
        block_size, window, stride, width = self._sizes
        token_buffer, window_buffer, keys, scales, totals = _allocate_aligned(
            self._dtype,
            (block_size, stride, width),
            (block_size, window, width),
            (block_size, width, window),
            (block_size, stride, window),
            (stride, block_size, 1),
        )
        # Pack several positions so that one matmul divides their distance factors by their softmax denominators.
        pack_size = math.gcd(stride, 4)
        packed_factors = self._factors.reshape(
            -1, 1, pack_size * window
        ) * _repeat_matrix(pack_size, window, self._dtype)
        packed_totals = totals.reshape(-1, pack_size, block_size).mT
        packed_scales = scales.reshape(block_size, -1, pack_size * window).swapaxes(
            0, 1
        )
        queries = self._queries * _TO_EXPONENT
        factors = self._factors[..., None]
        blocks = zip(
            self._inputs,
            self._tokens,
            cycle(self._attention),
            cycle(self._contexts),
            self._hidden,
        )
        for inputs, tokens, attention, context, hidden in blocks:
            keys[:] = _take_rows(self._embeddings, inputs, window_buffer).mT
            _exp_in_place(
                np.matmul(
                    _take_rows(queries, tokens, token_buffer), keys, out=attention
                )
            )
            np.reciprocal(
                np.matmul(attention.swapaxes(0, 1), factors, out=totals), out=totals
            )
            np.matmul(packed_totals, packed_factors, out=packed_scales)
            attention *= scales
            np.matmul(
                attention, _take_rows(self._values, inputs, window_buffer), out=context
            )
            np.tanh(
                np.add(
                    _take_rows(self._from_tokens, tokens, token_buffer),
                    context,
                    out=token_buffer,
                ),
                out=hidden,
            )
        return self._hidden.reshape(-1, width)

    def backward(self, d_hidden: np.ndarray, grads: Weights) -> np.ndarray:
        """Write this layer's weight gradients to ``grads`` and return the gradient with respect to the embeddings."""
        block_size, window, stride, width = self._sizes
        (
            d_preact,
            token_buffer,
            window_buffer,
            d_inputs,
            values,
            d_scores,
            d_projected,
        ) = _allocate_aligned(
            self._dtype,
            *[(block_size, stride, width)] * 2,
            *[(block_size, window, width)] * 2,
            (block_size, width, window),
            (block_size, stride, window),
            (block_size, window, 3, width),
        )
        # Store the gradients of the three projections contiguously so that their matmuls can be fused.
        d_projected[:, :-stride] = 0
        d_values = d_projected[:, :, 0]
        d_queries = d_projected[:, -stride:, 1]
        d_from_tokens = _as_row_view(d_projected)[:, -stride:, 2]
        d_preact_rows = _as_row_view(d_preact)
        flat_d_preact = d_preact.reshape(-1, width)
        flat_token_buffer = token_buffer.reshape(-1, width)
        flat_window_buffer = window_buffer.reshape(-1, width)
        flat_d_inputs = d_inputs.reshape(-1, width)
        d_projected = d_projected.reshape(-1, 3 * width)
        transposed = self._matrices.mT.reshape(-1, width)
        minus_ones = np.full(width, -1, self._dtype)
        ones = np.ones(block_size, self._dtype)
        d_embeddings = np.zeros_like(self._embeddings)
        d_matrices = 0
        d_biases = 0

        d_hidden = d_hidden.reshape(self._hidden.shape)
        blocks = zip(
            self._inputs,
            self._tokens,
            self._attention,
            self._contexts,
            self._hidden,
            d_hidden,
        )
        for inputs, tokens, attention, context, hidden, d_block_hidden in blocks:
            np.subtract(1, np.square(hidden, out=d_preact), out=d_preact)
            d_preact *= d_block_hidden
            d_from_tokens[:] = d_preact_rows
            # The softmax gradient subtracts a scalar per row. Fold it into the matmul via the last unit, where values are 1.
            np.multiply(d_preact, context, out=token_buffer)
            flat_d_preact[:, -1] = flat_token_buffer @ minus_ones
            values[:] = _take_rows(self._values, inputs, window_buffer).mT
            np.matmul(d_preact, values, out=d_scores)
            d_scores *= attention
            d_biases += ones @ d_scores.reshape(block_size, -1)

            np.matmul(attention.mT, d_preact, out=d_values)
            np.matmul(
                d_scores.mT,
                _take_rows(self._queries, tokens, token_buffer),
                out=d_inputs,
            )
            np.matmul(
                d_scores,
                _take_rows(self._embeddings, inputs, window_buffer),
                out=d_queries,
            )
            d_matrices += flat_window_buffer.T @ d_projected
            flat_d_inputs += np.matmul(d_projected, transposed, out=flat_window_buffer)
            add_rows(d_embeddings, inputs.ravel(), flat_d_inputs)

        grads.distance_bias[:] = np.bincount(self._distances, d_biases)
        d_matrices = d_matrices.reshape(width, 3, width).swapaxes(0, 1)
        d_matrices[::2, :, -1] = 0
        grads.from_context[:], grads.query[:], grads.from_token[:] = d_matrices
        return d_embeddings


class _Block(NamedTuple):
    """A block of sorted positions. Index 0 of ``odds``, ``totals`` and ``truths`` is for groups, index 1 for members.

    Attributes:
        parts: Each group in the block, with the slice of positions it covers.
        truths: The indices of the target classes in the flattened ``odds``.
    """

    rows: slice
    parts: list[tuple[int, slice]]
    units: np.ndarray
    odds: np.ndarray
    totals: np.ndarray
    truths: np.ndarray


class OutputLayers:
    """A two-level hierarchical softmax, applied to all positions or only those selected by ``is_target``.

    Positions are sorted by target group so that each group's matmuls can be batched.
    """

    def __init__(
        self, weights: Weights, targets: np.ndarray, is_target: np.ndarray | None = None
    ):
        self._weights = weights
        self._fan_out = len(weights.to_member)
        order = (targets // self._fan_out).astype(np.uint8).argsort(kind="stable")
        self._order = order if is_target is None else order[is_target.take(order)]
        self._targets = targets.take(self._order)

    def log_probabilities(self, hidden: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each position's target."""
        log_probs = np.empty((2, len(self._order)), hidden.dtype)
        for block in self._blocks(hidden):
            log_probs[:, block.rows] = block.odds.take(block.truths) / block.totals
        np.log(log_probs, out=log_probs)
        result = np.empty(len(self._order), hidden.dtype)
        result[self._order] = log_probs[0] + log_probs[1]
        return result

    def backward(self, hidden: np.ndarray, grads: Weights) -> np.ndarray:
        """Accumulate gradients of the summed negative log-likelihood into ``grads`` and return the gradient for ``hidden``."""
        from_group = self._weights.to_group.T.copy()
        from_member = self._weights.to_member.mT.copy()
        repeat_matrix = _repeat_matrix(2, self._fan_out, hidden.dtype)
        ones = np.ones(2 * _BLOCK_ROWS, hidden.dtype)
        d_hidden, d_sorted, scales = _allocate_aligned(
            hidden.dtype,
            hidden.shape,
            (len(self._order) + 1, hidden.shape[1]),
            (_BLOCK_ROWS, 2 * self._fan_out),
        )
        for (
            rows,
            group_slices,
            states,
            d_logits,
            totals,
            target_indices,
        ) in self._blocks(hidden):
            d_states = d_sorted[rows]
            paired_rows = d_logits.reshape(len(states), -1)
            d_group_logits = d_logits[0]
            paired_rows *= np.matmul(
                np.reciprocal(totals).reshape(-1, 2),
                repeat_matrix,
                out=scales[: len(states)],
            )
            np.subtract.at(
                d_logits.ravel(), target_indices.ravel(), ones[: target_indices.size]
            )
            for group, group_rows in group_slices:
                member_grad = grads.to_member[group]
                d_member_logits = d_logits[1, group_rows]
                member_grad += states[group_rows].T @ d_member_logits
                np.matmul(d_member_logits, from_member[group], out=d_states[group_rows])
            np.add(grads.to_group, states.T @ d_group_logits, out=grads.to_group)
            d_states += np.matmul(d_group_logits, from_group, out=states)
        # Map all padding positions to the extra last row, which holds a zero gradient.
        inverse_order, d_sorted[-1] = np.full(len(hidden), len(self._order)), 0
        inverse_order[self._order] = np.arange(len(self._order))
        return _take_rows(d_sorted, inverse_order, d_hidden)

    def _blocks(self, hidden: np.ndarray) -> Iterator[_Block]:
        """Yield the softmax terms block by block. Buffers are reused, so each block overwrites the previous one."""
        fan_out = self._fan_out
        width = hidden.shape[1]
        layers = (self._weights.to_group, self._weights.to_member)
        groups = self._targets // fan_out
        labels = np.array([groups, self._targets - groups * fan_out], np.intp)
        offsets = labels[0].searchsorted(np.arange(fan_out + 1)).tolist()
        to_group, to_member = (layer * _TO_EXPONENT for layer in layers)
        # Hidden activations are in [-1, 1], so clipping can be skipped when the weights are small enough.
        group_bound, member_bounds = (
            (np.ones(width, hidden.dtype) @ np.abs(layer)).max(axis=-1)
            for layer in layers
        )
        is_bounded = (np.maximum(group_bound, member_bounds) <= _MAX_LOGIT).tolist()
        state_buffer, exp_buffer = _allocate_aligned(
            hidden.dtype, (_BLOCK_ROWS, width), (2 * _BLOCK_ROWS, fan_out)
        )
        ones = np.ones(fan_out, hidden.dtype)
        row_starts = np.arange(0, exp_buffer.size, fan_out)
        for start in range(0, len(groups), _BLOCK_ROWS):
            size = min(_BLOCK_ROWS, len(groups) - start)
            rows, group_range = slice(start, start + size), range(
                groups.item(start), groups.item(start + size - 1) + 1
            )
            group_slices = [
                (
                    group,
                    slice(max(offsets[group] - start, 0), offsets[group + 1] - start),
                )
                for group in group_range
            ]
            states = _take_rows(hidden, self._order[rows], state_buffer[:size])
            exp_logits = exp_buffer[: 2 * size].reshape(2, size, -1)
            np.matmul(states, to_group, out=exp_logits[0])
            for group, group_rows in group_slices:
                np.matmul(
                    states[group_rows], to_member[group], out=exp_logits[1, group_rows]
                )
            _exp_in_place(
                exp_logits, all(is_bounded[group_range.start : group_range.stop])
            )
            yield _Block(
                rows,
                group_slices,
                states,
                exp_logits,
                exp_logits @ ones,
                row_starts[: 2 * size].reshape(2, -1) + labels[:, rows],
            )


def add_rows(totals: np.ndarray, places: np.ndarray, rows: np.ndarray) -> None:
    """Scatter-add ``rows`` into ``totals`` at the row indices ``places``. A complex view adds two columns at once."""
    if rows.shape[1] % 2 == 0:
        complex_dtype = np.promote_types(rows.dtype, np.complex64)
        totals = totals.view(complex_dtype)
        rows = rows.view(complex_dtype)
    indices = _take_rows(
        _flat_indices(1 << len(totals).bit_length(), totals.shape[1]), places
    )
    np.add.at(totals.ravel(), indices.ravel(), rows.ravel())


@cache
def _flat_indices(nr_rows: int, nr_columns: int) -> np.ndarray:
    return np.arange(nr_rows * nr_columns).reshape(nr_rows, nr_columns)


@cache
def _repeat_matrix(nr_columns: int, times: int, dtype: np.dtype) -> np.ndarray:
    """Return the matrix ``R`` such that ``x @ R`` repeats each column of ``x`` the given number of times."""
    return np.eye(nr_columns, dtype=dtype).repeat(times, axis=1)


def _exp_in_place(exponents: np.ndarray, is_bounded: bool = False) -> None:
    """Exponentiate in place, clipping first unless the values are known to be within range."""
    limit = _MAX_LOGIT * _TO_EXPONENT
    if not is_bounded and (exponents.min() < -limit or exponents.max() > limit):
        exponents.clip(-limit, limit, out=exponents)
    _POWER(exponents, out=exponents)


def _take_rows(
    table: np.ndarray, places: np.ndarray, out: np.ndarray | None = None
) -> np.ndarray:
    """Gather rows by index. Uses clip mode because ``take`` buffers ``out`` in its default mode."""
    return table.take(places, 0, out, "clip")


def _as_row_view(values: np.ndarray) -> np.ndarray:
    """Return a view with one element per row, so that each short row is copied in a single operation."""
    return values.view(f"V{values.shape[-1] * values.itemsize}")[..., 0]


def _allocate_aligned(dtype: np.dtype, *shapes: tuple[int, ...]) -> list[np.ndarray]:
    """Allocate cache-line-aligned arrays, so that no 64-byte row spans two cache lines."""
    alignment = 64 // dtype.itemsize
    sizes = [math.prod(shape) for shape in shapes]
    buffer = np.empty(sum(sizes) + alignment * len(sizes), dtype)
    start = -buffer.ctypes.data % 64 // dtype.itemsize
    arrays = []
    for shape, size in zip(shapes, sizes):
        arrays.append(buffer[start : start + size].reshape(shape))
        start += size + -size % alignment
    return arrays

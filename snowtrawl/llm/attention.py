"""A small causal self-attention network in numpy, with backpropagation.

It has one layer and one head. With one head, the key and value projections can be folded into the
query and output matrices, so the embeddings themselves serve as keys and values. A learned relative
position bias encodes order. A two-level hierarchical softmax predicts the next symbol's group and then
its index in the group (Goodman, 2001), so a vocabulary of ``n * n`` symbols needs only ``2 * n`` logits.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from snowtrawl.llm.arrays import lengths_to_bounds, concat_ranges
from snowtrawl.llm.layers import AttentionLayer, OutputLayers, Weights


class Windows(NamedTuple):
    """Sliding windows over a batch of sequences.

    Attributes:
        symbols: One row per window: its inputs, followed by the next symbol.
        is_target: Mask of which of a row's last ``stride`` symbols are scored; the others are padding.
        bounds: Offsets that delimit each sequence's windows.
    """

    symbols: np.ndarray
    is_target: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class Architecture:
    """The dimensions of a network.

    Attributes:
        width: The size of the embeddings and the hidden layer.
        fan_out: The number of groups, and the number of symbols per group.
        window: The attention context length, in symbols.
        stride: The number of trailing positions scored in each window. The others are context that an
            earlier window has scored.
    """

    width: int = 16
    fan_out: int = 32
    window: int = 32
    stride: int = 24

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window or not 1 < self.fan_out <= 256:
            raise ValueError(
                "the stride must be from 1 to the window, and the fan-out from 2 to 256"
            )

    @property
    def nr_symbols(self) -> int:
        return self.fan_out**2

    @property
    def nr_parameters(self) -> int:
        return sum(math.prod(shape) for _, shape in self._layout)

    @cached_property
    def _layout(self) -> list[tuple[slice, tuple[int, ...]]]:
        """The slice and shape of each ``Weights`` field in the flat parameter vector."""
        square = (self.width, self.width)
        output = (self.width, self.fan_out)
        embeddings = (self.nr_symbols, self.width)
        shapes = [
            embeddings,
            square,
            (self.window,),
            square,
            square,
            output,
            (self.fan_out, *output),
        ]
        spans = pairwise(accumulate(map(math.prod, shapes), initial=0))
        return [(slice(*span), shape) for span, shape in zip(spans, shapes)]

    def unpack(self, parameters: np.ndarray) -> Weights:
        """Split a flat parameter or gradient vector into one view per weight array."""
        return Weights(
            *(parameters[span].reshape(shape) for span, shape in self._layout)
        )

    def initial_parameters(self, frequencies: np.ndarray, seed: int) -> np.ndarray:
        """Return random parameters that predict the unigram distribution. All frequencies must be positive."""
        parameters = (
            np.random.default_rng(seed)
            .normal(0, self.width**-0.5, self.nr_parameters)
            .astype(np.float32)
        )
        weights = self.unpack(parameters)
        by_group = frequencies.reshape(self.fan_out, self.fan_out)
        weights.distance_bias[:] = -np.log1p(np.arange(self.window))
        weights.to_group[:] = weights.to_member[:] = 0
        weights.to_group[-1] = np.log(by_group.sum(axis=1) / by_group.sum())
        weights.to_member[:, -1] = np.log(
            by_group / by_group.sum(axis=1, keepdims=True)
        )
        return parameters

    def relative_rates(self) -> np.ndarray:
        """Return the learning rate multiplier for each parameter.

        Every token passes through the square matrices. At the full learning rate they would make
        attention collapse onto one position before it has learned which ones are useful.
        """
        multipliers = np.ones(self.nr_parameters, np.float32)
        weights = self.unpack(multipliers)
        weights.query[:] = weights.from_token[:] = weights.from_context[:] = 0.2
        return multipliers

    def windows(self, symbols: np.ndarray, bounds: np.ndarray, filler: int) -> Windows:
        """Build windows in which every symbol is a target exactly once. Sequences are padded with ``filler``."""
        lengths = np.diff(bounds)
        nr_windows = -(-lengths // self.stride)
        left_padding = self.window + 1 - self.stride
        padded_bounds = lengths_to_bounds(left_padding + nr_windows * self.stride)
        padded = np.full(padded_bounds[-1] + self.window + 1, filler, symbols.dtype)
        for offset, (start, end) in zip(
            (padded_bounds + left_padding).tolist(), pairwise(bounds.tolist())
        ):
            padded[offset : offset + end - start] = symbols[start:end]
        window_offsets = concat_ranges(0, nr_windows) * self.stride
        starts = np.repeat(padded_bounds[:-1], nr_windows) + window_offsets
        rows = np.lib.stride_tricks.sliding_window_view(padded, self.window + 1)[starts]
        is_target = (
            np.arange(self.stride)
            < (np.repeat(lengths, nr_windows) - window_offsets)[:, None]
        )
        return Windows(rows, is_target, lengths_to_bounds(nr_windows))


class Evaluation:
    """Forward and backward passes over a batch of windows with the given parameters."""

    def __init__(
        self, architecture: Architecture, parameters: np.ndarray, symbols: np.ndarray
    ):
        self._shape = architecture
        self._parameters = parameters
        self._weights = architecture.unpack(parameters)
        self._inputs = symbols[:, :-1].astype(np.intp)
        self._targets = symbols[:, -architecture.stride :].ravel()

    def log_probabilities(self) -> np.ndarray:
        """Return the natural log probability of each target, indexed by window and position."""
        layer = AttentionLayer(
            self._weights,
            self._embeddings(),
            self._inputs,
            self._shape.stride,
            learns=False,
        )
        return self._output_logs(layer.forward()).reshape(-1, self._shape.stride)

    def gradient(self, is_target: np.ndarray) -> np.ndarray:
        """Compute the gradient of the targets' mean negative log-likelihood."""
        gradient = np.zeros_like(self._parameters)
        weight_grads = self._shape.unpack(gradient)
        layer = AttentionLayer(
            self._weights,
            self._embeddings(),
            self._inputs,
            self._shape.stride,
            learns=True,
        )
        d_hidden = self._through_outputs(
            layer.forward(), is_target.ravel(), weight_grads
        )
        self._through_embeddings(layer.backward(d_hidden, weight_grads), weight_grads)
        gradient /= max(int(np.count_nonzero(is_target)), 1)
        return gradient

    def _embeddings(self) -> np.ndarray:
        """Return the embedding table that the inputs index into."""
        return self._weights.embeddings

    def _output_logs(self, hidden: np.ndarray) -> np.ndarray:
        return OutputLayers(self._weights, self._targets).log_probabilities(hidden)

    def _through_outputs(
        self, hidden: np.ndarray, is_target: np.ndarray, weight_grads: Weights
    ) -> np.ndarray:
        return OutputLayers(self._weights, self._targets, is_target).backward(
            hidden, weight_grads
        )

    def _through_embeddings(
        self, d_embeddings: np.ndarray, weight_grads: Weights
    ) -> None:
        weight_grads.embeddings[:] = d_embeddings

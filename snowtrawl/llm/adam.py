"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import numpy as np


class Adam:
    """Adam optimiser that updates a parameter array in place."""

    def __init__(self, parameters: np.ndarray):
        self._parameters = parameters
        self._mean = np.zeros_like(parameters)
        self._square = np.zeros_like(parameters)
        self._nr_steps = 0

    def step(self, gradient: np.ndarray, learning_rate: float | np.ndarray) -> None:
        self._nr_steps += 1
        # The epsilons stop the moments of unused parameters from decaying into denormal floats, which are slow.
        self._mean += 0.1 * (gradient + 1e-20 - self._mean)
        self._square += 0.01 * (gradient**2 + 1e-16 - self._square)
        bias_correction = (1 - 0.99**self._nr_steps) ** 0.5 / (1 - 0.9**self._nr_steps)
        self._parameters -= (
            learning_rate * bias_correction * self._mean / np.sqrt(self._square)
        )

"""The Adam optimiser (Kingma and Ba, 2015)."""

from collections.abc import Iterable

import numpy as np


class Adam:
    """Adam optimiser that updates `parameters` in place.

    `beta1` and `beta2` are the decay rates of the first and second moment estimates.
    """

    def __init__(
        self, parameters: Iterable[np.ndarray], beta1: float = 0.9, beta2: float = 0.99
    ):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._momentum = beta1
        self._memory = beta2
        self._steps = 0

    def step(
        self, gradients: Iterable[np.ndarray], learning_rate: float, eps: float = 1e-8
    ) -> None:
        """Update each parameter by about `learning_rate`, or by less where its gradients stay below `eps`."""
        self._steps += 1
        learning_rate /= 1 - self._momentum**self._steps
        bias_correction = (1 - self._memory**self._steps) ** 0.5
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients, strict=True
        ):
            # Without this offset, the moving averages of unused parameters decay into slow subnormal floats.
            gradient = gradient + 1e-15
            first_moment += (1 - self._momentum) * (gradient - first_moment)
            second_moment += (1 - self._memory) * (gradient * gradient - second_moment)
            param -= (
                learning_rate
                * bias_correction
                * first_moment
                / (np.sqrt(second_moment) + eps * bias_correction)
            )

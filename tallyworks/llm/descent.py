"""Gradient descent for small models trained on bounded samples."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np

_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99


def minimise_adam(
    gradient_fn: Callable[[list[np.ndarray]], Sequence[np.ndarray]],
    initial_params: Sequence[np.ndarray],
    steps: int,
    learning_rate: float,
) -> list[np.ndarray]:
    """Return the parameters after ``steps`` Adam updates (Kingma and Ba, 2015) with linear learning rate decay to 0."""
    params = [np.array(param, np.float64) for param in initial_params]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in params] for _ in range(2)
    )
    for step in range(1, steps + 1):
        for param, first_moment, second_moment, grad in zip(
            params, first_moments, second_moments, gradient_fn(params)
        ):
            first_moment += (1 - _MOMENTUM) * (grad - first_moment)
            second_moment += (1 - _SCALE_MEMORY) * (grad**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + 1e-8
            param -= (
                learning_rate
                * (1 - (step - 1) / steps)
                * first_moment
                / (1 - _MOMENTUM**step)
                / scale
            )
    return params

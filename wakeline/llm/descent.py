"""Adam optimiser (Kingma and Ba, 2015) for small models fitted on a bounded sample."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def minimize_adam(
    weights: Weights,
    gradient_fn: Callable[[Weights], Weights],
    n_steps: int,
    learning_rate: float,
) -> Weights:
    """Run Adam from the given weights, decaying the learning rate linearly to zero."""
    weights = dict(weights)
    first_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    second_moments = {name: np.zeros_like(value) for name, value in weights.items()}
    for step in range(1, n_steps + 1):
        step_size = (
            learning_rate
            * (1 - (step - 1) / n_steps)
            * (1 - 0.99**step) ** 0.5
            / (1 - 0.9**step)
        )
        for name, grad in gradient_fn(weights).items():
            first_moments[name] += 0.1 * (grad - first_moments[name])
            second_moments[name] += 0.01 * (grad**2 - second_moments[name])
            weights[name] = weights[name] - step_size * first_moments[name] / (
                np.sqrt(second_moments[name]) + 1e-8
            )
    return weights

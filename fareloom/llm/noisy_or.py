"""Noisy-OR multiple-instance logistic regression: a bag is positive if any of its instances is.

An instance is positive with probability ``sigmoid(bias + sum of its feature weights)``. Each bag also has a *leak*
probability of being positive regardless of its instances. Without it, the model would attribute unexplained positive
labels to bag size.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

BIAS, LEAK = -2, -1


class Bags(NamedTuple):
    """Bag sizes and a sparse instance-feature matrix, stored as parallel index arrays (COO format).

    Instance indices are global across bags. The parameter vector has one weight per feature, then `BIAS` and `LEAK`.
    """

    sizes: np.ndarray
    instances: np.ndarray
    features: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the bag index of each instance."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)


def predict_probabilities(
    bags: Bags, parameters: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positive-class probabilities of each bag and of each instance."""
    logits = parameters[BIAS] + np.bincount(
        bags.instances, parameters[bags.features], bags.sizes.sum()
    )
    instance_hazards = np.logaddexp(0, logits)
    bag_hazards = np.logaddexp(0, parameters[LEAK]) + np.bincount(
        bags.owners(), instance_hazards, len(bags.sizes)
    )
    return -np.expm1(-bag_hazards), -np.expm1(-instance_hazards)


def compute_gradient(
    bags: Bags, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the negative log-likelihood of the bag labels."""
    bag_probs, instance_probs = predict_probabilities(bags, parameters)
    bag_grads = 1 - labels / np.maximum(bag_probs, 1e-12)
    logit_grads = bag_grads[bags.owners()] * instance_probs
    weight_grads = np.bincount(
        bags.features, logit_grads[bags.instances], len(parameters) - 2
    )
    return np.append(
        weight_grads,
        [logit_grads.sum(), bag_grads.sum() / (1 + np.exp(-parameters[LEAK]))],
    )


def minimize_rprop(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    l2_penalty: float,
    iterations: int,
) -> np.ndarray:
    """Minimize the loss with L2 regularization toward ``initial_params``, keeping the weights non-negative.

    Resilient propagation (Rprop) adapts the step size per parameter, so rare and common features converge at similar
    rates and each iteration needs only one pass over the data.
    """
    parameters = initial_params.copy()
    step_sizes = np.full(len(initial_params), 0.5)
    prev_sign = np.zeros(len(initial_params))
    for _ in range(iterations):
        grad_sign = np.sign(
            gradient_fn(parameters) + l2_penalty * (parameters - initial_params)
        )
        sign_flipped = grad_sign * prev_sign < 0
        step_sizes = np.minimum(
            step_sizes
            * np.select([sign_flipped, grad_sign * prev_sign > 0], [0.5, 1.2], 1),
            1,
        )
        prev_sign = np.where(sign_flipped, 0, grad_sign)
        parameters -= prev_sign * step_sizes
        parameters[:BIAS] = np.maximum(parameters[:BIAS], 0)
    return parameters

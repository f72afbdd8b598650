"""A second-order factorization machine (Rendle, 2010) over sparse binary features.

Each feature has a weight and a latent vector. Every pair of features in an example adds the dot product of their
vectors to its score. All pairwise interactions are computed in a single pass over the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from courselens.llm.ragged import RaggedArray

_BATCH_SIZE = 256
_MIN_STEPS = 800
_EPOCHS = 6
# Learning rates for the bias, weights and factors, followed by Adam's decay rates (beta1, beta2).
_LEARNING_RATES = (0.1, 0.2, 0.02)
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.999


@dataclass(frozen=True)
class FactorizationMachine:
    """Model parameters: a one-element bias array, plus one weight and one row of ``factors`` per feature."""

    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def probabilities(self, examples: RaggedArray) -> np.ndarray:
        """Predict the probability of label 1 for each example, given as a set of feature indices."""
        return self._forward(examples)[0]

    def gradients(self, examples: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        probabilities, factor_sums = self._forward(examples)
        errors = (probabilities - labels) / len(labels)
        example_idx = examples.owners

        def sum_by_feature(example_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                examples.values, example_values[example_idx], len(self.weights)
            ).astype(np.float64)

        weight_grad = sum_by_feature(errors)
        factor_grad = np.array(
            [sum_by_feature(errors * column) for column in factor_sums.T]
        ).T.reshape(self.factors.shape)
        return [
            errors.sum(keepdims=True),
            weight_grad,
            factor_grad - weight_grad[:, None] * self.factors,
        ]

    def _forward(self, examples: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
        factors = self.factors[examples.values]
        factor_sums = RaggedArray(factors, examples.offsets).sums(np.float64)
        unary_terms = RaggedArray(
            self.weights[examples.values] - (factors**2).sum(axis=1) / 2,
            examples.offsets,
        )
        logits = (
            self.bias + unary_terms.sums(np.float64) + (factor_sums**2).sum(axis=1) / 2
        )
        return (1 + np.tanh(logits / 2)) / 2, factor_sums


def fit_factorization_machine(
    examples: RaggedArray,
    labels: np.ndarray,
    initial_weights: np.ndarray,
    weight_penalties: np.ndarray,
    rank: int = 8,
    factor_penalty: float = 2.0,
    seed: int = 0,
) -> FactorizationMachine:
    """Minimize the L2-regularized log loss with Adam. With no training examples, every probability is 0.5.

    Weights and factors are constrained to be non-negative, so adding a feature never lowers an example's probability.

    Args:
        initial_weights: the initial weight of each feature.
        weight_penalties: the L2 penalty on each feature's weight, relative to the loss summed over all examples.
        rank: the dimension of the latent vectors; 0 gives a linear model.
        factor_penalty: the L2 penalty on the latent vectors, on the same scale as ``weight_penalties``.
    """
    rng = np.random.default_rng(seed)
    n_examples = len(labels)
    prior_log_odds = np.log([(labels.sum() + 1) / (n_examples - labels.sum() + 1)])
    # Break symmetry with a near-sparse initialization: non-negative vectors that start out similar stay similar.
    parameters = [
        prior_log_odds,
        initial_weights.copy(),
        0.3 * rng.random((len(initial_weights), rank)) ** 4,
    ]
    model = FactorizationMachine(*parameters)
    moments = [np.zeros((2, *param.shape)) for param in parameters]

    n_steps = max(_MIN_STEPS, _EPOCHS * n_examples // _BATCH_SIZE) if n_examples else 0
    for step in range(1, n_steps + 1):
        batch_idx = rng.integers(n_examples, size=_BATCH_SIZE)
        _, weight_grad, factor_grad = gradients = model.gradients(
            examples.take(batch_idx), labels[batch_idx]
        )
        weight_grad += weight_penalties * model.weights / n_examples
        factor_grad += factor_penalty * model.factors / n_examples
        lr_scale = (
            (1 - step / (n_steps + 1))
            * np.sqrt(1 - _SQUARE_DECAY**step)
            / (1 - _MEAN_DECAY**step)
        )
        for param, gradient, (first_moment, second_moment), lr in zip(
            parameters, gradients, moments, _LEARNING_RATES
        ):
            first_moment += (1 - _MEAN_DECAY) * (gradient - first_moment)
            second_moment += (1 - _SQUARE_DECAY) * (gradient**2 - second_moment)
            param -= lr * lr_scale * first_moment / (np.sqrt(second_moment) + 1e-8)
        for param in (model.weights, model.factors):
            np.maximum(param, 0, out=param)
    return model

"""Logistic regression on sparse binary features, with probabilities as targets."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# With no training examples, the predicted probability of toxicity is about 5%.
_PRIOR_BIAS = -3.0
_ITERATIONS = 1500


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression model with one weight per feature and a bias."""

    weights: np.ndarray
    bias: float

    def probability(self, features: pa.Array) -> np.ndarray:
        """Return the probability of the positive class for each list of feature indices."""
        rows = pc.list_parent_indices(features).to_numpy()
        columns = features.flatten().to_numpy()
        return np.exp(
            -np.logaddexp(
                0, -self.bias - np.bincount(rows, self.weights[columns], len(features))
            )
        )


def fit_linear(
    features: pa.Array,
    targets: np.ndarray,
    counts: np.ndarray,
    width: int,
    l2_penalty: float = 0.1,
) -> LinearClassifier:
    """Fit a classifier by minimising L2-regularised cross entropy, weighting row ``i`` by ``counts[i]``.

    Uses Nesterov accelerated gradient descent, with each weight's step size set by a bound on its curvature.
    """
    rows = pc.list_parent_indices(features).to_numpy()
    columns = features.flatten().to_numpy()
    curvature = counts * (np.bincount(rows, minlength=len(features)) + 1) / 4
    step_sizes = 1 / (
        np.append(np.bincount(columns, curvature[rows], width), curvature.sum())
        + l2_penalty
    )
    params = lookahead = prior = np.append(np.zeros(width), _PRIOR_BIAS)
    for iteration in range(_ITERATIONS):
        errors = counts * (
            LinearClassifier(lookahead[:-1], lookahead[-1]).probability(features)
            - targets
        )
        gradient = np.append(
            np.bincount(columns, errors[rows], width), errors.sum()
        ) + l2_penalty * (lookahead - prior)
        prev_params = params
        params = lookahead - step_sizes * gradient
        lookahead = params + iteration / (iteration + 3) * (params - prev_params)
    return LinearClassifier(params[:-1], float(params[-1]))

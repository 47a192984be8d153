"""Train a linear classifier with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017)."""

from typing import NamedTuple

import numpy as np

_STEPS, _STEP_SIZE = 300, 0.2
# L2 regularisation strength: the coefficient of half the squared weight norm, in units of misclassified positives.
_L2_PENALTY = 0.004


class SparseRows(NamedTuple):
    n_rows: int
    n_columns: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * weights[self.columns], self.n_rows)

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * vector[self.rows], self.n_columns
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_risk_terms(
    scores: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, float]:
    """Return the positive-class risk and the estimated negative-class risk under the sigmoid loss.

    Unlabelled rows are treated as negatives, minus the loss of the ``prior`` fraction that is actually positive. The
    true risk can't be negative, so an estimate below zero means that the model is overfitting the positives.
    """
    mean_positive_score = scores[is_positive].mean()
    return (
        prior * (1 - mean_positive_score),
        scores[~is_positive].mean() - prior * mean_positive_score,
    )


def fit_non_negative_pu(
    features: SparseRows, is_positive: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Minimise the non-negative PU risk with Adam and return the weights and bias.

    Requires both positive and unlabelled rows. Whenever the negative-class risk falls below zero, the step performs
    gradient ascent on it instead. Weights are clipped at zero because features are chosen to indicate the positive
    class.
    """
    positive_weights = is_positive / is_positive.sum()
    unlabelled_weights = ~is_positive / (~is_positive).sum()
    penalty_scale = prior / is_positive.sum()
    parameters = np.append(np.zeros(features.n_columns), np.log(prior / (1 - prior)))
    first_moment, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _STEPS + 1):
        weights, bias = parameters[:-1], parameters[-1]
        scores = sigmoid(features.times(weights) + bias)
        negative_risk_grad = unlabelled_weights - prior * positive_weights
        score_grad = (
            negative_risk_grad - prior * positive_weights
            if compute_risk_terms(scores, is_positive, prior)[1] >= 0
            else -negative_risk_grad
        )
        logit_grad = score_grad * scores * (1 - scores)
        gradient = np.append(
            features.transposed_times(logit_grad)
            + penalty_scale * _L2_PENALTY * weights,
            logit_grad.sum(),
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters -= _STEP_SIZE * (1 - step / _STEPS) * direction
        np.maximum(parameters[:-1], 0, out=parameters[:-1])
    return parameters[:-1], float(parameters[-1])

"""A support vector machine with naive Bayes features (Wang and Manning, ACL 2012).

Each example is an array of distinct feature indices. Binary features are scaled by their log-count
ratio between the two classes, then L2-normalised so that long and short texts have equal weight.
The hinge loss is minimised by dual coordinate descent (Hsieh et al., ICML 2008).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np

# Minimum document frequency; rarer features would only cause overfitting.
_MIN_EXAMPLES = 3
_MAX_PASSES = 40
_TOLERANCE = 0.1
_FOLDS = 3

Examples = Sequence[np.ndarray]


def log_count_ratios(
    examples: Examples, labels: np.ndarray, features: int
) -> np.ndarray:
    """Compute the log ratio of each feature's frequency in class 1 to its frequency in class 0.

    Smoothing is proportional to class size, so rare features are not biased towards either class.
    """
    counts = np.zeros((2, features), np.float32)
    for example, label in zip(examples, labels):
        counts[label, example] += 1
    class_sizes = np.bincount(labels, minlength=2).clip(min=1)
    rates = counts / class_sizes[:, None] + 1 / class_sizes.min()
    ratios = np.log(rates[1] / rates[0]) * (counts.sum(axis=0) >= _MIN_EXAMPLES)
    return ratios.astype(np.float32)


def _unit_vector(ratios: np.ndarray, example: np.ndarray) -> np.ndarray:
    values = ratios.take(example)
    return values / (np.sqrt(np.square(values).sum()) or np.float32(1))


def dual_coordinate_descent(
    examples: Examples, labels: np.ndarray, ratios: np.ndarray, cost: float
) -> tuple[np.ndarray, float]:
    """Fit weights and bias that minimise half their squared norm plus `cost` times hinge loss."""
    weights = np.zeros(len(ratios), np.float32)
    bias = 0.0
    signs = (2.0 * labels - 1).tolist()
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_PASSES):
        max_violation = 0.0
        for row in rng.permutation(len(examples)).tolist():
            example, sign = examples[row], signs[row]
            values = _unit_vector(ratios, example)
            gradient = sign * (float(weights.take(example) @ values) + bias) - 1
            dual = min(
                max(duals[row] - gradient / (float(values @ values) + 1), 0.0), cost
            )
            if step := (dual - duals[row]) * sign:
                weights[example] += step * values
                bias += step
                duals[row] = dual
                max_violation = max(max_violation, abs(gradient))
        if max_violation < _TOLERANCE:
            break
    return weights, bias


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a sigmoid to the margins using smoothed targets and return its slope and intercept."""
    negatives, positives = np.bincount(labels, minlength=2)
    targets = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    inputs = np.column_stack([margins, np.ones(len(margins))])
    # A quarter of the Gram matrix is a global upper bound on the Hessian, so no step can overshoot.
    inverse_bound = np.linalg.pinv(inputs.T @ inputs / 4)
    coefs = np.zeros(2)
    for _ in range(300):
        coefs += inverse_bound @ (inputs.T @ (targets - _sigmoid(inputs @ coefs)))
    return float(coefs[0]), float(coefs[1])


@dataclass(frozen=True)
class Nbsvm:
    """A fitted NBSVM model. `slope` and `intercept` calibrate margins into probabilities."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    intercept: float = 0.0

    @classmethod
    def fit(
        cls, examples: Examples, labels: np.ndarray, features: int, cost: float
    ) -> Nbsvm:
        """Train on binary (0/1) labels and calibrate on cross-validated margins.

        If either class has fewer than three examples, the model predicts the smoothed class prior.
        """

        def fit_subset(rows: np.ndarray) -> Nbsvm:
            subset = [examples[row] for row in rows]
            ratios = log_count_ratios(subset, labels[rows], features)
            return cls(
                ratios, *dual_coordinate_descent(subset, labels[rows], ratios, cost)
            )

        rows_by_class = np.argsort(labels, kind="stable")
        negatives, positives = np.bincount(labels, minlength=2)
        slope = 0.0
        intercept = float(np.log((positives + 1) / (negatives + 1)))
        if min(negatives, positives) >= _FOLDS:
            margins = np.zeros(len(labels))
            for fold in range(_FOLDS):
                held_out = rows_by_class[fold::_FOLDS]
                model = fit_subset(np.setdiff1d(rows_by_class, held_out))
                margins[held_out] = model.margins([examples[row] for row in held_out])
            slope, intercept = _platt_scaling(margins, labels)
        return replace(fit_subset(rows_by_class), slope=slope, intercept=intercept)

    def margins(self, examples: Examples) -> np.ndarray:
        """Return each example's signed margin from the decision boundary, positive for class 1."""
        scores = [
            (self.weights.take(x) * _unit_vector(self.ratios, x)).sum()
            for x in examples
        ]
        return np.array(scores, np.float64) + self.bias

    def probabilities(self, examples: Examples) -> np.ndarray:
        """Return the predicted probability of class 1 for each example."""
        return _sigmoid(self.slope * self.margins(examples) + self.intercept)

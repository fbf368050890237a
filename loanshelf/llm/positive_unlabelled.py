"""Train a classifier from positive and unlabelled examples (PU learning).

Unlabelled data is a mixture of positives (a fraction ``prior``) and negatives. The loss on negatives is therefore
estimated as the loss of classifying all unlabelled examples as negative, minus ``prior`` times the same loss on the
known positives. A flexible model can overfit and drive this estimate below zero, so it is clamped at zero, following
Kiryo, Niu, du Plessis and Sugiyama, "Positive-unlabeled learning with non-negative risk estimator" (2017).
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_MOMENTUM, _SCALE_MOMENTUM = 0.9, 0.99
# Plain Adam would update all weights at the same rate. Adding this fraction of the largest weight's scale to every
# denominator makes frequent features converge first.
_SHARED_SCALE = 0.1


class Examples(NamedTuple):
    """Sparse features for ``shape[0]`` examples and ``shape[1]`` features.

    An example consists of parts and is scored by its highest-scoring part (max pooling). ``part``, ``feature`` and
    ``value`` hold the entries in coordinate (COO) format; ``owner`` maps each part to its example.
    """

    part: np.ndarray
    feature: np.ndarray
    value: np.ndarray
    owner: np.ndarray
    shape: tuple[int, int]

    def margins(self, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's maximum part margin, floored at zero, and each part's share of that maximum."""
        part_margins = np.bincount(
            self.part, self.value * weights[self.feature], len(self.owner)
        )
        max_margins = np.zeros(self.shape[0])
        np.maximum.at(max_margins, self.owner, part_margins)
        is_max = part_margins == max_margins[self.owner]
        return max_margins, is_max / np.bincount(self.owner, is_max)[self.owner]


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def non_negative_risk(
    margins: np.ndarray, is_positive: np.ndarray, prior: float
) -> tuple[float, np.ndarray]:
    """Return the non-negative PU risk under the sigmoid loss, and its gradient with respect to the margins."""
    positive_weights = is_positive * prior / is_positive.sum()
    unlabelled_weights = ~is_positive / (~is_positive).sum()
    scores = sigmoid(margins)
    negative_weights = unlabelled_weights - positive_weights
    positive_risk = positive_weights @ (1 - scores)
    negative_risk = max(negative_weights @ scores, 0)
    margin_grads = (
        (negative_weights * (negative_risk > 0) - positive_weights)
        * scores
        * (1 - scores)
    )
    return positive_risk + negative_risk, margin_grads


def fit(
    examples: Examples,
    is_positive: np.ndarray,
    prior: float,
    penalty: float,
    steps: int = 200,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias with Adam. Requires both positive and unlabelled examples.

    The weights are constrained to be non-negative, so a feature can only count towards the positive class. ``penalty``
    is the elastic net regularisation strength, in units of the loss of one false negative.
    """
    parameters = np.append(np.zeros(examples.shape[1]), np.log(prior / (1 - prior)))
    weights = parameters[:-1]
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        margins, part_shares = examples.margins(weights)
        _, margin_grads = non_negative_risk(
            margins + parameters[-1], is_positive, prior
        )
        entry_grads = (margin_grads[examples.owner] * part_shares)[
            examples.part
        ] * examples.value
        penalty_grads = (1 + weights) * penalty * prior / is_positive.sum()
        gradient = np.append(
            np.bincount(examples.feature, entry_grads, len(weights)) + penalty_grads,
            margin_grads.sum(),
        )

        first_moment += (1 - _MOMENTUM) * (gradient - first_moment)
        second_moment += (1 - _SCALE_MOMENTUM) * (gradient**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SCALE_MOMENTUM**step))
        parameters -= (
            learning_rate
            * first_moment
            / (1 - _MOMENTUM**step)
            / (scale + _SHARED_SCALE * scale[:-1].max() + 1e-12)
        )
        np.maximum(weights, 0, out=weights)
    return weights, float(parameters[-1])

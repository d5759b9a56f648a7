"""Weak supervision: estimate the accuracy of labeling rules without ground-truth labels.

A vote is 1 (positive), -1 (negative) or 0 (abstain). Each rule is assumed to be correct with its own probability
whenever it votes, independently of the others. This is the one-coin variant of the Dawid-Skene model (1979).
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp

YES, NO, ABSTAIN = 1, -1, 0

# Every estimate is smoothed with pseudo-counts, which dominate when a rule has few votes.
_PRIOR_VOTES = 10
_PRIOR_ACCURACY = 0.8

# Clip accuracies so that no rule gets a negative weight (inverting its votes) or an unbounded one.
_ACCURACY_RANGE = (0.5, 0.99)

_MAX_ITERATIONS = 1_000
_TOLERANCE = 1e-9


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return (1 + np.tanh(log_odds / 2)) / 2


@dataclass(frozen=True)
class LabelModel:
    """A label model defined by the positive class prior and each rule's accuracy, keyed by rule name."""

    prior: float
    accuracies: dict[str, float]

    @classmethod
    def fit(
        cls, rules: Sequence[str], pattern_counts: Sequence[tuple[Sequence[int], int]]
    ) -> "LabelModel":
        """Fit the model by expectation-maximisation from the count of each vote pattern."""
        pattern_counts = sorted(pattern_counts)
        votes = np.array([pattern for pattern, _ in pattern_counts]).reshape(
            len(pattern_counts), len(rules)
        )
        counts = np.array([count for _, count in pattern_counts], float)
        prior = 0.5
        accuracies = np.full(len(rules), _PRIOR_ACCURACY)
        for _ in range(_MAX_ITERATIONS):
            n_positive = counts * sigmoid(
                _log_odds(prior) + votes @ _log_odds(accuracies)
            )
            n_correct = (
                n_positive @ (votes == YES)
                + (counts - n_positive) @ (votes == NO)
                + _PRIOR_VOTES * _PRIOR_ACCURACY
            )
            previous_params = np.append(accuracies, prior)
            accuracies = np.clip(
                n_correct / (counts @ (votes != ABSTAIN) + _PRIOR_VOTES),
                *_ACCURACY_RANGE,
            )
            prior = (n_positive.sum() + _PRIOR_VOTES / 2) / (
                counts.sum() + _PRIOR_VOTES
            )
            prior = np.clip(prior, 1 - _ACCURACY_RANGE[1], _ACCURACY_RANGE[1])
            if (
                np.abs(np.append(accuracies, prior) - previous_params).max()
                < _TOLERANCE
            ):
                break
        return cls(float(prior), dict(zip(rules, accuracies.tolist(), strict=True)))

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each row of votes."""
        return sigmoid(_log_odds(self.prior) + votes @ self._weights())

    def probability(self, votes: Column) -> Column:
        """Return the posterior probability of the positive class for an array column of votes."""
        evidence = sum(
            votes[index] * weight
            for index, weight in enumerate(self._weights().tolist())
        )
        return 1 / (1 + exp(-evidence - float(_log_odds(self.prior))))

    def _weights(self) -> np.ndarray:
        return _log_odds(np.array(list(self.accuracies.values())))


def _log_odds(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))

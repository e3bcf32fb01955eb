"""Estimate labeler reliability from agreement alone (after Dawid and Skene, 1979).

Labelers are assumed to be conditionally independent, each with its own accuracy when it does not
abstain. Expectation-maximisation only needs the count of each vote pattern, and there are at most
`3 ** num_labelers` patterns regardless of the number of items.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from math import exp, log

Votes = tuple[int, ...]

# Priors for labeler reliability and the positive rate, and their weight as a number of items.
PRIOR_RELIABILITY = 0.8
PRIOR_SHARE = 0.5
PRIOR_PSEUDO_COUNT = 10
# Labelers are assumed to be better than chance, which makes the two classes identifiable. The
# bounds also keep estimates away from 0 and 1.
RELIABILITY_RANGE = (0.55, 0.99)
SHARE_RANGE = (0.05, 0.95)
ITERATIONS = 100


@dataclass(frozen=True)
class LabelModel:
    """Binary label model with a positive rate (`share`) and a reliability for each labeler."""

    share: float
    reliabilities: tuple[float, ...]

    @classmethod
    def fit(
        cls, pattern_counts: Mapping[Votes, int], num_labelers: int
    ) -> "LabelModel":
        """Fit the model to item counts per vote pattern. Each vote is 1, -1 or 0 (abstain)."""
        patterns = sorted(pattern_counts.items())
        model = cls(PRIOR_SHARE, (PRIOR_RELIABILITY,) * num_labelers)
        for _ in range(ITERATIONS):
            posteriors = [(votes, n, model.probability(votes)) for votes, n in patterns]
            positive_rate = _smoothed_mean(
                [(n, p) for _, n, p in posteriors], PRIOR_SHARE, SHARE_RANGE
            )
            agreements = (
                [
                    (n, p if votes[k] > 0 else 1 - p)
                    for votes, n, p in posteriors
                    if votes[k]
                ]
                for k in range(num_labelers)
            )
            reliabilities = (
                _smoothed_mean(agreement, PRIOR_RELIABILITY, RELIABILITY_RANGE)
                for agreement in agreements
            )
            model = cls(positive_rate, tuple(reliabilities))
        return model

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that an item with these votes is positive."""
        log_likelihood_ratio = sum(
            vote * _logit(p) for vote, p in zip(votes, self.reliabilities)
        )
        return 1 / (1 + exp(-_logit(self.share) - log_likelihood_ratio))


def _smoothed_mean(
    weighted_values: list[tuple[int, float]], prior: float, bounds: tuple[float, float]
) -> float:
    total = PRIOR_PSEUDO_COUNT * prior + sum(n * value for n, value in weighted_values)
    mean = total / (PRIOR_PSEUDO_COUNT + sum(n for n, _ in weighted_values))
    return min(max(mean, bounds[0]), bounds[1])


def _logit(probability: float) -> float:
    return log(probability / (1 - probability))

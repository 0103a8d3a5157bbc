"""Learning how far to trust voting rules from their agreement alone, without any labels.

The model is that of Dawid and Skene (1979). A document is good or bad, and given that, rules vote
independently, each with one accuracy on good documents and another on bad ones. Abstaining says
nothing. Expectation-maximisation needs only the number of documents per pattern of votes.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# Rules are believed to beat chance and most documents to be good. The belief weighs as much as a
# fixed share of the corpus, so that in a corpus without junk no harmless trait becomes "bad".
_PRIOR_ACCURACY = 0.85
_PRIOR_GOOD_FRACTION = 0.8
_PRIOR_WEIGHT = 0.02

Votes = tuple[int, ...]


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy on good and on bad ones."""

    good_share: float
    accuracy_on_good: tuple[float, ...]
    accuracy_on_bad: tuple[float, ...]

    def probability(self, votes: Votes) -> float:
        """The posterior probability that a document with these votes is good."""
        evidence = sum(
            self._evidence(rule, vote) for rule, vote in enumerate(votes) if vote
        )
        return 1 / (1 + math.exp(-self._prior_odds() - evidence))

    def probability_column(self, votes: Column) -> Column:
        """The same for a column of vote arrays."""
        odds = lit(self._prior_odds())
        for rule in range(len(self.accuracy_on_good)):
            odds += (
                when(votes[rule] == GOOD, self._evidence(rule, GOOD))
                .when(votes[rule] == BAD, self._evidence(rule, BAD))
                .otherwise(0.0)
            )
        return 1 / (1 + exp(-odds))

    def _prior_odds(self) -> float:
        return math.log(self.good_share / (1 - self.good_share))

    def _evidence(self, rule: int, vote: int) -> float:
        on_good = self.accuracy_on_good[rule]
        on_bad = self.accuracy_on_bad[rule]
        return math.log(
            on_good / (1 - on_bad) if vote == GOOD else (1 - on_good) / on_bad
        )


def fit_label_model(
    counts: Mapping[Votes, int],
    n_rules: int,
    tolerance: float = 1e-7,
    max_steps: int = 500,
) -> LabelModel:
    """Fit the model to the number of documents per vote pattern; with none it is the prior."""
    model = LabelModel(_PRIOR_GOOD_FRACTION, *[(_PRIOR_ACCURACY,) * n_rules] * 2)
    patterns = sorted(counts)
    total = sum(counts.values())
    shares = [counts[votes] / total for votes in patterns]
    good = [0.0] * len(patterns)
    for _ in range(max_steps):
        before = good
        good = [
            share * model.probability(votes) for votes, share in zip(patterns, shares)
        ]
        bad = [share - part for share, part in zip(shares, good)]
        model = LabelModel(
            _smoothed_ratio(sum(good), sum(shares), _PRIOR_GOOD_FRACTION),
            tuple(
                _estimate_accuracy(patterns, good, rule, GOOD)
                for rule in range(n_rules)
            ),
            tuple(
                _estimate_accuracy(patterns, bad, rule, BAD) for rule in range(n_rules)
            ),
        )
        if math.dist(good, before) < tolerance:
            break
    return model


def _estimate_accuracy(
    patterns: Sequence[Votes], shares: Sequence[float], rule: int, truth: int
) -> float:
    right = sum(share for votes, share in zip(patterns, shares) if votes[rule] == truth)
    cast = sum(
        share for votes, share in zip(patterns, shares) if votes[rule] != ABSTAIN
    )
    return _smoothed_ratio(right, cast, _PRIOR_ACCURACY)


def _smoothed_ratio(part: float, whole: float, prior: float) -> float:
    return (part + _PRIOR_WEIGHT * prior) / (whole + _PRIOR_WEIGHT)

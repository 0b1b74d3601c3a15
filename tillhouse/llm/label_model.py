"""Learning without labels how far each of several voting rules can be trusted.

Rules are taken to err independently, given whether a document is good (Dawid and Skene, 1979).
An abstention says nothing either way.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

GOOD, ABSTAIN, BAD = 1, 0, -1

# What is believed before any vote is seen, with the weight of this many documents: most documents
# are good, a rule rarely faults a good one, and it notices only some kinds of bad ones.
_PRIOR_DOCUMENTS = 10
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ON_GOOD = 0.98
_PRIOR_ON_BAD = 0.4


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and how often each rule's vote is right on either kind."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @classmethod
    def fit(
        cls, ballots: np.ndarray, counts: np.ndarray, max_iterations: int = 500
    ) -> Self:
        """Expectation-maximisation on distinct rows of votes and the number of times each came."""
        alike = np.ones(ballots.shape[1])
        for_it, against = ballots == GOOD, ballots == BAD
        model = cls(_PRIOR_GOOD_SHARE, alike * _PRIOR_ON_GOOD, alike * _PRIOR_ON_BAD)
        posterior = model.posteriors(ballots)
        for _ in range(max_iterations):
            good = counts * posterior
            bad = counts * (1 - posterior)
            on_good = _smoothed_rate(good @ for_it, good @ against, _PRIOR_ON_GOOD)
            on_bad = _smoothed_rate(bad @ against, bad @ for_it, _PRIOR_ON_BAD)
            # A rule that does worse than chance is ignored rather than read the other way round.
            on_bad = np.maximum(on_bad, 1 - on_good)
            model = cls(
                _smoothed_rate(good.sum(), bad.sum(), _PRIOR_GOOD_SHARE),
                on_good,
                on_bad,
            )
            earlier = posterior
            posterior = model.posteriors(ballots)
            if np.allclose(earlier, posterior, rtol=0, atol=1e-9):
                break
        return model

    def posteriors(self, ballots: np.ndarray) -> np.ndarray:
        """For each row of votes, the probability that its document is good."""
        prior, for_it, against = self._log_odds()
        log_odds = prior + (ballots == GOOD) @ for_it + (ballots == BAD) @ against
        return 1 / (1 + np.exp(-log_odds))

    def posterior(self, votes: Sequence[Column]) -> Column:
        """The same probability as an expression over one column of votes for each rule."""
        prior, for_it, against = self._log_odds()
        evidence = (
            when(vote == GOOD, plus).when(vote == BAD, minus).otherwise(0.0)
            for vote, plus, minus in zip(
                votes, for_it.tolist(), against.tolist(), strict=True
            )
        )
        return 1 / (1 + exp(-sum(evidence, lit(prior))))

    def _log_odds(self) -> tuple[float, np.ndarray, np.ndarray]:
        on_good = self.accuracy_on_good
        on_bad = self.accuracy_on_bad
        prior = math.log(self.good_share / (1 - self.good_share))
        return prior, np.log(on_good / (1 - on_bad)), np.log((1 - on_good) / on_bad)


def _smoothed_rate(hits, misses, prior: float):
    return (hits + prior * _PRIOR_DOCUMENTS) / (hits + misses + _PRIOR_DOCUMENTS)

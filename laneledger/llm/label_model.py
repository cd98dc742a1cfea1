"""Estimate the accuracy of labelling rules from their agreement, without ground-truth labels.

This is the two-coin model of Dawid and Skene (1979), as used for weak supervision by Ratner et al.
(NeurIPS 2016). Each rule votes or abstains, and has separate accuracies on good and bad documents.
Abstentions carry no information. Fitting needs only the document count for each vote pattern.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

GOOD, ABSTAIN, BAD = 1, 0, -1

# Priors: few documents are bad, and a rule rarely flags a good one but detects only some defects.
# The prior weight is a fixed fraction of the corpus, so a clean corpus of any size isn't split into
# two classes, plus a constant pseudo-count that stabilises the fit on very small corpora.
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.4
PRIOR_SHARE = 0.005
PRIOR_DOCUMENTS = 50
MAX_ITERATIONS = 500
TOLERANCE = 1e-10


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents and each rule's per-class accuracy, excluding abstentions."""

    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    @property
    def prior_log_odds(self) -> float:
        """The log odds that a document is good when all rules abstain."""
        return float(np.log(self.good_share / (1 - self.good_share)))

    def weights(self, vote: int) -> np.ndarray:
        """Return each rule's log-odds weight for `vote`, or 0 for a rule worse than chance."""
        if vote == GOOD:
            return np.maximum(
                np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)), 0
            )
        return np.minimum(np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad), 0)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that the document is good for each row of `votes`."""
        evidence = sum((votes == vote) @ self.weights(vote) for vote in (GOOD, BAD))
        return 1 / (1 + np.exp(-self.prior_log_odds - evidence))


def fit_label_model(votes: np.ndarray, doc_counts: np.ndarray) -> LabelModel:
    """Fit by expectation-maximisation on the patterns in `votes`, weighted by `doc_counts`."""
    ones = np.ones(votes.shape[1])
    prior_weight = PRIOR_DOCUMENTS + PRIOR_SHARE * doc_counts.sum()

    def estimate_accuracies(
        counts: np.ndarray, vote: int, prior_mean: float
    ) -> np.ndarray:
        return (counts @ (votes == vote) + prior_weight * prior_mean) / (
            counts @ (votes != ABSTAIN) + prior_weight
        )

    model = LabelModel(
        PRIOR_GOOD_SHARE, PRIOR_ACCURACY_ON_GOOD * ones, PRIOR_ACCURACY_ON_BAD * ones
    )
    for _ in range(MAX_ITERATIONS):
        posterior = model.posterior(votes)
        good_counts = doc_counts * posterior
        model = LabelModel(
            (good_counts.sum() + prior_weight * PRIOR_GOOD_SHARE)
            / (doc_counts.sum() + prior_weight),
            estimate_accuracies(good_counts, GOOD, PRIOR_ACCURACY_ON_GOOD),
            estimate_accuracies(doc_counts - good_counts, BAD, PRIOR_ACCURACY_ON_BAD),
        )
        if np.allclose(model.posterior(votes), posterior, rtol=0, atol=TOLERANCE):
            break
    return model

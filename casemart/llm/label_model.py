"""Estimate the accuracy of noisy labellers from their agreement alone (Dawid and Skene, 1979).

Each labeller votes true (good), false (bad) or null (abstain). Votes are assumed to be
conditionally independent given a row's latent class, and abstentions to be uninformative. Accuracy
is modelled separately for good and bad rows, because a heuristic typically accepts nearly all good
text but detects only one kind of low-quality text.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fitting collects one count per vote pattern to the driver, up to 3 ** labellers rows.
MAX_LABELLERS = 13
MAX_ITERATIONS = 500
TOLERANCE = 1e-9
# Priors, each with a pseudo-count of PRIOR_ROWS. They identify which class is the good one, and
# prevent a tiny or single-class corpus from being split into two classes.
PRIOR_ROWS = 20
PRIOR_GOOD_SHARE = 0.8
PRIOR_ACCURACY_ON_GOOD = 0.99
PRIOR_ACCURACY_ON_BAD = 0.35
# Cap accuracy so that one false vote cannot act as a veto, however large the corpus.
MAX_ACCURACY = 0.999


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good rows and each labeller's per-class accuracy, excluding abstentions."""

    labellers: tuple[str, ...]
    good_share: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def evidence(self) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the prior log odds of being good and log-likelihood ratios of true/false votes."""
        return (
            float(np.log(self.good_share / (1 - self.good_share))),
            np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad)),
            np.log((1 - self.accuracy_on_good) / self.accuracy_on_bad),
        )

    def posterior(self, votes: Mapping[str, Column]) -> Column:
        """Return the probability that a row is good, given each labeller's vote."""
        prior, true_weights, false_weights = self.evidence()
        log_odds = F.lit(prior)
        for name, true_weight, false_weight in zip(
            self.labellers, true_weights.tolist(), false_weights.tolist()
        ):
            log_odds += (
                F.when(votes[name], true_weight)
                .when(~votes[name], false_weight)
                .otherwise(0.0)
            )
        return 1 / (1 + F.exp(-log_odds))


def fit_label_model(votes: DataFrame) -> LabelModel:
    """Fit a label model to all rows of a DataFrame with one boolean column per labeller.

    Counts the vote patterns in a single pass, then runs expectation-maximisation on those counts.
    For empty input, the model parameters equal the priors.
    """
    labellers = tuple(votes.columns)
    if len(labellers) > MAX_LABELLERS:
        raise ValueError(f"A label model takes at most {MAX_LABELLERS} labellers.")
    signed_votes = [
        F.coalesce(2 * votes[name].cast("int") - 1, F.lit(0)) for name in labellers
    ]
    pattern_counts = votes.groupBy(*signed_votes).count().toArrow()
    matrix = np.column_stack([column.to_numpy() for column in pattern_counts.columns])
    # Floating-point sums depend on order, so sort the patterns for a deterministic result.
    matrix = matrix[np.lexsort(matrix.T)]
    voted_good = matrix[:, :-1] > 0
    voted_bad = matrix[:, :-1] < 0
    counts = matrix[:, -1]

    def run_m_step(good_counts: np.ndarray, bad_counts: np.ndarray) -> LabelModel:
        voted = voted_good | voted_bad
        sensitivity = _smoothed_rate(
            good_counts @ voted_good, good_counts @ voted, PRIOR_ACCURACY_ON_GOOD
        )
        specificity = _smoothed_rate(
            bad_counts @ voted_bad, bad_counts @ voted, PRIOR_ACCURACY_ON_BAD
        )
        good_share = _smoothed_rate(
            good_counts.sum(), good_counts.sum() + bad_counts.sum(), PRIOR_GOOD_SHARE
        )
        # Clamp worse-than-chance labellers so their votes are ignored rather than inverted.
        return LabelModel(
            labellers,
            float(good_share),
            sensitivity,
            np.maximum(specificity, 1 - sensitivity),
        )

    posterior = np.zeros(len(counts))
    model = run_m_step(good_counts=posterior, bad_counts=posterior)
    for _ in range(MAX_ITERATIONS):
        prior, true_weights, false_weights = model.evidence()
        previous = posterior
        posterior = logistic(
            prior + voted_good @ true_weights + voted_bad @ false_weights
        )
        model = run_m_step(
            good_counts=counts * posterior, bad_counts=counts * (1 - posterior)
        )
        if np.abs(posterior - previous).max(initial=0) < TOLERANCE:
            break
    return model


def logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _smoothed_rate(successes, trials, prior: float):
    return np.minimum(
        (successes + PRIOR_ROWS * prior) / (trials + PRIOR_ROWS), MAX_ACCURACY
    )

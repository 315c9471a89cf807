"""Logistic regression for positive-unlabelled (PU) learning.

Given class prior p, the negative risk is the risk of labelling all rows negative, minus p times the
risk of labelling the positives negative. This estimator is unbiased, but a model can overfit by
driving it below 0, so it is clamped at 0 (Kiryo et al., 2017). The prior is estimated from the
purest top-scoring bin of a positive-versus-unlabelled classifier (Garg et al., 2021).

Training uses no sampling. Each iteration is one pass over all rows, in which the tasks aggregate
the losses, gradients and Hessians.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Maps a ``features`` column to a design matrix whose first column is the intercept (all ones).
Basis = Callable[[pa.Array], np.ndarray]

_MAX_PASSES = 40
_TOLERANCE = 1e-3
_INTERCEPT_PENALTY = 0.01
_SCORE_BINS = 4096
_PRIOR_CONFIDENCE = 0.9


def logistic(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


class Loss(NamedTuple):
    """A weighted sum of logistic losses, with its first and second derivatives."""

    value: float
    gradient: np.ndarray
    curvature: np.ndarray


@dataclass(frozen=True)
class Examples:
    """A training set of materialized ``rows`` with ``features`` and ``is_positive`` columns.

    Every row also counts as unlabelled. ``penalty`` is the L2 strength, in units of positive rows.
    """

    rows: DataFrame
    basis: Basis
    n_weights: int
    n_rows: int
    n_positives: int
    penalty: float = 1.0

    def estimate_prior(self) -> float:
        """Estimate the fraction of all rows that are positive, whether labelled or not.

        Above a score threshold that excludes all negatives, the fraction of all rows equals the
        prior times the fraction of positives. The chosen threshold minimises an upper confidence
        bound on this ratio.
        """
        weights = self._minimise(prior=0.5, of_all=0.5, less_positives=0.0)

        def compute_histograms(
            matrix: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            bins = (logistic(-(matrix @ weights)) * (_SCORE_BINS - 1)).astype(int)
            return np.stack(
                [np.bincount(bins, mask, _SCORE_BINS) for mask in (None, is_positive)]
            )

        counts_above = self._total(compute_histograms).reshape(2, -1).cumsum(axis=1)
        overall_fraction, positive_fraction = (counts_above / counts_above[:, -1:])[
            :, counts_above[1] > 0
        ]
        confidence_factor = np.sqrt(np.log(4 / (1 - _PRIOR_CONFIDENCE)) / 2)
        error_bound = confidence_factor * (self.n_rows**-0.5 + self.n_positives**-0.5)
        best_bin = np.argmin((overall_fraction + error_bound) / positive_fraction)
        return float(overall_fraction[best_bin] / positive_fraction[best_bin])

    def fit(self, prior: float) -> np.ndarray:
        """Return the weights that minimise the non-negative PU risk."""
        return self._minimise(prior, of_all=1.0, less_positives=prior)

    def _minimise(
        self, prior: float, of_all: float, less_positives: float
    ) -> np.ndarray:
        """Minimise positive + max(negative, 0) + penalty using Newton's method with step halving.

        Both branches of the maximum are convex. Each step solves their quadratic approximation
        exactly. ``multiplier`` weights the negative risk: 1 above 0, 0 below, and an intermediate
        value at the kink.
        """
        ridge = np.full(self.n_weights, self.penalty / self.n_positives)
        ridge[0] *= _INTERCEPT_PENALTY
        weights = np.zeros(self.n_weights)
        step = 0.0
        best_risk = np.inf
        multiplier = 1.0
        for _ in range(_MAX_PASSES):
            trial_weights = weights + step
            positive, negative = self._risks(
                trial_weights, prior, of_all, less_positives
            )
            risk = (
                positive.value + max(negative.value, 0) + ridge @ trial_weights**2 / 2
            )
            if risk >= best_risk:
                step /= 2
                continue
            weights, best_risk = trial_weights, risk
            gradient = positive.gradient + ridge * weights
            hessian = (
                positive.curvature + multiplier * negative.curvature + np.diag(ridge)
            )
            base_direction, correction = np.linalg.solve(
                hessian, np.column_stack([gradient, negative.gradient])
            ).T
            sensitivity = max(negative.gradient @ correction, np.finfo(float).eps ** 2)
            multiplier = np.clip(
                (negative.value - negative.gradient @ base_direction) / sensitivity,
                0,
                1,
            )
            step = -(base_direction + multiplier * correction)
            negative_risk_decrease = max(negative.value, 0) - max(
                negative.value + negative.gradient @ step, 0
            )
            if negative_risk_decrease - gradient @ step < _TOLERANCE * risk:
                break
        return weights

    def _risks(
        self, weights: np.ndarray, prior: float, of_all: float, less_positives: float
    ) -> list[Loss]:
        """Return the positive-class risk and the estimated negative-class risk."""
        n_rows = self.n_rows
        n_positives = self.n_positives
        n_weights = self.n_weights

        def compute_loss_terms(
            matrix: np.ndarray, is_positive: np.ndarray
        ) -> np.ndarray:
            logits = matrix @ weights
            positive_weights = is_positive / n_positives
            negative_weights = of_all / n_rows - less_positives * positive_weights
            terms = []
            for sign, sample_weights in (
                (-1, prior * positive_weights),
                (1, negative_weights),
            ):
                error_prob = logistic(sign * logits)
                terms += [
                    [sample_weights @ np.logaddexp(0, sign * logits)],
                    sign * (sample_weights * error_prob) @ matrix,
                    (
                        (matrix.T * (sample_weights * error_prob * (1 - error_prob)))
                        @ matrix
                    ).ravel(),
                ]
            return np.concatenate(terms)

        return [
            Loss(
                flat[0],
                flat[1 : n_weights + 1],
                flat[n_weights + 1 :].reshape(n_weights, n_weights),
            )
            for flat in self._total(compute_loss_terms).reshape(2, -1)
        ]

    def _total(
        self, batch_fn: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ) -> np.ndarray:
        """Sum fixed-size per-batch arrays, collecting only the flattened total to the driver."""
        basis = self.basis

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = 0.0
            for batch in batches:
                is_positive = batch["is_positive"].to_numpy(zero_copy_only=False)
                total = total + batch_fn(basis(batch["features"]), is_positive)
            yield pa.record_batch(
                {"place": np.arange(np.size(total)), "value": np.ravel(total)}
            )

        partial_sums = self.rows.mapInArrow(
            sum_partition, "place long, value double"
        ).groupBy("place")
        return partial_sums.sum("value").toArrow().sort_by("place")[1].to_numpy()

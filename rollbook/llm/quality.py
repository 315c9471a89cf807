"""A quality classifier trained on trusted texts and an unlabelled corpus, without negative labels.

Signals are computed once by :func:`with_text_signals`; fitting and scoring read only those signals.
The model is additive in each signal's deviation above or below its mean over trusted texts.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import slice_by_text_bytes
from rollbook.llm.frames import (
    nest_input_columns,
    stored_briefly,
    unnest_input_columns,
    utf8,
)
from rollbook.llm.positive_unlabelled import Examples, logistic
from rollbook.llm.text_signals import SIGNALS, compute_text_signals
from rollbook.llm.vectors import as_matrix

_BATCH_BYTES = 1 << 19
# Ranges, in standard deviations from the trusted mean, over which a feature ramps from 0 to 1.
_RAMPS = ((2, 4), (4, 8))
# Added to every standard deviation to handle signals with zero variance among trusted texts.
_MIN_SPREAD = 0.005


def with_text_signals(docs: DataFrame) -> DataFrame:
    """Add ``signals`` computed from each full, untruncated ``text``. Null is treated as empty.

    An existing ``signals`` column is overwritten and other columns pass through unread. Empty input
    produces empty output.
    """

    @F.arrow_udf("array<float>")
    def extract_signals(texts: pa.Array) -> pa.Array:
        signals = np.zeros((len(texts), len(SIGNALS)), np.float32)
        for chunk in slice_by_text_bytes(texts, _BATCH_BYTES):
            signals[chunk] = compute_text_signals(texts[chunk])
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(SIGNALS)
        return pa.ListArray.from_arrays(offsets, signals.ravel())

    return unnest_input_columns(
        nest_input_columns(docs, measured=extract_signals(utf8("text"))),
        {"signals": F.col("measured")},
    )


@dataclass(frozen=True)
class DeviationFeatures:
    """Map signals to features: an intercept, then ramps for deviations above and below the mean."""

    means: np.ndarray
    spreads: np.ndarray
    size = 1 + 2 * len(_RAMPS) * len(SIGNALS)

    def __call__(self, signals: pa.Array) -> np.ndarray:
        z_scores = (as_matrix(signals, len(SIGNALS)) - self.means) / (
            self.spreads + _MIN_SPREAD
        )
        deviations = np.hstack([z_scores, -z_scores])
        ramps = (
            ((deviations - start) / (end - start)).clip(0, 1) for start, end in _RAMPS
        )
        return np.hstack([np.ones((len(deviations), 1)), *ramps])


@dataclass(frozen=True)
class QualityClassifier:
    """A logistic model and its ``prior``, the estimated fraction of good texts in its corpus."""

    features: DeviationFeatures
    weights: np.ndarray
    prior: float

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``score`` in [0, 1] and ``predicted``: 1 if ``score >= threshold``, otherwise 0.

        Only ``signals`` is read, so identical texts get the same score, and null and empty texts
        are scored normally. Duplicate rows are kept. Existing columns with the output names are
        overwritten and others pass through. Empty input produces empty output.
        """
        features, weights = self.features, self.weights

        @F.arrow_udf("double")
        def predict_probability(signals: pa.Array) -> pa.Array:
            return pa.array(logistic((features(signals) * weights).sum(axis=1)))

        score = F.col("chance")
        output_columns = {"score": score, "predicted": (score >= threshold).cast("int")}
        return unnest_input_columns(
            nest_input_columns(docs, chance=predict_probability("signals")),
            output_columns,
        )


def fit_quality_classifier(
    docs: DataFrame,
    is_trusted: Column,
    prior: float | None = None,
    penalty: float = 1.0,
) -> QualityClassifier:
    """Fit a classifier on the output of :func:`with_text_signals`, with trusted rows as positives.

    Rows where ``is_trusted`` is false or null are unlabelled, not negative. Trusted rows should be
    a representative sample of the good texts. The class ``prior`` is estimated if not provided.
    Rows are not deduplicated. If there are no trusted rows, as with empty input, all scores are 0.5.
    """
    labelled = docs.select("signals", F.coalesce(is_trusted, F.lit(False)))
    with stored_briefly(labelled.toDF("features", "is_positive")) as rows:
        trusted_signals = [
            F.when(F.col("is_positive"), F.col("features")[i])
            for i in range(len(SIGNALS))
        ]
        n_rows, n_positives, *moments = rows.agg(
            F.count("*"),
            F.count_if("is_positive"),
            *(
                F.array(*map(agg_fn, trusted_signals))
                for agg_fn in (F.avg, F.stddev_pop)
            ),
        ).first()
        features = DeviationFeatures(*np.nan_to_num(np.array(moments, float)))
        if not n_positives:
            return QualityClassifier(features, np.zeros(features.size), 0.5)
        examples = Examples(rows, features, features.size, n_rows, n_positives, penalty)
        prior = examples.estimate_prior() if prior is None else prior
        return QualityClassifier(features, examples.fit(prior), prior)

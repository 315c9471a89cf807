"""Per-survey odds ratios for being out of school by age, sex, location and wealth."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.shipping import register_module_by_value

register_module_by_value(__name__)

SCHOOL_AGE_FIELDS = ("age_primary_min", "age_upper_secondary_max")
SCHOOL_AGE_CONDITION = "age >= age_primary_min AND age <= age_upper_secondary_max"

_TERMS = {
    "intercept": "1",
    "age": "bigint(age) - age_primary_min",
    "female": "sex - 1",
    "rural": "1 - urban",
    "wealth": "wealth - 3",
}
_MAX_NEWTON_STEPS = 200


def fit_ridge_logistic(
    features: np.ndarray, weights: np.ndarray, positives: np.ndarray
) -> np.ndarray:
    """Fit logistic coefficients to grouped outcomes, with unit ridge penalty on all but the first.

    Uses Newton's method with step halving so that it converges from zero. If it still fails to
    converge, the coefficients are NaN and the resulting odds ratios are null.
    """
    penalty = np.diag([0.0] + [1.0] * (features.shape[1] - 1))

    def loss(coefficients: np.ndarray) -> float:
        logits = features @ coefficients
        ridge = coefficients @ penalty @ coefficients / 2
        return weights @ np.logaddexp(0, logits) - positives @ logits + ridge

    coefficients = np.zeros(features.shape[1])
    for _ in range(_MAX_NEWTON_STEPS):
        probabilities = np.exp(-np.logaddexp(0, -features @ coefficients))
        gradient = (
            features.T @ (weights * probabilities - positives) + penalty @ coefficients
        )
        hessian = (
            features.T * (weights * probabilities * (1 - probabilities)) @ features
            + penalty
        )
        step = np.linalg.solve(hessian, gradient)
        while np.abs(step).max() > 1e-4 and loss(coefficients - step) > loss(
            coefficients
        ):
            step /= 2
        coefficients -= step
        if np.abs(step).max() < 1e-12:
            break
    return (
        coefficients
        if np.abs(step).max() < 1e-6
        else np.full_like(coefficients, np.nan)
    )


def compute_odds_ratios(persons: DataFrame, min_per_outcome: int = 10) -> DataFrame:
    """Fit a weighted logistic regression per survey and return one odds ratio per term.

    The terms have low cardinality, so Spark first aggregates children by term values. That leaves
    20 rows per year of age regardless of survey size, and the fit on those rows is exact.
    """

    def fit_survey(cells: pd.DataFrame) -> pd.DataFrame:
        n = cells["n"].sum()
        n_out_of_school = cells["n_out"].sum()
        if min(n_out_of_school, n - n_out_of_school) < min_per_outcome:
            return pd.DataFrame()
        weights, positives = (
            cells[["weight", "hits"]].to_numpy() * (n / cells["weight"].sum())
        ).T
        coefficients = fit_ridge_logistic(
            cells[list(_TERMS)].to_numpy(float), weights, positives
        )
        return pd.DataFrame(
            {
                "survey_id": cells["survey_id"].iat[0],
                "term": list(_TERMS),
                "n_persons": n,
                "odds_ratio": np.exp(coefficients),
            }
        )

    term_exprs = [f"{sql} AS {name}" for name, sql in _TERMS.items()]
    return (
        persons.where(f"{SCHOOL_AGE_CONDITION} AND weight > 0 AND sex IN (1, 2)")
        .dropna(subset=["attending", "urban", "wealth"])
        .selectExpr("survey_id", "weight", "attending", *term_exprs)
        .groupBy("survey_id", *_TERMS)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count_if(attending = 0) AS n_out"),
            F.expr("sum(weight) AS weight"),
            F.expr("sum(weight * (1 - attending)) AS hits"),
        )
        .groupBy("survey_id")
        .applyInPandas(
            fit_survey,
            "survey_id string, term string, n_persons bigint, odds_ratio double",
        )
    )

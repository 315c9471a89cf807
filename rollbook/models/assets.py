"""Household wealth models based on asset ownership.

Twelve binary indicators give 4,096 possible patterns. Spark aggregates any number of households
into pattern counts, the models are fitted exactly on those counts, and the result is joined back.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.scaling import broadcast_if_small
from rollbook.operators.wealth import HOUSEHOLD_KEYS, deduplicate_households
from rollbook.shipping import register_module_by_value
from rollbook.sources.tables import ASSET_COLUMNS
from rollbook.workspace import written

register_module_by_value(__name__)

_N_ASSETS = len(ASSET_COLUMNS)

# Maximum asset counts of the conventional wealth bands, used to initialize k-means.
_SCORE_BANDS = (2, 4, 6, 8)
_N_SEGMENTS = len(_SCORE_BANDS) + 1


def _encode_asset_patterns(households: DataFrame) -> DataFrame:
    """Return one row per household, with a ``pattern`` bitmask of the assets it owns."""
    bitmask_sql = " + ".join(
        f"int({asset} <=> 1) * {1 << i}" for i, asset in enumerate(ASSET_COLUMNS)
    )
    deduplicated = deduplicate_households(
        households.withColumn("pattern", F.expr(bitmask_sql)), ["pattern"]
    )
    return written(deduplicated.drop("row_id"), "asset-patterns")


def _decode_asset_patterns(patterns: np.ndarray) -> np.ndarray:
    return (patterns[:, None] >> np.arange(_N_ASSETS) & 1).astype(float)


def principal_component_scores(
    households: DataFrame, min_households: int = 10
) -> DataFrame:
    """Score each household on the first principal component of its survey's assets.

    Assets are standardized and zero-variance assets are dropped. At least two must vary per survey.
    """

    def fit_pca(counts: pd.DataFrame) -> pd.DataFrame:
        ownership = _decode_asset_patterns(counts["pattern"].to_numpy())
        weights = counts["count"].to_numpy()
        has_variance = np.ptp(ownership, axis=0) > 0
        if weights.sum() < min_households or has_variance.sum() < 2:
            return pd.DataFrame()
        mean = np.average(ownership, axis=0, weights=weights)
        std = np.sqrt(mean * (1 - mean))[has_variance]
        standardized = (ownership - mean)[:, has_variance] / std
        eigenvalues, eigenvectors = np.linalg.eigh(
            standardized.T * (weights / weights.sum()) @ standardized
        )
        loadings = (
            eigenvectors[:, -1]
            if eigenvectors[:, -1].sum() > 0
            else -eigenvectors[:, -1]
        )
        coefficients = np.zeros(_N_ASSETS)
        coefficients[has_variance] = loadings / std
        model = {
            "survey_id": counts["survey_id"].iat[0],
            "n_assets": has_variance.sum(),
            "explained": eigenvalues[-1] / has_variance.sum(),
            "baseline": -coefficients @ mean,
            "points": coefficients,
        }
        return pd.DataFrame([model])

    patterns = _encode_asset_patterns(households)
    models = (
        patterns.groupBy("survey_id", "pattern")
        .count()
        .groupBy("survey_id")
        .applyInPandas(
            fit_pca,
            "survey_id string, n_assets int, explained double, baseline double,"
            " points array<double>",
        )
    )
    weighted_sum_sql = " + ".join(
        f"getbit(pattern, {i}) * points[{i}]" for i in range(_N_ASSETS)
    )
    return patterns.join(broadcast_if_small(models), "survey_id").selectExpr(
        *HOUSEHOLD_KEYS,
        "n_assets",
        f"baseline + {weighted_sum_sql} AS score",
        "explained",
    )


def asset_segments(
    households: DataFrame, restarts: int = 8, seed: int = 0
) -> DataFrame:
    """Segment households with one k-means model across all surveys. Segment 1 is the poorest."""
    patterns = _encode_asset_patterns(households)
    # Safe to collect: at most 4,096 rows regardless of the number of households.
    counts = np.array(
        sorted(patterns.groupBy("pattern").count().collect()), int
    ).reshape(-1, 2)
    segment_by_pattern = np.zeros(1 << _N_ASSETS, int)
    segment_by_pattern[counts[:, 0]] = _fit_kmeans(
        _decode_asset_patterns(counts[:, 0]), counts[:, 1], restarts, seed
    )
    lookup_sql = (
        f"CAST(split('{' '.join(map(str, segment_by_pattern))}', ' ') AS array<int>)"
    )
    return patterns.selectExpr(
        *HOUSEHOLD_KEYS,
        "bit_count(pattern) AS asset_score",
        f"{lookup_sql}[pattern] AS segment",
    )


def _fit_kmeans(
    ownership: np.ndarray, weights: np.ndarray, restarts: int, seed: int
) -> np.ndarray:
    """Return the labels from the best of several k-means runs.

    One run is initialized from the score bands, so the result is never worse than those bands.
    """
    scores = ownership.sum(axis=1)
    labels = np.arange(len(ownership))
    if len(ownership) > _N_SEGMENTS:
        rng = np.random.default_rng(seed)
        initializations = [np.searchsorted(_SCORE_BANDS, scores)]
        for _ in range(restarts):
            centroids = rng.choice(
                ownership, _N_SEGMENTS, replace=False, p=weights / weights.sum()
            )
            initializations.append(
                _squared_distances(ownership, centroids).argmin(axis=1)
            )
        _, labels = min(
            (_run_lloyd(ownership, weights, init) for init in initializations),
            key=lambda run: run[0],
        )
    mean_scores = np.bincount(labels, weights * scores) / np.bincount(labels, weights)
    return mean_scores.argsort(kind="stable").argsort()[labels] + 1


def _squared_distances(ownership: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((ownership[:, None] - centroids) ** 2).sum(axis=2)


def _run_lloyd(
    ownership: np.ndarray, weights: np.ndarray, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the weighted inertia and the labels."""
    rows = np.arange(len(ownership))
    while True:
        member_weights = np.eye(_N_SEGMENTS)[labels].T * weights
        sizes = member_weights.sum(axis=1)
        distances = _squared_distances(
            ownership, member_weights @ ownership / np.maximum(sizes, 1)[:, None]
        )
        assigned_distances = distances[rows, labels]
        if sizes.min() == 0:
            labels = np.where(
                rows == assigned_distances.argmax(), sizes.argmin(), labels
            )
            continue
        should_reassign = distances.min(axis=1) < assigned_distances - 1e-12
        if not should_reassign.any():
            return float(weights @ assigned_distances), labels
        labels = np.where(should_reassign, distances.argmin(axis=1), labels)

"""Test hard-negative mining against a brute-force reference. All vectors are synthetic."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.angular_filter import (
    Located,
    compute_norms_and_angles,
    fit_reference_directions,
)
from rollbook.llm.hard_negatives import mine_hard_negatives
from tests.comparison import assert_matches_sql
from tests.llm.samples import INVALID_VECTORS, with_conflicting_columns


def brute_force_hard_negatives(
    rows, anchor_stride, n_positives=5, n_negatives=5, percent_range=(80, 100)
):
    valid_rows = {}
    for vec_id, vector, label in rows:
        has_no_nulls = None not in (vec_id, vector, label, *(vector or ()))
        if has_no_nulls and all(abs(x) < 2**55 for x in vector):
            row = (str(label), [math.floor(256 * x) for x in vector])
            valid_rows[vec_id] = min(row, valid_rows.get(vec_id, row))
    for anchor_id, (label, vector) in sorted(valid_rows.items()):
        if anchor_id % anchor_stride:
            continue
        scored = sorted(
            (-sum(a * b for a, b in zip(vector, other_vector)), i, other_label == label)
            for i, (other_label, other_vector) in valid_rows.items()
            if i != anchor_id
        )
        scored = [
            (-score, i, same_label)
            for score, i, same_label in scored
            if abs(score) < 2**63
        ]
        for positive_score, positive_id, _ in [row for row in scored if row[2]][
            :n_positives
        ]:
            low, high = (percent * positive_score for percent in percent_range)
            candidates = [
                row for row in scored if not row[2] and low <= 100 * row[0] <= high
            ]
            for rank, (score, negative_id, _) in enumerate(
                candidates[:n_negatives], start=1
            ):
                yield anchor_id, positive_id, rank, negative_id, positive_score, score


def run_mining(spark, rows, anchor_stride, **settings):
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<double>, label int"
    )
    result_df = mine_hard_negatives(
        with_conflicting_columns(embeddings_df),
        F.col("vec_id") % anchor_stride == 0,
        **settings,
    )
    return sorted(map(tuple, result_df.collect()))


def make_clustered_vectors(seed, n_rows, width=16, n_clusters=12):
    rng = np.random.default_rng(seed)
    centroids = rng.normal(size=(n_clusters, width))[
        rng.integers(n_clusters, size=n_rows)
    ]
    return (centroids + 0.15 * rng.normal(size=centroids.shape)) * rng.uniform(
        0.8, 1.2, (n_rows, 1)
    )


def make_located_vectors(vectors, n_directions=32):
    return Located(
        vectors,
        *compute_norms_and_angles(
            vectors, fit_reference_directions(vectors, n_directions)
        ),
    )


@pytest.mark.parametrize("width", [1, 2, 3, 64])
@pytest.mark.parametrize("size", [2, 300, 10**8])
def test_bounds_contain_every_inner_product(width, size):
    vectors = np.random.default_rng(width).integers(-size, size + 1, (80, width))
    located = make_located_vectors(
        np.vstack([vectors, -vectors, 2 * vectors, vectors + 1, 0 * vectors[:1]])
    )
    for index, vector in enumerate(located.vectors):
        lower, upper = located.bounds(located.row(index))
        assert np.all(lower <= located.vectors @ vector) and np.all(
            located.vectors @ vector <= upper
        )


def test_score_range_prunes_most_clustered_vectors():
    located = make_located_vectors(
        np.floor(256 * make_clustered_vectors(0, 3000, 64, 20)).astype(np.int64)
    )
    candidate_masks = []
    for index in range(50):
        lower, upper = located.bounds(located.row(index))
        positive_score = np.sort(located.vectors @ located.vectors[index])[-5]
        candidate_masks.append(
            (upper >= 0.8 * positive_score) & (lower <= positive_score)
        )
    assert np.mean(candidate_masks) < 0.15


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {"tile_rows": 40, "n_directions": 3, "sample_values": 100},
        {"n_positives": 2, "n_negatives": 7, "percent_range": (30, 95)},
    ],
)
def test_edge_case_rows_match_brute_force(spark, settings):
    vectors = make_clustered_vectors(1, 450).tolist()
    vectors[::3] = [vectors[0]] * 150
    rows = [(n - 20, vector, max(n % 7 - 2, 0)) for n, vector in enumerate(vectors)]
    rows += [(500 + 5 * n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    rows += [
        (600, vectors[1], None),
        (None, vectors[1], 1),
        (605, [], 1),
        (610, [0.0] * 16, 2),
    ]
    rows += [
        (615, [1.0, -2.0], 3),
        (620, vectors[2], 99),
        rows[25],
        (625, vectors[4], 2),
    ]
    rows += [(625, vectors[5], 1), (630, [1e30] * 16, 1), (635, [1e9] * 16, 1)]
    rows += [(640, [2e9] * 16, 1), (641, [9e8] * 16, 2)]
    rows += [(645, [1.0] * 16, 77), (646, [-1.0] * 16, 77)]
    reference_settings = settings if "percent_range" in settings else {}
    expected = sorted(brute_force_hard_negatives(rows, 5, **reference_settings))
    assert len(expected) > 500 and run_mining(spark, rows, 5, **settings) == expected


def test_score_range_is_inclusive(spark):
    scores = {
        1: (100, 0),
        2: (101, 1),
        3: (100, 1),
        4: (80, 1),
        5: (79, 1),
        6: (100, 2),
    }
    rows = [
        (0, [1 / 256], 0),
        *((i, [x / 256], label) for i, (x, label) in scores.items()),
    ]
    assert run_mining(spark, rows, 100) == [
        (0, 1, 1, 3, 100, 100),
        (0, 1, 2, 6, 100, 100),
        (0, 1, 3, 4, 100, 80),
    ]


def test_returns_no_rows_without_valid_anchors(spark):
    assert (
        run_mining(spark, [], 1)
        == run_mining(spark, [(1, [0.0], 0), (2, None, 0)], 2)
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    result_df = queries.mine_sample_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )
    assert_matches_sql(result_df, queries.HARD_NEGATIVES_SQL, data_dir)

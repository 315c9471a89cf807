"""Bound integer inner products using each vector's angles to a few reference directions.

Angles obey the triangle inequality. If two vectors make angles a and b with a direction, the
angle between them is at least |a - b| and at most min(a + b, 2 pi - a - b). The cosines of those
limits, multiplied by the two norms, bound the inner product.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from rollbook.llm.vectors import as_matrix

# Exceeds the combined error of two angles computed with arccos and stored as float32.
_ANGLE_TOLERANCE = 1e-4
# Exceeds the relative error of the product of two norms and a cosine.
_NORM_TOLERANCE = 1e-9
_KMEANS_ITERATIONS = 8


def fit_reference_directions(sample: np.ndarray, n_directions: int) -> np.ndarray:
    """Fit unit-length centroids to a randomly ordered sample using spherical k-means.

    Any directions give valid bounds, but the closer a vector is to one, the tighter its bounds.
    """
    points = _normalize(sample[sample.any(axis=1)].astype(float))
    directions = np.vstack([points, np.eye(1, sample.shape[1])])[:n_directions]
    for _ in range(_KMEANS_ITERATIONS):
        cluster_sums = np.zeros_like(directions)
        np.add.at(cluster_sums, (points @ directions.T).argmax(axis=1), points)
        is_nonzero = cluster_sums.any(axis=1)
        directions[is_nonzero] = _normalize(cluster_sums[is_nonzero])
    return directions


def compute_norms_and_angles(
    vectors: np.ndarray, directions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each integer vector's norm and angles to the directions (pi/2 for zero vectors)."""
    vectors = vectors.astype(float)
    norms = np.linalg.norm(vectors, axis=1)
    cosines = vectors @ directions.T / norms.clip(min=1)[:, None]
    return norms, np.arccos(cosines.clip(-1, 1)).astype(np.float32)


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


class Located(NamedTuple):
    """A batch of integer vectors, or a single vector, with precomputed norms and angles."""

    vectors: np.ndarray
    norms: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, width: int) -> "Located":
        """Build a batch from the ``vector``, ``norm`` and ``angles`` columns of an Arrow table."""
        angles = np.asfortranarray(as_matrix(table["angles"], len(table["angles"][0])))
        return cls(as_matrix(table["vector"], width), table["norm"].to_numpy(), angles)

    def row(self, index: int) -> "Located":
        """Return the vector at ``index`` with its norm and angles."""
        return self._make(column[index] for column in self)

    def bounds(
        self, anchor: "Located", n_directions: int = 4
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each row's inner product with the anchor.

        Bounds are rounded outwards to integers. Only the ``n_directions`` directions closest to
        collinear with the anchor are used.
        """
        direction_indices = np.argsort(np.sin(anchor.angles))[:n_directions]
        anchor_angles = anchor.angles[direction_indices].astype(float)
        row_angles = self.angles[:, direction_indices]
        min_angles = np.abs(row_angles - anchor_angles).max(axis=1) - _ANGLE_TOLERANCE
        max_angles = (
            np.pi
            - np.abs(np.pi - row_angles - anchor_angles).max(axis=1)
            + _ANGLE_TOLERANCE
        )
        norm_products = self.norms * anchor.norms
        lower_bounds = np.floor(
            norm_products * (np.cos(max_angles.clip(max=np.pi)) - _NORM_TOLERANCE)
        )
        return lower_bounds, np.ceil(
            norm_products * (np.cos(min_angles.clip(min=0)) + _NORM_TOLERANCE)
        )

    def ranked(
        self, anchor: "Located", row_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return row indices and their exact scores, stably sorted by descending score.

        Rows whose score overflows int64 are dropped. Intermediate sums wrap around on overflow, so
        all remaining scores are correct.
        """
        fits_int64 = self.norms[row_indices] * anchor.norms < 2.0**62
        if not fits_int64.all():
            exact_scores = self.vectors[row_indices[~fits_int64]].astype(
                object
            ) @ anchor.vectors.astype(object)
            fits_int64[~fits_int64] = np.abs(exact_scores) < 2**63
        row_indices = row_indices[fits_int64]
        scores = self.vectors[row_indices] @ anchor.vectors
        order = np.argsort(-scores, kind="stable")
        return row_indices[order], scores[order]

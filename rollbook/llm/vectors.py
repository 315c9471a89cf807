"""Spark and NumPy helpers for embedding columns."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_BATCH_SIZE = 1 << 22


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return F.coalesce(
        F.forall(vector, lambda value: F.abs(value) < float("inf")), F.lit(False)
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors as matrix rows, zero-padding shorter ones to ``width``."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return float64 rows, each scaled losslessly by a power of two so squares cannot overflow."""
    matrix = as_matrix(vectors, width).astype(float)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def to_normalized_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Return the vectors as L2-normalized rows. All vectors must be nonzero."""
    matrix = to_scaled_matrix(vectors, width)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)

"""Overlapping vector clusters, split hierarchically until each is small enough for one task.

The number of centroids is limited by the training sample, so cell sizes grow with the data. An
oversized cell gets its own centroids, fitted in one task on a sample of its members. Splitting does
not shrink a large group of near duplicates, so it remains a single, hash-partitioned cell.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import slice_by_size
from rollbook.llm.frames import hash_bucket, materialize, uniform
from rollbook.llm.vectors import PRODUCT_BATCH_SIZE, to_normalized_matrix

_CENTROID_PASSES = 4
_SAMPLES_PER_CELL = 32
# Accept a split only if it reduces the cell's search cost to this fraction or less.
_MAX_SPLIT_COST_RATIO = 0.75


@dataclass(frozen=True)
class ClusteringSettings:
    """Clustering settings for ``width``-dimensional vectors. See ``GraphSettings`` for sizes."""

    width: int
    threshold: float
    overlap: int
    cell_rows: int
    part_rows: int
    max_sample: int

    def sample_size(self, n_rows: int) -> int:
        """Return the sample size used to fit centroids for ``n_rows`` vectors."""
        return min(_SAMPLES_PER_CELL * self._n_cells(n_rows), self.max_sample)

    def centroids(self, sample: pa.ChunkedArray, n_rows: int) -> np.ndarray:
        """Fit spherical k-means, merging near-duplicate centroids so they do not split a group."""
        points = to_normalized_matrix(sample, self.width).astype(np.float32)
        centroids = points[
            : min(self._n_cells(n_rows), self.max_sample // 4 + 1)
        ].copy()
        for _ in range(_CENTROID_PASSES if len(points) else 0):
            np.add.at(
                centroids, _find_nearest_centroids(points, centroids, 1)[:, 0], points
            )
            centroids /= np.linalg.norm(centroids, axis=1, keepdims=True).clip(
                min=1e-30
            )
        is_first = np.ones(len(centroids), bool)
        for batch in slice_by_size(
            np.full(len(centroids), len(centroids)), PRODUCT_BATCH_SIZE
        ):
            is_close = centroids[batch] @ centroids.T >= self.threshold
            is_first[batch] = ~np.tril(is_close, batch.start - 1).any(axis=1)
        return centroids[is_first]

    def nearest_cells(
        self, vectors: pa.Array | pa.ChunkedArray, centroids: np.ndarray
    ) -> pa.Array:
        """Return the indices of each vector's ``overlap`` nearest centroids."""
        k = min(self.overlap, len(centroids))
        cells = _find_nearest_centroids(
            to_normalized_matrix(vectors, self.width), centroids, k
        )
        return pa.ListArray.from_arrays(np.arange(len(cells) + 1) * k, cells.ravel())

    def _n_cells(self, n_rows: int) -> int:
        return max(n_rows * self.overlap // self.cell_rows, 2 * self.overlap - 1)


def assign_cells(
    nodes: DataFrame, centroids: np.ndarray, settings: ClusteringSettings
) -> DataFrame:
    """Return one row per node and ``cell`` in its ``cells``, with partition ``part`` of ``parts``.

    ``nodes`` has a unique ``node`` and ``key`` and a ``vector``; ``centroids`` are the top level.
    """
    broadcast_centroids = nodes.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("array<long>")
    def nearest_cells(vectors: pa.Array) -> pa.Array:
        return settings.nearest_cells(vectors, broadcast_centroids.value)

    assigned = materialize(nodes.withColumn("cells", nearest_cells("vector")), "cells")
    levels = list(
        _iter_leaf_cells(assigned.withColumn("cell", F.explode("cells")), settings)
    )
    members = reduce(DataFrame.unionByName, levels).drop("n_members")
    if len(levels) == 1:
        return members
    return members.withColumn(
        "cells", F.collect_list("cell").over(Window.partitionBy("node"))
    )


def _iter_leaf_cells(
    members: DataFrame, settings: ClusteringSettings
) -> Iterator[DataFrame]:
    """Yield the members of the leaf cells at each level."""
    while True:
        sizes = materialize(_compute_cell_sizes(members, ["cell"], settings), "sizes")
        partitioned = members.join(sizes, "cell").withColumn(
            "part", hash_bucket(F.col("parts"), "key")
        )
        # A member searches every partition of its cell, and still at least `overlap` after a split.
        is_large = F.col("parts") > 2 * settings.overlap
        if sizes.where(is_large).isEmpty():
            break
        subcells = materialize(
            _assign_subcells(partitioned.where(is_large), settings), "subcells"
        )
        split_cells = materialize(
            _select_cells_to_split(sizes, subcells, settings), "splits"
        )
        if split_cells.isEmpty():
            break
        yield partitioned.join(split_cells, "cell", "anti")
        reassigned = members.join(
            subcells.join(split_cells, "cell", "semi"), ["cell", "node"]
        )
        members = materialize(
            reassigned.withColumn("cell", F.col("subcell")).drop("subcell"), "cells"
        )
    yield partitioned


def _assign_subcells(members: DataFrame, settings: ClusteringSettings) -> DataFrame:
    """Return candidate split assignments, one row per ``cell``, ``node`` and ``subcell``."""

    def fit_centroids(sample: pa.Table) -> pa.Table:
        vectors = sample.sort_by("draw")["vector"][: settings.max_sample]
        centroids = settings.centroids(vectors, sample["n_members"][0].as_py())
        cell = sample.select(["cell", "parts"])[:1]
        return cell.append_column("centroids", pa.array([centroids.tobytes()]))

    def assign_nearest(partition: pa.Table, fitted: pa.Table) -> pa.Table:
        if len(partition) and len(fitted):
            values = np.frombuffer(fitted["centroids"][0].as_py(), np.float32)
            nearest = settings.nearest_cells(
                partition["vector"], values.reshape(-1, settings.width)
            )
        else:
            nearest = pa.array([[0]] * len(partition), pa.list_(pa.int64()))
        return partition.select(["cell", "node"]).append_column("nearest", nearest)

    sample_size = (
        F.col("n_members") * _SAMPLES_PER_CELL * settings.overlap / settings.cell_rows
    )
    sample_fraction = (F.least(sample_size, F.lit(settings.max_sample)) + 20) / F.col(
        "n_members"
    )
    candidates = members.select(
        "cell", "parts", "n_members", "vector", uniform("key", "cell").alias("draw")
    )
    samples = candidates.where(F.col("draw") < sample_fraction).groupBy("cell")
    fitted = samples.applyInArrow(
        fit_centroids, "cell long, parts long, centroids binary"
    )
    replicated_centroids = materialize(fitted, "centroids").selectExpr(
        "cell", "explode(sequence(0, int(parts) - 1)) AS part", "centroids"
    )
    partitions = members.select("cell", "part", "node", "vector").groupBy(
        "cell", "part"
    )
    return (
        partitions.cogroup(replicated_centroids.groupBy("cell", "part"))
        .applyInArrow(assign_nearest, "cell long, node long, nearest array<long>")
        .select("cell", "node", F.explode("nearest").alias("number"))
        .select("cell", "node", F.xxhash64("cell", "number").alias("subcell"))
    )


def _select_cells_to_split(
    sizes: DataFrame, subcells: DataFrame, settings: ClusteringSettings
) -> DataFrame:
    search_cost = F.col("n_members") * F.col("parts").cast("double")
    subcell_sizes = _compute_cell_sizes(subcells, ["cell", "subcell"], settings)
    split_costs = subcell_sizes.groupBy("cell").agg(
        F.sum(search_cost).alias("searches_left")
    )
    should_split = F.col("searches_left") <= _MAX_SPLIT_COST_RATIO * search_cost
    return sizes.join(split_costs, "cell").where(should_split).select("cell")


def _compute_cell_sizes(
    members: DataFrame, keys: list[str], settings: ClusteringSettings
) -> DataFrame:
    counts = members.groupBy(*keys).agg(F.count("*").alias("n_members"))
    return counts.withColumn("parts", F.ceil(F.col("n_members") / settings.part_rows))


def _find_nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    nearest = np.empty((len(points), k), np.int64)
    for batch in slice_by_size(
        np.full(len(points), len(centroids)), PRODUCT_BATCH_SIZE
    ):
        nearest[batch] = np.argpartition(points[batch] @ centroids.T, -k, axis=1)[
            :, -k:
        ]
    return nearest

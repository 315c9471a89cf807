"""Connected components of a graph given as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import materialize

EDGE_SCHEMA = "a long, b long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    Each task first reduces a bounded partition of the edges ``(a, b)`` to star graphs. Large-star
    and small-star steps (Kiveris et al., 2014) then merge stars across partitions, in a number of
    iterations polylogarithmic in the node count. They use only min aggregations and joins, so no
    task has to hold a node's full adjacency list.
    """
    edges_df = materialize(edges_df.select("a", "b"), "edges")
    while True:
        n_tasks = edges_df.count() // edges_per_task + 1
        stars_df = materialize(
            edges_df.repartition(n_tasks).mapInArrow(_to_star_edges, EDGE_SCHEMA),
            "stars",
        )
        if n_tasks == 1 or _are_disjoint(stars_df):
            return stars_df.select(
                F.col("b").alias("node"), F.col("a").alias("root")
            ).distinct()
        edges_df = materialize(
            _small_star(materialize(_large_star(stars_df), "edges")), "edges"
        )


def find_component_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's component, given zero-based edges ``(src, dst)``."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_star_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges from each local component's smallest node ``a`` to its other nodes ``b``."""
    edge_arrays = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if edge_arrays:
        nodes, endpoints = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = nodes[find_component_roots(len(nodes), *endpoints.reshape(2, -1))]
        yield pa.record_batch({"a": roots[roots != nodes], "b": nodes[roots != nodes]})


def _are_disjoint(stars_df: DataFrame) -> bool:
    memberships = stars_df.union(stars_df.select("a", "a")).groupBy("b")
    return (
        memberships.agg((F.min("a") < F.max("a")).alias("shared"))
        .where("shared")
        .isEmpty()
    )


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return materialize(
        edges_df.groupBy("b").agg(F.min("a").alias("least")), "neighbours"
    )


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        _find_min_neighbours(edges_df).withColumnRenamed("b", "a"), "a", "left"
    )
    return joined_df.select(F.coalesce("least", "a").alias("a"), "b")


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    dst = F.when(F.col("a") == F.col("least"), F.col("b")).otherwise(F.col("a"))
    joined_df = edges_df.join(_find_min_neighbours(edges_df), "b")
    return joined_df.select(F.col("least").alias("a"), dst.alias("b")).distinct()

"""Exact top-k inner-product search using score-at-a-time traversal of impact-ordered postings.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and searches it for one block; the per-shard results are then merged per query.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import find_run_starts
from rollbook.llm.frames import hash_bucket, materialize
from rollbook.llm.vectors import as_matrix, is_finite

IMPACT_LEVELS = 64
# Fractions of a shard's postings after which to check for early termination.
_CHECKPOINTS = (0.25, 0.6, 0.8, 1.0)
_RESCORED_SHARE = 0.1


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each x in ``embedding`` to floor(scale * x).

    Rows are dropped if their id or vector is null, or any component is null or not finite.
    """
    embedding = F.col("embedding").cast("array<double>")
    return embeddings.where(F.col("vec_id").isNotNull() & is_finite(embedding)).select(
        F.col("vec_id").cast("long"),
        F.transform(embedding, lambda value: F.floor(value * scale)).alias("vector"),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 5,
    shard_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs use the output schema of :func:`quantize_embeddings`; other columns are ignored. A
    query never matches a row with its own id, and ties go to the smaller id. Shorter vectors are
    zero-padded. Duplicate candidates are retained and duplicate queries are removed; different
    queries with the same id share one ranking. The result is empty if either input is empty.
    Raises ``ValueError`` if the vector norms are large enough for a score to overflow 64 bits.
    """
    queries = materialize(queries.select("vec_id", "vector").distinct(), "queries")
    candidates = materialize(candidates.select("vec_id", "vector"), "candidates")
    query_stats = _compute_vector_stats(queries)
    candidate_stats = _compute_vector_stats(candidates)
    if max(query_stats.norm, 1) * max(candidate_stats.norm, 1) >= 2.0**63:
        raise ValueError(
            "Scores of these vectors may not fit 64 bits; use a smaller scale."
        )
    dim = max(query_stats.width, candidate_stats.width, 1)
    n_blocks = query_stats.rows // block_rows + 1
    n_shards = candidate_stats.rows // shard_rows + 1

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((3, 0), np.int64)]
        if len(block) and len(shard):
            index = ImpactIndex(
                shard["vec_id"].to_numpy(), as_matrix(shard["vector"], dim)
            )
            for query_id, query in zip(
                block["vec_id"].to_numpy(), as_matrix(block["vector"], dim)
            ):
                ids, scores = index.top(query, k, query_id)
                hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    def group_by_tile(
        df: DataFrame,
        bucket_col: str,
        n_buckets: int,
        replica_col: str,
        n_replicas: int,
    ):
        bucketed = df.withColumn(bucket_col, hash_bucket(n_buckets, "vec_id", "vector"))
        replicated = bucketed.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        return replicated.groupBy("shard", "block")

    hits = (
        group_by_tile(queries, "block", n_blocks, "shard", n_shards)
        .cogroup(group_by_tile(candidates, "shard", n_shards, "block", n_blocks))
        .applyInArrow(search_shard, "query_id long, vec_id long, score long")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _compute_vector_stats(vectors: DataFrame):
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    return vectors.agg(
        F.count("*").alias("rows"),
        F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("width"),
        F.coalesce(F.sqrt(F.max(squared_norm)), F.lit(0.0)).alias("norm"),
    ).first()


class ImpactIndex:
    """Impact-ordered inverted index for one shard.

    Each dimension has one posting list for positive components and one for negative components.
    Each list is split into segments of equal quantized magnitude, in descending order.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        dimensions, rows = np.nonzero(vectors.T)
        values = vectors[rows, dimensions]
        levels = np.abs(values) // (np.abs(values).max(initial=0) // IMPACT_LEVELS + 1)
        keys = (2 * dimensions + (values < 0)) * IMPACT_LEVELS + (
            IMPACT_LEVELS - 1 - levels
        )
        order = np.argsort(keys, kind="stable")
        starts = find_run_starts(keys[order])
        self.postings = rows[order]
        self.bounds = np.append(starts, len(order))
        self.sizes = np.diff(self.bounds)
        self.dimension = dimensions[order[starts]]
        self.lowest = np.minimum.reduceat(values[order], starts).astype(float)
        self.highest = np.maximum.reduceat(values[order], starts).astype(float)
        self.dimension_starts = find_run_starts(self.dimension)

    def top(
        self, query: np.ndarray, k: int, query_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and exact scores of the top ``k`` rows whose id is not ``query_id``."""
        candidates = self.possible_members(
            query, k, np.flatnonzero(self.ids != query_id)
        )
        scores = self.vectors[candidates] @ query
        top_k = np.lexsort((self.ids[candidates], -scores))[:k]
        return self.ids[candidates[top_k]], scores[top_k]

    def possible_members(
        self, query: np.ndarray, k: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Prune ``candidates`` to a subset guaranteed to contain the top ``k``, including ties.

        Each segment contributes the maximum gain of its postings, so a row's accumulator plus the
        largest unread gain in every dimension is an upper bound on its score. The exact scores of
        the current top ``k`` give a lower bound on the k-th score. The scan terminates early once
        these bounds rule out all but a few rows.
        """
        if len(candidates) <= k or not len(self.postings):
            return candidates
        weights = query[self.dimension]
        gains = np.maximum(weights * self.lowest, weights * self.highest)
        impact_order = np.argsort(-np.abs(gains))
        progress = np.empty(len(gains))
        progress[impact_order] = np.cumsum(self.sizes[impact_order]) / len(
            self.postings
        )
        epsilon = 1e-9 * np.abs(gains).max()

        unread = gains != 0
        accumulators = np.zeros(len(self.ids))
        for checkpoint in _CHECKPOINTS:
            segment_mask = unread & (progress <= checkpoint)
            accumulators += self._read(segment_mask, gains)
            unread &= ~segment_mask
            max_remaining = np.maximum.reduceat(
                (gains * unread).clip(min=0), self.dimension_starts
            ).sum()
            top_k = candidates[np.argpartition(accumulators[candidates], -k)[-k:]]
            threshold = (self.vectors[top_k] @ query).min()
            candidates = candidates[
                accumulators[candidates] + max_remaining + epsilon >= threshold
            ]
            if len(candidates) <= max(k, _RESCORED_SHARE * len(self.ids)):
                break
        return candidates

    def _read(self, segment_mask: np.ndarray, gains: np.ndarray) -> np.ndarray:
        """Sum the selected segments' gains per row, reading adjacent segments as one slice."""
        offsets = self.bounds[
            np.flatnonzero(np.diff(segment_mask, prepend=False, append=False))
        ].tolist()
        rows = [
            self.postings[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        ]
        posting_gains = np.repeat(gains[segment_mask], self.sizes[segment_mask])
        return np.bincount(
            np.concatenate([self.postings[:0], *rows]), posting_gains, len(self.ids)
        )

"""Tests for near-duplicate embedding detection."""

from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm.embedding_dedup import GraphSettings, find_near_duplicate_embeddings
from rollbook.llm.frames import fingerprint
from rollbook.llm.proximity_graph import (
    build_graph,
    greedy_search,
    find_medoids,
    robust_prune,
)
from rollbook.llm.vector_cells import ClusteringSettings, assign_cells
from tests.llm.samples import INVALID_VECTORS, make_embeddings_df, get_component_min_ids


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_dedup(ids, vectors):
    points = l2_normalize(vectors.astype(np.float32).astype(float))
    adjacency = (points @ points.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    component_ids = get_component_min_ids(ids, np.argwhere(adjacency).tolist())
    return [
        (i, n, component_id, i == component_id)
        for i, n, component_id in zip(
            ids, adjacency.sum(axis=1).tolist(), component_ids
        )
    ]


def test_prune_drops_candidate_occluded_by_closer_neighbor():
    angles = np.radians([0, 30, 40, -50])
    points = np.stack([np.cos(angles), np.sin(angles)], axis=1)
    neighbors = robust_prune(
        points, np.array([0]), np.array([[2, 0, 3, 1, -1]]), 3, 1.2, 0.99
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_search_from_medoids_is_not_trapped_in_dense_cluster():
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(1000, 32)))
    points = rng.permutation(
        np.vstack(
            [base_vectors, make_vectors_at_cosine(rng, base_vectors[[0] * 600], 0.995)]
        )
    )
    graph = build_graph(points, 16, 24, 1.2, 0.9)
    _, similarities = greedy_search(
        points, graph, find_medoids(points), base_vectors, 24
    )
    assert np.mean(similarities.max(axis=1) > 0.99) > 0.95


def test_recall_with_multiple_cells_and_split_dense_cluster(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(1500, 32)))
    similar_vectors = [
        make_vectors_at_cosine(rng, base_vectors[100 * n : 100 * n + 100], cosine)
        for n, cosine in enumerate([0.899, 0.901, 0.97])
    ]
    vectors = np.vstack(
        [
            base_vectors,
            *similar_vectors,
            make_vectors_at_cosine(rng, base_vectors[[999] * 900], 0.99),
        ]
    )
    settings = GraphSettings(cell_rows=400, part_rows=600)
    result = find_near_duplicate_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors))), 0.9, settings
    )

    actual = sorted(result.rows.collect())
    expected = brute_force_dedup(list(range(len(vectors))), vectors)
    assert all(
        row.n_links <= n_links
        for row, (_, n_links, _, _) in zip(actual, expected, strict=True)
    )
    assert all(
        expected[row.component_id][2] == expected[row.vec_id][2] for row in actual
    )
    assert np.mean([row.n_links for row in actual[1600:1700]]) >= 0.9
    assert list(map(tuple, actual[1700:])) == expected[1700:]
    assert result.recall >= 0.95


def collect_cell_assignments(spark, vectors, clustering):
    nodes_df = make_embeddings_df(spark, list(enumerate(vectors))).select(
        F.col("vec_id").alias("node"),
        F.col("embedding").alias("vector"),
        fingerprint("embedding").alias("key"),
    )
    sample = pa.chunked_array([vectors[: clustering.max_sample].tolist()])
    assignments_df = assign_cells(
        nodes_df, clustering.centroids(sample, len(vectors)), clustering
    )
    return assignments_df.select("node", "cell", "cells", "parts").toPandas()


def test_multilevel_clustering_bounds_searches_per_vector(spark):
    clustering = ClusteringSettings(
        32, 0.9, overlap=2, cell_rows=40, part_rows=80, max_sample=120
    )
    vectors = l2_normalize(np.random.default_rng(4).normal(size=(16_000, 32)))
    assignments = collect_cell_assignments(spark, vectors, clustering)
    # Single-level clustering would give 31 cells of 13 parts each, or 26 searches per vector.
    assert assignments.parts.sum() / len(vectors) < 8
    cells_by_node = assignments.groupby("node").cell.agg(sorted).to_dict()
    assert len(cells_by_node) == len(vectors)
    assert all(
        sorted(node_cells) == cells_by_node[node]
        for node, node_cells in zip(assignments.node, assignments.cells)
    )


def test_dense_cluster_is_not_replicated_by_ineffective_splits(spark):
    rng = np.random.default_rng(5)
    dense_cluster = make_vectors_at_cosine(
        rng, l2_normalize(rng.normal(size=(1, 32)))[[0] * 1000], 0.99
    )
    assignments = collect_cell_assignments(
        spark, dense_cluster, ClusteringSettings(32, 0.9, 2, 40, 80, 120)
    )
    assert sorted(assignments.node) == list(range(1000)) and set(assignments.parts) == {
        13
    }


def test_recall_with_split_cells(spark):
    rng = np.random.default_rng(6)
    base_vectors = l2_normalize(rng.normal(size=(3500, 32)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors[:500], 0.91)]
    )
    # The sample allows 25 cells, which would hold about 480 vectors in 7 parts each.
    base_settings = GraphSettings(cell_rows=50, part_rows=72, sample_values=96 * 32)
    settings = replace(base_settings, min_audited=20, min_recall=0.9, max_attempts=1)
    result = find_near_duplicate_embeddings(
        make_embeddings_df(spark, list(enumerate(vectors))), 0.9, settings
    )
    actual = np.array([row.n_links for row in sorted(result.rows.collect())])
    expected = np.array(
        [row[1] for row in brute_force_dedup(list(range(len(vectors))), vectors)]
    )
    assert (actual <= expected).all() and actual.sum() >= 0.9 * expected.sum()


def test_audit_raises_on_low_recall(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    df = make_embeddings_df(
        spark,
        list(
            enumerate(
                np.vstack(
                    [base_vectors, make_vectors_at_cosine(rng, base_vectors, 0.62)]
                )
            )
        ),
    )
    with pytest.raises(RuntimeError, match="finds only"):
        find_near_duplicate_embeddings(
            df, 0.6, GraphSettings(overlap=1, cell_rows=50, max_attempts=1)
        )


def test_rare_duplicates_expand_audit_sample_or_leave_recall_unknown(spark):
    rng = np.random.default_rng(3)
    base_vectors = l2_normalize(rng.normal(size=(1000, 128)))
    vectors = np.vstack(
        [base_vectors, make_vectors_at_cosine(rng, base_vectors[:15], 0.62)]
    )
    df = make_embeddings_df(spark, list(enumerate(vectors)))
    low_recall_settings = GraphSettings(
        overlap=1, cell_rows=50, max_attempts=1, audit_rows=300, min_audited=20
    )
    with pytest.raises(RuntimeError, match="finds only"):
        find_near_duplicate_embeddings(df, 0.6, low_recall_settings)
    result = find_near_duplicate_embeddings(
        df, 0.6, replace(low_recall_settings, audit_rows=2, max_audits=1)
    )
    assert (result.recall, result.n_audited_links) == (None, 0)


def test_handles_edge_cases_and_transitive_duplicates(spark):
    angles = np.radians([0, 20, 40, 60, 0, 0, 180, 180, 270])
    vectors = np.stack([np.cos(angles), np.sin(angles)], axis=1) * [
        [1],
        [1e30],
        [1e-30],
        *[[1]] * 6,
    ]
    ids = [5, 4, 3, 2, 5, None, 8, 9, None]
    invalid_rows = list(enumerate([*INVALID_VECTORS, [], [0.0, -0.0], [0.0, 0.0]], 20))
    df = make_embeddings_df(spark, [*zip(ids, vectors), (10, [-3.0]), *invalid_rows])
    expected = brute_force_dedup([*ids, 10], np.vstack([vectors, [-3, 0]]))
    expected += [(i, 0, i, True) for i, _ in invalid_rows]
    assert Counter(
        map(tuple, find_near_duplicate_embeddings(df).rows.collect())
    ) == Counter(expected)


def test_handles_empty_input(spark):
    result = find_near_duplicate_embeddings(make_embeddings_df(spark, []))
    assert result.rows.isEmpty() and result.recall == 1

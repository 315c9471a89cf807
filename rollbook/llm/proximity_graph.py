"""A flat, robust-pruned proximity graph over one shard's unit vectors (Subramanya et al., 2019).

Searches are vectorized over a batch and advance one hop at a time. Adjacency lists are stored as
the rows of a matrix, padded with -1.
"""

import numpy as np

from rollbook.llm.arrays import lengths_to_offsets, ragged_indices

_MAX_BATCH = 256
_N_MEDOIDS = 8


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated clusters, used as search entry points."""
    similarities = [points @ points[0]]
    for _ in range(_N_MEDOIDS - 1):
        similarities.append(points @ points[np.max(similarities, axis=0).argmin()])
    cluster_ids = np.argmax(similarities, axis=0)
    clusters = (
        np.flatnonzero(cluster_ids == cluster_id)
        for cluster_id in np.unique(cluster_ids)
    )
    return np.array(
        [rows[(points[rows] @ points[rows].sum(axis=0)).argmax()] for rows in clusters]
    )


def build_graph(
    points: np.ndarray, degree: int, beam_width: int, alpha: float, threshold: float
) -> np.ndarray:
    """Insert points in growing batches: search for candidates, prune them and add reverse edges."""
    entry_points = find_medoids(points)
    graph = np.full((len(points), degree), -1)
    order = np.concatenate(
        [entry_points, np.setdiff1d(np.arange(len(points)), entry_points)]
    )
    n_inserted = 0
    while n_inserted < len(points):
        batch = order[
            n_inserted : n_inserted
            + min(max(n_inserted, len(entry_points)), _MAX_BATCH)
        ]
        candidates, _ = greedy_search(
            points, graph, entry_points, points[batch], beam_width
        )
        graph[batch] = robust_prune(points, batch, candidates, degree, alpha, threshold)
        n_inserted += len(batch)

        sources, slots = np.nonzero(graph[batch] >= 0)
        targets, rows = np.unique(graph[batch[sources], slots], return_inverse=True)
        incoming = build_adjacency(len(targets), rows, batch[sources])[:, :beam_width]
        merged = _deduplicate_neighbours(np.hstack([graph[targets], incoming]))
        graph[targets] = merged[:, :degree]
        exceeds_degree = (merged >= 0).sum(axis=1) > degree
        pruned = robust_prune(
            points,
            targets[exceeds_degree],
            merged[exceeds_degree],
            degree,
            alpha,
            threshold,
        )
        graph[targets[exceeds_degree]] = pruned
    return graph


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
    threshold: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node from its candidates.

    Repeatedly keep the nearest candidate and drop those ``alpha`` times closer to it than to the
    node. Near duplicates fill at most half of a node's slots, so that a large cluster of them stays
    connected to the rest of the graph.
    """
    vectors = points.take(candidates, axis=0)
    rows = np.arange(len(nodes))
    distances = 1 - _batched_dot_products(vectors, points[nodes])
    is_eligible = (candidates >= 0) & (candidates != nodes[:, None])
    neighbours = np.full((len(nodes), degree), -1)
    for slot in range(degree):
        if slot == (degree + 1) // 2:
            is_eligible &= distances > 1 - threshold
        if not is_eligible.any():
            break
        nearest = np.where(is_eligible, distances, np.inf).argmin(axis=1)
        neighbours[:, slot] = np.where(
            is_eligible[rows, nearest], candidates[rows, nearest], -1
        )
        is_eligible &= (
            alpha**2 * (1 - _batched_dot_products(vectors, vectors[rows, nearest]))
            > distances
        )
        is_eligible[rows, nearest] = False
    return neighbours


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``beam_width`` nodes found by best-first search, and their similarities."""
    width = max(beam_width, len(entry_points))
    nodes = np.full((len(queries), width), -1)
    similarities = np.full(nodes.shape, -np.inf, points.dtype)
    nodes[:, : len(entry_points)], similarities[:, : len(entry_points)] = (
        entry_points,
        queries @ points[entry_points].T,
    )
    in_frontier = nodes >= 0
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, [*entry_points, -1]] = True

    active = np.arange(len(queries))
    while len(active):
        best = np.where(in_frontier[active], similarities[active], -np.inf).argmax(
            axis=1
        )
        in_frontier[active, best] = False
        neighbours = graph[nodes[active, best]]
        is_new = ~visited[active[:, None], neighbours]
        visited[active[:, None], neighbours] = True
        scores = np.where(
            is_new,
            _batched_dot_products(points.take(neighbours, axis=0), queries[active]),
            -np.inf,
        )

        merged_scores = np.hstack([similarities[active], scores])
        top_indices = np.argpartition(-merged_scores, width - 1, axis=1)[:, :width]
        top_indices += np.arange(len(active))[:, None] * merged_scores.shape[1]
        similarities[active] = merged_scores.take(top_indices)
        nodes[active] = np.hstack([nodes[active], neighbours]).take(top_indices)
        in_frontier[active] = np.hstack([in_frontier[active], is_new]).take(top_indices)
        active = active[in_frontier[active].any(axis=1)]
    return np.where(np.isfinite(similarities), nodes, -1), similarities


def expand_range(
    points: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    threshold: float,
    expand_threshold: float,
) -> np.ndarray:
    """Return a per-query mask of reachable points with similarity of at least ``threshold``.

    Breadth-first search from ``seeds`` follows edges in both directions and expands every point
    with similarity of at least ``expand_threshold``, with no limit on their number.
    """
    sources, slots = np.nonzero(graph >= 0)
    edges = np.stack([sources, graph[sources, slots]])
    # Two points within the expansion angle of the same query are at most twice that angle apart.
    edges = edges[
        :,
        _paired_dot_products(points, points, *edges)
        >= np.cos(min(2 * np.arccos(expand_threshold), np.pi)),
    ]
    tails, heads = np.unique(np.hstack([edges, edges[::-1]]), axis=1)
    edge_offsets = lengths_to_offsets(np.bincount(tails, minlength=len(points)))

    in_range = np.zeros((len(queries), len(points)), bool)
    for start in range(0, len(queries), 32):
        chunk = slice(start, start + 32)
        visited = np.zeros((len(seeds[chunk]), len(points) + 1), bool)
        discovered = visited.copy()
        np.put_along_axis(discovered, seeds[chunk], True, axis=1)
        visited[:, -1] = True
        while (discovered & ~visited).any():
            query_indices, nodes = np.nonzero(discovered & ~visited)
            visited |= discovered
            similarities = _paired_dot_products(
                queries[chunk], points, query_indices, nodes
            )
            in_range[start + query_indices, nodes] = similarities >= threshold
            query_indices = query_indices[similarities >= expand_threshold]
            nodes = nodes[similarities >= expand_threshold]
            pair_indices, edge_positions = ragged_indices(
                edge_offsets[nodes + 1] - edge_offsets[nodes]
            )
            discovered[
                query_indices[pair_indices],
                heads[edge_offsets[nodes][pair_indices] + edge_positions],
            ] = True
    return in_range


def build_adjacency(
    n_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Convert edges to a matrix of adjacency lists, padded to the maximum out-degree."""
    degrees = np.bincount(sources, minlength=n_nodes)
    graph = np.full((n_nodes, degrees.max(initial=1)), -1)
    graph[ragged_indices(degrees)] = targets[np.argsort(sources, kind="stable")]
    return graph


def _deduplicate_neighbours(neighbours: np.ndarray) -> np.ndarray:
    neighbours = -np.sort(-neighbours, axis=1)
    neighbours[:, 1:][neighbours[:, 1:] == neighbours[:, :-1]] = -1
    return -np.sort(-neighbours, axis=1)


def _batched_dot_products(vectors: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return (vectors @ queries[:, :, None])[:, :, 0]


def _paired_dot_products(
    left: np.ndarray,
    right: np.ndarray,
    left_indices: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    return np.einsum(
        "ij,ij->i", left.take(left_indices, axis=0), right.take(right_indices, axis=0)
    )

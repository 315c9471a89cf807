"""Near-duplicate detection for embeddings, using range search on a RobustPrune proximity graph.

Each distinct vector is assigned to the cells of its few nearest centroids. A graph is built per
cell, or per part of a cell that is too large for one task, and each vector's adjacency lists are
merged. Each part is then queried with all vectors in its cell, using the merged lists. Tasks return
link counts and local component roots rather than pairs. Recall is audited against brute force.
"""

import logging
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    lookup_sorted,
    lengths_to_offsets,
    ragged_indices,
    slice_by_size,
)
from rollbook.llm.components import connected_components, find_component_roots
from rollbook.llm.frames import fingerprint, materialize, uniform
from rollbook.llm.proximity_graph import (
    build_adjacency,
    build_graph,
    expand_range,
    greedy_search,
    find_medoids,
)
from rollbook.llm.vector_cells import ClusteringSettings, assign_cells
from rollbook.llm.vectors import (
    PRODUCT_BATCH_SIZE,
    is_finite,
    to_scaled_matrix,
    to_normalized_matrix,
)

_LOG = logging.getLogger(__name__)
_VERIFY_BATCH_SIZE = 1 << 14
_FLOAT32_TOLERANCE = 1e-4


@dataclass(frozen=True)
class GraphSettings:
    """Settings for building, searching and auditing the graph index."""

    # Each vector is in `overlap` cells of about `cell_rows`; a task gets at most about `part_rows`.
    overlap: int = 3
    cell_rows: int = 2048
    part_rows: int = 4096
    # Maximum number of vector elements sampled to fit centroids. There are fewer centroids than
    # sampled rows, so oversized cells are split and each member is assigned to `overlap` subcells.
    sample_values: int = 1 << 23
    degree: int = 16
    beam: int = 24
    alpha: float = 1.2
    # Samples of `audit_rows` vectors are compared with all others, until `min_audited` of them have
    # links or `max_audits` is reached. Low recall triggers a retry with overlap and beam doubled.
    audit_rows: int = 2048
    min_audited: int = 100
    max_audits: int = 16
    min_recall: float = 0.95
    max_attempts: int = 3


@dataclass(frozen=True)
class EmbeddingGroups:
    """Deduplication result: one row per input vector, and the recall over ``n_audited_links``.

    ``recall`` is None (unknown) if the audit found too few links and did not cover every vector.
    """

    rows: DataFrame
    recall: float | None
    n_audited_links: int


def find_near_duplicate_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.9,
    settings: GraphSettings = GraphSettings(),
) -> EmbeddingGroups:
    """Link rows whose ``embedding`` cosine similarity, in float64, is at least ``threshold``.

    The output has ``vec_id``, ``n_links`` (number of directly linked rows), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether the row has that id). No link is
    below the threshold. Raises ``RuntimeError`` if the audited recall stays below
    ``settings.min_recall``.

    Null, empty and zero vectors, and those with null or non-finite elements, are never linked.
    Shorter vectors are zero-padded. Duplicate rows are linked to each other. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input
    produces empty output.
    """
    vector = F.col("embedding")
    is_valid = is_finite(vector) & F.exists(vector, lambda value: value != 0)
    keyed = embeddings.select(
        F.col("vec_id").cast("long"),
        vector.alias("vector"),
        F.when(is_valid, fingerprint(vector)).alias("key"),
    )
    by_vector = keyed.where(F.col("key").isNotNull()).groupBy("key", "vector")
    deduped = by_vector.agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    nodes = materialize(
        deduped.withColumn("node", F.monotonically_increasing_id()), "vectors"
    )
    links, *audit_stats = _find_and_audit_links(nodes, threshold, settings)

    roots = connected_components(links.selectExpr("root AS a", "node AS b"))
    link_counts = links.groupBy("node").agg(F.sum("n_rows").alias("n_rows"))
    members = nodes.join(link_counts, "node", "left").join(roots, "node", "left")
    n_links = F.coalesce("n_rows", F.lit(0)) + F.col("copies") - 1
    root = F.coalesce("root", "node").alias("root")
    node_stats = materialize(
        members.select("key", "first_id", root, n_links.alias("n_links")), "classes"
    )
    component_ids = materialize(
        node_stats.groupBy("root").agg(F.min("first_id").alias("name")), "names"
    )
    joined = keyed.join(node_stats, "key", "left").join(component_ids, "root", "left")
    component_id = F.coalesce("name", "vec_id")
    result = joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )
    return EmbeddingGroups(result, *audit_stats)


def _find_and_audit_links(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> tuple[DataFrame, float | None, int]:
    n_nodes, width = nodes.agg(
        F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))
    ).first()
    ground_truth, n_links, is_conclusive = _compute_audit_counts(
        nodes, n_nodes, width, threshold, settings
    )
    for _ in range(settings.max_attempts):
        members = _partition_vectors(nodes, n_nodes, width, threshold, settings)
        links = materialize(_search_parts(members, width, threshold, settings), "links")
        counts = (
            links.join(ground_truth, "node", "right")
            .groupBy("node", "expected")
            .sum("n_nodes")
        )
        node_recall = F.coalesce("sum(n_nodes)", F.lit(0)) / F.col("expected")
        recall = counts.agg(F.coalesce(F.avg(node_recall), F.lit(1.0))).first()[0]
        _LOG.info("Recall is %.4f with %s", recall, settings)
        if recall >= settings.min_recall:
            return links, recall if is_conclusive else None, n_links
        settings = replace(
            settings, overlap=2 * settings.overlap, beam=2 * settings.beam
        )
    raise RuntimeError(
        f"The graph finds only {recall:.1%} of the links; raise degree or overlap."
    )


def _compute_audit_counts(
    nodes: DataFrame,
    n_nodes: int,
    width: int,
    threshold: float,
    settings: GraphSettings,
) -> tuple[DataFrame, int, bool]:
    """Return a sample's exact link counts, their sum, and whether recall can be estimated."""
    sample_size = min(settings.audit_rows, settings.sample_values // width + 1)
    sample_counts, n_audited, last_draw = [], 0, 0.0
    for _ in range(settings.max_audits):
        sample = _sample_vectors(nodes, n_nodes, sample_size, last_draw)
        n_audited = n_audited + len(sample)
        last_draw = max(sample["draw"].to_pylist(), default=1)
        sample_counts.append(_count_true_links(nodes, sample, width, threshold))
        ground_truth = reduce(DataFrame.union, sample_counts)
        n_linked, n_links = ground_truth.agg(F.count("*"), F.sum("expected")).first()
        if is_conclusive := n_linked >= settings.min_audited or n_audited == n_nodes:
            break
    return ground_truth, n_links or 0, is_conclusive


def _sample_vectors(
    nodes: DataFrame, n_nodes: int, size: int, after: float = 0.0
) -> pa.Table:
    """Sample up to ``size`` vectors whose hash-based ``draw`` exceeds ``after``, in draw order."""
    offset = (F.col("draw") - after) * n_nodes
    sample = nodes.withColumn("draw", uniform("key")).where(
        (offset > 0) & (offset <= 1.2 * size + 20)
    )
    return sample.orderBy("draw").limit(size).select("node", "vector", "draw").toArrow()


def _count_true_links(
    nodes: DataFrame, sample: pa.Table, width: int, threshold: float
) -> DataFrame:
    """Count each sampled vector's ``expected`` links by brute force, omitting zero counts."""
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(
        (sample["node"].to_numpy(), to_normalized_matrix(sample["vector"], width))
    )

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, queries = broadcast_sample.value
        totals = np.zeros(len(ids), np.int64)
        for batch in batches:
            for chunk in slice_by_size(
                np.full(len(batch), len(ids)), PRODUCT_BATCH_SIZE
            ):
                is_other = ids[:, None] != batch["node"][chunk].to_numpy()
                similarities = (
                    queries @ to_normalized_matrix(batch["vector"][chunk], width).T
                )
                totals += (is_other & (similarities >= threshold)).sum(axis=1)
        yield pa.record_batch({"node": ids[totals > 0], "n": totals[totals > 0]})

    counts = nodes.select("node", "vector").mapInArrow(count_links, "node long, n long")
    return materialize(
        counts.groupBy("node").agg(F.sum("n").alias("expected")), "audit"
    )


def _partition_vectors(
    nodes: DataFrame,
    n_nodes: int,
    width: int,
    threshold: float,
    settings: GraphSettings,
) -> DataFrame:
    """Return one row per vector and assigned cell, with its ``part`` of the cell's ``parts``."""
    max_sample_rows = settings.sample_values // width + 1
    clustering = ClusteringSettings(
        width,
        threshold,
        settings.overlap,
        settings.cell_rows,
        settings.part_rows,
        max_sample_rows,
    )
    sample = _sample_vectors(nodes, n_nodes, clustering.sample_size(n_nodes))
    return assign_cells(
        nodes, clustering.centroids(sample["vector"], n_nodes), clustering
    )


def _search_parts(
    members: DataFrame, width: int, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return the linked node and row counts and local ``root`` per tile and linked ``node``."""

    def build_part_graph(part: pa.Table) -> pa.Table:
        part = _sort_by_hash(part)
        points = to_normalized_matrix(part["vector"], width).astype(np.float32)
        graph = build_graph(
            points, settings.degree, settings.beam, settings.alpha, threshold
        )
        adjacency = pa.ListArray.from_arrays(
            lengths_to_offsets((graph >= 0).sum(axis=1)),
            part["node"].to_numpy()[graph[graph >= 0]],
        )
        return pa.table({"node": part["node"], "neighbours": adjacency})

    def search(tile_key: tuple, table: pa.Table) -> pa.Table:
        cell, low, high = (value.as_py() for value in tile_key)
        return _search_tile(
            _sort_by_hash(table), cell, low, high, width, threshold, settings.beam
        )

    # This is CPU-intensive per byte, so pin the partition count to stop AQE from coalescing.
    n_tasks = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_part = members.repartition(n_tasks, "cell", "part").groupBy("cell", "part")
    adjacency = by_part.applyInArrow(
        build_part_graph, "node long, neighbours array<long>"
    )
    neighbours = F.array_distinct(F.flatten(F.collect_list("neighbours")))
    graph = materialize(
        adjacency.groupBy("node").agg(neighbours.alias("neighbours")), "graph"
    )
    tiles = (
        members.join(graph, "node")
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumns(
            {"low": F.least("part", "partner"), "high": F.greatest("part", "partner")}
        )
    )
    by_tile = tiles.repartition(n_tasks, "cell", "low", "high").groupBy(
        "cell", "low", "high"
    )
    return by_tile.applyInArrow(
        search, "node long, n_nodes long, n_rows long, root long"
    )


def _search_tile(
    table: pa.Table,
    cell: int,
    low: int,
    high: int,
    width: int,
    threshold: float,
    beam: int,
) -> pa.Table:
    """Query part ``low`` with the vectors of part ``high``, then verify and count the matches.

    A pair that shares several cells is counted only in the lowest-numbered one.
    """
    ids, copies, part = (table[name].to_numpy() for name in ("node", "copies", "part"))
    cells = table["cells"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    index_rows = np.flatnonzero(part == low)
    query_rows = np.flatnonzero(part == high)
    is_candidate = _range_search(
        table.take(index_rows), table.take(query_rows), width, threshold, beam
    )
    if low == high:
        is_candidate = np.triu(is_candidate | is_candidate.T, 1)

    vectors = to_scaled_matrix(table["vector"], width)
    norms = np.linalg.norm(vectors, axis=1)
    n_nodes = np.zeros_like(ids)
    n_rows = np.zeros_like(ids)
    roots = np.arange(len(ids))
    for chunk in slice_by_size(is_candidate.sum(axis=1), _VERIFY_BATCH_SIZE):
        query_idx, match_idx = np.nonzero(is_candidate[chunk])
        a, b = query_rows[chunk][query_idx], index_rows[match_idx]
        shares_earlier_cell = (cells[a, :, None] == cells[b, None, :]) & (
            cells[a, :, None] < cell
        )
        a, b = (
            endpoints[~shares_earlier_cell.any(axis=(1, 2))] for endpoints in (a, b)
        )
        is_link = (
            np.einsum("ij,ij->i", vectors[a], vectors[b]) / (norms[a] * norms[b])
            >= threshold
        )
        a, b = a[is_link], b[is_link]
        np.add.at(n_nodes, np.append(a, b), 1)
        np.add.at(n_rows, np.append(a, b), copies[np.append(b, a)])
        roots = find_component_roots(len(ids), roots[a], roots[b])[roots]
    links = pa.table(
        {"node": ids, "n_nodes": n_nodes, "n_rows": n_rows, "root": ids[roots]}
    )
    return links.filter(n_nodes > 0)


def _range_search(
    index_table: pa.Table,
    query_table: pa.Table,
    width: int,
    threshold: float,
    beam: int,
) -> np.ndarray:
    """Return a query-by-index mask of candidate matches, computed in float32."""
    if not len(index_table) or not len(query_table):
        return np.zeros((len(query_table), len(index_table)), bool)
    points, queries = (
        to_normalized_matrix(t["vector"], width).astype(np.float32)
        for t in (index_table, query_table)
    )
    graph = _filter_edges_by_target(index_table, index_table)
    entry_points = find_medoids(points)
    # Also expand through points slightly out of range, since they may connect points in range.
    expand_threshold = (
        np.cos(min(1.25 * np.arccos(threshold), np.pi)) - _FLOAT32_TOLERANCE
    )
    seeds = []
    for chunk in slice_by_size(
        np.full(len(queries), graph.shape[1] * width), PRODUCT_BATCH_SIZE // 8
    ):
        nearest, similarities = greedy_search(
            points, graph, entry_points, queries[chunk], beam
        )
        seeds.append(np.where(similarities >= expand_threshold, nearest, -1))
    seeds = np.hstack(
        [np.vstack(seeds), _filter_edges_by_target(query_table, index_table)]
    )
    match_threshold = threshold - _FLOAT32_TOLERANCE
    return expand_range(
        points, graph, queries, seeds, match_threshold, max(expand_threshold, -1.0)
    )


def _filter_edges_by_target(sources: pa.Table, targets: pa.Table) -> np.ndarray:
    """Return the merged adjacency lists of ``sources``, restricted to rows of ``targets``."""
    target_ids = targets["node"].to_numpy()
    neighbours = sources["neighbours"].combine_chunks()
    sort_order = np.argsort(target_ids)
    dst = lookup_sorted(
        target_ids[sort_order], sort_order, neighbours.flatten().to_numpy(), -1
    )
    src, _ = ragged_indices(neighbours.value_lengths().to_numpy())
    valid_edges = np.flatnonzero(dst >= 0)
    valid_edges = valid_edges[np.argsort(dst[valid_edges])]
    return build_adjacency(len(sources), src[valid_edges], dst[valid_edges])


def _sort_by_hash(table: pa.Table) -> pa.Table:
    """Sort by key hash to get the random order that graph insertion needs, deterministically."""
    return table.take(
        np.argsort(table["key"].combine_chunks().field("high").to_numpy())
    )

"""A self-join of signatures by Hamming distance, with multi-index hashing (Norouzi et al., 2012).

A signature has ``chunks`` chunks of ``chunk_symbols`` 16-bit symbols. By the pigeonhole principle,
two signatures that differ in fewer than ``chunks * (chunk_errors + 1)`` symbols have a chunk with
at most ``chunk_errors`` mismatches. Each chunk is indexed once per combination of that many
positions, with those symbols omitted, so every such pair collides in at least one bucket.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    flatten_bytes,
    ragged_indices,
    hash_rows,
    mix64,
    slice_by_size,
)
from rollbook.llm.components import EDGE_SCHEMA, connected_components
from rollbook.llm.frames import hash_bucket, materialize

SYMBOL_DTYPE = np.dtype("<u2")

# Scores pairs from two outline matrices. Higher is better, and a negative score rejects the pair.
PairFilter = Callable[[np.ndarray, np.ndarray], np.ndarray]

_PROBE_MASK = 0xFFFF
# Sentinel probe id for merged hot buckets, which are compared as a single bucket.
_ANY_PROBE = -1
_BUCKET_KEYS = ["bucket", "probe"]
_ENTRIES_PER_TASK = 500_000
_INDEX_BATCH_SIZE = 1024
_COMPARE_BATCH_SIZE = 8192
_GROUP_ROWS = 16_384


@dataclass(frozen=True)
class ChunkLayout:
    """Signature chunking scheme, which determines the maximum distance with guaranteed recall.

    With the defaults, 47 of 120 symbols may differ. MinHash signatures are within that distance
    99.98% of the time at Jaccard similarity 0.75, and all but one time in a million at 0.8 or more.
    """

    chunks: int = 24
    chunk_symbols: int = 5
    chunk_errors: int = 1

    @property
    def n_symbols(self) -> int:
        """The number of symbols in a signature."""
        return self.chunks * self.chunk_symbols

    @property
    def max_distance(self) -> int:
        """The maximum Hamming distance, in symbols, between matching signatures."""
        return self.chunks * (self.chunk_errors + 1) - 1

    def read(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Decode a binary column into a matrix with one signature per row."""
        return flatten_bytes(column)[0].view(SYMBOL_DTYPE).reshape(-1, self.n_symbols)

    def probes(self) -> np.ndarray:
        """Return the positions that must match for each chunk and combination of mismatches."""
        chunks = np.arange(self.n_symbols).reshape(self.chunks, -1)
        n_matching = self.chunk_symbols - self.chunk_errors
        return np.array(
            [probe for chunk in chunks for probe in combinations(chunk, n_matching)]
        )

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return a bucket id per signature and probe, with the probe id in the low 16 bits."""
        probes = self.probes()
        hashes = mix64(hash_rows(signatures[:, probes].reshape(-1, probes.shape[1])))
        high_bits = hashes.view(np.int64).reshape(-1, len(probes)) & ~_PROBE_MASK
        return high_bits | (np.arange(len(probes)) & _PROBE_MASK)


class HammingIndex:
    """A hash index over a materialized DataFrame, keeping only buckets with multiple rows.

    The input has ``node``, ``signature`` and ``outline`` columns. Outlines are fixed-length binary
    sketches that ``pair_filter`` can use to reject a close pair before its task emits it.
    """

    def __init__(
        self,
        df: DataFrame,
        layout: ChunkLayout,
        pair_filter: PairFilter,
        block_rows: int = 1024,
    ):
        self.rows = df.select("node", "signature", "outline")
        self.layout = layout
        self.screen = pair_filter
        self.block_rows = block_rows

        def build_entries(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _INDEX_BATCH_SIZE):
                    sub_batch = batch.slice(start, _INDEX_BATCH_SIZE)
                    buckets = layout.buckets(layout.read(sub_batch["signature"]))
                    nodes = np.repeat(sub_batch["node"].to_numpy(), buckets.shape[1])
                    yield pa.record_batch({"bucket": buckets.ravel(), "node": nodes})

        # Each signature expands to many index entries, so size partitions by output, not input.
        n_tasks = df.count() * len(layout.probes()) // _ENTRIES_PER_TASK + 1
        signatures = df.select("node", "signature").repartition(n_tasks, "node")
        entries = signatures.mapInArrow(build_entries, "bucket long, node long")
        shared_buckets = materialize(
            entries.groupBy("bucket").count().where("count > 1"), "buckets"
        )
        members = materialize(entries.join(shared_buckets, "bucket"), "members")
        self.members = members.select("bucket", "node")
        # For each node that shares a bucket, the total size of its shared buckets.
        self.crowding = materialize(
            members.groupBy("node").agg(F.sum("count").alias("crowding")), "nodes"
        )

    def nearest_pivots(self) -> DataFrame:
        """Match each node ``b`` to the best pivot ``a`` of its buckets, if any is close enough.

        A bucket's pivot is the member with the largest total bucket size, which tends to be the one
        the others are variants of. This connects near-duplicates with one pair per member.
        """
        layout, pair_filter = self.layout, self.screen

        @F.arrow_udf("double")
        def compute_margin(
            sig_a: pa.Array, sig_b: pa.Array, outline_a: pa.Array, outline_b: pa.Array
        ) -> pa.Array:
            is_close = (layout.read(sig_a) != layout.read(sig_b)).sum(
                axis=1
            ) <= layout.max_distance
            return pa.array(
                np.where(
                    is_close,
                    pair_filter(_to_byte_matrix(outline_a), _to_byte_matrix(outline_b)),
                    -1.0,
                )
            )

        by_bucket = self.members.join(self.crowding, "node").groupBy("bucket")
        pivots = by_bucket.agg(
            F.max_by("node", F.struct("crowding", "node")).alias("a")
        )
        candidates = self.members.join(materialize(pivots, "pivots"), "bucket").where(
            "a != node"
        )
        scored_pairs = (
            candidates.selectExpr("a", "node AS b")
            .distinct()
            .join(self.rows.toDF("a", "of_a", "outline_a"), "a")
            .join(self.rows.toDF("b", "of_b", "outline_b"), "b")
            .withColumn(
                "margin", compute_margin("of_a", "of_b", "outline_a", "outline_b")
            )
        )
        best_pivots = scored_pairs.groupBy("b").agg(
            F.expr("max_by(a, margin) AS a"), F.expr("max(margin) AS top")
        )
        return best_pivots.where("top >= 0").select("a", "b")

    def pairs_across(self, roots: DataFrame, skew_threshold: int = 4096) -> DataFrame:
        """Return all pairs ``a < b`` within the layout's distance that are not already connected.

        ``roots`` maps each non-root ``node`` to its ``root``. Large buckets are split into blocks,
        which are compared pairwise. A bucket's largest component gets its own blocks, which are
        never compared with each other, so the cost of a near-duplicate group is linear in its size.

        Templated texts fill many buckets with the same members. Overlapping buckets with more than
        ``skew_threshold`` pairs are therefore merged, so that their pairs are compared only once.
        """
        layout, pair_filter = self.layout, self.screen
        tiles = materialize(self.tiles(roots, skew_threshold), "tiles")

        def find_pairs(table: pa.Table) -> pa.Table:
            return _find_close_pairs(table, layout, pair_filter)

        n_groups = max(
            tiles.count() // _GROUP_ROWS,
            tiles.sparkSession.sparkContext.defaultParallelism,
        )
        return (
            tiles.join(self.rows, "node")
            .withColumn("group", hash_bucket(n_groups, "tile"))
            .groupBy("group")
            .applyInArrow(find_pairs, EDGE_SCHEMA)
        )

    def tiles(self, roots: DataFrame, skew_threshold: int) -> DataFrame:
        """Return the members of multi-component buckets, with one row per ``tile`` they are in.

        Two rows of a tile are compared if their ``side`` differs.
        """
        with_roots = self.members.join(roots, "node", "left").selectExpr(
            "bucket",
            f"bucket & {_PROBE_MASK} AS probe",
            "node",
            "coalesce(root, node) AS root",
        )
        members, buckets = _merge_hot_buckets(
            materialize(with_roots, "rooted"), skew_threshold
        )
        is_large = F.col("in_all") > self.block_rows
        n_regular_blocks = F.ceil(
            (F.col("in_all") - F.col("in_main")) / self.block_rows
        )
        n_main_blocks = F.when(
            is_large, F.ceil(F.col("in_main") / self.block_rows)
        ).otherwise(0)
        in_main_block = is_large & (F.col("root") == F.col("main"))
        block = F.when(
            in_main_block, n_regular_blocks + hash_bucket(n_main_blocks, "node")
        )
        partner_blocks = F.sequence(
            F.lit(0),
            n_regular_blocks + F.when(in_main_block, 0).otherwise(n_main_blocks) - 1,
        )
        return (
            members.join(buckets, _BUCKET_KEYS)
            .withColumn("block", block.otherwise(hash_bucket(n_regular_blocks, "node")))
            .withColumn("partner", F.explode(partner_blocks))
            .selectExpr(
                "xxhash64(bucket, probe, least(block, partner), greatest(block, partner)) AS tile",
                "if(block = partner, coalesce(~crowd, root), block) AS side",
                "coalesce(~crowd, root) AS settled",
                "probe",
                "root",
                "node",
            )
        )


def _find_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Return multi-component buckets, with their largest component and pair count outside it."""
    buckets = (
        members.groupBy(*_BUCKET_KEYS, "root")
        .count()
        .groupBy(*_BUCKET_KEYS)
        .agg(
            F.max_by("root", "count").alias("main"),
            F.max("count").alias("in_main"),
            F.sum("count").alias("in_all"),
        )
        .withColumn(
            "n_pairs", F.expr("(in_all - in_main) / 2 * (in_all + in_main - 1)")
        )
    )
    return materialize(buckets.where("in_main < in_all"), "mixed")


def _merge_hot_buckets(
    members: DataFrame, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Merge overlapping hot buckets and return the updated members and multi-component buckets.

    Buckets are merged only if that reduces their total pair count. In all other buckets, their
    members are tagged with the merged bucket's id in ``crowd`` to avoid comparing them again.
    """
    buckets = _find_multi_component_buckets(members)
    hot_buckets = buckets.where(F.col("n_pairs") > skew_threshold)
    if hot_buckets.isEmpty():
        return members.withColumn("crowd", F.lit(None).cast("long")), buckets
    edges = materialize(
        members.join(hot_buckets, _BUCKET_KEYS)
        .select("main", "node", "root")
        .distinct(),
        "ties",
    )
    components = connected_components(edges.selectExpr("main AS a", "node AS b"))

    def with_merged_id(df: DataFrame, node_col: str) -> DataFrame:
        joined = df.join(components.toDF(node_col, "crowd"), node_col, "left")
        return materialize(
            joined.withColumn("crowd", F.coalesce("crowd", node_col)), "crowds"
        )

    hot_buckets = with_merged_id(hot_buckets, "main")
    nodes = with_merged_id(edges.select("node", "root").distinct(), "node")
    merged_members = nodes.selectExpr(
        "crowd AS bucket", f"{_ANY_PROBE}L AS probe", "node", "root"
    )
    unmerged_counts = hot_buckets.groupBy(F.col("crowd").alias("bucket")).agg(
        F.sum("n_pairs").alias("n_apart")
    )
    accepted_merges = (
        _find_multi_component_buckets(merged_members)
        .join(unmerged_counts, "bucket")
        .where("n_pairs < n_apart")
    )
    merged_buckets = materialize(accepted_merges, "crowds")
    merged_ids = merged_buckets.selectExpr("bucket AS crowd")
    tagged_members = members.join(
        nodes.join(merged_ids, "crowd").drop("root"), "node", "left"
    )
    unmerged_buckets = buckets.join(
        hot_buckets.join(merged_ids, "crowd"), _BUCKET_KEYS, "anti"
    )
    return (
        tagged_members.unionByName(merged_members, allowMissingColumns=True),
        materialize(
            unmerged_buckets.unionByName(merged_buckets.drop("n_apart")), "mixed"
        ),
    )


def _find_close_pairs(
    table: pa.Table, layout: ChunkLayout, pair_filter: PairFilter
) -> pa.Table:
    """Find close pairs by comparing each row with the rows of its tile that have a higher ``side``.

    To avoid duplicates, a pair that collides in several buckets is emitted only from its merged
    bucket if it has one, and otherwise from the bucket of its first matching probe.
    """
    table = table.sort_by([("tile", "ascending"), ("side", "ascending")])
    tile, side, root, node = (
        table[name].to_numpy() for name in ("tile", "side", "root", "node")
    )
    signatures = layout.read(table["signature"])
    outlines = _to_byte_matrix(table["outline"])
    probes = layout.probes()
    probe = table["probe"].to_numpy()
    skip_key = table["settled"].to_numpy()
    side_ids = np.cumsum(
        np.append(False, (tile[1:] != tile[:-1]) | (side[1:] != side[:-1]))
    )
    first_candidate = np.searchsorted(side_ids, side_ids, "right")
    n_candidates = np.searchsorted(tile, tile, "right") - first_candidate

    pairs = []
    for batch in slice_by_size(n_candidates, _COMPARE_BATCH_SIZE):
        left, offsets = ragged_indices(n_candidates[batch])
        left += batch.start
        right = first_candidate[left] + offsets
        should_compare = (root[left] != root[right]) & (
            skip_key[left] != skip_key[right]
        )
        left = left[should_compare]
        right = right[should_compare]
        mismatches = signatures.take(left, axis=0) != signatures.take(right, axis=0)
        is_close = (
            mismatches.view(np.uint8).sum(axis=1, dtype=np.uint16)
            <= layout.max_distance
        )
        match_idx = np.flatnonzero(is_close)
        match_idx = match_idx[
            pair_filter(outlines[left[match_idx]], outlines[right[match_idx]]) >= 0
        ]
        first_probe = mismatches[match_idx][:, probes].any(axis=2).argmin(axis=1)
        tile_probe = probe[left[match_idx]]
        match_idx = match_idx[
            (tile_probe == (first_probe & _PROBE_MASK)) | (tile_probe == _ANY_PROBE)
        ]
        pairs.append(np.sort([node[left[match_idx]], node[right[match_idx]]], axis=0))
    return pa.table(list(np.hstack(pairs)), names=["a", "b"])


def _to_byte_matrix(outlines: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return flatten_bytes(outlines)[0].reshape(len(outlines), -1)

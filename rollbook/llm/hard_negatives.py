"""Exact hard negative mining for contrastive training, with angular triangle inequality pruning.

Each vector is materialized once with its norm and its angles to a set of reference directions.
Anchors are then compared with these rows in tiles of bounded size: first with rows of the same
label to find positives, then with all rows to find negatives. Within a tile, a row is scored only
if the score bounds derived from its angles overlap a score range that the anchor still needs.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.angular_filter import (
    Located,
    compute_norms_and_angles,
    fit_reference_directions,
)
from rollbook.llm.frames import hash_bucket, materialize, stores_only_its_result
from rollbook.llm.vectors import as_matrix

_HIT_COLUMNS = ("anchor_id", "slot", "vec_id", "score")
# Labels are hashed into this many groups to bound the size of the broadcast tile-count table.
_LABEL_GROUPS = 1024
_SEEDS_PER_POSITIVE = 8

# Maps (shard, anchor, positive scores, eligible indices) to (row indices, scores) for each slot.
_Finder = Callable[
    [Located, Located, list[int], np.ndarray], list[tuple[np.ndarray, np.ndarray]]
]


@stores_only_its_result
def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 5,
    percent_range: tuple[int, int] = (80, 100),
    scale: int = 256,
    n_directions: int = 64,
    sample_values: int = 1 << 18,
    tile_rows: int = 8192,
) -> DataFrame:
    """For each anchor-positive pair, find the top negatives scoring just below the positive.

    ``embeddings`` has ``vec_id``, ``embedding`` and ``label``, and ``is_anchor`` is a predicate on
    its rows. Each element x is quantized to floor(scale * x), and scores are integer dot products.
    An anchor's positives are the top ``n_positives`` other rows with its label. A positive's
    negatives are the top ``n_negatives`` rows with a different label that score within
    ``percent_range`` (inclusive) of the positive's score, so a positive scoring below 0 has none.
    Ties go to the smaller id. The result has ``anchor_id``, ``positive_id``, ``rank`` (one-based),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    The ``n_directions`` reference directions are fitted on a sample of ``sample_values`` vector
    elements. These settings and ``tile_rows`` affect only performance, never the result.

    Rows are dropped if the id, label or vector is null, or if an element is null, non-finite or
    overflows int64 after scaling. Pairs whose score overflows int64 are also dropped. Shorter
    vectors are zero-padded, so an empty one scores 0. Rows are deduplicated by id, keeping the
    smallest label and vector. Other columns are ignored, and empty input produces empty output.
    """
    vectors = materialize(
        _quantize_labelled_embeddings(embeddings, is_anchor, scale), "vectors"
    )
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    sample = (
        vectors.orderBy(F.xxhash64("vec_id"))
        .limit(sample_values // width + 1)
        .toArrow()
    )
    directions = fit_reference_directions(
        as_matrix(sample["vector"], width), n_directions
    )
    corpus = materialize(_with_angles(vectors, directions), "angles")

    def search(
        anchors: DataFrame, same_label: bool, finder: _Finder, k: int
    ) -> DataFrame:
        return _select_top_k(
            _search_tiles(anchors, corpus, same_label, finder, width, tile_rows), k
        )

    anchors = corpus.where("is_anchor").withColumn(
        "scores", F.array().cast("array<long>")
    )
    anchors = materialize(anchors, "anchors")
    positives = materialize(
        search(anchors, True, _make_top_k_finder(n_positives), n_positives), "positives"
    )
    positive_scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("score"), asc=False).alias("scores")
    )
    scored_anchors = materialize(
        anchors.drop("scores").join(positive_scores, "vec_id"), "anchors"
    )
    negatives = search(
        scored_anchors,
        False,
        _make_score_range_finder(percent_range, n_negatives),
        n_negatives,
    )
    positive_slots = positives.selectExpr(
        "anchor_id",
        "rank - 1 AS slot",
        "vec_id AS positive_id",
        "score AS positive_score",
    )
    return negatives.join(positive_slots, ["anchor_id", "slot"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantize_labelled_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    scaled = F.transform(
        F.col("embedding").cast("array<double>"), lambda value: value * scale
    )
    fits_int64 = F.forall(scaled, lambda value: F.abs(value) < 2.0**63)
    row = F.struct(
        F.col("label").cast("string").alias("label"),
        F.transform(scaled, lambda value: F.floor(value)).alias("vector"),
        F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"),
    )
    return (
        embeddings.where(
            F.col("vec_id").isNotNull() & F.col("label").isNotNull() & fits_int64
        )
        .select(F.col("vec_id").cast("long"), row.alias("row"))
        .groupBy("vec_id")
        .agg(F.min("row").alias("row"))
        .select("vec_id", "row.*")
    )


def _with_angles(vectors: DataFrame, directions: np.ndarray) -> DataFrame:
    @F.arrow_udf("norm double, angles array<float>")
    def to_polar(column: pa.Array) -> pa.Array:
        norms, angles = compute_norms_and_angles(
            as_matrix(column, directions.shape[1]), directions
        )
        offsets = np.arange(len(column) + 1, dtype=np.int32) * len(directions)
        angle_lists = pa.ListArray.from_arrays(offsets, angles.ravel())
        return pa.StructArray.from_arrays([norms, angle_lists], ["norm", "angles"])

    return vectors.withColumn("polar", to_polar("vector")).select(
        *vectors.columns, "polar.*"
    )


def _make_top_k_finder(k: int) -> _Finder:
    """Build a top-``k`` finder that first scores a few likely rows to set a pruning threshold."""

    def find(
        shard: Located, anchor: Located, _: list[int], eligible: np.ndarray
    ) -> list[tuple]:
        lower, upper = (bound[eligible] for bound in shard.bounds(anchor))
        seeds = eligible[np.argsort(lower + upper)[-k * _SEEDS_PER_POSITIVE :]]
        _, seed_scores = shard.ranked(anchor, seeds)
        min_score = seed_scores[k - 1] if len(seed_scores) >= k else -np.inf
        indices, scores = shard.ranked(anchor, eligible[upper >= min_score])
        return [(indices[:k], scores[:k])]

    return find


def _make_score_range_finder(percent_range: tuple[int, int], k: int) -> _Finder:
    """Build a finder that returns the top ``k`` rows in each positive's score range."""
    min_pct, max_pct = percent_range

    def find(
        shard: Located,
        anchor: Located,
        positive_scores: list[int],
        eligible: np.ndarray,
    ) -> list:
        ranges = [
            (-(-min_pct * score // 100), max_pct * score // 100)
            for score in positive_scores
        ]
        lower, upper = (bound[eligible] for bound in shard.bounds(anchor))
        overlaps = [
            (upper >= float(low)) & (lower <= float(high)) for low, high in ranges
        ]
        indices, scores = shard.ranked(anchor, eligible[np.any(overlaps, axis=0)])
        in_range = (
            np.flatnonzero((scores >= low) & (scores <= high))[:k]
            for low, high in ranges
        )
        return [(indices[positions], scores[positions]) for positions in in_range]

    return find


def _search_tiles(
    anchors: DataFrame,
    corpus: DataFrame,
    same_label: bool,
    finder: _Finder,
    width: int,
    tile_rows: int,
) -> DataFrame:
    """Run ``finder`` per anchor and tile, over rows with either the same or a different label.

    Each label group is hash-partitioned by id into anchor blocks and corpus shards, so tile sizes
    are not affected by label skew or duplicate vectors.
    """

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = [np.empty((len(_HIT_COLUMNS), 0), np.int64)]
        if len(block) and len(shard):
            hits += _search_tile(
                block, shard.sort_by("vec_id"), same_label, finder, width
            )
        return pa.table(list(np.hstack(hits)), names=_HIT_COLUMNS)

    label_group = hash_bucket(_LABEL_GROUPS if same_label else 1, "label").alias(
        "group"
    )

    def count_partitions(df: DataFrame, partition_col: str) -> DataFrame:
        n_partitions = F.ceil(F.count("*") / tile_rows).cast("int")
        return df.groupBy(label_group).agg(n_partitions.alias(f"n_{partition_col}s"))

    tile_counts = materialize(
        count_partitions(anchors, "block").join(
            count_partitions(corpus, "shard"), "group"
        ),
        "tiles",
    )

    def group_by_tile(df: DataFrame, partition_col: str, replica_col: str):
        return (
            df.select("*", label_group)
            .join(F.broadcast(tile_counts), "group")
            .withColumn(
                partition_col, hash_bucket(F.col(f"n_{partition_col}s"), "vec_id")
            )
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"n_{replica_col}s") - 1)),
            )
            .drop("n_blocks", "n_shards", "is_anchor")
            .groupBy("group", "block", "shard")
        )

    tiles = group_by_tile(anchors, "block", "shard").cogroup(
        group_by_tile(corpus, "shard", "block")
    )
    return tiles.applyInArrow(
        search, ", ".join(f"{name} long" for name in _HIT_COLUMNS)
    )


def _search_tile(
    block: pa.Table, shard: pa.Table, same_label: bool, finder: _Finder, width: int
) -> Iterator[np.ndarray]:
    anchors = Located.of(block, width)
    candidates = Located.of(shard, width)
    unique_labels = pc.unique(block["label"])
    ids = shard["vec_id"].to_numpy()
    anchor_labels, shard_labels = (
        pc.index_in(table["label"], unique_labels).fill_null(-1).to_numpy()
        for table in (block, shard)
    )
    anchor_rows = zip(
        block["vec_id"].to_pylist(), anchor_labels, block["scores"].to_pylist()
    )
    for index, (anchor_id, anchor_label, positive_scores) in enumerate(anchor_rows):
        eligible = np.flatnonzero(
            ((shard_labels == anchor_label) == same_label) & (ids != anchor_id)
        )
        hits_by_slot = finder(candidates, anchors.row(index), positive_scores, eligible)
        for slot, (hit_indices, scores) in enumerate(hits_by_slot):
            yield np.stack(
                np.broadcast_arrays(anchor_id, slot, ids[hit_indices], scores)
            )


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    by_score = Window.partitionBy("anchor_id", "slot").orderBy(
        F.desc("score"), "vec_id"
    )
    return hits.withColumn("rank", F.row_number().over(by_score)).where(
        F.col("rank") <= k
    )

"""MinHash signatures of word shingle sets, and exact Jaccard verification of candidate pairs.

A shingle is a sequence of ``width`` words with ASCII letters lowercased. A text with fewer words
forms a single shingle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    ragged_indices,
    split_batches,
    hash_rows,
    find_run_starts,
    mix64,
    slice_by_size,
)
from rollbook.llm.components import EDGE_SCHEMA
from rollbook.llm.frames import hash_bucket, materialize
from rollbook.llm.hamming_join import SYMBOL_DTYPE
from rollbook.llm.words import word_hashes, factorize_words

_PARITY_BITS = 2048
_BATCH_BYTES = 1 << 18
_LOOKUP_BATCH_SIZE = 1 << 17
# Shorter texts count as this size, which bounds a cell's pair count as well as its bytes.
_MIN_TEXT_BYTES = 2048


def compute_sketches(
    texts: pa.Array, width: int, n_symbols: int
) -> dict[str, pa.Array]:
    """Compute the size, digest, b-bit MinHash signature and parity sketch of each shingle set.

    The parity sketch (``outline``) holds the set size, followed by one bit per hash bucket that is
    set if the bucket contains an odd number of shingles.
    """
    words, n_words = word_hashes(texts)
    padded = np.insert(words, np.repeat(np.cumsum(n_words), width), 0)
    hashes = mix64(hash_rows(sliding_window_view(padded, width)))
    n_positions = np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (
        np.sort(hashes[start : start + count])
        for start, count in zip(
            lengths_to_offsets(n_words + width).tolist(), n_positions.tolist()
        )
    )
    shingle_sets = [shingles[find_run_starts(shingles)] for shingles in sorted_hashes]
    sizes = np.array([len(shingles) for shingles in shingle_sets])

    # Odd multipliers permute 32-bit values. A minimum's low bits are independent of its magnitude.
    multipliers = mix64(np.arange(n_symbols, dtype=np.uint64)).astype(np.uint32) | 1
    shingles = np.concatenate(shingle_sets).astype(np.uint32)
    starts = lengths_to_offsets(sizes)[:-1][sizes > 0]
    signatures = np.zeros((len(texts), n_symbols), SYMBOL_DTYPE)
    min_hashes = [
        np.minimum.reduceat(shingles * multiplier, starts) for multiplier in multipliers
    ]
    signatures[sizes > 0] = np.stack(min_hashes, axis=1).astype(SYMBOL_DTYPE)

    buckets = (np.concatenate(shingle_sets) % np.uint64(_PARITY_BITS)).astype(np.int64)
    sketches = np.zeros((len(texts), 1 + _PARITY_BITS // 64), np.int64)
    flat_indices = np.repeat(np.arange(len(texts)) * sketches.shape[1] + 1, sizes) + (
        buckets >> 6
    )
    np.bitwise_xor.at(sketches.ravel(), flat_indices, 1 << (buckets & 63))
    sketches[:, 0] = sizes
    return {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "signature": to_binary_array(
            signatures.ravel(), np.arange(len(texts) + 1) * n_symbols
        ),
        "outline": to_binary_array(
            sketches.ravel(), np.arange(len(texts) + 1) * sketches.shape[1]
        ),
    }


def similarity_margins(left: np.ndarray, right: np.ndarray, percent: int) -> np.ndarray:
    """Return an upper bound on each pair's Jaccard similarity, in points above ``percent``.

    ``left`` and ``right`` hold the bytes of the parity sketches. A bucket whose parity differs must
    contain a shingle found in only one set, so the bound always holds.
    """
    left = left.view(np.uint64)
    right = right.view(np.uint64)
    size_a = left[:, 0].astype(np.int64)
    size_b = right[:, 0].astype(np.int64)
    hamming_distance = np.bitwise_count(left[:, 1:] ^ right[:, 1:]).sum(
        axis=1, dtype=np.int64
    )
    intersection = np.minimum(
        (size_a + size_b - hamming_distance) // 2, np.minimum(size_a, size_b)
    )
    union = size_a + size_b - intersection
    return (100 * intersection - percent * union) / union


def compute_overlap_sizes(
    texts: pa.Array, width: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return exact shingle intersection and union sizes for pairs of indices into ``texts``."""
    shingles = _encode_shingle_sets(texts, width)
    offsets = np.searchsorted(shingles, np.arange(len(texts) + 1) << 32)
    sizes = np.diff(offsets)
    intersection = np.zeros(len(left), np.int64)
    for chunk in slice_by_size(sizes[left], _LOOKUP_BATCH_SIZE):
        a, b = left[chunk], right[chunk]
        pair, position = ragged_indices(sizes[a])
        probe_keys = shingles[offsets[a][pair] + position] + ((b - a) << 32)[pair]
        is_shared = (
            shingles.take(np.searchsorted(shingles, probe_keys), mode="clip")
            == probe_keys
        )
        intersection[chunk] = np.bincount(pair[is_shared], minlength=len(a))
    return intersection, sizes[left] + sizes[right] - intersection


def _encode_shingle_sets(texts: pa.Array, width: int) -> np.ndarray:
    """Encode all shingle sets as one sorted array of ``text_index << 32 | shingle_id``.

    Shingle ids are built with word ids as digits, so they cannot collide. They are renumbered from
    0 whenever another digit could overflow.
    """
    words, n_words = factorize_words(texts)
    padded = np.insert(words, np.repeat(np.cumsum(n_words), width), 0)
    rows, starts = ragged_indices(np.maximum(n_words - width + 1, n_words > 0))
    starts += lengths_to_offsets(n_words + width)[rows]
    base = int(words.max(initial=0)) + 1
    shingle_ids = np.zeros(len(rows), np.int64)
    for position in range(width):
        if shingle_ids.max(initial=0) >= 2**62 // base:
            shingle_ids = pd.factorize(shingle_ids)[0]
        shingle_ids = shingle_ids * base + padded[position:][starts]
    shingles = np.sort(rows << 32 | pd.factorize(shingle_ids)[0])
    return shingles[find_run_starts(shingles)]


def verify_candidate_pairs(
    pairs: DataFrame,
    texts: DataFrame,
    width: int,
    percent: int,
    cell_bytes: int = 1 << 21,
) -> DataFrame:
    """Return the pairs ``(a, b)`` whose exact Jaccard similarity is at least ``percent``.

    ``texts`` has columns ``node``, ``n_bytes`` and ``text``. Nodes with the same smallest neighbour
    (``hub``) tend to share other neighbours too, so their pairs are verified together, in grid
    cells of about ``cell_bytes`` per side. Each text is shuffled once per cell instead of per pair.
    """
    pairs = materialize(pairs, "pairs")
    size = F.greatest(F.col("n_bytes").cast("long"), F.lit(_MIN_TEXT_BYTES))
    a_sizes, b_sizes = (
        texts.select("node", size).toDF(side, f"{side}_bytes") for side in "ab"
    )
    hubs = (
        pairs.join(a_sizes, "a")
        .groupBy("b")
        .agg(F.min("a").alias("hub"), F.max("a_bytes").alias("a_bytes"))
        .join(b_sizes, "b")
    )
    pairs_with_hub = materialize(pairs.join(hubs, "b"), "pairs")

    def estimate_blocks(side: str) -> Column:
        n_bytes = F.approx_count_distinct(side, 0.2) * F.max(f"{side}_bytes")
        return F.ceil(n_bytes / cell_bytes).alias(f"{side}_blocks")

    block_counts = materialize(
        pairs_with_hub.groupBy("hub").agg(*map(estimate_blocks, "ab")), "cells"
    )
    cell = F.xxhash64(
        "hub", *(hash_bucket(F.col(f"{side}_blocks"), side) for side in "ab")
    )
    cell_nodes = (
        pairs_with_hub.join(block_counts, "hub")
        .select(cell.alias("cell"), F.expr("stack(2, a, null, b, a) AS (node, a)"))
        .groupBy("cell", "node")
        .agg(F.collect_list("a").alias("partners"))
    )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_cell(batches):
            nodes = batch["node"].to_numpy()
            a = batch["partners"].flatten().to_numpy()
            node_order = np.argsort(nodes)
            left = node_order[np.searchsorted(nodes, a, sorter=node_order)]
            right, _ = ragged_indices(batch["partners"].value_lengths().to_numpy())
            intersection, union = compute_overlap_sizes(
                batch["text"], width, left, right
            )
            is_match = (intersection > 0) & (100 * intersection >= percent * union)
            yield pa.record_batch({"a": a[is_match], "b": nodes[right[is_match]]})

    cell_texts = cell_nodes.join(texts.select("node", "text"), "node").repartition(
        "cell"
    )
    return cell_texts.sortWithinPartitions("cell").mapInArrow(
        verify_batches, EDGE_SCHEMA
    )


def _rebatch_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no cell spans two batches. The input must be grouped by ``cell``."""
    pending = []
    for batch in split_batches(batches, _BATCH_BYTES):
        last_cell_start = int(find_run_starts(batch["cell"].to_numpy())[-1])
        if last_cell_start or (pending and pending[0]["cell"][0] != batch["cell"][0]):
            yield pa.concat_batches([*pending, batch[:last_cell_start]])
            pending = []
        pending.append(batch[last_cell_start:])
    if pending:
        yield pa.concat_batches(pending)

"""Exact substring deduplication with sharded suffix arrays.

A *window* is a substring of ``length`` bytes. Its *anchor* is its minimizer: the minimum hash of
its substrings of a fixed shorter length. Equal windows have equal anchors, and adjacent windows
usually share one. Anchors are only used for partitioning: all windows with a repeated anchor are
sent to the same shard, whose suffix array and LCP array identify the duplicates.

To handle skew, the excerpts around a frequent (*hot*) anchor are deduplicated first. If they are
still too large for one shard, they are split into salted partitions. Each partition then hashes its
distinct windows, and an extra pass compares those that occur in multiple partitions.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    distinct,
    sliding_uint64_view,
    flatten_bytes,
    lengths_to_offsets,
    ragged_indices,
    find_run_starts,
    mix64,
)
from rollbook.llm.frames import (
    KEY_SCHEMA,
    nest_input_columns,
    document_key,
    fingerprint,
    hash_bucket,
    materialize,
    stores_only_its_result,
    unnest_input_columns,
    utf8,
)
from rollbook.llm.suffix_array import compute_lcp_array, build_suffix_array

# The windows of the text identified by `key` whose start offsets are in [start, end).
_WINDOW_SCHEMA = f"key {KEY_SCHEMA}, start int, end int"
_RUN_SCHEMA = f"{_WINDOW_SCHEMA}, anchor long, recurs boolean"
_SEGMENT_SIZE = 2048
# With this many segments expected per salted partition of a window, P(only one) is about 1e-26.
_MIN_SHARE = 64
_HASH_BATCH_SIZE = 1 << 15


class ShardLimits(NamedTuple):
    """Limits on how much data one task sorts. They affect performance but not the result."""

    shard_bytes: int = 1 << 18
    # An anchor with more occurrences is hot; a shard takes at most `share_bytes` of its text.
    crowd: int = 128
    share_bytes: int = 1 << 20


def remove_duplicate_substrings(
    docs: DataFrame, length: int = 200, limits: ShardLimits = ShardLimits()
) -> DataFrame:
    """Remove every byte of ``text`` that is part of a duplicated substring of ``length`` bytes.

    Adds ``spans``, the maximal duplicate ranges as UTF-8 offsets ``start`` and ``end``;
    ``kept_bytes``, the remaining bytes; and ``kept_text``, those bytes decoded, dropping characters
    split by a span boundary. All occurrences are removed, including overlapping ones and those
    within a single document. Matches never cross document boundaries.

    Null, empty and short texts have no spans; for null, ``kept_bytes`` is empty and ``kept_text``
    is null. Long texts are not truncated. Duplicate rows count as duplicate text. Ids may be null
    or non-unique. Other columns pass through, columns with an output name are overwritten, and
    empty input gives empty output.
    """
    if length < 1:
        raise ValueError("length must be positive.")
    texts = docs.select(
        document_key().alias("key"),
        F.lit(1).cast("long").alias("copies"),
        utf8("text").alias("text"),
    )
    windows = _repeated_windows(texts, length, limits)
    covered = F.transform("ranges", lambda r: r.withField("end", r["end"] + length - 1))
    duplicates = windows.select("key", covered.alias("covered"))

    text = F.col("row.text")
    has_duplicates = F.col("covered").isNotNull()
    joined_df = nest_input_columns(docs, key=document_key()).join(
        duplicates, "key", "left"
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans,
        "spans array<struct<start: int, end: int>>, kept binary, text string",
    )
    return unnest_input_columns(
        joined_df.withColumn(
            "cut", remove_spans_udf(F.when(has_duplicates, utf8(text)), "covered")
        ),
        {
            "spans": F.col("cut.spans"),
            "kept_bytes": F.when(has_duplicates, F.col("cut.kept")).otherwise(
                utf8(text)
            ),
            "kept_text": F.when(has_duplicates, F.col("cut.text")).otherwise(text),
        },
    )


@stores_only_its_result
def _repeated_windows(texts: DataFrame, length: int, limits: ShardLimits) -> DataFrame:
    """Return sorted ``ranges`` of duplicate windows per ``key``. A text counts ``copies`` times."""

    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_anchor_runs(batch, length // 3 or 1, length)

    excerpts = _build_excerpts(
        texts, texts.mapInArrow(find_runs, _RUN_SCHEMA), length, limits.crowd
    )
    duplicates = _search_shards(excerpts.where("NOT is_crowded"), length, limits)
    hot_excerpts = excerpts.where("is_crowded").withColumn(
        "content", fingerprint("text")
    )
    if not hot_excerpts.isEmpty():
        hot_ranges = _find_hot_anchor_duplicates(
            hot_excerpts, length, limits
        ).withColumnRenamed("key", "content")
        shift_expr = "transform(ranges, r -> struct(r.start + start AS start, r.end + start AS end))"
        duplicates = duplicates.union(
            hot_excerpts.join(hot_ranges, "content").selectExpr("key", shift_expr)
        )
    return _collect_ranges_per_text(duplicates)


def _find_hot_anchor_duplicates(
    hot_excerpts: DataFrame, length: int, limits: ShardLimits
) -> DataFrame:
    """Return the ranges of duplicate windows for each distinct ``content`` of the hot excerpts."""
    by_content = hot_excerpts.groupBy(F.col("content").alias("key"), "home", "text")
    deduped_df = materialize(by_content.agg(F.sum("copies").alias("copies")), "crowds")
    n_partitions = F.ceil(F.sum(F.length("text")) / limits.share_bytes).alias(
        "n_shares"
    )
    excerpt_columns = {
        "start": F.lit(0),
        "end": F.length("text") - length + 1,
        "home": F.xxhash64("home", hash_bucket(F.col("n_shares"), "key")),
    }
    sized_df = deduped_df.join(
        materialize(deduped_df.groupBy("home").agg(n_partitions), "sizes"), "home"
    )
    salted_df = materialize(sized_df.withColumns(excerpt_columns), "shares")
    duplicates = _search_shards(salted_df, length, limits)
    split_df = salted_df.where("n_shares > 1")

    def hash_distinct_windows(partition: pa.Table) -> pa.Table:
        (batch,) = partition.combine_chunks().to_batches()
        runs = pa.Table.from_batches(_find_anchor_runs(batch, length, length))
        return runs.take(distinct(runs["anchor"].to_numpy())[0])

    if not split_df.isEmpty():
        window_hashes = split_df.groupBy("home").applyInArrow(
            hash_distinct_windows, _RUN_SCHEMA
        )
        cross_partition_df = _build_excerpts(
            split_df,
            window_hashes.withColumn("recurs", F.lit(False)),
            length,
            crowd=None,
        )
        duplicates = duplicates.union(
            _search_shards(cross_partition_df, length, limits)
        )
    return materialize(_collect_ranges_per_text(duplicates), "repeats")


def _build_excerpts(
    texts: DataFrame, runs: DataFrame, length: int, crowd: int | None
) -> DataFrame:
    """Extract the text of each run with a repeated anchor and assign its partition key, ``home``.

    An anchor's partition key is derived from one of the text segments it occurs in. The anchors of
    a long passage therefore share a key, and each copy is shuffled as one excerpt. A hot anchor,
    with more than ``crowd`` occurrences, is its own key. If ``crowd`` is None, anchors must hash
    whole windows: all occurrences are then identical, so a frequent anchor can be salted.
    """
    runs = materialize(runs, "runs")
    segment = F.xxhash64("key", F.expr(f"start div {_SEGMENT_SIZE}"))
    if crowd is None:
        # Use a power of two so that adjacent windows tend to land in the same partition.
        salt_bits = F.greatest(
            F.floor(F.log2(F.count_distinct(segment) / _MIN_SHARE)), F.lit(0)
        )
        is_hot = F.lit(False)
        n_partitions = F.pow(2, salt_bits).cast("long")
    else:
        is_hot = F.count("*") > crowd
        n_partitions = F.lit(1)
    anchors = runs.groupBy("anchor").agg(
        (F.bool_or("recurs") | (F.count("*") > 1)).alias("recurs"),
        F.min(segment).alias("origin"),
        is_hot.alias("is_crowded"),
        n_partitions.alias("n_homes"),
    )
    candidate_runs = runs.join(
        materialize(anchors.where("recurs").drop("recurs"), "anchors"), "anchor"
    )
    salted_origin = F.xxhash64("origin", hash_bucket(F.col("n_homes"), segment))
    partition_key = (
        F.when(F.col("is_crowded"), F.col("anchor"))
        .otherwise(salted_origin)
        .alias("home")
    )
    sorted_runs = F.sort_array(
        F.collect_set(F.struct("start", "end", partition_key, "is_crowded"))
    )
    runs_per_text = materialize(
        candidate_runs.groupBy("key").agg(sorted_runs.alias("runs")), "runs"
    )

    def extract_from_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_excerpts(batch, length) for batch in batches)

    schema = (
        f"{_WINDOW_SCHEMA}, copies long, home long, is_crowded boolean, text binary"
    )
    joined_df = texts.select("key", "copies", "text").join(runs_per_text, "key")
    return materialize(joined_df.mapInArrow(extract_from_batches, schema), "excerpts")


def _search_shards(excerpts: DataFrame, length: int, limits: ShardLimits) -> DataFrame:
    """Hash-partition excerpts into shards by ``home`` and find duplicate windows within each."""

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_duplicates_in_shard(shard, length)

    n_bytes = (
        excerpts.agg(F.sum(F.col("end") - F.col("start") + length - 1)).first()[0] or 0
    )
    return (
        excerpts.withColumn(
            "shard", hash_bucket(n_bytes // limits.shard_bytes + 1, "home")
        )
        .select("shard", "key", "start", "copies", "text")
        .groupBy("shard")
        .applyInArrow(search_shard, _WINDOW_SCHEMA)
        .select("key", F.array(F.struct("start", "end")).alias("ranges"))
    )


def _collect_ranges_per_text(duplicates: DataFrame) -> DataFrame:
    """Collect each text's ranges into one row, with roughly one range per duplicated passage."""
    return duplicates.groupBy("key").agg(
        F.sort_array(F.flatten(F.collect_set("ranges"))).alias("ranges")
    )


def _find_anchor_runs(
    batch: pa.RecordBatch, anchor_length: int, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of consecutive windows with the same anchor, split at segment boundaries.

    ``recurs`` flags a run whose anchor occurs twice nearby, as happens when equal windows overlap.
    Such a run may contain duplicates even if no other run has the same anchor.
    """
    data, offsets = flatten_bytes(batch["text"])
    row, segment_index = ragged_indices(-(-np.diff(offsets) // _SEGMENT_SIZE))
    segment_starts = offsets[row] + segment_index * _SEGMENT_SIZE
    chunk_bounds = np.append(
        segment_starts[find_run_starts(segment_starts // _HASH_BATCH_SIZE)], len(data)
    )
    for first, last in zip(
        chunk_bounds, chunk_bounds[1:].clip(max=len(data) - length + 1)
    ):
        if first >= last:
            break
        hashes = _substring_hashes(data[first : last + length - 1], anchor_length)
        anchors = _sliding_minima(hashes, length - anchor_length + 1)
        is_start = np.append(True, anchors[1:] != anchors[:-1])
        is_start[
            segment_starts[slice(*np.searchsorted(segment_starts, [first, last]))]
            - first
        ] = True
        starts = np.flatnonzero(is_start) + first
        row = np.searchsorted(offsets, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], last), offsets[row + 1] - length + 1)
        starts, ends, row = (values[starts < ends] for values in (starts, ends, row))
        run_anchors = anchors[starts - first]
        sorted_hashes = np.sort(hashes[hashes <= anchors.max()])
        local_counts = np.searchsorted(
            sorted_hashes, run_anchors, "right"
        ) - np.searchsorted(sorted_hashes, run_anchors)
        yield pa.record_batch(
            {
                "key": batch["key"].take(row),
                "start": (starts - offsets[row]).astype(np.int32),
                "end": (ends - offsets[row]).astype(np.int32),
                "anchor": run_anchors.view(np.int64),
                "recurs": local_counts > 1,
            }
        )


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Hash every substring of ``length`` bytes using prefix doubling."""
    prefix_len = min(length, 8)
    hashes = sliding_uint64_view(data)[: len(data) - prefix_len + 1] & np.uint64(
        (1 << 8 * prefix_len) - 1
    )
    while prefix_len < length:
        step = min(prefix_len, length - prefix_len)
        hashes = mix64(hashes[:-step] ^ np.uint64(prefix_len)) + hashes[step:]
        prefix_len = prefix_len + step
    return mix64(hashes)


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _extract_excerpts(batch: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Extract the text of each row's ``runs``, merging adjacent non-hot runs with one ``home``."""
    data, offsets = flatten_bytes(batch["text"])
    runs = batch["runs"].flatten()
    row, _ = ragged_indices(batch["runs"].value_lengths().to_numpy())
    start, end, partition_key, is_hot = (
        column.to_numpy(False) for column in runs.flatten()
    )
    is_first = is_hot.copy()
    is_first[:1] = True
    is_first[1:] |= (
        (row[1:] != row[:-1])
        | (start[1:] != end[:-1])
        | (partition_key[1:] != partition_key[:-1])
    )
    row = row[is_first]
    start = start[is_first]
    end = end[np.roll(is_first, -1)]
    bounds = zip(
        (offsets[row] + start).tolist(), (offsets[row] + end + length - 1).tolist()
    )
    return pa.record_batch(
        {
            "key": batch["key"].take(row),
            "start": start,
            "end": end,
            "copies": batch["copies"].take(row),
            "home": partition_key[is_first],
            "is_crowded": is_hot[is_first],
            "text": pa.array(
                (data[first:last].tobytes() for first, last in bounds), pa.binary()
            ),
        }
    )


def _find_duplicates_in_shard(shard: pa.Table, length: int) -> pa.Table:
    """Find the duplicate windows in a shard. Identical excerpts are indexed only once."""
    excerpts = shard["text"].combine_chunks().dictionary_encode()
    excerpt_ids = excerpts.indices.to_numpy()
    data, offsets = flatten_bytes(excerpts.dictionary)
    byte_to_excerpt, _ = ragged_indices(np.diff(offsets))
    is_window = np.arange(len(data)) + length <= offsets[byte_to_excerpt + 1]
    occurrences = (
        np.bincount(excerpt_ids, shard["copies"].to_numpy())[byte_to_excerpt]
        * is_window
    )

    suffix_array = build_suffix_array(data, length)
    group_ids = np.cumsum(compute_lcp_array(data, suffix_array, length) < length)
    is_duplicate = np.empty(len(data), bool)
    is_duplicate[suffix_array] = (
        np.bincount(group_ids, occurrences[suffix_array]) > 1
    )[group_ids]
    is_duplicate &= is_window

    bounds = np.append(find_run_starts(2 * byte_to_excerpt + is_duplicate), len(data))
    starts = bounds[:-1][is_duplicate[bounds[:-1]]]
    ends = bounds[1:][is_duplicate[bounds[:-1]]]
    range_offsets = np.searchsorted(starts, offsets)
    row, position = ragged_indices(np.diff(range_offsets)[excerpt_ids])
    range_indices = range_offsets[excerpt_ids[row]] + position
    shift = shard["start"].to_numpy()[row] - offsets[excerpt_ids[row]]
    return pa.table(
        {
            "key": shard["key"].take(row),
            "start": (starts[range_indices] + shift).astype(np.int32),
            "end": (ends[range_indices] + shift).astype(np.int32),
        }
    )


def _remove_spans(texts: pa.Array, covered: pa.Array) -> pa.Array:
    """Merge each text's sorted byte ranges into spans and remove them from the text."""
    data, offsets = flatten_bytes(texts)
    row, _ = ragged_indices(covered.value_lengths().fill_null(0).to_numpy())
    starts, ends = (
        offsets[row] + column.to_numpy() for column in covered.flatten().flatten()
    )
    ends = np.maximum.accumulate(ends)
    is_first = np.ones(len(row), bool)
    is_first[1:] = (row[1:] != row[:-1]) | (starts[1:] > ends[:-1])
    row, starts, ends = row[is_first], starts[is_first], ends[np.roll(is_first, -1)]
    span_offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts)))

    kept_bytes = [None] * len(texts)
    kept_texts = [None] * len(texts)
    for i in np.unique(row):
        span_slice = slice(span_offsets[i], span_offsets[i + 1])
        gaps = zip(
            [offsets[i], *ends[span_slice]], [*starts[span_slice], offsets[i + 1]]
        )
        parts = [data[start:end].tobytes() for start, end in gaps]
        kept_bytes[i] = b"".join(parts)
        kept_texts[i] = "".join(part.decode(errors="ignore") for part in parts)
    spans = pa.StructArray.from_arrays(
        [(bounds - offsets[row]).astype(np.int32) for bounds in (starts, ends)],
        ["start", "end"],
    )
    columns = {
        "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        "kept": pa.array(kept_bytes, pa.binary()),
        "text": pa.array(kept_texts, pa.string()),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))

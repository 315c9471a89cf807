"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. To fill the remainder, its
documents get exponential sampling keys scaled by quality (Efraimidis and Spirakis, 2006) and are
selected in ascending key order until their cumulative size reaches the target.
"""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import flatten_bytes, slice_by_text_bytes
from rollbook.llm.frames import (
    nest_input_columns,
    materialize,
    unnest_input_columns,
    uniform,
    utf8,
)
from rollbook.llm.words import is_ascii_letter, is_space, find_word_bounds
from rollbook.operators.scaling import numbered

Weights = Mapping[str | None, float] | Sequence[float]

_QUALITY_RANGE = (1e-9, 1e9)
_BATCH_BYTES = 1 << 20


def measure_documents(docs: DataFrame) -> DataFrame:
    """Add ``size``, the word count of ``text``, and ``quality``, a simple prose heuristic.

    Quality is the fraction of bytes that are not ASCII digits, punctuation or control codes. Long
    texts are not truncated. Null and empty texts have size 0 and quality 1. Existing columns with
    the output names are overwritten.
    """

    @F.arrow_udf("size long, quality double")
    def compute_metrics(texts: pa.Array) -> pa.Array:
        sizes = np.empty(len(texts), np.int64)
        qualities = np.empty(len(texts))
        for chunk in slice_by_text_bytes(texts, _BATCH_BYTES):
            data, offsets = flatten_bytes(texts[chunk])
            symbol_positions = np.flatnonzero(
                (data < 0x80) & ~is_ascii_letter(data) & ~is_space(data)
            )
            n_symbols = np.diff(np.searchsorted(symbol_positions, offsets))
            sizes[chunk] = np.diff(
                np.searchsorted(find_word_bounds(data, offsets)[0], offsets)
            )
            qualities[chunk] = 1 - n_symbols / np.diff(offsets).clip(min=1)
        return pa.StructArray.from_arrays([sizes, qualities], ["size", "quality"])

    rows = nest_input_columns(docs, measured=compute_metrics(utf8("text")))
    return unnest_input_columns(
        rows, {name: F.col("measured")[name] for name in ("size", "quality")}
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, the source's ``target`` and each row's number of ``copies`` in the mix.

    ``docs`` must have ``doc_id``, ``source``, ``size`` and ``quality``. ``weights`` is either a
    mapping from source to weight (default 0) or a list assigned round-robin to the sources in code
    point order, nulls last. The budget, ``share`` of the total size, is split among sources by
    weight. Each target is capped at ``max_epochs`` times its source's size, and the excess is
    redistributed. Documents are never split, so a source is within half a document of its target.

    A null source is treated as a separate source. Null size defaults to 0 and null or NaN quality
    to 1; rows with quality 0 or less are sampled last. Random draws depend only on id and seed, so
    sampling is deterministic. Rows with duplicate or null ids share a draw but are counted
    separately. Existing columns with the output names are overwritten and others pass through.
    Empty input produces empty output.
    """
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    quality = F.coalesce(
        F.nanvl(F.col("quality").cast("double"), F.lit(None)), F.lit(1.0)
    )
    sampling_columns = {
        "source": F.col("source").cast("string"),
        "size": F.greatest(F.col("size").cast("long"), F.lit(0)),
        "quality": F.least(F.greatest(quality, min_quality), max_quality),
        "draw": uniform("doc_id", F.lit(seed)),
    }
    rows = materialize(nest_input_columns(docs, **sampling_columns), "mix")
    sources = rows.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("n_buckets"),
        F.exp(F.avg(F.log("quality"))).alias("typical_quality"),
    )
    targets = _with_targets(
        _with_weights(materialize(sources, "sources"), weights), share, max_epochs
    )

    # Only the cutoff bucket, where a source's budget runs out, needs a sort and a running total.
    keyed = _with_sampling_keys(rows, _with_cutoff_buckets(rows, targets))
    sampling_window = Window.partitionBy("source").orderBy("key", "size", "row.doc_id")
    cumulative_size = F.sum("size").over(
        sampling_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    is_cutoff = F.col("bucket") == F.col("last_bucket")
    non_cutoff_rows = keyed.where(~is_cutoff).withColumn(
        "drawn", F.col("bucket") < F.col("last_bucket")
    )
    cutoff_rows = keyed.where(is_cutoff).withColumn(
        "drawn", cumulative_size - F.col("size") / 2 < F.col("room")
    )
    return unnest_input_columns(
        non_cutoff_rows.unionByName(cutoff_rows),
        {
            "source_size": F.col("source_size"),
            "target": F.col("target"),
            "copies": (F.col("epochs") + F.col("drawn").cast("int")).cast("int"),
        },
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, numbering the copies with a zero-based ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    sampled = mixed.where(F.col("copies") > 0)
    return sampled.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(
        map(float, weights.values() if isinstance(weights, Mapping) else weights)
    )
    if not values or not all(0 <= value < float("inf") for value in values):
        raise ValueError(
            "Give at least one weight, and none that is negative or infinite."
        )
    if isinstance(weights, Mapping):
        names = F.array(*(F.array(F.lit(name).cast("string")) for name in weights))
        weight_index = F.array_position(names, F.array("source")) - 1
    else:
        with_sort_keys = sources.withColumns(
            {"corpus": F.lit(True), "unnamed": F.isnull("source")}
        )
        sources = numbered(with_sort_keys, ["corpus"], ["unnamed", "source"])
        weight_index = (F.col("position") - 1) % len(values)
    weight = F.coalesce(F.get(F.lit(values), weight_index.cast("int")), F.lit(0.0))
    return materialize(sources.withColumn("weight", weight), "weights")


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add per-source targets, iteratively redistributing the excess budget of capped sources."""
    size = F.col("source_size")
    weight = F.col("weight")
    words_per_weight, cap = 0.0, size * max_epochs
    while True:
        is_capped = cap < weight * words_per_weight
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            (share * total_size - capped_size) / uncapped_weight
            if uncapped_weight
            else words_per_weight
        )
        if next_words_per_weight <= words_per_weight:
            break
        words_per_weight = next_words_per_weight
    target = F.least(cap.cast("double"), weight * words_per_weight)
    epochs = F.floor(target / F.greatest(size, F.lit(1)))
    return sources.withColumns(
        {"target": target, "epochs": epochs, "rest": target - epochs * size}
    )


def _with_sampling_keys(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Join source statistics and add a sampling ``key`` and a ``bucket`` monotonic in that key."""
    key = -F.log("draw") / F.col("quality")
    bucket = F.floor(-F.expm1(-key * F.col("typical_quality")) * F.col("n_buckets"))
    return _join_on_source(rows, sources).withColumns({"key": key, "bucket": bucket})


def _with_cutoff_buckets(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Add the bucket that exhausts each source's budget and ``room``, the budget left before it."""
    bucket_sizes = (
        _with_sampling_keys(rows, sources)
        .groupBy("source", "rest", "bucket")
        .sum("size")
    )
    size = F.col("sum(size)")
    remaining_budget = F.col("rest") - F.sum(size).over(
        Window.partitionBy("source").orderBy("bucket")
    )
    cutoffs = (
        bucket_sizes.withColumn("left", remaining_budget)
        .where(F.col("left") <= 0)
        .groupBy("source")
        .agg(
            F.min("bucket").alias("last_bucket"),
            F.min_by(F.col("left") + size, "bucket").alias("room"),
        )
    )
    return materialize(_join_on_source(sources, cutoffs), "budgets")


def _join_on_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    renamed = sources.withColumnRenamed("source", "matched")
    return rows.join(renamed, F.col("source").eqNullSafe(F.col("matched"))).drop(
        "matched"
    )

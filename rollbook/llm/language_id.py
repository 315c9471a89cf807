"""Language identification by selecting the character model with the lowest cross-entropy."""

import json
from dataclasses import dataclass, field, replace
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import lengths_to_offsets, slice_by_text_bytes
from rollbook.llm.frames import (
    nest_input_columns,
    materialize,
    unnest_input_columns,
    uniform,
    utf8,
)
from rollbook.llm.kneser_ney import Level, estimate, extract_char_ngrams, probabilities
from rollbook.operators.scaling import broadcast_if_small

UNDETERMINED = "und"

_LEVEL_SCHEMA = "lang string, length long, " + ", ".join(
    f"{name} binary" for name in Level._fields
)
_LEVEL_TYPES = (np.uint64, np.float64, np.uint64, np.float64)
_BATCH_BYTES = 1 << 19
_CALIBRATE_EVERY = 5
_MODEL_BATCH_SIZE = 8
# Per-row overhead added to the text size, so the byte budget also bounds the sample's row count.
_ROW_BYTES = 64
# Cross-entropy is noisier for shorter texts; at this length its variance has doubled.
_SHORT_TEXT_LENGTH = 50


@dataclass(frozen=True)
class LanguageIdentifier:
    """Per-language models with their baseline bits per character and a rejection tolerance."""

    languages: list[str]
    models: Broadcast
    order: int
    usual_bits: dict[str, float] = field(default_factory=dict)
    tolerance: float = float("inf")

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score``, ``cross_entropy`` and ``rejected`` using the full ``text``.

        Predicts the language with the fewest bits per character, breaking ties by name. ``score``
        is the confidence relative to the other languages, from 0 to 1. A text is rejected if its
        cross-entropy exceeds that language's calibration baseline by more than the tolerance.

        Text that is null or has no letters is labelled ``und`` with score 0 and rejected. If no
        language was trained, all other texts are also ``und`` but are not rejected. Duplicate rows
        get identical results. Other columns pass through unchanged, except that those sharing a
        name with an output column are overwritten. Empty input returns no rows.
        """
        scored = nest_input_columns(docs, best=self._best_fit(utf8("text")))
        baseline_bits = F.try_element_at(_literal_map(self.usual_bits), "best.lang")
        is_outlier = F.coalesce(
            _excess_bits_ratio(baseline_bits) > self.tolerance, F.lit(False)
        )
        output_columns = {
            "lang_pred": F.coalesce("best.lang", F.lit(UNDETERMINED)),
            "score": F.col("best.score"),
            "cross_entropy": F.col("best.bits"),
            "rejected": (F.col("best.length") == 0) | is_outlier,
        }
        return unnest_input_columns(scored, output_columns)

    def _best_fit(self, text: Column) -> Column:
        languages = self.languages
        models_bc = self.models
        order = self.order

        @F.arrow_udf("lang string, score double, bits double, length long")
        def find_best_fit(texts: pa.Array) -> pa.Array:
            models = [[Level(*level) for level in model] for model in models_bc.value]
            best_idx, lengths = np.zeros((2, len(texts)), np.int64)
            best_bits = np.full(len(texts), np.inf)
            normalizer = np.ones(len(texts))
            for chunk in slice_by_text_bytes(texts, _BATCH_BYTES):
                ngrams, inverse_idx, lengths[chunk] = extract_char_ngrams(
                    _decode_texts(texts[chunk]), order
                )
                nonempty = np.flatnonzero(lengths[chunk])
                rows = chunk.start + nonempty
                starts = lengths_to_offsets(lengths[chunk])[nonempty]
                # Characters are highly correlated, so scale the evidence by sqrt(length).
                effective_lengths = np.sqrt(lengths[rows])
                prob_batches = (
                    probabilities(batch, ngrams)
                    for batch in batched(models, _MODEL_BATCH_SIZE)
                )
                for model_idx, probs in enumerate(chain.from_iterable(prob_batches)):
                    bits = (
                        np.add.reduceat(np.log2(probs).take(inverse_idx), starts)
                        / -lengths[rows]
                    )
                    min_bits = np.minimum(bits, best_bits[rows])
                    normalizer[rows] *= np.exp2(
                        (min_bits - best_bits[rows]) * effective_lengths
                    )
                    normalizer[rows] += np.exp2((min_bits - bits) * effective_lengths)
                    best_idx[rows[bits < best_bits[rows]]], best_bits[rows] = (
                        model_idx,
                        min_bits,
                    )
            is_unknown = np.isinf(best_bits)
            columns = {
                "lang": pa.array(languages, pa.string()).take(
                    pa.array(best_idx, mask=is_unknown)
                ),
                "score": np.where(is_unknown, 0.0, 1 / normalizer),
                "bits": pa.array(best_bits, mask=is_unknown),
                "length": lengths,
            }
            return pa.StructArray.from_arrays(list(columns.values()), list(columns))

        # Mark as nondeterministic so Spark does not run the UDF twice when filtering on its result.
        return find_best_fit.asNondeterministic()(text)


def fit_language_identifier(
    labelled: DataFrame,
    order: int = 4,
    sample_bytes: int = 8 << 20,
    reject_rate: float = 0.001,
    min_tolerance: float = 0.5,
    min_calibration: int = 500,
) -> LanguageIdentifier:
    """Train an identifier on ``text`` and ``lang``, ignoring rows with no label or no letters.

    The ``sample_bytes`` budget is split equally across languages; each may exceed its share by one
    text. This bounds the size of the broadcast models. Texts are sampled by hash, deduplicated and
    never truncated. Every fifth is held out to calibrate rejection: the tolerance is the
    ``1 - reject_rate`` quantile of their relative excess over the language's median cross-entropy.
    With fewer than ``min_calibration`` held-out texts, it is at least ``min_tolerance``. A language
    with too few texts to hold one out rejects nothing.
    """
    sample = _sample_per_language(labelled, sample_bytes)

    def fit_model(group: pa.Table) -> pa.Table:
        levels = estimate(_decode_texts(group["text"]), order)
        columns = {
            "lang": [group["lang"][0].as_py()] * order,
            "length": list(range(1, order + 1)),
        }
        for name, arrays in zip(Level._fields, zip(*levels)):
            columns[name] = [array.tobytes() for array in arrays]
        return pa.table(columns)

    model_levels = (
        sample.where(~F.col("set_aside"))
        .groupBy("lang")
        .applyInArrow(fit_model, _LEVEL_SCHEMA)
    )
    models = {}
    for lang, _, *arrays in sorted(model_levels.collect()):
        models.setdefault(lang, []).append(
            tuple(map(np.frombuffer, arrays, _LEVEL_TYPES))
        )
    models_bc = labelled.sparkSession.sparkContext.broadcast(list(models.values()))
    identifier = LanguageIdentifier(list(models), models_bc, order)

    predictions = sample.where("set_aside").select(
        identifier._best_fit(F.col("text")).alias("best")
    )
    baseline_bits = F.median("best.bits").over(Window.partitionBy("best.lang"))
    calibration = predictions.select(
        "best.lang", baseline_bits, _excess_bits_ratio(baseline_bits)
    ).collect()
    threshold = np.quantile([row[2] for row in calibration] or [0.0], 1 - reject_rate)
    return replace(
        identifier,
        usual_bits={lang: bits for lang, bits, _ in calibration},
        tolerance=max(
            float(threshold),
            min_tolerance if len(calibration) < min_calibration else 0.0,
        ),
    )


def _sample_per_language(labelled: DataFrame, sample_bytes: int) -> DataFrame:
    """Sample each language's distinct texts in hash order until its byte budget is reached."""
    valid_docs = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    texts = valid_docs.select(F.col("lang").cast("string"), utf8("text").alias("text"))
    row_bytes = F.length("text") + _ROW_BYTES
    text_hash = uniform("text")
    totals = texts.groupBy("lang").agg(
        F.sum(row_bytes).alias("total"), F.min(text_hash).alias("lowest")
    )
    lang_stats = broadcast_if_small(totals)

    # Prefilter by hash to about twice the budget to avoid sorting all of a language's texts.
    budget = sample_bytes / max(lang_stats.count(), 1)
    is_candidate = text_hash <= F.col("lowest") + 2 * budget / F.col("total")
    candidates = (
        texts.join(lang_stats, "lang")
        .where(is_candidate)
        .select(*texts.columns)
        .distinct()
    )
    window = Window.partitionBy("lang").orderBy(text_hash)
    flags = {
        "is_wanted": F.sum(row_bytes).over(window) - row_bytes < budget,
        "set_aside": F.row_number().over(window) % _CALIBRATE_EVERY == 0,
    }
    return materialize(
        candidates.withColumns(flags).where("is_wanted"), "language-sample"
    )


def _excess_bits_ratio(baseline_bits: Column) -> Column:
    """Return the relative excess cross-entropy over the baseline, scaled down for short texts."""
    length = F.col("best.length")
    return (F.col("best.bits") / baseline_bits - 1) * F.sqrt(
        length / (length + _SHORT_TEXT_LENGTH)
    )


def _literal_map(values: dict[str, float]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "map<string, double>")


def _decode_texts(texts: pa.Array | pa.ChunkedArray) -> list[str]:
    return [text.decode(errors="replace") for text in texts.to_pylist()]

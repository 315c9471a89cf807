"""Word-level Katz back-off language model with tables partitioned across the cluster.

For an observed n-gram ``hw``, ``P(w | h)`` is its discounted count divided by the total count of
``h``. Otherwise it is ``P(w | h')``, with ``h'`` one word shorter, times the back-off weight of
``h``: the mass left over from discounting in ``h``, divided by the mass ``h'`` assigns to words
never observed after ``h``. Each context therefore sums to exactly 1 over the vocabulary and the
unknown word, which receives the leftover unigram mass. No n-gram is pruned.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import lengths_to_offsets
from rollbook.llm.count_tables import Arrays, CountTable, Lookup, map_blocks, sum_by_key
from rollbook.llm.vocabulary import Corpus, TokenBlock

_SCORE_SCHEMA = "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"


class Discounting(NamedTuple):
    """Model parameters stored outside the tables; their size is independent of the corpus."""

    n_tokens: int
    n_words: int
    unknown_count: float
    word_total: float
    # Per n-gram length, the amount subtracted from counts of 0, 1, 2, etc. The last entry is 0.
    deductions: tuple[np.ndarray, ...]

    def discounted(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Return the discounted counts for n-grams of the given length."""
        return counts - self.deductions[length - 1].take(counts, mode="clip")

    def probabilities(self, lookup_values: Sequence[np.ndarray]) -> np.ndarray:
        """Compute ``P(w | h)`` from the results of :meth:`KatzModel.lookups`, recursing on ``h``."""
        counts = lookup_values[-1][:, 0].astype(np.int64)
        discounted_counts = self.discounted(len(lookup_values) // 2 + 1, counts)
        if len(lookup_values) == 1:
            return (
                np.where(counts > 0, discounted_counts, self.unknown_count)
                / self.word_total
            )
        totals, weights = lookup_values[-2].T
        backoff_probs = np.where(totals > 0, weights, 1.0) * self.probabilities(
            lookup_values[:-2]
        )
        return np.where(
            counts > 0, discounted_counts / totals.clip(min=1), backoff_probs
        )


@dataclass(frozen=True)
class KatzModel:
    """N-gram counts for each length, with the total count and back-off weight of each context."""

    vocabulary: CountTable
    counts: tuple[CountTable, ...]
    contexts: tuple[CountTable, ...]
    discounting: Discounting

    def lookups(self, get_ngrams: Callable[[Arrays], np.ndarray]) -> list[Lookup]:
        """Return the count and context lookups needed to score n-grams, lowest order first."""

        def build_lookup(table: CountTable, key_slice: slice) -> Lookup:
            return Lookup(table, lambda arrays: get_ngrams(arrays)[:, key_slice])

        lookups = [build_lookup(self.counts[0], slice(-1, None))]
        for length, (contexts, counts) in enumerate(
            zip(self.contexts, self.counts[1:]), start=2
        ):
            lookups += [
                build_lookup(contexts, slice(-length, -1)),
                build_lookup(counts, slice(-length, None)),
            ]
        return lookups

    def score(self, corpus: Corpus, smoothing: float = 0.1) -> DataFrame:
        """Score each document in a corpus encoded with this model's vocabulary.

        ``score`` is the log10 probability of all the document's tokens, and ``base_score`` is the
        unigram baseline with additive ``smoothing``. ``n_known`` of its ``n_tokens`` were seen in
        training, and ``held_out`` is true if the document was not marked for training.

        Null or empty text has only an end token, and long text is not truncated. Ids may be null,
        duplicate rows are counted and scored separately, and empty input returns no rows. Without
        training text, every token is unknown with probability 1, so both scores are 0.
        """
        if corpus.vocabulary is not self.vocabulary:
            raise ValueError("Encode the corpus with the model's vocabulary.")
        order = len(self.counts)
        discounting = self.discounting
        smoothed_total = discounting.n_tokens + smoothing * (discounting.n_words + 1)

        def score_block(_: int, arrays: Arrays, *lookup_values: np.ndarray) -> pa.Table:
            block = TokenBlock(*arrays)
            counts = lookup_values[0][:, 0]
            starts = lengths_to_offsets(block.lengths)[:-1]
            unigram_log_probs = np.log10((counts + smoothing) / smoothed_total)
            return pa.table(
                {
                    "doc_id": pa.array(block.doc_ids, mask=block.lacks_id),
                    "held_out": ~block.is_training,
                    "n_tokens": block.lengths,
                    "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
                    "base_score": np.add.reduceat(unigram_log_probs, starts),
                    "score": np.add.reduceat(
                        np.log10(discounting.probabilities(lookup_values)), starts
                    ),
                }
            )

        lookups = self.lookups(lambda arrays: TokenBlock(*arrays).grams(order))
        return map_blocks(
            corpus.blocks, lookups, score_block, _SCORE_SCHEMA, corpus.routing
        )


def fit_katz(corpus: Corpus, order: int = 2, max_discounted: int = 5) -> KatzModel:
    """Fit a Katz model on all n-grams of up to ``order`` tokens in the training documents.

    Counts above ``max_discounted`` are not discounted. If a context has no leftover mass as a
    result, its total is incremented by one so that no text has probability 0.
    """
    unigrams = _count_grams(corpus, 1)
    frequencies, n_tokens = _count_frequencies(unigrams, max_discounted)
    deductions = good_turing_deductions(frequencies)
    leftover = float(deductions @ frequencies[:-1])
    discounting = Discounting(
        n_tokens,
        int(frequencies.sum()),
        leftover or 1.0,
        n_tokens + (not leftover),
        (deductions,),
    )
    model = KatzModel(corpus.vocabulary, (unigrams,), (), discounting)
    for length in range(2, order + 1):
        ngrams = _count_grams(corpus, length)
        deductions = good_turing_deductions(
            _count_frequencies(ngrams, max_discounted)[0]
        )
        discounting = discounting._replace(
            deductions=(*discounting.deductions, deductions)
        )
        model = replace(
            model,
            counts=(*model.counts, ngrams),
            contexts=(
                *model.contexts,
                _compute_backoff_weights(model, ngrams, deductions),
            ),
            discounting=discounting,
        )
    return model


def good_turing_deductions(frequencies: np.ndarray) -> np.ndarray:
    """Return the amount that Katz discounting subtracts from each count from 0 to k + 1.

    ``frequencies`` holds the number of n-grams occurring 0 to k + 1 times, then an overflow bin.
    Falls back to subtracting 0.5 where these are too irregular to give a discount between 0 and 1.
    """
    cutoff = len(frequencies) - 3
    counts = np.arange(1, cutoff + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (cutoff + 1) * frequencies[cutoff + 1] / frequencies[1]
        ratios = (counts + 1) * frequencies[counts + 1] / (counts * frequencies[counts])
        discounts = (ratios - correction) / (1 - correction)
    is_valid = (discounts > 0) & (discounts < 1) & (correction < 1)
    return np.pad(np.where(is_valid, counts * (1 - discounts), 0.5), 1)


def _count_grams(corpus: Corpus, length: int) -> CountTable:
    def emit_occurrences(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        ngrams = TokenBlock(*arrays).training_grams(length)
        return ngrams, np.ones((len(ngrams), 1))

    # The id dtype is sized for the total number of tokens, so no count can overflow it.
    id_type = corpus.vocabulary.value_type.base
    ngram_type = np.dtype((id_type, (length,)))
    count_type = np.dtype((id_type, (1,)))
    return sum_by_key(
        corpus.blocks,
        emit_occurrences,
        ngram_type,
        count_type,
        corpus.routing,
        lambda _, counts: counts,
        count_type,
    )


def _count_frequencies(
    table: CountTable, max_discounted: int
) -> tuple[np.ndarray, int]:
    """Return the count histogram for :func:`good_turing_deductions` and the sum of all counts."""
    max_bin = max_discounted + 2

    def summarize_shard(_: int, arrays: Arrays) -> pa.Table:
        counts = arrays[1][:, 0].astype(np.int64)
        frequencies = np.bincount(counts.clip(max=max_bin), minlength=max_bin + 1)
        return pa.table({"figures": [[*frequencies, counts.sum()]]})

    summaries = map_blocks(
        table.shards, (), summarize_shard, "figures array<long>", table.routing
    )
    sums = summaries.agg(
        *(F.sum(F.col("figures")[i]) for i in range(max_bin + 2))
    ).first()
    *frequencies, total = (value or 0 for value in sums)
    return np.array(frequencies), total


def _compute_backoff_weights(
    lower_order_model: KatzModel, ngrams: CountTable, deductions: np.ndarray
) -> CountTable:
    """Compute the total count and back-off weight of each context in ``ngrams``."""
    discounting = lower_order_model.discounting

    def emit_context_stats(
        arrays: Arrays, *lookup_values: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        keys = arrays[0]
        counts = arrays[1][:, 0].astype(np.int64)
        leftover = deductions.take(counts, mode="clip")
        return (
            keys[:, :-1],
            np.stack([counts, leftover, discounting.probabilities(lookup_values)]).T,
        )

    def normalize(_: int, sums: np.ndarray) -> np.ndarray:
        totals, leftover, seen_mass = sums.T
        totals = totals + (leftover == 0)
        leftover = leftover + (leftover == 0)
        unseen_mass = (1 - seen_mass).clip(min=np.finfo(float).eps)
        return np.stack([totals, leftover / totals / unseen_mass], axis=1)

    return sum_by_key(
        ngrams.shards,
        emit_context_stats,
        np.dtype((ngrams.key_type.base, (len(lower_order_model.counts),))),
        np.dtype((float, (3,))),
        ngrams.routing,
        normalize,
        np.dtype((float, (2,))),
        lower_order_model.lookups(lambda arrays: arrays[0][:, 1:]),
    )

"""Interpolated Kneser-Ney character models, stored as sorted arrays of n-gram hashes."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import distinct, lookup_sorted, lengths_to_offsets, hash_rows

# Approximate number of Unicode letters; unigrams back off to a uniform distribution over them.
_ALPHABET_SIZE = 1 << 17
_DISCOUNT_RANGE = (0.1, 0.9)


class Level(NamedTuple):
    """Discounted probabilities and context back-off weights for n-grams of one length."""

    grams: np.ndarray
    probabilities: np.ndarray
    contexts: np.ndarray
    backoff_weights: np.ndarray


def extract_char_ngrams(
    texts: Sequence[str], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, each occurrence's index into them, and occurrences per text.

    Letters are lowercased, and each run of other characters collapses to one word boundary. Text
    without letters has no n-grams.
    """
    padding = " " * order
    code_points = np.frombuffer(
        "".join(f"{padding}{text} " for text in texts).encode("utf-32-le"), "<u4"
    )
    counts = np.bincount(code_points)
    lowercase_table = np.zeros(len(counts), np.uint32)
    for letter in filter(str.isalpha, map(chr, np.flatnonzero(counts))):
        lowercase_table[ord(letter)] = ord(letter.lower()[0])
    symbols = lowercase_table.take(code_points)

    offsets = lengths_to_offsets([len(text) + order + 1 for text in texts])
    is_target = np.append(False, (symbols[1:] | symbols[:-1]) != 0)
    keep_mask = is_target.copy()
    keep_mask[offsets[:-1, None] + np.arange(order)] = True
    windows = sliding_window_view(symbols[keep_mask], order)
    target_idx = np.flatnonzero(is_target[keep_mask][order - 1 :])
    unique_idx, inverse_idx = distinct(hash_rows(windows)[target_idx])
    lengths = np.add.reduceat(is_target, offsets[:-1], dtype=np.int64)
    return windows[target_idx[unique_idx]], inverse_idx, lengths


def estimate(texts: Sequence[str], order: int) -> list[Level]:
    """Fit a model and return one level per n-gram length, starting with unigrams.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    characters that precede each n-gram.
    """
    ngrams, inverse_idx, _ = extract_char_ngrams(texts, order)
    levels = []
    for _ in range(order):
        counts = np.bincount(inverse_idx)
        n_singletons = np.sum(counts == 1)
        n_doubletons = np.sum(counts == 2)
        discount = np.clip(
            n_singletons / max(n_singletons + 2 * n_doubletons, 1), *_DISCOUNT_RANGE
        )
        contexts = hash_rows(ngrams[:, :-1])
        unique_idx, context_idx = distinct(contexts)
        totals = np.bincount(context_idx, counts)
        probs = (counts - discount) / totals[context_idx]
        weights = discount * np.bincount(context_idx) / totals
        levels.append(Level(hash_rows(ngrams), probs, contexts[unique_idx], weights))

        unique_idx, inverse_idx = distinct(hash_rows(ngrams[:, 1:]))
        ngrams = ngrams[unique_idx, 1:]
    return levels[::-1]


def probabilities(models: Sequence[Sequence[Level]], ngrams: np.ndarray) -> np.ndarray:
    """Return the probability of each n-gram's last character given its context, for each model."""
    result = np.full((len(models), len(ngrams)), 1 / _ALPHABET_SIZE)
    for length, levels in enumerate(zip(*models), start=1):
        hashes = hash_rows(ngrams[:, -length:])
        unique_idx, inverse_idx = distinct(hashes)
        contexts = hash_rows(ngrams[unique_idx, -length:-1])
        for probs, level in zip(result, levels):
            probs *= lookup_sorted(
                level.contexts, level.backoff_weights, contexts, 1.0
            )[inverse_idx]
            probs += lookup_sorted(
                level.grams, level.probabilities, hashes[unique_idx], 0.0
            )[inverse_idx]
    return result

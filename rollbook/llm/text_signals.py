"""Vectorized, language-agnostic signals that describe the structure of a text."""

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import flatten_bytes, hash_rows, find_run_starts, mix64
from rollbook.llm.words import is_ascii_letter, hash_byte_ranges, find_word_bounds

# Byte classes whose ratio in a text is a signal. Lowercase letters, spaces and the rest have none.
_BYTE_KINDS = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "digits": b"0123456789",
    "line_breaks": b"\n",
    "full_stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "brackets": b"()[]{}<>",
    "symbols": b"#$%&*+=@\\^_`|~/",
}
SIGNALS = (
    *_BYTE_KINDS,
    "log_words",
    "log_word_length",
    "log_line_words",
    "log_sentence_words",
    "short_words",
    "long_words",
    "unlettered_words",
    "commonest_word",
    "repeated_words",
    "repeated_pairs",
    "repeated_phrases",
    "unfinished_lines",
)

_BYTE_TO_KIND = np.full(256, len(_BYTE_KINDS), np.uint8)
for _kind, _members in enumerate(_BYTE_KINDS.values()):
    _BYTE_TO_KIND[list(_members)] = _kind
_SENTENCE_ENDS = list(b'.!?"')
_PHRASE_WORDS = 5


def compute_text_signals(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``SIGNALS`` over each full text: ratios in [0, 1] and log-scaled sizes."""
    data, offsets = flatten_bytes(texts)
    starts, ends = find_word_bounds(data, offsets)
    n_words = np.diff(np.searchsorted(starts, offsets))
    word_to_text = np.repeat(np.arange(len(texts)), n_words)
    lengths = ends - starts

    def sum_per_text(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(word_to_text, word_values, len(texts))

    def divide_by_word_count(totals: np.ndarray) -> np.ndarray:
        return totals / n_words.clip(min=1)

    ends_line = np.zeros(len(starts) + 1, bool)
    line_breaks = np.append(np.flatnonzero(data == ord("\n")), offsets)
    ends_line[np.searchsorted(ends, line_breaks, "right")] = True
    ends_line = ends_line[1:]
    ends_sentence = np.isin(data[ends - 1], _SENTENCE_ENDS)
    n_lines = sum_per_text(ends_line).clip(min=1)

    words = hash_byte_ranges(data, starts, ends)
    n_repeats, max_repeats = _count_repeated_ngrams(words, word_to_text, len(texts), 1)
    signals = [
        np.log1p(n_words),
        np.log1p(divide_by_word_count(sum_per_text(lengths))),
        np.log1p(n_words / n_lines),
        np.log1p(n_words / (sum_per_text(ends_sentence) + 1)),
        divide_by_word_count(sum_per_text(lengths <= 3)),
        divide_by_word_count(sum_per_text(lengths >= 20)),
        divide_by_word_count(
            sum_per_text(~is_ascii_letter(data[starts]) & (data[starts] < 0x80))
        ),
        divide_by_word_count(max_repeats),
        divide_by_word_count(n_repeats),
        divide_by_word_count(
            _count_repeated_ngrams(words, word_to_text, len(texts), 2)[0]
        ),
        divide_by_word_count(
            _count_repeated_ngrams(words, word_to_text, len(texts), _PHRASE_WORDS)[0]
        ),
        sum_per_text(ends_line & ~ends_sentence) / n_lines,
    ]
    return np.column_stack([_byte_kind_ratios(data, offsets), *signals])


def _byte_kind_ratios(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    kinds = np.frombuffer(data.tobytes().translate(_BYTE_TO_KIND.tobytes()), np.uint8)
    counts = [
        np.diff(np.searchsorted(np.flatnonzero(kinds == kind), offsets))
        for kind in range(len(_BYTE_KINDS))
    ]
    return np.column_stack(counts) / np.diff(offsets).clip(min=1)[:, None]


def _count_repeated_ngrams(
    words: np.ndarray, word_to_text: np.ndarray, n_texts: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count repeats of ``width``-word n-grams per text, in total and for the most frequent one."""
    max_repeats = np.zeros(n_texts, np.int64)
    if len(words) < width:
        return max_repeats, max_repeats
    ngram_to_text = word_to_text[: len(word_to_text) - width + 1]
    hashes = mix64(hash_rows(sliding_window_view(words, width)))
    # Pack the text index into the high bits so that one sort groups by both text and hash.
    shift = np.uint64(n_texts.bit_length())
    keys = (ngram_to_text.astype(np.uint64) << (np.uint64(64) - shift)) | (
        hashes >> shift
    )
    keys = np.sort(keys[ngram_to_text == word_to_text[width - 1 :]])
    starts = find_run_starts(keys)
    text_indices = (keys[starts] >> (np.uint64(64) - shift)).astype(np.int64)
    n_repeats = np.diff(starts, append=len(keys)) - 1
    np.maximum.at(max_repeats, text_indices, n_repeats)
    return np.bincount(text_indices, n_repeats, n_texts), max_repeats

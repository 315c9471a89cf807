"""Vectorized word tokenization. A word is a run of bytes other than space and 0x09 to 0x0D."""

import numpy as np
import pyarrow as pa
import xxhash

from rollbook.llm.arrays import (
    to_binary_array,
    sliding_uint64_view,
    flatten_bytes,
    lengths_to_offsets,
    mix64,
)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes that separate words."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_ascii_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes in A-Z or a-z."""
    lowercased = data | 0x20
    return (lowercased >= ord("a")) & (lowercased <= ord("z"))


def find_word_bounds(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end byte offsets of each word in the concatenated texts."""
    is_word_byte = np.concatenate([[False], ~is_space(data), [False]])
    is_boundary = is_word_byte[1:] != is_word_byte[:-1]
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary & is_word_byte[1:]), np.flatnonzero(
        is_boundary & is_word_byte[:-1]
    )


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each ASCII-lowercased word, and the word count of each text."""
    data, starts, ends, n_words = _split_lowercase_words(texts)
    return hash_byte_ranges(data, starts, ends), n_words


def factorize_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`word_hashes`, but return collision-free 1-based ids valid only for this call."""
    data, starts, ends, n_words = _split_lowercase_words(texts)
    words = to_binary_array(data[~is_space(data)], lengths_to_offsets(ends - starts))
    return words.dictionary_encode().indices.to_numpy() + 1, n_words


def _split_lowercase_words(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    data = data | (is_ascii_letter(data).view(np.uint8) * np.uint8(0x20))
    starts, ends = find_word_bounds(data, offsets)
    return data, starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return a 64-bit hash of each byte range. Short ranges, the common case, are vectorized."""
    lengths = ends - starts
    windows = sliding_uint64_view(data)
    head = windows[starts] & _LOW_BYTE_MASKS[lengths.clip(max=8)]
    tail = windows[starts + 8] & _LOW_BYTE_MASKS[(lengths - 8).clip(0, 7)]
    hashes = mix64(mix64(head) + (tail << np.uint64(8)) + lengths.astype(np.uint64))

    long_indices = np.flatnonzero(lengths > 15)
    raw_bytes = data.tobytes()
    hashes[long_indices] = [
        xxhash.xxh3_64_intdigest(raw_bytes[start:end])
        for start, end in zip(
            starts[long_indices].tolist(), ends[long_indices].tolist()
        )
    ]
    return hashes

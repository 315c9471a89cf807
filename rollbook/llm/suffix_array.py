"""Suffix array construction for one shard, using two-stage sorting (Itoh and Tanaka, 1999)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import lengths_to_offsets, ragged_indices

_COMPARE_BATCH_SIZE = 2048


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes of ``data``, sorted by their first ``depth`` bytes.

    Only S-type suffixes (those smaller than their successor) are sorted by comparison. They fill
    the end of their first byte's bucket. Every other suffix sorts after its successor, so its
    position is induced in a single ascending scan of the buckets.
    """
    suffix_array = np.empty(len(data), np.int64)
    if not len(data):
        return suffix_array
    deltas = np.diff(data.astype(np.int16), append=-1)
    run_ends = np.flatnonzero(deltas)
    run_ids, position_in_run = ragged_indices(np.diff(run_ends, prepend=-1))
    buckets = lengths_to_offsets(np.bincount(data, minlength=256))

    _sort_directly(
        suffix_array,
        buckets,
        data,
        np.flatnonzero(deltas[run_ends][run_ids] > 0),
        depth,
    )
    _induced_sort(suffix_array, buckets, data, position_in_run)
    return suffix_array


def compute_lcp_array(
    data: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted suffix and the previous one.

    Lengths are capped at ``depth``. Bytes past the end of ``data`` count as zeros, as in sorting.
    """
    prefixes = _prefix_windows(data, depth + 1)
    lcp = np.zeros(len(suffix_array), np.int64)
    for start in range(1, len(suffix_array), _COMPARE_BATCH_SIZE):
        rows = prefixes[suffix_array[start - 1 : start + _COMPARE_BATCH_SIZE]]
        is_mismatch = rows[1:] != rows[:-1]
        is_mismatch[:, depth] = True
        lcp[start : start + _COMPARE_BATCH_SIZE] = is_mismatch.argmax(axis=1)
    return lcp


def _sort_directly(
    suffix_array: np.ndarray,
    buckets: np.ndarray,
    data: np.ndarray,
    suffixes: np.ndarray,
    depth: int,
) -> None:
    prefixes = _prefix_windows(data, depth)
    suffixes, counts = _bucket_by_first_byte(data, suffixes)
    bounds = lengths_to_offsets(counts)
    for byte in np.flatnonzero(counts):
        members = suffixes[bounds[byte] : bounds[byte + 1]]
        end = buckets[byte + 1]
        sort_keys = prefixes[members].view(f"S{depth}").ravel()
        suffix_array[end - len(members) : end] = members[
            np.argsort(sort_keys, kind="stable")
        ]


def _induced_sort(
    suffix_array: np.ndarray,
    buckets: np.ndarray,
    data: np.ndarray,
    position_in_run: np.ndarray,
) -> None:
    heads = buckets[:-1].copy()
    suffix_array[heads[data[-1]]] = len(data) - 1
    heads[data[-1]] += 1
    for byte in np.flatnonzero(np.diff(buckets)):
        # Within a run of equal bytes, each suffix induces its predecessor into the same bucket.
        seeds = suffix_array[buckets[byte] : heads[byte]]
        seed_index, steps_back = ragged_indices(position_in_run[seeds])
        run_suffixes = (seeds[seed_index] - steps_back - 1)[
            np.argsort(steps_back, kind="stable")
        ]
        suffix_array[heads[byte] : heads[byte] + len(run_suffixes)] = run_suffixes

        previous = suffix_array[buckets[byte] : buckets[byte + 1]] - 1
        induced, counts = _bucket_by_first_byte(
            data, previous[(previous >= 0) & (data[previous] > byte)]
        )
        target_bucket, position = ragged_indices(counts)
        suffix_array[heads[target_bucket] + position] = induced
        heads += counts


def _bucket_by_first_byte(
    data: np.ndarray, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_bytes = data[suffixes]
    return suffixes[np.argsort(first_bytes, kind="stable")], np.bincount(
        first_bytes, minlength=256
    )


def _prefix_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.concatenate([data, np.zeros(depth, np.uint8)]), depth)

"""NumPy and Arrow helpers for the work that happens inside a task."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive ranges of rows, each holding at most ``budget`` plus the size of its last row."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // budget)
    return (slice(*bounds) for bounds in pairwise([*starts.tolist(), len(sizes)]))


def slice_by_text_bytes(texts: pa.Array, budget: int) -> Iterator[slice]:
    """Consecutive ranges of whole texts of about ``budget`` bytes."""
    return slice_by_size(pc.binary_length(texts).fill_null(0).to_numpy() + 1, budget)


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches whose column ``text`` holds about ``budget`` bytes."""
    return (
        batch[part]
        for batch in batches
        for part in slice_by_text_bytes(batch["text"], budget)
    )


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Like :func:`rebatched`, but small batches are also joined until they fill the budget."""
    waiting = []
    for batch in split_batches(batches, budget // 8 + 1):
        waiting.append(batch)
        if sum(part["text"].nbytes for part in waiting) >= budget:
            yield pa.concat_batches(waiting)
            waiting = []
    if waiting:
        yield pa.concat_batches(waiting)


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a column end to end, and the offsets that delimit its values. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One binary value for each stretch of ``items`` between two neighbouring offsets."""
    bounds = pa.array(offsets * items.itemsize, pa.int32()).buffers()[1]
    data = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, bounds, data])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where stretches of the given lengths start when laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item of rows of the given lengths: its row, and its place in that row."""
    rows = np.repeat(np.arange(len(lengths)), lengths)
    return rows, np.arange(len(rows)) - lengths_to_offsets(lengths)[rows]


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    starts = np.ones(len(values), bool)
    starts[1:] = values[1:] != values[:-1]
    return np.flatnonzero(starts)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """The 64-bit word that starts at each byte and at eight more, reading zeros past the end."""
    padded = np.concatenate([data, np.zeros(16, np.uint8)])
    return np.ndarray(len(data) + 8, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of SplitMix64."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(rows: np.ndarray) -> np.ndarray:
    """A 64-bit hash per row of integers. Rows that differ only in the last column sort together."""
    if rows.shape[1] == 0:
        return np.zeros(len(rows), np.uint64)
    hashes = rows[:, 0].astype(np.uint64)
    for column in rows.T[1:]:
        hashes = mix64(hashes)
        hashes += column.astype(np.uint64)
    return hashes


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A position of each distinct value, by ascending value, and every value's index among them."""
    labels, found = pd.factorize(values)
    order = np.argsort(found)
    positions = np.empty(len(found), np.int64)
    ranks = np.empty(len(found), np.int64)
    positions[labels] = np.arange(len(values))
    ranks[order] = np.arange(len(found))
    return positions[order], ranks[labels]


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float
) -> np.ndarray:
    """The values of the ``wanted`` keys in a table sorted by key."""
    if not len(keys):
        return np.full((len(wanted), *values.shape[1:]), default, values.dtype)
    places = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
    found = values.take(places, axis=0)
    found[keys[places] != wanted] = default
    return found

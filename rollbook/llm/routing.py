"""Multi-hop shuffle that routes records from blocks to table shards while keeping messages large.

Block and shard counts both grow with the corpus, so an all-to-all shuffle would degrade to
single-record messages. Each sender therefore writes to at most ``fan_out`` receivers. When there
are more shards than that, a receiver acts as a relay for a *span* of adjacent shards: it merges its
input and repartitions it into narrower spans, until each span is a single shard. A span has as many
relays as shards, so a relay handles about the same data volume as a shard.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame, GroupedData

from rollbook.llm.arrays import distinct, hash_rows, mix64

_SHARDS_PER_TASK = 4


@dataclass(frozen=True)
class Routing:
    """A routing plan for ``n_shards`` shards; the shard count is also a proxy for data volume."""

    n_shards: int
    fan_out: int = 1024

    @property
    def spans(self) -> list[int]:
        """The number of shards each receiver covers after each hop, ending with 1."""
        n_hops = 1
        while max(self.fan_out, 2) ** n_hops < self.n_shards:
            n_hops += 1
        branching_factor = min(
            math.ceil(self.n_shards ** (1 / n_hops)), max(self.fan_out, 2)
        )
        return [branching_factor**hop for hop in reversed(range(n_hops))]

    def over_copies_of(self, n_shards: int) -> "Routing":
        """Return a plan for a table whose shards are replicated to at least ``self.n_shards``."""
        return replace(self, n_shards=math.ceil(self.n_shards / n_shards) * n_shards)

    def routes(
        self, keys: np.ndarray, sender: int, span: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return a row index per distinct key in send order, the inverse indices and the receivers.

        The order depends only on the set of keys, so responses can omit the keys.
        """
        hashes, unique_indices, inverse_indices = distinct_keys(keys)
        shards = mix64(hashes) % np.uint64(self.n_shards)
        relay = int(mix64(np.array([sender], np.uint64))[0]) % span
        receivers = (
            shards.astype(np.min_scalar_type(self.n_shards + span)) // span * span
            + relay
        )
        order = np.argsort(receivers, kind="stable")
        send_positions = np.empty(len(order), np.int32)
        send_positions[order] = np.arange(len(order), dtype=np.int32)
        return (
            unique_indices.take(order),
            send_positions.take(inverse_indices),
            receivers.take(order),
        )

    def grouped(self, rows: DataFrame, key: str) -> GroupedData:
        """Group by block or receiver, scaling the partition count to keep task size bounded."""
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        n_partitions = max(n_cores, math.ceil(self.n_shards / _SHARDS_PER_TASK))
        return rows.repartition(n_partitions, key).groupBy(key)


def distinct_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted hashes of the distinct keys, a row index for each, and the inverse indices.

    Single-word keys repeat often enough to benefit from a hash table. Longer keys are faster to
    deduplicate by sorting.
    """
    hashes = hash_rows(keys)
    if keys.shape[1] <= 1:
        unique_indices, inverse_indices = distinct(hashes)
        return hashes.take(unique_indices), unique_indices, inverse_indices
    order = _argsort_hashes(hashes)
    hashes = hashes.take(order)
    is_first = np.ones(len(hashes), bool)
    np.not_equal(hashes[1:], hashes[:-1], out=is_first[1:])
    inverse_indices = np.empty(len(hashes), np.int32)
    inverse_indices[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return hashes.compress(is_first), order.compress(is_first), inverse_indices


def _argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Compute ``argsort`` via the much faster ``sort``, packing each 32-bit half with its index."""
    halves = hashes.astype("<u8", copy=False).view("<u4").reshape(-1, 2)
    pairs = np.empty_like(halves)
    positions = np.arange(len(hashes), dtype=np.uint32)

    def argsort_half(half: np.ndarray) -> np.ndarray:
        pairs[:, 0], pairs[:, 1] = positions, half
        pairs.reshape(-1).view("<u8").sort()
        return pairs[:, 0].copy()

    low_half_order = argsort_half(halves[:, 0])
    return low_half_order.take(argsort_half(halves[:, 1].take(low_half_order)))

"""Hash-partitioned tables of n-gram statistics, with batched aggregations and joins.

A corpus has about as many n-grams as words, so one Spark row per n-gram would shuffle several times
the corpus size. Instead, each row holds a *block*: a few arrays of bounded size, in the columns
``block`` and ``arrays``. A block sends each receiver one row with all its records for that
receiver, pre-aggregated by key. Sharding by the hash of the full key avoids skew from hot contexts.

An end-to-end lookup, for a block that holds the bigrams ``ab, cd, ab``:

1. The block sorts its distinct keys by receiver, say ``cd`` for 2 and ``ab`` for 7, and sends each
   receiver one row of keys.
2. Spark cogroups these requests by receiver with the matching table shard. A receiver that is a
   relay (see ``routing``) instead requests its distinct keys from the next hop, as a block would.
3. Each receiver returns one row per sender, containing only the values, in request order.
4. Spark cogroups the responses with their block. The block repeats the sort from step 1 to match
   the concatenated responses from 2 and 7 to ``cd, ab``, then expands them to ``ab, cd, ab``.
"""

import io
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lookup_sorted,
    hash_rows,
    find_run_starts,
)
from rollbook.llm.frames import materialize
from rollbook.llm.routing import Routing, distinct_keys

BLOCK_SCHEMA = "block long, arrays binary"

Arrays = list[np.ndarray]

_MESSAGE_SCHEMA = "sender long, receiver long, records binary"


def pack(*arrays: np.ndarray) -> bytes:
    """Serialize arrays to one compressed value, byte-shuffling them to improve compression."""
    buffer = io.BytesIO()
    for array in map(np.ascontiguousarray, arrays):
        row_bytes = array.itemsize * math.prod(array.shape[1:])
        np.save(buffer, array[:0])
        np.save(
            buffer, array.reshape(-1).view(np.uint8).reshape(-1, row_bytes).T.copy()
        )
    return zstandard.compress(buffer.getbuffer(), 1)


def unpack(value: pa.Scalar) -> Arrays:
    """Decompress and deserialize the arrays of one block."""
    content = zstandard.decompress(value.as_buffer())
    buffer, arrays = io.BytesIO(content), []
    while buffer.tell() < len(content):
        template = np.load(buffer)
        byte_planes = np.load(buffer)
        flat_bytes = np.stack(byte_planes, axis=1).reshape(-1)
        arrays.append(flat_bytes.view(template.dtype).reshape(-1, *template.shape[1:]))
    return arrays


@dataclass(frozen=True)
class CountTable:
    """A materialized table. Each shard is a block of key and value matrices, sorted by key hash."""

    shards: DataFrame
    routing: Routing
    key_type: np.dtype
    value_type: np.dtype


@dataclass(frozen=True)
class Lookup:
    """A table and a function that returns a block's lookup keys, one per matrix row."""

    table: CountTable
    keys_of: Callable[[Arrays], np.ndarray]


def sum_by_key(
    blocks_df: DataFrame,
    extract_records: Callable[..., tuple[np.ndarray, np.ndarray]],
    key_type: np.dtype,
    value_type: np.dtype,
    routing: Routing,
    finalize: Callable[[int, np.ndarray], np.ndarray],
    result_type: np.dtype,
    lookups: Sequence[Lookup] = (),
) -> CountTable:
    """Extract key-value records from each block, sum them by key and materialize the result.

    ``extract_records`` receives a block's arrays and the values of any ``lookups``. ``finalize``
    takes a shard's id and sums and returns the values to store.
    """
    record_type = np.dtype([("key", key_type), ("value", value_type)])

    def pre_aggregate(
        sender: int, keys: np.ndarray, values: np.ndarray, span: int
    ) -> pa.Table:
        unique_indices, inverse, receivers = routing.routes(keys, sender, span)
        records = np.empty(len(unique_indices), record_type)
        records["key"], records["value"] = keys.take(
            unique_indices, axis=0
        ), _sum_by_index(inverse, values)
        return _build_messages(sender, receivers, records)

    def aggregate_block(
        block_id: int, arrays: Arrays, *lookup_values: np.ndarray
    ) -> pa.Table:
        return pre_aggregate(
            block_id, *extract_records(arrays, *lookup_values), routing.spans[0]
        )

    def add_relay_stage(messages_df: DataFrame, span: int) -> DataFrame:
        def combine(relay_key: tuple, messages: pa.Table) -> pa.Table:
            records = flatten_bytes(messages["records"])[0].view(record_type)
            return pre_aggregate(
                relay_key[0].as_py(), records["key"], records["value"], span
            )

        return routing.grouped(messages_df, "receiver").applyInArrow(
            combine, _MESSAGE_SCHEMA
        )

    def aggregate_shard(messages: pa.Table) -> pa.Table:
        shard_id = messages["receiver"][0].as_py()
        records = flatten_bytes(messages["records"])[0].view(record_type)
        _, unique_indices, inverse = distinct_keys(records["key"])
        values = finalize(shard_id, _sum_by_index(inverse, records["value"])).astype(
            result_type.base
        )
        return pa.table(
            {
                "block": [shard_id],
                "arrays": [pack(records["key"][unique_indices], values)],
            }
        )

    partial_sums_df = map_blocks(
        blocks_df, lookups, aggregate_block, _MESSAGE_SCHEMA, routing
    )
    by_shard = routing.grouped(
        reduce(add_relay_stage, routing.spans[1:], partial_sums_df), "receiver"
    )
    shards_df = materialize(
        by_shard.applyInArrow(aggregate_shard, BLOCK_SCHEMA), "ngrams"
    )
    return CountTable(shards_df, routing, key_type, result_type)


def map_blocks(
    blocks_df: DataFrame,
    lookups: Sequence[Lookup],
    func: Callable[..., pa.Table],
    schema: str,
    routing: Routing,
) -> DataFrame:
    """Call ``func`` with each block's id, its arrays and one value matrix per lookup.

    Keys missing from a table get zeros. ``routing`` applies to the blocks, whose size may differ
    from that of the tables.
    """

    def apply_without_lookups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block_id, arrays in zip(batch["block"].to_pylist(), batch["arrays"]):
                yield from func(block_id, unpack(arrays)).to_batches()

    if not lookups:
        return blocks_df.mapInArrow(apply_without_lookups, schema)
    lookup_routings = [
        routing.over_copies_of(lookup.table.routing.n_shards) for lookup in lookups
    ]
    lookup_specs = [
        (lookup.keys_of, lookup_routing, lookup.table.value_type)
        for lookup, lookup_routing in zip(lookups, lookup_routings)
    ]

    def apply_with_lookups(block: pa.Table, responses: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        arrays = unpack(block["arrays"][0])
        lookup_values = []
        for lookup_id, (extract_keys, lookup_routing, value_type) in enumerate(
            lookup_specs
        ):
            values = _decode_responses(
                responses.filter(responses["lookup"].to_numpy() == lookup_id),
                value_type,
            )
            _, inverse, _ = lookup_routing.routes(
                extract_keys(arrays), block_id, lookup_routing.spans[0]
            )
            lookup_values.append(values.take(inverse, axis=0))
        return func(block_id, arrays, *lookup_values)

    response_dfs = (
        _fetch_lookup_responses(blocks_df, lookup, lookup_routing).withColumn(
            "lookup", F.lit(lookup_id)
        )
        for lookup_id, (lookup, lookup_routing) in enumerate(
            zip(lookups, lookup_routings)
        )
    )
    by_requester = routing.grouped(reduce(DataFrame.union, response_dfs), "receiver")
    return (
        routing.grouped(blocks_df, "block")
        .cogroup(by_requester)
        .applyInArrow(apply_with_lookups, schema)
    )


def _fetch_lookup_responses(
    blocks_df: DataFrame, lookup: Lookup, routing: Routing
) -> DataFrame:
    """Return the values each block requests from each receiver, in request order, without keys."""
    extract_keys = lookup.keys_of
    request_type = np.dtype([("key", lookup.table.key_type)])
    response_type = np.dtype([("value", lookup.table.value_type)])

    def build_requests(requester: int, keys: np.ndarray, span: int) -> pa.Table:
        unique_indices, _, receivers = routing.routes(keys, requester, span)
        requests = np.empty(len(unique_indices), request_type)
        requests["key"] = keys.take(unique_indices, axis=0)
        return _build_messages(requester, receivers, requests)

    def decode_requests(requests: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = flatten_bytes(requests["records"])
        requesters = np.repeat(
            requests["sender"].to_numpy(), np.diff(offsets) // request_type.itemsize
        )
        return requesters, data.view(request_type)["key"]

    def build_block_requests(block_id: int, arrays: Arrays) -> pa.Table:
        return build_requests(block_id, extract_keys(arrays), routing.spans[0])

    def probe_shard(shard_key: tuple, requests: pa.Table, shard: pa.Table) -> pa.Table:
        requesters, requested_keys = decode_requests(requests)
        responses = np.zeros(len(requested_keys), response_type)
        if len(shard):
            keys, values = unpack(shard["arrays"][0])
            responses["value"] = lookup_sorted(
                hash_rows(keys), values, hash_rows(requested_keys), 0
            )
        return _build_messages(shard_key[0].as_py(), requesters, responses)

    def resolve_requests(requests_df: DataFrame, spans: Sequence[int]) -> DataFrame:
        by_receiver = routing.grouped(requests_df, "receiver")
        if not spans:
            cogrouped = by_receiver.cogroup(
                routing.grouped(_replicate_shards(lookup.table, routing), "block")
            )
            return materialize(
                cogrouped.applyInArrow(probe_shard, _MESSAGE_SCHEMA), "replies"
            )

        def relay_requests(relay_key: tuple, requests: pa.Table) -> pa.Table:
            return build_requests(
                relay_key[0].as_py(), decode_requests(requests)[1], spans[0]
            )

        def relay_responses(
            relay_key: tuple, requests: pa.Table, next_hop_responses: pa.Table
        ) -> pa.Table:
            requesters, requested_keys = decode_requests(requests)
            _, inverse, _ = routing.routes(
                requested_keys, relay_key[0].as_py(), spans[0]
            )
            responses = np.empty(len(requested_keys), response_type)
            responses["value"] = _decode_responses(
                next_hop_responses, response_type["value"]
            ).take(inverse, axis=0)
            return _build_messages(relay_key[0].as_py(), requesters, responses)

        responses_df = resolve_requests(
            by_receiver.applyInArrow(relay_requests, _MESSAGE_SCHEMA), spans[1:]
        )
        cogrouped = by_receiver.cogroup(routing.grouped(responses_df, "receiver"))
        return materialize(
            cogrouped.applyInArrow(relay_responses, _MESSAGE_SCHEMA), "replies"
        )

    return resolve_requests(
        map_blocks(blocks_df, (), build_block_requests, _MESSAGE_SCHEMA, routing),
        routing.spans[1:],
    )


def _replicate_shards(table: CountTable, routing: Routing) -> DataFrame:
    """Replicate a table's shards so that lookups from a larger corpus do not overload them."""
    replica_ids = F.sequence(
        "block", F.lit(routing.n_shards - 1), F.lit(table.routing.n_shards)
    )
    return table.shards.withColumn("block", F.explode(replica_ids))


def _decode_responses(responses: pa.Table, value_type: np.dtype) -> np.ndarray:
    """Decode one requester's responses into values, in request order."""
    values = flatten_bytes(responses.sort_by("sender")["records"])[0].view(
        value_type.base
    )
    return values.reshape(-1, *value_type.shape)


def _sum_by_index(indices: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.stack([np.bincount(indices, column) for column in values.T], axis=1)


def _build_messages(
    sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.Table:
    starts = find_run_starts(receivers)
    return pa.table(
        {
            "sender": np.full(len(starts), sender, np.int64),
            "receiver": receivers[starts].astype(np.int64),
            "records": to_binary_array(records, np.append(starts, len(records))),
        }
    )

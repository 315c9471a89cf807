"""Encode documents as blocks of word ids, using a partitioned vocabulary of any size."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import distinct, coalesce_batches, lengths_to_offsets
from rollbook.llm.count_tables import (
    BLOCK_SCHEMA,
    Arrays,
    CountTable,
    Lookup,
    map_blocks,
    pack,
    sum_by_key,
)
from rollbook.llm.frames import materialize, stored_briefly, utf8
from rollbook.llm.routing import Routing
from rollbook.llm.words import word_hashes

UNKNOWN, START, FIRST_WORD = 0, 1, 2

_END_HASH = 0


class TokenBlock(NamedTuple):
    """A batch of complete documents: four per-document arrays and the concatenated tokens."""

    doc_ids: np.ndarray
    lacks_id: np.ndarray
    is_training: np.ndarray
    lengths: np.ndarray
    tokens: np.ndarray

    def grams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each token, left-padding each document with ``START``."""
        padding = np.full(order - 1, START, self.tokens.dtype)
        ngrams = sliding_window_view(
            np.concatenate([padding, self.tokens]), order
        ).copy()
        starts = lengths_to_offsets(self.lengths)[:-1]
        for position in range(order - 1):
            ngrams[
                starts[self.lengths > position] + position, : order - 1 - position
            ] = START
        return ngrams

    def training_grams(self, order: int) -> np.ndarray:
        """Return the n-grams of the training documents."""
        return self.grams(order).compress(
            np.repeat(self.is_training, self.lengths), axis=0
        )


@dataclass(frozen=True)
class Corpus:
    """Materialized :class:`TokenBlock` rows, their vocabulary, and the n-gram shard routing."""

    blocks: DataFrame
    vocabulary: CountTable
    routing: Routing


def encode_corpus(
    docs: DataFrame,
    training: Column | None = None,
    vocabulary: CountTable | None = None,
    block_bytes: int = 8 << 20,
    shard_tokens: int = 500_000,
    fan_out: int = Routing.fan_out,
) -> Corpus:
    """Tokenize each ``text`` into ASCII-lowercased words followed by one end token.

    If no ``vocabulary`` is given, one is built from all tokens in the rows where ``training`` is
    true (all rows by default). Out-of-vocabulary tokens map to ``UNKNOWN``. Words are identified
    by a 64-bit hash. Null text is treated as empty, ids may be null or duplicated, and other
    columns are ignored.

    The three size parameters limit per-task memory and shuffle output, and do not affect scores.
    """

    def hash_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, block_bytes):
            hashes, n_words = word_hashes(batch["text"])
            hashes = np.insert(hashes, np.cumsum(n_words), _END_HASH)
            unique_indices, inverse = distinct(hashes)
            ranks = _frequency_ranks(np.bincount(inverse))
            block_vocabulary = np.empty(len(unique_indices), np.uint64)
            block_vocabulary[ranks] = hashes[unique_indices]
            block = TokenBlock(
                batch["doc_id"].fill_null(0).to_numpy(),
                batch["doc_id"].is_null().to_numpy(zero_copy_only=False),
                batch["is_training"].to_numpy(zero_copy_only=False),
                n_words + 1,
                ranks.astype(np.uint32)[inverse],
            )
            yield pa.record_batch(
                {"n_tokens": [len(hashes)], "arrays": [pack(*block, block_vocabulary)]}
            )

    def map_to_global_ids(
        block_id: int, arrays: Arrays, word_ids: np.ndarray
    ) -> pa.Table:
        block = TokenBlock(*arrays[:-1])
        encoded = block._replace(tokens=word_ids[:, 0].take(block.tokens))
        return pa.table({"block": [block_id], "arrays": [pack(*encoded)]})

    is_training = (
        F.lit(True) if training is None else F.coalesce(training, F.lit(False))
    )
    texts = docs.select(
        F.col("doc_id").cast("long"),
        is_training.alias("is_training"),
        utf8("text").alias("text"),
    )
    hashed = texts.mapInArrow(hash_words, "n_tokens long, arrays binary")
    with stored_briefly(
        hashed.withColumn("block", F.monotonically_increasing_id())
    ) as hashed_blocks:
        n_tokens = hashed_blocks.agg(F.sum("n_tokens")).first()[0] or 0
        routing = Routing(n_tokens // shard_tokens + 1, fan_out)
        vocabulary = vocabulary or _assign_word_ids(hashed_blocks, n_tokens, routing)
        word_lookup = Lookup(vocabulary, lambda arrays: arrays[-1][:, None])
        blocks = materialize(
            map_blocks(
                hashed_blocks, [word_lookup], map_to_global_ids, BLOCK_SCHEMA, routing
            ),
            "tokens",
        )
    return Corpus(blocks, vocabulary, routing)


def _assign_word_ids(
    hashed_blocks: DataFrame, n_tokens: int, routing: Routing
) -> CountTable:
    """Assign ids by frequency rank, interleaved across shards, because small ids compress best."""

    def count_training_words(arrays: Arrays) -> tuple[np.ndarray, np.ndarray]:
        counts = np.bincount(TokenBlock(*arrays[:-1]).training_grams(1)[:, 0])
        seen_ids = np.flatnonzero(counts)
        return arrays[-1][seen_ids, None], counts[seen_ids, None]

    def assign_ids(shard: int, counts: np.ndarray) -> np.ndarray:
        return (
            FIRST_WORD
            + shard
            + routing.n_shards * _frequency_ranks(counts[:, 0])[:, None]
        )

    id_type = np.dtype((np.uint32 if n_tokens < 1 << 31 else np.uint64, (1,)))
    hash_type = np.dtype((np.uint64, (1,)))
    return sum_by_key(
        hashed_blocks,
        count_training_words,
        hash_type,
        id_type,
        routing,
        assign_ids,
        id_type,
    )


def _frequency_ranks(counts: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks

"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lookup_sorted,
    lengths_to_offsets,
    ragged_indices,
    split_batches,
)
from rollbook.llm.frames import utf8
from rollbook.llm.words import is_ascii_letter, hash_byte_ranges

ID_TYPE = np.dtype("<u4")
DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 1 << 20
_MAX_CACHE_BYTES = 32 << 20
_FRAGMENTS_PER_CALL = 2048


def tokenize_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    eos_id: int = 2,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_id``, and split into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document),
    ``length`` and ``ids`` (little-endian unsigned 32-bit). Only a document's first piece can be
    shorter than ``capacity``. ``tokenizer_file`` defaults to the byte-level vocabulary in
    ``TOKENIZER_DIR`` and only needs to exist on the driver.

    A null or empty text yields one piece containing ``eos_id``. Null ids are preserved, duplicate
    rows yield duplicate pieces, empty input gives empty output, and other columns are ignored.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    definition = path.read_text(encoding="utf-8")
    by_word = _can_split_at_word_ends(json.loads(definition))
    broadcast = docs.sparkSession.sparkContext.broadcast({"definition": definition})

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A broadcast value outlives the task, so later tasks on the same worker reuse the encoder.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingEncoder(
                broadcast.value["definition"], by_word
            )
        for batch in split_batches(batches, _BATCH_BYTES):
            ids, bounds = broadcast.value["encoder"].encode(batch["text"])
            n_tokens = np.diff(bounds) + 1
            row, piece = ragged_indices(-(-n_tokens // capacity))
            end = (n_tokens[row] - 1) % capacity + 1 + piece * capacity
            length = end.clip(max=capacity)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(row),
                    "piece": piece.astype(np.int32),
                    "start": end - length,
                    "length": length,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], eos_id), lengths_to_offsets(length)
                    ),
                }
            )

    texts = docs.select(F.col("doc_id").cast("long"), utf8("text").alias("text"))
    return texts.mapInArrow(tokenize, _PIECE_SCHEMA)


class _CachingEncoder:
    """Tokenizer wrapper that caches token ids to avoid re-encoding repeated words."""

    def __init__(self, definition: str, by_word: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the offsets that delimit each text."""
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _find_word_ends(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        fragments = to_binary_array(data, split_points).dictionary_encode()
        ids, bounds = flatten_bytes(
            self._ids_of(fragments.dictionary).take(fragments.indices)
        )
        return (
            ids.view(ID_TYPE),
            bounds[np.searchsorted(split_points, offsets)] // ID_TYPE.itemsize,
        )

    def _ids_of(self, fragments: pa.Array) -> pa.Array:
        """Return the packed token ids of distinct fragments, tokenizing only cache misses."""
        if self._fragments.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        data, offsets = flatten_bytes(fragments)
        hashes = hash_byte_ranges(data, offsets[:-1], offsets[1:])
        hash_order = np.argsort(hashes)
        entries = np.empty(len(hashes), np.int32)
        entries[hash_order] = lookup_sorted(
            self._hashes, self._entries, hashes[hash_order], 0
        )
        is_miss = pc.not_equal(self._fragments.take(entries), fragments).to_numpy(False)

        misses = hash_order[is_miss[hash_order]]
        entries[misses] = len(self._ids) + np.arange(len(misses))
        insert_positions = np.searchsorted(self._hashes, hashes[misses])
        self._hashes = np.insert(self._hashes, insert_positions, hashes[misses])
        self._entries = np.insert(self._entries, insert_positions, entries[misses])
        self._fragments = pa.concat_arrays([self._fragments, fragments.take(misses)])
        self._ids = pa.concat_arrays(
            [self._ids, *self._tokenize(fragments.take(misses))]
        )
        pa.default_memory_pool().release_unused()
        return self._ids.take(entries)

    def _tokenize(self, fragments: pa.Array) -> Iterator[pa.Array]:
        for start in range(0, len(fragments), _FRAGMENTS_PER_CALL):
            batch = fragments.slice(start, _FRAGMENTS_PER_CALL).to_numpy(False)
            texts = [fragment.decode(errors="replace") for fragment in batch]
            encodings = self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
            id_lists = [encoding.ids for encoding in encodings]
            ids = np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
            yield to_binary_array(ids, lengths_to_offsets(list(map(len, id_lists))))

    def _forget(self) -> None:
        """Reset the cache to entry 0, the empty fragment.

        The cache uses flat arrays because they take a third of the memory of a dict.
        """
        self._fragments = self._ids = pa.array([b""])
        self._hashes, self._entries = np.empty(0, np.uint64), np.empty(0, np.int32)


def _can_split_at_word_ends(definition: dict) -> bool:
    """Return whether splitting a text at :func:`_find_word_ends` always preserves its token ids."""
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    added_tokens = definition.get("added_tokens") or []
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or _find_word_ends(
                np.frombuffer(f"a{token['content']}".encode(), np.uint8)
            ).any()
            for token in added_tokens
        )
    )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of positions that the ByteLevel regex neither matches nor looks across.

    These are before a space or newline that follows a known non-whitespace character, and before a
    comma or full stop that follows a letter.
    """
    after_non_space = (data[:-1] > 0x20) & (data[:-1] < 0x7F)
    # Two-byte characters from U+00C0 onwards, none of which is whitespace.
    after_non_space[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    next_bytes = data[1:]
    is_whitespace = (next_bytes == ord(" ")) | (next_bytes == ord("\n"))
    is_punctuation = (next_bytes == ord(",")) | (next_bytes == ord("."))
    is_word_end = np.zeros(len(data) + 1, bool)
    is_word_end[1:-1] = (after_non_space & is_whitespace) | (
        is_ascii_letter(data[:-1]) & is_punctuation
    )
    return is_word_end

"""Test tokenization and best-fit sequence packing."""

import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm.packing import assemble_sequences, pack_pieces, plan_slots
from rollbook.llm.queries import packed_documents
from rollbook.llm.tokenizing import DEFAULT_TOKENIZER, tokenize_pieces
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads[loads.index(max(feasible_loads))] += length
        else:
            loads.append(length)
    return sorted(loads)


def get_contiguous_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert loads[sequence_id] == offset
        loads[sequence_id] += length
    return sorted(loads.values())


def expected_pieces(rows, capacity, tokenizer_name=DEFAULT_TOKENIZER):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizer_name))
    )
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(
            range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
        ):
            start = max(end - capacity, 0)
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


@given(st.lists(st.integers(1, 24), max_size=150))
@settings(max_examples=200, deadline=None)
def test_plan_matches_best_fit_decreasing(lengths):
    slots = {
        (run.length, run.first_rank + slot): (
            run.first_sequence + slot // run.per_sequence,
            run.first_offset + slot % run.per_sequence * run.length,
            run.length,
        )
        for run in plan_slots(Counter(lengths), 24)
        for slot in range(run.n_slots)
    }
    assert set(slots) == {
        (size, rank) for size, n in Counter(lengths).items() for rank in range(n)
    }
    assert get_contiguous_loads(slots.values()) == best_fit_loads(lengths, 24)


def test_plan_stays_small_for_a_trillion_pieces():
    assert (
        len(plan_slots({length: 10**9 + length for length in range(1, 1025)}, 1024))
        < 20_000
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_pieces_match_full_text_tokenization(spark, name):
    fragments = [
        *" \n\t.,'é7!  \x85\x1c",
        "  ",
        "'s",
        "'ll",
        "word",
        "É",
        "漢",
        "<|endoftext|>",
    ]
    rng = np.random.default_rng(0)
    rows = [
        (n, "".join(rng.choice(fragments, 60))) for n in range(400)
    ] + make_edge_case_rows(400)
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    pieces = tokenize_pieces(
        make_documents_df(spark, rows), 32, tokenizer_file=path
    ).collect()
    assert Counter(map(tuple, pieces)) == Counter(expected_pieces(rows, 32, name))


def test_edge_case_pieces_round_trip_through_packed_sequences(spark):
    pieces_df = with_conflicting_columns(
        tokenize_pieces(make_documents_df(spark, make_edge_case_rows(0)), 128)
    )
    packed_df = pack_pieces(pieces_df, 128)
    rows = packed_df.collect()
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert loads == best_fit_loads([row.length for row in rows], 128)
    assert len(rows) == pieces_df.count() and preserves_conflicting_columns(rows)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_null_or_zero_length_pieces_are_unassigned_and_oversized_pieces_raise(spark):
    rows = [(1, 0, None), (2, None, 0), (3, 0, 8)]
    pieces_df = spark.createDataFrame(rows, "doc_id long, piece int, length long")
    placements = {
        row.doc_id: (row.sequence_id, row.offset)
        for row in pack_pieces(pieces_df, 8).collect()
    }
    assert placements == {1: (None, None), 2: (None, None), 3: (0, 0)}
    with pytest.raises(ValueError, match="longer than 7"):
        pack_pieces(pieces_df, 7)


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_pieces(make_documents_df(spark, []))).isEmpty()


def test_job_checksums_every_piece_and_packs_efficiently(spark, data_root):
    input_dir = str(data_root / "sf0.001")
    rows = packed_documents(spark, input_dir).collect()
    texts = (
        spark.read.parquet(f"{input_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected_pieces(texts, 1024)
    ]
    assert sorted(row[:5] for row in rows) == sorted(expected)
    loads = get_contiguous_loads(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert max(loads) <= 1024 and sum(loads) > 0.96 * 1024 * len(loads)

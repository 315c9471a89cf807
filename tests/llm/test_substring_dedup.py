"""Tests for suffix arrays and substring deduplication."""

import hashlib
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.queries import repeated_passages
from rollbook.llm.substring_dedup import ShardLimits, remove_duplicate_substrings
from rollbook.llm.suffix_array import compute_lcp_array, build_suffix_array
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)


def brute_force_dedup(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [text[i : i + length] for i in range(len(text) - length + 1)] for text in texts
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        duplicate_mask = np.zeros(len(text), bool)
        for start in (
            start for start, window in enumerate(doc_windows) if counts[window] > 1
        ):
            duplicate_mask[start : start + length] = True
        bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped_bytes = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, tuple(zip(bounds[::2], bounds[1::2])), deduped_bytes


def count_removals(rows):
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), row.kept_bytes) for row in rows
    )


@given(
    st.lists(st.sampled_from([0, 1, 2, 255]), max_size=80).map(bytes),
    st.integers(1, 90),
)
@settings(max_examples=300, deadline=None)
def test_suffix_array_is_sorted_and_lcp_matches_reference(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [
        text[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(text))) and prefixes == sorted(
        prefixes
    )
    if text:
        expected_lcp = [len(commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])]
        assert list(compute_lcp_array(data, suffix_array, depth)) == [0, *expected_lcp]


@pytest.mark.parametrize(
    "limits", [ShardLimits(20_000, crowd=3, share_bytes=400), ShardLimits()]
)
def test_dedup_matches_brute_force(spark, limits):
    passage = generate_text(20, 70)
    at_threshold = generate_text(21, 99)[:200]
    below_threshold = generate_text(22, 99)[:199]
    texts = [
        f"{generate_text(100 + n, 40)}\n{passage}\n{generate_text(900 + n, n % 30)}"
        for n in range(300)
    ]
    texts += [
        replace_random_words(generate_text(23, 700, "bb"), n, n % 4) for n in range(12)
    ]
    texts += [
        f"1{at_threshold}2",
        f"3{at_threshold}4",
        f"5{below_threshold}6",
        f"7{below_threshold}8",
        f"<{generate_text(24, 60)}>" * 2,
    ]
    texts += [
        "a" * 200,
        "b" * 201,
        "cd" * 40_000,
        generate_text(25, 99)[:300],
        generate_text(25, 99)[:150],
        generate_text(25, 99)[150:300],
    ]
    rows = [*enumerate(texts), *make_edge_case_rows(1000)]
    actual = remove_duplicate_substrings(
        make_documents_df(spark, rows), limits=limits
    ).collect()
    assert count_removals(actual) == Counter(brute_force_dedup(rows, 200))
    assert preserves_conflicting_columns(actual)
    assert all(row.kept_text == row.text for row in actual if not row.spans)


def test_handles_short_windows_that_split_multibyte_characters(spark):
    rows = [(1, "1abcé2"), (2, "3abcè4")]
    actual = sorted(
        remove_duplicate_substrings(make_documents_df(spark, rows), length=4).collect()
    )
    assert count_removals(actual) == Counter(brute_force_dedup(rows, 4))
    deduped = [(row.kept_bytes, row.kept_text) for row in actual]
    assert deduped == [(b"1\xa92", "12"), (b"3\xa84", "34")]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_job_returns_removal_stats_and_deduplicated_content_hash(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = []
    for doc_id, spans, deduped_bytes in brute_force_dedup(documents, 200):
        n_removed = sum(end - start for start, end in spans)
        expected.append(
            (
                doc_id,
                len(deduped_bytes) + n_removed,
                n_removed,
                len(spans),
                hashlib.sha256(deduped_bytes).hexdigest(),
            )
        )
    assert sorted(map(tuple, repeated_passages(spark, data_dir).collect())) == sorted(
        expected
    )

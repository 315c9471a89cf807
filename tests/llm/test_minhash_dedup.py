"""Test MinHash near-duplicate detection and the underlying Hamming join."""

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollbook.llm.arrays import flatten_bytes
from rollbook.llm.components import EDGE_SCHEMA
from rollbook.llm.hamming_join import SYMBOL_DTYPE, ChunkLayout, HammingIndex
from rollbook.llm.minhash_dedup import near_duplicate_components
from rollbook.llm.shingles import (
    verify_candidate_pairs,
    compute_overlap_sizes,
    similarity_margins,
    compute_sketches,
)
from tests.llm.samples import (
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    get_component_min_ids,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def find_similar_pairs(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    return [
        (a, b)
        for (a, x), (b, y) in pairs
        if (n_shared := len(x & y))
        and 100 * n_shared >= 75 * (len(x) + len(y) - n_shared)
    ]


def make_numbered_words(start, stop):
    return " ".join(f"w{n}" for n in range(start, stop))


def test_signature_distance_estimates_jaccard_distance():
    texts = [
        make_numbered_words(1000 * n + shift, 1000 * n + shift + 354)
        for n in range(300)
        for shift in (0, 50)
    ]
    signatures = ChunkLayout().read(
        compute_sketches(pa.array(texts), 5, 120)["signature"]
    )
    distances = (signatures[::2] != signatures[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(30, abs=1)
    assert distances.std() == pytest.approx(np.sqrt(120 * 0.25 * 0.75), rel=0.15)


def test_sketches_give_tight_upper_bound_on_jaccard_similarity():
    texts = [
        replace_random_words(make_numbered_words(0, 150 + n), n, n % 6)
        for n in range(40)
    ]
    sketches = flatten_bytes(compute_sketches(pa.array(texts), 5, 8)["outline"])[
        0
    ].reshape(40, -1)
    a, b = np.triu_indices(40, 1)
    sets = list(map(shingles, texts))
    jaccard_pct = np.array(
        [100 * len(sets[x] & sets[y]) / len(sets[x] | sets[y]) for x, y in zip(a, b)]
    )
    slack = similarity_margins(sketches[a], sketches[b], 75) - (jaccard_pct - 75)
    assert slack.min() > -1e-9 and slack.mean() < 1


@pytest.mark.parametrize("hot_pairs", [300, 4096])
def test_join_finds_all_pairs_within_max_distance_including_split_buckets(
    spark, hot_pairs
):
    layout = ChunkLayout(chunks=3, chunk_symbols=4, chunk_errors=1)
    signatures = (
        np.random.default_rng(0)
        .choice(3, (150, 12), p=[0.6, 0.3, 0.1])
        .astype(SYMBOL_DTYPE)
    )
    signature_table = pa.table(
        {"node": range(150), "signature": [row.tobytes() for row in signatures]}
    )
    sketches_df = spark.createDataFrame(signature_table).selectExpr(
        "*", "signature AS outline"
    )
    index = HammingIndex(
        sketches_df, layout, lambda left, _: np.zeros(len(left)), block_rows=8
    )
    roots_df = spark.createDataFrame(pa.table({"node": range(1, 60), "root": [0] * 59}))
    expected = [
        (a, b)
        for a, b in combinations(range(150), 2)
        if b >= 60 and (signatures[a] != signatures[b]).sum() <= layout.max_distance
    ]
    assert (
        sorted(map(tuple, index.pairs_across(roots_df, hot_pairs).collect()))
        == expected
    )


def test_avoids_redundant_comparisons_of_templated_pages(spark):
    templated_pages = [
        f"{generate_text(0, 320)} {generate_text(1 + n, 80)}" for n in range(4000)
    ]
    near_duplicates = [
        replace_random_words(generate_text(9999, 100), n, 2) for n in range(20)
    ]
    layout = ChunkLayout()
    n_rows = len(templated_pages + near_duplicates)
    raw_signatures = compute_sketches(
        pa.array(templated_pages + near_duplicates), 5, layout.n_symbols
    )["signature"]
    signatures_df = spark.createDataFrame(
        pa.table({"node": range(n_rows), "signature": raw_signatures})
    )

    def compute_hamming_margin(left, right):
        return 28.0 - (left.view("<u2") != right.view("<u2")).sum(axis=1)

    index = HammingIndex(
        signatures_df.selectExpr("*", "signature AS outline"),
        layout,
        compute_hamming_margin,
    )
    roots_df = spark.createDataFrame(pa.table({"node": [1], "root": [0]}))
    side_counts = (
        index.tiles(roots_df, 4096).groupBy("tile", "side").count().groupBy("tile")
    )
    pair_counts_df = side_counts.agg(
        F.expr("(pow(sum(count), 2) - sum(pow(count, 2))) / 2 AS n_pairs")
    )
    assert pair_counts_df.agg(F.sum("n_pairs")).first()[0] <= n_rows * (n_rows - 1) / 2

    signatures = layout.read(raw_signatures)
    expected = [
        (a, b)
        for b, signature in enumerate(signatures)
        for a in np.flatnonzero(
            (signatures[:b] != signature).sum(axis=1) <= 28
        ).tolist()
    ]
    assert (
        sorted(map(tuple, index.pairs_across(roots_df).collect()))
        == sorted(expected)
        != []
    )


@pytest.mark.parametrize(
    "texts",
    [
        [None, "", " \n"],
        [
            "a b",
            "A\t\nB ",
            "ab",
            "a b a b a b a",
            "b a b a b a",
            "a\0 b",
            "é",
            "É",
            "",
            None,
        ],
        # The vocabulary is large enough that five word IDs cannot be packed into 64 bits.
        [
            make_numbered_words(0, 70_000),
            make_numbered_words(9_000, 80_000),
            make_numbered_words(5, 9),
        ],
    ],
)
def test_overlap_sizes_match_python_sets(texts):
    sets = list(map(shingles, texts))
    a, b = np.indices((len(texts), len(texts))).reshape(2, -1)
    expected = [(len(sets[x] & sets[y]), len(sets[x] | sets[y])) for x, y in zip(a, b)]
    assert (
        list(zip(*compute_overlap_sizes(pa.array(texts, pa.string()), 5, a, b)))
        == expected
    )


@pytest.mark.parametrize(("repeats", "cell_bytes"), [(1, 8192), (150, 1 << 20)])
def test_verification_keeps_all_similar_pairs_with_cells_smaller_or_larger_than_batch(
    spark, repeats, cell_bytes
):
    texts = [
        f"{replace_random_words(generate_text(0, 120), n, 1 + n % 3)} " * repeats
        for n in range(30)
    ]
    sets = list(map(shingles, texts))
    encoded = list(map(str.encode, texts))
    columns = {"node": range(30), "n_bytes": list(map(len, encoded)), "text": encoded}
    candidates_df = spark.createDataFrame(list(combinations(range(30), 2)), EDGE_SCHEMA)
    verified_df = verify_candidate_pairs(
        candidates_df, spark.createDataFrame(pa.table(columns)), 5, 75, cell_bytes
    )
    assert sorted(map(tuple, verified_df.collect())) == find_similar_pairs(sets) != []


def test_components_match_brute_force(spark):
    edit_chain = [generate_text(10, 200)]
    for step in range(12):
        edit_chain.append(replace_random_words(edit_chain[-1], step, 4))
    dense_cluster = [
        replace_random_words(generate_text(11, 150), n, n % 7) for n in range(150)
    ]
    shared_prefix = [
        f"{generate_text(12, 80)} {generate_text(100 + n, 40)}" for n in range(40)
    ]
    at_threshold = [make_numbered_words(0, 79), make_numbered_words(0, 104)]
    below_threshold = [make_numbered_words(200, 278), make_numbered_words(200, 304)]
    short_texts = ["a b", "A\t\nB ", "a b c", "b a", "é", "É", "", None]
    texts = (
        edit_chain
        + dense_cluster
        + shared_prefix
        + at_threshold
        + below_threshold
        + short_texts
    )
    rows = [
        *enumerate(reversed(texts)),
        *make_edge_case_rows(1000),
        (2000, replace_random_words(generate_text(1, 40_000), 0, 50)),
    ]

    ids = [row[0] for row in rows]
    sets = [shingles(row[1]) for row in rows]
    min_ids = get_component_min_ids(ids, find_similar_pairs(sets))
    expected = [
        (i, len(shingle_set), min_id, i == min_id)
        for i, shingle_set, min_id in zip(ids, sets, min_ids)
    ]
    actual = (
        near_duplicate_components(make_documents_df(spark, rows)).drop("key").collect()
    )
    assert Counter(map(tuple, actual)) == Counter(expected)


def test_handles_empty_input(spark):
    assert near_duplicate_components(make_documents_df(spark, [])).isEmpty()

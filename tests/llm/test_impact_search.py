"""Test exact top-k inner product search."""

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm.impact_search import (
    ImpactIndex,
    quantize_embeddings,
    top_inner_products,
)
from rollbook.llm.queries import TOP_NEIGHBOURS_SQL, top_neighbours
from tests.llm.samples import INVALID_VECTORS, make_embeddings_df


def brute_force_top_k(ids, vectors, query, k, query_id):
    scored = [
        (-int(vector @ query), int(i))
        for i, vector in zip(ids, vectors)
        if i != query_id
    ]
    return [(i, -score) for score, i in sorted(scored)[:k]]


@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.sampled_from([0, 1, 3, 300, 10**8]),
    st.floats(0, 1),
)
@settings(max_examples=150, deadline=None)
def test_index_matches_brute_force(seed, n_rows, max_abs_value, density):
    rng = np.random.default_rng(seed)
    vectors = rng.integers(-max_abs_value, max_abs_value + 1, (n_rows, 12)) * (
        rng.random((n_rows, 12)) < density
    )
    ids = rng.permutation(n_rows)
    index = ImpactIndex(ids, vectors)
    for query_id, query in zip(ids[:4], vectors):
        actual = list(zip(*index.top(query, 5, query_id)))
        assert actual == brute_force_top_k(ids, vectors, query, 5, query_id)


def test_bounds_prune_most_rows_before_rescoring():
    vectors = np.random.default_rng(0).normal(0, 32, (4000, 64)).astype(np.int64)
    index = ImpactIndex(np.arange(4000), vectors)
    assert len(index.possible_members(vectors[0], 5, np.arange(1, 4000))) <= 400


def test_sharded_search_matches_brute_force_with_ties_and_edge_cases(spark):
    matrix = np.random.default_rng(1).integers(-2, 3, (300, 4)) / 256
    valid_rows = [
        *enumerate(matrix),
        (7, matrix[7]),
        (20, matrix[20]),
        (400, np.zeros(4)),
    ]
    edge_case_rows = [
        (410, np.array([0.5])),
        (None, np.ones(4)),
        *((500 + 10 * n, v) for n, v in enumerate(INVALID_VECTORS)),
    ]
    vectors_df = quantize_embeddings(
        make_embeddings_df(spark, valid_rows + edge_case_rows)
    )
    actual = top_inner_products(
        vectors_df.where("vec_id % 10 = 0"), vectors_df, 5, 64, 16
    ).collect()

    ids, vectors = zip(*valid_rows, (410, np.array([0.5, 0, 0, 0])))
    vectors = np.floor(256 * np.array(vectors)).astype(int)
    expected = {
        (query_id, rank, *hit)
        for query_id, query in zip(ids, vectors)
        if query_id % 10 == 0
        for rank, hit in enumerate(
            brute_force_top_k(ids, vectors, query, 5, query_id), 1
        )
    }
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(0, [1.0])], []),
        ([(0, [-0.001]), (1, [1.0])], [(0, 1, 1, -256), (1, 1, 0, -256)]),
    ],
)
def test_handles_fewer_than_k_candidates(spark, rows, expected):
    vectors_df = quantize_embeddings(make_embeddings_df(spark, rows))
    assert (
        sorted(map(tuple, top_inner_products(vectors_df, vectors_df).collect()))
        == expected
    )


def test_raises_on_int64_score_overflow(spark):
    vectors_df = quantize_embeddings(
        make_embeddings_df(spark, [(0, [1e9]), (1, [1e9])])
    )
    with pytest.raises(ValueError, match="64 bits"):
        top_inner_products(vectors_df, vectors_df)


def test_job_matches_reference_sql(spark, data_dir):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
    expected = connection.sql(TOP_NEIGHBOURS_SQL).fetchall()
    assert (
        sorted(map(tuple, top_neighbours(spark, data_dir).collect()))
        == sorted(expected)
        != []
    )

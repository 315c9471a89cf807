"""Tests for connected components."""

import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rollbook.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    find_component_roots,
)
from tests.llm.samples import get_component_min_ids


@given(st.lists(st.tuples(st.integers(0, 39), st.integers(0, 39)), max_size=60))
def test_local_component_roots_match_reference(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert list(find_component_roots(40, src, dst)) == get_component_min_ids(
        list(range(40)), edges
    )


def test_resolves_chain_and_star_components_across_tasks(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((150, n) for n in range(100, 200)),
        (70, 70),
        (81, 80),
        (80, 81),
    ]
    roots = connected_components(
        spark.createDataFrame(edges, EDGE_SCHEMA), edges_per_task=50
    ).collect()
    expected = enumerate(get_component_min_ids(list(range(200)), edges))
    assert sorted(map(tuple, roots)) == [
        (node, root) for node, root in expected if node != root
    ]

"""Tests for shard assignment using hierarchical weighted rendezvous hashing."""

import json
import math
import zlib
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from rollbook.llm.queries import sharded_documents
from rollbook.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
    write_shards,
)
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    is_native_plan,
    make_edge_case_rows,
)

N_KEYS = 60_000


def count_shard_moves(spark, old_tree, new_tree):
    shard_cols = (
        shard_for_key(F.col("id"), tree).alias(name)
        for name, tree in (("a", old_tree), ("b", new_tree))
    )
    return {
        (old, new): n
        for old, new, n in spark.range(N_KEYS).groupBy(*shard_cols).count().collect()
    }


def has_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    return sorted((row.shard, row.slot) for row in rows) == expected


def test_distributes_rows_by_weight_regardless_of_tree_order(spark):
    tree = [shard._replace(weight=shard.number % 4) for shard in build_uniform_tree(11)]
    counts = count_shard_moves(spark, tree, tree[::-1])
    total_weight = sum(shard.weight for shard in tree)
    assert all(old == new for old, new in counts)
    for shard in tree:
        n_rows = counts.get((shard.number, shard.number), 0)
        assert n_rows == pytest.approx(N_KEYS * shard.weight / total_weight, rel=0.06)


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moved = {
        pair: n
        for pair, n in count_shard_moves(
            spark, build_uniform_tree(16), build_uniform_tree(17)
        ).items()
        if len({*pair}) > 1
    }
    assert {new for _, new in moved} == {16}
    assert sum(moved.values()) == pytest.approx(N_KEYS / 17, rel=0.06)


def test_increasing_shard_weight_moves_rows_only_to_enclosing_subtrees(spark):
    old_tree = build_uniform_tree(24)
    new_tree = [
        shard._replace(weight=3.0) if shard.number == 5 else shard for shard in old_tree
    ]
    for old, new in count_shard_moves(spark, old_tree, new_tree):
        if old != new:
            level = next(
                level
                for level in range(3)
                if old_tree[old][level] != old_tree[new][level]
            )
            assert old_tree[new][level] == old_tree[5][level]


def test_assigns_slots_and_writes_edge_case_rows(spark, tmp_path):
    rows = make_edge_case_rows(0) + [(n, "same") for n in range(100, 200)]
    sharded_df = assign_shards(
        make_documents_df(spark, rows), build_uniform_tree(3), key="text"
    )
    sharded_rows = sharded_df.collect()
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(rows)
    assert has_contiguous_slots(sharded_rows) and preserves_conflicting_columns(
        sharded_rows
    )
    assert len({row.shard for row in sharded_rows if row.text == "same"}) == 1

    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=40)
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert len(written_rows) == len(rows) and all(
        row.block == row.slot // 40 for row in written_rows
    )


def test_handles_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), build_uniform_tree(4)).isEmpty()


@pytest.mark.parametrize(
    "tree", [[], [Shard("a", "b", 0, -1.0)], [Shard("a", "b", 0), Shard("c", "d", 0)]]
)
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key(F.col("id"), tree)


def test_job_uses_native_plan_and_returns_metadata_for_every_document(spark, data_dir):
    result_df = sharded_documents(spark, data_dir)
    assert is_native_plan(result_df)
    rows = result_df.collect()
    documents = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in documents
    ]
    assert sorted(row[:4] for row in rows) == sorted(expected)
    assert has_contiguous_slots(rows) and {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)


def reference_tree_lookup(key, tree):
    def compute_rendezvous_score(node):
        key_hash = xxhash.xxh64_intdigest(str(key).encode(), 42)
        uniform = (
            (xxhash.xxh64_intdigest(json.dumps(node).encode(), key_hash) >> 12) + 0.5
        ) / 2**52
        return -math.log(uniform) / sum(
            s.weight for s in tree if s[: len(node)] == node
        )

    node = ()
    for depth in (1, 2, 3):
        node = min(
            {s[:depth] for s in tree if s[: depth - 1] == node},
            key=compute_rendezvous_score,
        )
    return node[-1]


def test_job_matches_reference_lookup_with_null_texts(spark, tmp_path):
    make_documents_df(spark, [(n, None) for n in range(-5, 300)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    for row in sharded_documents(spark, str(tmp_path)).collect():
        shards = [
            reference_tree_lookup(row.doc_id, build_uniform_tree(n_shards))
            for n_shards in (16, 17)
        ]
        assert [row.size, row.text_crc32, row.shard, row.grown_shard] == [1, 0, *shards]

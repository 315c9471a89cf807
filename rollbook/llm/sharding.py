"""Weighted hash sharding over a region/rack/shard tree, using only column expressions.

At each level, a row selects a child of its current node by weighted rendezvous hashing. A child's
score depends only on the row's key and the child's name and weight. Changing a weight therefore
only moves rows into or out of the subtrees that contain it, never between two other subtrees.
"""

import json
import math
from collections import Counter
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    nest_input_columns,
    unnest_input_columns,
    uniform,
    with_rank,
)

_CHILDREN_SCHEMA = "array<array<struct<name: string, weight: double, number: int>>>"


class Shard(NamedTuple):
    """A leaf of the shard tree. Receives rows in proportion to its weight; weight 0 drains it."""

    region: str
    rack: str
    number: int
    weight: float = 1.0


def build_uniform_tree(
    n_shards: int, shards_per_rack: int = 4, racks_per_region: int = 2
) -> list[Shard]:
    """Build a tree of equally weighted shards, filling racks and regions sequentially.

    If all regions are full, adding a shard creates a new region and rows move only to that shard.
    Otherwise, any reassigned rows move to the new shard's region.
    """
    racks = (number // shards_per_rack for number in range(n_shards))
    return [
        Shard(f"region-{rack // racks_per_region}", f"rack-{rack}", number)
        for number, rack in enumerate(racks)
    ]


def shard_for_key(key: Column, tree: Sequence[Shard]) -> Column:
    """Return the shard number for ``key``. Null is treated like any other key."""
    leaves = sorted(shard for shard in tree if shard.weight)
    if not leaves or not all(0 < shard.weight < math.inf for shard in leaves):
        raise ValueError(
            "Weights must be finite and not negative, and one must be positive."
        )
    if len({shard.number for shard in tree}) < len(tree):
        raise ValueError("Shard numbers must differ.")

    def score_child(child: Column) -> Column:
        score = -F.log(uniform(key.cast("string"), child["name"])) / child["weight"]
        return F.struct(score.alias("time"), child["number"].alias("number"))

    current_node, parents = F.lit(0), [()]
    for depth in (1, 2, 3):
        weights = Counter()
        for shard in leaves:
            weights[shard[:depth]] += shard.weight
        children = {parent: [] for parent in parents}
        for index, (path, weight) in enumerate(weights.items()):
            number = path[-1] if depth == 3 else index
            children[path[:-1]].append(
                {"name": json.dumps(path), "weight": weight, "number": number}
            )
        level = F.from_json(
            F.lit(json.dumps(list(children.values()))), _CHILDREN_SCHEMA
        )
        current_node = F.array_min(
            F.transform(F.get(level, current_node), score_child)
        )["number"]
        parents = list(weights)
    return current_node


def assign_shards(
    docs: DataFrame, tree: Sequence[Shard], key: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous 0-based index within the shard in shuffled order.

    Rows with equal keys, including null, share a shard; ``key="text"`` co-locates identical texts.
    Slots are ordered by a hash of ``doc_id``, and duplicate rows get adjacent slots. Texts of any
    length and other columns pass through, columns with an output name are overwritten, and empty
    input gives empty output. ``docs`` is evaluated more than once, so it must be deterministic.
    """
    sharded_df = nest_input_columns(
        docs, shard=shard_for_key(F.col(key), tree), doc_id=F.col("doc_id")
    )
    ranked_df = with_rank(sharded_df, "shard", ["doc_id"], docs.count())
    return unnest_input_columns(
        ranked_df, {"shard": F.col("shard"), "slot": F.col("rank")}
    )


def write_shards(df: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write a new Parquet dataset with sorted, consecutive slots in each ``shard=N/block=M``."""
    blocks = df.withColumn("block", F.expr(f"slot div {rows_per_file:d}"))
    sorted_df = blocks.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", "slot"
    )
    sorted_df.write.partitionBy("shard", "block").parquet(path)

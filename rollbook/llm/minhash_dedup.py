"""Near-duplicate detection using MinHash signatures and a multi-index Hamming join.

Documents with identical shingle sets are first collapsed into one node. Each node is then compared
with its nearest bucket pivot, which connects most groups in linear time. Finally, pairs within the
signature distance threshold are verified if their nodes are still in different components. The
resulting components are the same as if every pair within the threshold had been verified.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import split_batches
from rollbook.llm.components import connected_components
from rollbook.llm.frames import (
    KEY_SCHEMA,
    nest_input_columns,
    document_key,
    materialize,
    stores_only_its_result,
    unnest_input_columns,
    utf8,
)
from rollbook.llm.hamming_join import ChunkLayout, HammingIndex
from rollbook.llm.shingles import (
    verify_candidate_pairs,
    similarity_margins,
    compute_sketches,
)

_SKETCH_SCHEMA = f"doc_id long, key {KEY_SCHEMA}, n_shingles long, digest binary, signature binary, outline binary"
_BATCH_BYTES = 1 << 19


@stores_only_its_result
def near_duplicate_components(
    docs: DataFrame,
    width: int = 5,
    percent: int = 75,
    layout: ChunkLayout = ChunkLayout(),
) -> DataFrame:
    """Cluster documents whose ``width``-word shingles have at least ``percent`` Jaccard similarity.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in
    its connected component), ``kept`` (whether it has that id) and its :func:`document_key` as
    ``key``. Every match is verified on the full shingle sets. A match is missed only if the
    signatures differ by more than ``layout`` allows, so a lower ``percent`` needs a layout that
    allows a larger distance.

    Text that is null or has no words never matches, and text with fewer than ``width`` words only
    matches its duplicates. Long text is not truncated. Duplicate rows each get an output row.
    ``component_id`` is null only if every member's id is null. Other columns are ignored, and empty
    input returns no rows.
    """

    def sketch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sketches = compute_sketches(batch["text"], width, layout.n_symbols)
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "key": batch["key"], **sketches}
            )

    texts = docs.select(
        F.col("doc_id").cast("long"),
        document_key().alias("key"),
        utf8("text").alias("text"),
    )
    sketches = materialize(
        texts.mapInArrow(sketch_partition, _SKETCH_SCHEMA), "sketches"
    )
    unique_sketches = (
        sketches.where("n_shingles > 0")
        .groupBy("digest", "n_shingles", "signature", "outline")
        .agg(F.min("doc_id").alias("first_id"), F.min("key").alias("key"))
    )
    nodes = materialize(
        unique_sketches.withColumn("node", F.monotonically_increasing_id()), "sets"
    )

    roots = _find_components(nodes, texts, width, percent, layout)
    members = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    digest_roots = materialize(members.select("digest", "root", "first_id"), "classes")
    component_ids = materialize(
        digest_roots.groupBy("root").agg(F.min("first_id").alias("name")), "names"
    )
    labelled = sketches.join(digest_roots, "digest", "left").join(
        component_ids, "root", "left"
    )
    component_id = F.coalesce("name", "doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        F.col("doc_id").eqNullSafe(component_id).alias("kept"),
        "key",
    )


def drop_near_duplicates(docs: DataFrame, **kwargs) -> DataFrame:
    """Keep the row with the smallest id in each component from :func:`near_duplicate_components`.

    All columns are preserved, and duplicate rows are reduced to one.
    """
    canonical_keys = (
        near_duplicate_components(docs, **kwargs).where("kept").select("key")
    )
    return unnest_input_columns(
        _deduplicate_by_key(
            nest_input_columns(docs, key=document_key()).join(
                canonical_keys, "key", "left_semi"
            )
        )
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per ``key`` (id and text). Streams over the output of a join on ``key``."""
    row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    return df.withColumn("copy", row_number).where("copy = 1").drop("copy")


def _find_components(
    nodes: DataFrame, texts: DataFrame, width: int, percent: int, layout: ChunkLayout
) -> DataFrame:
    index = HammingIndex(nodes, layout, partial(similarity_margins, percent=percent))
    candidates = nodes.join(index.crowding, "node").select("node", "key")
    candidate_docs = _deduplicate_by_key(texts.join(candidates, "key"))
    candidate_texts = materialize(
        candidate_docs.selectExpr("node", "length(text) AS n_bytes", "text"), "texts"
    )

    initial_components = connected_components(
        verify_candidate_pairs(index.nearest_pivots(), candidate_texts, width, percent)
    )
    cross_edges = verify_candidate_pairs(
        index.pairs_across(initial_components), candidate_texts, width, percent
    )
    return connected_components(
        cross_edges.union(initial_components.select("root", "node"))
    )

"""Exact integer BM25 ranking using branch and bound over frequent-pattern trees of documents.

Query items are processed in blocks of bounded size. For each block, one scan counts the block's
terms in every document, which also yields the corpus statistics. Each task then builds trees of
bounded size from its partition and searches them for every item, maintaining a running top-k across
trees. Documents are never shuffled; only each task's top hits per item are.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    split_batches,
    slice_by_size,
)
from rollbook.llm.document_tree import DocumentTree, TopKRanking
from rollbook.llm.frames import (
    hash_bucket,
    materialize,
    stored_briefly,
    stores_only_its_result,
    utf8,
)
from rollbook.llm.words import find_word_bounds
from rollbook.session import overridden
from rollbook.sources.tables import create_empty_table

_VECTOR_SCHEMA = "doc_id long, length long, terms array<int>, counts array<int>"
_HIT_SCHEMA = "item_id long, doc_id long, score long"
# Lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_NORMALIZATION_TABLE = bytes(
    b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)
).lower()
_BATCH_BYTES = 1 << 20
_BLOCKS_PER_BUCKET = 64
# Stored term vectors are compact but expensive to search, so use smaller input partitions.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
# Memory cost of one posting during tree construction, measured in cells of the tree's maxima.
_CELLS_PER_POSTING = 32


@stores_only_its_result
def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    length_percent: int = 25,
    block_terms: int = 16_384,
    tree_cells: int = 1 << 26,
) -> DataFrame:
    """Return each item's top ``k`` documents as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    ``docs`` has ``doc_id`` and ``text``, and ``items`` has ``item_id`` and ``text``. Each
    occurrence of a term in an item adds its IDF, floor(1000 ln((2N + 2) / (2df + 1))), times its
    ``bm25_tf_saturation`` in the document. N is the number of documents with at least one term.
    ``length_percent`` is BM25's length normalization parameter b, as a percentage. Only positive
    scores are returned, and ties go to the smaller id.

    A block has at most ``block_terms`` distinct (item, term) pairs plus those of its last item,
    which bounds the broadcast size. ``tree_cells`` bounds tree size. Neither affects the result.

    Null or empty text has no terms and never matches. Long text is not truncated. Rows with a null
    id are dropped. Duplicate documents are counted and returned once per occurrence. Items are
    deduplicated, and different texts with the same item id are combined into one query. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    if k < 1 or not 0 <= length_percent < 100:
        raise ValueError("k must be at least 1, and length_percent from 0 to 99.")
    texts = _select_texts_with_id(docs, "doc_id")
    item_terms = materialize(
        _count_terms_in_blocks(_select_texts_with_id(items, "item_id"), block_terms),
        "items",
    )
    hits = [create_empty_table(docs.sparkSession, _HIT_SCHEMA)]
    for (block_id,) in item_terms.select("block").distinct().toLocalIterator():
        block = (
            item_terms.where(F.col("block") == block_id)
            .select("item_id", "term", "count")
            .toArrow()
        )
        hits.append(
            _search_block(
                texts, block.sort_by("item_id"), k, length_percent, tree_cells
            )
        )
    return _select_top_k(reduce(DataFrame.union, hits), k)


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts into runs of ASCII alphanumerics and non-ASCII characters, lowercasing A-Z."""
    data, offsets = flatten_bytes(texts)
    normalized = np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8)
    starts, ends = find_word_bounds(normalized, offsets)
    terms = to_binary_array(
        normalized[normalized != 0x20], lengths_to_offsets(ends - starts)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, offsets).astype(np.int32), terms
    )


def _select_texts_with_id(df: DataFrame, id_col: str) -> DataFrame:
    return df.select(F.col(id_col).cast("long"), utf8("text").alias("text")).dropna(
        subset=id_col
    )


def _count_terms_in_blocks(items: DataFrame, block_terms: int) -> DataFrame:
    """Compute the ``count`` of each ``term`` per item and assign each item to a ``block``."""

    @F.arrow_udf("array<binary>")
    def tokenize(texts: pa.Array) -> pa.Array:
        return extract_terms(texts)

    occurrences = items.distinct().select(
        "item_id", F.explode(tokenize("text")).alias("term")
    )
    counts = materialize(occurrences.groupBy("item_id", "term").count(), "item-terms")
    n_buckets = counts.count() // (block_terms * _BLOCKS_PER_BUCKET) + 1
    bucket = hash_bucket(n_buckets, "item_id")
    item_offset = F.rank().over(Window.partitionBy(bucket).orderBy("item_id")) - 1
    return counts.withColumn(
        "block", F.floor(item_offset / block_terms) * n_buckets + bucket
    )


def _search_block(
    texts: DataFrame, block: pa.Table, k: int, length_percent: int, tree_cells: int
) -> DataFrame:
    """Materialize the top ``k`` documents per item. ``block`` must be sorted by ``item_id``."""
    vocabulary = pc.unique(block["term"]).sort()
    with stored_briefly(_build_term_vectors(texts, vocabulary)) as vectors:
        n_docs, total_length = vectors.agg(F.count("*"), F.sum("length")).first()
        doc_counts = (
            vectors.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        doc_freqs[doc_counts["term"].to_numpy()] = doc_counts["count"].to_numpy()

        relative_length_expr = (
            f"({length_percent * n_docs}BD * length) div {total_length or 1}L"
        )
        candidates = vectors.where("size(terms) > 0").selectExpr(
            "doc_id",
            f"{100 - length_percent} + {relative_length_expr} AS length_factor",
            "terms",
            "counts",
        )
        term_ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        weights = np.array(
            [_compute_idf(n_docs, doc_freq) for doc_freq in doc_freqs.tolist()]
        )
        queries = _build_weighted_queries(block, vocabulary, term_ranks, weights)
        hits = _search(candidates, queries, term_ranks, k, tree_cells)
        with overridden(texts.sparkSession, _SMALL_SPLITS_CONF):
            return materialize(_select_top_k(hits, k).drop("rank"), "hits")


def _build_term_vectors(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return the ``length`` and in-vocabulary term ``counts`` of each document that has terms."""
    vocabulary_bc = texts.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_terms = len(vocabulary_bc.value)
        for batch in split_batches(batches, _BATCH_BYTES):
            tokens = extract_terms(batch["text"])
            lengths = tokens.value_lengths().to_numpy().astype(np.int64)
            term_ids = (
                pc.index_in(tokens.values, vocabulary_bc.value).fill_null(-1).to_numpy()
            )
            row_starts = np.arange(len(batch) + 1) * n_terms
            flat_idx = np.repeat(row_starts[:-1], lengths) + term_ids
            flat_idx, counts = np.unique(flat_idx[term_ids >= 0], return_counts=True)
            offsets = np.searchsorted(flat_idx, row_starts).astype(np.int32)
            terms, counts = (
                pa.ListArray.from_arrays(offsets, values.astype(np.int32))
                for values in (flat_idx % n_terms, counts)
            )
            columns = {"length": lengths, "terms": terms, "counts": counts}
            yield pa.record_batch({"doc_id": batch["doc_id"], **columns})

    return texts.mapInArrow(vectorize, _VECTOR_SCHEMA).where("length > 0")


def _compute_idf(n_docs: int, doc_freq: int) -> int:
    """Return a term's inverse document frequency scaled by 1000, or 0 if it is in no document."""
    return doc_freq and math.floor(
        1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1))
    )


def _build_weighted_queries(
    block: pa.Table, vocabulary: pa.Array, term_ranks: np.ndarray, weights: np.ndarray
) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Return each item's id with the frequency ranks and weights of its positive-weight terms."""
    term_ids = pc.index_in(block["term"], vocabulary).to_numpy()
    has_weight = weights[term_ids] > 0
    ids, starts = np.unique(block["item_id"].to_numpy()[has_weight], return_index=True)
    columns = (term_ranks[term_ids], weights[term_ids] * block["count"].to_numpy())
    return list(
        zip(
            ids.tolist(),
            *(np.split(column[has_weight], starts[1:]) for column in columns),
        )
    )


def _search(
    candidates: DataFrame,
    queries: list[tuple],
    term_ranks: np.ndarray,
    k: int,
    tree_cells: int,
) -> DataFrame:
    """Return each partition's top hits per query. ``term_ranks`` maps terms to frequency ranks."""
    query_data_bc = candidates.sparkSession.sparkContext.broadcast(
        (queries, term_ranks)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, term_ranks = query_data_bc.value
        rankings = [TopKRanking(k) for _ in queries]
        for docs in _rebatch_for_trees(batches, len(term_ranks), tree_cells):
            tree = DocumentTree(
                docs["doc_id"].to_numpy(),
                docs["length_factor"].to_numpy(),
                lengths_to_offsets(docs["terms"].value_lengths().to_numpy()),
                term_ranks[docs["terms"].flatten().to_numpy()],
                docs["counts"].flatten().to_numpy(),
                len(term_ranks),
            )
            for (_, terms, weights), ranking in zip(queries, rankings):
                tree.search(terms, weights, ranking)
        for (item_id, _, _), ranking in zip(queries, rankings):
            columns = {"doc_id": ranking.ids, "score": ranking.scores}
            yield pa.record_batch(
                {"item_id": np.full(len(ranking.ids), item_id), **columns}
            )

    return candidates.mapInArrow(search_partition, _HIT_SCHEMA)


def _rebatch_for_trees(
    batches: Iterator[pa.RecordBatch], n_terms: int, tree_cells: int
) -> Iterator[pa.RecordBatch]:
    """Regroup documents into batches sized for one tree each."""
    pending = []
    for batch in filter(len, batches):
        docs = pa.concat_batches([*pending, batch])
        n_postings = docs["terms"].value_lengths().to_numpy().astype(np.int64)
        *full_chunks, remainder = slice_by_size(
            2 * n_terms + _CELLS_PER_POSTING * n_postings, tree_cells
        )
        yield from (docs[chunk] for chunk in full_chunks)
        pending = [docs[remainder]]
    yield from pending


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    )
    return hits.select("item_id", rank.alias("rank"), "doc_id", "score").where(
        F.col("rank") <= k
    )

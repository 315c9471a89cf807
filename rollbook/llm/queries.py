"""Predefined corpus jobs that run on a directory of tables.

The inputs are ``documents``, ``embeddings``, quality ``labels`` for a subset of documents, and
``benchmark``. Each job leaves the session config unchanged and retains only its result table.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.embedding_dedup import find_near_duplicate_embeddings
from rollbook.llm.frames import materialize, stores_only_its_result, utf8
from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.impact_search import quantize_embeddings, top_inner_products
from rollbook.llm.katz import fit_katz
from rollbook.llm.language_id import fit_language_identifier
from rollbook.llm.lexical_search import rank_documents
from rollbook.llm.minhash_dedup import near_duplicate_components
from rollbook.llm.mixing import measure_documents, mix_sources
from rollbook.llm.packing import pack_pieces
from rollbook.llm.quality import fit_quality_classifier, with_text_signals
from rollbook.llm.sharding import assign_shards, build_uniform_tree, shard_for_key
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.llm.tokenizing import tokenize_pieces
from rollbook.llm.vocabulary import encode_corpus

N_SHARDS = 16
SOURCE_WEIGHTS = (1, 2, 3)
QUALITY_THRESHOLD = 0.3

# Brute-force DuckDB reference query for `top_neighbours`.
TOP_NEIGHBOURS_SQL = """
WITH cells AS (
    SELECT vec_id, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings
), usable AS (
    SELECT vec_id, place, floor(256 * x) AS x FROM cells
    WHERE vec_id NOT IN (SELECT vec_id FROM cells WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, sum(q.x * c.x)::BIGINT AS score
    FROM usable q JOIN usable c ON q.place = c.place AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
    GROUP BY ALL
), ranked AS (
    SELECT query_id,
        (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
        vec_id, score
    FROM scores
)
SELECT * FROM ranked WHERE rank <= 5
"""

# Brute-force DuckDB reference query for `mine_sample_hard_negatives`.
HARD_NEGATIVES_SQL = """
WITH cells AS (
    SELECT vec_id, label, generate_subscripts(embedding, 1) AS place, unnest(embedding)::DOUBLE AS x
    FROM embeddings WHERE label IS NOT NULL
), usable AS (
    SELECT vec_id, label, place, floor(256 * x) AS x FROM cells
    WHERE vec_id NOT IN (SELECT vec_id FROM cells WHERE x IS NULL OR NOT isfinite(x))
), scores AS (
    SELECT a.vec_id AS anchor_id, c.vec_id, a.label = c.label AS is_alike,
        sum(a.x * c.x)::BIGINT AS score
    FROM usable a JOIN usable c ON a.place = c.place AND a.vec_id <> c.vec_id
    WHERE a.vec_id % 100 = 0
    GROUP BY ALL
), positives AS (
    SELECT * FROM scores WHERE is_alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT p.anchor_id, p.vec_id AS positive_id,
    (row_number() OVER (PARTITION BY p.anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT
        AS rank,
    n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scores n ON p.anchor_id = n.anchor_id AND NOT n.is_alike
WHERE 100 * n.score BETWEEN 80 * p.score AND 100 * p.score
QUALIFY rank <= 5
"""

# Brute-force DuckDB reference query for `benchmark_matches`.
BENCHMARK_MATCHES_SQL = r"""
WITH terms AS (
    SELECT doc_id, item_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id, text FROM benchmark)
), counts AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        (sum(count(*)) OVER (PARTITION BY doc_id))::BIGINT AS n_terms
    FROM terms WHERE doc_id IS NOT NULL GROUP BY doc_id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS all_terms FROM counts
), scores AS (
    SELECT terms.item_id, counts.doc_id, sum(
        floor(1000 * ln((2 * n_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 12 * (75 + 25 * n_terms * n_docs // all_terms)))
    )::BIGINT AS score
    FROM terms JOIN counts USING (term), corpus WHERE terms.item_id IS NOT NULL GROUP BY ALL
)
SELECT item_id,
    (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank,
    doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""


@stores_only_its_result
def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1024-token sequences and return each piece's position."""
    pieces = tokenize_pieces(_read_documents(spark, data_dir))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after resizing to 17."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8("text")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    shard_after_resize = shard_for_key(
        F.col("doc_id"), build_uniform_tree(N_SHARDS + 1)
    )
    return assign_shards(docs, build_uniform_tree(N_SHARDS)).withColumn(
        "grown_shard", shard_after_resize
    )


@stores_only_its_result
def top_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five other vectors by inner product for every fiftieth vector."""
    vectors = quantize_embeddings(_read_embeddings(spark, data_dir))
    return top_inner_products(vectors.where(F.col("vec_id") % 50 == 0), vectors)


@stores_only_its_result
def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a word-level Katz language model trained on 90% of the documents."""
    corpus = encode_corpus(
        _read_documents(spark, data_dir), training=_assign_fold(10) != 0
    )
    model = fit_katz(corpus)
    train_tokens = F.lit(model.discounting.n_tokens).cast("long").alias("train_tokens")
    score_per_token = (F.col("score") / F.col("n_tokens")).alias("score_per_token")
    return model.score(corpus).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        score_per_token,
    )


@stores_only_its_result
def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links (cosine similarity >= 0.9) and resulting group.

    Every row includes the audited ``recall``, which is null if there were too few links to
    estimate it.
    """
    groups = find_near_duplicate_embeddings(_read_embeddings(spark, data_dir))
    recall = F.lit(groups.recall).cast("double")
    n_links = F.lit(groups.n_audited_links)
    return groups.rows.withColumns(
        {"recall": recall, "n_audited_links": n_links.cast("long")}
    )


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps the document."""
    return near_duplicate_components(_read_documents(spark, data_dir)).drop("key")


@stores_only_its_result
def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate 200-byte substrings and hash the remaining text."""
    n_bytes = F.length(utf8("text")).cast("long")
    return remove_duplicate_substrings(
        _read_documents(spark, data_dir).select("doc_id", "text")
    ).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


@stores_only_its_result
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count, with round-robin source weights of 1, 2 and 3."""
    docs_with_metrics = measure_documents(
        _read_documents(spark, data_dir).select("doc_id", "source", "text")
    )
    mixed = mix_sources(docs_with_metrics.drop("text"), SOURCE_WEIGHTS)
    sampled_size = (F.col("size") * F.col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_size, "copies", "source"
    )


@stores_only_its_result
def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out 25% of the documents from training."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", _assign_fold(4) == 2)
    identifier = fit_language_identifier(docs.where(~F.col("held_out")))
    return identifier.identify(docs.select("doc_id", "held_out", "text")).drop("text")


def mine_sample_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Mine up to five hard negatives for each of the top five positives of every 100th vector."""
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


@stores_only_its_result
def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 20% of the documents from training.

    Only positive labels are used; documents labelled as bad are treated as unlabelled.
    """
    docs = _read_documents(spark, data_dir).select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "text"
    )
    docs_with_signals = materialize(with_text_signals(docs).drop("text"), "signals")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    positive_labels = labels.where("quality = 1").select("doc_id", "quality").distinct()
    training = docs_with_signals.where(~F.col("held_out")).join(
        positive_labels, "doc_id", "left"
    )
    classifier = fit_quality_classifier(training, F.col("quality") == 1)
    return classifier.score(docs_with_signals, QUALITY_THRESHOLD).drop("signals")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return rank_documents(_read_documents(spark, data_dir), items)


def _assign_fold(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the columns of ``docs``. Every stage handles very long texts without
truncation, returns no rows for empty input, and is unaffected by extra columns of any name.

Filter-only stages persist their filter decisions in the shared folder and apply them to ``docs``,
which avoids writing another copy of the texts. Other stages write their output there as Parquet.
Each stage deletes its intermediate tables before returning.
"""

from collections.abc import Callable, Sequence
from inspect import unwrap

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.frames import (
    nest_input_columns,
    document_key,
    materialize,
    stores_only_its_result,
    unnest_input_columns,
)
from rollbook.llm.language_id import fit_language_identifier
from rollbook.llm.minhash_dedup import drop_near_duplicates
from rollbook.llm.mixing import measure_documents, mix_sources, explode_copies
from rollbook.llm.packing import pack_pieces
from rollbook.llm.queries import SOURCE_WEIGHTS
from rollbook.llm.substring_dedup import remove_duplicate_substrings
from rollbook.llm.tokenizing import tokenize_pieces


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the labelled languages.

    Unlabelled rows are classified like any other row. If no row has a label, all texts containing
    letters are kept.
    """
    return unnest_input_columns(
        nest_input_columns(docs, key=document_key()).join(
            _rejected_keys(docs), "key", "left_anti"
        )
    )


@stores_only_its_result
def _rejected_keys(docs: DataFrame) -> DataFrame:
    keyed_df = docs.select(document_key().alias("key"), "text")
    classified_df = fit_language_identifier(docs).identify(keyed_df)
    return classified_df.where("rejected").select("key").distinct()


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per near-duplicate group, by smallest id. Texts without words are all kept."""
    return drop_near_duplicates(docs)


@stores_only_its_result
def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of 200 bytes or more, and drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Rows without duplicate substrings, including null
    and empty texts, are unchanged.
    """
    row_without_text = F.struct("*").withField("text", F.lit(""))
    deduped_df = remove_duplicate_substrings(
        docs.select("doc_id", "text", row_without_text.alias("row"))
    )
    is_unchanged = F.size("spans") == 0
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length("kept_text")
        )
        row = row.withField("n_chars", n_chars)
    return unnest_input_columns(
        deduped_df.where(is_unchanged | (F.col("kept_text") != "")).withColumn(
            "row", row
        )
    )


@stores_only_its_result
def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each row zero to three times so that sources match their target weights.

    A null source is treated as a separate source, and a null text counts as zero words.
    """
    nested_df = nest_input_columns(
        docs, **{name: F.col(name) for name in ("doc_id", "source", "text")}
    )
    return unnest_input_columns(
        explode_copies(
            mix_sources(measure_documents(nested_df).drop("text"), SOURCE_WEIGHTS)
        )
    )


@stores_only_its_result
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ``ids`` of each document piece and its position in a 1024-token sequence.

    Duplicate rows are packed once per occurrence. The zero-based ``copy`` index distributes copies
    across sequences as widely as unrelated pieces. A null or empty text yields a single end token.
    """
    pieces_df = tokenize_pieces(docs)
    copy_index = F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("copy")
    piece_counts_df = pieces_df.groupBy(*pieces_df.columns).count()
    distinct_df = materialize(
        piece_counts_df.withColumn("number", F.monotonically_increasing_id()),
        "token-ids",
    )
    # Plan placements without the token ids, so the ids are shuffled once per piece, not per copy.
    copies_df = distinct_df.select("number", "doc_id", "piece", "length", copy_index)
    placements_df = pack_pieces(copies_df, identity=("doc_id", "copy", "piece"))
    packed_df = distinct_df.join(
        placements_df.select("number", "copy", "sequence_id", "offset"), "number"
    )
    return packed_df.drop("number", "count").withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, keeping only the final output in storage."""
    return _last_result(spark, sf_dir, [stage for _, stage in STAGES])


@stores_only_its_result
def _last_result(
    spark: SparkSession, sf_dir: str, stages: Sequence[Callable]
) -> DataFrame:
    """Run stages recursively, writing each output once and deleting it after the next stage."""
    *upstream_stages, final_stage = stages
    if upstream_stages:
        docs = _last_result(spark, sf_dir, upstream_stages)
    else:
        docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return unwrap(final_stage)(spark, docs, sf_dir)

"""Round-trip digests for verifying that chat formatting is lossless."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.llm.chat_layouts import normalize_turns
from rollbook.llm.chat_template import format_chats, extract_masked_texts, parse_turns
from rollbook.llm.frames import materialize

# DuckDB equivalent of `digest_chats`, run against the `conversations` table.
CHAT_DIGESTS_SQL = r"""
WITH turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations
), joined AS (
    SELECT conv_id, count(*) AS n_turns,
        string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn, role, text) AS whole,
        string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn, role, text) AS trained
    FROM turns GROUP BY conv_id
)
SELECT conv_id, n_turns, sha256(whole) AS turns_sha256, length(trained) AS loss_chars,
    sha256(trained) AS loss_sha256,
    length(whole) + 18 * n_turns + len(regexp_extract_all(whole, '<\\*(/?turn|text)>'))
        AS formatted_chars
FROM joined
"""


def digest_chats(records_df: DataFrame) -> DataFrame:
    """Format conversations, parse the output back, and hash the turns and the loss-mask text.

    ``records_df`` has ``conv_id``, ``part`` and a ``record`` in any supported layout. Returns, per
    conversation, ``n_turns``, ``turns_sha256`` (over each turn's role, newline, text and newline),
    ``loss_chars`` and ``loss_sha256`` (over the text in the loss mask), and ``formatted_chars``.

    Parts are formatted and parsed independently. Partial SHA-256 digests cannot be combined, so
    multipart conversations are merged before hashing; single-part conversations are not shuffled.

    Texts are never truncated. A record that cannot be parsed into turns raises an error with the
    reason. Null ids form one conversation, extra columns are ignored, and empty input returns no
    rows.
    """
    records_df = records_df.select("conv_id", "part", "record")
    part_counts_df = records_df.groupBy(F.col("conv_id").alias("split_id")).count()
    multipart_ids_df = materialize(part_counts_df.where("count > 1"), "conversations")
    join_condition = F.col("conv_id").eqNullSafe(F.col("split_id"))
    single_part_df, multipart_df = (
        _round_trip_parts(records_df.join(multipart_ids_df, join_condition, how))
        for how in ("anti", "semi")
    )
    return (
        single_part_df.drop("part")
        .unionByName(_merge_parts(multipart_df))
        .transform(_compute_digests)
    )


def _round_trip_parts(records_df: DataFrame) -> DataFrame:
    """Format each part, then parse its ``lines`` and loss-mask text back from the output."""
    formatted = F.col("formatted")
    newline = F.lit("\n")

    def serialize_turn(turn: Column) -> Column:
        return F.concat(turn["role"], newline, turn["text"], newline)

    error_message = F.format_string(
        "conversation %s cannot be formatted: %s", "conv_id", "problem"
    )
    turns = F.coalesce("turns", F.raise_error(error_message))
    return format_chats(normalize_turns(records_df).withColumn("turns", turns)).select(
        "conv_id",
        "part",
        F.transform(parse_turns(formatted), serialize_turn).alias("lines"),
        F.array_join(extract_masked_texts(formatted, F.col("loss_spans")), "").alias(
            "trained"
        ),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )


def _merge_parts(parts_df: DataFrame) -> DataFrame:
    grouped_df = parts_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("part", "lines", "trained"))).alias(
            "parts"
        ),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    return grouped_df.select(
        "conv_id",
        F.flatten("parts.lines").alias("lines"),
        F.array_join("parts.trained", "").alias("trained"),
        "formatted_chars",
    )


def _compute_digests(chats_df: DataFrame) -> DataFrame:
    return chats_df.select(
        "conv_id",
        F.size("lines").cast("long").alias("n_turns"),
        F.sha2(F.array_join("lines", ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        "formatted_chars",
    )

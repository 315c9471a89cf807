"""Synthetic documents and vectors for tests."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
EMBEDDING_SCHEMA = "vec_id long, embedding array<float>"

SYLLABLES = {
    "aa": ["ka", "mi", "to", "ra", "su", "ne", "yo", "ki"],
    "bb": ["sch", "ür", "ent", "ung", "ber", "ich", "ßt", "au"],
    "cc": ["é", "oux", "lle", "que", "ai", "on", "çè", "ier"],
}

# Names that collide with the operators' temporary columns, plus some that need escaping.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "bucket",
    "rank",
    "count",
    "best",
    "cut",
    "parsed",
    "a.b",
    "odd `name`",
]

INVALID_VECTORS = [None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0]]


def generate_text(seed: int, n_words: int, lang: str = "aa") -> str:
    """Generate random text in a synthetic language."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with random tokens."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"x{rng.getrandbits(40)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int) -> list[tuple]:
    """Build rows with null, empty, blank and long texts, duplicate rows and IDs, and a null ID."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "É é 😀\x00 z" * 3,
        "w" * 5000,
        generate_text(1, 40_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row_id = first_id + len(texts)
    shared_id = first_id + len(texts) + 1
    rows += [(duplicate_row_id, generate_text(2, 60))] * 2 + [
        (shared_id, generate_text(3, 50)),
        (shared_id, generate_text(4, 50)),
    ]
    return [*rows, (None, generate_text(5, 30))]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, text[, lang[, source]]) rows, adding conflicting columns."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return with_conflicting_columns(spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA))


def make_embeddings_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from (id, vector) rows, adding conflicting columns."""
    converted_rows = [
        (i, vector.tolist() if isinstance(vector, np.ndarray) else vector)
        for i, vector in rows
    ]
    return with_conflicting_columns(
        spark.createDataFrame(converted_rows, EMBEDDING_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each conflicting column with its name as its value, and coalesce to two partitions."""
    local_df = df.sparkSession.createDataFrame(df.toArrow(), df.schema)
    return local_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).coalesce(2)


def preserves_conflicting_columns(rows: list) -> bool:
    """Return whether the conflicting columns are unchanged in the collected rows."""
    return all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def is_native_plan(df: DataFrame) -> bool:
    """Return whether the physical plan runs without Python on the executors."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return not re.search("Python|Pandas|Arrow|ExistingRDD", plan)


def get_component_min_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the minimum non-null ID in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in list(components[b]):
                components[node] = components[a]
    return [
        min({ids[node] for node in component} - {None}, default=None)
        for component in components
    ]

"""DataFrame steps that several corpus operators share."""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import wraps
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem
from rollbook.session import overridden
from rollbook.workspace import get_shared_folder

KEY_SCHEMA = "struct<high: long, low: long>"

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Spark's own batch sizes suit narrow rows; with whole texts they cost hundreds of MB per task.
_BATCH_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
# Row groups stay small even where a single value has megabytes.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}
_SCRATCH_FOLDER: ContextVar[str | None] = ContextVar("scratch_folder", default=None)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Compute rows once into the shared folder, and release the shuffle files that led to them."""
    return _store(rows, _new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`stored`, for a table that nothing reads after the ``with`` block."""
    with _scratch_folder(rows.sparkSession) as folder:
        yield _store(rows, f"{folder}/rows")


def stores_only_its_result(step: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make a step store what it returns, and delete the tables that it stored on the way.

    The step's first argument is a table or a session. All of it runs with :func:`small_batches`.
    """

    @wraps(step)
    def run(source: DataFrame | SparkSession, *arguments, **settings) -> DataFrame:
        spark = source.sparkSession if isinstance(source, DataFrame) else source
        path = _new_scratch_path(spark, step.__name__.strip("_"))
        with use_small_batches(spark), _scratch_folder(spark) as folder:
            outer = _SCRATCH_FOLDER.set(folder)
            try:
                return _store(step(source, *arguments, **settings), path)
            finally:
                _SCRATCH_FOLDER.reset(outer)

    return run


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Batch sizes that suit whole texts, for a ``with`` block. Sizes that the user set stay."""
    unset = [name for name in _BATCH_DEFAULTS if spark.conf.get(name, None) is None]
    return overridden(spark, {name: _BATCH_DEFAULTS[name] for name in unset})


def _scratch_folder(spark: SparkSession):
    shared = get_shared_folder(spark)
    return FileSystem(spark, shared).staging_folder(shared)


def _new_scratch_path(spark: SparkSession, purpose: str) -> str:
    return (
        f"{_SCRATCH_FOLDER.get() or get_shared_folder(spark)}/{purpose}-{uuid4().hex}"
    )


def _store(rows: DataFrame, path: str) -> DataFrame:
    with use_small_batches(rows.sparkSession), overridden(
        rows.sparkSession, _SHUFFLE_CLEANUP_CONF
    ):
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def utf8(text: Column | str) -> Column:
    """The bytes of a text; none for null."""
    return F.coalesce(text, F.lit("")).cast("binary")


def uniform(*values: Column | str) -> Column:
    """A draw strictly between 0 and 1 that depends on the values alone."""
    return (F.shiftrightunsigned(F.xxhash64(*values), 12) + 0.5) / float(1 << 52)


def hash_bucket(buckets: Column | int, *values: Column | str) -> Column:
    """A number from 0 to ``buckets - 1`` that depends on the values alone."""
    return F.pmod(F.xxhash64(*values), F.lit(buckets)).cast("int")


def fingerprint(value: Column | str) -> Column:
    """A 128-bit hash by which copies of a large value can be grouped and joined."""
    return F.struct(
        F.xxhash64(value).alias("high"), F.xxhash64(F.lit(1), value).alias("low")
    )


def document_key(
    doc_id: Column | str = "doc_id", text: Column | str = "text"
) -> Column:
    """A join key that is never null and tells apart different texts under one id."""
    return F.struct(F.xxhash64(doc_id).alias("high"), F.xxhash64(text).alias("low"))


def nest_input_columns(rows: DataFrame, **working: Column) -> DataFrame:
    """Working columns beside the caller's, which move into the struct ``row`` so none clash."""
    return rows.select(
        F.struct("*").alias("row"),
        *(value.alias(name) for name, value in working.items()),
    )


def unnest_input_columns(
    rows: DataFrame, results: Mapping[str, Column] | None = None
) -> DataFrame:
    """The caller's columns again, followed by results, which replace columns of their name."""
    results = results or {}
    kept = [
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return rows.select(
        *(F.col("row")[name].alias(name) for name in kept),
        *(value.alias(name) for name, value in results.items()),
    )


def with_rank(
    rows: DataFrame, group: str, order: Sequence[str], n_rows: int
) -> DataFrame:
    """Add ``rank``, gapless from 0 in each group, without giving any task a whole group.

    Rows are dealt by a hash of ``order`` into about ``sqrt(n_rows)`` buckets. A row's rank is its
    place in its bucket plus the sizes of the group's earlier buckets. ``group`` is never null.
    """
    dealt = rows.withColumn("bucket", hash_bucket(math.isqrt(n_rows) + 1, *order))
    earlier = F.sum("count").over(Window.partitionBy(group).orderBy("bucket")) - F.col(
        "count"
    )
    offsets = (
        dealt.groupBy(group, "bucket")
        .count()
        .select(group, "bucket", earlier.alias("rank"))
    )
    place = F.row_number().over(Window.partitionBy(group, "bucket").orderBy(*order)) - 1
    ranked = dealt.join(offsets, [group, "bucket"]).withColumn(
        "rank", F.col("rank") + place
    )
    return ranked.drop("bucket")

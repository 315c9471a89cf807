"""Operators that measure their input size to choose an execution strategy."""

import math
from collections.abc import Callable, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem
from rollbook.functions.sql_text import quoted
from rollbook.workspace import checkpointed, written

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_WINDOW_ROWS = 1_000_000
ROWS_PER_TASK = 250_000
_FILES_PER_CORE = 4
_BYTES_PER_CORE = 128 << 20
_LINES_PER_SLICE = 10_000


def materialize_if_small(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame | None:
    """Return ``df`` as a local DataFrame, or None if it exceeds the row or byte limit.

    The size is measured on the executors, so rows are only collected to the driver if they fit.
    """
    size_check_df = df.limit(max_rows + 1).select(
        _fits_broadcast(df, max_rows).alias("fits"),
        F.expr("collect_list(struct(*)) AS rows"),
    )
    exploded_df = size_check_df.selectExpr(
        "fits", "explode_outer(if(fits, rows, NULL)) AS row"
    )
    fits, row_mask, *columns = (
        exploded_df.selectExpr("fits", "row IS NOT NULL", "row.*").toArrow().columns
    )
    if not fits[0].as_py():
        return None
    table = pa.table(
        [column.filter(row_mask).combine_chunks() for column in columns], df.columns
    )
    return df.sparkSession.createDataFrame(table, df.schema)


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Checkpoint an aggregate before a join, adding a broadcast hint if it is small enough.

    Otherwise the join shuffles two plain tables, which adaptive query execution (AQE) requires in
    order to split a skewed key.
    """
    checkpointed_df = checkpointed(df)
    ((fits,),) = checkpointed_df.select(
        _fits_broadcast(checkpointed_df, max_rows)
    ).collect()
    return F.broadcast(checkpointed_df) if fits else checkpointed_df


def _fits_broadcast(df: DataFrame, max_rows: int) -> Column:
    """Return an aggregate expression that is true if ``df`` is within the broadcast limits."""

    def byte_size_sql(name: str, dtype: str) -> str:
        if dtype.startswith(("array", "map", "struct")):
            return f"8L + coalesce(octet_length(to_json({name})), 0)"
        return (
            f"8L + coalesce(octet_length({name}), 0)"
            if dtype in ("string", "binary")
            else "8L"
        )

    row_size_sql = " + ".join(
        byte_size_sql(quoted(name), dtype) for name, dtype in df.dtypes
    )
    return F.expr(
        f"count(*) <= {max_rows} AND coalesce(sum({row_size_sql}), 0) <= {MAX_BROADCAST_BYTES}"
    )


def repartition_if_small(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small DataFrame across all cores before an expensive transformation.

    Streams and scans of many files or bytes already have enough parallelism and are not shuffled.
    """
    spark = df.sparkSession
    n_cores = spark.sparkContext.defaultParallelism
    if df.isStreaming or len(files := df.inputFiles()) >= _FILES_PER_CORE * n_cores:
        return df
    n_bytes = sum(FileSystem(spark, path).size(path) for path in map(unquote, files))
    return (
        df if n_bytes >= _BYTES_PER_CORE * n_cores else df.repartition(n_cores, *keys)
    )


def get_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a multiple of the core count that keeps partitions within about ``ROWS_PER_TASK``."""
    n_cores = spark.sparkContext.defaultParallelism
    return n_cores * max(1, math.ceil(n_rows / (ROWS_PER_TASK * n_cores)))


def repartition_by_row_count(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition up to ``n_rows`` rows by ``keys``, scaling the partition count with ``n_rows``.

    Spark sizes tasks by compressed bytes and never exceeds the configured shuffle partitions. Rows
    with repeated labels expand to many times their compressed size when grouped or sorted.
    """
    if n_rows <= ROWS_PER_TASK:
        return df.repartition(*keys)
    return df.repartition(get_num_partitions(df.sparkSession, n_rows), *keys)


def concat_lines_in_order(lines: DataFrame, key: str, separator: str) -> DataFrame:
    """Concatenate the ``line`` values for each key, ordered by ``position``.

    Bounded slices are sorted and concatenated in parallel, so the final aggregation only has to
    combine the partial strings.
    """
    sorted_lines = F.sort_array(F.collect_list(F.struct("position", "line")))["line"]
    concat_expr = F.array_join(sorted_lines, separator).alias("line")
    slices = lines.groupBy(
        key, F.expr(f"position div {_LINES_PER_SLICE} AS slice")
    ).agg(concat_expr)
    return slices.withColumnRenamed("slice", "position").groupBy(key).agg(concat_expr)


def numbered(
    source: DataFrame,
    group_keys: Sequence[str],
    order: Sequence[str],
    transform: Callable[[DataFrame], DataFrame] = lambda df: df,
    max_window_rows: int = MAX_WINDOW_ROWS,
    merged_by: Sequence[str] = (),
) -> DataFrame:
    """Return ``transform(source)`` with a 1-based row number per group in ``position``.

    ``transform`` may filter, merge and extend a group's rows. Afterwards, ``order`` must be unique
    within each group and ``group_keys`` must be non-null. If all groups are small, the transform
    and the numbering share one shuffle. Otherwise groups are split across tasks. In both cases
    the number of tasks scales with the row count.

    If ``transform`` deduplicates, and therefore keeps most rows, pass its deduplication keys as
    ``merged_by``. Large groups are then split across tasks for the transform as well.
    """
    sizes = (
        source.groupBy(*group_keys)
        .count()
        .select(F.max("count"), F.sum("count"))
        .first()
    )
    max_group_size, n_rows = (size or 0 for size in sizes)
    if max_group_size <= max_window_rows:
        position = (
            F.row_number()
            .over(Window.partitionBy(*group_keys).orderBy(*order))
            .cast("long")
        )
        df = transform(repartition_by_row_count(source, n_rows, *group_keys))
        # Spark skips this second shuffle unless a join in ``transform`` changed the partitioning.
        return repartition_by_row_count(df, n_rows, *group_keys).withColumn(
            "position", position
        )

    # Range-partition into slices, number each slice's rows, and offset by the preceding slices.
    # Range boundaries are sampled, so write the slices to storage before reading them twice.
    df = transform(
        repartition_by_row_count(source, n_rows, *group_keys, *merged_by)
        if merged_by
        else source
    )
    partition_args = (
        [get_num_partitions(source.sparkSession, n_rows)]
        if n_rows > ROWS_PER_TASK
        else []
    )
    partitioned_df = df.repartitionByRange(*partition_args, *group_keys, *order)
    sliced_df = written(
        partitioned_df.withColumn("slice", F.spark_partition_id()), "slices"
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*group_keys).orderBy("slice")
    )
    offsets = (
        sliced_df.groupBy(*group_keys, "slice")
        .count()
        .select(
            *group_keys, "slice", (cumulative_count - F.col("count")).alias("offset")
        )
    )
    slice_row_number = F.row_number().over(
        Window.partitionBy(*group_keys, "slice").orderBy(*order)
    )
    joined_df = repartition_by_row_count(sliced_df, n_rows, *group_keys, "slice").join(
        offsets, [*group_keys, "slice"]
    )
    return joined_df.select(
        *df.columns, (F.col("offset") + slice_row_number).alias("position")
    )

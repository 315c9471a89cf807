"""Partitioned Parquet outputs, where a rerun overwrites only the partitions it has rows for."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.filesystem import literal_glob
from rollbook.session import overridden


def replace_partitions(
    df: DataFrame, path: str, key: str, order: Sequence[str] = ()
) -> None:
    """Write ``df`` partitioned by ``key``, leaving other existing partitions untouched.

    There is no shuffle, so a large partition is written by every task that holds its rows.
    """
    (
        df.sortWithinPartitions(key, *order)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(key)
        .parquet(path)
    )


def read_partitions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned output in its original column order, even if it is empty."""
    return spark.read.schema(schema).parquet(literal_glob(path)).select(*schema.names)


def replace_together(
    tables: Mapping[str, DataFrame], path: str, key: str, order: Sequence[str] = ()
) -> None:
    """Write several tables to one dataset so that all rows for a key are overwritten together.

    Dynamic overwrite only replaces partitions that have new rows, so a separate flags table would
    keep stale flags for a survey that no longer has any. The tables therefore share partitions,
    each stored as its own struct column alongside the ``key`` and ``order`` columns.
    """

    def wrap_in_struct(name: str, table: DataFrame) -> DataFrame:
        shared_columns = [column for column in (key, *order) if column in table.columns]
        return table.selectExpr(*shared_columns, f"struct(*) AS {name}")

    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        (wrap_in_struct(name, table) for name, table in tables.items()),
    )
    # Rebalancing writes one file per small partition and splits large ones. Per-file overhead
    # dominates the write, so even a tiny partition is worth its own task.
    small_partition_conf = {
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
    }
    with overridden(combined_df.sparkSession, small_partition_conf):
        replace_partitions(combined_df.hint("rebalance", key), path, key, order)


def read_named_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one of the tables written by ``replace_together``."""
    return (
        spark.read.parquet(literal_glob(path))
        .where(f"{name} IS NOT NULL")
        .select(f"{name}.*")
    )

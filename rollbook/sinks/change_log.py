"""A change log for a large keyed table that receives small streaming upserts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem, literal_glob
from rollbook.sinks.partitions import replace_partitions
from rollbook.sinks.snapshots import SnapshotTable
from rollbook.vocabulary import column_names


class ChangeLog:
    """A merge-on-read table with changes partitioned by batch; reads keep the latest row per key.

    A retried batch overwrites its own partition. Every ``max_batches`` batches, the current rows
    are saved as a snapshot, so a read scans at most the snapshot plus that many batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        max_batches: int = 16,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._keys = keys
        self._max_batches = max_batches
        # A snapshot's version is the ID of the first batch not included in it.
        self._snapshot = SnapshotTable(spark, f"{path}/snapshots", schema)

    def record(self, updates: DataFrame, batch_id: int) -> None:
        """Log the rows that a streaming aggregation emitted in update mode."""
        df = updates.withColumn("batch_id", F.lit(batch_id))
        replace_partitions(df, f"{self._path}/changes", "batch_id")
        if batch_id + 1 - self._snapshot.version() >= self._max_batches:
            self._snapshot.replace(self.read(), batch_id + 1)

    def changes(self, *batch_ids: int) -> DataFrame:
        """Read the rows logged by the given batches, with their ``batch_id``."""
        root = f"{self._path}/changes"
        fs = FileSystem(self._spark, self._path)
        partition_dirs = filter(
            fs.exists, (f"{root}/batch_id={batch_id}" for batch_id in batch_ids)
        )
        batch_id_sql = (
            "bigint(substring_index(split_part(_metadata.file_path, '/', -2), '=', -1))"
        )
        df = self._spark.read.schema(self._schema).parquet(
            *map(literal_glob, partition_dirs)
        )
        return df.withColumn("batch_id", F.expr(batch_id_sql))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        first_batch_id = self._snapshot.version()
        value_columns = [
            name for name in column_names(self._schema) if name not in self._keys
        ]
        return (
            self.changes(*range(first_batch_id, first_batch_id + self._max_batches))
            .union(self._snapshot.read().withColumn("batch_id", F.lit(-1)))
            .groupBy(*self._keys)
            .agg(*(F.max_by(name, "batch_id").alias(name) for name in value_columns))
        )

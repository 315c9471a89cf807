"""Tables written in batches, where each batch supersedes earlier rows for the keys it covers."""

from collections.abc import Mapping
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem, parallel_map, literal_glob

_COMMIT_MARKER = "_COMPLETE"
_COVERED_KEYS_TABLE = "covered"


class BatchedTables:
    """Tables stored as one folder per batch and one subfolder per table, regardless of key count.

    For each key, reads return only the rows from the latest committed batch that covers it, even
    if that batch has no rows for the key. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str, key: str):
        self._spark = spark
        self._path = path
        self._key = key
        self._store = FileSystem(spark, path)

    def append(self, keys: DataFrame, tables: Mapping[str, DataFrame]) -> None:
        """Write a batch that covers ``keys``, and commit it once all its tables are written."""
        batch_id = len(self._batches()) + 1
        batch_dir = f"{self._path}/batch-{batch_id:08d}-{uuid4().hex[:8]}"
        batch_tables = {**tables, _COVERED_KEYS_TABLE: keys.select(self._key)}

        def write_table(table_name: str) -> None:
            df = batch_tables[table_name].withColumn("batch", F.lit(batch_id))
            df.sortWithinPartitions(self._key).write.parquet(
                f"{batch_dir}/{table_name}"
            )

        parallel_map(write_table, batch_tables)
        self._store.write_text(f"{batch_dir}/{_COMMIT_MARKER}", "")

    def read(self, table_name: str) -> DataFrame:
        """Read a table, keeping only rows from the latest committed batch for each key."""
        batch_dirs = self._batches()
        if not batch_dirs:
            raise FileNotFoundError(f"No complete batch at {self._path}")
        df, covered_keys = (
            self._spark.read.parquet(
                *(literal_glob(f"{path}/{table}") for path in batch_dirs)
            )
            for table in (table_name, _COVERED_KEYS_TABLE)
        )
        latest_batches = covered_keys.groupBy(self._key).agg(
            F.max("batch").alias("batch")
        )
        return df.join(latest_batches, [self._key, "batch"], "semi").select(
            *df.columns[:-1]
        )

    def _batches(self) -> list[str]:
        markers = self._store.files(
            f"{literal_glob(self._path)}/batch-*/{_COMMIT_MARKER}"
        )
        return [marker.removesuffix(f"/{_COMMIT_MARKER}") for marker in markers]

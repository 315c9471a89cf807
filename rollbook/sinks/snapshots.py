"""Versioned snapshots of a small table that is replaced repeatedly under concurrent reads."""

import re
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from rollbook.filesystem import FileSystem, literal_glob
from rollbook.sources.tables import create_empty_table

_COMMIT_MARKER = "_COMPLETE"
_VERSION_PATTERN = re.compile(rf"/v(\d+)-[0-9a-f]+/{_COMMIT_MARKER}$")


class SnapshotTable:
    """A directory of numbered Parquet versions, where the latest committed version is current.

    Each version gets its own subdirectory and a commit marker once fully written, so an
    interrupted write leaves the previous version readable. Concurrent writers are not supported.
    Old versions remain until the storage retention policy expires them.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._store = FileSystem(spark, path)

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if none is committed."""
        versions = self._versions()
        if not versions:
            return create_empty_table(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(
            literal_glob(versions[max(versions)])
        )

    def version(self) -> int:
        """Return the current version number, or 0 if none is committed."""
        return max(self._versions(), default=0)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Commit ``df`` as the current version. It may be derived from ``read``."""
        version = version or self.version() + 1
        version_dir = f"{self._path}/v{version:08d}-{uuid4().hex[:8]}"
        df.write.parquet(version_dir)
        self._store.write_text(f"{version_dir}/{_COMMIT_MARKER}", "")

    def _versions(self) -> dict[int, str]:
        markers = self._store.files(f"{literal_glob(self._path)}/v*/{_COMMIT_MARKER}")
        return {
            int(match[1]): marker.removesuffix(f"/{_COMMIT_MARKER}")
            for marker in markers
            if (match := _VERSION_PATTERN.search(marker))
        }

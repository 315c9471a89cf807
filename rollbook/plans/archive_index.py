"""A persistent, searchable index of survey files with incremental refresh."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.failures import STORAGE_ERROR
from rollbook.filesystem import FileSystem
from rollbook.sinks.snapshots import SnapshotTable
from rollbook.sources import archive
from rollbook.sources.listing import list_files
from rollbook.sources.stored_files import FILES_PER_JOB, ListedFile, decode_stored_files
from rollbook.sources.tables import create_empty_table
from rollbook.workspace import written

DECLARED_SCHEMA = (
    "name string, file_id bigint, file_format string, text_encoding string"
)

_SCHEMA = (
    f"{DECLARED_SCHEMA}, n_bytes bigint, modified bigint, change string, sha256 string,"
    f" {archive.FILE_STATUS_COLUMNS}"
)
_VALIDATION_STRUCT = "struct(sha256, status, reason, n_rows, variables)"
# A file's validation result can be reused if none of these fields has changed.
_FILE_STATE_STRUCT = "struct(n_bytes, modified, file_format, text_encoding)"


class ArchiveIndex:
    """An index of each archived file's validation result and, if it loads, its codebook.

    Every refresh writes a full snapshot, so readers see either the old index or the new one, and
    no stale data remains for changed or removed files. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        self._table = SnapshotTable(spark, path, _SCHEMA)

    def refresh(
        self,
        archive_dir: str,
        declared_files: DataFrame | None = None,
        formats: Sequence[str] = archive.STANDARD_FORMATS,
    ) -> DataFrame:
        """Index a directory recursively and return the updated ``files``.

        A file is only opened if it is new, if its size, modification time or declaration changed,
        or if it hit a storage error in the last refresh. ``declared_files`` may supply the columns
        of ``DECLARED_SCHEMA``, keyed by path relative to ``archive_dir``. For undeclared files, the
        format is inferred from the extension and the ID is a hash of the name.
        """
        entries = written(self._entries(archive_dir, declared_files), "archive-entries")
        decoded_files = decode_stored_files(
            self._spark, _iter_stale_files(entries), formats, digest=True
        )
        validation_results = archive.build_manifest(decoded_files).selectExpr(
            "uri", f"{_VALIDATION_STRUCT} AS fresh"
        )
        validated_entries = entries.join(validation_results, "uri", "left").selectExpr(
            "*",
            "CASE WHEN is_stale THEN fresh WHEN uri IS NOT NULL THEN earlier END AS verdict",
        )
        self._table.replace(
            validated_entries.selectExpr(
                *(
                    "name",
                    "file_id",
                    "file_format",
                    "text_encoding",
                    "n_bytes",
                    "modified",
                ),
                """CASE WHEN uri IS NULL THEN if(earlier IS NULL, 'absent', 'removed')
                        WHEN earlier.sha256 IS NULL THEN 'added'
                        WHEN earlier.sha256 = verdict.sha256 THEN 'unchanged'
                        ELSE 'replaced' END AS change""",
                "verdict.sha256",
                "if(uri IS NULL, 'missing', verdict.status) AS status",
                "if(uri IS NULL, 'the file is not in the archive', verdict.reason) AS reason",
                "verdict.n_rows",
                "verdict.variables",
            )
        )
        return self.files()

    def files(self) -> DataFrame:
        """Return each file's size, ``sha256``, ``status``, ``reason`` and any loaded ``variables``.

        ``change`` is the result of the last refresh: "added", "replaced", "unchanged", "removed",
        or "absent" for a declared file that does not exist. The status "storage_error" means that
        the file could not be fetched, and does not imply that its content is invalid.
        """
        if not self._table.version():
            raise FileNotFoundError(f"there is no index at {self._path}")
        return self._table.read()

    def codebook(self) -> DataFrame:
        """Return the variables of all loaded files, with their variable and value labels."""
        return archive.build_codebook(self.files())

    def search(self, pattern: str | None = None) -> DataFrame:
        """Find variables whose name or label matches ``pattern``, without opening data files."""
        return archive.search_codebook(self.codebook(), pattern)

    def report(self, pattern: str | None = None) -> DataFrame:
        """Return ``files`` with a sorted ``matches`` array of variable names from ``search``."""
        variable_names = F.sort_array(F.collect_list("variable")).alias("matches")
        matches = self.search(pattern).groupBy("file_id").agg(variable_names)
        report_df = self.files().drop("variables").join(matches, "file_id", "left")
        return report_df.withColumn("matches", F.coalesce("matches", F.array()))

    def _entries(self, archive_dir: str, declared_files: DataFrame | None) -> DataFrame:
        """List all existing, declared and previously indexed files, flagging the stale ones."""
        declared_files = (
            create_empty_table(self._spark, DECLARED_SCHEMA)
            if declared_files is None
            else declared_files
        )
        declarations = declared_files.selectExpr(
            "name", "struct(file_id, file_format, text_encoding) AS given"
        )
        indexed_files = self._table.read().where("status != 'missing'")
        previous_entries = indexed_files.selectExpr(
            "name", f"{_FILE_STATE_STRUCT} AS state", f"{_VALIDATION_STRUCT} AS earlier"
        )
        stale_condition = (
            f"NOT state <=> {_FILE_STATE_STRUCT} OR earlier.status = '{STORAGE_ERROR}'"
        )
        extension_sql = r"regexp_extract(name, r'\.([^./]+)$')"
        return (
            self._listing(archive_dir)
            .join(declarations, "name", "full")
            .join(previous_entries, "name", "full")
            .selectExpr(
                "* EXCEPT (given)",
                "coalesce(bigint(given.file_id), xxhash64(name)) AS file_id",
                f"if(given IS NULL, {extension_sql}, given.file_format) AS file_format",
                "given.text_encoding",
            )
            .withColumn("file_format", archive.normalized_format())
            .withColumn("is_stale", F.expr(f"uri IS NOT NULL AND ({stale_condition})"))
        )

    def _listing(self, archive_dir: str) -> DataFrame:
        """List the archive's files, including empty files but excluding the index itself."""
        if not FileSystem(self._spark, archive_dir).exists(archive_dir):
            raise FileNotFoundError(f"there is no archive at {archive_dir}")
        index_prefix = FileSystem(self._spark, self._path).uri(self._path) + "/"
        files = list_files(self._spark, archive_dir, FILES_PER_JOB)
        return files.where(~F.col("uri").startswith(index_prefix))


def _iter_stale_files(entries: DataFrame) -> Iterator[ListedFile]:
    stale_files = entries.where("is_stale").select(*ListedFile._fields[:-1])
    return (ListedFile(*row) for row in stale_files.toLocalIterator())

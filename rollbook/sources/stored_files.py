"""Fetch and decode stored files, distinguishing storage errors from file corruption."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import batched, chain
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.failures import STORAGE_ERROR
from rollbook.filesystem import (
    SKIP_FAILED_READS,
    FileSystem,
    parallel_map,
    to_reader_paths,
)
from rollbook.session import many_files
from rollbook.sources import archive
from rollbook.sources.tables import create_local_table
from rollbook.workspace import written

# Larger files are not inlined in a binary column if the task can stream them from storage.
MAX_CELL_BYTES = 256 << 20
# Maximum number of files per job, which bounds the size of the broadcast listing.
FILES_PER_JOB = 20_000

# While the driver plans the scan of one page of files, the tasks of another can run.
_MAX_CONCURRENT_PAGES = 3
_MAX_CELL_BYTES = 2**31 - 2**16
_READ_FAILURE_REASON = "the storage did not deliver the file in two attempts"
_LISTED_FILE_SCHEMA = (
    "file_id bigint, uri string, n_bytes bigint, file_format string, text_encoding string,"
    " wanted array<string>"
)


class ListedFile(NamedTuple):
    """A file to decode. ``wanted`` lists the columns to read (None for all)."""

    file_id: int
    uri: str
    n_bytes: int
    file_format: str | None
    text_encoding: str | None = None
    wanted: Sequence[str] | None = ()


def decode_stored_files(
    spark: SparkSession,
    files: Iterable[ListedFile],
    formats: Sequence[str],
    digest: bool = False,
) -> DataFrame:
    """Run ``archive.decode_files`` on stored files and materialize the rows in the shared directory.

    Every file gets exactly one status. After a storage error, a file is retried through Hadoop
    regardless of size, up to the 2 GB limit of a binary value. If the retry also fails, its status
    is "storage_error", never "unreadable".
    """

    def decode_page(page: Sequence[ListedFile], max_cell_bytes: int) -> DataFrame:
        fetched_df = _fetch_files(spark, page, max_cell_bytes)
        return archive.decode_files(
            fetched_df, F.col("wanted"), formats, digest, is_spread=True
        )

    def decode_with_retry(page: Sequence[ListedFile]) -> list[DataFrame]:
        results = []
        for max_cell_bytes in (MAX_CELL_BYTES, _MAX_CELL_BYTES):
            decoded_df = written(decode_page(page, max_cell_bytes), "decoded")
            results.append(
                decoded_df.where(f"status IS DISTINCT FROM '{STORAGE_ERROR}'")
            )
            processed_uris = {
                row.uri
                for row in archive.build_manifest(results[-1]).select("uri").collect()
            }
            if not (page := [file for file in page if file.uri not in processed_uris]):
                return results
        error_fields = {
            "table": "quarantine",
            "status": STORAGE_ERROR,
            "reason": _READ_FAILURE_REASON,
        }
        failed_df = create_local_table(spark, page, _LISTED_FILE_SCHEMA).drop("wanted")
        return [
            *results,
            failed_df.withColumns(
                {name: F.lit(value) for name, value in error_fields.items()}
            ),
        ]

    dfs = [decode_page([], 0).limit(0)]
    with many_files(spark):
        for pages in batched(batched(files, FILES_PER_JOB), _MAX_CONCURRENT_PAGES):
            dfs += chain.from_iterable(parallel_map(decode_with_retry, pages))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def read_columns(
    spark: SparkSession,
    files: Sequence[ListedFile],
    column_types: Mapping[int, str],
    inline: bool,
) -> DataFrame:
    """Run ``archive.decode_columns`` on validated files, loaded ``inline`` or opened by tasks."""
    with many_files(spark):
        fetched_df = _fetch_files(
            spark, files, _MAX_CELL_BYTES if inline else 0, strict=True
        )
    return archive.decode_columns(fetched_df, files[0].file_format, column_types)


def read_as_archive(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read the files at a path as an archive table, for ingestion or codebook generation."""
    listing = FileSystem(spark, path).walk(path)
    files = (
        ListedFile(i, file.uri, file.n_bytes, file_format)
        for i, file in enumerate(listing, 1)
    )
    pages = batched(files, FILES_PER_JOB)
    dfs = [_fetch_files(spark, page, MAX_CELL_BYTES, strict=True) for page in pages]
    if not dfs:
        raise FileNotFoundError(f"no survey data at {path}")
    decoded_path = F.expr("url_decode(replace(uri, '+', '%2B'))")
    return reduce(DataFrame.unionByName, dfs).withColumn("file_path", decoded_path)


def _fetch_files(
    spark: SparkSession,
    files: Sequence[ListedFile],
    max_cell_bytes: int,
    strict: bool = False,
) -> DataFrame:
    """Return each file's ``content``, or its ``location`` if it exceeds ``max_cell_bytes``.

    Nothing is decoded here, so any failure is a storage error. Files that fail to load are skipped
    unless ``strict`` is set.
    """
    listing = create_local_table(spark, files, _LISTED_FILE_SCHEMA)
    empty_or_large_df = listing.where(
        f"n_bytes = 0 OR n_bytes > {max_cell_bytes}"
    ).selectExpr("*", "if(n_bytes = 0, X'', NULL) AS content", "uri AS location")
    uris = {file.uri for file in files if 0 < file.n_bytes <= max_cell_bytes}
    if not uris:
        return empty_or_large_df
    reader = spark.read.format("binaryFile").options(
        **({} if strict else SKIP_FAILED_READS)
    )
    try:
        binary_df = reader.load(to_reader_paths(uris))
    except AnalysisException:
        missing_uris = {
            uri
            for uri in uris
            if not FileSystem(spark, unquote(uri)).exists(unquote(uri))
        }
        if strict or not missing_uris:
            raise
        return _fetch_files(
            spark,
            [file for file in files if file.uri not in missing_uris],
            max_cell_bytes,
        )
    content_df = binary_df.selectExpr("_metadata.file_path AS uri", "content")
    return empty_or_large_df.unionByName(
        content_df.join(F.broadcast(listing), "uri"), allowMissingColumns=True
    )

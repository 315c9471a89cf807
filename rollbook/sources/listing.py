"""Recursive file listing that runs on executors rather than sequentially on the driver."""

import unicodedata
from collections.abc import Iterator
from functools import partial, reduce
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from rollbook import task_storage
from rollbook.filesystem import FileSystem
from rollbook.shipping import register_module_by_value
from rollbook.sources.tables import create_local_table
from rollbook.workspace import new_scratch_path, written

register_module_by_value(__name__)

_LISTING_SCHEMA = "uri string, n_bytes bigint, modified bigint, name string"
_ENTRY_TYPES = {
    "uri": "string",
    "n_bytes": "int64",
    "modified": "int64",
    "name": "string",
    "kind": "string",
}
_ENTRIES_PER_BATCH = 10_000
# Hadoop URIs leave these unescaped, as well as non-ASCII characters other than spaces and controls.
_URI_SAFE_CHARS = "/!$&'()*+,:;=@"
_ESCAPED_CATEGORIES = ("Zs", "Zl", "Zp", "Cc")


def list_files(spark: SparkSession, folder: str, page_size: int) -> DataFrame:
    """Return the same files as ``FileSystem.walk``, including empty ones, without opening them.

    Subdirectories at each depth are listed in parallel. If tasks cannot access the storage, listing
    falls back to Hadoop, holding ``page_size`` entries on the driver at a time.
    """
    list_entries = partial(_entries, FileSystem(spark, folder).uri(folder))
    folders = create_local_table(spark, [("",)], "name string")
    files_by_depth = []
    while True:
        entries = written(
            folders.mapInArrow(list_entries, f"{_LISTING_SCHEMA}, kind string"),
            "listing",
        )
        kinds = {row.kind for row in entries.select("kind").distinct().collect()}
        if "failure" in kinds:
            return _list_files_on_driver(spark, folder, page_size)
        files_by_depth.append(entries.where("kind = 'file'").drop("kind"))
        if "folder" not in kinds:
            return reduce(DataFrame.union, files_by_depth)
        subfolders = entries.where("kind = 'folder'").selectExpr("name || '/' AS name")
        folders = subfolders.repartition(spark.sparkContext.defaultParallelism, "name")


def _entries(
    root: str, folder_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    prefixes = (
        prefix for batch in folder_batches for prefix in batch["name"].to_pylist()
    )
    for entries in batched(_iter_visible_entries(root, prefixes), _ENTRIES_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(entries), pa.schema(_ENTRY_TYPES))


def _iter_visible_entries(root: str, prefixes: Iterator[str]) -> Iterator[dict]:
    """Yield non-hidden entries for each prefix under ``root``, stopping at a storage error."""
    try:
        filesystem, path = task_storage.resolve(root)
        for prefix in prefixes:
            for entry in filesystem.get_file_info(fs.FileSelector(f"{path}/{prefix}")):
                if entry.base_name[0] in "._" or entry.type == fs.FileType.NotFound:
                    continue
                relative_path = prefix + entry.base_name
                yield {
                    "uri": f"{root.removesuffix('/')}/{_escape_path(relative_path)}",
                    "n_bytes": entry.size or 0,
                    "modified": (entry.mtime_ns or 0) // 1_000_000,
                    "name": relative_path,
                    "kind": "folder" if entry.type == fs.FileType.Directory else "file",
                }
    except (*task_storage.STORAGE_FAILURES, UnicodeError):
        yield {"kind": "failure"}


def _escape_path(path: str) -> str:
    """Percent-encode a path to match Spark's ``_metadata.file_path``."""
    if path.isascii():
        return quote(path, _URI_SAFE_CHARS)
    return "".join(
        (
            quote(char, _URI_SAFE_CHARS)
            if char.isascii() or unicodedata.category(char) in _ESCAPED_CATEGORIES
            else char
        )
        for char in path
    )


def _list_files_on_driver(
    spark: SparkSession, folder: str, page_size: int
) -> DataFrame:
    listing_path = new_scratch_path(spark, "listing")
    FileSystem(spark, listing_path).make_folder(listing_path)
    for page in batched(FileSystem(spark, folder).walk(folder), page_size):
        create_local_table(spark, page, _LISTING_SCHEMA).coalesce(1).write.parquet(
            listing_path, "append"
        )
    return spark.read.schema(_LISTING_SCHEMA).parquet(listing_path)

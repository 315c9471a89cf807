"""Read survey files into DataFrames with one column per variable."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.failures import ABSENT, STORAGE_ERROR, Problem
from rollbook.filesystem import FileSystem, StoredFile, parallel_map
from rollbook.functions.sql_text import quoted
from rollbook.sources import file_layouts
from rollbook.sources.decoders import DECODERS, normal_encoding, normal_names
from rollbook.sources.file_layouts import ORIGIN, POSITION, Layout, ValidationResults
from rollbook.sources.stored_files import FILES_PER_JOB
from rollbook.sources.tables import create_local_table

# Column identifying a record's owner. The leading space avoids collisions with variable names.
OWNER = " owner"

_PARTITION_VALUES = " folder_values"
_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"


class Source(NamedTuple):
    """A file or directory of part files, and the variables to read (None for all)."""

    path: str
    file_format: str
    wanted: Collection[str] | None = None


class _PartFile(NamedTuple):
    file: StoredFile
    layout: Layout
    folder_values: dict[str, str | None]


class FileSet:
    """A set of data sources, keyed by owner (such as a survey) and read together.

    Every file is fully validated before any records are returned. The number of validation jobs
    depends on the file layouts, not the owners. An owner with a missing or corrupt file, or a
    storage error, is reported in ``problems`` and has no records. Other owners are unaffected.
    """

    def __init__(
        self,
        spark: SparkSession,
        sources: Mapping[str, Source],
        encoding: str = "utf-8",
    ):
        self._spark = spark
        self._encoding = normal_encoding(encoding)
        self._sources = {
            owner: source._replace(file_format=source.file_format.lower().strip("."))
            for owner, source in sources.items()
        }
        listings = dict(zip(sources, parallel_map(self._list, self._sources.values())))
        self.problems = {
            owner: result
            for owner, result in listings.items()
            if isinstance(result, Problem)
        }
        self._parts: dict[str, list[_PartFile]] = {}

        by_format = defaultdict(dict)
        for owner in sorted(listings.keys() - self.problems.keys()):
            by_format[self._sources[owner].file_format][owner] = listings[owner]
        for files_by_owner, results in zip(
            by_format.values(), parallel_map(self._judge, by_format.items())
        ):
            for owner, files in files_by_owner.items():
                self._settle(owner, files, results)

    def columns(self, owner: str) -> frozenset[tuple[str, str]] | None:
        """Return an owner's column names and types, or None if it has no readable data."""
        if owner not in self._parts:
            return None
        parts = self._parts[owner]
        partition_columns = {
            (name, "string") for part in parts for name in part.folder_values
        }
        return frozenset(
            partition_columns.union(*{part.layout.columns for part in parts})
        )

    def records(self, owners: Sequence[str]) -> DataFrame:
        """Read the records of owners that share the same ``columns``, with one scan per layout.

        The result also has an ``OWNER`` column and a ``POSITION`` that increases within each file.
        """
        by_layout = defaultdict(list)
        for owner in owners:
            for part in self._parts[owner]:
                by_layout[part.layout].append((owner, part))
        scans = (
            self._scan(layout, owner_parts) for layout, owner_parts in by_layout.items()
        )
        return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), scans)

    def _list(self, source: Source) -> list[StoredFile] | Problem:
        try:
            files = sorted(FileSystem(self._spark, source.path).walk(source.path))
        except OSError as error:
            return Problem(STORAGE_ERROR, str(error))
        if not files:
            return Problem(ABSENT, f"no survey data at {source.path}")
        if source.file_format not in DECODERS:
            reason = (
                f"the format {source.file_format!r} is not one of {', '.join(DECODERS)}"
            )
            return Problem("unsupported", reason)
        # CSV writers may leave an empty part file for a task that had no records.
        data_files = [
            file for file in files if file.n_bytes or source.file_format != "csv"
        ]
        return data_files or files

    def _judge(
        self, format_group: tuple[str, dict[str, list[StoredFile]]]
    ) -> ValidationResults:
        file_format, files_by_owner = format_group
        if file_format == "parquet":
            return file_layouts.validate_parquet_files(
                self._spark, list(files_by_owner.values())
            )
        projections_by_file = defaultdict(list)
        for owner, files in files_by_owner.items():
            for file in files:
                projections_by_file[file].append(self._sources[owner].wanted)
        if file_format == "csv":
            return file_layouts.validate_csv_files(
                self._spark, list(projections_by_file), self._encoding
            )
        columns_by_file = {
            file: None if None in projections else sorted(set().union(*projections))
            for file, projections in projections_by_file.items()
        }
        return file_layouts.validate_by_decoding(
            self._spark, columns_by_file, file_format
        )

    def _settle(
        self, owner: str, files: list[StoredFile], results: ValidationResults
    ) -> None:
        for file in files:
            if isinstance(problem := results[file], Problem):
                prefix = f"{file.name}: " if len(files) > 1 else ""
                self.problems[owner] = problem._replace(reason=prefix + problem.reason)
                return
        self._parts[owner] = [
            _PartFile(file, results[file], _parse_partition_values(file))
            for file in files
        ]

    def _scan(
        self, layout: Layout, owner_parts: Sequence[tuple[str, _PartFile]]
    ) -> DataFrame:
        rows = [
            (layout.origin(part.file), owner, part.folder_values)
            for owner, part in owner_parts
        ]
        schema = "origin string, owner string, folder_values map<string, string>"
        owners = create_local_table(self._spark, rows, schema).toDF(
            ORIGIN, OWNER, _PARTITION_VALUES
        )
        records = layout.scan(self._spark, [part.file for _, part in owner_parts])
        partition_columns = sorted(
            {name for _, part in owner_parts for name in part.folder_values}
        )
        return (
            records.join(
                F.broadcast(owners) if len(rows) <= FILES_PER_JOB else owners, ORIGIN
            )
            .withColumns(
                {name: F.col(_PARTITION_VALUES)[name] for name in partition_columns}
            )
            .drop(ORIGIN, _PARTITION_VALUES)
        )


def load_survey(
    spark: SparkSession,
    path: str,
    file_format: str,
    columns: Sequence[str] | None = None,
    encoding: str = "utf-8",
) -> DataFrame:
    """Load a survey file or directory of part files, trimming and lowercasing column names.

    CSV and Parquet use Spark's native readers, which split large files except for CSV with quoted
    line breaks. CSV values stay strings, and missing-value markers become null. Stata and SPSS
    files return raw codes and are read in parallel by file. If given, only ``columns`` are returned.

    Raises ``FileNotFoundError`` if there are no files, ``ValueError`` if any part of any file is
    corrupt, and ``OSError`` on a storage error.
    """
    file_set = FileSet(spark, {path: Source(path, file_format, columns)}, encoding)
    if problem := file_set.problems.get(path):
        error_type = {ABSENT: FileNotFoundError, STORAGE_ERROR: OSError}.get(
            problem.status, ValueError
        )
        raise error_type(problem.reason)
    survey = file_set.records([path]).drop(OWNER, POSITION)
    return (
        survey
        if columns is None
        else survey.select(*map(quoted, normal_names(list(columns))))
    )


def _parse_partition_values(file: StoredFile) -> dict[str, str | None]:
    """Parse Hive-style partition values, such as ``region=3``, from a file's path."""
    pairs = (
        folder.split("=", 1) for folder in file.name.split("/")[:-1] if "=" in folder
    )
    return {
        unquote(name).lower(): (
            None if value == _NULL_PARTITION_VALUE else unquote(value)
        )
        for name, value in pairs
    }

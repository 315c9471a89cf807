"""Validate stored data files, returning either a ``Problem`` or a ``Layout`` to scan for each.

Validation covers the whole file, regardless of which columns are read later. Files with the same
layout share a scan, which returns their variables, each record's ``ORIGIN``, and a ``POSITION``
that increases monotonically within a file.
"""

import csv
import io
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StringType, StructType

from rollbook.failures import (
    FAILED,
    STORAGE_ERROR,
    UNREADABLE,
    Problem,
    run_with_failure_isolation,
    format_error,
)
from rollbook.filesystem import (
    SKIP_FAILED_READS,
    FileSystem,
    StoredFile,
    parallel_map,
    to_reader_paths,
)
from rollbook.functions import parsing
from rollbook.functions.csv_text import CSV_OPTIONS
from rollbook.functions.sql_text import literal, quoted
from rollbook.sources import archive
from rollbook.sources.csv_check import CsvValidationResult, validate_csv
from rollbook.sources.decoders import normal_names
from rollbook.sources.stored_files import ListedFile, decode_stored_files, read_columns

# The leading space avoids collisions, since variable names never start with one.
ORIGIN, POSITION = " origin", " position"

_VERIFY_CHECKSUMS = {"parquet.page.verify-checksum.enabled": "true"}
_PARQUET_MAGIC = b"PAR1"

# The name and type of each variable.
Columns = tuple[tuple[str, str], ...]


class Layout(Protocol):
    """The schema and read settings that files must share to be read in a single scan."""

    columns: Columns

    def scan(self, spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
        """Read the records of the given files."""

    def origin(self, file: StoredFile) -> str:
        """Return the value of the ``ORIGIN`` column for a file's records."""
        return file.uri


ValidationResults = dict[StoredFile, Layout | Problem]


@dataclass(frozen=True)
class CsvLayout(Layout):
    """CSV files with the same header. Values stay strings; missing-value markers become null."""

    columns: Columns
    is_splittable: bool
    encoding: str

    def scan(self, spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
        positional_names = [f"c{index}" for index in range(len(self.columns))]
        raw_df = (
            _build_csv_reader(spark, self.encoding, multiLine=not self.is_splittable)
            .option("maxColumns", 2 * len(positional_names) + 1)
            .schema(", ".join(f"{name} string" for name in positional_names))
            .csv(to_reader_paths(file.uri for file in files))
        )
        exprs = (
            F.when(~parsing.is_missing(name), _decode_text(name, self.encoding))
            for name in positional_names
        )
        return _select_named_columns(raw_df, exprs, self.columns)


@dataclass(frozen=True)
class ParquetLayout(Layout):
    """Parquet files with the same schema."""

    columns: Columns
    schema: StructType

    def scan(self, spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
        raw_df = spark.read.schema(self.schema).parquet(
            *to_reader_paths(file.uri for file in files)
        )
        return _select_named_columns(raw_df, map(quoted, raw_df.columns), self.columns)


@dataclass(frozen=True)
class DecodedLayout(Layout):
    """Stata or SPSS files with the same variables. Variables not requested for any file are null.

    ``in_cells`` records whether validation passed the files to the decoder as inline content or by
    location, so that the scan reads them the same way.
    """

    columns: Columns
    file_format: str
    in_cells: bool
    listed: Mapping[StoredFile, ListedFile] = field(compare=False)

    def scan(self, spark: SparkSession, files: Sequence[StoredFile]) -> DataFrame:
        entries = [self.listed[file] for file in dict.fromkeys(files)]
        names = [name for name, _ in self.columns]
        requested_names = {
            name
            for entry in entries
            for name in (names if entry.wanted is None else entry.wanted)
        }
        selected_names = {
            name.strip(parsing.WHITESPACE_CHARS).lower() for name in requested_names
        }
        column_types = {
            index: dtype
            for index, (name, dtype) in enumerate(self.columns)
            if name in selected_names
        }
        exprs = (
            f"c{index}" if index in column_types else f"{dtype}(NULL)"
            for index, (_, dtype) in enumerate(self.columns)
        )
        records = read_columns(spark, entries, column_types, self.in_cells)
        projected_df = records.selectExpr(*exprs, "string(file_id)", "row_no")
        return projected_df.toDF(*names, ORIGIN, POSITION)

    def origin(self, file: StoredFile) -> str:
        return str(self.listed[file].file_id)


def validate_csv_files(
    spark: SparkSession, files: Sequence[StoredFile], encoding: str
) -> ValidationResults:
    """Validate all files in one batch, isolating them only if the scan itself fails."""

    def validate_group(group: Sequence[StoredFile]) -> ValidationResults:
        csv_results = validate_csv(spark, [file.uri for file in group], encoding)
        return {
            file: _infer_csv_layout(spark, file, csv_results[file.uri], encoding)
            for file in group
        }

    results, scan_failures = {}, {}
    for group, outcome in run_with_failure_isolation(validate_group, files):
        if isinstance(outcome, Exception):
            scan_failures[group[0]] = Problem(STORAGE_ERROR, format_error(outcome))
        else:
            results |= outcome
    return (
        results
        | scan_failures
        | _diagnose_failed_files(spark, list(scan_failures), "csv", encoding)
    )


def validate_parquet_files(
    spark: SparkSession, datasets: Sequence[Sequence[StoredFile]]
) -> ValidationResults:
    """Group files or part-file directories by their first footer's schema and decode every page.

    The scan is split across tasks as usual and skips failed reads. Only files that yield fewer
    records than their footer declares are diagnosed further.
    """
    results, files_by_schema = {}, defaultdict(list)
    for parts, footer in zip(
        datasets,
        parallel_map(lambda parts: _read_footer_schema(spark, parts[0]), datasets),
    ):
        if isinstance(footer, Problem):
            results[parts[0]] = footer
        else:
            files_by_schema[footer] += parts

    def validate_group(
        files: list[StoredFile],
    ) -> tuple[ValidationResults, list[StoredFile]]:
        try:
            schema = spark.read.parquet(*to_reader_paths([files[0].uri])).schema
            types = (column.dataType.simpleString() for column in schema)
            layout = ParquetLayout(
                tuple(zip(normal_names(schema.names), types)), schema
            )
            return dict.fromkeys(files, layout), _find_incomplete_files(
                spark, schema, files
            )
        except Exception as error:
            return dict.fromkeys(files, Problem(FAILED, format_error(error))), files

    failed_files = []
    for group_results, group_failures in parallel_map(
        validate_group, files_by_schema.values()
    ):
        results = group_results | results
        failed_files = failed_files + group_failures
    return results | _diagnose_failed_files(spark, failed_files, "parquet")


def validate_by_decoding(
    spark: SparkSession,
    columns_by_file: Mapping[StoredFile, Sequence[str] | None],
    file_format: str,
) -> ValidationResults:
    """Validate files in a format that has no Spark reader, without converting their values."""
    entries = {
        file: ListedFile(
            file_id, file.uri, file.n_bytes, file_format, wanted=columns_by_file[file]
        )
        for file_id, file in enumerate(columns_by_file)
    }
    decoded_df = decode_stored_files(
        spark, (entry._replace(wanted=()) for entry in entries.values()), [file_format]
    )
    columns_sql = (
        "transform(variables, v -> (v.name, if(v.is_number, 'double', 'string')))"
    )
    manifest = archive.build_manifest(decoded_df).selectExpr(
        "file_id", "status", "reason", columns_sql, "location IS NULL"
    )
    return {
        file: (
            DecodedLayout(tuple(map(tuple, columns)), file_format, in_cells, entries)
            if status == "loaded"
            else Problem(status, reason)
        )
        for file, (_, status, reason, columns, in_cells) in zip(
            entries, sorted(manifest.collect())
        )
    }


def _diagnose_failed_files(
    spark: SparkSession,
    files: Sequence[StoredFile],
    file_format: str,
    encoding: str | None = None,
) -> ValidationResults:
    """Decode files that failed a scan and return their problems, omitting valid files."""
    if not files:
        return {}
    entries = [
        ListedFile(i, f.uri, f.n_bytes, file_format, encoding)
        for i, f in enumerate(files)
    ]
    quarantined_df = archive.get_quarantined_files(
        decode_stored_files(spark, entries, [file_format])
    )
    return {
        files[row.file_id]: Problem(row.status, row.reason)
        for row in quarantined_df.collect()
    }


def _select_named_columns(
    raw_df: DataFrame, exprs: Iterable[Column | str], columns: Columns
) -> DataFrame:
    origin = raw_df.metadataColumn("_metadata")["file_path"]
    records = raw_df.select(*exprs, origin, F.monotonically_increasing_id())
    return records.toDF(*(name for name, _ in columns), ORIGIN, POSITION)


def _infer_csv_layout(
    spark: SparkSession, file: StoredFile, result: CsvValidationResult, encoding: str
) -> CsvLayout | Problem:
    if result.problem:
        return Problem(UNREADABLE, result.problem)
    # The sentinel line parses as its own record unless a quoted header name spans multiple lines.
    header, *sentinel_rows = csv.reader([result.first_line, "end"])
    if not sentinel_rows:
        reader = _build_csv_reader(spark, encoding, multiLine=True, header=False)
        records = reader.csv(to_reader_paths([file.uri]))
        header = records.select(
            *(_decode_text(name, encoding) for name in records.columns)
        ).first()
    try:
        names = normal_names([name or "" for name in header])
    except ValueError as error:
        return Problem(UNREADABLE, str(error))
    return CsvLayout(
        tuple((name, "string") for name in names), result.is_splittable, encoding
    )


def _build_csv_reader(spark: SparkSession, encoding: str, **options) -> DataFrameReader:
    charset = "UTF-8" if encoding == "utf-8" else "ISO-8859-1"
    return spark.read.options(**{**CSV_OPTIONS, "encoding": charset, **options})


def _decode_text(name: str, encoding: str) -> Column:
    """Decode a text column. Spark lacks Windows-1252, so it is read as Latin-1 and translated."""
    if encoding != "cp1252":
        return F.col(name)
    cp1252_chars = bytes(range(0x80, 0xA0)).decode("cp1252", errors="ignore")
    return F.translate(
        name, cp1252_chars.encode("cp1252").decode("latin1"), cp1252_chars
    )


def _read_footer_schema(spark: SparkSession, file: StoredFile) -> tuple | Problem:
    """Return a Parquet file's column definitions, reading only its footer."""
    fs = FileSystem(spark, file.path)
    try:
        tail = fs.tail(file, 8)
        if tail.endswith(_PARQUET_MAGIC):
            tail = fs.tail(file, 8 + int.from_bytes(tail[:4], "little"))
    except OSError as error:
        return Problem(STORAGE_ERROR, str(error))
    try:
        schema = pq.read_metadata(io.BytesIO(tail)).schema
        normal_names(schema.to_arrow_schema().names)
    except Exception as error:
        return Problem(UNREADABLE, str(error))
    return tuple(
        (column.path, column.physical_type, str(column.logical_type))
        for column in schema
    )


def _find_incomplete_files(
    spark: SparkSession, schema: StructType, files: Sequence[StoredFile]
) -> list[StoredFile]:
    """Return files where Spark decodes no records, or fewer valid ones than the footer declares."""
    reader = spark.read.schema(schema).options(**SKIP_FAILED_READS, **_VERIFY_CHECKSUMS)
    raw_df = reader.parquet(*to_reader_paths(file.uri for file in files))
    by_file = raw_df.groupBy(raw_df.metadataColumn("_metadata")["file_path"])

    typed_columns = [(F.col(quoted(column.name)), column.dataType) for column in schema]
    row_hash = F.hash(
        *(
            c if isinstance(dtype, AtomicType) else c.isNull()
            for c, dtype in typed_columns
        )
    )
    row_text = F.concat_ws(
        " ", *(c for c, dtype in typed_columns if isinstance(dtype, StringType))
    )
    stats_df = by_file.agg(F.count_if(F.is_valid_utf8(row_text)), F.max(row_hash))
    decoded_counts = {uri: n_records for uri, n_records, _ in stats_df.collect()}
    expected_counts = dict(by_file.count().collect())
    return [
        file
        for file in files
        if decoded_counts.get(file.uri, -1) != expected_counts.get(file.uri)
    ]

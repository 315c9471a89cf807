"""Check whether stored CSV files are well-formed and splittable, using column expressions.

Spark's CSV reader treats an unclosed quote as one long field and replaces undecodable bytes, so a
corrupt file can yield plausible records. This check reads the files as plain text lines, which can
always be split across tasks, and applies the rules of ``decoders.decode_csv``.

If no line ends inside a quoted field, each line is a record, so a single pass validates the file
and proves that it is splittable. Only the remaining files need a second pass, which tracks quote
state across lines.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import to_reader_paths

# An opening quote only counts at the start of a field. If unclosed, it matches to the line's end.
_QUOTED_FIELD_PATTERN = r'(?<![^,])"(?:[^"]++|"")*+"?'
# Predicates for lines invalid in each encoding. Latin-1 maps every byte; Windows-1252 omits five.
_INVALID_ENCODING_SQL = {
    "utf-8": "NOT is_valid_utf8(value)",
    "latin1": "false",
    "cp1252": r"decode(binary(value), 'ISO-8859-1') RLIKE r'[\x81\x8D\x8F\x90\x9D]'",
}
_SEGMENT_SCHEMA = (
    "struct<is_open: boolean, n_records: long, first: long, last: long, widest: long>"
)
_LINES_PER_SEGMENT = 16_384


class CsvValidationResult(NamedTuple):
    """A file's validation error (if any), first line, splittability and data record count."""

    problem: str | None
    first_line: str = ""
    is_splittable: bool = False
    n_rows: int = 0


def validate_csv(
    spark: SparkSession, uris: Sequence[str], encoding: str = "utf-8"
) -> dict[str, CsvValidationResult]:
    """Validate each file, using at most two passes regardless of the number of files.

    A file is invalid if it has no header, bytes invalid in its encoding, an unclosed quote or a
    record with more fields than the header. Storage errors are raised, not reported as invalid data.
    """
    line_stats = _summarize_lines(_read_lines(spark, uris), encoding) if uris else {}
    multiline_uris = [
        uri for uri, stats in line_stats.items() if stats.is_open and not stats.faults
    ]
    record_stats = (
        _summarize_multiline_records(_read_lines(spark, multiline_uris))
        if multiline_uris
        else {}
    )
    return {
        uri: _build_validation_result(
            line_stats.get(uri), record_stats.get(uri), encoding
        )
        for uri in uris
    }


def _build_validation_result(
    line_stats: Row | None, record_stats: Row | None, encoding: str
) -> CsvValidationResult:
    if line_stats is None or b"\0" in line_stats.first_line:
        return CsvValidationResult("the file has no CSV header")
    if line_stats.faults:
        return CsvValidationResult(min(line_stats.faults))
    stats = record_stats or line_stats
    if stats.is_open:
        return CsvValidationResult("the file ends inside a quoted cell")
    if stats.widest > stats.first:
        return CsvValidationResult("a record has more cells than the header")
    first_line = line_stats.first_line.decode(encoding)
    return CsvValidationResult(
        None, first_line, record_stats is None, stats.n_records - 1
    )


def _read_lines(spark: SparkSession, uris: Sequence[str]) -> DataFrame:
    """Read the raw non-empty lines, with ``place`` as the sort key within each file."""
    position_sql = "struct(_metadata.file_block_start AS block, monotonically_increasing_id() AS line)"
    non_empty_df = spark.read.text(to_reader_paths(uris)).where("value != ''")
    return non_empty_df.selectExpr(
        "_metadata.file_path AS uri", f"{position_sql} AS place", "value"
    )


def _mask_quoted_fields(line: Column) -> Column:
    """Append a comma and mask each quoted field as ``q``. An unclosed quote consumes the comma."""
    terminated = F.concat(line, F.lit(","))
    return F.when(
        line.contains('"'), F.regexp_replace(terminated, _QUOTED_FIELD_PATTERN, "q")
    ).otherwise(terminated)


def _line_to_segment(unquoted: str) -> Column:
    """Convert a masked line to a single-line segment.

    A segment summarizes consecutive lines: whether they end inside a quote, how many records they
    complete, and the comma counts of the ``first``, incomplete ``last`` and ``widest`` records.
    """
    is_open = ~F.col(unquoted).endswith(",")
    n_records = (~is_open).cast("int")
    n_non_comma_bytes = F.octet_length(F.replace(unquoted, F.lit(",")))
    n_commas = F.octet_length(unquoted) - n_non_comma_bytes - n_records
    n_pending_commas = F.when(is_open, n_commas).otherwise(0)
    return F.struct(is_open, n_records, n_commas, n_pending_commas, n_commas).cast(
        _SEGMENT_SCHEMA
    )


def _summarize_lines(lines: DataFrame, encoding: str) -> dict[str, Row]:
    """Summarize each file assuming one record per line. ``is_open`` flags any unclosed quote."""
    encoding_error = F.when(
        F.expr(_INVALID_ENCODING_SQL[encoding]),
        f"the file has bytes that are not {encoding}",
    )
    summaries = (
        lines.withColumn("unquoted", _mask_quoted_fields(F.col("value")))
        .withColumn("line", _line_to_segment("unquoted"))
        .groupBy("uri")
        .agg(
            F.collect_set(encoding_error).alias("faults"),
            F.min_by(F.col("value").cast("binary"), "place").alias("first_line"),
            F.bool_or("line.is_open").alias("is_open"),
            F.count("*").alias("n_records"),
            F.min_by("line.first", "place").alias("first"),
            F.max("line.first").alias("widest"),
        )
    )
    return {row.uri: row for row in summaries.collect()}


def _summarize_multiline_records(lines: DataFrame) -> dict[str, Row]:
    """Reduce each file to a single segment.

    A task cannot know whether its lines start inside a quote, so ``cases`` holds a segment for each
    starting state. Lines are merged into segments of bounded length, which are then merged per file.
    """
    value = F.col("value")
    masked_by_state = {
        "outside": _mask_quoted_fields(value),
        "inside": _mask_quoted_fields(F.concat(F.lit('"'), value)),
    }
    segments = (
        lines.withColumns(masked_by_state)
        .withColumn("cases", F.array(*map(_line_to_segment, masked_by_state)))
        .groupBy(
            "uri",
            F.expr(f"(place.block, place.line div {_LINES_PER_SEGMENT}) AS stretch"),
        )
        .agg(_merge_segments().alias("cases"))
        .withColumnRenamed("stretch", "place")
    )
    return dict(segments.groupBy("uri").agg(_merge_segments()[0]).collect())


def _merge_segments() -> Column:
    """Build an aggregate that merges consecutive segments for both starting quote states."""

    def merge(left: Column, cases: Column) -> Column:
        right = F.get(cases, left["is_open"].cast("int"))
        n_spanning_commas = left["last"] + right["first"]
        return F.struct(
            right["is_open"],
            left["n_records"] + right["n_records"],
            F.when(left["n_records"] > 0, left["first"]).otherwise(n_spanning_commas),
            F.when(right["n_records"] > 0, right["last"]).otherwise(n_spanning_commas),
            F.greatest(left["widest"], right["widest"], n_spanning_commas),
        ).cast(_SEGMENT_SCHEMA)

    initial_value = F.expr("array((false, 0, 0, 0, 0), (true, 0, 0, 0, 0))").cast(
        f"array<{_SEGMENT_SCHEMA}>"
    )
    sorted_cases = F.sort_array(F.collect_list(F.struct("place", "cases")))["cases"]
    return F.aggregate(
        sorted_cases,
        initial_value,
        lambda acc, cases: F.transform(acc, lambda left: merge(left, cases)),
    )

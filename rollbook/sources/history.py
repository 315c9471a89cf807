"""Read historical indicator files from earlier surveys, regardless of their column layout."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem, build_name_glob, literal_glob
from rollbook.functions.csv_text import CSV_OPTIONS
from rollbook.functions.parsing import WHITESPACE_CHARS, finite_or_null
from rollbook.functions.sql_text import literal
from rollbook.operators.scaling import broadcast_if_small
from rollbook.sources.tables import create_empty_table
from rollbook.vocabulary import ESTIMATE_SCHEMA
from rollbook.workspace import written

HISTORY_SCHEMA = "run_id bigint, " + ESTIMATE_SCHEMA

_COLUMN_TYPES = dict(map(str.split, HISTORY_SCHEMA.split(",")))
# Older files have a shorter name for one column.
_LEGACY_COLUMN_NAMES = {"group_name": "group"}
_DEFAULT_COLUMN_COUNT = 32


def read_history(spark: SparkSession, folder: str, *countries: str) -> DataFrame:
    """Union the files and subdirectories named ``<country>_<anything>_indicators.csv``.

    If countries are given, only their files are read. The result is empty if nothing matches.
    """
    prefix = (
        build_name_glob({country.upper() for country in countries})
        if countries
        else "[!._]*"
    )
    pattern = f"{literal_glob(folder)}/{prefix}_*_indicators.csv"
    has_files = FileSystem(spark, folder).matches(pattern)
    return read_indicator_files(spark, [pattern] if has_files else [])


def read_indicator_files(
    spark: SparkSession, patterns: Sequence[str], **overrides: str
) -> DataFrame:
    """Union estimate files by column name, replacing columns with the SQL in ``overrides``.

    Spark matches CSV columns by position, so a single scan first materializes all files in the
    shared directory as raw strings. Each file's header row then maps positions to column names.
    Missing columns are null. Files are read only once, unless a header is wider than the scan's
    schema allows for.
    """
    if not patterns:
        return create_empty_table(spark, HISTORY_SCHEMA)
    width = _DEFAULT_COLUMN_COUNT
    while True:
        records = written(
            _read_raw_records(spark, patterns, width, overrides), "indicator-files"
        )
        headers = broadcast_if_small(_get_header_positions(records, width))
        position_aggs = (
            F.collect_set(f"{name}_place").alias(name) for name in _COLUMN_TYPES
        )
        summary = headers.select(
            F.bool_or("fills_width").alias("fills_width"), *position_aggs
        ).first()
        if not summary.fills_width:
            break
        width *= 8
    exprs = (
        (
            name
            if name in overrides
            else f"{_build_column_sql(name, summary[name])} AS {name}"
        )
        for name in _COLUMN_TYPES
    )
    data_rows = records.join(headers, "file").where("line > header_line")
    return data_rows.selectExpr(*exprs).withColumn(
        "estimate", finite_or_null("estimate")
    )


def _read_raw_records(
    spark: SparkSession, patterns: Sequence[str], width: int, overrides: dict[str, str]
) -> DataFrame:
    """Read the first ``width`` columns. Files are not split, so ``line`` increases within each."""
    # An extra, unselected column makes Spark pad short records instead of marking them malformed.
    *columns, extra_column = (f"c{index}" for index in range(width + 1))
    return (
        spark.read.options(**CSV_OPTIONS, multiLine=True, recursiveFileLookup=True)
        .schema(", ".join(f"{name} string" for name in (*columns, extra_column)))
        .csv(list(patterns), header=False)
        .selectExpr(
            "_metadata.file_path AS file",
            "monotonically_increasing_id() AS line",
            *columns,
            *(f"{expr} AS {name}" for name, expr in overrides.items()),
        )
    )


def _get_header_positions(records: DataFrame, width: int) -> DataFrame:
    """Return each file's header line ID and the 1-based position of each column."""

    def build_position_sql(name: str) -> str:
        aliases = dict.fromkeys([name, _LEGACY_COLUMN_NAMES.get(name, name)])
        lookups = (
            f"nullif(int(array_position(names, '{alias}')), 0)" for alias in aliases
        )
        return f"coalesce({', '.join(lookups)}) AS {name}_place"

    columns_sql = ", ".join(f"c{index}" for index in range(width))
    names_sql = f"transform(array({columns_sql}), name -> btrim(name, {literal(WHITESPACE_CHARS)}))"
    first_lines = (
        records.groupBy("file").agg(F.min("line").alias("line")).select("line")
    )
    return (
        records.join(broadcast_if_small(first_lines), "line", "semi")
        .selectExpr("file", "line AS header_line", f"{names_sql} AS names")
        .selectExpr(
            "file",
            "header_line",
            "element_at(names, -1) IS NOT NULL AS fills_width",
            *map(build_position_sql, _COLUMN_TYPES),
        )
    )


def _build_column_sql(name: str, positions: Sequence[int]) -> str:
    """Build SQL to extract and cast a column, given its positions across all files."""
    branches = " ".join(
        f"WHEN {position} THEN c{position - 1}" for position in sorted(positions)
    )
    value = f"CASE {name}_place {branches} END" if positions else "string(NULL)"
    dtype = _COLUMN_TYPES[name]
    if dtype == "string":
        return f"if({name}_place IS NULL, NULL, coalesce({value}, ''))"
    if dtype == "double":
        return f"try_cast({value} AS double)"
    # Tools that store counts as floats write 30 as "30.0".
    digits = f"if(endswith({value}, '.0'), substring_index({value}, '.', 1), {value})"
    return f"try_cast({digits} AS {dtype})"

"""Per-survey output files, as rows of ``survey_id``, ``file``, ``sort_key`` and ``line``.

Representing files as lines lets a single job write files with different headers, and ensures that
an empty table still produces a file.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import csv_text
from rollbook.functions.sql_text import string_literal_list, string_array_literal
from rollbook.operators import layouts
from rollbook.operators.wide_records import WideTables, record
from rollbook.vocabulary import CELL_KEY, ESTIMATE_SCHEMA, FLAG_SCHEMA, column_names

INDICATORS_FILE = "indicators.csv"
FLAGS_FILE = "qa_flags.csv"
WIDE_FILE = "wide_export.csv"
LONG_FILE = "scope_export.csv"
NOTE_FILE = "methodological_note.md"
RECEIPT_FILE = "receipt.csv"

RECEIPT_SCHEMA = (
    "survey_id string, run_label string, n_persons bigint, n_estimates bigint, n_checks int,"
    " n_flags bigint, has_errors boolean"
)


def _to_file_lines(
    df: DataFrame, file_name: str, sort_columns: Sequence[str], line: Column
) -> DataFrame:
    sort_key = F.expr(
        f"CAST(array({', '.join(sort_columns)}) AS array<string>) AS sort_key"
    )
    return df.select(
        "survey_id", F.lit(file_name).alias("file"), sort_key, line.alias("line")
    )


def build_result_files(
    receipts: DataFrame, estimates: DataFrame, flags: DataFrame
) -> DataFrame:
    """Build the indicator, flag and receipt files for each survey with a receipt, even if empty."""
    tables = {
        INDICATORS_FILE: (estimates, column_names(ESTIMATE_SCHEMA), CELL_KEY),
        FLAGS_FILE: (flags, column_names(FLAG_SCHEMA), ("flag_code", *CELL_KEY)),
        RECEIPT_FILE: (receipts, column_names(RECEIPT_SCHEMA), ("survey_id",)),
    }
    headers = string_literal_list(
        text
        for file_name, (_, columns, _) in tables.items()
        for text in (file_name, ",".join(columns))
    )
    lines = receipts.selectExpr(
        "survey_id",
        f"{string_array_literal([])} AS sort_key",
        f"stack({len(tables)}, {headers}) AS (file, line)",
    )
    for file_name, (df, columns, sort_columns) in tables.items():
        lines = lines.unionByName(
            _to_file_lines(
                df, file_name, sort_columns, csv_text.format_csv_record(columns)
            )
        )
    return lines


def long_files(cells: DataFrame) -> DataFrame:
    """Build the long-format export for each survey in the output of ``label_estimates``."""
    header = F.lit(",".join(layouts.LONG_COLUMNS))
    return _to_file_lines(
        cells.select("survey_id").distinct(), LONG_FILE, [], header
    ).unionByName(
        _to_file_lines(
            cells,
            LONG_FILE,
            layouts.LONG_SORT_COLUMNS,
            csv_text.format_csv_record(layouts.LONG_COLUMNS),
        )
    )


def wide_files(cells: DataFrame) -> DataFrame:
    """Build wide exports from ``label_estimates`` output, each with only its survey's columns."""
    tables = WideTables(layouts.select_wide_cells(cells), F.col("survey_id"))
    headers = tables.headers(layouts.WIDE_METADATA_COLUMNS).withColumnRenamed(
        "table", "survey_id"
    )
    return _to_file_lines(headers, WIDE_FILE, [], F.col("line")).unionByName(
        _to_file_lines(
            tables.rows(),
            WIDE_FILE,
            layouts.SUBGROUP_COLUMNS,
            record(layouts.WIDE_METADATA_COLUMNS),
        )
    )


def build_note_files(note_lines: DataFrame) -> DataFrame:
    """Assign note lines to the methodological note file."""
    return note_lines.withColumn("file", F.lit(NOTE_FILE))

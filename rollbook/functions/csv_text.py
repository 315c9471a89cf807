"""Column expressions for parsing and serializing CSV stored in a string column.

Spark's CSV reader requires files and its writer requires one header per job. These expressions
support tables where each row holds a file, or part of one, and each file has its own header.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# CSV with a header row, quotes escaped by doubling, and leading and trailing whitespace preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# An opening quote is recognised only at the start of a cell, and text may follow the closing quote.
# All quantifiers are possessive, so matching takes linear time and constant stack space.
_QUOTED_PART = r'(?:[^"]++|"")*+'
_CELL = rf'(?:"{_QUOTED_PART}"?+)?+[^,\r\n]*+'
_RECORD = rf"(?=[^\r\n]){_CELL}(?:,{_CELL})*+"


def strip_comment_lines(text: Column | str) -> Column:
    """Remove lines that start with ``##``."""
    return F.regexp_replace(text, r"##(?<![^\r\n]##)[^\r\n]*+(?:\r\n?|\n)?", "")


def extract_first_record(text: Column | str) -> Column:
    """Extract the first record from CSV text, preserving quotes."""
    return F.regexp_extract(text, _RECORD, 0)


def records(text: Column | str) -> Column:
    """Split CSV text into records, preserving quotes and skipping empty lines between records."""
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def cells(record: Column | str) -> Column:
    """Split a CSV record into unquoted cell values."""
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_CELL})"), 1
    )
    return F.transform(raw_cells, _unquote_cell)


def _unquote_cell(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_PART})"?(.*)'
    unescaped = F.replace(F.regexp_extract(cell, pattern, 1), F.lit('""'), F.lit('"'))
    suffix = F.regexp_extract(cell, pattern, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)


def line(values: Column) -> Column:
    """Format a string array as a CSV record, quoting where needed and leaving nulls blank."""
    return F.array_join(F.transform(values, _quote_cell), ",", "")


def format_csv_record(columns: Sequence[str]) -> Column:
    """Format the given columns as a CSV record."""
    return line(F.expr(f"array({', '.join(f'string({name})' for name in columns)})"))


def _quote_cell(value: Column) -> Column:
    quoted_value = F.concat(
        F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
    )
    return F.when(value.rlike(r'[",\r\n]'), quoted_value).otherwise(value)

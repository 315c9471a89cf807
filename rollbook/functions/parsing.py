"""Column expressions that parse raw cells into numbers and codes without failing on bad input.

They take column names rather than expressions because they evaluate their input more than once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql_text import literal, string_literal_list, quoted

WHITESPACE_CHARS = " \t\r\n"

# Missing-value markers written by statistical packages.
MISSING_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None", "<NA>")

# Spark's built-in cast also accepts "1d", "0x1p3" and "inf", which are typos in survey data.
_DECIMAL = r"\A[ \t\r\n]*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+[ \t\r\n]*+\z"
_SMALL_CODES = string_literal_list(map(str, range(100)))


def _trim(expression: str) -> str:
    return f"btrim({expression}, {literal(WHITESPACE_CHARS)})"


def trimmed(name: str) -> Column:
    """Trim leading and trailing spaces, tabs and line breaks."""
    return F.expr(_trim(quoted(name)))


def trim_to_null(name: str) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.expr(f"nullif({_trim(quoted(name))}, '')")


def is_missing(name: str) -> Column:
    """Return whether a string is null, blank or a missing-value marker."""
    return F.expr(
        f"coalesce({_trim(quoted(name))} IN ({string_literal_list(MISSING_MARKERS)}), true)"
    )


def split_comma_list(name: str) -> Column:
    """Split a comma-separated list into trimmed, distinct, non-empty items, preserving order."""
    items = (
        f"transform(split(coalesce({quoted(name)}, ''), ','), item -> {_trim('item')})"
    )
    return F.expr(f"array_distinct(array_remove({items}, ''))")


def decimal_number(name: str) -> Column:
    """Parse a decimal string as a double, or null if invalid. Overflow yields signed infinity."""
    column = quoted(name)
    return F.expr(f"if({column} RLIKE {literal(_DECIMAL)}, double({column}), NULL)")


def whole_number(name: str) -> Column:
    """Parse a decimal string as an int, or null if it is invalid, fractional or out of range.

    Most survey responses are small codes, which a set lookup matches faster than the regex.
    """
    column = quoted(name)
    fallback = f"if({column} RLIKE {literal(_DECIMAL)}, {_int_or_null(f'double({column})')}, NULL)"
    return F.expr(f"if({column} IN ({_SMALL_CODES}), int({column}), {fallback})")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above every number."""
    column = quoted(name)
    return F.expr(f"CASE WHEN abs({column}) < double('inf') THEN {column} END")


def whole(name: str) -> Column:
    """Cast a double to int without truncating. Fractional or out-of-range values become null."""
    return F.expr(_int_or_null(quoted(name)))


def _int_or_null(expression: str) -> str:
    return f"if({expression} % 1 = 0, try_cast({expression} AS int), NULL)"


def parse_category_code(name: str) -> Column:
    """Parse pre-trimmed text as a category code. Missing values become null; "3.0" becomes "3"."""
    column = quoted(name)
    return F.expr(
        rf"""CASE WHEN {column} IN ({string_literal_list(MISSING_MARKERS)}) THEN NULL
                  WHEN endswith({column}, '.0') AND {column} RLIKE r'\A[0-9]+\.0\z'
                  THEN substring({column}, 1, length({column}) - 2)
                  ELSE {column} END"""
    )


def code_from_number(name: str) -> Column:
    """Convert a double to a category code. Non-finite values become null; 3.0 becomes "3"."""
    column = quoted(name)
    return F.expr(
        f"""CASE WHEN {column} = rint({column}) AND abs({column}) < 1e18
                 THEN CAST(CAST({column} AS bigint) AS string)
                 WHEN abs({column}) < double('inf') THEN CAST({column} AS string) END"""
    )


def add_pushdown_barrier(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Pass each row unchanged through a single-row generator to block predicate pushdown.

    Spark pushes filters through a projection by inlining its expressions, which would re-parse a
    cell for every comparison. The generator prevents this and also splits the generated code into
    methods small enough for the JVM to compile. Columns in ``partition_cols`` bypass the generator
    so that Spark retains the existing partitioning information.
    """
    other_cols = f"* EXCEPT ({', '.join(partition_cols)})" if partition_cols else "*"
    return df.selectExpr(*partition_cols, f"inline(array(struct({other_cols})))")

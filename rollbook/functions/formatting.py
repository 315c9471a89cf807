"""Column expressions for formatting numbers and codes for display."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from rollbook.functions.sql_text import (
    string_literal_list,
    quoted,
    string_array_literal,
)


def format_decimal(value: Column, scale: int) -> Column:
    """Format a double in fixed-point notation with between one and ``scale`` decimal places.

    Rounding uses the exact binary value, so 2.675, which is stored slightly lower, becomes 2.67.
    """
    # The JVM formatter treats half a unit in the last place as an exact tie when written as 5E-n.
    half_unit = float(f"5e-{scale + 1}")
    corrected = F.when(
        F.abs(value) == half_unit, F.signum(value) * round(half_unit, scale)
    ).otherwise(value)
    return F.call_function("format_number", corrected, F.lit("0.0" + "#" * (scale - 1)))


def format_count(name: str) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(name, 0)


def lookup_label(key: Column | str, labels: Mapping[str, str]) -> Column:
    """Return the label for a key, or null if the key is unmapped."""
    map_args = string_literal_list(text for pair in labels.items() for text in pair)
    return F.try_element_at(F.expr(f"map({map_args})"), key)


def relabel_values(name: str, labels: Mapping[str, str]) -> Column:
    """Replace a column's values with their labels, leaving unmapped values unchanged."""
    return F.coalesce(lookup_label(name, labels), name)


def position_in_list(name: str, ordered_values: Sequence[str]) -> Column:
    """Return the 1-based position of a column's value in a list, or null if it is not found."""
    return F.expr(
        f"int(nullif(array_position({string_array_literal(ordered_values)}, {quoted(name)}), 0))"
    )

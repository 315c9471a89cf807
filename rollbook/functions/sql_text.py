"""Safely escaped Spark SQL fragments, for expressions that are clearer as SQL than method chains."""

from collections.abc import Iterable


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Build a SQL string literal. Dollar signs are escaped to prevent variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_literal_list(values: Iterable[str]) -> str:
    """Build a comma-separated list of SQL string literals."""
    return ", ".join(map(literal, values))


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL array literal that is typed as ``array<string>`` even when empty."""
    return f"CAST(array({string_literal_list(values)}) AS array<string>)"

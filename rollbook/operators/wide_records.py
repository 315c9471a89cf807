"""Render the wide layout as CSV text from a sparse representation.

Free-text answers make the column count unbounded, but a row populates at most two per cohort.
Columns are therefore indexed once, each value is joined to its column index, and each row is
rendered by padding its values with commas. No step needs an expression or a value per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from rollbook.functions import csv_text
from rollbook.operators.layouts import WIDE_METADATA_COLUMNS
from rollbook.operators.result_sets import get_result_set_keys
from rollbook.operators.scaling import concat_lines_in_order, numbered
from rollbook.workspace import written


class WideTables:
    """The output of ``select_wide_cells`` split by ``table``, each with only its own columns."""

    def __init__(self, cells: DataFrame, table: Column):
        self._row = [*get_result_set_keys(cells), *WIDE_METADATA_COLUMNS]
        self._figures = cells.withColumn("table", table).selectExpr(
            "table",
            *self._row,
            """stack(2, column_name, string(value), false,
                     column_name || '_n', string(n_unweighted), true) AS (name, text, is_count)""",
        )

        # An ethnic group's value column can share a name with another group's count on other rows.
        def deduplicate_column_names(df: DataFrame) -> DataFrame:
            return df.groupBy("table", "name").agg(
                F.bool_and("is_count").alias("is_count")
            )

        self.columns = written(
            numbered(self._figures, ["table"], ["name"], deduplicate_column_names),
            "columns",
        )

    def headers(self, leading_columns: Sequence[str]) -> DataFrame:
        """Return the CSV header ``line`` for each ``table``."""
        column_names = self.columns.withColumn("line", csv_text.line(F.array("name")))
        headers_df = concat_lines_in_order(column_names, "table", ",")
        return headers_df.withColumn(
            "line", F.concat_ws(",", F.lit(",".join(leading_columns)), "line")
        )

    def rows(self) -> DataFrame:
        """Return one sparse row per subgroup, which :func:`record` formats as a CSV line."""
        widths = self.columns.groupBy("table").agg(F.count("*").alias("width"))
        column_positions = self.columns.join(widths, "table").drop("is_count")
        return (
            self._figures.join(column_positions, ["table", "name"])
            .groupBy("table", "width", *self._row)
            .agg(
                F.sort_array(F.collect_list(F.struct("position", "text"))).alias(
                    "figures"
                )
            )
        )


def record(leading_columns: Sequence[str]) -> Column:
    """Format a row of ``WideTables.rows`` as CSV: ``leading_columns``, then all value columns."""
    return F.concat(csv_text.format_csv_record(leading_columns), _format_csv_values())


def to_wide_layout(cells: DataFrame) -> DataFrame:
    """Pivot ``select_wide_cells`` output into Spark columns, for analysis rather than export."""
    table = WideTables(cells, F.lit("all"))
    schema = StructType(
        [
            StructField(column.name, LongType() if column.is_count else DoubleType())
            for column in table.columns.orderBy("position").toLocalIterator()
        ]
    )
    options = {"maxColumns": str(len(schema) + 1)}
    values = F.from_csv(
        F.substr(_format_csv_values(), F.lit(2)), schema.toDDL() or "struct<>", options
    )
    key_columns = [*get_result_set_keys(cells), *WIDE_METADATA_COLUMNS]
    return (
        table.rows()
        .select(*key_columns, values.alias("cells"))
        .select(*key_columns, "cells.*")
    )


def _format_csv_values() -> Column:
    """Format all value columns of a row as CSV fields, each preceded by a comma."""
    gap_sql = "figure.position - coalesce(get(figures, index - 1).position, 0)"
    padded_sql = f"concat(repeat(',', int({gap_sql})), coalesce(figure.text, ''))"
    trailing_commas_sql = "repeat(',', int(width - element_at(figures, -1).position))"
    return F.expr(
        f"array_join(transform(figures, (figure, index) -> {padded_sql}), '') || {trailing_commas_sql}"
    )

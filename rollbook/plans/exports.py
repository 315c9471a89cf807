"""Export all archived result sets as a single table for downstream systems."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem, parallel_map, literal_glob
from rollbook.functions.csv_text import CSV_OPTIONS
from rollbook.operators import layouts, reports
from rollbook.operators.catalog import Catalog
from rollbook.operators.result_sets import get_result_set_keys
from rollbook.operators.wide_records import WideTables, record
from rollbook.sinks.partitions import read_partitions
from rollbook.workspace import written

_CELLS_PER_PART = 1 << 26


def write_long_table(
    estimates: DataFrame, catalog: Catalog, path: str, run_date: date | None = None
) -> DataFrame:
    """Write the long layout to a new directory as CSV with headers, and return its rows."""
    long_df = written(layouts.long_layout(estimates, catalog, run_date), "long")
    long_df.write.options(**CSV_OPTIONS).csv(path)
    return long_df


def write_wide_table(
    estimates: DataFrame, catalog: Catalog, path: str, run_date: date | None = None
) -> DataFrame:
    """Write the wide layout to a new directory as CSV with headers; return one row per estimate."""
    cells = written(
        layouts.select_wide_cells(
            layouts.label_estimates(estimates, catalog, run_date)
        ),
        "wide",
    )
    table = WideTables(cells, F.lit("all"))
    leading_columns = [*get_result_set_keys(cells), *layouts.WIDE_METADATA_COLUMNS]
    # Replicate the header to every partition. Shuffle the rows while they are still sparse.
    n_partitions = cells.count() * table.columns.count() // _CELLS_PER_PART + 1
    rows = table.rows().withColumn(
        "part", F.pmod(F.hash(*leading_columns), F.lit(n_partitions))
    )
    headers = table.headers(leading_columns).selectExpr(
        "line", f"explode(sequence(0, {n_partitions - 1})) AS part"
    )
    (
        rows.unionByName(headers, allowMissingColumns=True)
        .repartitionById(n_partitions, "part")
        .sortWithinPartitions(F.isnull("line"))
        .select(F.coalesce("line", record(leading_columns)))
        .write.options(compression="none", maxRecordsPerFile=0)
        .text(path)
    )
    fs = FileSystem(estimates.sparkSession, path)
    part_files = fs.files(f"{literal_glob(path)}/part-*.txt")
    parallel_map(
        lambda part: fs.move(part, part.removesuffix(".txt") + ".csv"), part_files
    )
    return cells


def write_indicator_tables(estimates: DataFrame, path: str) -> DataFrame:
    """Write sorted estimates to a new directory, partitioned by indicator, and read them back."""
    tables = reports.tables_by_indicator(estimates)
    sorted_df = tables.sortWithinPartitions(
        "indicator", *get_result_set_keys(estimates), "position"
    )
    sorted_df.write.partitionBy("indicator").parquet(path)
    # Partition values cannot be empty, so Spark reads an empty indicator back as null.
    return read_partitions(estimates.sparkSession, path, tables.schema).fillna(
        "", "indicator"
    )

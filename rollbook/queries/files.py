"""Jobs that ingest and inspect the archive of survey data files."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.landing import land_files, get_or_create_manifest
from rollbook.sources import archive
from rollbook.sources.tables import read_table
from rollbook.workspace import new_scratch_path

# Variable names for weight, age, attendance and ethnicity in the two common questionnaires.
CORE_VARIABLES = (
    "wgt",
    "hh_wgt",
    "age",
    "hh_age",
    "attend",
    "hh_attend",
    "ethnic",
    "hh_ethnic",
)
SCHOOLING_PATTERN = "school|école|grade|^(hh_)?age$"


def _load_survey_files(
    spark: SparkSession, data_dir: str, file_format: str | None = None
) -> DataFrame:
    files = read_table(spark, data_dir, "survey_files").drop("received_at")
    return archive.filter_by_format(files, file_format) if file_format else files


def load_survey_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land all readable files as one table, quarantine the rest and return each file's status."""
    landed = land_files(
        _load_survey_files(spark, data_dir),
        output_dir or new_scratch_path(spark, "landed"),
    )
    return archive.build_manifest(landed).selectExpr(
        "file_id",
        "file_format",
        "status",
        "n_rows",
        "array_size(variables) AS n_cols",
        "variables.name AS variables",
    )


def scan_csv_files(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = None
) -> DataFrame:
    """Return the raw cell values of all readable CSV files, with missing-value markers as null."""
    cells = archive.explode_cells(
        archive.decode_files(_load_survey_files(spark, data_dir, "csv"), columns)
    )
    return cells.selectExpr("file_id", "row_no", "variable", "text_value AS value")


def scan_parquet_files(
    spark: SparkSession, data_dir: str, columns: Collection[str] | None = CORE_VARIABLES
) -> DataFrame:
    """Return the cells of ``columns`` from all readable Parquet files, regardless of data type."""
    return archive.explode_cells(
        archive.decode_files(_load_survey_files(spark, data_dir, "parquet"), columns)
    )


def ingest_stata_files(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the Stata files, quarantining corrupt ones, and return their cells as raw codes."""
    landing_dir = output_dir or new_scratch_path(spark, "landed")
    return archive.explode_cells(
        land_files(_load_survey_files(spark, data_dir, "dta"), landing_dir, columns)
    )


def ingest_spss_files(
    spark: SparkSession,
    data_dir: str,
    columns: Collection[str] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the SPSS files, and return their raw codes with variable and value labels.

    An unreadable file produces a single row with the error in ``problem``. All files are unreadable
    if ``pyreadstat`` is not installed on the executors.
    """
    landing_dir = output_dir or new_scratch_path(spark, "landed")
    landed = land_files(
        _load_survey_files(spark, data_dir, "sav"),
        landing_dir,
        columns,
        formats=["sav"],
    )
    errors = archive.get_quarantined_files(landed).selectExpr(
        "file_id", "reason AS problem"
    )
    return archive.explode_labelled_cells(landed).unionByName(
        errors, allowMissingColumns=True
    )


def survey_codebook(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """List the variables of all readable files, with their variable and value labels.

    The file manifest is cached in ``manifest_dir`` and reused if it already exists.
    """
    manifest_path = manifest_dir or new_scratch_path(spark, "manifest")
    return archive.build_codebook(
        get_or_create_manifest(_load_survey_files(spark, data_dir), manifest_path)
    )


def search_variables(
    spark: SparkSession,
    data_dir: str,
    pattern: str | None = SCHOOLING_PATTERN,
    manifest_dir: str | None = None,
) -> DataFrame:
    """Return the variables whose name or label matches ``pattern``, or all if it is None.

    Later searches with the same ``manifest_dir`` do not reopen the survey files.
    """
    return archive.search_codebook(
        survey_codebook(spark, data_dir, manifest_dir), pattern
    )

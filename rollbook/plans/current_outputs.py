"""List each survey's current artifacts based only on the contents of the output folder."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions.sql_text import string_array_literal
from rollbook.operators.catalog import Catalog, iter_survey_batches
from rollbook.sinks.output_folder import SURVEYS_PER_BATCH, OutputFolder
from rollbook.sinks.survey_files import (
    FLAGS_FILE,
    INDICATORS_FILE,
    LONG_FILE,
    NOTE_FILE,
    WIDE_FILE,
)
from rollbook.sources.csv_check import validate_csv
from rollbook.sources.tables import create_empty_table, create_local_table
from rollbook.workspace import checkpointed

ARTIFACTS = (INDICATORS_FILE, FLAGS_FILE, WIDE_FILE, LONG_FILE, NOTE_FILE)

_OUTPUT_FILES_SCHEMA = "survey_id string, file string, path string, n_records bigint"


def list_outputs(
    catalog: Catalog, output_dir: str, countries: Sequence[str] = ()
) -> DataFrame:
    """Return one row per survey and ``artifact``, with a status of "found" or "not_found".

    ``path`` is the current file's path within the output folder; superseded versions are excluded.
    ``n_records`` is counted from the CSV file itself, and is null if the file is corrupt. This is
    read-only and opens only the selected surveys' files. Countries matching no survey are an error.
    """
    catalog, spark = catalog.of_countries(countries), catalog.surveys.sparkSession
    folder = OutputFolder(spark, output_dir)
    batches = (
        _count_output_records(folder, ids)
        for ids in iter_survey_batches(catalog.surveys, SURVEYS_PER_BATCH)
    )
    found_files = reduce(
        DataFrame.unionByName, batches, create_empty_table(spark, _OUTPUT_FILES_SCHEMA)
    )
    expected_files = catalog.surveys.selectExpr(
        "survey_id", f"explode({string_array_literal(ARTIFACTS)}) AS file"
    )
    return expected_files.join(found_files, ["survey_id", "file"], "left").selectExpr(
        "survey_id",
        "substring_index(file, '.', 1) AS artifact",
        "if(path IS NULL, 'not_found', 'found') AS status",
        "path",
        "n_records",
    )


def _count_output_records(folder: OutputFolder, survey_ids: Sequence[str]) -> DataFrame:
    """Return the current output files and their record counts for a bounded batch of surveys."""
    output_files = folder.locate(survey_ids, ARTIFACTS).collect()
    validation_results = validate_csv(
        folder.spark, [row.uri for row in output_files if row.file != NOTE_FILE]
    )
    counts = {
        uri: result.n_rows
        for uri, result in validation_results.items()
        if not result.problem
    }
    rows = (
        (row.survey_id, row.file, row.path, counts.get(row.uri)) for row in output_files
    )
    return checkpointed(create_local_table(folder.spark, rows, _OUTPUT_FILES_SCHEMA))

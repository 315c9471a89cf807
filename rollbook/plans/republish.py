"""Republish outputs from stored estimates without reprocessing the microdata."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators import layouts, notes, quality
from rollbook.operators.catalog import Catalog, is_in, iter_survey_batches
from rollbook.operators.result_sets import get_latest_results
from rollbook.plans.survey_run import with_write_errors
from rollbook.sinks import survey_files
from rollbook.sinks.output_folder import SURVEYS_PER_BATCH, OutputFolder
from rollbook.sources.history import HISTORY_SCHEMA
from rollbook.sources.tables import create_empty_table
from rollbook.workspace import checkpointed

_WIDE_EXPORTERS = {survey_files.WIDE_FILE: survey_files.wide_files}
_LONG_EXPORTERS = {survey_files.LONG_FILE: survey_files.long_files}
LAYOUTS = {
    "wide": _WIDE_EXPORTERS,
    "scope": _LONG_EXPORTERS,
    "both": _WIDE_EXPORTERS | _LONG_EXPORTERS,
}


def rebuild_exports(
    catalog: Catalog,
    stored_estimates: DataFrame,
    output_dir: str,
    countries: Sequence[str] = (),
    layout: str = "both",
    run_date: date | None = None,
) -> DataFrame:
    """Export each survey's latest stored results in the "wide" or "scope" layout, or in "both".

    Returns one row per survey with its layout sizes, or status "not_found" if it has no stored
    results. No file is written for an empty layout. Raises if ``countries`` matches no survey.
    """
    if layout not in LAYOUTS:
        raise ValueError(f"the layout {layout!r} is not one of {', '.join(LAYOUTS)}")
    catalog = catalog.of_countries(countries)
    folder = OutputFolder(stored_estimates.sparkSession, output_dir)
    latest = checkpointed(get_latest_results(catalog.prune(stored_estimates)))
    runs = latest.select("survey_id", "run_id").distinct()
    cells = checkpointed(layouts.label_estimates(latest, catalog, run_date))

    errors = {}
    for survey_ids in iter_survey_batches(
        catalog.surveys.join(runs, "survey_id"), SURVEYS_PER_BATCH
    ):
        batch = cells.where(is_in(survey_ids))
        lines = reduce(
            DataFrame.unionByName,
            (exporter(batch) for exporter in LAYOUTS[layout].values()),
        )
        errors |= folder.publish(lines, survey_ids, only=LAYOUTS[layout])

    count_columns = ("n_long_rows", "n_wide_rows", "n_wide_columns")
    report = (
        catalog.surveys.join(runs, "survey_id", "left")
        .join(_compute_layout_sizes(cells), "survey_id", "left")
        .selectExpr(
            "survey_id",
            "if(run_id IS NULL, 'not_found', 'exported') AS status",
            "run_id",
            *(
                f"if(run_id IS NULL, NULL, coalesce({name}, 0)) AS {name}"
                for name in count_columns
            ),
            "if(run_id IS NULL, 'no estimates are stored', NULL) AS reason",
        )
    )
    return with_write_errors(report, errors)


def export_folder(
    catalog: Catalog,
    output_dir: str,
    countries: Sequence[str] = (),
    layout: str = "both",
) -> DataFrame:
    """Run ``rebuild_exports`` on an output folder's indicator files, including external ones.

    A plain ``<survey>/indicators.csv`` may have its columns in any order and is not modified.
    Folders are pruned by catalog and country first, so only the selected surveys' files are read.
    """
    catalog, spark = catalog.of_countries(countries), catalog.surveys.sparkSession
    batches = iter_survey_batches(catalog.surveys, SURVEYS_PER_BATCH)
    results = map(OutputFolder(spark, output_dir).stored_results, batches)
    stored_estimates = reduce(
        DataFrame.union, results, create_empty_table(spark, HISTORY_SCHEMA)
    )
    return rebuild_exports(catalog, stored_estimates, output_dir, layout=layout)


def _compute_layout_sizes(cells: DataFrame) -> DataFrame:
    """Count export rows and columns per survey; each wide cell has a value and a count column."""
    wide_subgroup_sql = "if(column_name IS NULL, NULL, subgroup_value)"
    n_columns_sql = (
        f"{len(layouts.WIDE_METADATA_COLUMNS)} + count(DISTINCT column_name || suffix)"
    )
    return (
        cells.selectExpr("*", "explode(array('', '_n')) AS suffix")
        .groupBy("survey_id")
        .agg(
            F.expr("count_if(suffix = '') AS n_long_rows"),
            F.expr(
                f"count(DISTINCT subgroup_type, {wide_subgroup_sql}) AS n_wide_rows"
            ),
            F.expr(
                f"if(count(column_name) = 0, 0, int({n_columns_sql})) AS n_wide_columns"
            ),
        )
    )


def restore_from_archive(
    archive: DataFrame, output_dir: str, label: str = "archive"
) -> None:
    """Write each archived survey's latest estimates and quality flags to an output folder."""
    folder = OutputFolder(archive.sparkSession, output_dir)
    latest = checkpointed(get_latest_results(archive).drop("run_id"))
    flags = checkpointed(quality.run_checks(latest))
    receipts = checkpointed(
        quality.summarize_checks(
            latest, flags, quality.NUM_CHECKS_WITHOUT_HISTORY
        ).withColumns({"run_label": F.lit(label), "n_persons": F.lit(None)})
    )
    for survey_ids in iter_survey_batches(receipts, SURVEYS_PER_BATCH):
        lines = survey_files.build_result_files(receipts, latest, flags)
        batch = lines.where(is_in(survey_ids))
        if errors := folder.publish(batch, survey_ids):
            raise OSError("; ".join(errors.values()))


def build_notes_from_archive(
    catalog: Catalog, archive: DataFrame, run_date: date | None = None
) -> DataFrame:
    """Build each catalog survey's ``note`` from its latest results, checked against the archive."""
    latest = checkpointed(get_latest_results(catalog.prune(archive)).drop("run_id"))
    history = quality.Precedents.of(archive)
    flags = checkpointed(quality.run_checks(latest, history))
    check_summary = quality.summarize_checks_by_survey(catalog, latest, flags, history)
    return notes.assemble_notes(
        notes.build_note_lines(catalog, latest, flags, check_summary, run_date)
    )

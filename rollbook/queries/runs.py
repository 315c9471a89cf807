"""End-to-end pipeline runs that publish results."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.code_review import CODED_CONCEPTS, review_codes
from rollbook.operators.estimation import get_required_concepts
from rollbook.operators.preparation import HOUSEHOLD_SURVEY
from rollbook.plans import current_estimates, republish, survey_run
from rollbook.plans.household_surveys import run_household_surveys
from rollbook.plans.intake import LandedTables
from rollbook.plans.submissions import Submissions, process_submissions
from rollbook.queries.inputs import PILOT_COUNTRIES, load_archive, load_catalog
from rollbook.sinks.output_folder import OutputFolder
from rollbook.sources.tables import read_table
from rollbook.streaming.replay import split_by_period
from rollbook.workspace import new_scratch_path


def run_surveys(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process and publish every catalog survey from raw records, and return a per-survey report."""
    report = survey_run.run(
        spark,
        load_catalog(spark, data_dir),
        output_dir or new_scratch_path(spark, "published"),
        source=LandedTables.in_folder(spark, data_dir),
        history=load_archive(spark, data_dir),
    )
    return report.drop("reason")


def rerun_selected_surveys(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = PILOT_COUNTRIES,
    indicators: Sequence[str] = ("attendance", "literacy"),
    output_dir: str | None = None,
) -> DataFrame:
    """Recompute the selected surveys and return all estimates in the output folder.

    If the folder does not exist, it is first restored from the archive. The ``origin`` column
    distinguishes recomputed rows from retained rows.
    """
    archive = load_archive(spark, data_dir)
    output_folder = OutputFolder(
        spark, output_dir or new_scratch_path(spark, "published")
    )
    if not output_folder.exists():
        republish.restore_from_archive(archive, output_folder.root)
    settings = survey_run.RunSettings()
    survey_run.run(
        spark,
        load_catalog(spark, data_dir),
        output_folder,
        source=LandedTables.in_folder(spark, data_dir),
        countries=countries,
        indicators=indicators,
        history=archive,
        settings=settings,
    )
    origin = F.when(F.col("run_label") == settings.label, "fresh").otherwise("kept")
    return output_folder.estimates().withColumn("origin", origin).drop("run_label")


def run_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute indicators for all valid submissions from their data files."""
    output_path = output_dir or new_scratch_path(spark, "submissions")
    return process_submissions(*_load_submissions(spark, data_dir), output_path)


def submission_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each submitted survey, with the reason for any rejection or failure."""
    submissions = Submissions.receive(
        *_load_submissions(spark, data_dir), get_required_concepts()
    )
    return submissions.statuses(submissions.estimates())


def code_mapping_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every code in the submitted surveys' coded variables with its mapped meaning."""
    concepts = [concept.name for concept in CODED_CONCEPTS]
    submissions = Submissions.receive(*_load_submissions(spark, data_dir), concepts)
    return review_codes(submissions.landed, submissions.ready)


def _load_submissions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "control_files"), read_table(
        spark, data_dir, "survey_files"
    )


def ghs_indicators(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute general household survey indicators, deriving wealth from household assets."""
    return run_household_surveys(
        load_catalog(spark, data_dir),
        LandedTables.in_folder(spark, data_dir).by_preparation[HOUSEHOLD_SURVEY],
        output_dir or new_scratch_path(spark, "household-surveys"),
    )


def republish_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild each catalog survey's wide and long files from its latest archived results."""
    report = republish.rebuild_exports(
        load_catalog(spark, data_dir),
        load_archive(spark, data_dir),
        output_dir or new_scratch_path(spark, "published"),
    )
    return report.drop("reason")


def upsert_current_estimates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the archive, one period at a time, into a table of each survey's current estimates."""
    output_path = output_dir or new_scratch_path(spark, "current-estimates")
    table = current_estimates.open_current_estimates(spark, output_path)
    for batch in split_by_period(load_archive(spark, data_dir), "archived_at"):
        current_estimates.merge_runs(table, batch)
    return table.read()

"""Jobs that process the control files submitted by country teams."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators import validation
from rollbook.operators.catalog import inventory, plan_outputs
from rollbook.plans.drafting import draft_controls
from rollbook.queries.inputs import PILOT_COUNTRIES
from rollbook.sinks.output_folder import DEFAULT_OUTPUT_DIR
from rollbook.sources.control import parse_survey_configs
from rollbook.sources.tables import read_table
from rollbook.workspace import new_scratch_path


def _check_control_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.check_records(read_table(spark, data_dir, "control_files"))


def load_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all control files into one typed table of survey configurations."""
    return parse_survey_configs(read_table(spark, data_dir, "control_files"))


def validate_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows and fields of all control files, with messages for the submitter."""
    return validation.explode_findings(_check_control_records(spark, data_dir))


def survey_inventory(
    spark: SparkSession, data_dir: str, country: str | None = None
) -> DataFrame:
    """List the surveys defined in valid control files."""
    return inventory(
        validation.get_accepted_surveys(_check_control_records(spark, data_dir)),
        country,
    )


def plan_dry_run(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = PILOT_COUNTRIES,
    indicators: Sequence[str] = ("literacy", "repetition"),
    output_dir: str = DEFAULT_OUTPUT_DIR,
) -> DataFrame:
    """List the planned indicators and output paths for a filtered run of each valid control file."""
    accepted = validation.get_accepted_surveys(_check_control_records(spark, data_dir))
    return plan_outputs(accepted.select(countries, indicators), output_dir)


def draft_control_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Suggest variables and codes for each readable file, learned from accepted submissions.

    Every fifth submission is ``held_out`` from training so its mappings can validate the drafts.
    """
    is_held_out = F.col("submission_id") % 5 == 0
    controls = read_table(spark, data_dir, "control_files").where(~is_held_out)
    files = read_table(spark, data_dir, "survey_files")
    suggestions = draft_controls(
        controls, files, output_dir or new_scratch_path(spark, "drafts")
    )
    return suggestions.join(files.select("file_id", "submission_id"), "file_id").select(
        "file_id",
        "field",
        "submission_id",
        is_held_out.alias("held_out"),
        "suggestion",
        "confidence",
    )

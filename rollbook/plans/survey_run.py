"""End-to-end pipeline: read records, estimate indicators, run checks and publish by survey."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date
from functools import cache, reduce
from operator import call
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import parallel_map
from rollbook.functions.formatting import lookup_label
from rollbook.operators import layouts, notes, quality
from rollbook.operators.catalog import Catalog, plan_outputs, iter_survey_batches
from rollbook.operators.estimation import (
    STANDARD_DIMENSIONS,
    DEFAULT_THRESHOLDS,
    SampleSizeThresholds,
    estimate_indicators,
    get_required_concepts,
)
from rollbook.operators.validation import load_control_file
from rollbook.plans.file_intake import SurveyFileSource
from rollbook.plans.intake import SurveySource
from rollbook.sinks import survey_files
from rollbook.sinks.output_folder import SURVEYS_PER_BATCH, StagedOutput, OutputFolder
from rollbook.sources.history import read_history
from rollbook.sources.tables import create_empty_table
from rollbook.vocabulary import column_names
from rollbook.workspace import checkpointed

REPORT_SCHEMA = (
    "survey_id string, status string, n_persons bigint, n_estimates bigint, n_checks int,"
    " n_flags bigint, has_errors boolean, reason string"
)


@dataclass(frozen=True)
class RunSettings:
    """Settings for computing and publishing a run's results.

    ``label`` is written to each survey's receipt. With ``resume``, surveys whose receipt already
    has that label are skipped. Surveys are computed and published in batches of ``batch_size``,
    which limits the work lost if the run is interrupted.
    """

    label: str = field(default_factory=lambda: uuid4().hex)
    resume: bool = False
    run_date: date = field(default_factory=date.today)
    batch_size: int = SURVEYS_PER_BATCH
    dimensions: Sequence[str] = STANDARD_DIMENSIONS
    limits: SampleSizeThresholds = DEFAULT_THRESHOLDS
    tolerances: quality.Tolerances = quality.DEFAULT_TOLERANCES


def estimate_surveys(catalog: Catalog, source: SurveySource) -> DataFrame:
    """Apply the preparation matching each survey's name and estimate all requested indicators."""
    return estimate_indicators(
        source.intake(catalog, get_required_concepts()).persons, catalog
    )


def run(
    spark: SparkSession,
    control: Catalog | str,
    output: OutputFolder | str,
    *,
    source: SurveySource | None = None,
    countries: Sequence[str] = (),
    indicators: Sequence[str] = (),
    history: DataFrame | str | None = None,
    dry_run: bool = False,
    settings: RunSettings | None = None,
) -> DataFrame:
    """Compute and publish the selected surveys, and return one report row per survey.

    ``control`` is a catalog or a control file path; any invalid row in the file aborts the run.
    Records are read from ``source``, which defaults to the files listed in the catalog. ``history``
    is a DataFrame of earlier estimates or a history directory. It is read once, so all batches are
    checked against the same snapshot. A dry run only lists the planned outputs.

    A failed survey keeps its previously published output and does not block other surveys.
    Quality flags are reported but never block publication.
    """
    catalog = load_control_file(spark, control) if isinstance(control, str) else control
    catalog = catalog.select(countries, indicators)
    folder = OutputFolder(spark, output) if isinstance(output, str) else output
    if dry_run:
        return plan_outputs(catalog, folder.root)
    if isinstance(history, str):
        history = read_history(spark, history, *countries)

    @cache
    def load_history() -> quality.Precedents | None:
        if history is None:
            return None
        return quality.Precedents.of(catalog.prune(history, by="country_iso3"))

    reports = [create_empty_table(spark, REPORT_SCHEMA)]
    source = source or SurveyFileSource()
    settings = settings or RunSettings()
    if settings.resume:
        completed = checkpointed(
            folder.receipts()
            .where(F.col("run_label") == settings.label)
            .join(catalog.surveys, "survey_id", "semi")
        )
        reports.append(
            completed.selectExpr("*", "'done' AS status", "string(NULL) AS reason")
        )
        catalog = Catalog(
            catalog.surveys.join(completed, "survey_id", "anti")
        ).measured()
    for survey_ids in iter_survey_batches(catalog.surveys, settings.batch_size):
        reports.append(
            _run_batch(catalog, survey_ids, source, load_history, folder, settings)
        )
    return reduce(
        DataFrame.union, (r.select(*column_names(REPORT_SCHEMA)) for r in reports)
    )


def _run_batch(
    catalog: Catalog,
    survey_ids: Sequence[str],
    source: SurveySource,
    load_history: Callable[[], quality.Precedents | None],
    folder: OutputFolder,
    settings: RunSettings,
) -> DataFrame:
    """Compute, check and publish a bounded batch of surveys, and return a report row for each.

    Independent steps run concurrently because most are too small to saturate a cluster.
    """
    batch = catalog.among(survey_ids).measured()

    def compute_estimates() -> list[DataFrame]:
        intake = source.intake(
            batch, get_required_concepts(dimensions=settings.dimensions)
        )
        rates = estimate_indicators(
            intake.persons, batch, settings.dimensions, settings.limits
        )
        return parallel_map(checkpointed, [rates, intake.report])

    (estimates, report), history = parallel_map(call, [compute_estimates, load_history])
    successful_ids = [
        row.survey_id
        for row in report.where("status = 'done'").select("survey_id").collect()
    ]

    def check_and_stage_results(staging: StagedOutput) -> DataFrame:
        flags = checkpointed(
            quality.run_checks(estimates, history, settings.tolerances)
        )
        summary = checkpointed(
            quality.summarize_checks_by_survey(batch, estimates, flags, history)
            .join(batch.lookup(report), "survey_id")
            .withColumns(
                {
                    "has_errors": F.expr("n_errors > 0"),
                    "run_label": F.lit(settings.label),
                }
            )
        )
        receipts = summary.where("status = 'done'")

        def stage_result_files() -> None:
            staging.add(survey_files.build_result_files(receipts, estimates, flags))

        def stage_note_files() -> None:
            note_lines = notes.build_note_lines(
                batch.among(successful_ids),
                estimates,
                flags,
                receipts,
                settings.run_date,
                settings.limits,
            )
            staging.add(survey_files.build_note_files(note_lines))

        parallel_map(call, [stage_result_files, stage_note_files])
        return summary

    def stage_exports(staging: StagedOutput) -> None:
        cells = checkpointed(
            layouts.label_estimates(estimates, batch, settings.run_date)
        )
        staging.add(survey_files.long_files(cells), survey_files.wide_files(cells))

    with folder.draft() as staging:
        summary, _ = parallel_map(
            lambda step: step(staging), [check_and_stage_results, stage_exports]
        )
        errors = folder.release(staging, successful_ids)

    metric_columns = ("n_estimates", "n_checks", "n_flags", "has_errors")
    return with_write_errors(summary, errors).withColumns(
        {name: F.expr(f"if(status = 'done', {name}, NULL)") for name in metric_columns}
    )


def with_write_errors(report: DataFrame, errors: dict[str, str]) -> DataFrame:
    """Set status "write_failed" and the reason for surveys whose files could not be published."""
    if not errors:
        return report
    error = lookup_label("survey_id", errors)
    status = F.when(error.isNull(), F.col("status")).otherwise("write_failed")
    return report.withColumns({"status": status, "reason": F.coalesce(error, "reason")})

"""End-to-end processing of country team submissions, each a control file and its data files."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.operators import quality, validation
from rollbook.operators.catalog import Catalog, variable_name_sql
from rollbook.operators.estimation import estimate_indicators, get_required_concepts
from rollbook.operators.harmonize import harmonize_landed, unbound_fields
from rollbook.plans.intake import NO_VARIABLE_PREFIX
from rollbook.plans.landing import land_files
from rollbook.sinks.batches import BatchedTables
from rollbook.sources import archive
from rollbook.vocabulary import CONCEPTS
from rollbook.workspace import new_scratch_path, written

_FILE_KEYS = ["submission_id", "file_path"]
_RECORD_KEYS = ["submission_id", "row_no"]


@dataclass(frozen=True)
class Submissions:
    """Submissions with validated control files and landed data files.

    ``checked`` holds all control records, ``surveys`` holds the records of accepted control files
    with their status, and ``ready`` is the subset that can be computed from ``landed``.
    """

    checked: DataFrame
    surveys: DataFrame
    ready: Catalog
    landed: DataFrame

    @classmethod
    def receive(
        cls, controls: DataFrame, files: DataFrame, concepts: Sequence[str]
    ) -> "Submissions":
        """Validate control files, then land only variables that accepted surveys map to ``concepts``."""
        checked = written(validation.check_records(controls), "control")
        accepted = validation.get_accepted_surveys(checked)
        variables_sql = ", ".join(
            variable_name_sql(c.field) for c in CONCEPTS if c.name in concepts
        )
        mapped_variables = accepted.surveys.selectExpr(
            *_FILE_KEYS, f"explode(array({variables_sql})) AS variable"
        )
        columns_by_file = mapped_variables.groupBy(*_FILE_KEYS).agg(
            F.collect_set("variable").alias("wanted")
        )
        landed = land_files(
            files, new_scratch_path(files.sparkSession, "submitted"), columns_by_file
        )
        surveys = written(
            with_file_status(accepted, archive.build_manifest(landed)), "surveys"
        )
        ready = Catalog(surveys.where("status = 'done'"), accepted.keys).measured()
        return cls(checked, surveys, ready, landed)

    def estimates(self) -> DataFrame:
        """Estimate the requested indicators for the surveys in ``ready``."""
        persons = harmonize_landed(
            archive.get_loaded_records(self.landed), self.ready, get_required_concepts()
        )
        return estimate_indicators(persons, self.ready)

    def statuses(self, estimates: DataFrame) -> DataFrame:
        """Return each control record's status, failed fields and a reason for the submitter."""
        counts = estimates.groupBy(*self.ready.keys).agg(
            F.count("*").alias("n_estimates")
        )
        survey_statuses = self.surveys.join(
            counts, list(self.ready.keys), "left"
        ).select(
            *_RECORD_KEYS,
            "status",
            "reason",
            "missing_fields",
            "n_persons",
            "n_estimates",
        )
        records = self.checked.selectExpr(
            *_RECORD_KEYS, "survey_id", "ragged", "findings"
        )
        return records.join(survey_statuses, _RECORD_KEYS, "left").selectExpr(
            *_RECORD_KEYS,
            "if(ragged, NULL, survey_id) AS survey_id",
            "if(size(findings) > 0, 'invalid', coalesce(status, 'rejected')) AS status",
            """sort_array(if(status = 'missing_variable', split(missing_fields, ', '),
                             array_distinct(findings.field))) AS failed_fields""",
            "n_persons",
            "if(status = 'done', coalesce(n_estimates, 0), NULL) AS n_estimates",
            """CASE WHEN size(findings) > 0 THEN array_join(findings.message, ' ')
                    WHEN status IS NULL THEN 'another row of the control file is invalid'
                    ELSE reason END AS reason""",
        )


def open_submission_results(spark: SparkSession, output_dir: str) -> BatchedTables:
    """Open the tables written by ``process_submissions``.

    * ``submissions`` and ``findings``: whether each control file was accepted, and its errors;
    * ``surveys``: each survey's status and failure reason;
    * ``estimates`` and ``flags``: indicators, and flags from the checks that need no history.
    """
    return BatchedTables(spark, output_dir, "submission_id")


def process_submissions(
    controls: DataFrame, files: DataFrame, output_dir: str
) -> DataFrame:
    """Validate submissions, write all result tables and return the accepted ones' estimates.

    Results are appended as one batch to the tables from ``open_submission_results``, and supersede
    earlier results for the same submissions.
    """
    submissions = Submissions.receive(controls, files, get_required_concepts())
    estimates = written(submissions.estimates(), "estimates")

    findings = validation.explode_findings(submissions.checked)
    rejected = findings.select(
        "submission_id", F.lit(False).alias("accepted")
    ).distinct()
    submission_statuses = (
        controls.select("submission_id")
        .join(rejected, "submission_id", "left")
        .fillna(True)
    )
    tables = {
        "submissions": submission_statuses,
        "findings": findings,
        "surveys": submissions.statuses(estimates),
        "estimates": estimates,
        "flags": quality.run_checks(estimates),
    }
    open_submission_results(files.sparkSession, output_dir).append(controls, tables)
    return estimates


def with_file_status(accepted: Catalog, manifest: DataFrame) -> DataFrame:
    """Add each survey's ``file_id`` and a status showing whether the file is usable for estimation.

    If a submission contains the same path more than once, the latest file is used.
    """
    recency_rank = F.row_number().over(
        Window.partitionBy(*_FILE_KEYS).orderBy(F.desc("file_id"))
    )
    latest_files = manifest.withColumn("recency", recency_rank).where("recency = 1")
    file_metadata = latest_files.selectExpr(
        *_FILE_KEYS,
        "file_id",
        "status AS file_status",
        "reason AS file_problem",
        "n_rows AS n_persons",
        "variables.name AS variables",
    )
    status_reason_sql = f"""CASE
        WHEN file_id IS NULL THEN array('missing', 'no file was sent as ' || file_path)
        WHEN file_status != 'loaded' THEN array(file_status, file_problem)
        WHEN missing_fields != '' THEN array('missing_variable', '{NO_VARIABLE_PREFIX}' || missing_fields)
        ELSE array('done', NULL) END"""
    return (
        accepted.surveys.join(file_metadata, _FILE_KEYS, "left")
        .withColumn("missing_fields", unbound_fields("variables"))
        .withColumns(
            {
                "status": F.expr(status_reason_sql)[0],
                "reason": F.expr(status_reason_sql)[1],
            }
        )
        .drop("notes", "variables", "file_status", "file_problem")
    )

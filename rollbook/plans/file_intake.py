"""Ingest a run's person records from the files listed in the catalog."""

import posixpath
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from rollbook.failures import (
    ABSENT,
    FAILED,
    Problem,
    run_with_failure_isolation,
    format_error,
)
from rollbook.filesystem import parallel_map
from rollbook.functions import parsing
from rollbook.functions.sql_text import quoted
from rollbook.operators.catalog import Catalog, is_in, variable_name_sql
from rollbook.operators.harmonize import harmonize_as_coded
from rollbook.operators.preparation import (
    HOUSEHOLD_SURVEY,
    Microdata,
    preparation_key,
    apply_preparation,
)
from rollbook.plans.intake import (
    NO_RECORDS_MESSAGE,
    NO_VARIABLE_PREFIX,
    Intake,
    count_persons,
)
from rollbook.sources.file_layouts import POSITION
from rollbook.sources.files import OWNER, FileSet, Source
from rollbook.sources.tables import create_local_table
from rollbook.vocabulary import CONCEPTS
from rollbook.workspace import new_scratch_path

NO_HOUSEHOLDS_MESSAGE = "there is no household file, so wealth is unknown"

_FIELDS = [concept.field for concept in CONCEPTS]
_LANDED_SCHEMA = ", ".join(f"{name} string" for name in ("survey_id", *_FIELDS))


class _IngestResult(NamedTuple):
    survey_id: str
    status: str
    reason: str | None
    folder: str | None = None


@dataclass(frozen=True)
class SurveyFileSource:
    """A source that reads each survey's ``file_path``, resolving it against ``base_dir``.

    All files are validated first, so a corrupt file fails only its own survey and yields no
    records. Surveys with the same schema and preparation are batched, and their mapped variables
    are staged to the shared directory together. The job count therefore scales with the number of
    schemas rather than surveys, and all files end up in one table that is harmonized in one pass.
    """

    base_dir: str = ""

    def intake(self, catalog: Catalog, concepts: Sequence[str]) -> Intake:
        """Stage every readable survey and harmonize those that have all required variables."""
        spark = catalog.surveys.sparkSession
        variable_names = {field: F.expr(variable_name_sql(field)) for field in _FIELDS}
        surveys = catalog.surveys.withColumns(
            {**variable_names, "preparation": preparation_key()}
        ).collect()
        sources = [
            {
                survey.survey_id: source
                for survey in surveys
                if (source := get_source(survey))
            }
            for get_source in (self._person_file, self._household_file)
        ]
        results = _ValidatedFiles(*parallel_map(partial(FileSet, spark), sources)).land(
            surveys
        )

        staging_dirs = {result.folder for result in results} - {None}
        staged_df = spark.read.schema(_LANDED_SCHEMA).parquet(*staging_dirs)
        valid_catalog = catalog.among(
            [r.survey_id for r in results if r.status == "done"]
        )
        staged_catalog = valid_catalog.with_settings(
            {field: F.lit(field) for field in _FIELDS}
        )
        report = (
            create_local_table(
                spark,
                results,
                ", ".join(f"{name} string" for name in _IngestResult._fields),
            )
            .join(count_persons(staged_df), "survey_id", "left")
            .withColumn("empty", F.expr("folder IS NOT NULL AND n_persons IS NULL"))
            .selectExpr(
                "survey_id",
                f"if(empty, '{ABSENT}', status) AS status",
                f"if(empty, '{NO_RECORDS_MESSAGE}', reason) AS reason",
                "coalesce(n_persons, 0) AS n_persons",
            )
        )
        return Intake(harmonize_as_coded(staged_df, staged_catalog, concepts), report)

    def _person_file(self, survey: Row) -> Source:
        """Return the source for a survey's person file.

        Only mapped variables are read, unless the survey has a preparation, which may use any.
        """
        mapped_variables = (
            None
            if survey.preparation
            else {survey[field] for field in _FIELDS} - {None}
        )
        return Source(
            self._resolve(survey.file_path), survey.file_format, mapped_variables
        )

    def _household_file(self, survey: Row) -> Source | None:
        """Return the source for a survey's household file, if any.

        Uses ``household_path``, falling back to the person file's path with "person" replaced by
        "hhold" in the file name. A ".dta" file is read as Stata and anything else as CSV. Only
        surveys with a preparation have a household file.
        """
        parent_dir, name = posixpath.split(survey.file_path)
        sibling_path = "person" in name and posixpath.join(
            parent_dir, name.replace("person", "hhold")
        )
        path = survey.asDict().get("household_path") or sibling_path
        if not (survey.preparation and path):
            return None
        return Source(
            self._resolve(path), "dta" if path.lower().endswith(".dta") else "csv"
        )

    def _resolve(self, path: str) -> str:
        return path if "://" in path else posixpath.join(self.base_dir, path)


class _ValidatedFiles(NamedTuple):
    """The validated person and household files for a set of surveys."""

    persons: FileSet
    households: FileSet

    def land(self, surveys: Sequence[Row]) -> list[_IngestResult]:
        """Stage surveys in batches by preparation and schema, bisecting any batch that fails."""
        results, batches = [], defaultdict(list)
        for survey in surveys:
            if problem := self._problem(survey.survey_id):
                results.append(_IngestResult(survey.survey_id, *problem))
            else:
                schemas = (file_set.columns(survey.survey_id) for file_set in self)
                batches[survey.preparation, *schemas].append(survey)
        attempts = (
            run_with_failure_isolation(self._land_family, batch)
            for batch in batches.values()
        )
        for sub_batches in parallel_map(list, attempts):
            for sub_batch, batch_results in sub_batches:
                if isinstance(batch_results, Exception):
                    batch_results = [
                        _IngestResult(
                            sub_batch[0].survey_id, FAILED, format_error(batch_results)
                        )
                    ]
                results += batch_results
        return results

    def _problem(self, survey_id: str) -> Problem | None:
        """Return a survey's file problem, if any. Household files may be missing but not corrupt."""
        person_problem, household_problem = (
            file_set.problems.get(survey_id) for file_set in self
        )
        if (
            person_problem
            or not household_problem
            or household_problem.status == ABSENT
        ):
            return person_problem
        return household_problem._replace(
            reason=f"household file: {household_problem.reason}"
        )

    def _land_family(self, surveys: Sequence[Row]) -> list[_IngestResult]:
        survey_ids = [survey.survey_id for survey in surveys]
        persons = _with_join_keys(self.persons.records(survey_ids))
        households = None
        if self.households.columns(survey_ids[0]):
            households = self.households.records(survey_ids)
            # Fall back to the row's position in the file if there is no row_id column.
            row_order = F.col("row_id" if "row_id" in households.columns else POSITION)
            households = _with_join_keys(
                households.withColumn("row_id", row_order.try_cast("bigint"))
            )
        prepared_df = apply_preparation(
            surveys[0].preparation, Microdata(persons, households)
        )
        staging_dir = new_scratch_path(prepared_df.sparkSession, "surveys")
        mapped_columns = [
            _mapped_value(prepared_df, surveys, field).alias(field) for field in _FIELDS
        ]
        prepared_df.select("survey_id", *mapped_columns).write.parquet(staging_dir)

        lacks_wealth = surveys[0].preparation == HOUSEHOLD_SURVEY and households is None
        variables, results = set(prepared_df.columns), []
        for survey in surveys:
            missing_fields = [
                c.field
                for c in CONCEPTS
                if c.required and survey[c.field] not in variables
            ]
            status_and_reason = (
                "done",
                NO_HOUSEHOLDS_MESSAGE if lacks_wealth else None,
            )
            if missing_fields:
                status_and_reason = (
                    "missing_variable",
                    NO_VARIABLE_PREFIX + ", ".join(missing_fields),
                )
            results.append(
                _IngestResult(survey.survey_id, *status_and_reason, staging_dir)
            )
        return results


def _mapped_value(df: DataFrame, surveys: Sequence[Row], field: str) -> Column:
    """Select the variable that each record's survey maps to ``field``, or null if there is none."""
    ids_by_variable = defaultdict(list)
    for survey in surveys:
        ids_by_variable[survey[field]].append(survey.survey_id)
    result = F.lit(None).cast("string")
    for variable in sorted(ids_by_variable.keys() & set(df.columns)):
        value = _cast_to_string(df, variable)
        survey_ids = ids_by_variable[variable]
        result = (
            value
            if len(ids_by_variable) == 1
            else F.when(is_in(survey_ids), value).otherwise(result)
        )
    return result


def _cast_to_string(df: DataFrame, variable: str) -> Column:
    """Cast a variable of any type to a string that parses back to the same value."""
    data_type = df.schema[variable].dataType
    if isinstance(data_type, NumericType):
        return parsing.code_from_number(variable)
    value = F.col(quoted(variable))
    return (value.cast("int") if data_type.typeName() == "boolean" else value).cast(
        "string"
    )


def _with_join_keys(df: DataFrame) -> DataFrame:
    """Add ``survey_id`` and normalize household numbers to match across text and numeric files."""
    df = df.withColumn("survey_id", F.col(OWNER)).drop(OWNER, POSITION)
    if "uqnr" not in df.columns:
        return df
    return (
        df.withColumn("uqnr", _cast_to_string(df, "uqnr"))
        .withColumn("uqnr", parsing.trimmed("uqnr"))
        .withColumn("uqnr", parsing.parse_category_code("uqnr"))
    )

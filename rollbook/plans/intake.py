"""The source interface for person records, and its implementation for landed tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.failures import format_error
from rollbook.operators.catalog import Catalog
from rollbook.operators.harmonize import (
    check_bindings,
    harmonize_as_coded,
    get_variable_columns,
)
from rollbook.operators.preparation import (
    HOUSEHOLD_SURVEY,
    PREPARATIONS,
    Microdata,
    preparation_key,
    apply_preparation,
    prepare_household_survey,
)
from rollbook.sources.tables import read_table
from rollbook.workspace import written

NO_RECORDS_MESSAGE = "the survey has no records"
NO_VARIABLE_PREFIX = "no variable found for "

_LOG = logging.getLogger(__name__)

# Harmonized persons (None if preparation failed) and the intake report for a subset of surveys.
_PartialIntake = tuple[DataFrame | None, DataFrame]


@dataclass(frozen=True)
class Intake:
    """Prepared and harmonized ``persons``, and a ``report`` with one row per catalog survey.

    The report has ``status``, ``reason`` and ``n_persons`` columns. Only surveys with status "done"
    appear in ``persons``. The other statuses are "no_data", "missing_variable", "unreadable",
    "storage_error" and "failed" (the preparation raised an error).
    """

    persons: DataFrame
    report: DataFrame


class SurveySource(Protocol):
    """Interface for loading the person records of a catalog's surveys."""

    def intake(self, catalog: Catalog, concepts: Sequence[str]) -> Intake:
        """Read, prepare and harmonize the given concepts for the catalog's surveys."""


def count_persons(records: DataFrame) -> DataFrame:
    """Count the records per survey as ``n_persons``."""
    return records.groupBy("survey_id").agg(F.count("*").alias("n_persons"))


def build_intake_report(
    catalog: Catalog, counts: DataFrame, variables: Sequence[str]
) -> DataFrame:
    """Report whether each survey can be harmonized, with ``n_persons`` and any other counts."""
    metric_columns = [name for name in counts.columns if name != "survey_id"]
    return (
        check_bindings(catalog, variables)
        .join(counts, "survey_id", "left")
        .fillna(0, metric_columns)
        .selectExpr(
            "survey_id",
            """CASE WHEN n_persons = 0 THEN 'no_data'
                    WHEN missing_fields != '' THEN 'missing_variable' ELSE 'done' END AS status""",
            f"""CASE WHEN n_persons = 0 THEN '{NO_RECORDS_MESSAGE}'
                     WHEN missing_fields != '' THEN '{NO_VARIABLE_PREFIX}' || missing_fields
                END AS reason""",
            *metric_columns,
        )
    )


@dataclass(frozen=True)
class LandedTables:
    """A source backed by multi-survey tables, each scanned once regardless of survey count.

    Surveys with a registered preparation are read from its entry in ``by_preparation``, if there
    is one. All other surveys are read from ``default``. Columns listed in ``keep`` are passed
    through to the harmonized persons, and are null if missing from the source table.
    """

    default: Microdata
    by_preparation: Mapping[str, Microdata] = field(default_factory=dict)
    keep: Sequence[str] = ()

    @classmethod
    def in_folder(cls, spark: SparkSession, data_dir: str) -> "LandedTables":
        """Create a source from the person and household tables in ``data_dir``."""
        household_surveys = Microdata(
            read_table(spark, data_dir, "ghs_persons"),
            read_table(spark, data_dir, "ghs_households"),
        )
        persons = Microdata(read_table(spark, data_dir, "persons"))
        return cls(persons, {HOUSEHOLD_SURVEY: household_surveys})

    def intake(self, catalog: Catalog, concepts: Sequence[str]) -> Intake:
        """Prepare and harmonize the surveys for each preparation key, and union the results."""
        results = []
        for key in ("", *PREPARATIONS):
            subcatalog = catalog.where(preparation_key() == key)
            if key and subcatalog.surveys.isEmpty():
                continue
            is_built_in = not key or PREPARATIONS[key] is prepare_household_survey
            read = self._read if is_built_in else self._read_guarded
            results += read(key, subcatalog, concepts)
        person_dfs = [harmonized for harmonized, _ in results if harmonized is not None]
        reports = [report for _, report in results]
        return Intake(
            reduce(DataFrame.unionByName, person_dfs), reduce(DataFrame.union, reports)
        )

    def _read(
        self, key: str, catalog: Catalog, concepts: Sequence[str]
    ) -> list[_PartialIntake]:
        data = self.by_preparation.get(key, self.default).limited_to(catalog)
        prepared = apply_preparation(key, data)
        report = build_intake_report(
            catalog, count_persons(data.persons), get_variable_columns(prepared)
        )
        if missing_columns := [
            name for name in self.keep if name not in prepared.columns
        ]:
            prepared = prepared.withColumns(dict.fromkeys(missing_columns, F.lit(None)))
        return [(harmonize_as_coded(prepared, catalog, concepts, self.keep), report)]

    def _read_guarded(
        self, key: str, catalog: Catalog, concepts: Sequence[str]
    ) -> list[_PartialIntake]:
        """Eagerly run a user-defined preparation, bisecting on error to isolate failing surveys."""
        try:
            ((persons, report),) = self._read(key, catalog, concepts)
            return [(written(persons, "prepared"), report)]
        except Exception as error:
            reason = format_error(error)
        survey_ids = catalog.surveys.select("survey_id")
        if (n_surveys := survey_ids.count()) > 1:
            in_first_half = (
                F.col("survey_id")
                < survey_ids.orderBy("survey_id").offset(n_surveys // 2).first()[0]
            )
            halves = (
                catalog.where(predicate).measured()
                for predicate in (in_first_half, ~in_first_half)
            )
            return [
                result
                for half in halves
                for result in self._read_guarded(key, half, concepts)
            ]
        _LOG.warning("The preparation of %s failed: %s", survey_ids.first()[0], reason)
        counts = count_persons(
            catalog.prune(self.by_preparation.get(key, self.default).persons)
        )
        report = survey_ids.join(counts, "survey_id", "left").fillna(0, "n_persons")
        status_columns = {"status": F.lit("failed"), "reason": F.lit(reason)}
        return [
            (
                None,
                report.withColumns(status_columns).select(
                    "survey_id", *status_columns, "n_persons"
                ),
            )
        ]

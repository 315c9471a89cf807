"""Cohort eligibility and outcome definitions for each indicator.

Cohorts are rows of a small table derived from the catalog. Persons are matched to them in a single
range join, so adding an indicator requires no extra scan.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.sql_text import string_array_literal
from rollbook.operators.catalog import Catalog
from rollbook.vocabulary import COHORT_KEY, LITERACY_BANDS, SCHOOL_LEVELS

# Completion is measured on those who are 3 to 5 years older than a level's last official age.
COMPLETION_DELAY = (3, 5)

# Per-person outcome expression for each indicator. Evaluates to null for ineligible persons.
_OUTCOMES = {
    "oosr": "attending = 0",
    "attendance": "attending = 1",
    "completion": "highest_grade >= min_grade",
    "literacy": "literate = 1",
    "repetition": "CASE WHEN attending = 1 THEN highest_grade < age - age_min END",
}
OUTCOME_INPUTS = {
    "oosr": ("attending",),
    "attendance": ("attending",),
    "completion": ("highest_grade",),
    "literacy": ("literate",),
    "repetition": ("attending", "highest_grade"),
}


def _cumulative_grades_sql(level: str) -> str:
    """Return SQL for the total grades through ``level``, counting one per year of each age band."""
    levels = SCHOOL_LEVELS[: SCHOOL_LEVELS.index(level) + 1]
    return " + ".join(f"(age_{name}_max + 1L - age_{name}_min)" for name in levels)


class _Cohort(NamedTuple):
    """One level of one indicator. Ages and grade are SQL expressions over a catalog row."""

    indicator: str
    level: str
    age_min: str | int
    age_max: str | int
    min_grade: str = "NULL"


def _iter_cohorts() -> Iterator[_Cohort]:
    for level in SCHOOL_LEVELS:
        band = f"age_{level}_min", f"age_{level}_max"
        completion_band = [f"age_{level}_max + {years}L" for years in COMPLETION_DELAY]
        yield _Cohort("oosr", level, *band)
        yield _Cohort("attendance", level, *band)
        yield _Cohort(
            "completion", level, *completion_band, _cumulative_grades_sql(level)
        )
    for level, band in LITERACY_BANDS.items():
        yield _Cohort("literacy", level, *band)
    yield _Cohort("repetition", "primary", "age_primary_min", "age_primary_max")


_COHORTS = tuple(_iter_cohorts())


def age_bands(catalog: Catalog) -> DataFrame:
    """Return each survey's three school levels with their inclusive age range and last grade."""
    bands = ", ".join(
        f"struct('{level}' AS level, age_{level}_min AS age_min, age_{level}_max AS age_max,"
        f" {_cumulative_grades_sql(level)} AS last_grade)"
        for level in SCHOOL_LEVELS
    )
    return catalog.surveys.selectExpr(*catalog.keys, f"inline(array({bands}))")


def estimate_school_age_population(persons: DataFrame, catalog: Catalog) -> DataFrame:
    """Return the bands from ``age_bands`` with their sample size and weighted population.

    Both are null, not 0, for a survey with no harmonized persons.
    """
    by_age = persons.groupBy(*catalog.keys, "age").agg(
        F.expr("count(*) AS n"), F.expr("sum(greatest(weight, 0)) AS weight_sum")
    )
    in_band = "age >= age_min AND age <= age_max"
    return (
        age_bands(catalog)
        .join(by_age, list(catalog.keys), "left")
        .groupBy(*catalog.keys, "level", "age_min", "age_max", "last_grade")
        .agg(
            F.expr(f"sum(if({in_band}, n, 0)) FILTER (WHERE n > 0) AS n_persons"),
            F.expr(
                f"sum(if({in_band}, weight_sum, 0)) FILTER (WHERE n > 0) AS population"
            ),
        )
    )


def build_cohort_table(catalog: Catalog) -> DataFrame:
    """Return the age range and required grade for each survey, requested indicator and level."""
    definitions = ", ".join(
        f"struct({cohort_id} AS cohort, '{c.indicator}' AS indicator, '{c.level}' AS level,"
        f" {list(_OUTCOMES).index(c.indicator)} AS rule, bigint({c.age_min}) AS age_min,"
        f" bigint({c.age_max}) AS age_max, bigint({c.min_grade}) AS min_grade)"
        for cohort_id, c in enumerate(_COHORTS)
    )
    return (
        catalog.surveys.selectExpr(
            *catalog.keys, "indicators", f"inline(array({definitions}))"
        )
        .where("array_contains(indicators, indicator)")
        .drop("indicators")
    )


def with_cohort_names(rows: DataFrame) -> DataFrame:
    """Replace the ``cohort`` id, which is cheaper to group by, with indicator and level."""
    name_columns = {
        key: F.expr(
            f"{string_array_literal(getattr(cohort, key) for cohort in _COHORTS)}[cohort]"
        )
        for key in COHORT_KEY
    }
    return rows.withColumns(name_columns).drop("cohort")


def assign_cohorts(persons: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per person and ``cohort`` matching their age, with a boolean ``outcome``.

    The outcome is null if the person lacks a weight or a response that the indicator needs.
    A person who matches no cohort keeps one row, with a null cohort.
    """
    cohorts = catalog.lookup(build_cohort_table(catalog)).alias("band")
    same_survey = " AND ".join(f"person.{key} = band.{key}" for key in catalog.keys)
    join_condition = F.expr(f"{same_survey} AND age >= age_min AND age <= age_max")
    outcome_cases = " ".join(
        f"WHEN rule = {rule} THEN {outcome}"
        for rule, (indicator, outcome) in enumerate(_OUTCOMES.items())
        if set(OUTCOME_INPUTS[indicator]) <= set(persons.columns)
    )
    return (
        persons.alias("person")
        .join(cohorts, join_condition, "left")
        .selectExpr(
            "person.*",
            "cohort",
            f"CASE WHEN weight IS NULL THEN NULL {outcome_cases} END AS outcome",
        )
    )


def get_cohort_members(persons: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per person and cohort for which they are eligible."""
    return assign_cohorts(persons, catalog).where("outcome IS NOT NULL")


def compute_cohort_sizes(persons: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the persons in each cohort's age range, and how many of them are eligible."""
    counts = (
        assign_cohorts(persons, catalog)
        .groupBy(*catalog.keys, "cohort")
        .agg(F.count("*").alias("n_in_range"), F.count("outcome").alias("n_eligible"))
    )
    return (
        build_cohort_table(catalog)
        .join(catalog.lookup(counts), [*catalog.keys, "cohort"], "left")
        .selectExpr(
            *catalog.keys,
            *COHORT_KEY,
            *(
                f"try_cast({name} AS int) AS {name}"
                for name in ("age_min", "age_max", "min_grade")
            ),
            "coalesce(n_in_range, 0) AS n_in_range",
            "coalesce(n_eligible, 0) AS n_eligible",
        )
    )

"""School completion by year of birth, pooled over all the surveys of a country."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.sql_text import string_array_literal
from rollbook.operators.catalog import Catalog
from rollbook.operators.cohorts import COMPLETION_DELAY, age_bands
from rollbook.operators.estimation import (
    DEFAULT_THRESHOLDS,
    SampleSizeThresholds,
    explode_subgroups,
    merged_sum_aggs,
    weighted_sum_aggs,
)
from rollbook.operators.harmonize import sex_shift, with_normalized_sex
from rollbook.workspace import checkpointed

# Ethnic groups are excluded because their codes are not comparable across surveys.
COMPARABLE_DIMENSIONS = ("sex", "urban", "wealth")
MAX_AGE = 99


def estimate_completion_by_birth_cohort(
    persons: DataFrame,
    catalog: Catalog,
    cohort_years: int = 5,
    thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate each level's completion rate by country, birth cohort and subgroup.

    Each cohort spans ``cohort_years`` birth years. Persons are eligible if they are old enough to
    have finished the level and have a grade and a positive weight. Weights are not comparable
    across surveys, so ``estimate`` averages the per-survey weighted rates, weighting by record
    count. The lowest and highest rates show the spread between surveys. ``persons`` must still
    have their survey's original ``sex_code``.
    """
    partial_sums = checkpointed(
        _aggregate_by_birth_cohort(persons, catalog, cohort_years)
    )
    shifts = partial_sums.groupBy("survey_id").agg(
        F.min("sex_shift").alias("sex_shift")
    )
    eligible_sums = with_normalized_sex(
        partial_sums.where("n_unweighted > 0").drop("sex_shift"), shifts, catalog
    )
    cell_keys = ["level", "birth_cohort", "breakdown", "group_value"]
    rates = (
        explode_subgroups(eligible_sums, COMPARABLE_DIMENSIONS)
        .groupBy("survey_id", *cell_keys)
        .agg(*merged_sum_aggs())
        .withColumn("rate", F.expr("outcome_sum / weight_sum"))
    )
    n_cohort = F.max("n_records").over(
        Window.partitionBy("country_iso3", "level", "birth_cohort")
    )
    aggs = {
        "estimate": "sum(rate * n_unweighted) / sum(n_unweighted)",
        "lowest_rate": "min(rate)",
        "highest_rate": "max(rate)",
        "n_records": "sum(n_unweighted)",
        "n_surveys": "count(*)",
    }
    return (
        catalog.describe(rates, "country_iso3")
        .groupBy("country_iso3", *cell_keys)
        .agg(*(F.expr(expr).alias(name) for name, expr in aggs.items()))
        .withColumn("n_cohort", n_cohort)
        .where(f"n_cohort >= {thresholds.cohort} AND n_records >= {thresholds.cell}")
        .selectExpr(
            "country_iso3",
            "level",
            "birth_cohort",
            f"{string_array_literal(['total', *COMPARABLE_DIMENSIONS])}[breakdown] AS group_name",
            "group_value",
            *aggs,
        )
    )


def _aggregate_by_birth_cohort(
    persons: DataFrame, catalog: Catalog, cohort_years: int
) -> DataFrame:
    """Aggregate persons in a single pass, keeping those who match no level to detect sex coding."""
    levels = catalog.describe(age_bands(catalog), "survey_year")
    levels = catalog.lookup(levels.withColumnRenamed("survey_id", "id"))
    join_condition = (
        f"survey_id = id AND age BETWEEN age_max + {COMPLETION_DELAY[0]}L AND {MAX_AGE}"
    )
    birth_year = "(bigint(survey_year) - age)"
    return (
        persons.join(levels, F.expr(join_condition), "left")
        .withColumn(
            "birth_cohort",
            F.expr(
                f"try_cast({birth_year} - pmod({birth_year}, {cohort_years}) AS int)"
            ),
        )
        .withColumn(
            "outcome", F.expr("if(weight > 0, highest_grade >= last_grade, NULL)")
        )
        .groupBy("survey_id", "level", "birth_cohort", "sex_code", "urban", "wealth")
        .agg(*weighted_sum_aggs(), sex_shift().alias("sex_shift"))
    )

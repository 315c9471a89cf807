"""Schooling profiles by age, grade and wealth rank, more granular than the headline indicators."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog
from rollbook.operators.cohorts import (
    COMPLETION_DELAY,
    get_cohort_members,
    build_cohort_table,
    with_cohort_names,
)
from rollbook.operators.estimation import (
    DEFAULT_THRESHOLDS,
    SampleSizeThresholds,
    merged_sum_aggs,
    filter_publishable,
    weighted_sum_aggs,
)
from rollbook.vocabulary import BAND_DEFAULTS

_QUINTILES = range(1, 6)


def _aggregate_out_of_school_by_age(persons: DataFrame) -> DataFrame:
    return (
        persons.dropna(subset=["age", "attending", "weight"])
        .withColumn("outcome", F.expr("attending = 0"))
        .groupBy("survey_id", "age")
        .agg(*weighted_sum_aggs())
    )


def compute_attendance_profile(
    persons: DataFrame, thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute the attendance rate and weighted out-of-school count by survey and year of age."""
    return (
        _aggregate_out_of_school_by_age(persons)
        .where(f"n_unweighted >= {thresholds.cell} AND weight_sum > 0")
        .selectExpr(
            "survey_id",
            "age",
            "n_unweighted",
            "weight_sum AS population",
            "outcome_sum AS out_of_school",
            "(weight_sum - outcome_sum) / weight_sum AS attendance",
        )
    )


def compute_age_band_sensitivity(
    persons: DataFrame,
    catalog: Catalog,
    thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compare total out-of-school rates under each survey's own age bands and the default bands.

    Both rates are derived from one aggregation by single year of age.
    """
    national_catalog = catalog.only("oosr")
    defaults = {field: F.lit(age) for field, age in BAND_DEFAULTS.items()}
    common_catalog = national_catalog.with_settings(defaults)
    bands = (
        build_cohort_table(national_catalog)
        .withColumn("bands", F.lit("national"))
        .unionByName(
            build_cohort_table(common_catalog).withColumn("bands", F.lit("common"))
        )
    )
    totals = (
        _aggregate_out_of_school_by_age(persons)
        .join(catalog.lookup(bands), "survey_id")
        .where("age >= age_min AND age <= age_max")
        .groupBy("survey_id", "level", "bands")
        .agg(*merged_sum_aggs())
        .withColumn("n_cohort", F.col("n_unweighted"))
    )
    pivot_aggs = [
        F.expr(
            f"max({column}) FILTER (WHERE bands = '{band_type}') AS {band_type}_{suffix}"
        )
        for band_type in ("national", "common")
        for column, suffix in (("estimate", "estimate"), ("n_unweighted", "n"))
    ]
    return (
        filter_publishable(totals, thresholds)
        .groupBy("survey_id", "level")
        .agg(*pivot_aggs)
        .withColumn(
            "difference", F.expr("round(national_estimate - common_estimate, 4)")
        )
    )


def compute_attainment_curve(
    persons: DataFrame,
    catalog: Catalog,
    max_grade: int = 12,
    thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the share of young adults with at least each grade, overall and by wealth quintile."""
    min_delay, max_delay = COMPLETION_DELAY
    leaving_ages = catalog.surveys.selectExpr(
        "survey_id", "bigint(age_upper_secondary_max) AS leaving_age"
    )
    grades = range(1, max_grade + 1)
    grade_structs = ", ".join(
        f"struct({grade} AS grade, sum(if(highest_grade >= {grade}, weight, 0)) AS reached)"
        for grade in grades
    )
    subgroups = (
        persons.dropna(subset=["highest_grade", "weight"])
        .join(catalog.lookup(leaving_ages), "survey_id")
        .where(f"age >= leaving_age + {min_delay} AND age <= leaving_age + {max_delay}")
        .selectExpr(
            "survey_id",
            "highest_grade",
            "greatest(weight, 0) AS weight",
            "explode(array('total', concat('q', wealth))) AS subgroup",
        )
        .dropna(subset="subgroup")
        .groupBy("survey_id", "subgroup")
        .agg(
            F.expr("count(*) AS n_unweighted"),
            F.expr("sum(weight) AS weight_sum"),
            F.expr(f"array({grade_structs}) AS curve"),
        )
        .withColumn(
            "n_cohort", F.expr("max(n_unweighted) OVER (PARTITION BY survey_id)")
        )
    )
    return (
        subgroups.where(thresholds.reason().isNull())
        .selectExpr("*", "inline(curve)")
        .withColumn("share", F.expr("reached / weight_sum"))
        .select("survey_id", "subgroup", "grade", "share", "n_unweighted")
    )


def compute_concentration_index(
    persons: DataFrame,
    catalog: Catalog,
    thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Compute the out-of-school concentration index, negative if concentrated in poorer children.

    A person's wealth rank is the weight share of poorer quintiles plus half that of their own.
    """
    rank_sum_sql = " + ".join(
        f"sum(if(outcome AND wealth = {quintile}, weight, 0))"
        f" * sum(weight * (sign({quintile} - wealth) + 1) / 2)"
        for quintile in _QUINTILES
    )
    return (
        get_cohort_members(persons, catalog.only("oosr"))
        .where("weight > 0 AND wealth IS NOT NULL")
        .groupBy("survey_id", "cohort")
        .agg(*weighted_sum_aggs(), F.expr(rank_sum_sql).alias("rank_sum"))
        .transform(with_cohort_names)
        .where(f"n_unweighted >= {thresholds.cohort} AND outcome_sum > 0")
        .selectExpr(
            "survey_id",
            "level",
            "n_unweighted",
            "round(outcome_sum / weight_sum, 6) AS rate",
            "round(2 * rank_sum / weight_sum / outcome_sum - 1, 6) AS concentration",
        )
    )

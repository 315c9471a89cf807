"""Compare estimates across subgroups, reruns, years and countries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.formatting import relabel_values
from rollbook.operators.result_sets import (
    clean_estimates,
    get_result_set_keys,
    pair_subgroups,
)
from rollbook.operators.scaling import broadcast_if_small, numbered
from rollbook.vocabulary import CELL_KEY, COHORT_KEY
from rollbook.workspace import checkpointed

_VALID_SHARE_CONDITION = "estimate >= 0 AND estimate <= 1"


def compute_parity_indices(estimates: DataFrame) -> DataFrame:
    """Compute the female-to-male, rural-to-urban and poorest-to-richest estimate ratios.

    The ``adjusted`` index is symmetric around 1 and lies between 0 and 2.
    """
    subgroup_pairs = {
        "sex": ("female", "male"),
        "urban": ("rural", "urban"),
        "wealth": ("q1", "q5"),
    }
    return (
        pair_subgroups(estimates, subgroup_pairs)
        .where("least(a, b) >= 0 AND greatest(a, b) <= 1 AND greatest(a, b) > 0")
        .select(
            *get_result_set_keys(estimates),
            *COHORT_KEY,
            relabel_values("group_name", {"urban": "location"}).alias("dimension"),
            F.expr("try_divide(a, b) AS ratio"),
            F.expr("if(a <= b, a / b, 2 - b / a) AS adjusted"),
        )
    )


def _pair_consecutive_runs(archive: DataFrame) -> DataFrame:
    """Return each survey's consecutive runs as ``previous_run_id`` and ``rerun_id`` pairs."""
    runs = checkpointed(archive.select("survey_id", "run_id").distinct())
    return (
        numbered(runs, ["survey_id"], ["run_id"])
        .selectExpr(
            "survey_id", "run_id", "explode(array(position, position + 1)) AS step"
        )
        .groupBy("survey_id", "step")
        .agg(
            F.min("run_id").alias("previous_run_id"), F.max("run_id").alias("rerun_id")
        )
        .where("previous_run_id < rerun_id")
    )


def compute_revisions(archive: DataFrame) -> DataFrame:
    """Return the cells that each rerun of a survey added, removed or changed.

    Each row is used in up to two comparisons: as the new value against the previous run, and as
    the old value against the next run. A single aggregation then matches old and new values.
    """
    comparison_roles = _pair_consecutive_runs(archive).selectExpr(
        "survey_id",
        "rerun_id",
        "previous_run_id",
        "stack(2, rerun_id, true, previous_run_id, false) AS (run_id, is_new)",
    )
    comparison_rows = (
        clean_estimates(archive)
        .join(broadcast_if_small(comparison_roles), ["survey_id", "run_id"])
        .withColumn("run_id", F.col("rerun_id"))
    )
    return (
        comparison_rows.groupBy("run_id", "survey_id", *CELL_KEY, "previous_run_id")
        .agg(
            F.expr(
                """CASE WHEN bool_and(is_new) THEN 'added' WHEN bool_or(is_new) THEN 'changed'
                        ELSE 'removed' END AS change_type"""
            ),
            F.expr("max(estimate) FILTER (WHERE NOT is_new) AS old_estimate"),
            F.expr("max(estimate) FILTER (WHERE is_new) AS new_estimate"),
            F.expr("max(n_unweighted) FILTER (WHERE NOT is_new) AS old_n"),
            F.expr("max(n_unweighted) FILTER (WHERE is_new) AS new_n"),
        )
        .where(
            "change_type != 'changed' OR NOT (old_estimate, old_n) <=> (new_estimate, new_n)"
        )
    )


def build_trends(current_estimates: DataFrame) -> DataFrame:
    """Build a time series for each country and cell from one result set per survey.

    If a country has several surveys in a year, the one with the greatest ``survey_id`` is used.
    """
    series_keys = ["country_iso3", *CELL_KEY]
    series_window = Window.partitionBy(*series_keys).orderBy("survey_year", "survey_id")
    next_year = F.lead("survey_year").over(series_window)
    lag_columns = {
        "previous_year": F.lag("survey_year").over(series_window),
        "previous_estimate": F.lag("estimate").over(series_window),
    }
    return (
        current_estimates.where(_VALID_SHARE_CONDITION)
        .withColumn("next_year", next_year)
        .where("next_year IS DISTINCT FROM survey_year")
        .withColumns(lag_columns)
        .selectExpr(
            *series_keys,
            "survey_year",
            "survey_id",
            "estimate",
            "previous_year",
            "(estimate - previous_estimate) / (bigint(survey_year) - previous_year)"
            " AS annual_change",
            "next_year IS NULL AS is_latest",
        )
    )


def compute_regional_means(
    current_estimates: DataFrame, census: DataFrame, countries: DataFrame
) -> DataFrame:
    """Compute population-weighted regional and world means of each country's latest totals.

    A survey is included only if the census has a positive population for its country and year.
    """
    populations = (
        census.groupBy("country_iso3", F.col("census_year").alias("survey_year"))
        .agg(F.sum("population").alias("population"))
        .where("population > 0")
    )
    latest_record = F.expr(
        "max_by(struct(survey_year, estimate, population), (survey_year, survey_id))"
    )
    national_estimates = (
        current_estimates.where(
            f"group_name = 'total' AND group_value = 'total' AND {_VALID_SHARE_CONDITION}"
        )
        .join(populations, ["country_iso3", "survey_year"])
        .groupBy("country_iso3", *COHORT_KEY)
        .agg(latest_record.alias("newest"))
        .join(countries, "country_iso3", "left")
        .selectExpr(
            """stack(2, 'region', coalesce(world_region, 'Unassigned'), 'world', 'World')
               AS (area_type, area)""",
            *COHORT_KEY,
            "newest.*",
        )
    )
    return national_estimates.groupBy("area_type", "area", *COHORT_KEY).agg(
        F.expr("sum(estimate * population) / sum(population) AS estimate"),
        F.expr("sum(population) AS population"),
        F.expr("count(*) AS n_countries"),
        F.expr("min(survey_year) AS first_year"),
        F.expr("max(survey_year) AS last_year"),
    )

"""Helpers for result sets. A result set is the estimates produced by one run for one survey.

Archived estimates may contain duplicate rows and NaN values. Operators that read estimates
handle both, so they work on new and archived results.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.parsing import finite_or_null
from rollbook.functions.sql_text import literal, string_literal_list
from rollbook.operators.scaling import broadcast_if_small
from rollbook.vocabulary import CELL_KEY, COHORT_KEY, COUNTRY_YEAR_KEY


def get_result_set_keys(estimates: DataFrame) -> list[str]:
    """Return the key columns that identify a result set in ``estimates``."""
    return [
        name
        for name in ("submission_id", "run_id", "survey_id")
        if name in estimates.columns
    ]


def clean_estimates(estimates: DataFrame) -> DataFrame:
    """Replace non-finite estimates with null and add a null ``n_unweighted`` column if missing."""
    if "n_unweighted" not in estimates.columns:
        estimates = estimates.withColumn("n_unweighted", F.lit(None).cast("bigint"))
    return estimates.withColumn("estimate", finite_or_null("estimate"))


def distinct_cells(estimates: DataFrame) -> DataFrame:
    """Clean and deduplicate estimates to one row per result set and cell."""
    return (
        clean_estimates(estimates)
        .groupBy(*get_result_set_keys(estimates), *COUNTRY_YEAR_KEY, *CELL_KEY)
        .agg(
            F.max("estimate").alias("estimate"),
            F.max("n_unweighted").alias("n_unweighted"),
        )
    )


def get_latest_results(archive: DataFrame) -> DataFrame:
    """Return the deduplicated cells from each survey's latest run (highest ``run_id``)."""
    latest_runs = archive.groupBy("survey_id").agg(F.max("run_id").alias("run_id"))
    return distinct_cells(
        archive.join(broadcast_if_small(latest_runs), ["survey_id", "run_id"], "semi")
    )


def pair_subgroups(
    estimates: DataFrame, pairs: Mapping[str, tuple[str, str]]
) -> DataFrame:
    """Pivot two subgroups' estimates into columns ``a`` and ``b`` for cohorts that have both.

    ``pairs`` maps a ``group_name`` to the two values to compare. Pairing by aggregation avoids
    a self-join and tolerates duplicate rows.
    """

    def build_filter(index: int) -> str:
        return " OR ".join(
            f"(group_name = {literal(name)} AND group_value = {literal(values[index])})"
            for name, values in pairs.items()
        )

    return (
        clean_estimates(estimates)
        .where(
            f"group_name IN ({string_literal_list(pairs)}) AND ({build_filter(0)} OR {build_filter(1)})"
        )
        .groupBy(
            *get_result_set_keys(estimates),
            *COUNTRY_YEAR_KEY,
            *COHORT_KEY,
            "group_name",
        )
        .agg(
            F.expr(f"max(estimate) FILTER (WHERE {build_filter(0)}) AS a"),
            F.expr(f"max(estimate) FILTER (WHERE {build_filter(1)}) AS b"),
        )
        .where("a IS NOT NULL AND b IS NOT NULL")
    )

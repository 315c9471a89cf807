"""Raking and trimming of sampling weights. Each is solved on aggregates, then applied by a join."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog
from rollbook.shipping import register_module_by_value
from rollbook.vocabulary import COUNTRY_YEAR_KEY
from rollbook.workspace import checkpointed, written

register_module_by_value(__name__)

MARGINS = ("sex", "urban", "age_group")
_RAKEABLE_CONDITION = (
    "weight > 0 AND sex IN (1, 2) AND urban IS NOT NULL AND age_group IS NOT NULL"
)
_BINS_PER_DOUBLING = 256


def census_age_group() -> Column:
    """Return a person's census age group, or null for an implausible age."""
    return F.expr(
        """CASE WHEN age < 0 THEN NULL WHEN age <= 5 THEN '0-5' WHEN age <= 14 THEN '6-14'
                WHEN age <= 24 THEN '15-24' WHEN age <= 120 THEN '25+' END"""
    )


def compute_raking_factors(
    persons: DataFrame, catalog: Catalog, census: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Compute the per-cell ``factor`` that calibrates each survey's weights to its census margins.

    Persons with the same sex, location and age group get the same factor, so raking runs on those
    16 sums per survey and no iteration scans the person-level data.
    """
    census_counts = census.where("population > 0").withColumnRenamed(
        "census_year", "survey_year"
    )
    survey_census = catalog.surveys.join(census_counts, list(COUNTRY_YEAR_KEY))
    categories = ", ".join(f"'{margin}=' || {margin}" for margin in MARGINS)
    targets = (
        survey_census.selectExpr(
            "survey_id", "population", f"explode(array({categories})) AS category"
        )
        .groupBy("survey_id", "category")
        .agg(F.expr("double(sum(population)) AS target"))
        .groupBy("survey_id")
        .agg(F.expr("map_from_entries(collect_list((category, target))) AS targets"))
    )

    def rake(cells: pd.DataFrame) -> pd.DataFrame:
        totals = cells["weight_sum"].to_numpy()
        margins = [
            (pd.factorize(cells[margin])[0], cells[f"{margin}_target"].to_numpy())
            for margin in MARGINS
        ]
        for category, target in margins * n_iterations:
            ratio = target / np.bincount(category, totals)[category]
            totals = np.where(np.isnan(target), totals, totals * ratio)
        return cells[["survey_id", *MARGINS, "weight_sum"]].assign(
            factor=totals / cells["weight_sum"]
        )

    return (
        persons.withColumn("age_group", census_age_group())
        .where(_RAKEABLE_CONDITION)
        .groupBy("survey_id", *MARGINS)
        .agg(F.sum("weight").alias("weight_sum"))
        .join(catalog.lookup(targets), "survey_id")
        .selectExpr(
            "* EXCEPT (targets)",
            *(f"targets['{m}=' || {m}] AS {m}_target" for m in MARGINS),
        )
        .groupBy("survey_id")
        .applyInPandas(
            rake,
            "survey_id string, sex int, urban int, age_group string, weight_sum double,"
            " factor double",
        )
    )


def apply_raking(
    persons: DataFrame, catalog: Catalog, census: DataFrame, n_iterations: int = 10
) -> DataFrame:
    """Return the deduplicated records that can be calibrated, with their ``raked_weight``."""
    eligible = persons.withColumn("age_group", census_age_group()).where(
        _RAKEABLE_CONDITION
    )
    deduplicated = eligible.select(
        "record_id", "survey_id", "weight", "sex", "urban", "age"
    ).distinct()
    records = written(deduplicated, "weights")
    factors = catalog.lookup(
        compute_raking_factors(records, catalog, census, n_iterations)
    )
    return (
        records.withColumn("age_group", census_age_group())
        .join(factors, ["survey_id", *MARGINS])
        .selectExpr(
            "record_id", "survey_id", "weight", "weight * factor AS raked_weight"
        )
    )


def with_calibrated_weights(
    persons: DataFrame, catalog: Catalog, census: DataFrame
) -> DataFrame:
    """Return all persons, with ``weight`` raked for surveys that have census data.

    Persons who match no margin cell get their survey's average factor.
    """
    factors = checkpointed(compute_raking_factors(persons, catalog, census))
    average_factors = factors.groupBy("survey_id").agg(
        F.expr("sum(weight_sum * factor) / sum(weight_sum) AS average")
    )
    return (
        persons.withColumn("age_group", census_age_group())
        .join(catalog.lookup(factors), ["survey_id", *MARGINS], "left")
        .join(catalog.lookup(average_factors), "survey_id", "left")
        .withColumn("weight", F.expr("weight * coalesce(factor, average, 1)"))
        .select(*persons.columns)
    )


def trimmed(
    persons: DataFrame, catalog: Catalog, cap_multiplier: float = 3.0
) -> DataFrame:
    """Deduplicate positively weighted records and cap their weights at a multiple of the mean.

    Excess weight is redistributed proportionally over the other records, preserving survey totals.
    """
    if cap_multiplier <= 1:
        raise ValueError("the cap must lie above the mean weight")
    deduplicated = (
        persons.where("weight > 0")
        .select("record_id", "survey_id", "weight")
        .distinct()
    )
    records = written(deduplicated, "weights")
    factors = checkpointed(
        _refine_trim_factors(records.withColumn("over", F.lit(False)), cap_multiplier)
    )
    while not (unconverged := factors.where("NOT settled")).isEmpty():
        flagged = records.join(catalog.lookup(unconverged), "survey_id").withColumn(
            "over", F.expr("weight * factor > cap")
        )
        refined = (
            _refine_trim_factors(flagged, cap_multiplier)
            .join(
                unconverged.selectExpr("survey_id", "factor AS last_factor"),
                "survey_id",
            )
            .withColumn(
                "settled", F.expr("settled OR factor <= last_factor * (1 + 1e-13)")
            )
            .drop("last_factor")
        )
        factors = checkpointed(factors.where("settled").unionByName(refined))
    return records.join(catalog.lookup(factors), "survey_id").selectExpr(
        "record_id",
        "survey_id",
        "weight",
        "cap",
        "least(cap, weight * factor) AS trimmed_weight",
    )


def _refine_trim_factors(records: DataFrame, cap_multiplier: float) -> DataFrame:
    """Compute each survey's ``cap`` and estimate its ``factor`` from a histogram of its weights.

    If the k largest weights are capped, the rest must be scaled by (total - k * cap) / their sum.
    The true factor is the maximum over all k, so evaluating the bin edges gives a tight lower
    bound. The factor is exact, and flagged ``settled``, unless the cap then falls inside a bin.
    Splitting bins on whether the previous factor put a weight ``over`` the cap converges quickly.
    """
    bin_index = F.expr(f"floor(log2(weight) * {_BINS_PER_DOUBLING}) AS step")
    bins = records.groupBy("survey_id", "over", bin_index).agg(
        F.expr("count(*) AS n"),
        F.expr("sum(weight) AS mass"),
        F.expr("min(weight) AS lightest"),
        F.expr("max(weight) AS heaviest"),
    )
    survey_window = Window.partitionBy("survey_id")
    cumulative_window = survey_window.orderBy("lightest")
    candidate_factor = (
        "if(n_kept = n_all, 1, (mass_all - (n_all - n_kept) * cap) / mass_kept)"
    )
    return (
        bins.withColumns(
            {
                "n_all": F.sum("n").over(survey_window),
                "mass_all": F.sum("mass").over(survey_window),
                "n_kept": F.sum("n").over(cumulative_window),
                "mass_kept": F.sum("mass").over(cumulative_window),
            }
        )
        .withColumn("cap", F.expr("mass_all / n_all") * cap_multiplier)
        .withColumn("factor", F.max(F.expr(candidate_factor)).over(survey_window))
        .groupBy("survey_id", "cap", "factor")
        .agg(
            F.expr(
                "bool_and(heaviest * factor <= cap OR lightest * factor >= cap) AS settled"
            )
        )
    )

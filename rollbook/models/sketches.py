"""Fast profiling with mergeable sketches, scanning once and shuffling one sketch per survey."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def compute_weight_percentiles(
    persons: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 2_000
) -> DataFrame:
    """Estimate percentiles of each survey's positive weights, with rank error up to 1/accuracy."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        persons.where("weight > 0")
        .groupBy("survey_id")
        .agg(
            F.count("*").alias("n_weights"),
            F.percentile_approx("weight", quantiles, accuracy).alias("weight"),
            F.lit(list(percentiles)).alias("percentile"),
        )
        .selectExpr("survey_id", "n_weights", "inline(arrays_zip(percentile, weight))")
        .select("survey_id", "percentile", "n_weights", "weight")
    )


def estimate_design_counts(
    persons: DataFrame, catalog: Catalog, log2_entries: int = 14
) -> DataFrame:
    """Count persons, households and sampled clusters per survey, per country and overall.

    Theta sketches are exact up to their capacity and within about 1% beyond it at the default
    size, regardless of row order or duplicates. No household or cluster belongs to two surveys,
    so country and overall totals are sums of the survey counts.
    """

    def approx_distinct_sql(expr: str) -> str:
        return f"theta_sketch_estimate(theta_sketch_agg({expr}, {log2_entries}))"

    cluster_key_sql = "if(psu IS NULL, NULL, xxhash64(coalesce(strata, ''), psu))"
    survey_counts = persons.groupBy("survey_id").agg(
        F.expr("count(*) AS n_persons"),
        F.expr(f"{approx_distinct_sql('hhid')} AS n_households"),
        F.expr(f"{approx_distinct_sql(cluster_key_sql)} AS n_clusters"),
    )
    count_cols = ("n_persons", "n_households", "n_clusters")
    units_sql = "stack(3, 'survey', survey_id, 'country', country_iso3, 'all', 'all')"
    return (
        catalog.describe(survey_counts, "country_iso3")
        .selectExpr(f"{units_sql} AS (unit_type, unit)", *count_cols)
        .groupBy("unit_type", "unit")
        .agg(*(F.sum(name).alias(name) for name in count_cols))
    )

"""Jobs that estimate uncertainty, adjust weights and fit models."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models import (
    assets,
    bootstrap,
    odds,
    prediction,
    sketches,
    small_areas,
    variance,
    weighting,
)
from rollbook.operators.estimation import get_required_concepts
from rollbook.queries.inputs import load_catalog, load_persons
from rollbook.sources.tables import read_table


def design_standard_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return estimates with standard errors and 95% CIs that account for strata and clusters."""
    records = read_table(spark, data_dir, "persons")
    catalog = load_catalog(spark, data_dir)
    persons, clusters = variance.build_sample_design(
        records, catalog, get_required_concepts()
    )
    return variance.compute_standard_errors(persons, clusters, catalog)


def bootstrap_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bootstrap intervals for out-of-school rates by resampling clusters within strata."""
    records = read_table(spark, data_dir, "persons")
    catalog = load_catalog(spark, data_dir).only("oosr")
    persons, clusters = variance.build_sample_design(
        records, catalog, get_required_concepts(["oosr"])
    )
    return bootstrap.percentile_intervals(persons, clusters, catalog)


def rake_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate weights to census totals by sex, location and age group."""
    concepts = ["age", "sex", "urban", "weight"]
    persons, catalog = load_persons(spark, data_dir, concepts, ["record_id"])
    return weighting.apply_raking(
        persons, catalog, read_table(spark, data_dir, "census_counts")
    )


def trim_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cap weights at three times the survey mean, preserving each survey's total weight."""
    return weighting.trimmed(*load_persons(spark, data_dir, ["weight"], ["record_id"]))


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of each survey's weights for outlier detection."""
    persons, _ = load_persons(spark, data_dir, ["weight"])
    return sketches.compute_weight_percentiles(persons)


def approx_design_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct household and cluster counts per survey, per country and overall."""
    return sketches.estimate_design_counts(
        *load_persons(spark, data_dir, ["strata", "psu"], ["hhid"])
    )


def pca_wealth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score household wealth as the first principal component of asset ownership."""
    return assets.principal_component_scores(
        read_table(spark, data_dir, "ghs_households")
    )


def household_asset_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment all households into five asset profiles that are comparable across surveys."""
    return assets.asset_segments(read_table(spark, data_dir, "ghs_households"))


def out_of_school_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate out-of-school odds ratios for age, sex, location and wealth, per survey."""
    concepts = get_required_concepts(["oosr"], ["sex", "urban", "wealth"])
    persons, _ = load_persons(spark, data_dir, concepts, odds.SCHOOL_AGE_FIELDS)
    return odds.compute_odds_ratios(persons)


def out_of_school_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each school-age child's probability of being out of school."""
    extra_columns = ["record_id", "hhid", *odds.SCHOOL_AGE_FIELDS]
    persons, _ = load_persons(spark, data_dir, prediction.RISK_INPUTS, extra_columns)
    return prediction.predict_out_of_school_risk(persons)


def impute_literacy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of literacy for every adult, including those with no response."""
    persons, _ = load_persons(
        spark, data_dir, prediction.LITERACY_INPUTS, ["record_id", "hhid"]
    )
    return prediction.predict_literacy_probability(persons)


def small_area_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model rates for all strata and subgroups, including those too small to publish directly."""
    concepts = get_required_concepts(dimensions=small_areas.AREA_DIMENSIONS)
    persons, catalog = load_persons(spark, data_dir, concepts)
    census = read_table(spark, data_dir, "census_counts")
    return small_areas.estimate_small_area_rates(persons, catalog, census)

"""Jobs that compute weighted indicators from person records."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import birth_cohorts, cohorts, estimation, profiles
from rollbook.operators.estimation import get_required_concepts
from rollbook.plans.intake import LandedTables
from rollbook.plans.survey_run import estimate_surveys
from rollbook.queries.inputs import load_catalog, load_persons, load_persons_as_coded


def _estimate_indicator(
    spark: SparkSession, data_dir: str, indicator: str
) -> DataFrame:
    persons, catalog = load_persons_as_coded(
        spark, data_dir, get_required_concepts([indicator]), indicator
    )
    return estimation.estimate_indicators(persons, catalog)


def out_of_school_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of children in each level's age band who do not attend school."""
    return _estimate_indicator(spark, data_dir, "oosr")


def attendance_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of children in each level's age band who attend school at any level."""
    return _estimate_indicator(spark, data_dir, "attendance")


def completion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate final-grade completion among persons 3 to 5 years above each level's age band."""
    return _estimate_indicator(spark, data_dir, "completion")


def literacy_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate youth and adult literacy rates."""
    return _estimate_indicator(spark, data_dir, "literacy")


def repetition_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of primary-age pupils who are below the expected grade for their age."""
    return _estimate_indicator(spark, data_dir, "repetition")


def all_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all requested indicators for each survey, overall and by subgroup."""
    return estimate_surveys(
        load_catalog(spark, data_dir), LandedTables.in_folder(spark, data_dir)
    )


def survey_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age band, final grade and school-age population per survey and school level."""
    catalog = load_catalog(spark, data_dir)
    intake = LandedTables.in_folder(spark, data_dir).intake(catalog, ["age", "weight"])
    return cohorts.estimate_school_age_population(intake.persons, catalog)


def age_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the age range, required grade and eligible person count per survey and cohort."""
    return cohorts.compute_cohort_sizes(
        *load_persons(spark, data_dir, get_required_concepts(dimensions=()))
    )


def suppressed_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells suppressed for small samples or unusable weights, with the reason."""
    return estimation.get_suppressed_cells(
        *load_persons_as_coded(spark, data_dir, get_required_concepts())
    )


def disability_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all requested indicators by disability status."""
    dimensions = ["disability"]
    persons, catalog = load_persons_as_coded(
        spark, data_dir, get_required_concepts(dimensions=dimensions)
    )
    estimates = estimation.estimate_indicators(persons, catalog, dimensions)
    return estimates.where("group_name = 'disability'")


def crossed_breakdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate all requested indicators in two- and three-way crosstabs of sex, location and wealth."""
    dimensions = ["sex", "urban", "wealth"]
    persons, catalog = load_persons_as_coded(
        spark, data_dir, get_required_concepts(dimensions=dimensions)
    )
    crosstabs = estimation.estimate_crosstabs(persons, catalog, dimensions)
    return crosstabs.withColumnRenamed("urban", "location")


def attendance_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate attendance by single year of age to show late entry and dropout."""
    persons, _ = load_persons(spark, data_dir, ["age", "attending", "weight"])
    return profiles.compute_attendance_profile(persons)


def grade_attainment_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of young adults who completed at least each grade, overall and by wealth."""
    concepts = get_required_concepts(["completion"], ["wealth"])
    return profiles.compute_attainment_curve(*load_persons(spark, data_dir, concepts))


def age_band_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare out-of-school rates under national age bands with those under common bands."""
    concepts = get_required_concepts(["oosr"], ())
    return profiles.compute_age_band_sensitivity(
        *load_persons_as_coded(spark, data_dir, concepts, "oosr")
    )


def wealth_concentration_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how strongly out-of-school status is concentrated among poorer children."""
    concepts = get_required_concepts(["oosr"], ["wealth"])
    return profiles.compute_concentration_index(
        *load_persons_as_coded(spark, data_dir, concepts, "oosr")
    )


def completion_by_birth_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each country's school completion trend by pooling all its surveys by birth year."""
    catalog = load_catalog(spark, data_dir)
    concepts = get_required_concepts(
        ["completion"], birth_cohorts.COMPARABLE_DIMENSIONS
    )
    persons = LandedTables.in_folder(spark, data_dir).intake(catalog, concepts).persons
    return birth_cohorts.estimate_completion_by_birth_cohort(persons, catalog)

"""Jobs that prepare, harmonize and audit person records."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import audits, wealth
from rollbook.operators.preparation import recode_household_survey
from rollbook.plans.household_surveys import filter_household_surveys
from rollbook.plans.intake import LandedTables
from rollbook.plans.landing import land_harmonized
from rollbook.plans.screening import screen_surveys
from rollbook.queries.inputs import load_catalog, load_persons
from rollbook.sources.tables import read_table
from rollbook.workspace import new_scratch_path


def ghs_recode_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recode attendance, grade, location and disability for general household surveys."""
    ghs_catalog = filter_household_surveys(load_catalog(spark, data_dir))
    records = read_table(spark, data_dir, "ghs_persons").join(
        ghs_catalog.lookup(ghs_catalog.surveys.select("survey_id")), "survey_id", "semi"
    )
    return recode_household_survey(records).select(
        "record_id",
        "survey_id",
        "attend_recode",
        "grade_recode",
        "urban_recode",
        "disability_recode",
    )


def household_wealth_quintiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each household's asset score and wealth quintile within its survey."""
    return wealth.assign_household_quintiles(
        read_table(spark, data_dir, "ghs_households")
    )


def join_household_wealth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all persons with their household's wealth quintile, where available."""
    persons = wealth.with_household_wealth(
        read_table(spark, data_dir, "ghs_persons"),
        read_table(spark, data_dir, "ghs_households"),
    )
    return persons.select("record_id", "survey_id", "uqnr", "wealth_q")


def wealth_match_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of persons matched to a household wealth quintile, per survey."""
    return wealth.compute_match_rates(join_household_wealth(spark, data_dir))


def asset_ownership_by_quintile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ownership of each asset by quintile; it should rise if the wealth index is valid."""
    return wealth.compute_ownership_by_quintile(
        read_table(spark, data_dir, "ghs_households")
    )


def harmonize_persons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write person records from all surveys to one table in the canonical schema."""
    return land_harmonized(
        read_table(spark, data_dir, "persons"),
        load_catalog(spark, data_dir),
        output_dir or new_scratch_path(spark, "harmonized"),
    )


def variable_binding_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report variable mappings that would fail a survey or silently produce nulls."""
    records = read_table(spark, data_dir, "persons")
    return audits.build_binding_report(records, load_catalog(spark, data_dir))


def coercion_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, valid and unparseable values of each numeric variable."""
    records = read_table(spark, data_dir, "persons")
    return audits.build_coercion_report(records, load_catalog(spark, data_dir))


def sex_coding_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which surveys are inferred to code sex as 0/1, with the resulting counts."""
    records = read_table(spark, data_dir, "persons")
    return audits.build_sex_coding_report(records, load_catalog(spark, data_dir))


def audit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each survey's invalid sampling weights and the dispersion of its valid weights."""
    persons, _ = load_persons(spark, data_dir, ["weight"])
    return audits.build_weight_report(persons)


def screen_microdata(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records with impossible or conflicting answers, and score each survey."""
    return screen_surveys(
        load_catalog(spark, data_dir),
        LandedTables.in_folder(spark, data_dir),
        output_dir or new_scratch_path(spark, "screened"),
    )

"""Jobs that run data quality checks on every archived result set."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators import comparisons, quality
from rollbook.queries.inputs import load_archive


def qa_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag estimates outside the range [0, 1]."""
    return quality.check_bounds(load_archive(spark, data_dir))


def qa_small_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag estimates with a sample size below 30."""
    return quality.check_sample_size(load_archive(spark, data_dir))


def qa_coherence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag subgroups whose attendance and out-of-school rates do not sum to one."""
    return quality.check_coherence(load_archive(spark, data_dir))


def qa_sex_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag implausibly large gaps between male and female estimates."""
    return quality.check_sex_gap(load_archive(spark, data_dir))


def qa_monotonicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag results where a school level's completion rate exceeds that of the previous level."""
    return quality.check_monotonicity(load_archive(spark, data_dir))


def qa_temporal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag estimates that changed by more than 20 points since the country's previous survey."""
    archive = load_archive(spark, data_dir)
    return quality.check_change(archive, history=archive)


def qa_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all six quality checks and return their flags."""
    archive = load_archive(spark, data_dir)
    return quality.run_checks(archive, history=archive)


def qa_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flags per result set, including result sets with no flags."""
    flags = qa_flags(spark, data_dir)
    return quality.summarize_checks(
        load_archive(spark, data_dir), flags, quality.NUM_CHECKS_WITH_HISTORY
    )


def revision_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the estimates added, removed or changed by each rerun of a survey."""
    return comparisons.compute_revisions(load_archive(spark, data_dir))

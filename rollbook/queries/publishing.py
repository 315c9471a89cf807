"""Jobs that build exports, reports and documentation from archived estimates and the catalog."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.models.projection import project_trends
from rollbook.operators import comparisons, documentation, reports
from rollbook.operators.result_sets import get_latest_results
from rollbook.plans import exports, republish
from rollbook.queries.inputs import load_archive, load_catalog
from rollbook.sources.tables import read_table
from rollbook.workspace import new_scratch_path


def export_wide(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide-format export and return one row per exported estimate."""
    return exports.write_wide_table(
        load_archive(spark, data_dir),
        load_catalog(spark, data_dir),
        output_dir or new_scratch_path(spark, "wide-export"),
    )


def export_long(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the long-format export, with codes, labels and percentages."""
    return exports.write_long_table(
        load_archive(spark, data_dir),
        load_catalog(spark, data_dir),
        output_dir or new_scratch_path(spark, "long-export"),
    )


def indicator_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one sorted table per indicator, and return their rows."""
    output_path = output_dir or new_scratch_path(spark, "indicator-tables")
    return exports.write_indicator_tables(load_archive(spark, data_dir), output_path)


def chart_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build chart data for out-of-school rates by sex, completion, and literacy by wealth."""
    return reports.build_chart_points(load_archive(spark, data_dir))


def key_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline results for each result set."""
    return reports.get_headline_results(load_archive(spark, data_dir))


def wealth_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators where the poorest and richest quintiles differ by at least five points."""
    return reports.find_subgroup_gaps(load_archive(spark, data_dir), reports.WEALTH_GAP)


def urban_rural_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find indicators where rural and urban areas differ by at least three points."""
    return reports.find_subgroup_gaps(
        load_archive(spark, data_dir), reports.LOCATION_GAP
    )


def equity_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gaps highlighted in each result set's note: the first eight in reporting order."""
    return reports.highlights(
        load_archive(spark, data_dir), load_catalog(spark, data_dir)
    )


def largest_subsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sample size reported in each result set's note."""
    return reports.get_reported_sample_sizes(load_archive(spark, data_dir))


def disaggregation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each survey's configured breakdowns, with cell counts from its latest results."""
    latest_results = get_latest_results(load_archive(spark, data_dir))
    return documentation.compute_breakdown_coverage(
        load_catalog(spark, data_dir, measure=False), latest_results
    )


def survey_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each survey's provenance, design, codings, age bands and indicator targets."""
    return documentation.dictionary(load_catalog(spark, data_dir, measure=False))


def survey_caveats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numbered caveats that apply to each survey's estimates."""
    return documentation.get_caveats(load_catalog(spark, data_dir, measure=False))


def survey_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Markdown methodology note per catalog survey from its latest archived results."""
    catalog = load_catalog(spark, data_dir)
    return republish.build_notes_from_archive(catalog, load_archive(spark, data_dir))


def parity_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sex, location and wealth parity indices for every archived indicator."""
    return comparisons.compute_parity_indices(load_archive(spark, data_dir))


def indicator_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build country time series from the latest results, with the annual change between surveys."""
    return comparisons.build_trends(get_latest_results(load_archive(spark, data_dir)))


def project_indicators_to_2030(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill and project each country time series to cover every year from 2015 to 2030."""
    return project_trends(indicator_trends(spark, data_dir))


def regional_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each country's latest totals into regional and global estimates."""
    return comparisons.compute_regional_means(
        get_latest_results(load_archive(spark, data_dir)),
        read_table(spark, data_dir, "census_counts"),
        read_table(spark, data_dir, "countries"),
    )

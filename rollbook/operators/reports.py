"""Report tables for a result set: headline figures, equity gaps and chart data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.formatting import (
    format_count,
    format_decimal,
    lookup_label,
    position_in_list,
    relabel_values,
)
from rollbook.operators.catalog import Catalog
from rollbook.operators.result_sets import (
    clean_estimates,
    distinct_cells,
    get_result_set_keys,
    pair_subgroups,
)
from rollbook.operators.scaling import numbered
from rollbook.vocabulary import CELL_KEY, COHORT_KEY, LEVELS, SCHOOL_LEVELS

# Display labels for indicators and levels in reports and notes.
INDICATOR_TITLES = {
    "oosr": "Out-of-school rate",
    "attendance": "School attendance rate",
    "completion": "Completion rate",
    "literacy": "Literacy rate",
    "repetition": "Repetition rate (proxy)",
}
LEVEL_TITLES = {
    "primary": "Primary education",
    "lower_secondary": "Lower secondary education",
    "upper_secondary": "Upper secondary education",
    "youth_15_24": "Youth (15-24 years)",
    "adult_15plus": "Adults (15+ years)",
}

HIGHLIGHTS_PER_NOTE = 8

_TOTAL_CONDITION = "group_name = 'total' AND group_value = 'total'"


@dataclass(frozen=True)
class Gap:
    """A comparison of two subgroups, reported at ``min_points`` percentage points or more."""

    dimension: str
    group_name: str
    subgroups: tuple[str, str]
    min_points: float
    wording: str


WEALTH_GAP = Gap(
    "wealth", "wealth", ("q1", "q5"), 5.0, "in the poorest fifth than in the richest"
)
LOCATION_GAP = Gap(
    "location", "urban", ("rural", "urban"), 3.0, "in rural than in urban areas"
)


def _compute_gaps(estimates: DataFrame, gaps: Sequence[Gap]) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{gap.group_name}' THEN {gap.min_points}D" for gap in gaps
    )
    return (
        pair_subgroups(estimates, {gap.group_name: gap.subgroups for gap in gaps})
        .selectExpr(
            "*",
            "abs(a - b) * 100 AS gap_points",
            "if(a > b, 'higher', 'lower') AS direction",
        )
        .where(f"gap_points >= CASE group_name {when_clauses} END")
    )


def find_subgroup_gaps(estimates: DataFrame, gap: Gap) -> DataFrame:
    """Return cohorts where the two subgroups differ by at least ``gap.min_points``.

    ``direction`` describes the first subgroup relative to the second.
    """
    first, second = gap.subgroups
    return _compute_gaps(estimates, [gap]).selectExpr(
        *get_result_set_keys(estimates),
        *COHORT_KEY,
        f"a AS {first}_estimate",
        f"b AS {second}_estimate",
        "gap_points",
        "direction",
    )


def highlights(
    estimates: DataFrame, catalog: Catalog, limit: int = HIGHLIGHTS_PER_NOTE
) -> DataFrame:
    """Return each result set's first ``limit`` wealth and location gaps, in reporting order."""
    gaps = (WEALTH_GAP, LOCATION_GAP)
    keys = get_result_set_keys(estimates)
    reporting_window = Window.partitionBy(*keys).orderBy(
        F.expr("nullif(array_position(indicators, indicator), 0)").asc_nulls_last(),
        "indicator",
        position_in_list("level", LEVELS).asc_nulls_last(),
        "level",
        position_in_list("group_name", [gap.group_name for gap in gaps]),
    )
    sentence = F.format_string(
        "%s, %s: %s percentage points %s %s.",
        relabel_values("indicator", INDICATOR_TITLES),
        relabel_values(
            "level", {level: title.lower() for level, title in LEVEL_TITLES.items()}
        ),
        format_decimal(F.col("gap_points"), 1),
        "direction",
        lookup_label("group_name", {gap.group_name: gap.wording for gap in gaps}),
    )
    dimension = lookup_label(
        "group_name", {gap.group_name: gap.dimension for gap in gaps}
    )
    requested_indicators = catalog.lookup(
        catalog.surveys.select(*catalog.keys, "indicators")
    )
    return (
        _compute_gaps(estimates, gaps)
        .join(requested_indicators, list(catalog.keys), "left")
        .withColumn("position", F.row_number().over(reporting_window))
        .where(F.col("position") <= limit)
        .withColumns({"dimension": dimension, "sentence": sentence})
        .select(
            *keys,
            "position",
            *COHORT_KEY,
            "dimension",
            "gap_points",
            "direction",
            "sentence",
        )
    )


def get_headline_results(estimates: DataFrame) -> DataFrame:
    """Return ``titled_totals`` with a row number (``position``) within each result set."""
    keys = get_result_set_keys(estimates)
    totals = numbered(
        estimates.where(_TOTAL_CONDITION),
        keys,
        COHORT_KEY,
        titled_totals,
        merged_by=COHORT_KEY,
    )
    display_cols = ("indicator_label", "level_label", "percent_text", "n_text")
    return totals.selectExpr(
        *keys, *COHORT_KEY, "int(position) AS position", *display_cols
    )


def titled_totals(estimates: DataFrame) -> DataFrame:
    """Return each result set's totals with display labels and formatted values."""
    return distinct_cells(estimates.where(_TOTAL_CONDITION)).select(
        *get_result_set_keys(estimates),
        *COHORT_KEY,
        relabel_values("indicator", INDICATOR_TITLES).alias("indicator_label"),
        relabel_values("level", LEVEL_TITLES).alias("level_label"),
        F.concat(format_decimal(F.expr("estimate * 100"), 1), F.lit("%")).alias(
            "percent_text"
        ),
        format_count("n_unweighted").alias("n_text"),
    )


def reported_sample_size() -> Column:
    """Return an aggregate for the largest primary-age or youth cohort size, as shown in notes."""
    return F.expr(
        "max(n_unweighted) FILTER (WHERE group_name = 'total'"
        " AND level IN ('primary', 'youth_15_24')) AS largest_n"
    )


def get_reported_sample_sizes(estimates: DataFrame) -> DataFrame:
    """Return the reported sample size for each result set."""
    return estimates.groupBy(*get_result_set_keys(estimates)).agg(
        reported_sample_size()
    )


def tables_by_indicator(estimates: DataFrame) -> DataFrame:
    """Return each result set's finite estimates, numbered in sort order within each indicator."""
    keys = get_result_set_keys(estimates)
    finite_estimates = clean_estimates(estimates).dropna(subset="estimate")
    cells = numbered(
        finite_estimates,
        [*keys, "indicator"],
        CELL_KEY[1:],
        distinct_cells,
        merged_by=CELL_KEY[1:],
    )
    return cells.selectExpr(*keys, *CELL_KEY, "int(position) AS position", "estimate")


def build_chart_points(estimates: DataFrame) -> DataFrame:
    """Build the data points for the standard charts, with their x-axis positions."""
    chart_names = {
        "oosr": "oosr_by_sex",
        "completion": "completion_by_level",
        "literacy": "literacy_by_wealth",
    }
    chart_estimates = estimates.where(
        """(indicator = 'oosr' AND group_name = 'sex')
           OR (indicator = 'completion' AND group_name = 'total')
           OR (indicator = 'literacy' AND group_name = 'wealth' AND level = 'youth_15_24')"""
    )
    position = F.when(
        F.expr("group_name = 'wealth'"),
        position_in_list("group_value", ["q1", "q2", "q3", "q4", "q5"]),
    ).otherwise(position_in_list("level", SCHOOL_LEVELS))
    return (
        distinct_cells(chart_estimates)
        .withColumns(
            {"chart": lookup_label("indicator", chart_names), "position": position}
        )
        .dropna(subset="position")
        .selectExpr(
            *get_result_set_keys(estimates),
            "chart",
            "position",
            "group_value",
            """if(group_name = 'sex', upper(left(group_value, 1)) || lower(substr(group_value, 2)),
                  NULL) AS series""",
            "if(group_name = 'wealth', upper(group_value), level) AS x_label",
            "estimate * 100 AS percent",
        )
    )

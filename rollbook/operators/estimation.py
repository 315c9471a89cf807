"""Estimate weighted shares for every cohort and subgroup in one pass over the person records.

``aggregate_persons`` is the only step that reads individual records. It pre-aggregates them by
cohort and combination of dimensions before any shuffle, so later steps do not depend on survey
size: ``roll_up`` derives the breakdowns from the aggregates, and ``filter_publishable`` suppresses
cells that are too small.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.sql_text import string_array_literal
from rollbook.operators.catalog import Catalog
from rollbook.operators.cohorts import OUTCOME_INPUTS, assign_cohorts, with_cohort_names
from rollbook.operators.harmonize import sex_shift
from rollbook.vocabulary import CELL_KEY, COHORT_KEY, INDICATORS, COUNTRY_YEAR_KEY
from rollbook.workspace import checkpointed

STANDARD_DIMENSIONS = ("sex", "urban", "wealth", "ethnicity")

# Grouping keys that identify a cell during aggregation; see ``explode_subgroups``.
ENCODED_CELL_KEYS = ("cohort", "breakdown", "group_value")

# SQL that maps each dimension's codes to output labels. Other dimensions are cast to string.
_LABELS = {
    "sex": "CASE sex WHEN 1 THEN 'male' WHEN 2 THEN 'female' ELSE string(sex) END",
    "urban": "CASE urban WHEN 1 THEN 'urban' WHEN 0 THEN 'rural' END",
    "wealth": "get(array('q1', 'q2', 'q3', 'q4', 'q5'), wealth - 1)",
    "disability": "CASE disability WHEN 1 THEN 'disabled' WHEN 0 THEN 'not_disabled' END",
}


@dataclass(frozen=True)
class SampleSizeThresholds:
    """Minimum cohort and cell sample sizes required to publish an estimate."""

    cohort: int = 10
    cell: int = 5

    def reason(self) -> Column:
        """Return a cell's suppression reason, or null if it is publishable."""
        return F.expr(f"""CASE WHEN n_cohort < {self.cohort} THEN 'small_cohort'
                     WHEN n_unweighted < {self.cell} THEN 'small_cell'
                     WHEN weight_sum = 0 THEN 'no_weight' END""")


DEFAULT_THRESHOLDS = SampleSizeThresholds()


def get_required_concepts(
    indicators: Sequence[str] = INDICATORS,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
) -> list[str]:
    """Return the concepts to harmonize for the given indicators and dimensions."""
    outcome_inputs = [
        concept for indicator in indicators for concept in OUTCOME_INPUTS[indicator]
    ]
    return list(dict.fromkeys(["age", "weight", *outcome_inputs, *dimensions]))


def weighted_sum_aggs() -> list[Column]:
    """Return the aggregates of ``outcome`` and ``weight`` needed to compute a weighted share.

    Persons whose weight is zero or negative count toward the sample size but not the share.
    """
    return [
        F.expr("count(outcome) AS n_unweighted"),
        F.expr("sum(if(outcome IS NOT NULL AND weight > 0, weight, 0)) AS weight_sum"),
        F.expr("sum(if(outcome AND weight > 0, weight, 0)) AS outcome_sum"),
    ]


def merged_sum_aggs() -> list[Column]:
    """Return aggregates that merge partial sums produced by ``weighted_sum_aggs``."""
    return [
        F.sum(name).alias(name)
        for name in ("n_unweighted", "weight_sum", "outcome_sum")
    ]


def rounded_share() -> Column:
    """Return the weighted share to four decimals: scaled, rounded half to even and scaled back."""
    return F.expr("rint(try_divide(outcome_sum, weight_sum) * 1e4) / 1e4")


def label(dimension: str) -> Column:
    """Map a dimension's values to labels, preserving nulls."""
    return F.expr(_label_sql(dimension))


def _label_sql(dimension: str) -> str:
    return _LABELS.get(dimension, f"string({dimension})")


def aggregate_persons(
    persons: DataFrame,
    catalog: Catalog,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
) -> DataFrame:
    """Aggregate harmonized person records by survey, cohort and all dimensions.

    The input may still have the survey-specific ``sex_code``. In that case ``sex_shift`` records
    the offset inferred from the codes, including those of persons outside every cohort.
    Streaming DataFrames are also supported.
    """
    shift = F.lit(0)
    if "sex_code" in persons.columns:
        persons = persons.withColumn("sex", F.col("sex_code"))
        shift = sex_shift()
    return (
        assign_cohorts(persons, catalog)
        .groupBy(*catalog.keys, "cohort", *dimensions)
        .agg(*weighted_sum_aggs(), shift.alias("sex_shift"))
    )


def roll_up(
    partial_sums: DataFrame, keys: Sequence[str], breakdowns: Sequence[Sequence[str]]
) -> DataFrame:
    """Roll up partial sums into each cohort's non-empty total and breakdown cells.

    Adds the cohort's sample size as ``n_cohort``. Persons with a null dimension are excluded from
    breakdowns by that dimension, so a null dimension in the result always means it was rolled up.
    """
    cohort_keys = [*keys, "cohort"]
    dimensions = list(
        dict.fromkeys(name for breakdown in breakdowns for name in breakdown)
    )
    non_null_condition = _conjunction_sql(
        f"(grouping({name}) = 1 OR {name} IS NOT NULL)" for name in dimensions
    )
    cells = (
        partial_sums.withColumn(
            "lanes", F.expr(f"shiftleft(1L, {_salt_sql(partial_sums, dimensions)}) | 1")
        )
        .groupingSets(
            [[*cohort_keys, *names] for names in [(), *breakdowns]],
            *cohort_keys,
            *dimensions,
        )
        .agg(
            *merged_sum_aggs(),
            F.expr("min(sex_shift) AS sex_shift"),
            F.expr("bit_or(lanes) AS lanes"),
            F.expr(f"{non_null_condition} AS known"),
        )
        .where("known")
    )
    non_empty_cells = _with_cohort_totals(cells, keys, dimensions).where(
        "n_unweighted > 0"
    )
    return with_cohort_names(non_empty_cells.drop("known", "sex_shift", "lanes"))


def _salt_sql(df: DataFrame, dimensions: Sequence[str]) -> str:
    """Build SQL that hashes string dimensions into one of 64 salt buckets (0 if all are null)."""
    string_columns = [
        name for name, dtype in df.dtypes if name in dimensions and dtype == "string"
    ]
    return (
        f"int(crc32(concat_ws('', {', '.join(string_columns)})) % 64)"
        if string_columns
        else "0"
    )


def _with_cohort_totals(
    cells: DataFrame, keys: Sequence[str], dimensions: Sequence[str]
) -> DataFrame:
    """Add the cohort's sample size to each cell and normalize sex codes per survey.

    Free-text dimensions have unbounded cardinality, so the window is salted to avoid skew. Each
    total is replicated to the salt buckets its cohort uses, tracked in the ``lanes`` bitmask, which
    always includes bucket 0. Cells broken down by sex stay in bucket 0, so they share a window
    partition with the totals of all cohorts.
    """
    salt_expr = _salt_sql(cells, dimensions)
    if "sex" in dimensions:
        salt_expr = f"if(sex IS NULL, {salt_expr}, 0)"
    is_total = _conjunction_sql(f"{name} IS NULL" for name in dimensions)
    cohort_salts_expr = "filter(sequence(0, 63), lane -> getbit(lanes, lane) = 1)"
    cells = cells.withColumn("own_lane", F.expr(salt_expr)).selectExpr(
        "*", f"explode(if({is_total}, {cohort_salts_expr}, array(own_lane))) AS lane"
    )
    if "sex" in dimensions:
        shift = F.min("sex_shift").over(Window.partitionBy(*keys, "lane"))
        cells = cells.withColumn("sex", F.col("sex") + shift)
    n_cohort = F.max("n_unweighted").over(Window.partitionBy(*keys, "lane", "cohort"))
    return (
        cells.withColumn("n_cohort", n_cohort)
        .where("lane = own_lane")
        .drop("lane", "own_lane")
    )


def build_subgroup_cells(
    partial_sums: DataFrame,
    keys: Sequence[str],
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
) -> DataFrame:
    """Build total and single-dimension cells, identified by ``group_name`` and ``group_value``."""
    cells = roll_up(partial_sums, keys, [[name] for name in dimensions])
    group_name_exprs = [
        F.expr(f"if({name} IS NULL, NULL, '{name}')") for name in dimensions
    ]
    subgroup_columns = {
        "group_name": F.coalesce(*group_name_exprs, F.lit("total")),
        "group_value": F.coalesce(*map(label, dimensions), F.lit("total")),
    }
    return cells.withColumns(subgroup_columns).drop(*dimensions)


def explode_subgroups(
    members: DataFrame, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Explode each cohort member into one row for the total and one per subgroup.

    Use this for sums that ``aggregate_persons`` does not provide. ``breakdown`` is an integer index
    until ``with_cell_names`` is applied to the sums.
    """
    value_exprs = ["'total'", *map(_label_sql, dimensions)]
    stack_args = ", ".join(
        f"{index}, {value}" for index, value in enumerate(value_exprs)
    )
    return members.selectExpr(
        "*", f"stack({len(value_exprs)}, {stack_args}) AS (breakdown, group_value)"
    ).dropna(subset="group_value")


def with_cell_names(
    sums: DataFrame, catalog: Catalog, dimensions: Sequence[str] = STANDARD_DIMENSIONS
) -> DataFrame:
    """Checkpoint sums over ``explode_subgroups``, decode their cell keys and add ``n_cohort``."""
    cells = checkpointed(sums)
    cohort_keys = [*catalog.keys, "cohort"]
    cohort_sizes = cells.where("breakdown = 0").selectExpr(
        *cohort_keys, "n_unweighted AS n_cohort"
    )
    return with_cohort_names(
        cells.join(catalog.lookup(cohort_sizes), cohort_keys)
        .withColumn(
            "group_name",
            F.expr(f"{string_array_literal(['total', *dimensions])}[breakdown]"),
        )
        .drop("breakdown")
    )


def filter_publishable(
    cells: DataFrame, limits: SampleSizeThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Keep the cells that are large enough to publish and add their ``estimate``."""
    return cells.where(limits.reason().isNull()).withColumn("estimate", rounded_share())


def finalize_estimates(
    partial_sums: DataFrame,
    catalog: Catalog,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
    limits: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Convert ``aggregate_persons`` output into the estimates table read by checks and exports."""
    cells = filter_publishable(
        build_subgroup_cells(partial_sums, catalog.keys, dimensions), limits
    )
    return catalog.describe(cells, *COUNTRY_YEAR_KEY).select(
        *catalog.keys, *COUNTRY_YEAR_KEY, *CELL_KEY, "estimate", "n_unweighted"
    )


def estimate_indicators(
    persons: DataFrame,
    catalog: Catalog,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
    limits: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate each survey's requested indicators, in total and by each dimension."""
    partial_sums = aggregate_persons(persons, catalog, dimensions)
    return finalize_estimates(partial_sums, catalog, dimensions, limits)


def get_suppressed_cells(
    persons: DataFrame,
    catalog: Catalog,
    dimensions: Sequence[str] = STANDARD_DIMENSIONS,
    limits: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the non-empty cells that ``estimate_indicators`` suppresses, with the reason."""
    cells = build_subgroup_cells(
        aggregate_persons(persons, catalog, dimensions), catalog.keys, dimensions
    )
    return cells.select(
        *catalog.keys,
        *CELL_KEY,
        "n_unweighted",
        "n_cohort",
        limits.reason().alias("reason"),
    ).where("reason IS NOT NULL")


def estimate_crosstabs(
    persons: DataFrame,
    catalog: Catalog,
    dimensions: Sequence[str],
    limits: SampleSizeThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Estimate indicators for every combination of two or more dimensions.

    Rolled-up dimensions are labelled "all".
    """
    breakdowns = [
        breakdown
        for size in range(2, len(dimensions) + 1)
        for breakdown in combinations(dimensions, size)
    ]
    cells = roll_up(
        aggregate_persons(persons, catalog, dimensions), catalog.keys, breakdowns
    )
    return filter_publishable(
        cells.dropna(how="all", subset=list(dimensions)), limits
    ).select(
        *catalog.keys,
        *COHORT_KEY,
        *(F.coalesce(label(name), F.lit("all")).alias(name) for name in dimensions),
        "estimate",
        "n_unweighted",
    )


def _conjunction_sql(conditions: Iterable[str]) -> str:
    return " AND ".join(["true", *conditions])

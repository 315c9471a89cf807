"""Small area estimation for strata and subgroups whose samples are too small for direct estimates.

Each direct rate is shrunk toward an expected rate (the prior mean) using an empirical Bayes
beta-binomial model. Shrinkage is stronger for smaller samples, and for area types whose expected
rates fit the data well.

* A survey total's prior comes from the country's other surveys, or from all other surveys.
* A subgroup's prior is the survey total plus the subgroup's log-odds offset in those surveys.
* A stratum's or ethnic group's prior is its survey total, since their codes are not necessarily
  comparable across surveys.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.models.weighting import with_calibrated_weights
from rollbook.operators.catalog import Catalog
from rollbook.operators.cohorts import get_cohort_members
from rollbook.operators.estimation import (
    ENCODED_CELL_KEYS,
    STANDARD_DIMENSIONS,
    DEFAULT_THRESHOLDS,
    explode_subgroups,
    merged_sum_aggs,
    weighted_sum_aggs,
    with_cell_names,
)
from rollbook.vocabulary import CELL_KEY, COHORT_KEY
from rollbook.workspace import checkpointed

AREA_DIMENSIONS = (*STANDARD_DIMENSIONS, "strata")

# Strength of the cross-country prior relative to a country's own surveys: a sample size for
# totals, and a precision on the log-odds scale for subgroups.
_FOREIGN_PRIOR_SAMPLE_SIZE = 20
_FOREIGN_PRIOR_PRECISION = 25


def estimate_small_area_rates(
    persons: DataFrame, catalog: Catalog, census: DataFrame
) -> DataFrame:
    """Estimate a rate and standard error for every non-empty total, subgroup and stratum.

    Weights are first raked to the census, so ``population`` is on the census scale where available.
    ``direct_weight`` is the direct rate's weight in the estimate, and ``withheld`` flags cells too
    small to publish directly. Standard errors account for unequal weights, but not for clustering.
    """
    partial_sums = (
        get_cohort_members(with_calibrated_weights(persons, catalog, census), catalog)
        .groupBy("survey_id", "cohort", *AREA_DIMENSIONS)
        .agg(
            *weighted_sum_aggs(),
            F.expr("sum(if(weight > 0, weight * weight, 0)) AS square_sum"),
        )
    )
    direct_rates = (
        explode_subgroups(partial_sums, AREA_DIMENSIONS)
        .groupBy("survey_id", *ENCODED_CELL_KEYS)
        .agg(*merged_sum_aggs(), F.expr("sum(square_sum) AS square_sum"))
        .transform(with_cell_names, catalog, AREA_DIMENSIONS)
        .transform(catalog.describe, "country_iso3")
        .selectExpr(
            "*",
            "coalesce(try_divide(outcome_sum, weight_sum), 0) AS rate",
            "coalesce(try_divide(weight_sum * weight_sum, square_sum), 0) AS n",
        )
    )
    totals = checkpointed(
        _apply_shrinkage(
            _with_expected_total_rates(direct_rates.where("group_name = 'total'"))
        )
    )
    overall_rates = totals.selectExpr("survey_id", *COHORT_KEY, "estimate AS overall")
    subgroups = direct_rates.where("group_name != 'total'").join(
        catalog.lookup(overall_rates), ["survey_id", *COHORT_KEY]
    )
    cells = totals.unionByName(
        _apply_shrinkage(_with_expected_subgroup_rates(subgroups)),
        allowMissingColumns=True,
    )
    return cells.withColumn(
        "withheld", DEFAULT_THRESHOLDS.reason().isNotNull()
    ).selectExpr(
        "survey_id",
        *CELL_KEY,
        "n_unweighted",
        "weight_sum AS population",
        "withheld",
        "if(n > 0, round(rate, 6), NULL) AS direct_estimate",
        *(
            f"round({name}, 6) AS {name}"
            for name in ("direct_weight", "estimate", "std_error")
        ),
    )


def _pool_other_surveys(
    cells: DataFrame, numerator: str, denominator: str, prior_strength: int
) -> DataFrame:
    """Add ``borrowed``: the leave-one-out pooled ratio for the same cell in other surveys.

    Surveys from the same country get full weight, and the global ratio gets ``prior_strength``.
    Each window partition holds only one row per survey.
    """
    numerator = F.expr(numerator)
    denominator = F.expr(denominator)
    global_window = Window.partitionBy(*CELL_KEY)
    country_window = Window.partitionBy(*CELL_KEY, "country_iso3")

    def sum_others(value, window):
        return F.sum(value).over(window) - value

    global_ratio = sum_others(numerator, global_window) / (
        sum_others(denominator, global_window) + 1
    )
    pooled_ratio = (
        sum_others(numerator, country_window) + prior_strength * global_ratio
    ) / (sum_others(denominator, country_window) + prior_strength)
    return cells.withColumn("borrowed", pooled_ratio)


def _with_expected_total_rates(totals: DataFrame) -> DataFrame:
    pooled = _pool_other_surveys(
        totals, "n * (rate - 0.5)", "n", _FOREIGN_PRIOR_SAMPLE_SIZE
    )
    return pooled.withColumn("expected", F.expr("0.5 + borrowed"))


def _with_expected_subgroup_rates(subgroups: DataFrame) -> DataFrame:
    is_comparable = "int(group_name IN ('sex', 'urban', 'wealth'))"
    pooled = _pool_other_surveys(
        subgroups,
        f"{is_comparable} * n * (rate - overall)",
        "n * overall * (1 - overall)",
        _FOREIGN_PRIOR_PRECISION,
    )
    expected = "overall / (overall + (1 - overall) * exp(-borrowed))"
    return pooled.withColumn("expected", F.expr(expected))


def _apply_shrinkage(cells: DataFrame) -> DataFrame:
    """Shrink each ``rate``, with effective sample size ``n``, toward its ``expected`` value.

    The dispersion of true rates around expected rates is estimated per area type by the method of
    moments, as the squared deviation in excess of sampling variance.
    """
    area_type_keys = [*COHORT_KEY, "group_name"]
    variance = "expected * (1 - expected)"
    dispersions = (
        cells.where("n > 0")
        .groupBy(*area_type_keys)
        .agg(
            F.expr(
                f"try_divide(sum(n * pow(rate - expected, 2) - {variance}),"
                f" sum((n - 1) * {variance})) AS dispersion"
            )
        )
    )
    prior_sample_size = (
        "1 / least(greatest(coalesce(dispersion, 0.1D), 0.002D), 0.5D) - 1"
    )
    return (
        cells.join(dispersions, area_type_keys, "left")
        .withColumn("n_total", F.expr(f"n + {prior_sample_size}"))
        .withColumn("direct_weight", F.expr("n / n_total"))
        .withColumn(
            "estimate", F.expr("direct_weight * rate + (1 - direct_weight) * expected")
        )
        .withColumn(
            "std_error", F.expr("sqrt(estimate * (1 - estimate) / (n_total + 1))")
        )
    )

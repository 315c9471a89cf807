"""Data quality rules for harmonized person records, and per-survey scorecards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog
from rollbook.operators.harmonize import sex_shift
from rollbook.operators.scaling import broadcast_if_small
from rollbook.vocabulary import BAND_DEFAULTS, SCHOOL_LEVELS

_SCHOOL_AGE_CONDITION = " OR ".join(
    f"age BETWEEN age_{level}_min AND age_{level}_max" for level in SCHOOL_LEVELS
)

# The violation condition for each rule. A condition that evaluates to null is not a violation.
RULES = {
    "bad_age": "age IS NULL OR age NOT BETWEEN 0 AND 120",
    "bad_sex": "sex IS NULL OR sex NOT IN (1, 2)",
    "bad_grade": "highest_grade < 0 OR highest_grade > age",
    "no_attendance": f"attending IS NULL AND ({_SCHOOL_AGE_CONDITION})",
    "household_conflict": "household_disagrees",
}

# The age range for Whipple's index; one fifth of these ages end in 0 or 5.
_HEAPING_AGE_CONDITION = "age BETWEEN 23 AND 62"


def find_sex_shifts_and_conflicts(
    coded_persons: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Compute each survey's ``sex_shift`` and find conflicting households in a single pass.

    A household has a conflict if its members have different locations or wealth quintiles.
    Persons with a null ``household`` are excluded from the conflict check.
    """
    summary = broadcast_if_small(
        coded_persons.groupingSets(
            [["survey_id"], ["survey_id", "household"]], "survey_id", "household"
        )
        .agg(
            F.expr("grouping(household) = 1 AS is_survey"),
            F.expr(
                "min(urban) < max(urban) OR min(wealth) < max(wealth) AS household_disagrees"
            ),
            sex_shift().alias("sex_shift"),
        )
        .where("is_survey OR (household IS NOT NULL AND household_disagrees)")
    )
    return (
        summary.where("is_survey").select("survey_id", "sex_shift"),
        summary.where("NOT is_survey").select(
            "survey_id", "household", "household_disagrees"
        ),
    )


def with_rule_violations(
    persons: DataFrame, conflicts: DataFrame, catalog: Catalog
) -> DataFrame:
    """Add a ``broken_rules`` array to harmonized person records with a ``household`` column.

    Every member of a household in ``conflicts`` is flagged; see ``find_sex_shifts_and_conflicts``.
    """
    violations_sql = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in RULES.items()
    )
    return (
        catalog.describe(persons, *BAND_DEFAULTS)
        .join(conflicts, ["survey_id", "household"], "left")
        .selectExpr(
            *persons.columns, f"array_compact(array({violations_sql})) AS broken_rules"
        )
    )


def build_scorecards(screened_persons: DataFrame) -> DataFrame:
    """Count each survey's failing records, per rule and overall, and measure its age heaping.

    ``age_heaping`` is Whipple's index: 100 if no ages are rounded to a multiple of five, and 500
    if all are.
    """
    return screened_persons.groupBy("survey_id").agg(
        F.expr("count(*) AS n_records"),
        *(
            F.count_if(F.array_contains("broken_rules", name)).alias(f"n_{name}")
            for name in RULES
        ),
        F.expr("count_if(size(broken_rules) > 0) AS n_failed"),
        F.expr(
            f"avg(if({_HEAPING_AGE_CONDITION}, 500 * int(age % 5 = 0), NULL)) AS age_heaping"
        ),
    )

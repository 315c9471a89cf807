"""Six data quality checks on estimates, all producing flags with the same schema.

Each check is a rule over at most two values from a result set. This lets any number of checks
run in a single scan and aggregation, which pairs cells without a self-join and deduplicates
rows before the shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.formatting import format_decimal
from rollbook.functions.sql_text import literal, string_literal_list
from rollbook.operators.catalog import Catalog
from rollbook.operators.result_sets import clean_estimates, get_result_set_keys
from rollbook.operators.scaling import broadcast_if_small
from rollbook.vocabulary import CELL_KEY, COUNTRY_YEAR_KEY, SCHOOL_LEVELS

NUM_CHECKS_WITHOUT_HISTORY = 5
NUM_CHECKS_WITH_HISTORY = 6

_SERIES_KEYS = ("country_iso3", *CELL_KEY)

# Severity and message template per flag code. Other tools match on the message text.
_FLAGS = {
    "BOUNDS": ("ERROR", "Estimate %s outside [0,1]"),
    "SMALL_N": ("WARNING", "Only %s obs (threshold %s)"),
    "COHERENCE": ("WARNING", "att+oosr differs from 1 by %s"),
    "SEX_GAP": ("WARNING", "Gap %s > %s"),
    "MONOTONICITY": ("WARNING", "%s < %s"),
    "TEMPORAL": ("WARNING", "YoY change %s > %s"),
}


@dataclass(frozen=True)
class Tolerances:
    """Thresholds for the quality checks. A value exactly at its threshold passes."""

    min_persons: int = 30
    coherence: float = 0.05
    sex_gap: float = 0.25
    monotonicity: float = 0.02
    change: float = 0.2


DEFAULT_TOLERANCES = Tolerances()


@dataclass(frozen=True)
class _Rule:
    """A validation rule defined by SQL expressions.

    ``reads`` filters the input rows, each of which provides operand ``a``, ``b`` or both.
    ``merges`` replaces a cell key column with a constant label, so rows that differ only in that
    column are grouped together. Groups matching the ``fail`` condition are flagged, with
    ``shows`` as the reported value and ``details`` as the message arguments.
    """

    code: str
    reads: str
    details: Sequence[Column]
    merges: Mapping[str, str] = field(default_factory=dict)
    a: str = "estimate"
    b: str = "NULL"
    fail: str = "true"
    shows: str = "a"


def _build_bounds_rule() -> _Rule:
    # Filter on the stored estimate rather than the cleaned one to allow predicate pushdown.
    out_of_bounds = "(stored < 0 OR stored > 1) AND estimate IS NOT NULL"
    return _Rule("BOUNDS", out_of_bounds, [format_decimal(F.col("a"), 4)])


def _build_sample_size_rule(min_persons: int) -> _Rule:
    return _Rule(
        "SMALL_N",
        f"n_unweighted < {min_persons}",
        [F.col("n_unweighted"), F.lit(min_persons)],
    )


def _build_coherence_rule(tolerance: float) -> _Rule:
    return _Rule(
        "COHERENCE",
        reads="indicator IN ('attendance', 'oosr')",
        merges={"indicator": "attendance+oosr"},
        a="if(indicator = 'attendance', estimate, NULL)",
        b="if(indicator = 'oosr', estimate, NULL)",
        fail=f"abs(a + b - 1) > {tolerance}D",
        shows="a + b",
        details=[format_decimal(F.expr("abs(a + b - 1)"), 3)],
    )


def _build_sex_gap_rule(max_gap: float) -> _Rule:
    return _Rule(
        "SEX_GAP",
        reads="group_name = 'sex'",
        merges={"group_value": "male_vs_female"},
        a="if(group_value = 'male', estimate, NULL)",
        b="if(group_value = 'female', estimate, NULL)",
        fail=f"abs(a - b) > {max_gap}D",
        shows="abs(a - b)",
        details=[format_decimal(F.expr("abs(a - b)"), 3), F.lit(str(max_gap))],
    )


def _build_monotonicity_rules(tolerance: float) -> list[_Rule]:
    """Build one rule per pair of school levels.

    If an intermediate level is reported, ``a`` becomes infinity so the pair is never flagged.
    """
    totals_filter = (
        "indicator = 'completion' AND group_name = 'total' AND group_value = 'total'"
    )
    return [
        _Rule(
            "MONOTONICITY",
            reads=f"{totals_filter} AND level IN ({string_literal_list(SCHOOL_LEVELS[i : j + 1])})",
            merges={"level": f"{lower_level}_vs_{higher_level}"},
            a=f"CASE WHEN level = '{lower_level}' THEN estimate"
            f" WHEN level != '{higher_level}' THEN double('inf') END",
            b=f"if(level = '{higher_level}', estimate, NULL)",
            fail=f"a < b - {tolerance}D",
            shows="a - b",
            details=[F.lit(lower_level), F.lit(higher_level)],
        )
        for (i, lower_level), (j, higher_level) in combinations(
            enumerate(SCHOOL_LEVELS), 2
        )
    ]


def _build_change_rule(max_change: float) -> _Rule:
    return _Rule(
        "TEMPORAL",
        reads=f"abs(estimate - previous) > {max_change}D",
        b="previous",
        details=[format_decimal(F.expr("abs(a - b)"), 3), F.lit(str(max_change))],
    )


@dataclass(frozen=True)
class Precedents:
    """Lookup of previous estimates by year range (``spans``), built in one scan of the history.

    Each country and cell has one span per survey year, regardless of the number of runs. Ties
    within a year are resolved by highest survey ID, then latest run; rows without a ``run_id``
    rank last.
    """

    spans: DataFrame

    @classmethod
    def of(cls, history: "DataFrame | Precedents") -> "Precedents":
        """Build the lookup from historical estimates, or return an existing instance unchanged."""
        if isinstance(history, cls):
            return history
        run_id = F.expr("coalesce(run_id, -1)" if "run_id" in history.columns else "-1")
        year_window = Window.partitionBy(*_SERIES_KEYS).orderBy(
            "survey_year", "survey_id"
        )
        spans = (
            clean_estimates(history)
            .groupBy(*_SERIES_KEYS, "survey_year", "survey_id")
            .agg(F.max_by("estimate", run_id).alias("previous"))
            .withColumn("next_year", F.lead("survey_year").over(year_window))
            .where("next_year IS NULL OR survey_year < next_year")
            .selectExpr(
                *(f"{name} AS past_{name}" for name in _SERIES_KEYS),
                "survey_year AS after_year",
                f"coalesce(next_year, {2**31 - 1}) AS through_year",
                "previous",
            )
        )
        return cls(broadcast_if_small(spans))

    def added_to(self, estimates: DataFrame) -> DataFrame:
        """Left join the ``previous`` estimate for the same country and cell from an earlier year."""
        keys_match = " AND ".join(f"{name} = past_{name}" for name in _SERIES_KEYS)
        join_condition = F.expr(
            f"{keys_match} AND survey_year > after_year AND survey_year <= through_year"
        )
        return estimates.join(self.spans, join_condition, "left")

    def countries(self) -> DataFrame:
        """Return the distinct countries in the history."""
        return self.spans.selectExpr("past_country_iso3 AS country_iso3").distinct()


def _apply_rules(estimates: DataFrame, rules: Sequence[_Rule]) -> DataFrame:
    """Evaluate the rules and return one flag per violation."""

    def build_rule_struct(index: int, rule: _Rule) -> str:
        key_fields = ", ".join(
            f"{literal(rule.merges[name])} AS {name}" if name in rule.merges else name
            for name in CELL_KEY
        )
        operands = f"double({rule.a}) AS a, double({rule.b}) AS b"
        return (
            f"if({rule.reads}, struct({index} AS rule, {key_fields}, {operands}), NULL)"
        )

    def select_by_rule(get_value: Callable[[_Rule], Column | str]) -> Column:
        return F.coalesce(
            *(
                F.when(F.expr(f"rule = {index}"), get_value(rule))
                for index, rule in enumerate(rules)
            )
        )

    keys = [*get_result_set_keys(estimates), *COUNTRY_YEAR_KEY]
    rule_structs = ", ".join(
        build_rule_struct(index, rule) for index, rule in enumerate(rules)
    )
    return (
        clean_estimates(estimates.withColumn("stored", F.col("estimate")))
        .where(" OR ".join(f"({rule.reads})" for rule in rules))
        .selectExpr(*keys, "n_unweighted", f"inline(array({rule_structs}))")
        .dropna(subset="rule")
        .groupBy(*keys, "rule", *CELL_KEY)
        .agg(*(F.max(name).alias(name) for name in ("a", "b", "n_unweighted")))
        .where(select_by_rule(lambda rule: F.expr(rule.fail)))
        .select(
            *keys,
            *CELL_KEY,
            select_by_rule(lambda rule: F.expr(rule.shows)).alias("estimate"),
            select_by_rule(lambda rule: rule.code).alias("flag_code"),
            select_by_rule(
                lambda rule: F.format_string(_FLAGS[rule.code][1], *rule.details)
            ).alias("flag_message"),
            select_by_rule(lambda rule: _FLAGS[rule.code][0]).alias("severity"),
        )
    )


def check_bounds(estimates: DataFrame) -> DataFrame:
    """Flag estimates outside the range [0, 1]."""
    return _apply_rules(estimates, [_build_bounds_rule()])


def check_sample_size(
    estimates: DataFrame, min_persons: int = Tolerances.min_persons
) -> DataFrame:
    """Flag estimates whose unweighted sample size is below ``min_persons``."""
    return _apply_rules(estimates, [_build_sample_size_rule(min_persons)])


def check_coherence(
    estimates: DataFrame, tolerance: float = Tolerances.coherence
) -> DataFrame:
    """Flag subgroups whose attendance and out-of-school rates do not sum to 1 within tolerance."""
    return _apply_rules(estimates, [_build_coherence_rule(tolerance)])


def check_sex_gap(
    estimates: DataFrame, max_gap: float = Tolerances.sex_gap
) -> DataFrame:
    """Flag male and female estimates that differ by more than ``max_gap``."""
    return _apply_rules(estimates, [_build_sex_gap_rule(max_gap)])


def check_monotonicity(
    estimates: DataFrame, tolerance: float = Tolerances.monotonicity
) -> DataFrame:
    """Flag total completion rates that rise beyond tolerance at the next reported school level."""
    return _apply_rules(estimates, _build_monotonicity_rules(tolerance))


def check_change(
    estimates: DataFrame, history: DataFrame, max_change: float = Tolerances.change
) -> DataFrame:
    """Flag estimates that differ from the country's previous survey by more than ``max_change``."""
    return _apply_rules(
        Precedents.of(history).added_to(estimates), [_build_change_rule(max_change)]
    )


def run_checks(
    estimates: DataFrame,
    history: DataFrame | Precedents | None = None,
    tolerances: Tolerances = DEFAULT_TOLERANCES,
) -> DataFrame:
    """Run all checks and return their flags. The temporal check is skipped without ``history``."""
    rules = [
        _build_bounds_rule(),
        _build_sample_size_rule(tolerances.min_persons),
        _build_coherence_rule(tolerances.coherence),
        _build_sex_gap_rule(tolerances.sex_gap),
        *_build_monotonicity_rules(tolerances.monotonicity),
    ]
    if history is None:
        return _apply_rules(estimates, rules)
    return _apply_rules(
        Precedents.of(history).added_to(estimates),
        [*rules, _build_change_rule(tolerances.change)],
    )


def summarize_checks(
    estimates: DataFrame, flags: DataFrame, n_checks: int
) -> DataFrame:
    """Count estimates and flags per result set, including result sets with no flags."""
    keys = get_result_set_keys(estimates)
    cells = (
        estimates.select(*keys, *CELL_KEY)
        .distinct()
        .selectExpr(*keys, "string(NULL) AS severity")
    )
    return (
        cells.unionByName(flags.select(*keys, "severity"))
        .groupBy(*keys)
        .agg(*_severity_count_aggs())
        .selectExpr(
            *keys,
            "n_estimates",
            f"{n_checks} AS n_checks",
            "n_flags",
            "n_errors",
            "n_warnings",
            "n_errors > 0 AS has_errors",
            f"concat('QA Report: {n_checks} checks, ', n_flags, ' flags.') AS headline",
        )
    )


def summarize_checks_by_survey(
    catalog: Catalog,
    estimates: DataFrame,
    flags: DataFrame,
    history: Precedents | None = None,
) -> DataFrame:
    """Count estimates, checks and flags for every survey in the catalog.

    ``estimates`` must have no duplicate cells. A survey without estimates has zero checks, and
    the temporal check is counted only for countries present in the history.
    """
    keys = list(catalog.keys)
    counts = (
        estimates.selectExpr(*keys, "string(NULL) AS severity")
        .unionByName(flags.select(*keys, "severity"))
        .groupBy(*keys)
        .agg(*_severity_count_aggs())
    )
    surveys = catalog.surveys.select(*keys, "country_iso3")
    if history is None:
        surveys = surveys.withColumn("has_history", F.lit(False))
    else:
        countries_with_history = history.countries().withColumn(
            "has_history", F.lit(True)
        )
        surveys = surveys.join(countries_with_history, "country_iso3", "left")
    return (
        surveys.join(counts, keys, "left")
        .fillna(0, ["n_estimates", "n_flags", "n_errors", "n_warnings"])
        .selectExpr(
            *keys,
            "n_estimates",
            f"""CASE WHEN n_estimates = 0 THEN 0 WHEN has_history THEN {NUM_CHECKS_WITH_HISTORY}
                     ELSE {NUM_CHECKS_WITHOUT_HISTORY} END AS n_checks""",
            "n_flags",
            "n_errors",
            "n_warnings",
        )
    )


def _severity_count_aggs() -> list[Column]:
    """Return count aggregates for a union of flags and estimates (rows with null severity)."""
    return [
        F.expr("count_if(severity IS NULL) AS n_estimates"),
        F.expr("count(severity) AS n_flags"),
        F.expr("count_if(severity = 'ERROR') AS n_errors"),
        F.expr("count_if(severity = 'WARNING') AS n_warnings"),
    ]

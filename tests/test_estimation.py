"""Tests for cohorts, weighted proportions and sample size thresholds, including boundary values."""

import random

import pytest

from rollbook.operators import estimation, preparation
from rollbook.operators.harmonize import harmonize, harmonize_as_coded
from rollbook.operators.preparation import Microdata
from rollbook.plans.intake import LandedTables
from rollbook.plans.survey_run import estimate_surveys
from rollbook.vocabulary import CELL_KEY, ESTIMATE_SCHEMA, INDICATORS, column_names
from tests import brute_force
from tests.builders import (
    make_catalog,
    make_csv_text,
    make_person_rows,
    make_persons_df,
    survey,
)
from tests.comparison import assert_same_rows, collect_sorted_rows

NO_LIMITS = estimation.SampleSizeThresholds(cohort=1, cell=1)


def estimates(spark, rows, limits=NO_LIMITS, **fields):
    catalog = make_catalog(spark, survey(**fields))
    persons_df = harmonize_as_coded(
        make_persons_df(spark, rows), catalog, estimation.get_required_concepts()
    )
    return estimation.estimate_indicators(persons_df, catalog, limits=limits)


def collect_total_estimates(spark, rows, **fields):
    totals_df = estimates(spark, rows, **fields).where("group_name = 'total'")
    return collect_sorted_rows(totals_df, "level", "estimate", "n_unweighted")


def test_invalid_weights_count_toward_sample_size_but_not_estimate(spark):
    responses = [(0, 3), (1, 1), (0, 0), (0, -2), (0, None), (None, 5)]
    rows = [
        make_person_rows(attend=attend, wgt=weight)[0] for attend, weight in responses
    ]
    assert collect_total_estimates(spark, rows) == [("primary", 0.75, 4)]


def test_estimates_are_rounded_half_to_even(spark):
    rows = (
        make_person_rows(attend=0)
        + make_person_rows(wgt=31)
        + make_person_rows(age=13, attend=0, wgt=3)
    )
    assert collect_total_estimates(spark, rows + make_person_rows(age=13, wgt=29)) == [
        ("lower_secondary", 0.0938, 2),
        ("primary", 0.0312, 2),
    ]


def test_completion_uses_survey_specific_age_bands(spark):
    rows = [
        make_person_rows(age=a, grade=g)[0]
        for a, g in [(12, 9), (13, 4), (15, 3), (16, 9), (17, 7)]
    ]
    assert collect_total_estimates(
        spark, rows, indicators="completion", age_primary_min=7, age_primary_max=10
    ) == [
        ("lower_secondary", 1.0, 1),
        ("primary", 0.5, 2),
    ]


def test_literacy_age_bands_overlap_and_end_at_99(spark):
    responses = [(14, 1), (24, 1), (25, 9), (99, 0), (99, 1), (100, 1)]
    rows = [make_person_rows(age=age, literate=code)[0] for age, code in responses]
    assert collect_total_estimates(spark, rows, indicators="literacy") == [
        ("adult_15plus", 0.5, 4),
        ("youth_15_24", 1.0, 1),
    ]


def test_repetition_counts_only_attending_students(spark):
    rows = (
        make_person_rows(grade=2)
        + make_person_rows(grade=1)
        + make_person_rows(grade=0, attend=0)
        + make_person_rows(grade=None)
    )
    assert collect_total_estimates(spark, rows, indicators="repetition") == [
        ("primary", 0.5, 2)
    ]


def test_extreme_age_bands_do_not_overflow(spark):
    widest_band = {"age_primary_min": -(2**31), "age_primary_max": 2**31 - 1}
    actual = collect_total_estimates(
        spark,
        make_person_rows(grade=3),
        indicators="completion,repetition",
        **widest_band,
    )
    assert actual == [("primary", 1.0, 1)]


def test_every_cell_is_published_or_suppressed_with_reason(spark):
    rows = (
        make_person_rows(5, sex=1, wealth=1)
        + make_person_rows(1, sex=1, wgt=0, urbrur=1)
        + make_person_rows(4, wgt=0, urbrur=1)
        + make_person_rows(9, age=13)
    )
    published_df = estimates(spark, rows, estimation.DEFAULT_THRESHOLDS)
    assert collect_sorted_rows(
        published_df, "level", "group_value", "n_unweighted"
    ) == [
        ("primary", "male", 6),
        ("primary", "q1", 5),
        ("primary", "total", 10),
    ]
    catalog = make_catalog(spark)
    suppressed_df = estimation.get_suppressed_cells(
        harmonize(make_persons_df(spark, rows), catalog), catalog
    )
    assert collect_sorted_rows(
        suppressed_df, "level", "group_value", "n_cohort", "reason"
    ) == [
        ("lower_secondary", "female", 9, "small_cohort"),
        ("lower_secondary", "total", 9, "small_cohort"),
        ("primary", "female", 10, "small_cell"),
        ("primary", "urban", 10, "no_weight"),
    ]


@pytest.mark.parametrize("stray, labels", [(1, ["female", "male"]), (9, ["0", "male"])])
def test_sex_coding_detection_includes_records_outside_all_cohorts(
    spark, stray, labels
):
    rows = (
        make_person_rows(sex=0)
        + make_person_rows(sex=1)
        + make_person_rows(sex=stray, age=None, wgt=None)
    )
    result_df = estimates(spark, rows).where("group_name = 'sex'")
    assert collect_sorted_rows(result_df, "group_value") == [
        (label,) for label in labels
    ]


def test_cohort_size_and_sex_coding_propagate_to_high_cardinality_groups(spark):
    names = [f"write-in {i:03d}" for i in range(200)]
    rows = [
        make_person_rows(sex=1, ethnic=name)[0] for name in names
    ] + make_person_rows(sex=2, age=70)
    catalog = make_catalog(spark)
    persons_df = harmonize_as_coded(
        make_persons_df(spark, rows), catalog, estimation.get_required_concepts()
    )
    suppressed_df = estimation.get_suppressed_cells(persons_df, catalog)
    assert collect_sorted_rows(suppressed_df, "group_value", "n_cohort") == [
        (name, 200) for name in names
    ]
    crosstab_df = estimation.estimate_crosstabs(
        persons_df, catalog, ["sex", "ethnicity"], NO_LIMITS
    )
    assert collect_sorted_rows(crosstab_df, "ethnicity", "sex") == [
        (name, "male") for name in names
    ]


def test_normalized_sex_is_not_recoded_again(spark):
    catalog = make_catalog(spark)
    persons_df = harmonize(make_persons_df(spark, make_person_rows(10, sex=0)), catalog)
    result_df = estimation.estimate_indicators(persons_df, catalog)
    assert collect_sorted_rows(result_df, "group_value") == [("male",), ("total",)]


def test_no_valid_indicators_returns_empty_df_with_all_columns(spark):
    result_df = estimates(spark, make_person_rows(20), indicators="numeracy,,")
    assert result_df.isEmpty() and result_df.columns == column_names(ESTIMATE_SCHEMA)


def test_dirty_records_match_brute_force_at_any_weight_scale(spark):
    choice = random.Random(1).choice
    invalid_values = [None, "NA", " ", "x", "2.5"]
    columns = {
        "wgt": [0, -1, 0.25, 1, 2, 3.5, None],
        "age": [*range(4, 26), *invalid_values],
        "sex": [1, 2, "1.0", 9, *invalid_values],
        "attend": [1, 1, 0, 8, None],
        "grade": [*range(13), *invalid_values],
        "literate": [0, 1, "+1", None],
        "urbrur": [1, 2, None],
        "wealth": [*range(7), None],
        "ethnic": ["a", "A", " a", "1", "1.0", "total", "nan", None],
    }
    rows = [
        make_person_rows(**{name: choice(values) for name, values in columns.items()})[
            0
        ]
        for _ in range(900)
    ]
    fields = {"indicators": ",".join(INDICATORS), "age_lower_secondary_min": 11}
    (config,), _ = brute_force.control_file(make_csv_text([survey(**fields)]))
    expected = brute_force.indicators(
        config, {n: [r[n] for r in rows] for n in columns}
    )
    scaled_rows = [
        row | {"wgt": row["wgt"] and str(float(row["wgt"]) * 1024)}
        for row in reversed(rows)
    ]
    for records in (rows, scaled_rows):
        result_df = estimates(spark, records, estimation.DEFAULT_THRESHOLDS, **fields)
        assert_same_rows(
            collect_sorted_rows(result_df, *CELL_KEY, "estimate", "n_unweighted"),
            expected,
        )


def test_uses_first_registered_preparation_matching_survey_name(spark, monkeypatch):
    for key, attend in (("Panel", 0), ("wave", 1)):
        monkeypatch.setitem(preparation.PREPARATIONS, key.lower(), None)
        preparation.register_preparation(
            key,
            lambda data, attend=attend: data.persons.selectExpr(
                "*", f"{attend} AS derived"
            ),
        )
    monkeypatch.setitem(
        preparation.PREPARATIONS, "unused", lambda _: pytest.fail("not called")
    )
    names = ["Wave 2 PANEL", "Wave 3", "MICS"]
    catalog = make_catalog(
        spark, *(survey(n, school_attendance_var="derived") for n in names)
    )
    records_df = make_persons_df(
        spark, (row for n in names for row in make_person_rows(10, f"TST_2023_{n}"))
    )
    result_df = estimate_surveys(catalog, LandedTables(Microdata(records_df)))
    assert collect_sorted_rows(
        result_df.where("group_name = 'total'"), "survey_id", "estimate"
    ) == [
        ("TST_2023_Wave 2 PANEL", 1.0),
        ("TST_2023_Wave 3", 0.0),
    ]

"""Tests for harmonization, survey-specific preparation and the wealth index against hand-computed results."""

from dataclasses import replace

from rollbook.operators import audits, wealth
from rollbook.operators.harmonize import harmonize
from rollbook.operators.preparation import recode_household_survey
from rollbook.plans.landing import land_harmonized
from rollbook.sources.tables import ASSET_COLUMNS
from tests.builders import (
    SURVEY_ID,
    make_catalog,
    make_df,
    make_household_row,
    make_households_df,
    make_person_rows,
    make_persons_df,
    survey,
)
from tests.comparison import collect_sorted_rows


def collect_ordered_column(df, sort_key, column):
    return [row[0] for row in df.orderBy(sort_key).select(column).collect()]


def test_each_survey_uses_its_own_column_and_code_mappings(spark):
    catalog = make_catalog(
        spark,
        survey("A"),
        survey(
            "B", age_var=" HH_Age ", school_attendance_value_yes=2, urban_value=None
        ),
        survey("C", wealth_quintile_var="no_such_column", ethnicity_var="record_id"),
    )
    fields = {
        "age": 8,
        "hh_age": 40,
        "attend": 2,
        "urbrur": 1,
        "wealth": 3,
        "ethnic": " 4.0 ",
    }
    records_df = make_persons_df(
        spark, (make_person_rows(1, f"TST_2023_{name}", **fields)[0] for name in "ABC")
    )
    concepts = ["age", "attending", "urban", "wealth", "ethnicity"]
    expected = [
        ("TST_2023_A", 8, 0, 1, 3, "4"),
        ("TST_2023_B", 40, 1, None, 3, "4"),
        ("TST_2023_C", 8, 0, 1, None, None),
    ]
    assert collect_sorted_rows(harmonize(records_df, catalog, concepts)) == expected
    assert (
        collect_sorted_rows(
            harmonize(records_df, replace(catalog, small=False), concepts)
        )
        == expected
    )


def test_invalid_values_become_null_and_are_never_clamped(spark):
    records_df = make_persons_df(
        spark,
        make_person_rows(age=7.5, wgt="-2", wealth=6, literate=9, disab=1)
        + make_person_rows(
            age="1e10", wgt="inf", wealth=2.5, literate="1.5", disab="NA"
        ),
    )
    persons_df = harmonize(records_df, make_catalog(spark), keep=["record_id"])
    assert collect_sorted_rows(
        persons_df, "record_id", "age", "weight", "wealth", "literate", "disability"
    ) == [
        (0, None, -2.0, None, 0, 1),
        (1, None, None, None, None, None),
    ]


def test_sex_coding_is_inferred_per_survey(spark):
    codes = {"A": [0, 1, None], "B": [1, 2], "C": [1], "D": [0, 1, 9]}
    rows = (
        make_person_rows(1, f"TST_2023_{name}", sex=code)[0]
        for name in codes
        for code in codes[name]
    )
    records_df = make_persons_df(spark, rows)
    catalog = make_catalog(spark, *map(survey, codes))
    persons_df = harmonize(records_df, catalog, ["sex"], ["record_id"])
    assert collect_ordered_column(persons_df, "record_id", "sex") == [
        1,
        2,
        None,
        1,
        2,
        2,
        0,
        1,
        9,
    ]
    report_df = audits.build_sex_coding_report(records_df, catalog)
    assert collect_ordered_column(report_df, "survey_id", "recoded") == [
        True,
        False,
        True,
        False,
    ]


def test_surveys_missing_required_variables_are_excluded_and_reported(spark, tmp_path):
    catalog = make_catalog(spark, survey(), survey("B", weight_var="q1", sex_var=" "))
    records_df = make_persons_df(
        spark,
        make_person_rows(2)
        + make_person_rows(1, "TST_2023_B")
        + make_person_rows(1, "unlisted"),
    )
    assert (
        collect_sorted_rows(
            land_harmonized(records_df, catalog, str(tmp_path)), "survey_id"
        )
        == [(SURVEY_ID,)] * 2
    )
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/left_out")) == [
        ("TST_2023_B", "sex_var, weight_var")
    ]
    blocking_df = audits.build_binding_report(records_df, catalog).where("blocks_run")
    assert collect_sorted_rows(blocking_df, "field", "status") == [
        ("sex_var", "unmapped"),
        ("weight_var", "absent"),
    ]


def test_household_survey_recodes(spark):
    codes = [0, 1, 2, 3, 8, 12, 13, 29, 30, 98, None]
    rows = (
        {"n": n, "edu_attend": code, "education": None if code is None else f"{code}.0"}
        for n, code in enumerate(codes)
    )
    recoded_df = recode_household_survey(
        make_df(spark, "n int, edu_attend int, education string", rows)
    )
    assert (
        collect_ordered_column(recoded_df, "n", "attend_recode")
        == [None, 1, 0, 0] + [None] * 7
    )
    assert collect_ordered_column(recoded_df, "n", "grade_recode") == [
        0,
        1,
        2,
        3,
        8,
        12,
        12,
        12,
        None,
        None,
        None,
    ]
    assert "urban_recode" not in recoded_df.columns


def test_quintile_boundaries_are_interpolated_and_ties_share_a_quintile(spark):
    scores = {"even": range(11), "tied": [0] * 6 + [1, 2, 3, 4, 5], "lone": [7]}
    rows = [
        make_household_row(n, score, name)
        for name in scores
        for n, score in enumerate(scores[name])
    ]
    rows.append(make_household_row(0, 0, "unasked", **dict.fromkeys(ASSET_COLUMNS)))
    quintiles_df = wealth.assign_household_quintiles(make_households_df(spark, rows))
    assert collect_ordered_column(quintiles_df, "row_id", "wealth_q") == [
        *(1, 1, 1, 2, 2, 3, 3, 4, 4, 5, 5),
        *(1, 1, 1, 1, 1, 1, 3, 4, 4, 5, 5),
        1,
        None,
    ]


def test_wealth_join_does_not_drop_or_duplicate_persons(spark):
    households_df = make_households_df(
        spark,
        [
            make_household_row(1, 12),
            make_household_row(1, 0),
            make_household_row(None, 5),
            make_household_row(2, 3, "other"),
        ],
    )
    person_rows = (
        {"record_id": n, "survey_id": SURVEY_ID, "uqnr": join_key}
        for n, join_key in enumerate([1, 1, None, 2])
    )
    persons_df = make_df(spark, "ghs_persons", person_rows)
    joined_df = wealth.with_household_wealth(persons_df, households_df)
    assert collect_ordered_column(joined_df, "record_id", "wealth_q") == [
        5,
        5,
        None,
        None,
    ]
    for invalid_df in (
        None,
        households_df.drop("uqnr"),
        households_df.drop(*ASSET_COLUMNS),
    ):
        assert (
            collect_sorted_rows(
                wealth.with_household_wealth(persons_df, invalid_df), "wealth_q"
            )
            == [(None,)] * 4
        )

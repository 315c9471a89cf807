"""Tests that each data quality check flags values just past its threshold, but not at it."""

from rollbook.operators import quality
from rollbook.vocabulary import FLAG_SCHEMA, column_names
from tests.builders import make_archive_df, cell
from tests.comparison import collect_sorted_rows

NAN, INFINITY = float("nan"), float("inf")


def test_bounds(spark):
    values = [0.0, 1.0, NAN, INFINITY, -INFINITY, None, -0.0001, 85.0]
    cells = [cell(value, run_id=run_id) for run_id, value in enumerate(values)]
    assert collect_sorted_rows(
        quality.check_bounds(make_archive_df(spark, *cells * 2)), "flag_message"
    ) == [
        ("Estimate -0.0001 outside [0,1]",),
        ("Estimate 85.0 outside [0,1]",),
    ]


def test_sample_size(spark):
    archive_df = make_archive_df(
        spark, *(cell(NAN, run_id=n or 0, n_unweighted=n) for n in (29, 30, None))
    )
    assert collect_sorted_rows(
        quality.check_sample_size(archive_df), "estimate", "flag_message"
    ) == [(None, "Only 29 obs (threshold 30)")]
    assert quality.check_sample_size(archive_df.drop("n_unweighted")).isEmpty()


def test_coherence(spark):
    cells = []
    for run_id, attendance_rate in enumerate([0.75, 0.79, 0.875, NAN]):
        cells += [
            cell(0.25, run_id=run_id),
            cell(attendance_rate, run_id=run_id, indicator="attendance"),
        ]
    flags_df = quality.check_coherence(
        make_archive_df(spark, *cells, cell(0.5, run_id=9))
    )
    assert collect_sorted_rows(
        flags_df, "run_id", "indicator", "estimate", "flag_message"
    ) == [(2, "attendance+oosr", 1.125, "att+oosr differs from 1 by 0.125")]


def test_sex_gap(spark):
    cells = []
    for run_id, female_rate in enumerate([0.75, 0.7501, None]):
        cells += [
            cell(0.5, "sex/male", run_id=run_id),
            cell(female_rate, "sex/female", run_id=run_id),
        ]
    flags_df = quality.check_sex_gap(make_archive_df(spark, *cells))
    assert collect_sorted_rows(flags_df, "run_id", "group_value", "flag_message") == [
        (1, "male_vs_female", "Gap 0.25 > 0.25")
    ]


def test_monotonicity_skips_missing_levels_but_not_null_estimates(spark):
    rates_by_run = [
        {"primary": 0.5, "upper_secondary": 0.75},
        {"primary": 0.5, "lower_secondary": None, "upper_secondary": 0.75},
        {"primary": 0.5, "lower_secondary": 0.51, "upper_secondary": 0.4},
    ]
    cells = [
        cell(rate, run_id=run_id, indicator="completion", level=level)
        for run_id, rates in enumerate(rates_by_run)
        for level, rate in rates.items()
    ]
    flags_df = quality.check_monotonicity(make_archive_df(spark, *cells))
    assert collect_sorted_rows(flags_df, "run_id", "level", "estimate") == [
        (0, "primary_vs_upper_secondary", -0.25)
    ]


def test_change_is_measured_against_latest_prior_estimate(spark):
    def make_history_cell(subgroup, year, estimate, name="old", run_id=1):
        return cell(
            estimate,
            subgroup,
            survey_year=year,
            survey_id=f"{year}{name}",
            run_id=run_id,
        )

    history_df = make_archive_df(
        spark,
        *(
            make_history_cell("x/latest", *point)
            for point in [(2015, 0.1), (2019, 0.45), (2023, 0.9)]
        ),
        *(make_history_cell("x/null", *point) for point in [(2015, 0.1), (2019, None)]),
        make_history_cell("x/tie", 2001, 0.5, "a", run_id=9),
        make_history_cell("x/tie", 2001, 0.5, "b", run_id=1),
        make_history_cell("x/tie", 2001, 0.125, "b", run_id=2),
    )
    current_df = make_archive_df(
        spark, *(cell(0.5, f"x/{n}") for n in ("latest", "null", "tie", "new"))
    )
    assert collect_sorted_rows(
        quality.check_change(current_df, history_df), "group_value", "flag_message"
    ) == [("tie", "YoY change 0.375 > 0.2")]


def test_precedents_include_every_country_in_history(spark):
    history_df = make_archive_df(
        spark, cell(None), cell(0.5, country_iso3="ZZZ", survey_year=2**31 - 1)
    )
    countries_df = history_df.select("country_iso3")
    assert collect_sorted_rows(
        quality.Precedents.of(history_df).countries()
    ) == collect_sorted_rows(countries_df)


def test_checks_run_independently_and_summary_includes_unflagged_result_sets(spark):
    archive_df = make_archive_df(
        spark,
        cell(1.5, n_unweighted=5),
        cell(0.9, indicator="attendance"),
        cell(0.1, survey_id="clean", survey_year=2010),
    )
    assert collect_sorted_rows(
        quality.run_checks(archive_df), "flag_code", "severity"
    ) == [
        ("BOUNDS", "ERROR"),
        ("COHERENCE", "WARNING"),
        ("SMALL_N", "WARNING"),
    ]
    summary_df = quality.summarize_checks(
        archive_df, quality.run_checks(archive_df, archive_df), 6
    )
    assert collect_sorted_rows(summary_df, "n_estimates", "has_errors", "headline") == [
        (1, False, "QA Report: 6 checks, 0 flags."),
        (2, True, "QA Report: 6 checks, 4 flags."),
    ]


def test_empty_input_returns_empty_flags_with_all_columns(spark):
    flags_df = quality.run_checks(make_archive_df(spark), make_archive_df(spark))
    assert flags_df.isEmpty() and flags_df.columns == [
        "run_id",
        *column_names(FLAG_SCHEMA),
    ]

"""Test the predefined jobs on small synthetic datasets against hand-calculated results."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.queries import indicators, preparation, publishing, runs
from rollbook.sources.tables import SCHEMAS
from tests.builders import SURVEY_ID, cell, make_household_row, make_person_rows, survey
from tests.comparison import assert_same_rows, collect_sorted_rows

GHS = "TST_2023_GHS"


@pytest.fixture
def job(spark, tmp_path):
    """Return a function that writes the input tables to Parquet and runs a job on them.

    Omitted tables are empty, except for survey_catalog, which defaults to a single survey.
    """

    def run_job(query, **tables):
        for name, schema in SCHEMAS.items():
            rows = {"survey_catalog": [survey()], **tables}.get(name, [])
            table = pa.Table.from_pylist(
                rows, to_arrow_schema(StructType.fromDDL(schema))
            )
            pq.write_table(table, tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_job


def test_age_bands_report_population_for_standard_and_ghs_surveys(job):
    ghs_survey = survey(
        "GHS", weight_var="person_wgt", school_attendance_var="attend_recode"
    )
    bands_df = job(
        indicators.survey_age_bands,
        survey_catalog=[
            survey(age_primary_min=7),
            ghs_survey,
            survey("Unbound", age_var="q1"),
        ],
        persons=make_person_rows(2, age=7, wgt=1.5)
        + make_person_rows(age=6)
        + make_person_rows(age=14, wgt=-1)
        + make_person_rows(1, "TST_2023_Unbound"),
        ghs_persons=[
            {"survey_id": GHS, "age": age, "person_wgt": 4.0}
            for age in (6, 11, 11.5, 17)
        ],
    )
    assert collect_sorted_rows(bands_df) == [
        (SURVEY_ID, "lower_secondary", 12, 14, 8, 1, 0.0),
        (SURVEY_ID, "primary", 7, 11, 5, 2, 3.0),
        (SURVEY_ID, "upper_secondary", 15, 17, 11, 0, 0.0),
        (GHS, "lower_secondary", 12, 14, 9, 0, 0.0),
        (GHS, "primary", 6, 11, 6, 2, 8.0),
        (GHS, "upper_secondary", 15, 17, 12, 1, 4.0),
        ("TST_2023_Unbound", "lower_secondary", 12, 14, 9, None, None),
        ("TST_2023_Unbound", "primary", 6, 11, 6, None, None),
        ("TST_2023_Unbound", "upper_secondary", 15, 17, 12, None, None),
    ]


def test_age_cohorts_count_in_range_and_eligible_persons(job):
    persons = (
        make_person_rows(age=14, grade=6)
        + make_person_rows(age=16)
        + make_person_rows(age=17, grade=9, wgt=None)
        + make_person_rows(age=13, grade=6)
    )
    cohorts_df = job(
        indicators.age_cohorts,
        survey_catalog=[survey(indicators="completion")],
        persons=persons,
    )
    assert collect_sorted_rows(cohorts_df.drop("survey_id", "indicator")) == [
        ("lower_secondary", 17, 19, 9, 1, 0),
        ("primary", 14, 16, 6, 2, 1),
        ("upper_secondary", 20, 22, 12, 0, 0),
    ]


def test_coercion_audit_counts_values_by_parse_result(job):
    ages = [
        None,
        " NA ",
        "+7",
        "007",
        "1e2",
        ".5",
        "2147483648",
        "1d",
        "1,5",
        "inf",
        "na",
    ]
    audit_df = job(
        preparation.coercion_audit,
        persons=[make_person_rows(age=age)[0] for age in ages],
    )
    assert collect_sorted_rows(audit_df.where("field = 'age_var'")) == [
        (SURVEY_ID, "age_var", 2, 3, 2, 4)
    ]


def test_weight_audit_reports_counts_and_summary_statistics(job):
    persons = [make_person_rows(wgt=weight)[0] for weight in (1, 3, 0, -2, None, "x")]
    audit_df = job(preparation.audit_weights, persons=persons)
    assert collect_sorted_rows(audit_df) == [
        (SURVEY_ID, 6, 2, 2, 4, 4.0, 1.0, 3.0, 1.6)
    ]


def test_persons_without_a_household_lower_the_match_rate(job):
    persons = [
        {"survey_id": SURVEY_ID, "uqnr": household_id}
        for household_id in (1, 1, 2, None)
    ]
    rates_df = job(
        preparation.wealth_match_rate,
        ghs_persons=persons,
        ghs_households=[make_household_row(1, 3, row_id=1)],
    )
    assert collect_sorted_rows(rates_df) == [(SURVEY_ID, 4, 1, 2, 0.5)]


def test_asset_ownership_counts_only_valid_responses(job):
    households = [
        make_household_row(i, asset_count, row_id=i)
        for i, asset_count in enumerate([0, 0, 0, 0, 2])
    ]
    households[0]["hwl_assets_tv"] = 9
    ownership_df = job(
        preparation.asset_ownership_by_quintile, ghs_households=households
    )
    assert collect_sorted_rows(
        ownership_df.where("asset = 'tv'").drop("survey_id", "asset")
    ) == [
        (1, 4, 3, 0, 0.0),
        (5, 1, 1, 1, 1.0),
    ]


def test_disaggregates_rates_by_disability_status(job):
    persons = (
        make_person_rows(4, disab=1, attend=0)
        + make_person_rows(1, disab=1)
        + make_person_rows(5, disab=9)
        + make_person_rows(3, attend=0)
    )
    rates_df = job(indicators.disability_breakdown, persons=persons)
    actual_rows = collect_sorted_rows(
        rates_df, "group_value", "estimate", "n_unweighted"
    )
    assert actual_rows == [("disabled", 0.8, 5), ("not_disabled", 0.0, 5)]


def test_attendance_requires_at_least_five_persons_per_age(job):
    persons = (
        make_person_rows(3, wgt=2)
        + make_person_rows(attend=0, wgt=2)
        + make_person_rows(attend=0, wgt=-1)
        + make_person_rows(4, age=9)
    )
    attendance_df = job(indicators.attendance_by_age, persons=persons)
    assert collect_sorted_rows(attendance_df) == [(SURVEY_ID, 8, 5, 8.0, 2.0, 0.75)]


def test_attainment_curve_decreases_after_dropout_grade(job):
    persons = (
        make_person_rows(6, age=20, grade=2, wealth=1)
        + make_person_rows(4, age=22, grade=12)
        + make_person_rows(9, age=23, grade=0)
    )
    curve_df = job(indicators.grade_attainment_curve, persons=persons).where(
        "grade IN (2, 3)"
    )
    assert collect_sorted_rows(curve_df.drop("survey_id")) == [
        ("q1", 2, 1.0, 6),
        ("q1", 3, 0.0, 6),
        ("total", 2, 1.0, 10),
        ("total", 3, 0.4, 10),
    ]


def test_higher_school_entry_age_lowers_out_of_school_rate(job):
    persons = make_person_rows(10, age=7) + make_person_rows(10, age=6, attend=0)
    sensitivity_df = job(
        indicators.age_band_sensitivity,
        survey_catalog=[survey(age_primary_min=7)],
        persons=persons,
    )
    assert collect_sorted_rows(sensitivity_df) == [
        (SURVEY_ID, "primary", 0.0, 10, 0.5, 20, -0.5)
    ]


def test_concentration_index_is_negative_when_poorest_quintile_is_out_of_school(job):
    persons = (
        make_person_rows(4, wealth=1, attend=0)
        + make_person_rows(6, wealth=5)
        + make_person_rows(9, age=13, wealth=1, attend=0)
    )
    concentration_df = job(indicators.wealth_concentration_index, persons=persons)
    assert collect_sorted_rows(concentration_df) == [
        (SURVEY_ID, "primary", 10, 0.4, -0.6)
    ]


def test_chart_series_uses_fixed_point_positions(job):
    stored_estimates = [
        cell(0.25, "sex/female", level="upper_secondary"),
        cell(float("nan"), indicator="completion"),
        cell(0.5, "wealth/q4", indicator="literacy", level="youth_15_24"),
        cell(0.5, "wealth/q4", indicator="literacy", level="adult_15plus"),
    ]
    series_df = job(publishing.chart_series, stored_estimates=stored_estimates * 2)
    assert collect_sorted_rows(series_df.drop("run_id", "survey_id")) == [
        ("completion_by_level", 1, "total", None, "primary", None),
        ("literacy_by_wealth", 4, "q4", None, "Q4", 50.0),
        ("oosr_by_sex", 3, "female", "Female", "upper_secondary", 25.0),
    ]


@pytest.mark.parametrize(
    ("query", "first", "second", "points"),
    [
        (publishing.wealth_gap, "wealth/q1", "wealth/q5", 5),
        (publishing.urban_rural_gap, "urban/rural", "urban/urban", 3),
    ],
)
def test_gap_threshold_is_inclusive(job, query, first, second, points):
    estimate_pairs = [
        (points / 100, 0.0),
        (0.0, points / 100),
        (points / 100 - 0.0001, 0.0),
        (None, 0.9),
    ]
    stored_estimates = [
        cell(estimate, group, run_id=run_id)
        for run_id, pair in enumerate(estimate_pairs)
        for estimate, group in zip(pair, (first, second))
    ]
    gaps_df = job(query, stored_estimates=stored_estimates)
    assert collect_sorted_rows(gaps_df, "run_id", "gap_points", "direction") == [
        (0, points, "higher"),
        (1, points, "lower"),
    ]


def test_largest_subsample_ignores_other_levels(job):
    stored_estimates = [
        cell(None, n_unweighted=40),
        cell(0.1, level="youth_15_24", n_unweighted=30),
        cell(0.1, "sex/male"),
    ]
    stored_estimates += [
        cell(0.1, level="adult_15plus", run_id=run_id) for run_id in (1, 2)
    ]
    subsample_df = job(publishing.largest_subsample, stored_estimates=stored_estimates)
    assert collect_sorted_rows(subsample_df) == [
        (1, SURVEY_ID, 40),
        (2, SURVEY_ID, None),
    ]


def test_disaggregation_coverage_uses_catalog_and_latest_run(job):
    stored_estimates = [
        cell(0.1, "x/old"),
        *(cell(0.1, group, run_id=2) for group in ("total/total", "x/a", "x/b", "x/b")),
    ]
    catalog = [survey(ethnicity_var=" ", disability_var=None)]
    coverage_df = job(
        publishing.disaggregation_coverage,
        survey_catalog=catalog,
        stored_estimates=stored_estimates,
    )
    assert collect_sorted_rows(coverage_df.drop("survey_id")) == [
        ("Disability", None, False, 1, 2),
        ("Ethnicity", None, False, 1, 2),
        ("Sex", "sex", True, 1, 2),
        ("Urban/Rural", "urbrur", True, 1, 2),
        ("Wealth quintile", "wealth", True, 1, 2),
    ]


def test_survey_dictionary_includes_default_values(job):
    dictionary_df = job(
        publishing.survey_dictionary,
        survey_catalog=[survey(psu_var=None, literacy_var="")],
    )
    items = [
        "survey_type",
        "psu_var",
        "school_attendance_var",
        "literacy_var",
        "primary",
        "oosr",
        "literacy",
    ]
    assert collect_sorted_rows(
        dictionary_df.where(dictionary_df.item.isin(items)).drop("survey_id")
    ) == [
        ("age_bands", "primary", "6-11", None),
        ("design", "psu_var", "Not specified", None),
        ("identification", "survey_type", "Multi-Purpose Household Survey", None),
        ("indicators", "oosr", "4.1.4", None),
        ("variables", "school_attendance_var", "attend", 1),
    ]


def test_parity_indices_handle_zero_denominator(job):
    estimates_by_group = {
        "sex/female": 0.5,
        "sex/male": 0.0,
        "urban/rural": 0.25,
        "urban/urban": 0.5,
        "wealth/q1": 0.0,
        "wealth/q5": 0.0,
    }
    parity_df = job(
        publishing.parity_indices,
        stored_estimates=[
            cell(estimate, group) for group, estimate in estimates_by_group.items()
        ],
    )
    assert collect_sorted_rows(parity_df, "dimension", "ratio", "adjusted") == [
        ("location", 0.5, 0.5),
        ("sex", None, 2.0),
    ]


def test_trends_use_max_survey_id_per_year(job):
    surveys = [
        ("a", 2019, 0.9),
        ("b", 2019, 0.25),
        ("c", 2021, 25.0),
        ("d", 2023, 0.75),
    ]
    stored_estimates = [
        cell(estimate, survey_id=survey_id, survey_year=year)
        for survey_id, year, estimate in surveys
    ]
    trends_df = job(publishing.indicator_trends, stored_estimates=stored_estimates)
    actual_rows = collect_sorted_rows(
        trends_df, "survey_id", "previous_year", "annual_change", "is_latest"
    )
    assert actual_rows == [("b", None, None, False), ("d", 2019, 0.125, True)]


def test_regional_aggregates_mark_unmapped_countries_unassigned_and_require_census_data(
    job,
):
    estimates_by_country = {"AAA": 0.1, "BBB": 0.5, "CCC": 0.9}
    aggregates_df = job(
        publishing.regional_aggregates,
        stored_estimates=[
            cell(estimate, survey_id=code, country_iso3=code)
            for code, estimate in estimates_by_country.items()
        ],
        census_counts=[
            {"country_iso3": code, "census_year": 2023, "population": population}
            for code, population in [("AAA", 100), ("AAA", 200), ("BBB", 100)]
        ],
        countries=[{"country_iso3": "AAA", "world_region": "North"}],
    )
    assert_same_rows(
        collect_sorted_rows(
            aggregates_df, "area", "estimate", "population", "n_countries"
        ),
        [("North", 0.1, 300, 1), ("Unassigned", 0.5, 100, 1), ("World", 0.2, 400, 2)],
    )


def test_rerun_replaces_only_selected_surveys_that_succeed(job):
    catalog = [
        survey(name, country_iso3="XAA", indicators="attendance")
        for name in ("A", "Empty", "Few")
    ]
    catalog.append(survey("Unpicked", country_iso3="XAA"))
    estimates_df = job(
        runs.rerun_selected_surveys,
        survey_catalog=catalog,
        persons=make_person_rows(10, "XAA_2023_A", sex=None)
        + make_person_rows(2, "XAA_2023_Few")
        + make_person_rows(10, "XAA_2023_Unpicked"),
        stored_estimates=[cell(0.3, survey_id=entry["survey_id"]) for entry in catalog],
    )
    assert collect_sorted_rows(
        estimates_df, "survey_id", "indicator", "estimate", "origin"
    ) == [
        ("XAA_2023_A", "attendance", 1.0, "fresh"),
        ("XAA_2023_Empty", "oosr", 0.3, "kept"),
        ("XAA_2023_Unpicked", "oosr", 0.3, "kept"),
    ]

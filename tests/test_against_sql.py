"""Tests that each built-in job matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rollbook.queries import (
    indicators,
    preparation,
    publishing,
    quality,
    runs,
    statistics,
    streams,
)
from rollbook.queries.statements import load_statement
from tests.comparison import assert_matches_sql

UNROUNDED_JOBS = [
    preparation.ghs_recode_persons,
    preparation.household_wealth_quintiles,
    preparation.join_household_wealth,
    preparation.wealth_match_rate,
    preparation.asset_ownership_by_quintile,
    preparation.harmonize_persons,
    preparation.variable_binding_check,
    preparation.coercion_audit,
    preparation.sex_coding_audit,
    preparation.audit_weights,
    preparation.screen_microdata,
    indicators.survey_age_bands,
    indicators.age_cohorts,
    indicators.suppressed_cells,
    indicators.attendance_by_age,
    indicators.grade_attainment_curve,
    indicators.completion_by_birth_cohort,
    quality.qa_bounds,
    quality.qa_small_n,
    quality.qa_coherence,
    quality.qa_sex_gap,
    quality.qa_monotonicity,
    quality.qa_temporal,
    quality.qa_flags,
    quality.qa_summary,
    quality.revision_diff,
    publishing.export_wide,
    publishing.export_long,
    publishing.indicator_tables,
    publishing.chart_series,
    publishing.key_results,
    publishing.wealth_gap,
    publishing.urban_rural_gap,
    publishing.equity_highlights,
    publishing.largest_subsample,
    publishing.disaggregation_coverage,
    publishing.survey_dictionary,
    publishing.parity_indices,
    publishing.indicator_trends,
    publishing.project_indicators_to_2030,
    publishing.regional_aggregates,
    runs.republish_exports,
    statistics.trim_weights,
]
FOUR_DECIMAL_JOBS = [
    indicators.out_of_school_rate,
    indicators.attendance_rate,
    indicators.completion_rate,
    indicators.literacy_rate,
    indicators.repetition_rate,
    indicators.all_indicators,
    indicators.disability_breakdown,
    indicators.crossed_breakdowns,
    indicators.age_band_sensitivity,
    runs.ghs_indicators,
    runs.rerun_selected_surveys,
]
SIX_DECIMAL_JOBS = [
    indicators.wealth_concentration_index,
    statistics.design_standard_errors,
]

# Map each job to its reference SQL and the rounding increment of its output.
CASES = {
    **{job: (load_statement(job.__name__), 0.0) for job in UNROUNDED_JOBS},
    **{job: (load_statement(job.__name__), 1e-4) for job in FOUR_DECIMAL_JOBS},
    **{job: (load_statement(job.__name__), 1e-6) for job in SIX_DECIMAL_JOBS},
    runs.run_surveys: (load_statement("run_surveys", checked_cells="fresh_cells"), 0.0),
    runs.upsert_current_estimates: (load_statement("current_estimates"), 0.0),
    streams.stream_indicators: (load_statement("person_file_indicators"), 1e-4),
    streams.stream_fieldwork_progress: (load_statement("fieldwork_progress"), 0.0),
    streams.stream_household_match: (load_statement("household_matches"), 0.0),
    streams.stream_qa_alerts: (load_statement("open_flags"), 0.0),
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield a future per selected comparison, run concurrently because planning time dominates."""

    def compare(job):
        sql, rounding_step = CASES[job]
        assert_matches_sql(
            job(spark.newSession(), data_dir), sql, data_dir, rounding_step
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    jobs = [item.callspec.params["job"] for item in selected_tests]
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(comparisons, job):
    comparisons[job].result()

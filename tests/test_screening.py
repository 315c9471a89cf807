"""Tests for screening, birth cohorts and projections against hand-computed results."""

import math
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from rollbook.models.projection import project_trends
from rollbook.operators import scaling
from rollbook.operators.birth_cohorts import estimate_completion_by_birth_cohort
from rollbook.operators.comparisons import build_trends
from rollbook.operators.harmonize import harmonize_as_coded
from rollbook.operators.preparation import Microdata
from rollbook.plans import screening
from rollbook.plans.intake import LandedTables
from rollbook.plans.screening import screen_surveys
from rollbook.workspace import get_shared_folder, written
from tests.builders import (
    SURVEY_ID,
    make_archive_df,
    make_catalog,
    cell,
    make_person_rows,
    make_persons_df,
    survey,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_invalid_records_are_quarantined_once_with_all_violated_rules(spark, tmp_path):
    cases = [
        ({"age": 0, "grade": 0}, []),
        ({"age": 120, "attend": None}, []),
        ({"age": 121}, ["bad_age"]),
        ({"age": "?", "grade": 30, "attend": None}, ["bad_age"]),
        ({"age": None, "grade": -1, "sex": None}, ["bad_age", "bad_sex", "bad_grade"]),
        ({"age": 8, "grade": 9, "sex": 9}, ["bad_sex", "bad_grade"]),
        ({"age": 17, "attend": None}, ["no_attendance"]),
        ({"age": 18, "attend": None}, []),
        ({"age": 25, "hhid": 1, "wealth": 1}, ["household_conflict"]),
        ({"age": 62, "hhid": 1, "wealth": 2}, ["household_conflict"]),
        ({"age": 65, "hhid": 1}, ["household_conflict"]),
        ({"age": 23, "hhid": 2, "urbrur": 1, "wealth": 1}, []),
        ({"age": 24, "hhid": 2, "wealth": 99}, []),
        ({"urbrur": 1}, []),
        ({"urbrur": 2}, []),
    ]
    rows = [
        make_person_rows(record_id=record_id, **fields)[0]
        for record_id, (fields, _) in enumerate(cases)
    ] * 2
    rows += make_person_rows(
        1, "TST_2023_Zero", sex=0, hhid=1, wealth=3
    ) + make_person_rows(1, "TST_2023_Unbound")
    catalog = make_catalog(
        spark, *map(survey, ["A", "Zero", "None"]), survey("Unbound", sex_var="q")
    )
    tables = LandedTables(Microdata(make_persons_df(spark, rows)))

    assert collect_sorted_rows(screen_surveys(catalog, tables, str(tmp_path))) == [
        (SURVEY_ID, 15, 3, 2, 2, 1, 3, 8, 125.0),
        ("TST_2023_Zero", 1, 0, 0, 0, 0, 0, 0, None),
    ]
    quarantine_df, passed_df, excluded_df = (
        spark.read.parquet(f"{tmp_path}/{name}")
        for name in ("quarantine", f"passed/survey_id={SURVEY_ID}", "left_out")
    )
    assert_same_rows(
        collect_sorted_rows(quarantine_df, "record_id", "broken_rules")
        + [
            (record_id, [])
            for (record_id,) in collect_sorted_rows(passed_df, "record_id")
        ],
        enumerate(rules for _, rules in cases),
    )
    assert collect_sorted_rows(excluded_df, "status") == [
        ("missing_variable",),
        ("no_data",),
    ]


def test_screening_scans_raw_records_twice_and_harmonized_table_three_times(
    spark, tmp_path, monkeypatch
):
    rows_read = {
        name: spark.sparkContext.accumulator(0) for name in ("records", "persons")
    }

    def with_row_counter(df, name):
        def count_rows(batches):
            for batch in batches:
                rows_read[name].add(batch.num_rows)
                yield batch

        return df.mapInArrow(count_rows, df.schema) if name in rows_read else df

    monkeypatch.setattr(
        screening, "written", lambda df, name: with_row_counter(written(df, name), name)
    )
    tables = LandedTables(
        Microdata(
            with_row_counter(
                make_persons_df(spark, make_person_rows(10, hhid=1)), "records"
            )
        )
    )
    scorecard_df = screen_surveys(make_catalog(spark), tables, str(tmp_path))
    assert collect_sorted_rows(scorecard_df, "n_records") == [(10,)]
    assert {name: counter.value for name, counter in rows_read.items()} == {
        "records": 20,
        "persons": 30,
    }


def test_sex_coding_is_inferred_from_all_records_regardless_of_household(
    spark, tmp_path
):
    null_hhid_survey = "TST_2023_Homeless"
    conflict_survey = "TST_2023_Divided"
    rows = make_person_rows(1, null_hhid_survey, sex=0, hhid=1) + make_person_rows(
        1, null_hhid_survey, sex=2, wealth=1
    )
    rows += make_person_rows(1, null_hhid_survey, sex=None, wealth=2)
    rows += make_person_rows(1, conflict_survey, sex=0, hhid=1) + make_person_rows(
        2, conflict_survey, record_id=9, hhid=2, wealth=1
    )
    rows += make_person_rows(1, conflict_survey, record_id=9, hhid=2, wealth=2)
    catalog = make_catalog(spark, survey("Homeless"), survey("Divided"))
    tables = LandedTables(Microdata(make_persons_df(spark, rows)))
    scorecard_df = screen_surveys(catalog, tables, str(tmp_path))
    assert_same_rows(
        collect_sorted_rows(
            scorecard_df, "survey_id", "n_records", "n_bad_sex", "n_household_conflict"
        ),
        [(null_hhid_survey, 3, 2, 0), (conflict_survey, 3, 1, 2)],
    )


def test_empty_survey_is_reported_without_scorecard(spark, tmp_path):
    tables = LandedTables(
        Microdata(make_persons_df(spark, make_person_rows(1, "TST_2023_Other")))
    )
    assert screen_surveys(make_catalog(spark), tables, str(tmp_path)).isEmpty()
    excluded_df = spark.read.parquet(f"{tmp_path}/left_out")
    assert collect_sorted_rows(excluded_df, "survey_id", "status", "n_persons") == [
        (SURVEY_ID, "no_data", 0)
    ]


def test_surveys_are_pooled_by_sample_size_not_sampling_weight(spark):
    earlier_survey = "TST_2013_A"
    catalog = make_catalog(
        spark, survey(), survey(survey_year=2013, age_primary_max=12)
    )
    # Birth cohort 1995-1999. In the earlier survey, completion requires seven grades and is
    # measured from age 15.
    rows = make_person_rows(4, age=24, grade=6, wgt=3000) + make_person_rows(
        4, age=28, grade=5, wgt=1000
    )
    rows += make_person_rows(
        1, earlier_survey, age=15, grade=7, sex=0
    ) + make_person_rows(3, earlier_survey, age=16, grade=6, sex=1)
    rows += make_person_rows(
        9, earlier_survey, age=14, grade=9, sex=1
    ) + make_person_rows(9, age=29, grade=9)
    rows += make_person_rows(age=24, grade=6, wgt=0) + make_person_rows(age=24)
    persons_df = harmonize_as_coded(make_persons_df(spark, rows), catalog)
    assert_same_rows(
        collect_sorted_rows(estimate_completion_by_birth_cohort(persons_df, catalog)),
        [
            ("TST", "primary", 1995, "total", "total", 7 / 12, 0.25, 0.75, 12, 2),
            ("TST", "primary", 1995, "sex", "female", 6 / 11, 0.0, 0.75, 11, 2),
        ],
    )


def test_projection_interpolates_between_surveys_and_extrapolates_beyond(spark):
    series = {
        "total/total": {2010: 0.2, 2018: 0.5, 2026: 0.8},
        "sex/male": {2017: 0.0, 2021: 1.0},
    }
    cells = (
        cell(estimate, subgroup, survey_year=year)
        for subgroup, points in series.items()
        for year, estimate in points.items()
    )
    rows = project_trends(build_trends(make_archive_df(spark, *cells))).collect()
    actual = {(row.group_value, row.year): row[-4:] for row in rows}
    assert len(rows) == len(actual) == 32
    assert actual["total", 2016] == (pytest.approx(0.425), "interpolated", 3, 2026)
    assert actual["total", 2018] == (0.5, "observed", 3, 2026)
    assert actual["total", 2030] == (pytest.approx(8 / 9), "extrapolated", 3, 2026)
    assert actual["male", 2015] == (pytest.approx(0.001), "extrapolated", 2, 2021)
    assert actual["male", 2021] == (1.0, "observed", 2, 2021)
    assert math.isclose(actual["male", 2030][0], 0.999)


def test_screening_parallelism_scales_with_row_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 500, raising=False)
    ids_df = spark.range(8000).selectExpr("id div 2 AS record_id")
    persons_df = ids_df.crossJoin(
        make_persons_df(spark, make_person_rows(hhid=1)).drop("record_id")
    )
    shared_dir = Path(urlparse(get_shared_folder(spark)).path)
    existing_files = set(shared_dir.glob("persons-*/part-*"))
    original_conf = spark.conf.getAll
    catalog = make_catalog(spark, survey("A"))
    tables = LandedTables(Microdata(persons_df))
    assert collect_sorted_rows(
        screen_surveys(catalog, tables, str(tmp_path)), "n_records"
    ) == [(4000,)]
    new_files = set(shared_dir.glob("persons-*/part-*")) - existing_files
    assert max(pq.read_metadata(path).num_rows for path in new_files) <= 500
    assert spark.conf.getAll == original_conf

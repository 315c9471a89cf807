"""Tests for submission processing, the household survey job and the current estimates table."""

import pytest
from pyspark.errors import PySparkException

from rollbook.operators.preparation import Microdata
from rollbook.plans.current_estimates import merge_runs, open_current_estimates
from rollbook.plans.household_surveys import run_household_surveys
from rollbook.plans.submissions import process_submissions, open_submission_results
from rollbook.queries.runs import (
    code_mapping_review,
    run_submissions,
    submission_status,
)
from rollbook.sinks.partitions import read_named_table
from tests import brute_force
from tests.builders import (
    make_archive_df,
    make_catalog,
    cell,
    make_control_files_df,
    make_csv_text,
    make_files_df,
    make_df,
    make_parquet_bytes,
    make_person_rows,
    make_stata_bytes,
    read_table_rows,
    survey,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


def test_submissions_match_brute_force(spark, data_dir):
    files = {
        (f["submission_id"], f["file_path"]): f
        for f in read_table_rows(data_dir, "survey_files")
    }
    expected = []
    for control in read_table_rows(data_dir, "control_files"):
        surveys, findings = brute_force.control_file(control["content"])
        for entry in [] if findings else surveys:
            file = files.get((control["submission_id"], entry["file_path"]))
            columns = file and brute_force.parse_survey_file(file)[2]
            survey_key = [
                entry[name] for name in ("survey_id", "country_iso3", "survey_year")
            ]
            for row in brute_force.indicators(entry, columns or {}):
                expected.append((control["submission_id"], *survey_key, *row))
    assert_same_rows(
        collect_sorted_rows(run_submissions(spark, data_dir)), expected, step=1e-4
    )


def test_statuses_match_brute_force(spark, data_dir):
    files = {
        (f["submission_id"], f["file_path"]): f
        for f in read_table_rows(data_dir, "survey_files")
    }

    def get_expected_result(submission_id, entry):
        file = files.get((submission_id, entry["file_path"]))
        _, status, columns = (
            brute_force.parse_survey_file(file) if file else (None, "missing", None)
        )
        if status != "loaded":
            return status, [], None, None
        row_count = len(next(iter(columns.values())))
        missing_variables = sorted(
            f for f in brute_force.REQUIRED_VARIABLES if entry[f].lower() not in columns
        )
        if missing_variables:
            return "missing_variable", missing_variables, row_count, None
        return "done", [], row_count, len(brute_force.indicators(entry, columns))

    expected = []
    for control in read_table_rows(data_dir, "control_files"):
        surveys, findings = brute_force.control_file(control["content"])
        submission_id, entries = control["submission_id"], {
            s["row_no"]: s for s in surveys
        }
        for row_no in {*entries, *(finding[0] for finding in findings)}:
            invalid_fields = sorted(
                field
                for finding_row_no, field, _ in findings
                if finding_row_no == row_no
            )
            entry = entries.get(row_no, {"survey_id": None})
            rejected_result = (
                "invalid" if invalid_fields else "rejected",
                invalid_fields,
                None,
                None,
            )
            result = (
                rejected_result
                if findings
                else get_expected_result(submission_id, entry)
            )
            expected.append(
                (
                    submission_id,
                    row_no,
                    entry["survey_id"],
                    *result,
                    result[0] != "done",
                )
            )
    actual = submission_status(spark, data_dir).collect()
    assert_same_rows(((*row[:-1], bool(row.reason)) for row in actual), expected)


def test_code_mapping_review_lists_label_mapped_value_and_frequency(spark, tmp_path):
    stata_columns = {
        "wgt": [1] * 4,
        "age": [8] * 4,
        "Sex": [0, 1, 1, None],
        "attend": [1, 8, 1, 1.5],
    }
    stata_bytes = make_stata_bytes(
        stata_columns, value_labels={"Sex": {0: "a=b", 10: "unused"}}
    )
    csv_bytes = (
        b"wgt,age,sex,attend,wealth\n1,8,01,x,6\n1,8, 1.0,NA,5\n1,8,2,,\n1,8,0,,\n"
    )
    files_df = make_files_df(
        spark,
        {"file_path": "dta", "content": stata_bytes, "file_format": "dta"},
        {"file_path": "csv", "content": csv_bytes},
        {"file_path": "cut", "content": stata_bytes[:-9], "file_format": "dta"},
    )
    files_df.write.parquet(f"{tmp_path}/survey_files.parquet")
    control_csv = make_csv_text(
        [survey(name, file_path=name, sex_var=" SEX") for name in ("dta", "csv", "cut")]
    )
    make_control_files_df(spark, control_csv).write.parquet(
        f"{tmp_path}/control_files.parquet"
    )
    assert collect_sorted_rows(
        code_mapping_review(spark, str(tmp_path)).drop("submission_id")
    ) == [
        ("TST_2023_csv", "sex_var", "sex", 0, None, 0, 1, 0.25),
        ("TST_2023_csv", "sex_var", "sex", 1, None, 1, 2, 0.5),
        ("TST_2023_csv", "sex_var", "sex", 2, None, 2, 1, 0.25),
        ("TST_2023_csv", "wealth_quintile_var", "wealth", 5, None, 5, 1, 0.25),
        ("TST_2023_csv", "wealth_quintile_var", "wealth", 6, None, None, 1, 0.25),
        ("TST_2023_dta", "school_attendance_var", "attend", 1, None, 1, 2, 0.5),
        ("TST_2023_dta", "school_attendance_var", "attend", 8, None, 0, 1, 0.25),
        ("TST_2023_dta", "sex_var", "sex", 0, "a=b", 1, 1, 0.25),
        ("TST_2023_dta", "sex_var", "sex", 1, None, 2, 2, 0.5),
    ]


def test_submission_results_are_complete_and_overwritten_on_resubmission(
    spark, tmp_path
):
    def make_entry(name):
        return survey(name, file_path=name)

    def read_results(table, *columns):
        return collect_sorted_rows(
            open_submission_results(spark, str(tmp_path)).read(table),
            "submission_id",
            *columns,
        )

    columns = {
        "wgt": [2.5] * 10,
        "age": [8] * 10,
        "sex": [2] * 10,
        "attend": [0, 1] * 5,
    }
    columns["ethnic"] = [3.0] * 10
    csv_bytes = make_csv_text(
        [dict(zip(columns, row)) for row in zip(*columns.values())]
    ).encode()
    # The "broken" and "unbound" files are synthetic and intentionally invalid.
    files_df = make_files_df(
        spark,
        {"file_path": "csv", "content": csv_bytes},
        {
            "file_path": "dta",
            "content": make_stata_bytes(columns),
            "file_format": "dta",
        },
        {
            "file_path": "parquet",
            "content": make_parquet_bytes(columns),
            "file_format": "parquet",
        },
        {"file_path": "broken", "content": b"not Stata", "file_format": "dta"},
        {"file_path": "unbound", "content": b"age\n8\n"},
        {
            "file_path": "csv",
            "content": make_csv_text(make_person_rows(40)).encode(),
            "submission_id": 2,
        },
    )
    names = ["csv", "dta", "parquet", "broken", "unbound", "unsent"]
    control_csvs = [
        make_csv_text(list(map(make_entry, names))),
        make_csv_text([make_entry("csv")]),
    ]
    estimates_df = process_submissions(
        make_control_files_df(spark, *control_csvs), files_df, str(tmp_path)
    )
    assert collect_sorted_rows(
        estimates_df, "submission_id", "group_value", "estimate"
    ) == [
        *[(1, value, 0.5) for value in ("3", "female", "total") for _ in range(3)],
        (2, "female", 0.0),
        (2, "total", 0.0),
    ]
    assert read_results("estimates", *estimates_df.columns[1:]) == collect_sorted_rows(
        estimates_df
    )
    assert [
        status for _, _, status in read_results("surveys", "survey_id", "status")
    ] == [
        *("unreadable", "done", "done", "done", "missing_variable", "missing", "done")
    ]
    assert read_results("flags", "flag_code") == [(1, "SMALL_N")] * 9

    process_submissions(
        make_control_files_df(spark, make_csv_text([survey(sex_var="")])),
        files_df,
        str(tmp_path),
    )
    assert read_results("submissions", "accepted") == [(1, False), (2, True)]
    assert read_results("findings", "field") == [(1, "sex_var")]
    assert (read_results("estimates"), read_results("flags")) == ([(2,), (2,)], [])
    assert len(list(tmp_path.iterdir())) == 2


def test_household_surveys_tolerate_missing_wealth_and_report_failures(spark, tmp_path):
    fields = {
        "weight_var": "person_wgt",
        "school_attendance_var": "attend_recode",
        "wealth_quintile_var": "wealth_q",
        "ethnicity_var": "population",
    }
    catalog = make_catalog(
        spark,
        survey("GHS", **fields),
        survey("ghs2", **fields, age_var="personnr"),
        survey("Else"),
    )
    child = {
        "age": 8.0,
        "sex": 2,
        "edu_attend": 3,
        "person_wgt": 1.0,
        "population": 1.0,
    }
    invalid_rows = [
        child | {"age": 8.5},
        child | {"person_wgt": float("nan")},
        child | {"edu_attend": 8},
    ]
    persons_df = make_df(
        spark,
        "ghs_persons",
        (
            row | {"survey_id": f"TST_2023_{name}"}
            for name in ("GHS", "ghs2", "Else")
            for row in [child] * 10 + invalid_rows
        ),
    )
    estimates_df = run_household_surveys(catalog, Microdata(persons_df), str(tmp_path))
    assert collect_sorted_rows(
        estimates_df, "survey_id", "group_value", "estimate", "n_unweighted"
    ) == [("TST_2023_GHS", value, 1.0, 10) for value in ("1", "female", "total")]
    assert collect_sorted_rows(
        read_named_table(spark, str(tmp_path), "estimates")
    ) == collect_sorted_rows(estimates_df)
    report_df = read_named_table(spark, str(tmp_path), "report")
    assert collect_sorted_rows(
        report_df, "status", "reason", "n_persons", "n_matched"
    ) == [
        ("done", None, 13, 0),
        ("missing_variable", "no variable found for age_var", 13, 0),
    ]


def test_merge_runs_handles_late_split_and_replayed_batches(spark, tmp_path):
    table = open_current_estimates(spark, str(tmp_path))
    old_run_df = make_archive_df(
        spark, cell(0.1, "x/old", run_id=1), cell(0.1, survey_id="other", run_id=1)
    )
    new_run_batches = [
        make_archive_df(spark, cell(0.2, f"x/{group_value}", run_id=2))
        for group_value in "ab"
    ]
    assert table.read().isEmpty()
    for batch_df in (
        old_run_df,
        new_run_batches[0],
        old_run_df,
        new_run_batches[1],
        new_run_batches[0],
    ):
        merge_runs(table, batch_df)
    expected = [(1, "total"), (2, "a"), (2, "b")]
    assert collect_sorted_rows(table.read(), "run_id", "group_value") == expected

    with pytest.raises(PySparkException):
        table.replace(table.read().where("assert_true(run_id = 1) IS NULL"))
    reopened_table = open_current_estimates(spark, str(tmp_path))
    assert (
        collect_sorted_rows(reopened_table.read(), "run_id", "group_value") == expected
    )
    merge_runs(reopened_table, make_archive_df(spark, cell(0.3, run_id=3)))
    assert collect_sorted_rows(reopened_table.read(), "run_id") == [(1,), (3,)]

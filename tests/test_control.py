"""Tests for control file parsing, validation, the survey inventory and dry runs."""

from pathlib import Path

import pytest

from rollbook.operators import validation
from rollbook.operators.catalog import inventory
from rollbook.queries import control
from rollbook.sources.control import parse_survey_configs
from tests import brute_force
from tests.builders import (
    make_catalog,
    make_control_files_df,
    make_csv_text,
    read_table_rows,
    survey,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def many_files(data_root):
    data_dir = str(data_root / "sf0.1")
    files = read_table_rows(data_dir, "control_files")
    return data_dir, {
        f["submission_id"]: brute_force.control_file(f["content"]) for f in files
    }


def expected_rows(parsed, columns, predicate=lambda survey, findings: True):
    return [
        tuple((survey | {"submission_id": submission_id})[name] for name in columns)
        for submission_id, (surveys, findings) in parsed.items()
        for survey in surveys
        if predicate(survey, findings)
    ]


def collect_findings(spark, *surveys):
    validated_df = validation.check_records(
        make_control_files_df(spark, make_csv_text(list(surveys)))
    )
    return collect_sorted_rows(
        validation.explode_findings(validated_df), "row_no", "field", "rule"
    )


def test_loading_matches_brute_force(spark, many_files):
    data_dir, parsed = many_files
    configs_df = control.load_control(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(configs_df), expected_rows(parsed, configs_df.columns)
    )


def test_findings_match_brute_force(spark, many_files):
    data_dir, parsed = many_files
    actual = collect_sorted_rows(control.validate_control(spark, data_dir))
    expected = [
        (key, *finding) for key, (_, findings) in parsed.items() for finding in findings
    ]
    assert_same_rows((row[:4] for row in actual), expected)
    assert {row[3] for row in actual} == {
        "ragged",
        "required",
        "not_whole",
        "bad_value",
        "repeated",
    }
    assert all(row[4].endswith(".") for row in actual)


def test_inventory_lists_only_valid_files(spark, many_files):
    data_dir, parsed = many_files
    inventory_df = control.survey_inventory(spark, data_dir)
    valid_rows = expected_rows(
        parsed, inventory_df.columns, lambda _, findings: not findings
    )
    assert_same_rows(
        collect_sorted_rows(inventory_df),
        ((*row[:-1], ", ".join(row[-1])) for row in valid_rows),
    )


def test_dry_run_preserves_full_indicator_lists(spark, many_files):
    data_dir, parsed = many_files

    def is_selected(survey, findings):
        matching_indicators = {"literacy", "repetition"} & set(survey["indicators"])
        return (
            not findings
            and matching_indicators
            and survey["country_iso3"] in ("XAA", "XAB", "XAC", "XAV")
        )

    expected = expected_rows(
        parsed, ["submission_id", "survey_id", "indicators"], is_selected
    )
    assert_same_rows(
        collect_sorted_rows(control.plan_dry_run(spark, data_dir)),
        ((*row, f"data/outputs/{row[1]}") for row in expected),
    )


def test_malformed_files_match_brute_force(spark):
    # Synthetic files, deliberately malformed for this test.
    contents = [
        None,
        "",
        "## only a comment",
        "survey_name,survey_name,extra\r\nfirst,last,x\r\n\r\n,,\r\n , , \r\nshort\r\n",
        'notes,survey_year\n"two\n## dropped\nlines",2020.0\n#kept,1e3\n"open,x',
        'country_iso3,indicators,age_primary_min\rna," oosr,,oosr , x",six\rNA,,\r',
    ]
    parsed = dict(enumerate(map(brute_force.control_file, contents), start=1))
    files_df = make_control_files_df(spark, *contents)
    configs_df = parse_survey_configs(files_df)
    assert_same_rows(
        collect_sorted_rows(configs_df), expected_rows(parsed, configs_df.columns)
    )
    assert_same_rows(
        collect_sorted_rows(
            validation.explode_findings(validation.check_records(files_df)).drop(
                "message"
            )
        ),
        [
            (key, *finding)
            for key, (_, findings) in parsed.items()
            for finding in findings
        ],
    )


def test_reports_all_invalid_fields_together(spark):
    assert collect_findings(
        spark,
        survey(),
        survey(country_iso3="tst"),
        survey("B", indicators="literacy,numeracy", literacy_var=""),
        survey("C", urban_value=" ", file_format="CSV", age_primary_min=6.5),
    ) == [
        (3, "survey_id", "repeated"),
        (4, "indicators", "bad_value"),
        (4, "literacy_var", "required"),
        (5, "age_primary_min", "not_whole"),
        (5, "file_format", "bad_value"),
        (5, "urban_value", "required"),
    ]


def test_validation_returns_survey_count_or_raises(spark, tmp_path):
    path = tmp_path / "control [v2].csv"
    path.write_text(
        "\N{BYTE ORDER MARK}" + make_csv_text([survey(), survey("B")]), encoding="utf-8"
    )
    assert validation.validate_control_file(spark, str(path)) == 2
    path.write_text(make_csv_text([survey(country_iso3="TS"), survey(age_var="")]))
    with pytest.raises(
        validation.InvalidControlFile, match="(?s)row 2: country_iso3.*row 3: age"
    ):
        validation.validate_control_file(spark, str(path))
    with pytest.raises(FileNotFoundError):
        validation.validate_control_file(spark, str(tmp_path / "absent.csv"))


def test_example_control_file_is_valid(spark):
    example_path = Path(__file__).parents[1] / "examples/control_file.csv"
    assert validation.validate_control_file(spark, str(example_path)) == 2


def test_large_file_is_not_truncated(spark):
    surveys = [survey(f"S{i}") for i in range(10_000)]
    assert collect_findings(spark, *surveys, surveys[0]) == [
        (10_002, "survey_id", "repeated")
    ]


def test_filters_select_surveys_and_empty_filters_select_all(spark):
    catalog = make_catalog(
        spark,
        survey("A", indicators="oosr, literacy"),
        survey("B", indicators=None),
        survey("C", country_iso3="OTH", indicators="literacy"),
    )
    assert catalog.select([], []).surveys.count() == 3
    filtered_catalog = catalog.select(["tst"], ["literacy", "completion"])
    assert collect_sorted_rows(
        filtered_catalog.surveys, "survey_name", "indicators"
    ) == [("A", ["oosr", "literacy"])]
    assert collect_sorted_rows(inventory(catalog, "Tst"), "indicators") == [
        ("",),
        ("oosr, literacy",),
    ]

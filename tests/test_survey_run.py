"""End-to-end tests for survey runs: published output, reruns, failures and interruptions."""

import json
from datetime import date

import pytest

from rollbook import cli
from rollbook.operators import layouts, preparation
from rollbook.operators.preparation import Microdata
from rollbook.operators.validation import InvalidControlFile, load_control_file
from rollbook.plans import republish
from rollbook.plans.file_intake import NO_HOUSEHOLDS_MESSAGE, SurveyFileSource
from rollbook.plans.intake import LandedTables
from rollbook.plans.survey_run import RunSettings, run
from rollbook.sinks import survey_files
from rollbook.sinks.output_folder import OutputFolder
from rollbook.vocabulary import ESTIMATE_SCHEMA, FLAG_SCHEMA, column_names
from tests.builders import (
    SURVEY_ID,
    make_archive_df,
    make_catalog,
    cell,
    make_csv_text,
    make_parquet_bytes,
    make_person_rows,
    make_persons_df,
    read_csv,
    make_stata_bytes,
    survey,
)
from tests.comparison import collect_sorted_rows

REQUIRED_OUTPUT_FILES = {
    "indicators.csv",
    "qa_flags.csv",
    "methodological_note.md",
    "receipt.csv",
}
EXPORT_FILES = {"wide_export.csv", "scope_export.csv"}


def tables(spark, rows):
    return LandedTables(Microdata(make_persons_df(spark, rows)))


def list_entry_names(directory):
    return {path.name for path in directory.iterdir()}


def get_current_files(survey_dir):
    manifest = json.loads((survey_dir / "current.json").read_text())
    return {name: survey_dir.parent / path for name, path in manifest.items()}


def get_current_version(survey_dir):
    (version_dir,) = {path.parent for path in get_current_files(survey_dir).values()}
    assert list_entry_names(version_dir) == set(get_current_files(survey_dir))
    return version_dir


def fingerprint(directory):
    return {
        path: (path.stat().st_ino, path.stat().st_mtime_ns)
        for path in directory.rglob("*")
    }


def test_run_publishes_each_survey_and_rerun_leaves_no_stale_output(spark, tmp_path):
    catalog = make_catalog(
        spark,
        survey("A"),
        survey("Tiny/../x"),
        survey("Absent"),
        survey("Unbound", age_var="q1"),
        survey("Blocked"),
        survey("Other", country_iso3="OTH"),
    )
    rows = (
        make_person_rows(6, attend=0, ethnic='x, "y"')
        + make_person_rows(6, sex=1)
        + make_person_rows(2, "TST_2023_Tiny/../x")
    )
    for survey_id in ("TST_2023_Unbound", "TST_2023_Blocked", "OTH_2023_Other"):
        rows += make_person_rows(40, survey_id)
    (tmp_path / "TST_2023_Blocked").write_text("a file where the folder should go")
    report_df = run(
        spark,
        catalog,
        str(tmp_path),
        source=tables(spark, rows),
        history=make_archive_df(spark, cell(0.1, survey_year=2019)),
        settings=RunSettings(run_date=date(2024, 5, 6)),
    )
    assert collect_sorted_rows(report_df.drop("reason")) == [
        ("OTH_2023_Other", "done", 40, 2, 5, 0, False),
        ("TST_2023_A", "done", 12, 4, 6, 6, False),
        ("TST_2023_Absent", "no_data", 0, None, None, None, None),
        ("TST_2023_Blocked", "write_failed", 40, None, None, None, None),
        ("TST_2023_Tiny/../x", "done", 2, 0, 0, 0, False),
        ("TST_2023_Unbound", "missing_variable", 40, None, None, None, None),
    ]
    dir_names = (SURVEY_ID, "TST_2023_Tiny%2F..%2Fx", "OTH_2023_Other")
    assert list_entry_names(tmp_path) == {*dir_names, "TST_2023_Blocked"}
    full_dir, tiny_dir, other_dir = (
        get_current_version(tmp_path / name) for name in dir_names
    )
    assert (list_entry_names(full_dir), list_entry_names(tiny_dir)) == (
        REQUIRED_OUTPUT_FILES | EXPORT_FILES,
        REQUIRED_OUTPUT_FILES,
    )
    assert read_csv(tiny_dir / "indicators.csv") == [column_names(ESTIMATE_SCHEMA)]
    assert read_csv(tiny_dir / "qa_flags.csv") == [column_names(FLAG_SCHEMA)]
    assert len(read_csv(full_dir / "qa_flags.csv")) == 1 + 6
    assert [row[6:] for row in read_csv(full_dir / "indicators.csv")[1:]] == [
        ['x, "y"', "1.0", "6"],
        ["female", "1.0", "6"],
        ["male", "0.0", "6"],
        ["total", "0.5", "12"],
    ]
    assert read_csv(full_dir / "scope_export.csv")[-1] == [
        *(
            "TST",
            "Testland",
            "A",
            "MHHS",
            "2023",
            "OOSR.PRIM",
            "Out-of-school rate, primary",
        ),
        *("Total", "Total", "50.0", "12", "2024-05-06", "0.1.0"),
    ]
    assert [row[9:] for row in read_csv(other_dir / "wide_export.csv")] == [
        ["oos_prim_f", "oos_prim_f_n", "oos_prim_t", "oos_prim_t_n"],
        ["0.0", "40", "", ""],
        ["", "", "0.0", "40"],
    ]
    assert (
        "Checks run: 6. Flags raised: 6 "
        in (full_dir / "methodological_note.md").read_text()
    )

    fingerprint_before = (
        fingerprint(other_dir.parent)
        | fingerprint(tiny_dir.parent)
        | fingerprint(full_dir)
    )
    run(
        spark,
        catalog,
        str(tmp_path),
        source=tables(spark, make_person_rows(3)),
        countries=["tst"],
    )
    rerun_dir = get_current_version(tmp_path / SURVEY_ID)
    assert list_entry_names(rerun_dir) == REQUIRED_OUTPUT_FILES
    for survey_id in ("indicators.csv", "qa_flags.csv"):
        assert len(read_csv(rerun_dir / survey_id)) == 1
    note = (rerun_dir / "methodological_note.md").read_text()
    assert "No results are on record" in note and "No quality issues were found" in note
    assert (
        fingerprint(other_dir.parent)
        | fingerprint(tiny_dir.parent)
        | fingerprint(full_dir)
        == fingerprint_before
    )


@pytest.mark.parametrize("from_files", [False, True])
def test_preparation_failure_is_isolated_to_its_survey(
    spark, tmp_path, monkeypatch, from_files
):
    def cast_age_to_int(data):
        return data.persons.withColumn("age", data.persons.age.cast("int"))

    monkeypatch.setitem(preparation.PREPARATIONS, "broken", lambda data: {}["absent"])
    monkeypatch.setitem(preparation.PREPARATIONS, "strict", cast_age_to_int)
    ages = {"A": 8, "Broken": 8, "Strict1": "eight", "Strict2": 8}
    rows_by_survey = {
        name: make_person_rows(10, f"TST_2023_{name}", age=age)
        for name, age in ages.items()
    }
    for name, rows in rows_by_survey.items():
        (tmp_path / name).write_text(make_csv_text(rows))
    table_source = tables(
        spark, [row for rows in rows_by_survey.values() for row in rows]
    )
    catalog = make_catalog(spark, *(survey(name, file_path=name) for name in ages))
    source = SurveyFileSource(str(tmp_path)) if from_files else table_source

    report = sorted(run(spark, catalog, f"{tmp_path}/out", source=source).collect())
    assert [row.n_estimates for row in report] == [2, None, None, 2]
    assert (report[1].status, report[1].reason) == ("failed", "KeyError: 'absent'")
    assert "eight" in report[2].reason
    assert list_entry_names(tmp_path / "out") == {SURVEY_ID, "TST_2023_Strict2"}


def test_household_files_can_be_missing_or_plain_text_with_large_ids(spark, tmp_path):
    household_ids = [10**17 + 1, 10**17 + 2]
    members = {
        "wgt": [1, 1],
        "age": [7, 8],
        "sex": [1, 2],
        "attend": [1, 1],
        "uqnr": household_ids,
    }
    (tmp_path / "members").write_bytes(make_parquet_bytes(members))
    (tmp_path / "homes.txt").write_text(
        f"row_id,uqnr,hwl_assets_tv\n10,{household_ids[0]},1\n9,{household_ids[0]},2\n11,{household_ids[1]},1\n"
    )
    fields = {
        "file_path": "members",
        "file_format": "parquet",
        "wealth_quintile_var": "wealth_q",
    }
    surveys = [
        survey(f"GHS {name}", **fields, household_path=f"{name}.txt")
        for name in ("homes", "lost")
    ]
    (tmp_path / "control.csv").write_text(make_csv_text(surveys))
    catalog = load_control_file(spark, f"{tmp_path}/control.csv")
    intake = SurveyFileSource(str(tmp_path)).intake(catalog, ["age", "wealth"])
    assert collect_sorted_rows(intake.report) == [
        ("TST_2023_GHS homes", "done", None, 2),
        ("TST_2023_GHS lost", "done", NO_HOUSEHOLDS_MESSAGE, 2),
    ]
    assert [row[1:] for row in collect_sorted_rows(intake.persons)] == [
        (7, 1),
        (8, 3),
        (7, None),
        (8, None),
    ]


def test_interrupted_run_resumes_from_receipts(spark, tmp_path, monkeypatch):
    catalog = make_catalog(spark, *map(survey, "ABC"))
    source = tables(
        spark,
        [row for name in "ABC" for row in make_person_rows(10, f"TST_2023_{name}")],
    )
    settings = RunSettings(label="spring", resume=True, batch_size=2)
    failing_sink = OutputFolder(spark, str(tmp_path), place_in_tasks=False)
    original_move = failing_sink.store.move

    def move_or_exit(staged, target):
        if "/TST_2023_B/" in target and target.endswith("qa_flags.csv"):
            raise SystemExit
        original_move(staged, target)

    monkeypatch.setattr(failing_sink.store, "move", move_or_exit)
    with pytest.raises(SystemExit):
        run(spark, catalog, failing_sink, source=source, settings=settings)
    sink = OutputFolder(spark, str(tmp_path))
    assert list(tmp_path.glob("TST_2023_B/*/indicators.csv"))
    assert set(collect_sorted_rows(sink.estimates(), "survey_id")) == {(SURVEY_ID,)}

    fingerprint_before = fingerprint(tmp_path / SURVEY_ID)
    report_df = run(spark, catalog, sink, source=source, settings=settings)
    assert fingerprint(tmp_path / SURVEY_ID) == fingerprint_before
    assert collect_sorted_rows(report_df, "status", "n_flags") == [("done", 2)] * 3
    assert collect_sorted_rows(sink.flags(), "survey_id", "group_value") == [
        (f"TST_2023_{name}", subgroup)
        for name in "ABC"
        for subgroup in ("female", "total")
    ]


def test_failed_publish_preserves_previous_version(spark, tmp_path, monkeypatch):
    republish.restore_from_archive(make_archive_df(spark, cell(0.1)), str(tmp_path))
    sink = OutputFolder(spark, str(tmp_path), place_in_tasks=False)
    revised_df = make_archive_df(spark, cell(0.2))
    lines_df = survey_files.build_result_files(
        sink.receipts(), revised_df, sink.flags()
    )
    original_move = sink.store.move

    def fail_on_receipt(staged, target):
        if target.endswith("receipt.csv"):
            raise OSError(f"cannot write {target}")
        original_move(staged, target)

    monkeypatch.setattr(sink.store, "move", fail_on_receipt)
    assert list(sink.publish(lines_df, [SURVEY_ID])) == [SURVEY_ID]
    assert collect_sorted_rows(sink.estimates(), "estimate") == [(0.1,)]


def test_lines_are_written_in_sort_key_order(spark, tmp_path):
    lines_df = spark.range(500).selectExpr(
        f"'{SURVEY_ID}' AS survey_id",
        "'a.txt' AS file",
        "array(md5(string(id))) AS sort_key",
        "md5(string(id)) AS line",
    )
    assert OutputFolder(spark, str(tmp_path)).publish(lines_df, [SURVEY_ID]) == {}
    output_lines = (
        get_current_files(tmp_path / SURVEY_ID)["a.txt"].read_text().splitlines()
    )
    assert len(output_lines) == 500 and output_lines == sorted(output_lines)


def test_missing_or_empty_survey_files_report_no_data(spark, tmp_path):
    source = SurveyFileSource(str(tmp_path))
    for content in (None, "wgt,age,sex,attend\n"):
        if content:
            (tmp_path / "a.csv").write_text(content)
        intake = source.intake(make_catalog(spark), ["age"])
        assert intake.persons.isEmpty()
        assert collect_sorted_rows(intake.report, "status", "n_persons") == [
            ("no_data", 0)
        ]


def test_edge_case_strings_round_trip_through_output_folder(spark, tmp_path):
    values = [
        "",
        " padded ",
        'a,"b"',
        "line\nbreak",
        "crlf\r\nbreak",
        "C:\\",
        "NA",
        "#x",
        "Ŋé",
    ]
    archive_df = make_archive_df(
        spark, *(cell(1e-4, f"ethnicity/{value}") for value in values)
    )
    republish.restore_from_archive(archive_df, str(tmp_path))
    restored_df = OutputFolder(spark, str(tmp_path)).estimates()
    assert collect_sorted_rows(restored_df.drop("run_label")) == collect_sorted_rows(
        archive_df, *column_names(ESTIMATE_SCHEMA)
    )


def test_republish_writes_latest_run_in_requested_layout(spark, tmp_path):
    other_country_survey = survey(country_iso3="OTH")
    catalog = make_catalog(
        spark, *map(survey, ["A", "Uncoded", "Nothing"]), other_country_survey
    )
    archive_df = make_archive_df(
        spark,
        cell(0.9, "sex/male"),
        cell(0.25, run_id=2),
        cell(0.5, "disability/disabled", run_id=2),
        cell(0.5, survey_id="TST_2023_Uncoded", indicator="numeracy"),
        cell(0.5, survey_id="OTH_2023_A"),
    )
    report_df = republish.rebuild_exports(
        catalog, archive_df, str(tmp_path), ["tst"], layout="wide"
    )
    assert collect_sorted_rows(report_df.drop("reason")) == [
        ("TST_2023_A", "exported", 2, 2, 1, 11),
        ("TST_2023_Nothing", "not_found", None, None, None, None),
        ("TST_2023_Uncoded", "exported", 1, 0, 0, 0),
    ]
    assert (
        list_entry_names(tmp_path),
        set(get_current_files(tmp_path / SURVEY_ID)),
    ) == ({SURVEY_ID}, {"wide_export.csv"})
    header, record = read_csv(
        get_current_files(tmp_path / SURVEY_ID)["wide_export.csv"]
    )
    assert header == [*layouts.WIDE_METADATA_COLUMNS, "oos_prim_t", "oos_prim_t_n"]
    assert record[-2:] == ["25.0", "100"]

    long_only_df = make_archive_df(spark, cell(0.5, "disability/disabled"))
    report_df = republish.rebuild_exports(
        make_catalog(spark), long_only_df, str(tmp_path)
    )
    assert collect_sorted_rows(report_df.drop("reason")) == [
        (SURVEY_ID, "exported", 1, 1, 0, 0)
    ]
    assert list_entry_names(get_current_version(tmp_path / SURVEY_ID)) == {
        "scope_export.csv"
    }


def test_exports_from_externally_written_csv(spark, tmp_path):
    content = (
        b'estimate,group_value,group,level,indicator\r\n0.5," NA,\n",ethnicity,primary,oosr\r\n'
        + b"NaN,01,ethnicity,primary,oosr\r\n" * 2
    )
    for name in ("TST_2023_A+ b%2Fc", "unlisted"):
        (tmp_path / name).mkdir()
        (tmp_path / name / "indicators.csv").write_bytes(content)
    report_df = republish.export_folder(
        make_catalog(spark, survey("A+ b/c"), survey("B")), str(tmp_path)
    )
    assert collect_sorted_rows(report_df, "status", "n_wide_columns") == [
        ("exported", 13),
        ("not_found", None),
    ]
    exported_df = OutputFolder(spark, str(tmp_path)).long_exports()
    assert collect_sorted_rows(
        exported_df, "survey_id", "position", "subgroup_value", "value"
    ) == [
        ("TST_2023_A+ b/c", 1, " NA,\n", 50.0),
        ("TST_2023_A+ b/c", 2, "01", None),
    ]
    assert (tmp_path / "TST_2023_A+ b%2Fc/indicators.csv").read_bytes() == content


def test_invalid_control_files_and_dry_runs_write_nothing(spark, tmp_path):
    control_path = tmp_path / "control.csv"
    output_dir = tmp_path / "out"
    control_path.write_text(make_csv_text([survey(), survey("B", survey_year="soon")]))
    with pytest.raises(InvalidControlFile):
        run(spark, str(control_path), str(output_dir))
    assert cli.main(["validate", "-c", str(control_path)]) == 1
    control_path.write_text(make_csv_text([survey()]))
    assert collect_sorted_rows(
        run(spark, str(control_path), str(output_dir), dry_run=True)
    ) == [(SURVEY_ID, ["oosr"], f"{output_dir}/{SURVEY_ID}")]
    assert not output_dir.exists()


def test_cli_runs_control_file_with_each_input_format(spark, tmp_path, capsys):
    children = {
        "Wgt": [1.5] * 10,
        "age": [8] * 10,
        "sex": [1, 2] * 5,
        "attend": [0] * 3 + [1] * 7,
    }
    members = children | {
        "edu_attend": [2] * 5 + [1] * 5,
        "uqnr": [11.0] * 5 + [12.0] * 5,
    }
    csv_bytes = make_csv_text(
        [dict(zip(children, row)) for row in zip(*children.values())]
    ).encode()
    # The last three files are synthetic and deliberately corrupt or incomplete.
    files = {
        "a.csv": csv_bytes,
        "b.dta": make_stata_bytes(children),
        "c.parquet": make_parquet_bytes(children),
        "ghs-person.dta": make_stata_bytes(members),
        "cut.dta": make_stata_bytes(children)[:-20],
        "long.csv": csv_bytes + b"1,8,1,1,surplus\n",
        "unbound.csv": b"age\n8\n",
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    households = {"UQNR": ["11", "12", "11"], "hwl_assets_tv": [2, 1, 1]}
    (tmp_path / "ghs-hhold.dta").write_bytes(make_stata_bytes(households))
    surveys = {
        name: survey(name, file_path=name, file_format=name.partition(".")[2])
        for name in [*files, "absent.csv"]
    }
    surveys["ghs-person.dta"] |= {
        "school_attendance_var": "attend_recode",
        "wealth_quintile_var": "wealth_q",
    }
    (tmp_path / "control.csv").write_text(make_csv_text(list(surveys.values())))
    options = ["--control", f"{tmp_path}/control.csv", "--output", f"{tmp_path}/out"]

    def run_cli(*args):
        assert cli.main(args) == 0
        lines = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
        return {line[0].removeprefix("TST_2023_"): line[1:] for line in lines}

    report = run_cli("run", *options, f"--data={tmp_path}")
    assert {name: row[0] for name, row in report.items()} == {
        "survey_id": "status",
        **dict.fromkeys(["a.csv", "b.dta", "c.parquet", "ghs-person.dta"], "done"),
        **dict.fromkeys(["cut.dta", "long.csv"], "unreadable"),
        "unbound.csv": "missing_variable",
        "absent.csv": "no_data",
    }

    def read_published_estimates(name):
        path = get_current_files(tmp_path / f"out/TST_2023_{name}")["indicators.csv"]
        return [row[6:8] for row in read_csv(path)[1:]]

    for name in ("a.csv", "b.dta", "c.parquet"):
        assert read_published_estimates(name) == [
            ["female", "0.2"],
            ["male", "0.4"],
            ["total", "0.3"],
        ]
    assert read_published_estimates("ghs-person.dta")[-2:] == [
        ["q1", "1.0"],
        ["q3", "0.0"],
    ]

    assert run_cli("export", *options, "--format=scope")["a.csv"][:2] == [
        "exported",
        "3",
    ]
    assert run_cli("notes", *options)["absent.csv"] == ["no note yet"]
    assert run_cli("inventory", *options[:2], "--country=tst")["b.dta"][-2:] == [
        "dta",
        "oosr",
    ]
    assert list(run_cli("variables", f"{tmp_path}/b.dta", "--search=^A"))[1:] == [
        "age",
        "attend",
    ]


def test_history_is_scanned_once_for_all_batches(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    history_df = make_archive_df(
        spark,
        cell(0.9, survey_year=2019),
        cell(0.9, survey_year=2019, country_iso3="OTH"),
    )
    run(
        spark,
        make_catalog(spark, survey("A"), survey("B", country_iso3="OTH")),
        str(tmp_path),
        source=tables(spark, make_person_rows(40) + make_person_rows(40, "OTH_2023_B")),
        history=history_df.mapInArrow(count_rows, history_df.schema),
        settings=RunSettings(batch_size=1),
    )
    assert rows_read.value == 2
    for survey_id in (SURVEY_ID, "OTH_2023_B"):
        assert (
            "temporal"
            in get_current_files(tmp_path / survey_id)["qa_flags.csv"]
            .read_text()
            .lower()
        )

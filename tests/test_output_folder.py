"""Tests for publishing, listing and re-exporting output files, including file system access."""

from collections import Counter

import pyarrow as pa
import pytest

from rollbook import cli, task_storage
from rollbook.plans import republish
from rollbook.plans.current_outputs import list_outputs
from rollbook.sinks.output_folder import OutputFolder
from tests.builders import (
    make_archive_df,
    make_catalog,
    cell,
    make_csv_text,
    inject_checksum_failure,
    survey,
)
from tests.comparison import collect_sorted_rows


class CountingFileSystem:
    """Proxy for a Hadoop file system that counts calls by method name."""

    def __init__(self, store):
        self.store, self.calls = store, Counter()

    def __getattr__(self, name):
        self.calls[name] += 1
        return getattr(self.store, name)


def publish(folder, n_surveys, line_prefix):
    lines_df = folder.spark.range(n_surveys).selectExpr(
        "'é/ ' || id AS survey_id",
        "explode(array('a.txt', 'b.txt')) AS file",
        "array('') AS sort_key",
        f"'{line_prefix}' || id AS line",
    )
    return folder.publish(
        lines_df, [f"é/ {survey_index}" for survey_index in range(n_surveys)]
    )


def read_current_files(folder, survey_index):
    return [
        open(path).read()
        for path in folder.current_files(f"é/ {survey_index}").values()
    ]


def snapshot_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in folder.rglob("*")}


def test_driver_call_count_is_independent_of_survey_count(spark, tmp_path):
    def count_driver_calls(n_surveys):
        folder = OutputFolder(spark, f"{tmp_path}/out {n_surveys}%")
        folder.store._store = counting_fs = CountingFileSystem(folder.store._store)
        assert publish(folder, n_surveys, "line ") == {}
        call_counts = counting_fs.calls.copy()
        assert all(
            read_current_files(folder, n) == [f"line {n}\n"] * 2
            for n in range(n_surveys)
        )
        return call_counts

    assert count_driver_calls(3) == count_driver_calls(60)


@pytest.mark.parametrize("halfway", [False, True])
def test_publish_falls_back_to_driver_when_tasks_cannot_move_files(
    spark, tmp_path, monkeypatch, halfway
):
    def raise_unsupported_filesystem(uri):
        raise pa.ArrowInvalid(f"Unrecognized filesystem type in URI: {uri}")

    def move_first_file_only(self, source, target):
        if not target.endswith("a.txt"):
            raise OSError("connection reset")
        self._store.move(source, target)

    folder = OutputFolder(spark, str(tmp_path))
    publish(folder, 2, "old ")
    if halfway:
        monkeypatch.setattr(task_storage.TaskFileSystem, "move", move_first_file_only)
    else:
        monkeypatch.setattr(task_storage, "resolve", raise_unsupported_filesystem)
    folder.store._store = counting_fs = CountingFileSystem(folder.store._store)
    assert publish(folder, 2, "new ") == {}
    assert counting_fs.calls["rename"] == (4 if halfway else 6)
    assert [read_current_files(folder, n) for n in (0, 1)] == [
        ["new 0\n"] * 2,
        ["new 1\n"] * 2,
    ]


def test_filtered_export_and_listing_read_only_selected_countries(spark, tmp_path):
    catalog = make_catalog(spark, survey("A, {b}"), survey(country_iso3="OTH"))
    selected_survey = {"survey_id": "TST_2023_A, {b}"}
    cells = (
        cell(0.5, **selected_survey),
        cell(0.5, 'ethnicity/"\n', **selected_survey),
        cell(0.1, survey_id="OTH_2023_A"),
    )
    republish.restore_from_archive(make_archive_df(spark, *cells), str(tmp_path))
    (tmp_path / "OTH_2023_A/indicators.csv").write_text("estimate\n0.2\n")
    for path in [path for path in tmp_path.glob("OTH*/**/*") if path.is_file()]:
        inject_checksum_failure(path)

    report_df = republish.export_folder(catalog, str(tmp_path), ["tst"])
    assert collect_sorted_rows(report_df, "status", "n_long_rows") == [("exported", 2)]
    assert collect_sorted_rows(
        list_outputs(catalog, str(tmp_path), ["tst"]), "artifact", "n_records"
    ) == [
        ("indicators", 2),
        ("methodological_note", None),
        ("qa_flags", 0),
        ("scope_export", 2),
        ("wide_export", 2),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        list_outputs(catalog, str(tmp_path))
    for job in (republish.export_folder, list_outputs):
        with pytest.raises(ValueError, match="no survey matches"):
            job(catalog, str(tmp_path), ["ZZZ"])


def test_listing_shows_only_current_files_and_is_read_only(spark, tmp_path, capsys):
    output_dir = tmp_path / "out"
    control_path = tmp_path / "control.csv"
    for subgroups in (["total/total"], ["total/total", "sex/male"]):
        archive_df = make_archive_df(
            spark, *(cell(0.5, subgroup) for subgroup in subgroups)
        )
        republish.restore_from_archive(archive_df, str(output_dir))
    current_files = OutputFolder(spark, str(output_dir)).current_files("TST_2023_A")
    (output_dir / current_files["qa_flags.csv"]).unlink()
    (output_dir / "TST_2023_B").mkdir()
    (output_dir / "TST_2023_B/indicators.csv").write_text("estimate\n0.1\n0.2\n0.3\n")
    control_path.write_text(make_csv_text([survey(name) for name in "ABC"]))

    mtimes_before = snapshot_mtimes(output_dir)
    cli_args = ["outputs", "-c", str(control_path), "-o", str(output_dir)]
    assert cli.main(cli_args) == 0
    _, *rows = (line.split("\t") for line in capsys.readouterr().out.splitlines())
    latest_path = current_files["indicators.csv"].removeprefix(f"{output_dir}/")
    assert [row for row in rows if row[2:] != ["not_found", "", ""]] == [
        ["TST_2023_A", "indicators", "found", latest_path, "2"],
        ["TST_2023_B", "indicators", "found", "TST_2023_B/indicators.csv", "3"],
    ]
    assert len(rows) == 15 and snapshot_mtimes(output_dir) == mtimes_before
    assert cli.main([*cli_args, "--countries", "ZZZ"]) == 1

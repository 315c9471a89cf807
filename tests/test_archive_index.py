"""Tests for the archive index of file validation results. All corrupt files are synthetic."""

import hashlib
import os

import pytest

from rollbook import cli, task_storage
from rollbook.filesystem import FileSystem
from rollbook.plans import archive_index
from rollbook.plans.archive_index import DECLARED_SCHEMA, ArchiveIndex
from rollbook.queries import files as jobs
from rollbook.queries import runs
from rollbook.sources import stored_files
from rollbook.sources.listing import list_files
from tests.builders import (
    make_control_files_df,
    make_csv_text,
    make_files_df,
    inject_checksum_failure,
    make_parquet_bytes,
    make_stata_bytes,
    survey,
    corrupt_parquet_column,
)
from tests.comparison import collect_sorted_rows
from tests.probes import count_max_stage_tasks


def corrupt_preserving_metadata(path):
    """Corrupt a file, preserving its size and mtime so that only a read can detect the change."""
    original_stat = path.stat()
    path.write_bytes(b"\xff" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_all_jobs_treat_file_with_any_corrupt_column_as_unreadable(spark, tmp_path):
    columns = {"wgt": 1.0, "age": 8, "sex": 1, "attend": 1, "remark": "r"}
    valid_bytes = make_parquet_bytes(
        {name: [value] * 10 for name, value in columns.items()}
    )
    contents = [
        valid_bytes,
        *(corrupt_parquet_column(valid_bytes, i) for i in range(len(columns))),
    ]
    files_df = make_files_df(
        spark, *({"content": content, "file_format": "parquet"} for content in contents)
    )
    surveys = [
        survey(str(n), file_path=f"{n}.dat", file_format="parquet") for n in range(1, 7)
    ]
    files_df.write.parquet(f"{tmp_path}/survey_files.parquet")
    make_control_files_df(spark, make_csv_text(surveys)).write.parquet(
        f"{tmp_path}/control_files.parquet"
    )

    def collect_distinct(job, *columns):
        return set(collect_sorted_rows(job(spark, str(tmp_path)), *columns))

    unreadable = {(file_id, "unreadable") for file_id in range(2, 7)}
    assert collect_distinct(jobs.load_survey_files, "file_id", "status") == {
        (1, "loaded"),
        *unreadable,
    }
    statuses = collect_distinct(runs.submission_status, "row_no", "status")
    assert {(row_no - 1, status) for row_no, status in statuses} == {
        (1, "done"),
        *unreadable,
    }
    for job in (jobs.survey_codebook, jobs.search_variables, jobs.scan_parquet_files):
        assert collect_distinct(job, "file_id") == {(1,)}
    for job in (runs.run_submissions, runs.code_mapping_review):
        assert collect_distinct(job, "survey_id") == {("TST_2023_1",)}


def test_second_search_does_not_reread_source_files(spark, tmp_path):
    make_files_df(spark, {"content": b"age,sex\n"}).write.parquet(
        f"{tmp_path}/survey_files.parquet"
    )

    def search(pattern):
        matches_df = jobs.search_variables(
            spark, str(tmp_path), pattern, f"{tmp_path}/manifest"
        )
        return collect_sorted_rows(matches_df, "variable")

    assert search("^a") == [("age",)]
    for part_file in tmp_path.glob("survey_files.parquet/part-*"):
        corrupt_preserving_metadata(part_file)
    assert search("x$") == [("sex",)]


def test_refresh_reads_only_new_and_modified_files(spark, tmp_path, monkeypatch):
    for module in (archive_index, stored_files):
        monkeypatch.setattr(module, "FILES_PER_JOB", 5)
    monkeypatch.setattr(stored_files, "MAX_CELL_BYTES", 300)
    stata_bytes = make_stata_bytes(
        {"q7": [1, 2]}, variable_labels={"q7": "ÉCOLE"}, version=118
    )
    (tmp_path / "sent [é] 5%").mkdir()
    initial_files = {
        "sent [é] 5%/kept.DTA": stata_bytes,
        "touched.csv": b"grade\n1\n",
        "broken.csv": b"age\n1\n",
        "mended.parquet": b"PAR1",
        "gone.csv": b"school\n",
        "empty.csv": b"",
        "book.xlsx": b"cells",
    }
    for name, content in initial_files.items():
        (tmp_path / name).write_bytes(content)
    index = ArchiveIndex(spark, f"{tmp_path}/index")
    assert (
        collect_sorted_rows(index.refresh(str(tmp_path)), "change") == [("added",)] * 7
    )
    assert index.search(jobs.SCHOOLING_PATTERN).count() == 4

    corrupt_preserving_metadata(tmp_path / "sent [é] 5%/kept.DTA")
    os.utime(tmp_path / "touched.csv", (0, 0))
    (tmp_path / "broken.csv").write_bytes(b'age\n1\n"')
    (tmp_path / "mended.parquet").write_bytes(
        make_parquet_bytes({"HH_Age": [7], "Grade": [1]})
    )
    (tmp_path / "gone.csv").unlink()
    (tmp_path / "new.csv").write_bytes(b"sex\n")
    index.refresh(str(tmp_path))
    report_df = index.report(jobs.SCHOOLING_PATTERN)
    assert collect_sorted_rows(
        report_df, "name", "change", "status", "n_rows", "matches"
    ) == [
        ("book.xlsx", "unchanged", "unsupported", None, []),
        ("broken.csv", "replaced", "unreadable", None, []),
        ("empty.csv", "unchanged", "unreadable", None, []),
        ("gone.csv", "removed", "missing", None, []),
        ("mended.parquet", "replaced", "loaded", 1, ["grade", "hh_age"]),
        ("new.csv", "added", "loaded", 0, []),
        ("sent [é] 5%/kept.DTA", "unchanged", "loaded", 2, ["q7"]),
        ("touched.csv", "unchanged", "loaded", 1, ["grade"]),
    ]
    for row in report_df.where("change = 'unchanged'").collect():
        content = initial_files[row.name]
        assert (row.n_bytes, row.sha256) == (
            len(content),
            hashlib.sha256(content).hexdigest(),
        )
        assert (row.reason is None) == (row.status == "loaded")


def test_refresh_rescans_files_after_storage_error_or_declaration_change(
    spark, tmp_path
):
    source_dir = tmp_path / "files"
    source_dir.mkdir()
    for name in ("a", "b"):
        (source_dir / name).write_bytes("âge\n1\n".encode("latin1"))
    checksum_file = inject_checksum_failure(source_dir / "a")
    index = ArchiveIndex(spark, f"{tmp_path}/index")

    def refresh_index(encoding):
        rows = [
            ("a", 1, "csv", "latin1"),
            ("b", 2, ".CSV", encoding),
            ("c", 3, "csv", None),
        ]
        files_df = index.refresh(
            str(source_dir), spark.createDataFrame(rows, DECLARED_SCHEMA)
        )
        return [
            row[1:]
            for row in collect_sorted_rows(files_df, "file_id", "change", "status")
        ]

    absent = ("absent", "missing")
    assert refresh_index(None) == [
        ("added", "storage_error"),
        ("added", "unreadable"),
        absent,
    ]
    checksum_file.unlink()
    assert refresh_index("cp1252") == [
        ("added", "loaded"),
        ("unchanged", "loaded"),
        absent,
    ]
    with pytest.raises(FileNotFoundError):
        index.refresh(f"{tmp_path}/mistyped")


def test_cli_indexes_and_searches_files(spark, tmp_path, capsys):
    index_option = f"--index={tmp_path}/index"
    assert cli.main(["search", "age", index_option]) == 1
    assert cli.main(["index", str(tmp_path), index_option]) == 0
    (tmp_path / "a.csv").write_text("Age,sex\n")
    assert (
        cli.main(["index", str(tmp_path), index_option])
        == cli.main(["search", "age", index_option])
        == 0
    )
    stdout_lines = capsys.readouterr().out.splitlines()
    assert stdout_lines[-3::2] == ["a.csv\tadded\tloaded\t0\t", "a.csv\tage\t"]


def test_refresh_avoids_per_file_tasks_and_listing_calls(spark, tmp_path, monkeypatch):
    n_files = 30 * spark.sparkContext.defaultParallelism
    for i in range(n_files):
        (tmp_path / f"{i}.csv").write_text("age\n1\n")
    monkeypatch.setattr(FileSystem, "walk", lambda *_: pytest.fail("listed one by one"))
    index = ArchiveIndex(spark, f"{tmp_path}/index")
    original_conf = spark.conf.getAll
    assert (
        count_max_stage_tasks(spark, lambda: index.refresh(str(tmp_path))) < n_files / 3
    )
    assert (
        collect_sorted_rows(index.files(), "status", "n_rows")
        == [("loaded", 1)] * n_files
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("tasks_reach_the_store", [True, False])
def test_distributed_listing_matches_hadoop_listing(
    spark, tmp_path, monkeypatch, tasks_reach_the_store
):
    def raise_credentials_error(uri):
        raise OSError(f"no credentials for {uri}")

    source_dir = tmp_path / "sent é 5%"
    special_chars = "!\"#$%20&'()*+,-.;<=>?@[\\]^_`{|}~"
    for name in (
        special_chars,
        "é\N{NO-BREAK SPACE}漢 x",
        "a/b/c",
        "a/empty",
        "_x/y",
        "a/.z",
        "a/_z",
    ):
        (source_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / name).write_text("" if "empty" in name else "age\n")
    expected = sorted(FileSystem(spark, str(source_dir)).walk(str(source_dir)))
    if tasks_reach_the_store:
        monkeypatch.delattr(FileSystem, "walk")
    else:
        monkeypatch.setattr(task_storage, "resolve", raise_credentials_error)
    assert (
        sorted(list_files(spark, str(source_dir), 3).collect()) == expected
        and len(expected) == 4
    )

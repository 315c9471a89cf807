"""Tests for batch ingestion of surveys from storage. All corrupt files here are synthetic."""

import gzip
import io
import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook import task_storage
from rollbook.filesystem import FileSystem
from rollbook.plans.file_intake import SurveyFileSource
from rollbook.plans.survey_run import run
from rollbook.session import overridden
from rollbook.sinks.output_folder import OutputFolder
from rollbook.sources import archive, stored_files
from rollbook.sources.files import load_survey
from rollbook.sources.history import read_history
from rollbook.workspace import get_shared_folder
from tests.builders import (
    make_catalog,
    make_csv_text,
    inject_checksum_failure,
    make_parquet_bytes,
    make_stata_bytes,
    survey,
    corrupt_parquet_column,
)
from tests.comparison import collect_sorted_rows
from tests.probes import count_jobs

CHILD_DATA = {
    "wgt": [1.5] * 400,
    "age": [8] * 400,
    "sex": [1, 2] * 200,
    "attend": [0, 1, 1, 1] * 100,
    "remark": [f"r{i}" for i in range(400)],
}
CSV_BYTES = make_csv_text(
    [dict(zip(CHILD_DATA, row)) for row in zip(*CHILD_DATA.values())]
).encode()
CONTENT_BY_FORMAT = {
    "csv": CSV_BYTES,
    "dta": make_stata_bytes(CHILD_DATA),
    "parquet": make_parquet_bytes(CHILD_DATA),
}


def make_catalog_with_files(spark, folder, files):
    """Write the files and return a catalog with one survey per person file or folder of part files."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    paths = {name.partition("/")[0] for name in files if "hhold" not in name}
    rows = (
        survey(path, file_path=path, file_format=path.split(".")[1]) for path in paths
    )
    return make_catalog(
        spark, *(row | {"wealth_quintile_var": "wealth_q"} for row in rows)
    )


@pytest.mark.parametrize("remark, n_tasks", [('"a, ""b"""', 10), ('"a\nb"', 1)])
def test_csv_is_split_into_partitions_unless_multiline(
    spark, tmp_path, remark, n_tasks
):
    path = tmp_path / "persons.csv"
    path.write_text("n,remark\n" + "".join(f"{n},{remark}\n" for n in range(5000)))
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 10 + 1)
    }
    with overridden(spark, partition_conf):
        records_df = load_survey(spark, str(path), "csv")
        rows = records_df.selectExpr(
            "int(n)", "remark", "spark_partition_id()"
        ).collect()
    numbers, remarks, partition_ids = zip(*rows)
    assert sorted(numbers) == list(range(5000))
    assert (set(remarks), len(set(partition_ids))) == (
        {remark[1:-1].replace('""', '"')},
        n_tasks,
    )


def test_corrupt_file_produces_no_estimates_and_fails_only_its_survey(spark, tmp_path):
    valid_files = {
        f"sound.{fmt}": content for fmt, content in CONTENT_BY_FORMAT.items()
    }
    valid_files |= {"lines.csv": CSV_BYTES.replace(b",r99\r", b',"r\n99"\r')}
    valid_files |= {
        "packed.csv.gz": gzip.compress(CSV_BYTES),
        "parts.csv/0": b"",
        "parts.csv/1": CSV_BYTES,
    }
    failure_cases = {
        "quote.csv": (CSV_BYTES.replace(b",r99\r", b',"r99\r'), "inside a quoted cell"),
        "bytes.csv": (CSV_BYTES[:3000] + b"\xff\xfe" * 1500, "not utf-8"),
        "comma.csv": (CSV_BYTES + b"1,8,1,1,r,\n", "more cells than the header"),
        "twice.csv": (CSV_BYTES.replace(b"remark", b" AGE"), "more than one column"),
        "empty.csv": (b"", "no CSV header"),
        "empty.dta": (b"", "empty"),
        "cut.parquet": (CONTENT_BY_FORMAT["parquet"][:-20], "magic bytes"),
        "weight.parquet": (
            corrupt_parquet_column(CONTENT_BY_FORMAT["parquet"], 0),
            "thrift",
        ),
        "remark.parquet": (
            corrupt_parquet_column(CONTENT_BY_FORMAT["parquet"], 4),
            "thrift",
        ),
        "parts.parquet/1": (CONTENT_BY_FORMAT["parquet"][:-20], "1: "),
        "ghs-person.csv": (CSV_BYTES, "household file: "),
    }
    related_files = {
        "parts.parquet/0": CONTENT_BY_FORMAT["parquet"],
        "ghs-hhold.csv": b'uqnr\n"1\n',
    }
    failing_files = {name: content for name, (content, _) in failure_cases.items()}
    catalog = make_catalog_with_files(
        spark, tmp_path, valid_files | related_files | failing_files
    )

    report = run(
        spark, catalog, f"{tmp_path}/out", source=SurveyFileSource(str(tmp_path))
    ).collect()
    results = {row.survey_id.removeprefix("TST_2023_"): row for row in report}
    for name, (_, reason) in failure_cases.items():
        result = results.pop(name.partition("/")[0])
        assert (result.status, result.n_persons) == (
            "unreadable",
            0,
        ) and reason in result.reason
    assert [(row.status, row.n_persons) for row in results.values()] == [
        ("done", 400)
    ] * 6
    totals_df = (
        OutputFolder(spark, f"{tmp_path}/out").estimates().where("group_name = 'total'")
    )
    assert (
        collect_sorted_rows(totals_df, "estimate", "n_unweighted") == [(0.25, 400)] * 6
    )


def test_job_count_does_not_scale_with_survey_count(spark, tmp_path):
    def count_ingestion_jobs(n_surveys):
        files = {
            f"{n}.{fmt}": CONTENT_BY_FORMAT[fmt]
            for n in range(n_surveys)
            for fmt in CONTENT_BY_FORMAT
        }
        for n in range(n_surveys):
            files[f"ghs{n}-person.csv"] = CSV_BYTES.replace(b"remark", b"uqnr")
            files[f"ghs{n}-hhold.csv"] = b"uqnr,hwl_assets_tv\nr0,1\nr1,2\n"
        catalog = make_catalog_with_files(spark, tmp_path / str(n_surveys), files)

        def ingest_surveys():
            persons_df = (
                SurveyFileSource(f"{tmp_path}/{n_surveys}")
                .intake(catalog, ["wealth"])
                .persons
            )
            counts = persons_df.selectExpr("count(*)", "count(wealth)").first()
            assert counts == (1600 * n_surveys, 2 * n_surveys)

        return count_jobs(spark, ingest_surveys)

    # Four scans validate files and four read them. Each adds a file listing job above 32 paths.
    assert count_ingestion_jobs(40) <= count_ingestion_jobs(4) + 8


def test_surveys_with_same_schema_use_their_own_column_mappings(spark, tmp_path):
    (tmp_path / "a.csv").write_text("wgt,age,sex,attend,head_age\n1,8,1,1,40\n")
    (tmp_path / "b/urbrur=1").mkdir(parents=True)
    (tmp_path / "b/urbrur=1/0.csv").write_text("wgt,age,sex,attend\n1,9,1,1\n")
    (tmp_path / "b/urbrur=1/1.csv").write_text("attend,sex,age,wgt\n1,1,10,1\n")
    surveys = (
        survey("A"),
        survey("Heads", age_var="Head_Age"),
        survey("B", file_path="b"),
    )
    intake = SurveyFileSource(str(tmp_path)).intake(
        make_catalog(spark, *surveys), ["age", "urban"]
    )
    assert collect_sorted_rows(intake.persons) == [
        ("TST_2023_A", 8, None),
        ("TST_2023_B", 10, 1),
        ("TST_2023_B", 9, 1),
        ("TST_2023_Heads", 40, None),
    ]


def test_storage_errors_are_not_reported_as_corrupt_files(spark, tmp_path):
    files = {
        f"{name}.{fmt}": CONTENT_BY_FORMAT[fmt]
        for name in ("held", "free")
        for fmt in CONTENT_BY_FORMAT
    }
    catalog = make_catalog_with_files(spark, tmp_path, files)
    for fmt in CONTENT_BY_FORMAT:
        inject_checksum_failure(tmp_path / f"held.{fmt}")
    report_df = (
        SurveyFileSource(str(tmp_path))
        .intake(catalog, ["age"])
        .report.orderBy("survey_id")
    )
    assert [row.status for row in report_df.collect()] == ["done"] * 3 + [
        "storage_error"
    ] * 3
    with pytest.raises(OSError, match="cannot reach"):
        load_survey(spark, "unheard://store/persons.dta", "dta")


def test_large_file_falls_back_to_hadoop_when_tasks_cannot_open_it(
    spark, tmp_path, monkeypatch
):
    def raise_unsupported_filesystem(uri):
        raise pa.ArrowInvalid(f"Unrecognized filesystem type in URI: {uri}")

    monkeypatch.setattr(stored_files, "MAX_CELL_BYTES", 1000)
    monkeypatch.setattr(task_storage, "resolve", raise_unsupported_filesystem)
    path = tmp_path / "persons.dta"
    path.write_bytes(CONTENT_BY_FORMAT["dta"])
    decoded_df = archive.decode_files(
        stored_files.read_as_archive(spark, str(path), "dta")
    )
    assert collect_sorted_rows(decoded_df, "status") == [("storage_error",)]
    assert load_survey(spark, str(path), "dta").count() == 400


def test_failed_requests_are_retried(monkeypatch):
    failures = iter([True, True, False, True, False, True, True, True])

    def simulate_flaky_request(response):
        if next(failures):
            raise OSError("connection reset")
        return response

    mock_file = SimpleNamespace(
        size=lambda: simulate_flaky_request(3),
        read_at=lambda *_: simulate_flaky_request(b"abc"),
    )
    mock_fs = SimpleNamespace(open_input_file=lambda _: mock_file)
    monkeypatch.setattr(task_storage, "resolve", lambda uri: (mock_fs, uri))
    monkeypatch.setattr(task_storage, "_SECONDS_BEFORE_ATTEMPT", (0, 0, 0))
    assert task_storage.open_file("s3a://surveys/a").read() == b"abc"
    with pytest.raises(task_storage.StorageError, match="connection reset"):
        task_storage.open_file("s3a://surveys/a")


def list_scratch_files(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("part-*.parquet"))


def test_stata_records_are_read_without_an_intermediate_copy(spark, tmp_path):
    content = make_stata_bytes(
        {"n": [1.5, None, 3.0], "t": ["a#b", "", "é"]}, version=118
    )
    # Stata leaves uninitialized bytes after a string's null terminator.
    (tmp_path / "persons.dta").write_bytes(content.replace(b"a#b", b"a\0\xff"))
    files_before = list_scratch_files(spark)
    records = load_survey(spark, f"{tmp_path}/persons.dta", "dta").collect()
    assert records == [(1.5, "a"), (None, None), (3.0, "é")]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in list_scratch_files(spark) - files_before
        )
        == 1
    )


def test_history_is_staged_in_flat_columns_for_column_pruning(spark, tmp_path):
    (tmp_path / "TST_a_indicators.csv").write_text(
        "level,remark,estimate\nprimary,r,0.5\n"
    )
    (tmp_path / "TST_b_indicators.csv").write_text("estimate,level\n0.25\n")
    files_before = list_scratch_files(spark)
    history_df = read_history(spark, str(tmp_path))
    assert collect_sorted_rows(history_df, "level", "estimate", "run_id") == [
        ("", 0.25, None),
        ("primary", 0.5, None),
    ]
    types = {
        dtype
        for path in list_scratch_files(spark) - files_before
        for dtype in pq.read_schema(path).types
    }
    assert types == {pa.string(), pa.int64()}

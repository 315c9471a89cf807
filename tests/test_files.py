"""Tests for reading survey files from the archive table and from storage."""

import codecs
import gzip
import io
import re
import sys

import pandas as pd
import pyarrow as pa
import pytest

from rollbook.plans.landing import land_files
from rollbook.queries import files as jobs
from rollbook.session import overridden
from rollbook.sources import archive
from rollbook.sources.files import load_survey
from rollbook.sources.history import read_history
from rollbook.sources.stored_files import read_as_archive
from tests import brute_force
from tests.builders import (
    make_files_df,
    make_parquet_bytes,
    make_stata_bytes,
    read_table_rows,
    corrupt_parquet_column,
)
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.probes import get_bytes_read


@pytest.fixture(scope="module")
def stored(data_dir):
    files = read_table_rows(data_dir, "survey_files")
    return [(file, *brute_force.parse_survey_file(file)) for file in files]


def expected_cells(parsed_files, target_format, variables=None):
    return [
        (file["file_id"], row_no, name, value)
        for file, file_format, _, columns in parsed_files
        if file_format == target_format
        for name, cells in (columns or {}).items()
        if variables is None or name in variables
        for row_no, value in enumerate(cells, start=1)
    ]


def split_values_by_type(cells):
    for *key, value in cells:
        is_number = value is not None and not isinstance(value, str)
        yield (*key, float(value), None) if is_number else (*key, None, value)


def read_first_column(decoded):
    return [cell for _, (cells,) in decoded.chunks([0]) for cell in cells.to_pylist()]


def expected_codebook(parsed_files):
    for file, file_format, _, columns in parsed_files:
        variable_labels, value_labels = {}, {}
        if columns and file_format == "dta":
            with pd.read_stata(io.BytesIO(file["content"]), iterator=True) as reader:
                variable_labels = {
                    name.lower(): label
                    for name, label in reader.variable_labels().items()
                }
                value_labels = {
                    name.lower(): mapping
                    for name, mapping in reader.value_labels().items()
                }
        for position, (name, cells) in enumerate((columns or {}).items(), start=1):
            formatted_labels = [
                f"{code}={label}"
                for code, label in sorted(value_labels.get(name, {}).items())
            ]
            yield file["file_id"], position, name, variable_labels.get(
                name
            ) or None, formatted_labels, len(cells)


def test_ingestion_matches_brute_force(spark, data_dir, stored, tmp_path):
    def summarize_table(columns):
        return (len(next(iter(columns.values()))), len(columns), list(columns))

    expected = [
        (
            file["file_id"],
            file_format,
            status,
            *(summarize_table(columns) if columns else (None,) * 3),
        )
        for file, file_format, status, columns in stored
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.load_survey_files(spark, data_dir, f"{tmp_path}/out")),
        expected,
    )
    counts_df = (
        spark.read.parquet(f"{tmp_path}/out/table=records").groupBy("file_id").count()
    )
    assert_same_rows(
        collect_sorted_rows(counts_df), ((row[0], row[3]) for row in expected if row[3])
    )
    quarantined_df = spark.read.parquet(f"{tmp_path}/out/table=quarantine").dropna(
        subset="reason"
    )
    assert_same_rows(
        collect_sorted_rows(quarantined_df, "file_id"),
        ((row[0],) for row in expected if row[2] != "loaded"),
    )


def test_cells_match_brute_force(spark, data_dir, stored):
    assert_same_rows(
        collect_sorted_rows(jobs.scan_csv_files(spark, data_dir)),
        expected_cells(stored, "csv"),
    )
    assert_same_rows(
        collect_sorted_rows(jobs.scan_parquet_files(spark, data_dir)),
        split_values_by_type(expected_cells(stored, "parquet", jobs.CORE_VARIABLES)),
    )
    assert_same_rows(
        collect_sorted_rows(jobs.ingest_stata_files(spark, data_dir)),
        split_values_by_type(expected_cells(stored, "dta")),
    )


def test_codebook_and_search_match_brute_force(spark, data_dir, stored):
    entries = list(expected_codebook(stored))
    assert_same_rows(
        collect_sorted_rows(jobs.survey_codebook(spark, data_dir)), entries
    )
    match_types = {
        (True, True): "both",
        (True, False): "variable",
        (False, True): "label",
    }
    pattern = re.compile(jobs.SCHOOLING_PATTERN, re.IGNORECASE)
    matches = [
        (file_id, name, label, match_type)
        for file_id, _, name, label, _, _ in entries
        if (
            match_type := match_types.get(
                (bool(pattern.search(name)), bool(pattern.search(label or "")))
            )
        )
    ]
    assert_same_rows(
        collect_sorted_rows(jobs.search_variables(spark, data_dir)), matches
    )
    assert jobs.search_variables(spark, data_dir, None).count() == len(entries)


def test_invalid_files_are_quarantined_and_load_no_records(spark, tmp_path):
    # Synthetic files, deliberately corrupted for this test.
    label_options = {"value_labels": {"sex": {1: "Man", 2: "Woman"}}}
    stata_v114 = make_stata_bytes({"sex": [1, 2]}, version=114, **label_options)
    stata_v118 = make_stata_bytes({"sex": [1, 2]}, version=118, **label_options)
    cases = [
        ("missing", {"content": None, "file_format": "xlsx"}),
        ("unsupported", {"content": b"a\n1\n", "file_format": None}),
        ("unsupported", {"content": b"", "file_format": "sav"}),
        ("unreadable", {"content": b""}),
        ("unreadable", {"content": b"\r\n\n"}),
        ("unreadable", {"content": b"a,b\n1,2\n1,2,\n"}),
        ("unreadable", {"content": b'a,b\n1,"cut sho'}),
        ("unreadable", {"content": b"Age, age\n1,2\n"}),
        ("unreadable", {"content": b"a\n\xe9\n"}),
        ("unreadable", {"content": b"a\n\x81\n", "text_encoding": "cp1252"}),
        ("unreadable", {"content": b"a\n1\n", "text_encoding": "utf-16"}),
        ("unreadable", {"content": stata_v114[:-3], "file_format": "dta"}),
        ("unreadable", {"content": stata_v118[:-3], "file_format": "dta"}),
        ("unreadable", {"content": b"a\n1\n", "file_format": "dta"}),
        (
            "unreadable",
            {"content": make_parquet_bytes({"a": [1]})[:-9], "file_format": "parquet"},
        ),
        (
            "loaded",
            {"content": b"a,b\n", "file_format": ".CSV", "text_encoding": " Latin1 "},
        ),
        (
            "loaded",
            {
                "content": make_stata_bytes({"a": pd.Series(dtype=float)}),
                "file_format": "dta",
            },
        ),
        (
            "loaded",
            {"content": make_parquet_bytes({"a": []}), "file_format": "parquet"},
        ),
    ]
    landed = land_files(
        make_files_df(spark, *(file for _, file in cases)), f"{tmp_path}/landed"
    )
    manifest_rows = archive.build_manifest(landed).orderBy("file_id").collect()
    assert [row.status for row in manifest_rows] == [status for status, _ in cases]
    assert archive.get_loaded_records(landed).isEmpty()
    assert (
        archive.get_quarantined_files(landed).dropna(subset="reason").count()
        == len(cases) - 3
    )


def test_csv_cells_preserve_raw_text(spark):
    content = (
        codecs.BOM_UTF8
        + b' A ,b\r\n\r\n"x ""y""\r\nz",C:\\\r\n NA\t, 007 \r\nshort\r\n'
    )
    cells_df = archive.explode_cells(
        archive.decode_files(make_files_df(spark, {"content": content}))
    )
    assert collect_sorted_rows(cells_df, "row_no", "variable", "text_value") == [
        (1, "a", 'x "y"\r\nz'),
        (1, "b", "C:\\"),
        (2, "a", None),
        (2, "b", " 007 "),
        (3, "a", "short"),
        (3, "b", None),
    ]


def test_row_numbers_are_sequential_across_batches(spark):
    n = 300_000
    content = ("a,b\n" + "".join(f"{i},x\n" for i in range(1, n + 1))).encode()
    records_df = archive.get_loaded_records(
        archive.decode_files(make_files_df(spark, {"content": content}))
    )
    assert records_df.where("bigint(texts['a']) = row_no").count() == n


def test_parquet_types_are_converted_to_numbers_or_strings(spark):
    columns = {
        "Small": pa.array([3], "int8"),
        "nan": [float("nan")],
        "coded": pa.array(["NA"]).dictionary_encode(),
        "nested": [[1, 2]],
        "unwanted": [1],
    }
    files_df = make_files_df(
        spark, {"content": make_parquet_bytes(columns), "file_format": "parquet"}
    )
    cells_df = archive.explode_cells(
        archive.decode_files(files_df, ["Small", "nan", "coded", "nested"])
    )
    assert collect_sorted_rows(cells_df, "variable", "number_value", "text_value") == [
        ("coded", None, "NA"),
        ("nan", None, None),
        ("nested", None, "[1, 2]"),
        ("small", 3.0, None),
    ]


def test_unselected_columns_are_validated_but_not_loaded(spark):
    parquet_bytes = make_parquet_bytes({"age": [7], "other": ["text"]})
    stata_bytes = make_stata_bytes(
        {"age": [7], "remark": ["text"]}, version=118, convert_strl=["remark"]
    )
    # The second column of the last two files is deliberately corrupted for this test.
    files_df = make_files_df(
        spark,
        {"content": parquet_bytes, "file_format": "parquet"},
        {"content": corrupt_parquet_column(parquet_bytes, 1), "file_format": "parquet"},
        {"content": stata_bytes.replace(b"GSO\x02", b"GSO\x09"), "file_format": "dta"},
    )
    cells_df = archive.explode_cells(archive.decode_files(files_df, ["age"]))
    assert collect_sorted_rows(cells_df) == [(1, 1, "age", 7, None)]
    for columns in (None, ["age"], ()):
        manifest_df = archive.build_manifest(archive.decode_files(files_df, columns))
        assert collect_sorted_rows(manifest_df, "status") == [
            ("loaded",),
            ("unreadable",),
            ("unreadable",),
        ]


def test_large_integers_load_without_precision_loss(spark):
    ids = [10**17 + 1, 10**17 + 2]
    files_df = make_files_df(
        spark, {"content": make_parquet_bytes({"id": ids}), "file_format": "parquet"}
    )
    decoded_df = archive.decode_files(files_df)
    assert collect_sorted_rows(archive.get_loaded_records(decoded_df), "texts.id") == [
        (str(value),) for value in ids
    ]
    assert (
        collect_sorted_rows(
            archive.explode_cells(decoded_df), "number_value", "text_value"
        )
        == [(1e17, None)] * 2
    )


def test_files_mislabelled_as_spss_are_quarantined(spark, data_dir, stored):
    error_message = "the file is not an SPSS system file"
    expected = [
        (file["file_id"], None, error_message)
        for file, file_format, _, _ in stored
        if file_format == "sav"
    ]
    result_df = jobs.ingest_spss_files(spark, data_dir)
    assert_same_rows(
        collect_sorted_rows(result_df, "file_id", "row_no", "problem"), expected
    )


def test_loaded_codes_are_mapped_to_labels(spark, tmp_path):
    label_options = {
        "variable_labels": {"Sex": "Sex"},
        "value_labels": {"Sex": {1: "Man", -1: "a=b"}},
    }
    content = make_stata_bytes({"Sex": [1, -1, 9]}, **label_options)
    files_df = make_files_df(spark, {"content": content, "file_format": "dta"})
    landed = land_files(files_df, f"{tmp_path}/landed")
    assert collect_sorted_rows(
        archive.explode_labelled_cells(landed).drop("file_id", "text_value")
    ) == [
        (1, "sex", 1.0, "Sex", "Man"),
        (2, "sex", -1.0, "Sex", "a=b"),
        (3, "sex", 9.0, "Sex", None),
    ]


@pytest.mark.parametrize("file_format", ["csv", ".DTA", "parquet"])
def test_load_survey_reads_csv_stata_and_parquet(spark, tmp_path, file_format):
    columns = {"Age": [7.0, None], "Group": ["Ré", "b"]}
    content_by_format = {
        "csv": "\N{BYTE ORDER MARK}Age, Group\n7,Ré\nNA,b\n".encode(),
        ".DTA": make_stata_bytes(columns),
        "parquet": make_parquet_bytes(columns),
    }
    path = tmp_path / "persons {1}"
    path.write_bytes(content_by_format[file_format])
    survey_df = load_survey(spark, str(path), file_format)
    assert collect_sorted_rows(survey_df.selectExpr("group", "int(age)")) == [
        ("Ré", 7),
        ("b", None),
    ]
    assert load_survey(spark, str(path), file_format, ["Age"]).columns == ["age"]


def test_load_survey_raises_descriptive_errors(spark, tmp_path):
    path = tmp_path / "persons.csv"
    with pytest.raises(FileNotFoundError):
        load_survey(spark, str(path), "csv")
    path.write_bytes("né\nl’aîné\n".encode("cp1252"))
    assert (
        load_survey(spark, str(path), "csv", encoding="cp1252").first()["né"]
        == "l’aîné"
    )
    with pytest.raises(ValueError, match="not one of"):
        load_survey(spark, str(path), "xlsx")
    path.write_text("Age,age\n1,2\n")
    with pytest.raises(ValueError, match="more than one column"):
        load_survey(spark, str(path), "csv")


def test_history_files_are_unioned_by_column_name(spark, tmp_path):
    (tmp_path / "AAA_2019_indicators.csv").write_text(
        'country_iso3,group,group_value,estimate,n_unweighted\nAAA,sex," a,""b""\nc",0.5,30.0\n'
    )
    (tmp_path / "BBB_x_y_indicators.csv").mkdir()
    (tmp_path / "BBB_x_y_indicators.csv/part-0.csv").write_text(
        "estimate,group_value,group_name,country_iso3\r\nNaN,NA,total,BBB\r\n",
        newline="",
    )
    (tmp_path / "AAA_empty_indicators.csv").write_text("")
    (tmp_path / "notes.csv").write_text("country_iso3\nZZZ\n")
    columns = ("country_iso3", "group_name", "group_value", "estimate", "n_unweighted")
    assert collect_sorted_rows(read_history(spark, str(tmp_path)), *columns) == [
        ("AAA", "sex", ' a,"b"\nc', 0.5, 30),
        ("BBB", "total", "NA", None, None),
    ]
    assert collect_sorted_rows(
        read_history(spark, str(tmp_path), "bbb"), "country_iso3"
    ) == [("BBB",)]
    assert read_history(spark, str(tmp_path), "CCC").isEmpty()
    assert read_history(spark, str(tmp_path / "absent")).isEmpty()


def test_history_header_detection_handles_splits_compression_and_special_filenames(
    spark, tmp_path
):
    large_csv = "country_iso3,survey_year\n" + "AAA,2001\n" * 500
    (tmp_path / "AAA_50% [a+b] é_indicators.csv").write_text(large_csv)
    parts_dir = tmp_path / "BBB_2002_indicators.csv"
    parts_dir.mkdir()
    (parts_dir / "part-0.csv.gz").write_bytes(
        gzip.compress(b"survey_year,country_iso3\n2002,BBB\n")
    )
    with overridden(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        actual = collect_sorted_rows(
            read_history(spark, str(tmp_path)), "country_iso3", "survey_year"
        )
    assert actual == [("AAA", 2001)] * 500 + [("BBB", 2002)]


def test_history_files_are_read_once_regardless_of_schema(spark, tmp_path):
    csv_by_country = {
        "AAA": "country_iso3,survey_year\n",
        "BBB": "\N{BYTE ORDER MARK}survey_year,level\n",
    }
    csv_by_country["AAA"] += f"{'A' * 2000},2001\n" * 1000
    csv_by_country["BBB"] += f"2002,{'B' * 2000}\n" * 1000
    for country, text in csv_by_country.items():
        (tmp_path / f"{country}_x_indicators.csv").write_text(text)
    bytes_before = get_bytes_read(spark)
    year_counts_df = read_history(spark, str(tmp_path)).groupBy("survey_year").count()
    assert (
        collect_sorted_rows(year_counts_df)
        == collect_sorted_rows(year_counts_df)
        == [(2001, 1000), (2002, 1000)]
    )
    assert (
        1
        <= (get_bytes_read(spark) - bytes_before)
        / sum(map(len, csv_by_country.values()))
        < 1.2
    )


def test_history_columns_are_resolved_in_wide_files(spark, tmp_path):
    extra_columns = ",".join(f"x{i}" for i in range(300))
    (tmp_path / "AAA_x_indicators.csv").write_text(
        f"{extra_columns},estimate\n{extra_columns},0.5\n"
    )
    assert collect_sorted_rows(
        read_history(spark, str(tmp_path)), "estimate", "level"
    ) == [(0.5, None)]

"""Tests for layouts, report tables, comparisons and notes, using hand-computed result sets."""

import re
from datetime import date
from itertools import compress

import pytest

from rollbook.operators import comparisons, documentation, layouts, reports
from rollbook.operators.wide_records import to_wide_layout
from rollbook.plans import exports, republish
from rollbook.vocabulary import LITERACY_BANDS, SCHOOL_LEVELS
from tests.builders import (
    SURVEY_ID,
    make_archive_df,
    make_catalog,
    cell,
    read_csv,
    survey,
)
from tests.comparison import collect_sorted_rows

DAY = date(2024, 5, 6)


def read_written_records(folder):
    tables = [read_csv(path) for path in folder.glob("part-*.csv")]
    assert all(table[0] == tables[0][0] for table in tables)
    return tables[0][0], [
        dict(zip(table[0], row)) for table in tables for row in table[1:]
    ]


@pytest.fixture
def stored(spark):
    return make_archive_df(
        spark,
        cell(0.0742, n_unweighted=5662),
        cell(0.0742, n_unweighted=5662),
        cell(float("nan"), indicator="literacy", level="youth_15_24"),
        cell(0.25, "wealth/q1"),
        cell(0.125, "wealth/q5", n_unweighted=12),
        cell(0.5, 'ethnicity/St. "A", north|east'),
        cell(0.75, 'ethnicity/ST. "A", south'),
        cell(0.3, "disability/disabled"),
        cell(0.3, indicator="numeracy"),
        cell(0.3, survey_id="unlisted"),
    )


def test_long_table_is_labelled_ordered_and_written(spark, stored, tmp_path):
    long_df = exports.write_long_table(
        stored, make_catalog(spark), f"{tmp_path}/long", DAY
    )
    assert collect_sorted_rows(
        long_df, "position", "indicator_code", "subgroup_value", "value"
    ) == [
        (1, "LIT.YOUTH", "Total", None),
        (2, "OOSR.PRIM", 'ST. "A", south', 75.0),
        (3, "OOSR.PRIM", 'St. "A", north|east', 50.0),
        (4, "OOSR.PRIM", "Total", 7.42),
        (5, "OOSR.PRIM", "Quintile 1 (poorest)", 25.0),
        (6, "OOSR.PRIM", "Quintile 5 (richest)", 12.5),
        (7, "OOSR.PRIM", "disabled", 30.0),
    ]
    header, records = read_written_records(tmp_path / "long")
    assert header == long_df.columns
    assert sorted(tuple(record.values()) for record in records) == sorted(
        tuple("" if value is None else str(value) for value in row)
        for row in long_df.collect()
    )


def test_written_wide_table_matches_returned_cells(spark, stored, tmp_path):
    cells_df = exports.write_wide_table(
        stored, make_catalog(spark), f"{tmp_path}/wide", DAY
    )
    header, records = read_written_records(tmp_path / "wide")
    prefixes = [
        "lit_youth_t",
        'oos_prim_eth_st._"a",',
        "oos_prim_t",
        "oos_prim_w1",
        "oos_prim_w5",
    ]
    value_columns = [prefix + suffix for prefix in prefixes for suffix in ("", "_n")]
    assert header == [
        "run_id",
        "survey_id",
        *layouts.WIDE_METADATA_COLUMNS,
        *value_columns,
    ]
    assert len(records) == 5
    assert {
        (record["subgroup_value"], name, record[name])
        for record in records
        for name in value_columns
        if record[name]
    } == {
        (row.subgroup_value, row.column_name + suffix, str(value))
        for row in cells_df.collect()
        for suffix, value in (("", row.value), ("_n", row.n_unweighted))
        if value is not None
    }


def test_wide_layout_handles_special_characters_and_column_name_collisions(spark):
    archive_df = make_archive_df(
        spark, *(cell(0.5, f"ethnicity/{name}") for name in ("a", "a n", "x`y.z"))
    )
    wide_df = to_wide_layout(
        layouts.select_wide_cells(
            layouts.label_estimates(archive_df, make_catalog(spark))
        )
    )
    suffixes = ["a", "a_n", "a_n_n", "x`y.z", "x`y.z_n"]
    assert wide_df.columns[-5:] == [f"oos_prim_eth_{suffix}" for suffix in suffixes]
    assert {row.subgroup_value: row[-5:] for row in wide_df.collect()} == {
        "a": (50, 100, None, None, None),
        "a n": (None, 50, 100, None, None),
        "x`y.z": (None, None, None, 50, 100),
    }


def test_wide_export_writes_all_cells_for_high_cardinality_ethnicity(spark, tmp_path):
    cohorts = [
        (name, level)
        for name in ("oosr", "attendance", "completion")
        for level in SCHOOL_LEVELS
    ]
    cohorts += [
        ("repetition", "primary"),
        *(("literacy", level) for level in LITERACY_BANDS),
    ]
    archive_df = make_archive_df(
        spark,
        *(
            cell(
                n / 1000,
                f"ethnicity/g{n}",
                indicator=indicator,
                level=level,
                n_unweighted=n + cohort_index,
            )
            for n in range(1000)
            for cohort_index, (indicator, level) in enumerate(cohorts)
        ),
    )
    cells = exports.write_wide_table(
        archive_df, make_catalog(spark), f"{tmp_path}/wide", DAY
    ).collect()
    report_df = republish.rebuild_exports(
        make_catalog(spark), archive_df, f"{tmp_path}/out", layout="wide"
    )
    assert collect_sorted_rows(report_df, "n_wide_rows", "n_wide_columns") == [
        (1000, 9 + 24_000)
    ]

    expected = {(row.subgroup_value, row.column_name, str(row.value)) for row in cells}
    expected |= {
        (row.subgroup_value, f"{row.column_name}_n", str(row.n_unweighted))
        for row in cells
    }
    assert len(expected) == 24_000
    for pattern, n_metadata_columns in (
        ("wide/part-*.csv", 11),
        ("out/*/*/wide_export.csv", 9),
    ):
        actual = set()
        for header, *records in map(read_csv, tmp_path.glob(pattern)):
            value_columns = header[n_metadata_columns:]
            assert value_columns == sorted(value_columns) and all(
                len(record) == len(header) for record in records
            )
            for record in records:
                values, subgroup = (
                    record[n_metadata_columns:],
                    record[n_metadata_columns - 3],
                )
                non_empty_cells = zip(
                    compress(value_columns, values), filter(None, values)
                )
                actual |= {(subgroup, name, value) for name, value in non_empty_cells}
        assert actual == expected


def test_indicator_tables_are_partitioned_by_indicator(spark, stored, tmp_path):
    exports.write_indicator_tables(stored, f"{tmp_path}/tables")
    partition_dirs = sorted(path.name for path in tmp_path.glob("tables/indicator=*"))
    assert partition_dirs == ["indicator=numeracy", "indicator=oosr"]


def test_headline_results_preserve_sign_and_use_thousands_separators(spark):
    archive_df = make_archive_df(
        spark,
        cell(-0.0001, n_unweighted=1234567),
        cell(12.5, level="x", n_unweighted=None),
    )
    assert collect_sorted_rows(
        reports.get_headline_results(archive_df),
        "level_label",
        "percent_text",
        "n_text",
    ) == [
        ("Primary education", "-0.0%", "1,234,567"),
        ("x", "1250.0%", None),
    ]


def test_highlights_select_first_eight_regardless_of_gap_size(spark):
    cells = [
        cell(estimate, subgroup, indicator=indicator, level=level)
        for indicator, q1_estimate in (
            ("attendance", 1.0),
            ("completion", 0.25),
            ("oosr", 0.125),
        )
        for level in SCHOOL_LEVELS
        for subgroup, estimate in (("wealth/q1", q1_estimate), ("wealth/q5", 0.0))
    ]
    catalog = make_catalog(spark, survey(indicators="oosr, completion,oosr"))
    highlights_df = reports.highlights(make_archive_df(spark, *cells), catalog)
    expected = [
        (i, level)
        for i in ("oosr", "completion", "attendance")
        for level in SCHOOL_LEVELS
    ]
    assert [
        row[1:]
        for row in collect_sorted_rows(highlights_df, "position", "indicator", "level")
    ] == expected[:8]


def test_revisions_compare_consecutive_runs(spark):
    archive_df = make_archive_df(
        spark,
        *(
            cell(estimate, "x/same", run_id=run_id)
            for run_id, estimate in [(1, None), (5, float("nan"))]
        ),
        *(
            cell(0.5, "x/recounted", run_id=run_id, n_unweighted=n)
            for run_id, n in [(1, 9), (5, None)]
        ),
        cell(None, "x/gone", run_id=1, n_unweighted=None),
        cell(0.5, "x/new", run_id=5),
    )
    assert collect_sorted_rows(
        comparisons.compute_revisions(archive_df), "group_value", "change_type"
    ) == [
        ("gone", "removed"),
        ("new", "added"),
        ("recounted", "changed"),
    ]


def test_caveat_numbers_are_stable_across_surveys(spark):
    catalog = make_catalog(
        spark,
        survey("A", indicators="literacy rate"),
        survey("B", indicators=" literacy ", psu_var=" "),
        survey("C", indicators="repetition", strata_var=None),
    )
    actual = collect_sorted_rows(
        documentation.get_caveats(catalog), "survey_id", "caveat_no"
    )
    assert {
        name: [caveat_no for survey_id, caveat_no in actual if survey_id[-1] == name]
        for name in "ABC"
    } == {
        "A": [1, 2, 3, 7],
        "B": [1, 2, 3, 4, 6, 7],
        "C": [1, 2, 3, 5, 6, 7],
    }


def test_notes_have_eight_sections_with_survey_specific_content(spark, stored):
    catalog = make_catalog(
        spark,
        survey(indicators="oosr,literacy", notes="Two\nlines", psu_var=None),
        survey("Empty", indicators=None),
    )
    archive_df = stored.union(make_archive_df(spark, cell(1.5, "ethnicity/a|b")))
    notes = dict(republish.build_notes_from_archive(catalog, archive_df, DAY).collect())
    for note in notes.values():
        assert re.findall(r"^## (\d)\.", note, re.MULTILINE) == list("12345678")
    sections = re.split(r"^## \d\.", notes[SURVEY_ID], flags=re.MULTILINE)
    expected = [
        ["Testland, A (2023)", "2024-05-06"],
        ["| Programme | Multi-Purpose Household Survey |", "Two lines"],
        ["| Sampled cluster | Not specified |", "**5,662**", "point estimate"],
        [
            "| Attendance | `attend` | 1 means attending |",
            "| Primary education | 6-11 |",
        ],
        ["**Out-of-school rate** (SDG 4.1.4)", "**Literacy rate** (SDG 4.6.1)"],
        ["| Wealth quintile | wealth | Yes |", "3 totals and 6 subgroup estimates"],
        [
            "| Primary education | 7.4% | 5,662 |",
            "12.5 percentage points higher in the poorest",
        ],
        [
            "Checks run: 6. Flags raised: 2 (ERROR: 1",
            r"| a\|b | Estimate 1.5 outside [0,1] |",
        ],
        ["**4.**", "**6.**"],
    ]
    for section, snippets in zip(sections, expected, strict=True):
        assert [snippet for snippet in snippets if snippet not in section] == []
    empty_survey_note = notes["TST_2023_Empty"]
    assert (
        "No results are on record" in empty_survey_note
        and "requests no indicator" in empty_survey_note
    )
    assert (
        "Equity highlights" not in empty_survey_note
        and "| Severity |" not in empty_survey_note
    )

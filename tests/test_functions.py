"""Tests comparing parsing and formatting expressions with their pure Python equivalents."""

import csv
import io

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions import csv_text, parsing
from rollbook.functions.formatting import format_decimal
from rollbook.functions.sql_text import literal, quoted
from tests import brute_force
from tests.builders import make_df

hypothesis_settings = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def text_batches(alphabet: str, max_size: int):
    return st.lists(st.text(alphabet, max_size=max_size), min_size=120, max_size=120)


def make_single_column_df(spark, values, dtype="string"):
    return make_df(spark, f"x {dtype}", ({"x": value} for value in values))


def parse_numbers(spark, cells):
    numbers_df = make_single_column_df(spark, cells).withColumn(
        "n", parsing.decimal_number("x")
    )
    return list(
        map(
            tuple,
            numbers_df.select(
                parsing.finite_or_null("n"), parsing.whole("n")
            ).collect(),
        )
    )


def test_number_parsing_accepts_only_finite_ascii_decimals(spark):
    expected = {
        "7": (7.0, 7),
        "+7": (7.0, 7),
        "007": (7.0, 7),
        " 7.0\t": (7.0, 7),
        "1e2": (100.0, 100),
        ".5": (0.5, None),
        "2147483647": (2147483647.0, 2147483647),
        "2147483648": (2147483648.0, None),
        "-2147483648": (-2147483648.0, -2147483648),
    }
    invalid_values = [
        None,
        "",
        ".",
        "NA",
        "1d",
        "2f",
        "1,5",
        "inf",
        "NaN",
        "1e999",
        "0x1p3",
        "٧",
        "7\v",
    ]
    expected |= dict.fromkeys(invalid_values, (None, None))
    assert dict(zip(expected, parse_numbers(spark, expected))) == expected


@hypothesis_settings
@given(cells=text_batches("0019.+-eEd \t\n\v", 6))
def test_number_parsing_matches_python(spark, cells):
    assert parse_numbers(spark, cells) == [
        (brute_force.number(c), brute_force.whole(c)) for c in cells
    ]


def test_category_codes_parse_consistently_from_strings_and_numbers(spark):
    strings_df = make_single_column_df(spark, ["3.0", "03", "3.50", "x.0", "NA", "na"])
    assert [
        row[0] for row in strings_df.select(parsing.parse_category_code("x")).collect()
    ] == [*("3", "03", "3.50", "x.0", None, "na")]
    numbers_df = make_single_column_df(
        spark, [3.0, 2.5, 1e10, float("nan"), float("inf")], "double"
    )
    assert [
        row[0] for row in numbers_df.select(parsing.code_from_number("x")).collect()
    ] == [*("3", "2.5", "10000000000", None, None)]


def test_format_decimal_rounds_the_exact_binary_value(spark):
    values = [step / 20_000 for step in range(-200, 20_001, 1)] + [
        2.675,
        -0.0,
        1234567.25,
    ]
    for places in (1, 3, 4):
        formatted_df = make_single_column_df(spark, values, "double").select(
            format_decimal(F.col("x"), places)
        )
        expected = [f"{value:.{places}f}".rstrip("0") for value in values]
        assert [row[0] for row in formatted_df.collect()] == [
            text + "0" * text.endswith(".") for text in expected
        ]


@hypothesis_settings
@given(contents=text_batches('ab,,""\r\n \\', 14))
def test_csv_parsing_matches_python(spark, contents):
    parsed_df = make_single_column_df(spark, contents).select(
        F.transform(csv_text.records("x"), csv_text.cells)
    )
    expected = [
        list(filter(None, csv.reader(io.StringIO(c, newline="")))) for c in contents
    ]
    assert [row[0] for row in parsed_df.collect()] == expected


def test_long_quoted_cells_do_not_overflow_the_stack(spark):
    cells = ['say "so", \n' * 50_000, "", "plain"]
    serialized_df = make_single_column_df(spark, [cells], "array<string>").select(
        csv_text.line(F.col("x")).alias("x")
    )
    assert (
        serialized_df.select(
            csv_text.cells(csv_text.extract_first_record("x"))
        ).first()[0]
        == cells
    )


def test_sql_literals_and_identifiers_escape_special_characters(spark):
    raw_text = "it's a\\b `c`.d\n${spark.master}"
    assert spark.range(1).selectExpr(literal(raw_text)).first()[0] == raw_text
    assert spark.range(1).toDF("a`b.c").select(quoted("a`b.c")).first()[0] == 0

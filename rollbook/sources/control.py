"""Parse control files: CSV files submitted by country teams, with one record per survey.

Any number of files can be parsed at once from a DataFrame of ``submission_id`` and ``content``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import FileSystem, literal_glob
from rollbook.functions import csv_text, parsing
from rollbook.functions.sql_text import literal, string_array_literal
from rollbook.sources.tables import CONTROL_FIELDS
from rollbook.vocabulary import CATALOG_DEFAULTS

INTEGER_FIELDS = tuple(name for name, dtype in CONTROL_FIELDS.items() if dtype == "int")


def read_control_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a control file into a DataFrame containing a single submission."""
    if not FileSystem(spark, path).exists(path):
        raise FileNotFoundError(f"No control file at {path}")
    return spark.read.text(literal_glob(path), wholetext=True).selectExpr(
        "1L AS submission_id", r"regexp_replace(value, r'\A\x{FEFF}', '') AS content"
    )


def parse_control_records(
    files: DataFrame, extra_fields: Sequence[str] = ()
) -> DataFrame:
    """Parse each non-empty record into a typed row, numbered with the header as record 1.

    No records are rejected here. For later validation, ``ragged`` flags records with too few or
    too many cells, and the ``given`` struct holds each field's trimmed text, or null if blank.
    """
    fields = [*CONTROL_FIELDS, *extra_fields]
    # Index from the end so that a duplicate header name resolves to its last occurrence.
    indices_sql = f"transform({string_array_literal(fields)}, name -> int(array_position(header, name)) - 1)"
    trimmed_sql = f"transform(reverse(cells), cell -> btrim(cell, {literal(parsing.WHITESPACE_CHARS)}))"
    raw_fields_sql = ", ".join(
        f"nullif(get(texts, places[{index}]), '') AS {name}"
        for index, name in enumerate(fields)
    )
    records = (
        files.select(
            "submission_id", csv_text.strip_comment_lines("content").alias("text")
        )
        .withColumn(
            "header", F.reverse(csv_text.cells(csv_text.extract_first_record("text")))
        )
        .selectExpr(
            "submission_id", "text", "size(header) AS width", f"{indices_sql} AS places"
        )
        .select("*", F.posexplode(csv_text.records("text")).alias("index", "record"))
        .where("index > 0")
        .withColumn("cells", csv_text.cells("record"))
        .withColumn("texts", F.expr(trimmed_sql))
        .selectExpr(
            "submission_id",
            "index + 1 AS row_no",
            "size(cells) != width AS ragged",
            "exists(cells, cell -> cell != '') AS has_content",
            f"struct({raw_fields_sql}) AS given",
        )
    )
    non_empty_df = parsing.add_pushdown_barrier(records, "submission_id").where(
        "has_content"
    )
    return _cast_fields(non_empty_df.drop("has_content"), fields)


def _cast_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    defaults = {**CATALOG_DEFAULTS, "notes": ""}
    field_exprs = [
        (
            f"coalesce(given.{name}, '{defaults[name]}') AS {name}"
            if name in defaults
            else f"given.{name} AS {name}"
        )
        for name in fields
    ]
    return (
        records.selectExpr("*", *field_exprs)
        .withColumns({name: parsing.decimal_number(name) for name in INTEGER_FIELDS})
        .withColumns(
            {
                **{name: parsing.whole(name) for name in INTEGER_FIELDS},
                "country_iso3": F.upper("country_iso3"),
                "indicators": parsing.split_comma_list("indicators"),
            }
        )
        .withColumn(
            "survey_id",
            F.expr("concat(country_iso3, '_', survey_year, '_', survey_name)"),
        )
    )


def parse_survey_configs(files: DataFrame) -> DataFrame:
    """Parse well-formed records into survey configs with defaults, without validating them."""
    return (
        parse_control_records(files)
        .where("NOT ragged")
        .select("submission_id", "row_no", "survey_id", *CONTROL_FIELDS)
    )

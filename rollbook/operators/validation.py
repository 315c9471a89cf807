"""Validation rules for control files. Any finding rejects the entire file."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.sql_text import (
    literal,
    string_literal_list,
    string_array_literal,
)
from rollbook.operators.catalog import Catalog
from rollbook.sources.control import (
    INTEGER_FIELDS,
    parse_control_records,
    read_control_file,
)
from rollbook.vocabulary import CONCEPTS, INDICATORS
from rollbook.workspace import checkpointed

FILE_FORMATS = ("dta", "sav", "csv", "parquet")

_REQUIRED_FIELDS = (
    "country_iso3",
    "country_name",
    "survey_year",
    "survey_name",
    "survey_type",
    "file_path",
    "file_format",
    *(concept.field for concept in CONCEPTS if concept.required),
)
_WORKING_COLUMNS = ("given", "ragged", "first_row_no", "findings")


class InvalidControlFile(ValueError):
    """Raised when a control file fails validation. The message lists every finding."""


def _iter_rules() -> Iterator[tuple[str, str, str, str]]:
    """Yield (field, rule name, violation condition SQL, message SQL) for each rule."""

    def make_required_rule(
        field: str, condition: str = "true", message_suffix: str = ""
    ):
        message = literal(f"{field} must be filled in{message_suffix}.")
        return field, "required", f"given.{field} IS NULL AND {condition}", message

    def make_value_rule(field: str, rule: str, condition: str, expected: str):
        message = (
            f"""concat('{field} must be {expected}, but is "', given.{field}, '".')"""
        )
        return field, rule, condition, message

    for field in _REQUIRED_FIELDS:
        yield make_required_rule(field)
    for field in ("literacy_var", "literacy_value_literate"):
        yield make_required_rule(
            field, "array_contains(indicators, 'literacy')", " to compute literacy"
        )
    yield make_required_rule(
        "urban_value", "urban_rural_var IS NOT NULL", " when urban_rural_var is"
    )
    for field in INTEGER_FIELDS:
        yield make_value_rule(field, "not_whole", f"{field} IS NULL", "a whole number")
    yield make_value_rule(
        "country_iso3", "bad_value", "length(given.country_iso3) != 3", "3 characters"
    )
    yield make_value_rule(
        "file_format",
        "bad_value",
        f"file_format NOT IN ({string_literal_list(FILE_FORMATS)})",
        "one of " + ", ".join(FILE_FORMATS),
    )
    yield make_value_rule(
        "indicators",
        "bad_value",
        f"size(array_except(indicators, {string_array_literal(INDICATORS)})) > 0",
        "a list out of " + ", ".join(INDICATORS),
    )
    duplicate_message = "concat('Survey ', survey_id, ' is already described in row ', first_row_no, '.')"
    yield "survey_id", "repeated", "row_no > first_row_no", duplicate_message


def check_records(files: DataFrame, extra_fields: Sequence[str] = ()) -> DataFrame:
    """Parse and validate control files, adding a ``findings`` array to each record.

    Each window partition spans at most one file, and each file arrives as a single value. Files
    are repartitioned for the window before parsing, while they are still compact.
    """

    def finding_sql(field: str, rule: str, message: str) -> str:
        return f"struct('{field}' AS field, '{rule}' AS rule, {message} AS message)"

    candidates_sql = ", ".join(
        finding_sql(field, rule, f"if({condition}, {message}, NULL)")
        for field, rule, condition, message in _iter_rules()
    )
    ragged_row_sql = finding_sql(
        "row", "ragged", "'The row does not have as many cells as the header.'"
    )
    violations_sql = (
        f"filter(array({candidates_sql}), finding -> finding.message IS NOT NULL)"
    )
    all_findings_sql = f"if(ragged, array({ragged_row_sql}), {violations_sql})"
    first_row_no = F.expr("min(if(ragged, NULL, row_no))").over(
        Window.partitionBy("submission_id", "survey_id")
    )
    return (
        parse_control_records(files.repartition("submission_id"), extra_fields)
        .withColumn("first_row_no", first_row_no)
        .withColumn("findings", F.expr(all_findings_sql))
    )


def explode_findings(checked_records: DataFrame) -> DataFrame:
    """Explode the output of ``check_records`` into one row per finding."""
    return checked_records.selectExpr(
        "submission_id", "row_no", "inline_outer(findings)"
    ).dropna()


def get_accepted_surveys(checked_records: DataFrame) -> Catalog:
    """Return a catalog of the surveys whose control files passed ``check_records``."""
    max_findings = F.max(F.size("findings")).over(Window.partitionBy("submission_id"))
    surveys = (
        checked_records.withColumn("most_findings", max_findings)
        .where("most_findings = 0")
        .drop("most_findings", *_WORKING_COLUMNS)
    )
    return Catalog(surveys, ("submission_id", "survey_id"))


def load_control_file(spark: SparkSession, path: str) -> Catalog:
    """Read one control file as a catalog, or raise ``InvalidControlFile``.

    Besides the standard fields, a record may specify its household file in ``household_path``.
    """
    checked_records = checkpointed(
        check_records(read_control_file(spark, path), ["household_path"])
    )
    # Safe to collect: the result is bounded by the size of a single file.
    findings = explode_findings(checked_records).orderBy("row_no", "field").collect()
    if findings:
        lines = [f"row {finding.row_no}: {finding.message}" for finding in findings]
        raise InvalidControlFile(
            "\n".join([f"{path} is not a valid control file:", *lines])
        )
    return Catalog(
        checked_records.drop("submission_id", "row_no", *_WORKING_COLUMNS)
    ).measured()


def validate_control_file(spark: SparkSession, path: str) -> int:
    """Validate a control file and return its survey count, or raise ``InvalidControlFile``."""
    return load_control_file(spark, path).surveys.count()

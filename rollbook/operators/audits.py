"""Data quality reports for checking how each survey's records are harmonized before use."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions import parsing
from rollbook.functions.sql_text import string_literal_list, string_array_literal
from rollbook.operators.catalog import Catalog, variable_name_sql
from rollbook.operators.harmonize import (
    harmonize_as_coded,
    extract_raw_values,
    get_variable_columns,
)
from rollbook.vocabulary import CONCEPTS, Concept


def _get_mapped_variables(catalog: Catalog, records: DataFrame) -> DataFrame:
    """Return the mapped variable for each survey and field, and whether that column exists."""
    available_columns = string_array_literal(get_variable_columns(records))
    return (
        catalog.surveys.unpivot(
            "survey_id", [c.field for c in CONCEPTS], "field", "variable"
        )
        .withColumn("variable", F.expr(variable_name_sql("variable")))
        .withColumn(
            "binds", F.expr(f"array_contains({available_columns}, variable) <=> true")
        )
    )


def _unpivot_raw_values(
    records: DataFrame, catalog: Catalog, concepts: list[Concept]
) -> DataFrame:
    fields = [concept.field for concept in concepts]
    return extract_raw_values(records, catalog, concepts).unpivot(
        "survey_id", fields, "field", "cell"
    )


def build_binding_report(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Report whether each variable field maps to a populated column, for surveys with records.

    A required field that is unmapped or maps to a missing column blocks the survey. An optional
    one, or any field mapped to an empty column, only makes its concept null, which is easy to miss.
    """
    non_missing_counts = (
        _unpivot_raw_values(records, catalog, list(CONCEPTS))
        .groupBy("survey_id", "field")
        .agg(F.count_if(~parsing.is_missing("cell")).alias("n_filled"))
    )
    required_fields = string_literal_list(
        concept.field for concept in CONCEPTS if concept.required
    )
    mappings = catalog.lookup(_get_mapped_variables(catalog, records))
    return non_missing_counts.join(mappings, ["survey_id", "field"]).selectExpr(
        "survey_id",
        "field",
        "variable",
        """CASE WHEN variable IS NULL THEN 'unmapped' WHEN NOT binds THEN 'absent'
                WHEN n_filled = 0 THEN 'empty' ELSE 'ok' END AS status""",
        "n_filled",
        f"NOT binds AND field IN ({required_fields}) AS blocks_run",
    )


def build_coercion_report(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the missing, integer, other numeric and unparseable values of each numeric variable."""
    raw_values = _unpivot_raw_values(
        records, catalog, [c for c in CONCEPTS if c.kind != "text"]
    )
    parse_status = (
        F.when(parsing.whole_number("cell").isNotNull(), "whole")
        .when(parsing.is_missing("cell"), "missing")
        .when(F.abs(parsing.decimal_number("cell")) < math.inf, "other_number")
        .otherwise("unparsed")
    )
    classified = raw_values.select("survey_id", "field", parse_status.alias("outcome"))
    count_aggs = [
        F.expr(f"count_if(outcome = '{name}') AS n_{name}")
        for name in ("missing", "whole", "other_number", "unparsed")
    ]
    bound_fields = (
        _get_mapped_variables(catalog, records)
        .where("binds")
        .select("survey_id", "field")
    )
    return (
        parsing.add_pushdown_barrier(classified)
        .groupBy("survey_id", "field")
        .agg(*count_aggs)
        .join(catalog.lookup(bound_fields), ["survey_id", "field"])
    )


def build_sex_coding_report(records: DataFrame, catalog: Catalog) -> DataFrame:
    """Report each survey's sex codes, whether 0/1 coding is detected, and the resulting counts."""
    return (
        harmonize_as_coded(records, catalog, ["sex"])
        .groupBy("survey_id")
        .agg(
            F.expr("count_if(sex_code = 0) AS n_zero"),
            F.expr("count_if(sex_code = 1) AS n_one"),
            F.expr("count_if(sex_code = 2) AS n_two"),
            F.expr("count_if(sex_code NOT IN (0, 1, 2)) AS n_other"),
            F.expr("count_if(sex_code IS NULL) AS n_null"),
        )
        .withColumn("recoded", F.expr("n_two + n_other = 0"))
        .selectExpr(
            "*",
            "if(recoded, n_zero, n_one) AS n_male",
            "if(recoded, n_one, n_two) AS n_female",
        )
    )


def build_weight_report(persons: DataFrame) -> DataFrame:
    """Count each survey's invalid weights; report the valid ones' range and effective sample size."""
    return (
        persons.withColumn("usable", F.expr("if(weight > 0, weight, NULL)"))
        .groupBy("survey_id")
        .agg(
            F.expr("count(*) AS n_persons"),
            F.expr("count(*) - count(weight) AS n_null"),
            F.expr("count(weight) - count(usable) AS n_non_positive"),
            F.expr("count(*) - count(usable) AS n_bad"),
            F.expr("sum(usable) AS weight_sum"),
            F.expr("min(usable) AS weight_min"),
            F.expr("max(usable) AS weight_max"),
            F.expr(
                "try_divide(sum(usable) * sum(usable), sum(usable * usable)) AS effective_n"
            ),
        )
    )

"""Build survey documentation from the catalog: data dictionary, caveats and breakdown coverage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.formatting import lookup_label
from rollbook.functions.parsing import trim_to_null, trimmed
from rollbook.functions.sql_text import literal
from rollbook.operators.catalog import Catalog
from rollbook.vocabulary import CONCEPTS, SCHOOL_LEVELS

# Survey programme names, keyed by abbreviation.
SURVEY_TYPES = {
    "MHHS": "Multi-Purpose Household Survey",
    "LFS": "Labour Force Survey",
    "DHS": "Demographic and Health Survey",
    "MICS": "Multiple Indicator Cluster Survey (UNICEF)",
    "HIES": "Household Income and Expenditure Survey",
    "LSMS": "Living Standards Measurement Study",
}

# The Sustainable Development Goal target that each indicator monitors.
SDG_TARGETS = {
    "oosr": "4.1.4",
    "attendance": "4.1",
    "completion": "4.1.2",
    "literacy": "4.6.1",
    "repetition": "4.1",
}

DESIGN_FIELDS = ("weight_var", "strata_var", "psu_var")

BREAKDOWN_FIELDS = {
    "Sex": "sex_var",
    "Urban/Rural": "urban_rural_var",
    "Wealth quintile": "wealth_quintile_var",
    "Ethnicity": "ethnicity_var",
    "Disability": "disability_var",
}

# Caveat number -> (SQL condition, text). The numbering is the same in every note.
_CAVEATS = {
    1: (
        "true",
        "The data are one snapshot in time: they neither follow pupils nor show causes.",
    ),
    2: (
        "true",
        "Households say who goes to school, so short or seasonal absences can be missed.",
    ),
    3: (
        "true",
        "Completion is inferred from the grade reached a few years past the official age,"
        " so those who finish later still count as not having finished.",
    ),
    4: (
        "array_contains(indicators, 'literacy')",
        "Nobody's reading was tested: literacy is as reported, which tends to flatter it.",
    ),
    5: (
        "array_contains(indicators, 'repetition')",
        "Repetition is approximated by being behind for one's age, which a late start also causes.",
    ),
    6: (
        "strata_var IS NULL OR psu_var IS NULL",
        "Strata or clusters are not identified, so sampling error cannot be assessed in full.",
    ),
    7: (
        "true",
        "Questions, timing and school ages vary between surveys; compare figures with care.",
    ),
}


def _normalize_variable_fields(catalog: Catalog) -> DataFrame:
    """Return the surveys with their variable fields trimmed and blanks converted to null."""
    return catalog.surveys.withColumns(
        {c.field: trim_to_null(c.field) for c in CONCEPTS}
    )


def _dictionary_entry_sql(
    section: str, item: str, value: str, code: str = "NULL"
) -> str:
    return (
        f"struct('{section}' AS section, '{item}' AS item, string({value}) AS value,"
        f" int({code}) AS code)"
    )


def dictionary(catalog: Catalog) -> DataFrame:
    """Build the data dictionary, with one row per survey and item.

    Covers provenance, sample design, variables and their codes, age bands and SDG targets.
    """
    provenance_fields = (
        "country_name",
        "survey_name",
        "survey_type",
        "survey_year",
        "file_path",
    )
    entries = [
        *(
            _dictionary_entry_sql("identification", field, field)
            for field in provenance_fields
        ),
        _dictionary_entry_sql("identification", "file_format", "upper(file_format)"),
        *(
            _dictionary_entry_sql("design", f, f"coalesce({f}, 'Not specified')")
            for f in DESIGN_FIELDS
        ),
        *(
            (
                _dictionary_entry_sql(
                    "variables", c.field, c.field, c.code_field or "1"
                )
                if c.kind == "flag"
                else _dictionary_entry_sql("variables", c.field, c.field)
            )
            for c in CONCEPTS
            if c.field not in DESIGN_FIELDS
        ),
        *(
            _dictionary_entry_sql(
                "age_bands", level, f"concat(age_{level}_min, '-', age_{level}_max)"
            )
            for level in SCHOOL_LEVELS
        ),
        *(
            _dictionary_entry_sql(
                "indicators",
                name,
                f"if(array_contains(indicators, '{name}'), '{target}', NULL)",
            )
            for name, target in SDG_TARGETS.items()
        ),
    ]
    survey_type_label = F.when(
        F.col("item") == "survey_type", lookup_label(trimmed("value"), SURVEY_TYPES)
    )
    return (
        _normalize_variable_fields(catalog)
        .selectExpr(*catalog.keys, f"inline(array({', '.join(entries)}))")
        .dropna(subset="value")
        .withColumn("value", F.coalesce(survey_type_label, trimmed("value")))
    )


def get_caveats(catalog: Catalog) -> DataFrame:
    """Return the numbered caveats that apply to each survey's estimates."""
    entries = ", ".join(
        f"struct({number} AS caveat_no, {literal(text)} AS caveat, {condition} AS applies)"
        for number, (condition, text) in _CAVEATS.items()
    )
    return (
        _normalize_variable_fields(catalog)
        .selectExpr(*catalog.keys, f"inline(array({entries}))")
        .where("applies")
        .drop("applies")
    )


def get_configured_breakdowns(catalog: Catalog) -> DataFrame:
    """Return the source variable and an ``available`` flag for each survey and dimension."""
    stack_args = ", ".join(
        f"'{title}', {field}" for title, field in BREAKDOWN_FIELDS.items()
    )
    return (
        _normalize_variable_fields(catalog)
        .selectExpr(
            *catalog.keys,
            f"stack({len(BREAKDOWN_FIELDS)}, {stack_args}) AS (dimension, variable)",
        )
        .withColumn("available", F.expr("dimension = 'Sex' OR variable IS NOT NULL"))
    )


def cell_count_aggs() -> list[Column]:
    """Return aggregates that count total and subgroup cells. Cells must be deduplicated first."""
    return [
        F.expr("count_if(group_name = 'total') AS n_total"),
        F.expr("count_if(group_name != 'total') AS n_disaggregated"),
    ]


def compute_breakdown_coverage(
    catalog: Catalog, current_estimates: DataFrame
) -> DataFrame:
    """Join ``get_configured_breakdowns`` to the cell counts of each survey's current results."""
    cell_counts = current_estimates.groupBy(*catalog.keys).agg(*cell_count_aggs())
    return (
        get_configured_breakdowns(catalog)
        .join(cell_counts, list(catalog.keys), "left")
        .fillna(0, ["n_total", "n_disaggregated"])
    )

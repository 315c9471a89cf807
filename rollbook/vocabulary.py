"""Domain constants: survey concepts, indicators, levels and result schemas."""

from dataclasses import dataclass
from typing import Literal


@dataclass(frozen=True)
class Concept:
    """A canonical person attribute that each survey may map to its own variable name.

    ``field`` is the catalog column that names the survey's variable. A flag is 1 where the
    variable equals the code in the catalog column ``code_field``, or equals 1 if there is none.
    """

    name: str
    field: str
    kind: Literal["number", "whole", "flag", "quintile", "text"]
    required: bool = False
    code_field: str | None = None


CONCEPTS = (
    Concept("age", "age_var", "whole", required=True),
    Concept("sex", "sex_var", "whole", required=True),
    Concept("weight", "weight_var", "number", required=True),
    Concept("strata", "strata_var", "text"),
    Concept("psu", "psu_var", "text"),
    Concept(
        "attending",
        "school_attendance_var",
        "flag",
        required=True,
        code_field="school_attendance_value_yes",
    ),
    Concept("highest_grade", "highest_grade_var", "whole"),
    Concept("highest_level", "highest_level_var", "whole"),
    Concept("literate", "literacy_var", "flag", code_field="literacy_value_literate"),
    Concept("urban", "urban_rural_var", "flag", code_field="urban_value"),
    Concept("wealth", "wealth_quintile_var", "quintile"),
    Concept("ethnicity", "ethnicity_var", "text"),
    Concept("disability", "disability_var", "flag"),
)

INDICATORS = ("oosr", "attendance", "completion", "literacy", "repetition")
SCHOOL_LEVELS = ("primary", "lower_secondary", "upper_secondary")

# Age bands are inclusive. A survey may override the school bands; the literacy bands are fixed.
DEFAULT_BANDS = {
    "primary": (6, 11),
    "lower_secondary": (12, 14),
    "upper_secondary": (15, 17),
}
LITERACY_BANDS = {"youth_15_24": (15, 24), "adult_15plus": (15, 99)}

LEVELS = (*SCHOOL_LEVELS, *LITERACY_BANDS)

BAND_DEFAULTS = {
    f"age_{level}_{bound}": age
    for level, band in DEFAULT_BANDS.items()
    for bound, age in zip(("min", "max"), band)
}
CATALOG_DEFAULTS = {"school_attendance_value_yes": 1, **BAND_DEFAULTS}

# A cohort is the population for one indicator and level; a cell is one subgroup of a cohort.
COHORT_KEY = ("indicator", "level")
CELL_KEY = (*COHORT_KEY, "group_name", "group_value")
COUNTRY_YEAR_KEY = ("country_iso3", "survey_year")

ESTIMATE_SCHEMA = (
    "survey_id string, country_iso3 string, survey_year int, indicator string, level string,"
    " group_name string, group_value string, estimate double, n_unweighted bigint"
)
FLAG_SCHEMA = (
    "survey_id string, country_iso3 string, survey_year int, indicator string, level string,"
    " group_name string, group_value string, estimate double,"
    " flag_code string, flag_message string, severity string"
)


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]

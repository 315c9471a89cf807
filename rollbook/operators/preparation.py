"""Survey-specific preparation steps that run before harmonization, selected by survey name."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions import parsing
from rollbook.functions.sql_text import literal
from rollbook.operators.catalog import Catalog
from rollbook.operators.wealth import get_asset_columns, with_household_wealth


@dataclass(frozen=True)
class Microdata:
    """Raw records for one or more surveys. Every row has a ``survey_id``."""

    persons: DataFrame
    households: DataFrame | None = None

    def limited_to(self, catalog: Catalog) -> "Microdata":
        """Add a pruning filter to each table so scans can skip surveys outside the catalog."""
        households = None if self.households is None else catalog.prune(self.households)
        return Microdata(catalog.prune(self.persons), households)


Preparation = Callable[[Microdata], DataFrame]

# Derived columns for general household surveys, mapped to (source column, SQL template).
# edu_attend: 1 yes, 2 no, 3 other. education: grades 0 to 12, then 13 to 29 for post-school.
# geotype: 1 urban. All other edu_attend and education codes mean unknown or not applicable.
_HOUSEHOLD_SURVEY_RECODES = {
    "attend_recode": (
        "edu_attend",
        "CASE WHEN {0} = 1 THEN 1 WHEN {0} IN (2, 3) THEN 0 END",
    ),
    "grade_recode": (
        "education",
        "CASE WHEN {0} >= 0 AND {0} <= 29 THEN least({0}, 12) END",
    ),
    "urban_recode": ("geotype", "int({0} = 1)"),
    "disability_recode": ("disab", "{0}"),
}


def with_int_columns(df: DataFrame, source_cols: dict[str, str]) -> DataFrame:
    """Set each target column to its source column converted to int, regardless of source type."""
    dtypes = dict(df.dtypes)
    parsers = {"int": F.col, "string": parsing.whole_number}
    return df.withColumns(
        {
            name: parsers.get(dtypes[source], parsing.whole)(source)
            for name, source in source_cols.items()
        }
    )


def recode_household_survey(persons: DataFrame) -> DataFrame:
    """Add the attendance, grade, location and disability recodes whose source columns exist."""
    recodes = {
        name: recode
        for name, recode in _HOUSEHOLD_SURVEY_RECODES.items()
        if recode[0] in persons.columns
    }
    parsed = with_int_columns(
        persons, {name: source for name, (source, _) in recodes.items()}
    )
    return parsed.withColumns(
        {name: F.expr(template.format(name)) for name, (_, template) in recodes.items()}
    )


def prepare_household_survey(data: Microdata) -> DataFrame:
    """Recode general household survey variables and add an asset-based wealth quintile."""
    households = data.households
    if households is not None:
        households = with_int_columns(
            households, {name: name for name in get_asset_columns(households)}
        )
    return with_household_wealth(recode_household_survey(data.persons), households)


HOUSEHOLD_SURVEY = "ghs"
PREPARATIONS: dict[str, Preparation] = {HOUSEHOLD_SURVEY: prepare_household_survey}


def register_preparation(key: str, preparation: Preparation) -> None:
    """Register a preparation for surveys whose name contains ``key``.

    Matching is case-insensitive, and keys registered earlier take precedence.
    """
    PREPARATIONS[key.lower()] = preparation


def preparation_key() -> Column:
    """Return the first registered key found in ``survey_name``, or an empty string if none is."""
    when_clauses = " ".join(
        f"WHEN contains(lower(survey_name), {literal(key)}) THEN {literal(key)}"
        for key in PREPARATIONS
    )
    return F.expr(f"CASE {when_clauses} ELSE '' END")


def apply_preparation(key: str, data: Microdata) -> DataFrame:
    """Apply the preparation for ``key``. An empty key returns the person records unchanged."""
    return PREPARATIONS[key](data) if key else data.persons

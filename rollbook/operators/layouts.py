"""Publication layouts: long (one row per estimate) and wide (one row per subgroup)."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import __version__
from rollbook.functions.formatting import lookup_label, relabel_values
from rollbook.operators.catalog import Catalog
from rollbook.operators.result_sets import distinct_cells, get_result_set_keys
from rollbook.operators.scaling import numbered
from rollbook.vocabulary import CELL_KEY

# Published cohort -> (indicator code in the long layout, column prefix in the wide layout).
_COHORT_CODES = {
    "oosr/primary": ("OOSR.PRIM", "oos_prim"),
    "oosr/lower_secondary": ("OOSR.LOWSEC", "oos_lowsec"),
    "oosr/upper_secondary": ("OOSR.UPSEC", "oos_upsec"),
    "attendance/primary": ("ATT.PRIM", "att_prim"),
    "attendance/lower_secondary": ("ATT.LOWSEC", "att_lowsec"),
    "attendance/upper_secondary": ("ATT.UPSEC", "att_upsec"),
    "completion/primary": ("COMP.PRIM", "comp_prim"),
    "completion/lower_secondary": ("COMP.LOWSEC", "comp_lowsec"),
    "completion/upper_secondary": ("COMP.UPSEC", "comp_upsec"),
    "literacy/youth_15_24": ("LIT.YOUTH", "lit_youth"),
    "literacy/adult_15plus": ("LIT.ADULT", "lit_adult"),
    "repetition/primary": ("REP.PRIM", "rep_prim"),
}

# Standard subgroup -> (label in both layouts, column suffix in the wide layout).
_SUBGROUPS = {
    "total/total": ("Total", "t"),
    "sex/male": ("Male", "m"),
    "sex/female": ("Female", "f"),
    "urban/urban": ("Urban", "u"),
    "urban/rural": ("Rural", "r"),
    "wealth/q1": ("Quintile 1 (poorest)", "w1"),
    "wealth/q2": ("Quintile 2", "w2"),
    "wealth/q3": ("Quintile 3", "w3"),
    "wealth/q4": ("Quintile 4", "w4"),
    "wealth/q5": ("Quintile 5 (richest)", "w5"),
}

# Display labels used in the published tables.
_SUBGROUP_TYPES = {
    "total": "Total",
    "sex": "Sex",
    "urban": "Location",
    "wealth": "Wealth",
    "ethnicity": "Ethnicity",
}
_INDICATOR_LABELS = {
    "oosr": "Out-of-school rate",
    "attendance": "Attendance rate",
    "completion": "Completion rate",
    "literacy": "Literacy rate",
    "repetition": "Repetition rate (proxy)",
}
_LEVEL_LABELS = {
    "primary": "primary",
    "lower_secondary": "lower secondary",
    "upper_secondary": "upper secondary",
    "youth_15_24": "youth (15-24)",
    "adult_15plus": "adults (15+)",
}

_SURVEY_COLUMNS = ("country_code", "country_name", "survey_name", "survey_type", "year")
_PROVENANCE_COLUMNS = ("generated_date", "software_version")
SUBGROUP_COLUMNS = ("subgroup_type", "subgroup_value")
WIDE_METADATA_COLUMNS = (*_SURVEY_COLUMNS, *SUBGROUP_COLUMNS, *_PROVENANCE_COLUMNS)
LONG_COLUMNS = (
    *_SURVEY_COLUMNS,
    "indicator_code",
    "indicator_label",
    *SUBGROUP_COLUMNS,
    "value",
    "n_unweighted",
    *_PROVENANCE_COLUMNS,
)
LONG_SORT_COLUMNS = ("indicator_code", *SUBGROUP_COLUMNS, "group_name", "group_value")


def _lookup_element(
    key: Column, table: dict[str, tuple[str, str]], index: int
) -> Column:
    return lookup_label(key, {name: parts[index] for name, parts in table.items()})


def label_estimates(
    estimates: DataFrame, catalog: Catalog, run_date: date | None = None
) -> DataFrame:
    """Deduplicate cells and add the survey metadata and labels that the two layouts need.

    Only published cohorts of surveys in the catalog are kept. ``value`` is the percentage shown in
    the long layout. ``column_name`` is null for subgroups that have no column in the wide layout.
    """
    cohort_key = F.expr("concat(indicator, '/', level)")
    subgroup_key = F.expr("concat(group_name, '/', group_value)")
    abbreviation = "replace(lower(left(group_value, 8)), ' ', '_')"
    ethnicity_suffix = F.expr(
        f"if(group_name = 'ethnicity', 'eth_' || {abbreviation}, NULL)"
    )
    suffix = F.coalesce(_lookup_element(subgroup_key, _SUBGROUPS, 1), ethnicity_suffix)
    surveys = catalog.surveys.selectExpr(
        *catalog.keys,
        "country_iso3 AS country_code",
        "country_name",
        "survey_name",
        "survey_type",
        "survey_year AS year",
    )
    # A hash join holds only surveys in memory; a sort-merge join would sort all runs of a survey.
    surveys = catalog.lookup(surveys) if catalog.small else surveys.hint("shuffle_hash")
    output_columns = {
        "indicator_code": _lookup_element(cohort_key, _COHORT_CODES, 0),
        "indicator_label": F.concat_ws(
            ", ",
            lookup_label("indicator", _INDICATOR_LABELS),
            lookup_label("level", _LEVEL_LABELS),
        ),
        "subgroup_type": relabel_values("group_name", _SUBGROUP_TYPES),
        "subgroup_value": F.coalesce(
            _lookup_element(subgroup_key, _SUBGROUPS, 0), "group_value"
        ),
        "column_name": F.concat(
            _lookup_element(cohort_key, _COHORT_CODES, 1), F.lit("_"), suffix
        ),
        "value": F.expr("bround(estimate * 100, 4)"),
        "generated_date": F.lit((run_date or date.today()).isoformat()),
        "software_version": F.lit(__version__),
    }
    return (
        distinct_cells(estimates.where(cohort_key.isin(*_COHORT_CODES)))
        .join(surveys, list(catalog.keys))
        .withColumns(output_columns)
    )


def long_layout(
    estimates: DataFrame, catalog: Catalog, run_date: date | None = None
) -> DataFrame:
    """Return one row per estimate, in percent, numbered by ``position`` within its result set."""
    keys = get_result_set_keys(estimates)
    numbered_rows = numbered(
        estimates,
        keys,
        LONG_SORT_COLUMNS,
        lambda df: label_estimates(df, catalog, run_date),
        merged_by=CELL_KEY,
    )
    return numbered_rows.selectExpr(*keys, "int(position) AS position", *LONG_COLUMNS)


def select_wide_cells(cells: DataFrame) -> DataFrame:
    """Select the ``label_estimates`` cells shown in the wide layout, with their target column."""
    return cells.where("column_name IS NOT NULL").selectExpr(
        *get_result_set_keys(cells),
        *WIDE_METADATA_COLUMNS,
        "column_name",
        "bround(estimate * 100, 2) AS value",
        "n_unweighted",
    )

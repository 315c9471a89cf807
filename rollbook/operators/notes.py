"""Generate the Markdown methodological note for each survey's estimates.

A note is built from lines of text, each with a sort key. The outline provides the headings and
table headers; the report DataFrames provide the rows under them.
"""

from datetime import date
from functools import reduce
from string import Formatter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook import __version__
from rollbook.functions.formatting import format_count, lookup_label, position_in_list
from rollbook.functions.parsing import trim_to_null
from rollbook.functions.sql_text import literal
from rollbook.operators import documentation, reports
from rollbook.operators.catalog import Catalog
from rollbook.operators.estimation import DEFAULT_THRESHOLDS, SampleSizeThresholds
from rollbook.operators.scaling import concat_lines_in_order, numbered
from rollbook.vocabulary import CELL_KEY, SCHOOL_LEVELS
from rollbook.workspace import checkpointed


def _table(*headers: str) -> str:
    return "| " + " | ".join(headers) + " |\n" + "|---" * len(headers) + "|"


# Outline sections as (name, SQL condition for inclusion, template with {column} placeholders).
# The eight numbered headings are the standard ones that readers of these notes expect.
_OUTLINE = (
    (
        "title",
        "true",
        "# Methodological Note: {country_name}, {survey_name} ({survey_year})\n\n"
        "Survey `{survey_id}`, country code {country_iso3}. Prepared on {run_date} by {author}.",
    ),
    (
        "identification",
        "true",
        "\n## 1. Survey Identification\n\n" + _table("Item", "Detail"),
    ),
    ("remarks", "notes IS NOT NULL", "\nRemarks from the catalog: {notes}"),
    (
        "design",
        "true",
        "\n## 2. Sample Design\n\nEvery figure is a weighted point estimate, given without its"
        " standard error. Persons whose weight is zero or negative count toward sample sizes"
        " only.\n\n" + _table("Role", "Variable"),
    ),
    (
        "sample_size",
        "largest_n IS NOT NULL",
        "\nThe largest primary-age or youth cohort has **{largest_n}** persons.",
    ),
    (
        "variables",
        "true",
        "\n## 3. Education Variables and Coding\n\n"
        + _table("Concept", "Variable", "Read as"),
    ),
    ("age_bands", "true", "\n" + _table("School level", "Official ages")),
    ("indicators", "true", "\n## 4. Indicator Definitions\n"),
    ("no_indicators", "size(indicators) = 0", "_This survey requests no indicator._"),
    (
        "breakdowns",
        "true",
        "\n## 5. Disaggregation Dimensions\n\n"
        + _table("Breakdown", "Variable", "Configured"),
    ),
    (
        "cell_counts",
        "n_total IS NOT NULL",
        "\nThe results hold {n_total} totals and {n_disaggregated} subgroup estimates. Cohorts"
        " under {min_cohort} persons and subgroups under {min_cell} are withheld.",
    ),
    ("results", "true", "\n## 6. Key Results\n"),
    (
        "no_results",
        "coalesce(n_total, 0) = 0",
        "_No results are on record for this survey._",
    ),
    ("headlines", "n_total > 0", _table("Indicator", "Level", "Estimate", "Persons")),
    ("highlights", "n_total IS NOT NULL", "\n### Equity highlights\n"),
    (
        "no_highlights",
        "n_total IS NOT NULL AND NOT has_gaps",
        "_No gap is worth reporting._",
    ),
    (
        "quality",
        "true",
        "\n## 7. Data Quality Summary\n\nChecks run: {n_checks}. Flags raised: {n_flags}"
        " (ERROR: {n_errors}, WARNING: {n_warnings}).",
    ),
    ("no_flags", "n_flags = 0", "\n_No quality issues were found._"),
    (
        "flags",
        "n_flags > 0",
        "\n"
        + _table(
            "Severity", "Check", "Indicator", "Level", "Group", "Subgroup", "Finding"
        ),
    ),
    ("caveats", "true", "\n## 8. Limitations\n"),
    (
        "footer",
        "true",
        "\n---\n\n_Compiled by software; have an analyst read it before release._",
    ),
)
_OUTLINE_SORT_KEYS = {
    name: f"{index:02d}" for index, (name, _, _) in enumerate(_OUTLINE)
}

# Title and description of each data dictionary item, in display order.
_ITEMS = {
    "country_name": ("Country", ""),
    "survey_name": ("Survey", ""),
    "survey_type": ("Programme", ""),
    "survey_year": ("Year", ""),
    "file_path": ("Data file", ""),
    "file_format": ("Format", ""),
    "weight_var": ("Sampling weight", ""),
    "strata_var": ("Stratum", ""),
    "psu_var": ("Sampled cluster", ""),
    "age_var": ("Age", "whole years"),
    "sex_var": ("Sex", "1 male and 2 female, or 0 and 1 if no other code occurs"),
    "school_attendance_var": ("Attendance", "means attending"),
    "highest_grade_var": ("Highest grade", "number of grades passed"),
    "highest_level_var": ("Highest level", "the survey's own level codes"),
    "literacy_var": ("Literacy", "means literate"),
    "urban_rural_var": ("Location", "means urban"),
    "wealth_quintile_var": ("Wealth", "fifths from 1, the poorest, to 5"),
    "ethnicity_var": ("Ethnicity", "the survey's own codes or names"),
    "disability_var": ("Disability", "means disabled"),
    **{level: (reports.LEVEL_TITLES[level], "") for level in SCHOOL_LEVELS},
    "oosr": (
        reports.INDICATOR_TITLES["oosr"],
        "those not going to school, out of all children of a level's official ages.",
    ),
    "attendance": (
        reports.INDICATOR_TITLES["attendance"],
        "those going to any school, out of all children of a level's official ages.",
    ),
    "completion": (
        reports.INDICATOR_TITLES["completion"],
        "those who passed a level's last grade, out of all who are 3 to 5 years past its ages.",
    ),
    "literacy": (
        reports.INDICATOR_TITLES["literacy"],
        "those said to read and write, out of all aged 15 to 24, or 15 to 99, who answered.",
    ),
    "repetition": (
        reports.INDICATOR_TITLES["repetition"],
        "those with fewer grades passed than years since entry age, out of primary-age pupils.",
    ),
}

_DICTIONARY_ROWS = {
    "identification": "| {title} | {value} |",
    "design": "| {title} | {value} |",
    "variables": "| {title} | `{value}` | {meaning} |",
    "age_bands": "| {title} | {value} |",
    "indicators": "- **{title}** (SDG {value}): {meaning}",
}


def _template_sql(template: str) -> str:
    """Return SQL that renders a template, replacing newlines and escaping pipes in its values."""
    parts = []
    for text, column, _, _ in Formatter().parse(template):
        parts.append(literal(text))
        if column:
            single_line = (
                f"translate(coalesce(string({column}), 'n/a'), '\\r\\n', '  ')"
            )
            parts.append(f"replace({single_line}, '|', '\\\\|')")
    return f"concat({', '.join(parts)})"


def _build_section_lines(
    df: DataFrame, section: str, template: str, *sort_cols: Column | str
) -> DataFrame:
    """Render one line per row, with a sort key that places it after the given outline section."""
    return df.select(
        "survey_id",
        F.array(F.lit(_OUTLINE_SORT_KEYS[section]), *sort_cols).alias("sort_key"),
        F.expr(_template_sql(template)).alias("line"),
    )


def _zero_pad(number: Column | str) -> Column:
    return F.format_string("%010d", number)


def _build_outline_lines(template_values: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"array('{_OUTLINE_SORT_KEYS[name]}'), if({condition}, {_template_sql(template)}, NULL)"
        for name, condition, template in _OUTLINE
    )
    return template_values.selectExpr(
        "survey_id", f"stack({len(_OUTLINE)}, {stack_args}) AS (sort_key, line)"
    ).dropna(subset="line")


def _build_dictionary_lines(catalog: Catalog) -> DataFrame:
    descriptions = {item: description for item, (_, description) in _ITEMS.items()}
    label_cols = {
        "title": lookup_label(
            "item", {item: title for item, (title, _) in _ITEMS.items()}
        ),
        "meaning": F.concat_ws(" ", "code", lookup_label("item", descriptions)),
    }
    when_clauses = " ".join(
        f"WHEN '{name}' THEN {_template_sql(template)}"
        for name, template in _DICTIONARY_ROWS.items()
    )
    sort_key = F.array(
        lookup_label("section", _OUTLINE_SORT_KEYS),
        _zero_pad(position_in_list("item", list(_ITEMS))),
    )
    return (
        documentation.dictionary(catalog)
        .withColumns(label_cols)
        .select(
            "survey_id",
            sort_key.alias("sort_key"),
            F.expr(f"CASE section {when_clauses} END AS line"),
        )
    )


def build_note_lines(
    catalog: Catalog,
    estimates: DataFrame,
    flags: DataFrame,
    check_summary: DataFrame,
    run_date: date | None = None,
    thresholds: SampleSizeThresholds = DEFAULT_THRESHOLDS,
    author: str = f"rollbook {__version__}",
) -> DataFrame:
    """Build the note lines for each catalog survey, as ``survey_id``, ``sort_key`` and ``line``.

    ``estimates`` must contain one result set per survey, with no duplicate cells. ``flags`` holds
    their quality flags, and ``check_summary`` is the output of ``summarize_checks_by_survey``.
    """
    gaps = reports.highlights(estimates, catalog)
    survey_counts = estimates.groupBy("survey_id").agg(
        reports.reported_sample_size(), *documentation.cell_count_aggs()
    )
    template_values = (
        catalog.surveys.join(check_summary, "survey_id")
        .join(survey_counts, "survey_id", "left")
        .join(
            gaps.where("position = 1").select("survey_id", "position"),
            "survey_id",
            "left",
        )
        .withColumns(
            {
                "notes": trim_to_null("notes"),
                "largest_n": format_count("largest_n"),
                "has_gaps": F.isnotnull("position"),
                "run_date": F.lit((run_date or date.today()).isoformat()),
                "author": F.lit(author),
                "min_cohort": F.lit(thresholds.cohort),
                "min_cell": F.lit(thresholds.cell),
            }
        )
    )
    breakdowns = documentation.get_configured_breakdowns(catalog).selectExpr(
        "*", "if(available, 'Yes', 'No') AS answer"
    )
    line_dfs = [
        _build_outline_lines(template_values),
        _build_dictionary_lines(catalog),
        _build_section_lines(
            breakdowns,
            "breakdowns",
            "| {dimension} | {variable} | {answer} |",
            _zero_pad(
                position_in_list("dimension", list(documentation.BREAKDOWN_FIELDS))
            ),
        ),
        _build_section_lines(
            reports.titled_totals(estimates),
            "headlines",
            "| {indicator_label} | {level_label} | {percent_text} | {n_text} |",
            "indicator",
            "level",
        ),
        _build_section_lines(gaps, "highlights", "- {sentence}", _zero_pad("position")),
        _build_section_lines(
            flags,
            "flags",
            "| {severity} | {flag_code} | {indicator} | {level} | {group_name} | {group_value}"
            " | {flag_message} |",
            "severity",
            "flag_code",
            *CELL_KEY,
        ),
        _build_section_lines(
            documentation.get_caveats(catalog),
            "caveats",
            "- **{caveat_no}.** {caveat}",
            _zero_pad("caveat_no"),
        ),
    ]
    return reduce(DataFrame.unionByName, line_dfs)


def assemble_notes(lines: DataFrame) -> DataFrame:
    """Concatenate each survey's lines into a ``note``. To write files, publish the lines instead."""
    numbered_lines = numbered(checkpointed(lines), ["survey_id"], ["sort_key", "line"])
    return concat_lines_in_order(numbered_lines, "survey_id", "\n").selectExpr(
        "survey_id", "line || '\\n' AS note"
    )

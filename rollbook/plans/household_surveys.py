"""General household survey job: recode variables, build the asset wealth index, estimate indicators."""

from pyspark.sql import DataFrame

from rollbook.operators.catalog import Catalog
from rollbook.operators.estimation import estimate_indicators, get_required_concepts
from rollbook.operators.harmonize import harmonize_as_coded, get_variable_columns
from rollbook.operators.preparation import (
    HOUSEHOLD_SURVEY,
    Microdata,
    preparation_key,
    prepare_household_survey,
)
from rollbook.operators.wealth import compute_match_rates
from rollbook.plans.intake import build_intake_report
from rollbook.sinks.partitions import replace_together
from rollbook.workspace import checkpointed


def filter_household_surveys(catalog: Catalog) -> Catalog:
    """Filter the catalog to surveys that use the general household survey preparation."""
    return catalog.where(preparation_key() == HOUSEHOLD_SURVEY)


def run_household_surveys(
    catalog: Catalog, data: Microdata, output_dir: str
) -> DataFrame:
    """Compute household survey indicators, write them partitioned by survey and return them.

    Writes an ``estimates`` table and a ``report`` table. The report holds each survey's status,
    failure reason and number of persons matched to a wealth quintile. Unmatched persons are still
    included in every other breakdown.
    """
    household_catalog = filter_household_surveys(catalog)
    prepared = prepare_household_survey(data.limited_to(household_catalog))
    persons = harmonize_as_coded(prepared, household_catalog, get_required_concepts())
    estimates = checkpointed(estimate_indicators(persons, household_catalog))
    report = build_intake_report(
        household_catalog, compute_match_rates(prepared), get_variable_columns(prepared)
    )
    replace_together(
        {"report": report, "estimates": estimates}, output_dir, "survey_id"
    )
    return estimates

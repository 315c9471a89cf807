"""The survey catalog: one row per survey, configuring how to read it and what to compute."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rollbook.functions.parsing import WHITESPACE_CHARS, split_comma_list
from rollbook.functions.sql_text import (
    literal,
    string_literal_list,
    string_array_literal,
)
from rollbook.operators.scaling import materialize_if_small
from rollbook.vocabulary import CATALOG_DEFAULTS, CONCEPTS

MAX_BROADCAST_SURVEYS = 20_000


def variable_name_sql(field: str) -> str:
    """Return SQL that normalizes a field's variable name to match record columns; null if blank."""
    return f"nullif(lower(btrim({field}, {literal(WHITESPACE_CHARS)})), '')"


def is_in(values: Sequence[str], column: str = "survey_id") -> Column:
    """Build an IN predicate on ``survey_id`` or another string column."""
    return F.expr(f"{column} IN ({string_literal_list(values)})" if values else "false")


def iter_survey_batches(surveys: DataFrame, size: int) -> Iterator[list[str]]:
    """Yield sorted ids in batches of at most ``size`` from a table with one row per survey."""
    remaining = surveys.select("survey_id")
    while batch := [row.survey_id for row in remaining.orderBy("survey_id").take(size)]:
        yield batch
        if len(batch) < size:
            return
        remaining = surveys.select("survey_id").where(F.col("survey_id") > batch[-1])


@dataclass(frozen=True)
class Catalog:
    """Survey configurations with their defaults applied and ``indicators`` as an array.

    ``keys`` identify a survey. Submitted control files add ``submission_id`` to the keys, so survey
    ids from different submitters do not collide. ``small`` indicates that the surveys have been
    counted and are few enough to broadcast.
    """

    surveys: DataFrame
    keys: tuple[str, ...] = ("survey_id",)
    small: bool = False

    @classmethod
    def from_table(cls, table: DataFrame, measure: bool = True) -> Catalog:
        """Load a validated control table, filling nulls with defaults and parsing list strings.

        The size check (``measure``) can be skipped for a catalog that will not be joined.
        """
        defaults = {
            field: F.expr(f"coalesce({field}, {value})")
            for field, value in CATALOG_DEFAULTS.items()
        }
        surveys = table.withColumns(
            {**defaults, "indicators": split_comma_list("indicators")}
        )
        return cls(surveys).measured() if measure else cls(surveys)

    def measured(self) -> Catalog:
        """Return the catalog, materialized and marked ``small`` if within the broadcast limit."""
        surveys = (
            None
            if self.small
            else materialize_if_small(self.surveys, MAX_BROADCAST_SURVEYS)
        )
        return self if surveys is None else replace(self, surveys=surveys, small=True)

    def where(self, condition: Column | str) -> Catalog:
        """Filter surveys by a condition."""
        return replace(self, surveys=self.surveys.where(condition))

    def with_settings(self, settings: dict[str, Column]) -> Catalog:
        """Return a catalog with the given columns overridden for all surveys."""
        return replace(self, surveys=self.surveys.withColumns(settings))

    def select(
        self, countries: Sequence[str] = (), indicators: Sequence[str] = ()
    ) -> Catalog:
        """Filter to surveys in ``countries`` (case-insensitive) that request any of ``indicators``.

        An empty list disables that filter. A selected survey keeps all the indicators it requests.
        """
        selected = self
        if countries:
            codes = string_literal_list(country.upper() for country in countries)
            selected = selected.where(f"upper(country_iso3) IN ({codes})")
        if indicators:
            selected = selected.where(
                f"arrays_overlap(indicators, {string_array_literal(indicators)})"
            )
        return selected

    def of_countries(self, countries: Sequence[str]) -> Catalog:
        """Like ``select``, but raise ``ValueError`` if countries are given and no survey matches."""
        selected = self.select(countries)
        if countries and selected.surveys.isEmpty():
            raise ValueError(f"no survey matches the countries {', '.join(countries)}")
        return selected

    def among(self, survey_ids: Sequence[str]) -> Catalog:
        """Filter to surveys with the given ids."""
        return self.where(is_in(survey_ids))

    def only(self, indicator: str) -> Catalog:
        """Filter to surveys that request ``indicator``, and drop their other indicators."""
        overrides = {"indicators": F.expr(string_array_literal([indicator]))}
        return self.select(indicators=[indicator]).with_settings(overrides)

    def lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table of a few narrow rows per survey, if the catalog is small.

        Larger catalogs use a shuffle join, where adaptive query execution splits skewed partitions.
        """
        return F.broadcast(lookup_df) if self.small else lookup_df

    def describe(self, df: DataFrame, *fields: str) -> DataFrame:
        """Inner join ``df`` to the catalog, adding the given fields from each row's survey."""
        return df.join(
            self.lookup(self.surveys.select(*self.keys, *fields)), list(self.keys)
        )

    def prune(self, df: DataFrame, by: str = "survey_id") -> DataFrame:
        """Prune other surveys or countries from a scan. This is best-effort, not an exact filter."""
        if not self.small:
            return df
        return df.where(is_in(sorted({survey[by] for survey in self._listing}), by))

    def named_by(self, field: str, variables: Sequence[str]) -> list[str]:
        """Return the variables that any survey maps to ``field``, for column pruning."""
        if self.small:
            rows = self._listing
        else:
            names = self.surveys.selectExpr(f"{variable_name_sql(field)} AS {field}")
            rows = names.where(F.col(field).isin(*variables)).distinct().collect()
        mapped_variables = {row[field] for row in rows}
        return [variable for variable in variables if variable in mapped_variables]

    @cached_property
    def _listing(self) -> list[Row]:
        """Collect each survey's id, country and variable names. Use only on a small catalog."""
        names = [
            f"{variable_name_sql(concept.field)} AS {concept.field}"
            for concept in CONCEPTS
        ]
        return self.surveys.selectExpr("survey_id", "country_iso3", *names).collect()


def inventory(catalog: Catalog, country: str | None = None) -> DataFrame:
    """List surveys with their formats and indicators, optionally filtered by country."""
    return catalog.select(countries=[country] if country else []).surveys.select(
        *catalog.keys,
        "country_iso3",
        "country_name",
        "survey_year",
        "survey_name",
        "survey_type",
        "file_format",
        F.array_join("indicators", ", ").alias("indicators"),
    )


def plan_outputs(catalog: Catalog, output_dir: str) -> DataFrame:
    """Return the planned indicators and output path for each survey."""
    output_path = F.concat(F.lit(output_dir.rstrip("/") + "/"), "survey_id")
    return catalog.surveys.select(
        *catalog.keys, "indicators", output_path.alias("output_path")
    )

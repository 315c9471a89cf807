"""Derive household wealth from asset ownership for surveys without a wealth index."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.scaling import broadcast_if_small
from rollbook.sources.tables import ASSET_COLUMNS, ASSET_PREFIX
from rollbook.workspace import written

HOUSEHOLD_KEYS = ("survey_id", "uqnr")


def get_asset_columns(households: DataFrame) -> list[str]:
    """Return the standard asset columns present in ``households``."""
    return [name for name in ASSET_COLUMNS if name in households.columns]


def asset_score(assets: Sequence[str] = ASSET_COLUMNS) -> Column:
    """Count the assets a household owns, treating unknown answers as not owned."""
    return F.expr(" + ".join(f"int({asset} <=> 1)" for asset in assets))


def deduplicate_households(households: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep ``columns`` from each household's lowest ``row_id``, dropping rows with no ``uqnr``."""
    return (
        households.where("uqnr IS NOT NULL")
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            F.min("row_id").alias("row_id"),
            *(F.expr(f"min_by({name}, row_id) AS {name}") for name in columns),
        )
    )


def compute_score_quintiles(households: DataFrame) -> DataFrame:
    """Map each survey's observed asset scores to ``wealth_q``, using all household rows.

    Cut point k is the interpolated value at position (n - 1) * k / 5 of the sorted scores. It is
    strictly below a score if and only if that position precedes the score's first row. A histogram
    therefore gives exact quintiles with integer arithmetic, without sorting the households.
    """
    assets = get_asset_columns(households)
    histogram = households.groupBy(
        "survey_id", asset_score(assets).alias("asset_score")
    ).agg(
        F.count("*").alias("n"),
        F.expr(f"count(coalesce({', '.join(assets)})) AS n_answering"),
    )
    survey_window = Window.partitionBy("survey_id")
    n_cuts_below_sql = " + ".join(
        f"int((n_rows - 1) * {k} < 5 * n_below)" for k in range(1, 5)
    )
    return histogram.select(
        "survey_id",
        "asset_score",
        F.sum("n").over(survey_window).alias("n_rows"),
        F.sum("n_answering").over(survey_window).alias("n_answers"),
        (F.sum("n").over(survey_window.orderBy("asset_score")) - F.col("n")).alias(
            "n_below"
        ),
    ).selectExpr(
        "survey_id",
        "asset_score",
        f"if(n_answers > 0, 1 + {n_cuts_below_sql}, NULL) AS wealth_q",
    )


def assign_household_quintiles(
    households: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per household with the asset score and wealth quintile of its first visit.

    Tied scores share a quintile, so some quintiles may be empty. Quintiles are null for surveys
    with no asset responses.
    """
    scored_df = households.withColumn(
        "asset_score", asset_score(get_asset_columns(households))
    )
    return (
        deduplicate_households(scored_df, ["asset_score", *keep])
        .join(
            broadcast_if_small(compute_score_quintiles(households)),
            ["survey_id", "asset_score"],
        )
        .select(*HOUSEHOLD_KEYS, "row_id", "asset_score", "wealth_q", *keep)
    )


def with_household_wealth(
    persons: DataFrame, households: DataFrame | None
) -> DataFrame:
    """Add ``wealth_q`` to every person; it is null where there is no usable household data."""
    if (
        households is None
        or not get_asset_columns(households)
        or any("uqnr" not in df.columns for df in (persons, households))
    ):
        return persons.withColumn("wealth_q", F.lit(None).cast("int"))
    # Materialize the aggregate before joining so that AQE can split a skewed join key,
    # such as the null household number shared by many persons in a survey.
    quintiles = assign_household_quintiles(households).select(
        *HOUSEHOLD_KEYS, "wealth_q"
    )
    return persons.drop("wealth_q").join(
        written(quintiles, "wealth"), list(HOUSEHOLD_KEYS), "left"
    )


def compute_match_rates(persons: DataFrame) -> DataFrame:
    """Compute each survey's share of persons assigned a quintile by ``with_household_wealth``."""
    return persons.groupBy("survey_id").agg(
        F.expr("count(*) AS n_persons"),
        F.expr("count_if(uqnr IS NULL) AS n_no_key"),
        F.expr("count(wealth_q) AS n_matched"),
        F.expr("count(wealth_q) / count(*) AS match_rate"),
    )


def compute_ownership_by_quintile(households: DataFrame) -> DataFrame:
    """Compute each asset's ownership rate by survey and quintile, among responding households."""
    assets = get_asset_columns(households)
    counts_sql = ", ".join(
        f"struct('{asset.removeprefix(ASSET_PREFIX)}' AS asset, count(*) AS n_households,"
        f" count_if({asset} IN (1, 2)) AS n_answered, count_if({asset} = 1) AS n_owners)"
        for asset in assets
    )
    return (
        assign_household_quintiles(households, keep=assets)
        .where("wealth_q IS NOT NULL")
        .groupBy("survey_id", "wealth_q")
        .agg(F.expr(f"array({counts_sql}) AS assets"))
        .selectExpr("survey_id", "wealth_q", "inline(assets)")
        .withColumn("ownership", F.try_divide("n_owners", "n_answered"))
    )

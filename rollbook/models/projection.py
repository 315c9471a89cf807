"""Annual time series of proportions, with observed, interpolated or extrapolated values."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.vocabulary import CELL_KEY

# Clip proportions to this range before taking log-odds, which are undefined at 0 and 1.
_SHARE_RANGE = (0.001, 0.999)
_MIN_TREND_YEARS = 3


def project_trends(
    trends: DataFrame, first_year: int = 2015, target_year: int = 2030
) -> DataFrame:
    """Project each ``comparisons.build_trends`` series from ``first_year`` to ``target_year``.

    Years between two surveys are linearly interpolated. Years before the first survey or after the
    last are extrapolated from that survey along the least-squares trend of the series' log-odds,
    which keeps values between 0 and 1. A series with fewer than three years uses a zero slope.

    Each survey's row is exploded into the years up to the next survey, which avoids a self-join.
    """
    series_keys = ["country_iso3", *CELL_KEY]
    year_window = Window.partitionBy(*series_keys).orderBy("survey_year")
    series_window = year_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    clipped = F.least(
        F.greatest("estimate", F.lit(_SHARE_RANGE[0])), F.lit(_SHARE_RANGE[1])
    )
    observed = trends.withColumn(
        "log_odds", F.log(clipped / (1 - clipped))
    ).withColumns(
        {
            "next_year": F.lead("survey_year").over(year_window),
            "next_estimate": F.lead("estimate").over(year_window),
            "n_years": F.count("*").over(series_window).cast("int"),
            "last_year": F.max("survey_year").over(series_window),
            "slope": F.regr_slope("log_odds", "survey_year").over(series_window),
        }
    )
    elapsed_sql, gap_sql = (
        f"(double({year_col}) - survey_year)" for year_col in ("year", "next_year")
    )
    log_odds_sql = (
        f"log_odds + if(n_years < {_MIN_TREND_YEARS}, 0, slope) * {elapsed_sql}"
    )
    interpolation_sql = (
        f"estimate + (next_estimate - estimate) * {elapsed_sql} / {gap_sql}"
    )
    basis_sql = """CASE WHEN year = survey_year THEN 'observed'
                    WHEN year BETWEEN survey_year AND next_year THEN 'interpolated'
                    ELSE 'extrapolated' END"""
    return (
        observed.selectExpr(
            "*", f"explode(sequence({first_year:d}, {target_year:d})) AS year"
        )
        .where(
            "(year >= survey_year OR previous_year IS NULL) AND (year < next_year OR is_latest)"
        )
        .withColumn("basis", F.expr(basis_sql))
        .selectExpr(
            *series_keys,
            "year",
            f"""CASE basis WHEN 'observed' THEN estimate WHEN 'interpolated' THEN {interpolation_sql}
                           ELSE 1 / (1 + exp(-({log_odds_sql}))) END AS value""",
            "basis",
            "n_years",
            "last_year",
        )
    )

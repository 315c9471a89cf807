"""Match household and person records that may arrive months apart, in either order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.wealth import HOUSEHOLD_KEYS, asset_score, get_asset_columns
from rollbook.sinks.change_log import ChangeLog


def _open_state_log(spark: SparkSession, folder: str) -> ChangeLog:
    schema = "survey_id string, uqnr bigint, n_persons bigint, n_household_rows bigint, asset_score int"
    return ChangeLog(spark, f"{folder}/households", schema, HOUSEHOLD_KEYS)


def match_households(
    persons: DataFrame, households: DataFrame, folder: str
) -> DataStreamWriter:
    """Build a job that logs the new state of the households updated by each micro-batch.

    A stream-stream join would keep every row in state indefinitely and could not emit unmatched
    rows. A union followed by an aggregation stores only a few values per household.
    """
    household_scores = households.select(
        *HOUSEHOLD_KEYS,
        "row_id",
        asset_score(get_asset_columns(households)).alias("asset_score"),
    )
    states = (
        persons.select(*HOUSEHOLD_KEYS)
        .unionByName(household_scores, allowMissingColumns=True)
        .dropna(subset="uqnr")
        .groupBy(*HOUSEHOLD_KEYS)
        .agg(
            F.expr("count_if(row_id IS NULL) AS n_persons"),
            F.expr("count(row_id) AS n_household_rows"),
            F.expr("min_by(asset_score, row_id) AS asset_score"),
        )
    )
    return (
        states.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(_open_state_log(persons.sparkSession, folder).record)
    )


def household_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest logged state and match status of each household."""
    status_sql = """CASE WHEN n_household_rows = 0 THEN 'no_household'
                     WHEN n_persons = 0 THEN 'no_persons' ELSE 'matched' END AS status"""
    states = _open_state_log(spark, folder).read()
    return states.selectExpr(
        *HOUSEHOLD_KEYS, "n_persons", "n_household_rows", status_sql, "asset_score"
    )

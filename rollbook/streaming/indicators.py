"""Update indicator estimates incrementally as person records arrive from the field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.filesystem import FileSystem, literal_glob
from rollbook.operators.catalog import Catalog
from rollbook.operators.estimation import (
    STANDARD_DIMENSIONS,
    finalize_estimates,
    get_required_concepts,
    aggregate_persons,
)
from rollbook.operators.harmonize import harmonize_as_coded
from rollbook.sinks.change_log import ChangeLog
from rollbook.sinks.partitions import read_named_table, replace_together
from rollbook.sources.tables import create_empty_table
from rollbook.vocabulary import ESTIMATE_SCHEMA


def live_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Read the table maintained by ``stream_estimate_updates``, which is partitioned by survey."""
    path = f"{folder}/estimates"
    if not FileSystem(spark, path).matches(f"{literal_glob(path)}/survey_id=*"):
        return create_empty_table(spark, ESTIMATE_SCHEMA)
    return read_named_table(spark, path, "estimates")


def stream_estimate_updates(
    records: DataFrame, catalog: Catalog, folder: str
) -> DataStreamWriter:
    """Build a job that republishes the surveys affected by each micro-batch of raw person records.

    The state holds the same aggregates as the batch job, so it grows with the number of subgroups
    rather than persons, and only updated rows are emitted. Sex codes and size thresholds are
    reapplied to all of an affected survey's aggregates, so a late record can relabel or retract
    earlier estimates.
    """
    aggregates = aggregate_persons(
        harmonize_as_coded(records, catalog, get_required_concepts()), catalog
    )
    schema = ", ".join(map(" ".join, aggregates.dtypes))
    keys = ["survey_id", "cohort", *STANDARD_DIMENSIONS]
    change_log = ChangeLog(records.sparkSession, f"{folder}/tally", schema, keys)

    def republish(updates_df: DataFrame, batch_id: int) -> None:
        change_log.record(updates_df, batch_id)
        affected_catalog = Catalog(
            catalog.surveys.join(change_log.changes(batch_id), "survey_id", "semi")
        ).measured()
        tables = {
            "surveys": affected_catalog.surveys.select("survey_id"),
            "estimates": finalize_estimates(
                affected_catalog.prune(change_log.read()), affected_catalog
            ),
        }
        replace_together(tables, f"{folder}/estimates", "survey_id")

    return (
        aggregates.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(republish)
    )

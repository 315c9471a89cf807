"""Update open data quality flags as results are archived."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.quality import run_checks
from rollbook.plans.current_estimates import merge_runs, open_current_estimates
from rollbook.sinks.snapshots import SnapshotTable
from rollbook.vocabulary import FLAG_SCHEMA


def open_flags(spark: SparkSession, folder: str) -> SnapshotTable:
    """Open the quality flags table maintained by ``watch_archive``."""
    return SnapshotTable(spark, f"{folder}/flags", "run_id bigint, " + FLAG_SCHEMA)


def watch_archive(archive_stream: DataFrame, folder: str) -> DataStreamWriter:
    """Build a job that checks each survey's latest run and clears flags from superseded runs.

    Some checks compare estimates that may arrive in different micro-batches, so each batch is
    merged into a table of current estimates and the checks run on that table. Both steps are
    idempotent, so a batch can safely be replayed after a restart.
    """
    spark = archive_stream.sparkSession
    estimates = open_current_estimates(spark, f"{folder}/current")
    flags = open_flags(spark, folder)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        merge_runs(estimates, batch_df)
        flags.replace(run_checks(estimates.read()))

    writer = archive_stream.writeStream.option(
        "checkpointLocation", f"{folder}/progress"
    )
    return writer.foreachBatch(process_batch)

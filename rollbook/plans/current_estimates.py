"""A table of every survey's current estimates, kept up to date from archived runs."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.result_sets import get_latest_results
from rollbook.sinks.snapshots import SnapshotTable
from rollbook.sources.history import HISTORY_SCHEMA


def open_current_estimates(spark: SparkSession, path: str) -> SnapshotTable:
    """Open the current estimates table at ``path``. It is empty until the first merge."""
    return SnapshotTable(spark, path, HISTORY_SCHEMA)


def merge_runs(table: SnapshotTable, batch_df: DataFrame) -> None:
    """Upsert archived rows into the table, keeping the highest ``run_id`` for each survey.

    A newer run replaces all of a survey's rows, the same run inserts any missing cells, and an
    older run is ignored. Batches can therefore arrive out of order or be replayed. The table holds
    one result set per survey, so the cost of rewriting it does not grow with the archive.
    """
    current_df = table.read()
    table.replace(
        get_latest_results(current_df.unionByName(batch_df.select(*current_df.columns)))
    )

"""Backfill streaming jobs by replaying ingested tables in arrival order."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.filesystem import FileSystem
from rollbook.session import overridden
from rollbook.streaming.running import run_available_now
from rollbook.workspace import new_scratch_path

DEFAULT_PERIODS = 3


def _build_period_filters(
    table: DataFrame, arrival_col: str, periods: int
) -> list[Column]:
    """Build filters for consecutive arrival time ranges with roughly equal row counts."""
    quantiles = [step / periods for step in range(1, periods)]
    cutoffs = table.agg(
        F.percentile_approx(F.unix_seconds(arrival_col), quantiles, 100)
    ).first()[0]
    bounds = [
        F.col(arrival_col) <= F.timestamp_seconds(F.lit(cutoff))
        for cutoff in cutoffs or []
    ]
    return [
        ~up_to_start & up_to_end
        for up_to_start, up_to_end in pairwise([F.lit(False), *bounds, F.lit(True)])
    ]


def split_by_period(
    table: DataFrame, arrival_col: str, periods: int = DEFAULT_PERIODS
) -> list[DataFrame]:
    """Split a table into consecutive batches, using time range filters that can be pushed down."""
    return [
        table.where(condition)
        for condition in _build_period_filters(table, arrival_col, periods)
    ]


class Replay:
    """Replays a table as a file stream, adding one period at a time to its source directory."""

    def __init__(
        self, table: DataFrame, arrival_col: str, periods: int = DEFAULT_PERIODS
    ):
        spark = table.sparkSession
        self.periods = periods
        self._folder = new_scratch_path(spark, "replay")
        self._store = FileSystem(spark, self._folder)
        conditions = _build_period_filters(table, arrival_col, periods)
        period = F.coalesce(
            *(F.when(condition, index) for index, condition in enumerate(conditions))
        )
        # One concurrent writer per period avoids a sort before the partitioned write.
        with overridden(
            spark, {"spark.sql.maxConcurrentOutputFileWriters": str(periods + 1)}
        ):
            writer = table.withColumn("period", period).write.partitionBy("period")
            writer.parquet(f"{self._folder}/waiting")
        self._store.make_folder(f"{self._folder}/inbox")
        self.stream = (
            spark.readStream.schema(table.schema)
            .option("recursiveFileLookup", True)
            .parquet(f"{self._folder}/inbox")
        )

    def deliver(self, period: int) -> None:
        """Move a period's staged files, if any, into the stream's source directory."""
        staging_path = f"{self._folder}/waiting/period={period}"
        if self._store.exists(staging_path):
            self._store.move(staging_path, f"{self._folder}/inbox/delivery-{period}")


def backfill(spark: SparkSession, writer: DataStreamWriter, *replays: Replay) -> None:
    """Run a job once per period to simulate scheduled runs, each resuming from the checkpoint."""
    for period in range(max(replay.periods for replay in replays)):
        for replay in replays:
            replay.deliver(period)
        run_available_now(spark, writer)

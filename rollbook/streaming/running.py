"""Start streaming jobs from writers that are fully configured except for the trigger."""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from rollbook.session import overridden

# Survey records may arrive arbitrarily late, so state is never evicted by a watermark.
# It is stored off-heap in RocksDB, with changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query, resuming from its checkpoint.

    State has one partition per core unless the session configures otherwise. The partition count
    is fixed when the query first starts.
    """
    parallelism = str(spark.sparkContext.defaultParallelism)
    defaults = {**_STATE_STORE_DEFAULTS, "spark.sql.shuffle.partitions": parallelism}
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    with overridden(spark, overrides):
        return writer.start()


def run_available_now(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Resume a streaming query from its checkpoint, process all available data, and stop."""
    start(spark, writer.trigger(availableNow=True)).awaitTermination()

"""Streaming ingestion of survey files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.sinks.partitions import read_partitions
from rollbook.sources import archive


def ingest_file_stream(files: DataFrame, folder: str) -> DataStreamWriter:
    """Build a job that appends each file's records or quarantines the file with a reason.

    Spark's file sink commits a batch's records and manifest rows in a single log entry, so each
    file is ingested exactly once and the manifest stays consistent with the records.
    """
    return (
        archive.decode_files(files)
        .writeStream.format("parquet")
        .partitionBy("table")
        .options(path=f"{folder}/landed", checkpointLocation=f"{folder}/progress")
    )


def read_ingested_files(files: DataFrame, folder: str) -> DataFrame:
    """Read the ingestion job's committed output, in the ``archive.decode_files`` schema."""
    schema = archive.get_decoded_schema(files)
    return read_partitions(files.sparkSession, f"{folder}/landed", schema)


def summarize_submissions(ingested_df: DataFrame) -> DataFrame:
    """Return each submission's file counts by status, record count and latest arrival time."""
    statuses = ("loaded", "missing", "unsupported", "unreadable")
    return (
        archive.build_manifest(ingested_df)
        .groupBy("submission_id")
        .agg(
            F.expr("count(*) AS n_files"),
            *(
                F.expr(f"count_if(status = '{status}') AS n_{status}")
                for status in statuses
            ),
            F.expr("coalesce(sum(n_rows), 0) AS n_records"),
            F.expr("max(received_at) AS last_received_at"),
        )
    )

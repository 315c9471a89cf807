"""Streaming jobs, backfilled by replaying the landed tables in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.queries.inputs import load_archive, load_catalog
from rollbook.sources.tables import read_table
from rollbook.streaming import alerts, fieldwork, file_landing, households, indicators
from rollbook.streaming.replay import Replay, backfill
from rollbook.workspace import new_scratch_path


def _build_replay(
    spark: SparkSession, data_dir: str, table_name: str, *columns: str
) -> Replay:
    df = read_table(spark, data_dir, table_name)
    return Replay(df.select(*columns, "received_at") if columns else df, "received_at")


def stream_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all person records and return the final estimates."""
    responses = read_table(spark, data_dir, "persons").drop(
        "record_id", "hhid", "interviewed_at"
    )
    replay = Replay(responses, "received_at")
    output_path = new_scratch_path(spark, "live-estimates")
    job = indicators.stream_estimate_updates(
        replay.stream, load_catalog(spark, data_dir), output_path
    )
    backfill(spark, job, replay)
    return indicators.live_estimates(spark, output_path)


def stream_file_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest or quarantine all survey files and return a summary per submission."""
    replay = _build_replay(spark, data_dir, "survey_files")
    output_path = new_scratch_path(spark, "file-landing")
    backfill(spark, file_landing.ingest_file_stream(replay.stream, output_path), replay)
    return file_landing.summarize_submissions(
        file_landing.read_ingested_files(replay.stream, output_path)
    )


def stream_fieldwork_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records, households, duplicates and late arrivals per survey and interview day."""
    columns = ("survey_id", "record_id", "hhid", "interviewed_at")
    replay = _build_replay(spark, data_dir, "persons", *columns)
    output_path = new_scratch_path(spark, "fieldwork")
    backfill(spark, fieldwork.monitor_fieldwork(replay.stream, output_path), replay)
    return fieldwork.read_daily_progress(spark, output_path)


def stream_household_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match status of every household seen in the person or household stream."""
    person_replay = _build_replay(spark, data_dir, "ghs_persons", "survey_id", "uqnr")
    household_replay = _build_replay(spark, data_dir, "ghs_households")
    output_path = new_scratch_path(spark, "household-match")
    job = households.match_households(
        person_replay.stream, household_replay.stream, output_path
    )
    backfill(spark, job, person_replay, household_replay)
    return households.household_matches(spark, output_path)


def stream_qa_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all archived results and return the quality flags that remain open."""
    replay = Replay(load_archive(spark, data_dir), "archived_at")
    output_path = new_scratch_path(spark, "alerts")
    backfill(spark, alerts.watch_archive(replay.stream, output_path), replay)
    return alerts.open_flags(spark, output_path).read()

"""Track fieldwork progress by survey and interview date, allowing for late or duplicate records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from rollbook.sinks.change_log import ChangeLog

LATE_AFTER_DAYS = 7

_SECONDS_PER_DAY = 24 * 3600
_BLOCK_KEY = ("survey_id", "interview_date", "of_records", "block")


def _open_sightings_log(spark: SparkSession, folder: str) -> ChangeLog:
    schema = (
        "survey_id string, interview_date date, of_records boolean, block bigint,"
        " seen bigint, seen_late bigint, n_deliveries bigint"
    )
    return ChangeLog(spark, f"{folder}/sightings", schema, _BLOCK_KEY)


def monitor_fieldwork(records: DataFrame, folder: str) -> DataStreamWriter:
    """Build a job that tracks the records and households received for each survey and UTC day.

    Streaming queries do not support distinct counts, and deduplicating would shuffle every copy of
    a record to one task. IDs are instead stored in bitmaps of 64 consecutive IDs per block. Setting
    a bit is idempotent, duplicates are merged before the shuffle, and sequential IDs keep the state
    small.
    """
    date_sql = f"date_from_unix_date(int(floor(unix_seconds(interviewed_at) / {_SECONDS_PER_DAY})))"
    delay_sql = "unix_micros(received_at) - unix_micros(interviewed_at)"
    bitmaps = (
        records.dropna(subset="interviewed_at")
        .selectExpr(
            "survey_id",
            f"{date_sql} AS interview_date",
            f"{delay_sql} > {LATE_AFTER_DAYS * _SECONDS_PER_DAY * 10**6} AS late",
            "stack(2, true, record_id, false, hhid) AS (of_records, id)",
        )
        .dropna(subset="id")
        .selectExpr(
            "*", "shiftright(id, 6) AS block", "shiftleft(1L, int(id & 63)) AS bit"
        )
        .groupBy(*_BLOCK_KEY)
        .agg(
            F.expr("bit_or(bit) AS seen"),
            F.expr("bit_or(if(late, bit, 0)) AS seen_late"),
            F.expr("count(*) AS n_deliveries"),
        )
    )
    return (
        bitmaps.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/progress")
        .foreachBatch(_open_sightings_log(records.sparkSession, folder).record)
    )


def read_daily_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily counts of households and of distinct, duplicate and late records seen so far."""
    record_count_sql = "sum(if(of_records, bit_count(seen), 0))"
    return (
        _open_sightings_log(spark, folder)
        .read()
        .groupBy("survey_id", "interview_date")
        .agg(
            F.expr(f"{record_count_sql} AS n_records"),
            F.expr(
                f"sum(if(of_records, n_deliveries, 0)) - {record_count_sql} AS n_resent"
            ),
            F.expr("sum(if(of_records, 0, bit_count(seen))) AS n_households"),
            F.expr("sum(if(of_records, bit_count(seen_late), 0)) AS n_late"),
        )
    )

"""Tests for streaming jobs. For each input batch, the job is restarted and its output checked."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from rollbook.queries.streams import stream_file_landing
from rollbook.session import overridden
from rollbook.sinks.change_log import ChangeLog
from rollbook.sources import archive
from rollbook.sources.tables import SCHEMAS
from rollbook.streaming import alerts, fieldwork, file_landing, households, indicators
from rollbook.streaming.replay import split_by_period
from rollbook.streaming.running import run_available_now
from tests import brute_force
from tests.builders import (
    NOON,
    SURVEY_ID,
    make_archive_df,
    make_catalog,
    cell,
    make_df,
    make_household_row,
    make_person_rows,
    read_table_rows,
    survey,
)
from tests.comparison import assert_same_rows, collect_sorted_rows


class Inbox:
    def __init__(self, spark, folder, table):
        self.spark = spark
        self.table = table
        self.path = folder / table
        self.path.mkdir()
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(self.path))

    def deliver(self, rows):
        rows = make_df(self.spark, self.table, rows).coalesce(1)
        rows.write.mode("append").parquet(str(self.path))


def test_late_sex_code_relabels_earlier_records_after_crash_recovery(
    spark, tmp_path, monkeypatch
):
    inbox = Inbox(spark, tmp_path, "persons")
    output_dir = str(tmp_path)

    def run_batch():
        run_available_now(
            spark,
            indicators.stream_estimate_updates(
                inbox.stream, make_catalog(spark), output_dir
            ),
        )
        return dict(
            collect_sorted_rows(indicators.live_estimates(spark, output_dir), *columns)
        )

    columns = ("group_value", "n_unweighted")
    inbox.deliver(make_person_rows(5, sex=0) + make_person_rows(6, sex=1))
    assert run_batch() == {"total": 11, "male": 5, "female": 6}

    inbox.deliver(make_person_rows(1, sex=0) + make_person_rows(1, sex=9, age=70))
    original_replace = indicators.replace_together

    def crash_after_writing(*args):
        original_replace(*args)
        raise RuntimeError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(indicators, "replace_together", crash_after_writing)
        run_batch()
    assert run_batch() == {"total": 12, "0": 6, "male": 6}


def test_batch_overwrites_only_affected_survey_partitions(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "persons")
    output_dir = str(tmp_path)
    catalog = make_catalog(spark, survey("A"), survey("B"))
    files = []
    for rows in (
        make_person_rows(10) + make_person_rows(10, "TST_2023_B"),
        make_person_rows(1),
    ):
        inbox.deliver(rows)
        run_available_now(
            spark, indicators.stream_estimate_updates(inbox.stream, catalog, output_dir)
        )
        files.append(set(tmp_path.glob("estimates/*/part-*")))
    assert {path.parent.name for path in files[0] & files[1]} == {
        "survey_id=TST_2023_B"
    }
    totals_df = indicators.live_estimates(spark, output_dir).where(
        "group_name = 'total'"
    )
    assert collect_sorted_rows(totals_df, "survey_id", "n_unweighted") == [
        (SURVEY_ID, 11),
        ("TST_2023_B", 10),
    ]


def test_change_log_reads_bounded_number_of_batches(spark, tmp_path):
    schema = "key int, value int"
    log = ChangeLog(spark, str(tmp_path), schema, ["key"], max_batches=2)
    assert log.read().isEmpty()
    for batch_id in (0, 1, 1, 2, 3, 4):
        log.record(
            make_df(spark, schema, [{"key": batch_id % 3, "value": batch_id}]), batch_id
        )
    assert collect_sorted_rows(log.read()) == [(0, 3), (1, 4), (2, 2)]
    assert len({path.rpartition("/")[0] for path in log.read().inputFiles()}) == 2


def test_duplicates_count_as_resent_within_and_across_batches(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "persons")
    output_dir = str(tmp_path)
    week = timedelta(days=7)
    on_time = make_person_rows(
        record_id=1, hhid=1, interviewed_at=NOON, received_at=NOON + week
    )
    late = make_person_rows(
        record_id=-1,
        hhid=1,
        interviewed_at=NOON,
        received_at=NOON + week + timedelta.resolution,
    )
    missing_hhid = make_person_rows(record_id=65, interviewed_at=NOON)
    missing_date = make_person_rows(record_id=4)
    batches = [
        (on_time * 2, (1, 1, 1, 0)),
        (on_time + late * 2 + missing_hhid + missing_date, (3, 3, 1, 1)),
    ]
    for rows, expected_counts in batches:
        inbox.deliver(rows)
        with overridden(spark, {"spark.sql.session.timeZone": "Pacific/Kiritimati"}):
            run_available_now(
                spark, fieldwork.monitor_fieldwork(inbox.stream, output_dir)
            )
        progress_df = fieldwork.read_daily_progress(spark, output_dir)
        assert collect_sorted_rows(progress_df) == [
            (SURVEY_ID, date(2023, 3, 1), *expected_counts)
        ]


def test_household_join_accepts_either_side_arriving_first(spark, tmp_path):
    person_inbox = Inbox(spark, tmp_path, "ghs_persons")
    household_inbox = Inbox(spark, tmp_path, "ghs_households")

    def run_batch(household_ids, household_rows):
        person_inbox.deliver(
            {"survey_id": SURVEY_ID, "uqnr": household_id}
            for household_id in household_ids
        )
        household_inbox.deliver(household_rows)
        run_available_now(
            spark,
            households.match_households(
                person_inbox.stream, household_inbox.stream, str(tmp_path)
            ),
        )
        return collect_sorted_rows(
            households.household_matches(spark, str(tmp_path)).drop("survey_id")
        )

    assert run_batch([1, 1, None], [make_household_row(2, 9, row_id=7)]) == [
        (1, 2, 0, "no_household", None),
        (2, 0, 1, "no_persons", 9),
    ]
    assert run_batch(
        [2], [make_household_row(2, 4, row_id=3), make_household_row(None, 1, row_id=1)]
    ) == [
        (1, 2, 0, "no_household", None),
        (2, 1, 2, "matched", 4),
    ]


def test_alerts_reflect_latest_run(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "stored_estimates")
    output_dir = str(tmp_path)
    batches = [
        ([cell(0.1, "sex/male", run_id=2)], []),
        ([cell(0.9, "sex/female", run_id=2), cell(7.0, run_id=1)], [(2, "SEX_GAP")]),
        ([cell(0.5, run_id=3)], []),
    ]
    for rows, expected in batches:
        inbox.deliver(rows)
        run_available_now(spark, alerts.watch_archive(inbox.stream, output_dir))
        assert (
            collect_sorted_rows(
                alerts.open_flags(spark, output_dir).read(), "run_id", "flag_code"
            )
            == expected
        )


def test_each_file_is_ingested_exactly_once(spark, tmp_path):
    inbox = Inbox(spark, tmp_path, "survey_files")
    output_dir = str(tmp_path)
    for file_id, content in enumerate([b"a\n1\n2\n", None, b"b\n3\n"]):
        inbox.deliver([{"file_id": file_id, "file_format": "csv", "content": content}])
        run_available_now(
            spark, file_landing.ingest_file_stream(inbox.stream, output_dir)
        )
    ingested_df = file_landing.read_ingested_files(inbox.stream, output_dir)
    assert collect_sorted_rows(
        archive.get_loaded_records(ingested_df), "file_id", "texts"
    ) == [
        (0, {"a": "1"}),
        (0, {"a": "2"}),
        (2, {"b": "3"}),
    ]
    assert collect_sorted_rows(
        archive.get_quarantined_files(ingested_df), "file_id", "status"
    ) == [(1, "missing")]


def test_ingestion_stats_match_brute_force(spark, data_dir):
    stats_by_submission = defaultdict(Counter)
    for file in read_table_rows(data_dir, "survey_files"):
        _, status, columns = brute_force.parse_survey_file(file)
        stats = stats_by_submission[file["submission_id"]]
        stats.update({"n_files": 1, f"n_{status}": 1})
        stats["n_records"] += len(next(iter(columns.values()))) if columns else 0
        stats["latest"] = max(stats["latest"], int(file["received_at"].timestamp()))
    actual_df = stream_file_landing(spark, data_dir).selectExpr(
        "* EXCEPT (last_received_at)", "unix_seconds(last_received_at) AS latest"
    )
    expected = (
        (key, *(stats[name] for name in actual_df.columns[1:]))
        for key, stats in stats_by_submission.items()
    )
    assert_same_rows(collect_sorted_rows(actual_df), expected)


def test_split_by_period_returns_each_row_once_in_order(spark):
    timestamps = [NOON + timedelta(days=n // 2, microseconds=n) for n in range(12)]
    archive_df = make_archive_df(
        spark, *(cell(0.5, run_id=n, archived_at=t) for n, t in enumerate(timestamps))
    )
    batches = [
        sorted(collect_sorted_rows(batch, "run_id"))
        for batch in split_by_period(archive_df, "archived_at")
    ]
    assert len(batches) == 3 and all(batches)
    assert [run_id for batch in batches for (run_id,) in batch] == list(range(12))

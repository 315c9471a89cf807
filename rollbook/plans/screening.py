"""Validate microdata before estimation and quarantine invalid records."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.filesystem import parallel_map
from rollbook.operators.catalog import Catalog
from rollbook.operators.harmonize import ALL_CONCEPTS, with_normalized_sex
from rollbook.operators.scaling import repartition_by_row_count, get_num_partitions
from rollbook.operators.screening import (
    build_scorecards,
    find_sex_shifts_and_conflicts,
    with_rule_violations,
)
from rollbook.plans.intake import Intake, LandedTables
from rollbook.session import overridden
from rollbook.sinks.partitions import read_partitions
from rollbook.workspace import checkpointed, written

_HOUSEHOLD_ID_COLUMNS = ("hhid", "uqnr")
# Person records expand to several times their compressed size in task memory.
_SHUFFLED_BYTES_PER_TASK = "16m"


def screen_surveys(
    catalog: Catalog, tables: LandedTables, output_dir: str
) -> DataFrame:
    """Split harmonized records into valid and invalid tables and return per-survey scorecards.

    Records are deduplicated and written to a new directory. ``passed`` holds the valid records,
    partitioned by survey, and ``quarantine`` holds the invalid ones with their ``broken_rules``.
    ``left_out`` lists the surveys with no records or a missing required variable, with the reason.
    """
    spark = catalog.surveys.sparkSession
    sources = (tables.default, *tables.by_preparation.values())
    n_households = sum(
        data.households.count() for data in sources if data.households is not None
    )
    tables_with_ids = replace(tables, keep=("record_id", *_HOUSEHOLD_ID_COLUMNS))
    with overridden(spark, _get_partition_config(spark, n_households)):
        intake = tables_with_ids.intake(catalog, ALL_CONCEPTS)
    # The report already counts the records, so materialize it first and use it to size partitions.
    intake = replace(intake, report=checkpointed(intake.report))
    n_records = intake.report.select(F.sum("n_persons")).first()[0] or 0
    with overridden(spark, _get_partition_config(spark, n_records)):
        return _screen_records(catalog, intake, output_dir, n_records)


def _get_partition_config(spark: SparkSession, n_records: int) -> dict[str, str]:
    """Return Spark settings that scale scan, join and sort parallelism with the record count.

    Unlike fixed partitioning, this lets Spark split a large survey or household across tasks. Size
    settings already configured on the session are preserved.
    """
    n_tasks = get_num_partitions(spark, n_records)
    partitions_key = "spark.sql.shuffle.partitions"
    defaults = {
        "spark.sql.files.minPartitionNum": str(n_tasks),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": _SHUFFLED_BYTES_PER_TASK,
    }
    overrides = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    return {
        **overrides,
        partitions_key: str(max(n_tasks, int(spark.conf.get(partitions_key)))),
    }


def _screen_records(
    catalog: Catalog, intake: Intake, output_dir: str, n_records: int
) -> DataFrame:
    with_household_id = intake.persons.withColumn(
        "household", F.coalesce(*_HOUSEHOLD_ID_COLUMNS)
    )
    records = with_household_id.drop(*_HOUSEHOLD_ID_COLUMNS)
    # Duplicates are rare, so map-side deduplication would buffer entire input splits for no gain.
    deduplicated = written(
        repartition_by_row_count(records, n_records, *records.columns).distinct(),
        "persons",
    )
    shifts, conflicts = find_sex_shifts_and_conflicts(deduplicated)
    persons = with_normalized_sex(deduplicated, shifts, catalog)
    screened = with_rule_violations(
        persons.select("record_id", "survey_id", "household", *ALL_CONCEPTS),
        conflicts,
        catalog,
    )

    # Rebalance to write one file per small survey and split large surveys across tasks.
    passed = screened.where("size(broken_rules) = 0").drop("broken_rules")
    writers = {
        "passed": passed.hint("rebalance", "survey_id").write.partitionBy("survey_id"),
        "quarantine": screened.where("size(broken_rules) > 0").write,
        "left_out": intake.report.where("status != 'done'").write,
    }
    parallel_map(lambda name: writers[name].parquet(f"{output_dir}/{name}"), writers)
    valid, quarantined = (
        read_partitions(
            deduplicated.sparkSession, f"{output_dir}/{name}", screened.schema
        )
        for name in ("passed", "quarantine")
    )
    return build_scorecards(valid.unionByName(quarantined))

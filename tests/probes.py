"""Helpers for measuring job counts, task counts and bytes read in a local Spark session."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


def get_bytes_read(spark: SparkSession) -> int:
    """Return the cumulative number of bytes Hadoop has read from local files."""
    fs_stats = (
        spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )
    return sum(stats.getBytesRead() for stats in fs_stats)


def count_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the number of Spark jobs it triggers across all threads."""
    baseline_job_id = _next_job_id(spark)
    action()
    return _next_job_id(spark) - baseline_job_id - 1


def count_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the task count of its largest stage across all threads."""
    baseline_job_id = _next_job_id(spark)
    tracker = spark.sparkContext.statusTracker()
    action()
    jobs = map(tracker.getJobInfo, range(baseline_job_id + 1, _next_job_id(spark)))
    stages = (
        tracker.getStageInfo(stage_id)
        for job in jobs
        if job
        for stage_id in job.stageIds
    )
    return max(stage.numTasks for stage in stages if stage)


def _next_job_id(spark: SparkSession) -> int:
    context = spark.sparkContext
    job_group_id = uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    spark.range(1).collect()
    context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    return max(context.statusTracker().getJobIdsForGroup(job_group_id))

"""Tests that corpus jobs return the same rows when shuffle output is lost mid-run."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pytest

import corpus_pipeline
from rollbook.llm import queries

# Space worker losses by job count, not time, so no stage exhausts its retries on a slow machine.
JOBS_BETWEEN_WORKER_LOSSES = 4


def run_with_worker_losses(spark, action):
    """Run `action` while simulating losses of the only worker. Return (result, loss count)."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    n_losses = next_loss_job_id = 0
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(action)
        while wait([future], timeout=0.02).not_done:
            if (
                job_id := max(tracker.getActiveJobsIds(), default=-1)
            ) >= next_loss_job_id:
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")
                n_losses, next_loss_job_id = (
                    n_losses + 1,
                    job_id + JOBS_BETWEEN_WORKER_LOSSES,
                )
    return future.result(), n_losses


def hard_negatives(spark, data_dir):
    return queries.mine_sample_hard_negatives(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        queries.sharded_documents,
        queries.top_neighbours,
        queries.document_probabilities,
        queries.embedding_duplicates,
        hard_negatives,
        queries.document_quality,
        queries.benchmark_matches,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, data_root, job):
    def run_job():
        return Counter(
            repr(
                [
                    round(value, 6) if isinstance(value, float) else value
                    for value in row
                ]
            )
            for row in job(spark, str(data_root / "sf0.001")).collect()
        )

    recovered_rows, n_losses = run_with_worker_losses(spark, run_job)
    assert n_losses and recovered_rows
    assert recovered_rows == run_job()

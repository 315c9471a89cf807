"""Test that corpus jobs restore the session config and clean up intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from rollbook.llm import queries
from rollbook.llm.frames import use_small_batches, materialize, stores_only_its_result
from rollbook.session import overridden
from rollbook.workspace import get_shared_folder

BATCH_SIZE_KEY = "spark.sql.parquet.columnarReaderBatchSize"


def tables(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).iterdir())


@pytest.mark.parametrize(
    "job",
    [
        queries.packed_documents,
        queries.top_neighbours,
        queries.document_probabilities,
        queries.embedding_duplicates,
        queries.repeated_passages,
        queries.source_mix,
        queries.document_languages,
        queries.document_quality,
    ],
)
def test_job_removes_intermediate_tables_and_restores_config(spark, data_root, job):
    tables_before = tables(spark)
    conf_before = spark.conf.getAll
    result_df = job(spark, str(data_root / "sf0.001"))
    assert len(tables(spark) - tables_before) == 1
    assert spark.conf.getAll == conf_before and BATCH_SIZE_KEY not in conf_before
    assert result_df.collect()


def test_failed_step_removes_tables_and_restores_config(spark):
    @stores_only_its_result
    def failing_step(df):
        materialize(df, "half-done")
        raise ValueError(spark.conf.get(BATCH_SIZE_KEY))

    tables_before = tables(spark)
    conf_before = spark.conf.getAll
    with pytest.raises(ValueError, match="512"):
        failing_step(spark.range(3))
    assert (tables(spark), spark.conf.getAll) == (tables_before, conf_before)


def test_preserves_user_configured_batch_size(spark):
    with overridden(spark, {BATCH_SIZE_KEY: "77"}):
        with use_small_batches(spark):
            assert spark.conf.get(BATCH_SIZE_KEY) == "77"
        assert spark.conf.get(BATCH_SIZE_KEY) == "77"

"""Persist intermediate results to shared cluster storage so they survive executor loss."""

import re
import tempfile
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_LOCAL_MASTER_PATTERN = re.compile(r"local(\[.*\])?")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, setting it on the SparkContext if needed.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _LOCAL_MASTER_PATTERN.fullmatch(sc.master):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="rollbook-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint a summary DataFrame so downstream steps can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, prefix: str) -> DataFrame:
    """Materialize a large DataFrame as a Parquet table and read it back.

    Unlike a checkpoint, the table is compressed, supports column pruning, and has size
    statistics that Spark uses to choose join strategies.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)

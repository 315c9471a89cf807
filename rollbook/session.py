"""SparkSession setup for the CLI, and context managers for temporary config overrides."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A full run generates about 300 classes; cache them for reuse by later survey batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing the Python call site of every column operation slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SMALL_FILE_BYTES = 128 << 10
# Up to this many paths, a distributed listing job is not worth the overhead.
_PARALLEL_LISTING_THRESHOLD = 128

_FILE_SCANS_LOCK = Lock()
_ACTIVE_FILE_SCANS: Counter[SparkSession] = Counter()
_FILE_SETTINGS: dict[SparkSession, ExitStack] = {}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName("rollbook")
    return builder.config(
        map={**_DEFAULT_SPARK_CONFIG, **(settings or {})}
    ).getOrCreate()


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override Spark SQL settings within a ``with`` block and restore them on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def many_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure Spark to list and read hundreds of small files per task.

    By default, Spark launches one listing task per input path and one read task per 32 files.
    Contexts may overlap across threads; the settings are restored when the last one exits.
    """
    parallelism = spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": str(
            _PARALLEL_LISTING_THRESHOLD
        ),
        "spark.sql.files.openCostInBytes": str(_SMALL_FILE_BYTES),
    }
    with _FILE_SCANS_LOCK:
        if not _ACTIVE_FILE_SCANS[spark]:
            _FILE_SETTINGS[spark] = ExitStack()
            _FILE_SETTINGS[spark].enter_context(overridden(spark, settings))
        _ACTIVE_FILE_SCANS[spark] += 1
    try:
        yield
    finally:
        with _FILE_SCANS_LOCK:
            _ACTIVE_FILE_SCANS[spark] -= 1
            if not _ACTIVE_FILE_SCANS[spark]:
                del _ACTIVE_FILE_SCANS[spark]
                _FILE_SETTINGS.pop(spark).close()

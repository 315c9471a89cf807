"""Input loaders shared across jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rollbook.operators.catalog import Catalog
from rollbook.operators.harmonize import harmonize, harmonize_as_coded
from rollbook.sources.tables import read_table

# Default countries for filtered runs. Codes are matched case-insensitively.
PILOT_COUNTRIES = ("xaa", "XAB", "Xac", "XAV")


def load_catalog(spark: SparkSession, data_dir: str, measure: bool = True) -> Catalog:
    """Load the catalog of accepted surveys from ``data_dir``."""
    return Catalog.from_table(read_table(spark, data_dir, "survey_catalog"), measure)


def load_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored estimates from all previous runs."""
    return read_table(spark, data_dir, "stored_estimates")


def load_persons(
    spark: SparkSession,
    data_dir: str,
    concepts: Sequence[str],
    keep: Sequence[str] = (),
) -> tuple[DataFrame, Catalog]:
    """Load harmonized person records and their catalog."""
    catalog = load_catalog(spark, data_dir)
    return (
        harmonize(read_table(spark, data_dir, "persons"), catalog, concepts, keep),
        catalog,
    )


def load_persons_as_coded(
    spark: SparkSession,
    data_dir: str,
    concepts: Sequence[str],
    indicator: str | None = None,
) -> tuple[DataFrame, Catalog]:
    """Load persons ready for aggregation and their catalog, optionally filtered to one indicator."""
    catalog = load_catalog(spark, data_dir)
    catalog = catalog.only(indicator) if indicator else catalog
    records = catalog.prune(read_table(spark, data_dir, "persons"))
    return harmonize_as_coded(records, catalog, concepts), catalog

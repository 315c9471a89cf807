"""Jobs that land raw input as tables, so that expensive reads happen only once."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame

from rollbook.operators.catalog import Catalog
from rollbook.operators.harmonize import check_bindings, harmonize, get_variable_columns
from rollbook.sinks.partitions import read_partitions
from rollbook.sinks.snapshots import SnapshotTable
from rollbook.sources import archive


def land_files(
    files: DataFrame,
    landing_dir: str,
    columns: Collection[str] | DataFrame | None = None,
    formats: Sequence[str] = archive.STANDARD_FORMATS,
) -> DataFrame:
    """Decode survey files into a new directory and return the landed data.

    The partitions ``table=records``, ``table=files`` and ``table=quarantine`` hold the records,
    loaded files and rejected files. The ``archive`` module provides a getter for each.
    """
    decoded = archive.decode_files(files, columns, formats)
    decoded.write.partitionBy("table").parquet(landing_dir)
    return read_partitions(files.sparkSession, landing_dir, decoded.schema)


def get_or_create_manifest(files: DataFrame, manifest_dir: str) -> DataFrame:
    """Return each file's status and variables, caching them in ``manifest_dir`` on first use.

    Statuses match those of ``land_files``, but no records are landed. Once the manifest exists, no
    survey file is reopened; use ``ArchiveIndex`` for an archive that changes over time.
    """
    schema = archive.get_decoded_schema(files)
    table = SnapshotTable(files.sparkSession, manifest_dir, schema.toDDL())
    if not table.version():
        table.replace(archive.decode_files(files, columns=()))
    return archive.build_manifest(table.read())


def land_harmonized(
    records: DataFrame, catalog: Catalog, landing_dir: str
) -> DataFrame:
    """Write harmonized ``persons`` to a new directory, partitioned by survey, and read them back.

    Also writes a ``left_out`` table listing the surveys with a required field that does not map to
    any variable in the records.
    """
    excluded_surveys = check_bindings(catalog, get_variable_columns(records)).where(
        "missing_fields != ''"
    )
    excluded_surveys.select("survey_id", "missing_fields").write.parquet(
        f"{landing_dir}/left_out"
    )
    persons = harmonize(records, catalog, keep=["record_id"])
    persons = persons.select(
        "record_id", *(c for c in persons.columns if c != "record_id")
    )
    persons.write.partitionBy("survey_id").parquet(f"{landing_dir}/persons")
    return read_partitions(
        records.sparkSession, f"{landing_dir}/persons", persons.schema
    )

"""Builders for synthetic test data. No row describes a real person, survey or country."""

import csv
import io
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.operators.catalog import Catalog
from rollbook.sources.tables import ASSET_COLUMNS, SCHEMAS

SURVEY_ID = "TST_2023_A"
NOON = datetime(2023, 3, 1, 12, tzinfo=UTC)

_SURVEY_DEFAULTS = {
    "country_iso3": "TST",
    "country_name": "Testland",
    "survey_year": 2023,
    "survey_type": "MHHS",
    "file_path": "a.csv",
    "file_format": "csv",
    "weight_var": "wgt",
    "strata_var": "strata",
    "psu_var": "psu",
    "age_var": "age",
    "sex_var": "sex",
    "school_attendance_var": "attend",
    "highest_grade_var": "grade",
    "literacy_var": "literate",
    "literacy_value_literate": 1,
    "urban_rural_var": "urbrur",
    "urban_value": 1,
    "wealth_quintile_var": "wealth",
    "ethnicity_var": "ethnic",
    "disability_var": "disab",
    "indicators": "oosr",
}


def make_df(spark: SparkSession, schema: str, rows: Iterable[dict]) -> DataFrame:
    """Build a DataFrame. ``schema`` is a source table name or DDL; omitted columns are null."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def survey(name: str = "A", **overrides) -> dict:
    row = {**_SURVEY_DEFAULTS, "survey_name": name, **overrides}
    return {"survey_id": f"{row['country_iso3']}_{row['survey_year']}_{name}", **row}


def make_catalog(spark: SparkSession, *surveys: dict) -> Catalog:
    return Catalog.from_table(make_df(spark, "survey_catalog", surveys or [survey()]))


def make_person_rows(n: int = 1, survey_id: str = SURVEY_ID, **cells) -> list[dict]:
    """Build ``n`` identical raw person records (default: female, age 8, in school, weight 1)."""
    raw = {"wgt": 1, "age": 8, "sex": 2, "attend": 1, "received_at": NOON, **cells}
    typed_columns = ("record_id", "hhid", "interviewed_at", "received_at")
    record = {
        k: v if v is None or k in typed_columns else str(v) for k, v in raw.items()
    }
    return [{"survey_id": survey_id, **record}] * n


def make_persons_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(
        spark, "persons", ({"record_id": i, **row} for i, row in enumerate(rows))
    )


def make_household_row(
    uqnr: int | None, n_assets: int, survey_id: str = SURVEY_ID, **overrides
) -> dict:
    """Build a row for a household that owns the first ``n_assets`` assets."""
    responses = {name: 1 if i < n_assets else 2 for i, name in enumerate(ASSET_COLUMNS)}
    return {
        "survey_id": survey_id,
        "uqnr": uqnr,
        "received_at": NOON,
        **responses,
        **overrides,
    }


def make_households_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(
        spark, "ghs_households", ({"row_id": i, **row} for i, row in enumerate(rows))
    )


def cell(estimate: float | None, subgroup: str = "total/total", **overrides) -> dict:
    """Build an archived estimate row (default: primary out-of-school rate, sample size 100)."""
    group_name, group_value = subgroup.split("/", 1)
    return {
        "run_id": 1,
        "survey_id": SURVEY_ID,
        "country_iso3": "TST",
        "survey_year": 2023,
        "indicator": "oosr",
        "level": "primary",
        "group_name": group_name,
        "group_value": group_value,
        "estimate": estimate,
        "n_unweighted": 100,
        "archived_at": NOON,
        **overrides,
    }


def make_archive_df(spark: SparkSession, *cells: dict) -> DataFrame:
    return make_df(spark, "stored_estimates", cells)


def make_csv_text(rows: list[dict]) -> str:
    """Serialize rows as CSV with a header, excluding the columns added during ingestion."""
    fieldnames = [
        n
        for n in dict.fromkeys(k for row in rows for k in row)
        if n not in _INGESTION_COLUMNS
    ]
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, fieldnames, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue()


_INGESTION_COLUMNS = ("survey_id", "received_at")


def read_csv(path: Path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def make_stata_bytes(columns: dict, **options) -> bytes:
    buffer = io.BytesIO()
    pd.DataFrame(columns).to_stata(buffer, write_index=False, **options)
    return buffer.getvalue()


def make_parquet_bytes(columns: dict) -> bytes:
    buffer = io.BytesIO()
    pq.write_table(pa.table(columns), buffer)
    return buffer.getvalue()


def corrupt_parquet_column(content: bytes, column_index: int) -> bytes:
    """Return the Parquet bytes with one column chunk corrupted and the footer intact."""
    chunk = (
        pq.ParquetFile(io.BytesIO(content)).metadata.row_group(0).column(column_index)
    )
    start = chunk.dictionary_page_offset
    size = chunk.total_compressed_size
    return content[:start] + b"\xff" * size + content[start + size :]


def inject_checksum_failure(path: Path) -> Path:
    """Write a mismatched CRC sidecar for a valid local file so that Hadoop fails to read it."""
    crc_path = path.with_name(f".{path.name}.crc")
    crc_path.write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(path.stat().st_size // 128 + 4)
    )
    return crc_path


def make_files_df(spark: SparkSession, *files: dict) -> DataFrame:
    """Build a survey files DataFrame with IDs starting at 1 (default: CSV, submission 1)."""
    defaults = {"submission_id": 1, "file_format": "csv", "received_at": NOON}
    rows = (
        {"file_id": file_id, "file_path": f"{file_id}.dat", **defaults, **file}
        for file_id, file in enumerate(files, start=1)
    )
    return make_df(spark, "survey_files", rows)


def make_control_files_df(spark: SparkSession, *contents: str | None) -> DataFrame:
    """Build a control files DataFrame with submission IDs starting at 1."""
    rows = (
        {"submission_id": i, "content": text}
        for i, text in enumerate(contents, start=1)
    )
    return make_df(spark, "control_files", rows)


def read_table_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

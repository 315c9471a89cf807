"""Schemas and readers for the ingested tables, each stored at ``<data_dir>/<name>.parquet``.

* ``survey_catalog``: the accepted control table, one row per survey.
* ``persons``: the union of most surveys' person files, with values as raw strings.
* ``ghs_persons`` and ``ghs_households``: general household survey data, as numeric codes.
* ``stored_estimates``: the archived results of earlier runs.
* ``control_files`` and ``survey_files``: submissions from country teams, one whole file per row.
* ``census_counts`` and ``countries``: population counts and the region of each country.

Schemas are explicit, so opening a table triggers no Spark job and streaming reads can reuse them.
"""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Columns of a survey configuration, in the order of the control file template.
CONTROL_FIELDS = {
    "country_iso3": "string",
    "country_name": "string",
    "survey_year": "int",
    "survey_name": "string",
    "survey_type": "string",
    "file_path": "string",
    "file_format": "string",
    "weight_var": "string",
    "strata_var": "string",
    "psu_var": "string",
    "age_var": "string",
    "sex_var": "string",
    "school_attendance_var": "string",
    "school_attendance_value_yes": "int",
    "highest_grade_var": "string",
    "highest_level_var": "string",
    "literacy_var": "string",
    "literacy_value_literate": "int",
    "urban_rural_var": "string",
    "urban_value": "int",
    "wealth_quintile_var": "string",
    "ethnicity_var": "string",
    "disability_var": "string",
    "age_primary_min": "int",
    "age_primary_max": "int",
    "age_lower_secondary_min": "int",
    "age_lower_secondary_max": "int",
    "age_upper_secondary_min": "int",
    "age_upper_secondary_max": "int",
    "indicators": "string",
    "notes": "string",
}

# Asset ownership columns in general household surveys: 1 = owned, 2 = not owned, 9 = unknown.
ASSET_PREFIX = "hwl_assets_"
ASSET_COLUMNS = tuple(
    ASSET_PREFIX + asset
    for asset in "tv fridge estove washm comp ac microw geyser paytv vac dishw freezer".split()
)

# ID and timestamp columns of an ingested record. All other columns are survey variables.
BOOKKEEPING_COLUMNS = frozenset(
    {
        "record_id",
        "survey_id",
        "hhid",
        "uqnr",
        "personnr",
        "interviewed_at",
        "received_at",
    }
)

_PERSON_VARIABLES = (
    "wgt wgt_cal strata psu age sex attend grade edlevel literate urbrur wealth ethnic disab"
    " hh_wgt state ea hh_age hh_sex hh_attend hh_grade hh_edlevel hh_literacy hh_urbrur"
    " hh_windex5 hh_ethnic"
).split()

SCHEMAS = {
    "survey_catalog": (
        "survey_id string, "
        + ", ".join(f"{name} {dtype}" for name, dtype in CONTROL_FIELDS.items())
    ),
    "persons": (
        "record_id bigint, survey_id string, hhid bigint, interviewed_at timestamp,"
        " received_at timestamp, "
        + ", ".join(f"{name} string" for name in _PERSON_VARIABLES)
    ),
    "ghs_persons": (
        "record_id bigint, survey_id string, uqnr bigint, personnr int, age double, sex int,"
        " edu_attend int, education int, edu_grde int, population double, geotype int,"
        " stratum string, psu string, person_wgt double, disab int, received_at timestamp"
    ),
    "ghs_households": (
        "row_id bigint, survey_id string, uqnr bigint, received_at timestamp, "
        + ", ".join(f"{name} int" for name in ASSET_COLUMNS)
    ),
    "stored_estimates": (
        "run_id bigint, survey_id string, country_iso3 string, survey_year int, indicator string,"
        " level string, group_name string, group_value string, estimate double,"
        " n_unweighted bigint, archived_at timestamp"
    ),
    "control_files": "submission_id bigint, submitted_at timestamp, content string",
    "survey_files": (
        "file_id bigint, submission_id bigint, file_path string, file_format string,"
        " text_encoding string, received_at timestamp, content binary"
    ),
    "census_counts": (
        "country_iso3 string, census_year int, sex int, urban int, age_group string,"
        " population bigint"
    ),
    "countries": "country_iso3 string, world_region string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an ingested table from a Parquet file or directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def create_empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema string."""
    null_row_df = spark.range(1).selectExpr(f"CAST(NULL AS struct<{schema}>) AS row")
    return null_row_df.select("row.*").limit(0)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side rows, as a local relation with known size statistics."""
    struct_type = StructType.fromDDL(schema)
    row_dicts = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct_type)), struct_type
    )

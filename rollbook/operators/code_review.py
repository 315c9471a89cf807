"""Report how a submitted survey's codes map to harmonized values, for the submitter to review."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog, variable_name_sql
from rollbook.operators.harmonize import to_canonical_value, extract_landed_codes
from rollbook.sources import archive
from rollbook.vocabulary import CONCEPTS

CODED_CONCEPTS = tuple(
    c for c in CONCEPTS if c.name == "sex" or c.kind in ("flag", "quintile")
)


def review_codes(landed: DataFrame, catalog: Catalog) -> DataFrame:
    """List each coded variable's observed codes with their label, harmonized value and frequency.

    Each survey in the catalog must have the ``file_id`` and ``n_persons`` of its landed file.
    """
    keys = list(catalog.keys)
    counts = (
        extract_landed_codes(
            archive.get_loaded_records(landed), catalog, CODED_CONCEPTS
        )
        .unpivot(keys, [concept.field for concept in CODED_CONCEPTS], "field", "code")
        .dropna(subset="code")
        .groupBy(*keys, "field", "code")
        .agg(F.count("*").alias("n_records"))
    )
    labels = archive.build_manifest(landed).selectExpr("file_id", "inline(variables)")

    def dispatch_on_field(build_expr):
        return F.coalesce(
            *(F.when(F.col("field") == c.field, build_expr(c)) for c in CODED_CONCEPTS)
        )

    # Each window partition holds the distinct codes of one variable in one file.
    is_zero_one_coded = F.bool_and(F.col("code").isin(0, 1)).over(
        Window.partitionBy(*keys, "field")
    )
    sex_shift = ((F.col("field") == "sex_var") & is_zero_one_coded).cast("int")
    label_entry = (
        "get(filter(value_labels, entry -> startswith(entry, code || '=')), 0)"
    )
    return (
        counts.withColumn("sex_shift", sex_shift)
        .join(catalog.lookup(catalog.surveys), keys)
        .withColumn(
            "name",
            dispatch_on_field(lambda concept: F.expr(variable_name_sql(concept.field))),
        )
        .join(labels.select("file_id", "name", "value_labels"), ["file_id", "name"])
        .select(
            *keys,
            "field",
            F.col("name").alias("variable"),
            "code",
            F.expr(f"substring({label_entry}, length(string(code)) + 2) AS label"),
            (
                dispatch_on_field(lambda c: to_canonical_value(c, "code"))
                + F.col("sex_shift")
            ).alias("harmonized"),
            "n_records",
            F.expr("n_records / n_persons AS share"),
        )
    )

"""Variance estimation for a stratified cluster design, using Taylor linearization."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.catalog import Catalog
from rollbook.operators.cohorts import get_cohort_members
from rollbook.operators.estimation import (
    ENCODED_CELL_KEYS,
    STANDARD_DIMENSIONS,
    explode_subgroups,
    merged_sum_aggs,
    filter_publishable,
    weighted_sum_aggs,
    with_cell_names,
)
from rollbook.operators.harmonize import (
    harmonize_as_coded,
    sex_shift,
    with_normalized_sex,
)
from rollbook.operators.scaling import (
    broadcast_if_small,
    repartition_by_row_count,
    get_num_partitions,
)
from rollbook.session import overridden
from rollbook.vocabulary import CELL_KEY
from rollbook.workspace import checkpointed, written

STRATUM_KEYS = ("survey_id", "stratum")
CLUSTER_KEYS = (*STRATUM_KEYS, "cluster")
Z_95 = 1.96
# Each task gets about twenty slices, which keeps task sizes balanced.
PERSONS_PER_SLICE = 2_500
MAX_UNSPLIT_PERSONS = 50_000

# When the true variance is zero, rounding error stays below this times (p * (1 - p)) squared.
_ROUNDING_TOLERANCE = 1e-13
_OUTCOME = "outcome_sum"
_REST = "(weight_sum - outcome_sum)"
_CROSS_PRODUCTS = {
    "yy": f"{_OUTCOME} * {_OUTCOME}",
    "yx": f"{_OUTCOME} * {_REST}",
    "xx": f"{_REST} * {_REST}",
}


def build_sample_design(
    records: DataFrame, catalog: Catalog, concepts: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return harmonized persons with ``stratum`` and ``cluster``, and each survey's clusters.

    Clusters with no cohort members are included. The scan that lists the clusters also computes
    their ``n_persons`` and detects each survey's sex coding.
    """
    coded = _assign_clusters(records, catalog, ["sex"])
    aggs = F.count("*").alias("n_persons"), sex_shift().alias("sex_shift")
    clusters = written(coded.groupBy(*CLUSTER_KEYS).agg(*aggs), "clusters")
    persons = _assign_clusters(records, catalog, concepts)
    if "sex" in concepts:
        shifts = clusters.groupBy("survey_id").agg(
            F.min("sex_shift").alias("sex_shift")
        )
        persons = with_normalized_sex(persons, shifts, catalog)
    return persons, clusters.drop("sex_shift")


def _assign_clusters(
    records: DataFrame, catalog: Catalog, concepts: Sequence[str]
) -> DataFrame:
    """Return persons as originally coded, with non-null ``stratum`` and ``cluster`` columns.

    Persons without a stratum share a default one, and a record without a cluster becomes its own
    cluster. Real codes are trimmed and non-empty, so neither placeholder can collide with them.
    """
    persons = harmonize_as_coded(
        records, catalog, ["strata", "psu", *concepts], ["record_id"]
    )
    return persons.selectExpr(
        "* EXCEPT (strata, psu, record_id)",
        "coalesce(strata, '') AS stratum",
        "coalesce(psu, ' ' || record_id) AS cluster",
    )


def cluster_sums(
    persons: DataFrame,
    catalog: Catalog,
    keys: Sequence[str] = CLUSTER_KEYS,
    deal: Callable[[DataFrame], DataFrame] = lambda members: members,
) -> DataFrame:
    """Compute each cell's weighted sums by cluster, or by finer-grained ``keys``.

    ``deal`` can repartition the cohort members by a subset of the keys before they are exploded
    into subgroups, so that the aggregation needs no further shuffle.
    """
    return (
        explode_subgroups(deal(get_cohort_members(persons, catalog)))
        .groupBy(*keys, *ENCODED_CELL_KEYS)
        .agg(*weighted_sum_aggs())
    )


def cluster_count() -> Column:
    """Return an aggregate over ``cluster_sums`` counting a cell's clusters with positive weight."""
    return F.expr("count_if(weight_sum > 0) AS n_clusters")


def _assign_stratum_slices(
    persons: DataFrame, clusters: DataFrame, strata: DataFrame
) -> DataFrame:
    """Add ``slice``, a salt within each stratum; larger strata get more slices.

    A cluster stays in one slice unless it is too large for a task. Oversized clusters are spread
    over all slices and identified by ``split_cluster``, which is null for all other clusters.
    """
    oversized = clusters.where(F.col("n_persons") > MAX_UNSPLIT_PERSONS)
    split_clusters = broadcast_if_small(
        oversized.selectExpr(*CLUSTER_KEYS, "cluster AS split_cluster")
    )
    is_unsplit = F.col("split_cluster").isNull()
    slice_hash = F.when(is_unsplit, F.xxhash64("cluster")).otherwise(
        F.xxhash64(*persons.columns)
    )
    return (
        persons.join(strata, list(STRATUM_KEYS))
        .join(split_clusters, list(CLUSTER_KEYS), "left")
        .withColumn(
            "slice", F.pmod(slice_hash, F.ceil(F.col("n_persons") / PERSONS_PER_SLICE))
        )
        .select(*persons.columns, "slice", "split_cluster")
    )


def _get_scan_config(spark: SparkSession, n_persons: int) -> dict[str, str]:
    """Scale scan partitions by row count if unset, as a task may buffer all its shuffle output."""
    config_key = "spark.sql.files.minPartitionNum"
    return {
        config_key: spark.conf.get(config_key, None)
        or str(get_num_partitions(spark, n_persons))
    }


def _aggregate_by_stratum(
    sliced_persons: DataFrame, n_persons: int, catalog: Catalog
) -> DataFrame:
    """Aggregate each cell's cluster sums and their cross products by stratum.

    Clusters are small, so cluster-level cells outnumber persons, and a map-side aggregation would
    have to hold every cell of its input split. Instead, persons are shuffled to tasks of bounded
    size that aggregate whole clusters and emit only stratum-level sums.
    """
    n_rows = n_persons * (1 + len(STANDARD_DIMENSIONS))
    sums = cluster_sums(
        sliced_persons,
        catalog,
        keys=(*CLUSTER_KEYS, "slice", "split_cluster"),
        deal=lambda members: repartition_by_row_count(
            members, n_rows, *STRATUM_KEYS, "slice"
        ),
    )
    partial_sums = sums.groupBy(*STRATUM_KEYS, *ENCODED_CELL_KEYS, "split_cluster").agg(
        *merged_sum_aggs(),
        cluster_count(),
        *(
            F.expr(f"sum({product}) AS {name}")
            for name, product in _CROSS_PRODUCTS.items()
        ),
    )
    # Split clusters are only now fully merged, so recompute their counts and cross products.
    split_cluster_exprs = {"n_clusters": "int(weight_sum > 0)", **_CROSS_PRODUCTS}
    return partial_sums.groupBy(*STRATUM_KEYS, *ENCODED_CELL_KEYS).agg(
        *merged_sum_aggs(),
        *(
            F.expr(f"sum(if(split_cluster IS NULL, {name}, {expr})) AS {name}")
            for name, expr in split_cluster_exprs.items()
        ),
    )


def compute_standard_errors(
    persons: DataFrame, clusters: DataFrame, catalog: Catalog
) -> DataFrame:
    """Return published estimates with design-based standard errors and 95% confidence intervals.

    Let y and x be a cluster's weight with and without the outcome, and q = 1 - p. The variance is
    the within-stratum variance of q * y - p * x. Its three coefficients can be summed before p is
    known, so persons need to be aggregated only once.
    """
    variance = "(q * q * yy - 2 * p * q * yx + p * p * xx) / weight_sum / weight_sum"
    std_error = (
        f"if(variance > {_ROUNDING_TOLERANCE} * pow(p * q, 2), sqrt(variance), 0)"
    )
    aggs = F.count("*").alias("m"), F.sum("n_persons").alias("n_persons")
    stratum_sizes = checkpointed(clusters.groupBy(*STRATUM_KEYS).agg(*aggs))
    n_persons = stratum_sizes.select(F.sum("n_persons")).first()[0] or 0
    strata = broadcast_if_small(stratum_sizes)
    sums = _aggregate_by_stratum(
        _assign_stratum_slices(persons, clusters, strata), n_persons, catalog
    )
    by_stratum = sums.join(strata.drop("n_persons"), list(STRATUM_KEYS))
    cells = by_stratum.groupBy("survey_id", *ENCODED_CELL_KEYS).agg(
        *merged_sum_aggs(),
        F.sum("n_clusters").alias("n_clusters"),
        *(
            F.expr(f"sum(if(m > 1, (m * {name} - {product}) / (m - 1), 0)) AS {name}")
            for name, product in _CROSS_PRODUCTS.items()
        ),
    )
    with overridden(
        persons.sparkSession, _get_scan_config(persons.sparkSession, n_persons)
    ):
        named_cells = with_cell_names(cells, catalog)
    return (
        filter_publishable(named_cells)
        .selectExpr("*", f"{_OUTCOME} / weight_sum AS p", f"{_REST} / weight_sum AS q")
        .withColumn("variance", F.expr(variance))
        .withColumn("error", F.expr(std_error))
        .selectExpr(
            "survey_id",
            *CELL_KEY,
            "round(p, 6) AS estimate",
            "round(error, 6) AS std_error",
            f"round(greatest(p - {Z_95} * error, 0), 6) AS ci_low",
            f"round(least(p + {Z_95} * error, 1), 6) AS ci_high",
            "n_clusters",
        )
    )

"""Sampling error estimation with the rescaled bootstrap of Rao and Wu (1988).

Each replicate samples m - 1 of a stratum's m clusters with replacement. A survey's clusters are
indexed and partitioned into fixed-size blocks, each resampled in a separate task. Blocks that
share a stratum use the same seeds, so they agree on how its draws are allocated between them.
The scheme is exact for strata of any size.
"""

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.models.variance import (
    CLUSTER_KEYS,
    STRATUM_KEYS,
    cluster_count,
    cluster_sums,
)
from rollbook.operators.catalog import Catalog
from rollbook.operators.estimation import (
    ENCODED_CELL_KEYS,
    merged_sum_aggs,
    filter_publishable,
    with_cell_names,
)
from rollbook.operators.scaling import broadcast_if_small, numbered
from rollbook.shipping import register_module_by_value
from rollbook.vocabulary import CELL_KEY
from rollbook.workspace import written

register_module_by_value(__name__)

_KEY_COLUMNS = ["survey_id", *ENCODED_CELL_KEYS]
_REPLICATE_SUMS_SCHEMA = (
    "survey_id string, cohort int, breakdown int, group_value string, weights array<double>,"
    " outcomes array<double>"
)


def resample_block(
    seed: list[int], stratum: range, block: range, replicates: int
) -> tuple[range, np.ndarray]:
    """Return the stratum's clusters within a block and their draw counts for each replicate.

    The stratum is bisected at block boundaries until only this block's range remains. Each
    bisection splits the draws binomially, which is equivalent to a multinomial over the stratum.
    """
    block_size, cluster_range = len(block), stratum
    draws = np.full(replicates, len(stratum) - 1)
    while True:
        rng = np.random.default_rng([*seed, cluster_range.start, cluster_range.stop])
        first_block = cluster_range[0] // block_size
        last_block = cluster_range[-1] // block_size
        if first_block == last_block:
            return cluster_range, rng.multinomial(
                draws, np.full(len(cluster_range), 1 / len(cluster_range))
            )
        split_index = (first_block + last_block + 1) // 2 * block_size
        left_draws = rng.binomial(
            draws, (split_index - cluster_range.start) / len(cluster_range)
        )
        if block.start < split_index:
            cluster_range = range(cluster_range.start, split_index)
            draws = left_draws
        else:
            cluster_range = range(split_index, cluster_range.stop)
            draws = draws - left_draws


def _compute_replicate_sums(
    sums: pd.DataFrame, seed: int, replicates: int, block_size: int
) -> pd.DataFrame:
    """Compute one block's contribution to each cell's weight and outcome sums, per replicate."""
    start = int(sums["block"].iat[0]) * block_size
    survey_seed = [seed, zlib.crc32(sums["survey_id"].iat[0].encode())]
    factors = np.ones((sums["index"].max() - start + 1, replicates))
    for first, m in (
        sums.loc[sums["m"] > 1, ["first", "m"]].drop_duplicates().to_numpy().tolist()
    ):
        cluster_range, draws = resample_block(
            survey_seed,
            range(first, first + m),
            range(start, start + block_size),
            replicates,
        )
        stratum_factors = factors[
            cluster_range.start - start : cluster_range.stop - start
        ]
        stratum_factors[:] = draws.T[: len(stratum_factors)] * (m / (m - 1))
    totals = sums[["weight_sum", "outcome_sum"]].to_numpy()
    offsets = sums["index"].to_numpy() - start
    cells = [
        (*key, *(totals[rows].T @ factors[offsets[rows]]))
        for key, rows in sums.groupby(_KEY_COLUMNS).indices.items()
    ]
    return pd.DataFrame(cells, columns=[*_KEY_COLUMNS, "weights", "outcomes"])


def percentile_intervals(
    persons: DataFrame,
    clusters: DataFrame,
    catalog: Catalog,
    replicates: int = 200,
    seed: int = 0,
    block_size: int = 4096,
) -> DataFrame:
    """Return published estimates with bootstrap standard errors and 95% percentile intervals."""
    sums = written(cluster_sums(persons, catalog), "cluster-sums")
    numbered_clusters = numbered(clusters, ["survey_id"], ["stratum", "cluster"])
    indexed = numbered_clusters.selectExpr(*CLUSTER_KEYS, "position - 1 AS index")
    strata = indexed.groupBy(*STRATUM_KEYS).agg(
        F.min("index").alias("first"), F.count("*").alias("m")
    )

    def resample(block: pd.DataFrame) -> pd.DataFrame:
        return _compute_replicate_sums(
            block.sort_values("index"), seed, replicates, block_size
        )

    rates = (
        sums.where("weight_sum > 0")
        .join(
            indexed.join(broadcast_if_small(strata), list(STRATUM_KEYS)),
            list(CLUSTER_KEYS),
        )
        .selectExpr(
            "* EXCEPT (stratum, cluster, n_unweighted)",
            f"index div {block_size} AS block",
        )
        .groupBy("survey_id", "block")
        .applyInPandas(resample, _REPLICATE_SUMS_SCHEMA)
        .selectExpr(
            *_KEY_COLUMNS, "outcomes", "posexplode(weights) AS (replicate, weight)"
        )
        .groupBy(*_KEY_COLUMNS, "replicate")
        .agg(F.expr("try_divide(sum(outcomes[replicate]), sum(weight)) AS rate"))
    )
    replicate_stats = (
        rates.groupBy(*_KEY_COLUMNS)
        .agg(
            F.expr("stddev_samp(rate) AS deviation"),
            F.expr("percentile(rate, array(0.025, 0.975)) AS bounds"),
            F.expr("count(rate) AS n_replicates"),
        )
        .where("n_replicates > 1")
    )
    cells = sums.groupBy(*_KEY_COLUMNS).agg(*merged_sum_aggs(), cluster_count())
    # Round to ten decimals so that reruns match exactly despite floating-point summation order.
    return filter_publishable(
        with_cell_names(cells.join(replicate_stats, _KEY_COLUMNS, "left"), catalog)
    ).selectExpr(
        "survey_id",
        *CELL_KEY,
        "estimate",
        "n_clusters",
        "round(deviation, 10) AS std_error",
        "round(bounds[0], 10) AS ci_low",
        "round(bounds[1], 10) AS ci_high",
    )

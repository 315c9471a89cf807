"""Tests for query plan properties that determine whether jobs scale on a large cluster."""

import re
from collections import Counter
from contextlib import redirect_stdout
from dataclasses import replace
from functools import partial
from io import StringIO
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from rollbook import workspace
from rollbook.models import sketches, variance
from rollbook.operators import catalog as catalogs
from rollbook.operators import layouts, reports, scaling, wealth
from rollbook.operators.estimation import get_required_concepts
from rollbook.operators.harmonize import ALL_CONCEPTS
from rollbook.operators.result_sets import distinct_cells
from rollbook.operators.scaling import broadcast_if_small, numbered
from rollbook.queries import control, indicators, quality
from rollbook.queries.inputs import load_catalog, load_persons
from rollbook.queries.statements import load_statement
from rollbook.session import overridden
from rollbook.sources.tables import read_table
from tests.builders import (
    SURVEY_ID,
    make_catalog,
    make_household_row,
    make_households_df,
    survey,
)
from tests.comparison import assert_matches_sql, collect_sorted_rows

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
JVM_COMPILE_LIMIT = 8000


def get_query_plan(df, mode="formatted"):
    with redirect_stdout(StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def get_plan_operators(df):
    return re.findall(r"^\(\d+\) (\w+(?: parquet)?)", get_query_plan(df), re.MULTILINE)


def cluster_sums(spark, data_dir):
    raw_df = read_table(spark, data_dir, "persons")
    catalog = load_catalog(spark, data_dir)
    persons_df, _ = variance.build_sample_design(
        raw_df, catalog, get_required_concepts()
    )
    return variance.cluster_sums(persons_df, catalog)


def test_indicators_scan_persons_once_and_aggregate_before_any_shuffle(spark, data_dir):
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        operators = get_plan_operators(indicators.suppressed_cells(spark, data_dir))
    assert (operators.count("Scan parquet"), operators.count("Exchange")) == (1, 3)
    assert operators.index("HashAggregate") < operators.index("Exchange")
    assert not [
        op
        for op in operators
        if re.search("Python|Pandas|Arrow|Cartesian|Nested|SortMerge", op)
    ]


def test_cluster_sums_scan_sex_column_once(spark, data_dir):
    assert (
        len(
            re.findall(
                "ReadSchema: .*hh_sex", get_query_plan(cluster_sums(spark, data_dir))
            )
        )
        == 1
    )


def test_indicator_scan_prunes_unused_columns(spark, data_dir):
    (schema,) = re.findall(
        "ReadSchema: .*", get_query_plan(indicators.literacy_rate(spark, data_dir))
    )
    assert "hh_literacy" in schema and not re.search(
        "attend|grade|psu|record_id", schema
    )


def test_qa_checks_push_down_filters(spark, data_dir):
    assert "LessThan(n_unweighted,30)" in get_query_plan(
        quality.qa_small_n(spark, data_dir)
    )
    assert "GreaterThan(estimate,1.0)" in get_query_plan(
        quality.qa_bounds(spark, data_dir)
    )
    assert "EqualTo(group_name,sex)" in get_query_plan(
        quality.qa_sex_gap(spark, data_dir)
    )


def test_qa_checks_share_one_scan_after_one_history_scan(spark, data_dir, monkeypatch):
    checkpoint_plans = []

    def checkpoint_spy(df):
        checkpoint_plans.append(get_plan_operators(df))
        return workspace.checkpointed(df)

    monkeypatch.setattr(scaling, "checkpointed", checkpoint_spy)
    final_plan = get_plan_operators(quality.qa_flags(spark, data_dir))
    operator_counts = [
        (plan.count("Scan parquet"), plan.count("Exchange"))
        for plan in (*checkpoint_plans, final_plan)
    ]
    assert operator_counts == [(1, 2), (1, 1)]


def test_scan_skips_surveys_that_do_not_request_indicator(spark, data_dir):
    assert "In(survey_id" in get_query_plan(indicators.literacy_rate(spark, data_dir))


def test_materialize_if_small_returns_none_above_byte_limit(spark, monkeypatch):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 1000)
    assert (
        scaling.materialize_if_small(spark.range(3).selectExpr("repeat('x', 400)"))
        is None
    )


def test_concat_lines_preserves_order_across_slices(spark):
    lines_df = spark.range(25_000).selectExpr(
        "'a' AS key", "id AS position", "string(id) AS line"
    )
    concatenated_df = scaling.concat_lines_in_order(lines_df.repartition(4), "key", ",")
    assert concatenated_df.first().line == ",".join(map(str, range(25_000)))


def test_control_files_are_validated_with_one_shuffle(spark, data_dir):
    assert (
        get_plan_operators(control.load_control(spark, data_dir)).count("Exchange") == 0
    )
    assert (
        get_plan_operators(control.survey_inventory(spark, data_dir)).count("Exchange")
        == 1
    )


@pytest.mark.parametrize(
    "job",
    [
        indicators.all_indicators,
        cluster_sums,
        quality.qa_flags,
        control.load_control,
        lambda spark, data_dir: load_persons(
            spark, data_dir, ALL_CONCEPTS, ["record_id"]
        )[0],
    ],
    ids=["indicators", "standard errors", "checks", "control files", "all concepts"],
)
def test_codegen_method_size_is_below_jit_limit(spark, data_root, job):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        code = get_query_plan(job(spark, str(data_root / "sf0.001")), "codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < JVM_COMPILE_LIMIT
    )


def test_catalog_too_large_to_broadcast_gives_same_results(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(catalogs, "MAX_BROADCAST_SURVEYS", 10)
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        rates_df = indicators.completion_rate(spark, data_dir)
        assert "BroadcastExchange" not in get_plan_operators(rates_df)
        assert_matches_sql(
            rates_df, load_statement("completion_rate"), data_dir, step=1e-4
        )


@pytest.mark.parametrize("limit, broadcast", [(100, True), (99, False)])
def test_broadcast_if_small_respects_row_limit(spark, limit, broadcast):
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        joined_df = spark.range(1000).join(
            broadcast_if_small(spark.range(100), limit), "id"
        )
        assert (
            "BroadcastExchange" in get_plan_operators(joined_df),
            joined_df.count(),
        ) == (broadcast, 100)


@pytest.mark.parametrize("value", ["repeat('x', 400)", "array(repeat('x', 400))"])
def test_broadcast_if_small_respects_byte_limit(spark, monkeypatch, value):
    monkeypatch.setattr(scaling, "MAX_BROADCAST_BYTES", 1000)
    summary_df = broadcast_if_small(
        spark.range(3).selectExpr("id", f"{value} AS value")
    )
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        assert "BroadcastExchange" not in get_plan_operators(
            spark.range(1000).join(summary_df, "id")
        )


def test_sliced_row_numbering_matches_single_window(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id % 50) AS set", "string(-id) AS name"
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sliced_df = numbered(df, ["set"], ["name"], max_window_rows=100)
        assert "slice" in get_query_plan(sliced_df)
        assert collect_sorted_rows(sliced_df) == collect_sorted_rows(
            numbered(df, ["set"], ["name"])
        )


def test_wealth_join_splits_skewed_partition(spark):
    persons_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "id",
        f"concat('{SURVEY_ID}', left('', id)) AS survey_id",
        "if(id % 3 = 0, 1, id) AS uqnr",
    )
    skew_join_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.shuffle.partitions": "64",
    }
    with overridden(spark, NO_AUTOMATIC_BROADCAST | skew_join_conf):
        joined_df = wealth.with_household_wealth(
            persons_df, make_households_df(spark, [make_household_row(1, 3)])
        )
        summary_df = joined_df.selectExpr("count(wealth_q)", "sum(id)")
        assert summary_df.collect()[0][0] == 30_001
    assert "skew=true" in get_query_plan(summary_df)


def test_approx_distinct_counts_are_within_tolerance_and_ignore_duplicates(spark):
    persons_df = spark.range(300_000).selectExpr(
        f"'{SURVEY_ID}' AS survey_id",
        "id AS hhid",
        "NULL AS strata",
        "string(id div 3) AS psu",
    )
    (baseline,), (with_duplicates,) = (
        collect_sorted_rows(
            counts_df.where("unit = 'all'"), "n_households", "n_clusters"
        )
        for df in (persons_df, persons_df.union(persons_df).repartition(5))
        for counts_df in [sketches.estimate_design_counts(df, make_catalog(spark))]
    )
    assert baseline == with_duplicates == pytest.approx((300_000, 100_000), rel=0.03)


def make_stub_session(master, conf):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(make_stub_session(master, {}))
    session = make_stub_session(master, {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.get_shared_folder(session) == "hdfs:///shared"


def test_checkpoint_dir_is_optional_in_local_mode():
    session = make_stub_session("local[2]", {})
    shared_dir = workspace.get_shared_folder(session)
    assert (
        Path(shared_dir).is_dir() and workspace.get_shared_folder(session) == shared_dir
    )


def test_intermediate_tables_are_written_to_shared_folder(spark):
    file, *_ = workspace.written(spark.range(1), "probe").inputFiles()
    assert urlparse(workspace.get_shared_folder(spark)).path in file


def make_many_result_sets(spark):
    """Build estimates for 4,000 runs of one survey, with five cells per run."""
    estimates_df = spark.range(20_000).selectExpr(
        "id div 5 AS run_id",
        f"'{SURVEY_ID}' AS survey_id",
        "'TST' AS country_iso3",
        "2023 AS survey_year",
        "'oosr' AS indicator",
        "'primary' AS level",
        "'wealth' AS group_name",
        "'q' || (id % 5 + 1) AS group_value",
        "0.5D AS estimate",
        "id % 5 + 1 AS n_unweighted",
    )
    return workspace.written(estimates_df, "estimates")


def count_max_partition_rows(df):
    return max(Counter(df.selectExpr("spark_partition_id()").collect()).values())


def test_indicator_table_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1000, raising=False)
    tables_df = reports.tables_by_indicator(make_many_result_sets(spark))
    assert count_max_partition_rows(tables_df) < 1500
    assert tables_df.where("group_value = 'q' || position").count() == 20_000


def test_row_numbering_parallelism_scales_with_group_size(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 500, raising=False)
    df = spark.range(20_000).selectExpr("id div 20000 AS set", "id")
    numbered_df = numbered(df, ["set"], ["id"], max_window_rows=100)
    assert count_max_partition_rows(numbered_df) < 4000
    assert numbered_df.where("position = id + 1").count() == 20_000


def test_long_layout_parallelism_scales_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1000, raising=False)
    long_df = layouts.long_layout(
        make_many_result_sets(spark), make_catalog(spark, survey("A"))
    )
    assert count_max_partition_rows(long_df) < 1500
    assert long_df.where("position = n_unweighted").count() == 20_000


def test_long_layout_shuffles_once_with_small_catalog(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1000)
    long_df = layouts.long_layout(make_many_result_sets(spark), make_catalog(spark))
    assert get_plan_operators(long_df).count("Exchange") == 1


def test_long_layout_avoids_skewed_sort_with_large_catalog(spark, monkeypatch):
    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1000)
    catalog = replace(make_catalog(spark), small=False)
    with overridden(spark, NO_AUTOMATIC_BROADCAST):
        long_df = layouts.long_layout(make_many_result_sets(spark), catalog)
        assert count_max_partition_rows(long_df) < 1500
        assert "SortMergeJoin" not in get_plan_operators(long_df)
        assert long_df.where("position = n_unweighted").count() == 20_000


@pytest.mark.parametrize(
    "module, lay_out",
    [
        (layouts, lambda df: layouts.long_layout(df, make_catalog(df.sparkSession))),
        (reports, reports.tables_by_indicator),
    ],
    ids=["long_layout", "tables_by_indicator"],
)
def test_large_result_set_is_deduplicated_in_parallel(
    spark, monkeypatch, module, lay_out
):
    deduplicated_dfs = []

    def distinct_cells_spy(df):
        deduplicated_dfs.append(distinct_cells(df))
        return deduplicated_dfs[-1]

    monkeypatch.setattr(scaling, "ROWS_PER_TASK", 1000)
    monkeypatch.setattr(module, "numbered", partial(numbered, max_window_rows=100))
    monkeypatch.setattr(module, "distinct_cells", distinct_cells_spy)
    estimates_df = make_many_result_sets(spark).selectExpr(
        "1L AS run_id",
        "* EXCEPT (run_id, group_value, n_unweighted)",
        "lpad(run_id, 4, '0') || group_value AS group_value",
        "run_id * 5 + n_unweighted AS n_unweighted",
    )
    result_df = lay_out(
        workspace.written(estimates_df.union(estimates_df), "estimates")
    )
    assert count_max_partition_rows(deduplicated_dfs[0]) < 1000
    assert sorted(collect_sorted_rows(result_df, "position")) == [
        (n,) for n in range(1, 20_001)
    ]

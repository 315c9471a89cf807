"""Test mixing sources according to target weights."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from rollbook.llm.frames import uniform
from rollbook.llm.mixing import measure_documents, mix_sources, explode_copies
from rollbook.llm.queries import source_mix
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    with_conflicting_columns,
)

DOCUMENT_METRICS_SCHEMA = "doc_id long, source string, size long, quality double"


def measured(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENT_METRICS_SCHEMA)
    )


def group_by_source(rows):
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    return rows_by_source


def assert_targets_met(rows):
    for group in group_by_source(rows).values():
        sampled_size = sum((row.size or 0) * row.copies for row in group)
        assert (
            abs(sampled_size - group[0].target)
            <= max(row.size or 0 for row in group) / 2
        )
        assert max(row.copies for row in group) <= min(
            min(row.copies for row in group) + 1, 3
        )


def test_measures_word_count_and_quality(spark):
    rows = measure_documents(
        make_documents_df(spark, [*make_edge_case_rows(0), (99, "ab 1!")])
    ).collect()
    assert all(row.size == len((row.text or "").encode().split()) for row in rows)
    assert {row.quality for row in rows if not row.text} == {1.0}
    assert [row.quality for row in rows if row.doc_id == 99] == [0.6]
    assert preserves_conflicting_columns(rows)


def test_caps_targets_and_samples_documents_by_ascending_key(spark):
    counts = {"B": 700, "a": 10, "é": 110, None: 180}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = measured(
        spark,
        [(n, source, 5 + n % 2 * 10, 1.0 + n % 3) for n, source in enumerate(sources)],
    )
    sampling_key = -F.log(uniform("doc_id", F.lit(0))) / F.col("quality")
    rows = (
        mix_sources(docs_df.repartition(5), (1, 2, 3))
        .withColumn("drawn_key", sampling_key)
        .collect()
    )
    assert {row.source: (row.source_size, row.target) for row in rows} == {
        "B": (7000, 3200),
        "a": (100, 300),
        "é": (1100, 3300),
        None: (1800, 3200),
    }
    for group in group_by_source(rows).values():
        epochs, remaining_size = divmod(group[0].target, group[0].source_size)
        for row in sorted(group, key=lambda row: row.drawn_key):
            assert row.copies == epochs + (row.size / 2 < remaining_size)
            remaining_size -= row.size
    sampled_by_quality = Counter(
        row.quality for row in rows if row.source == "B" and row.copies
    )
    assert sampled_by_quality[1] < sampled_by_quality[2] < sampled_by_quality[3]


def test_handles_edge_case_rows_and_weights_by_source_name(spark):
    rows = [(1, "same", 10, 1.0)] * 40 + [
        (None, None, 10, None),
        (2, None, None, float("nan")),
    ]
    rows += [
        (3, None, 90, -1.0),
        (4, "blank", 0, 1.0),
        (5, "unnamed", 100, float("inf")),
    ]
    mixed_df = mix_sources(
        measured(spark, rows), {"same": 1, None: 1, "blank": 5}, share=0.5
    )
    actual = mixed_df.collect()
    assert {row.source: row.target for row in actual} == {
        "same": 150,
        None: 150,
        "blank": 0,
        "unnamed": 0,
    }
    assert_targets_met(actual)
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)


def test_handles_empty_input(spark):
    assert mix_sources(
        measure_documents(make_documents_df(spark, [])), (1, 2)
    ).isEmpty()


def test_job_meets_targets_and_is_deterministic(spark, data_dir):
    rows = sorted(source_mix(spark, data_dir).collect())
    assert_targets_met(rows)
    targets = {row.source: row.target for row in rows}
    assert sum(targets.values()) == pytest.approx(sum(row.size for row in rows))
    assert rows == sorted(source_mix(spark, data_dir).collect())

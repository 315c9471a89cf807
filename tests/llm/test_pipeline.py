"""Test the five-stage pipeline from raw documents to packed sequences."""

from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, pack_sequences, run
from rollbook.llm.frames import materialize
from rollbook.workspace import get_shared_folder
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
)

RESULT_COLUMNS = [
    "score",
    "rejected",
    "kept",
    "spans",
    "kept_text",
    "size",
    "quality",
    "copies",
    "ids",
]


def make_documents_with_all_columns(spark, rows):
    conflicting_columns = {name: F.lit(name) for name in RESULT_COLUMNS}
    return make_documents_df(spark, rows).withColumns(
        {"n_chars": F.length("text").cast("long"), **conflicting_columns}
    )


def test_each_stage_applies_its_transformation(spark):
    shared_passage = generate_text(500, 80)
    clean_texts = {n: generate_text(n, 120) for n in range(60)}
    dirty_texts = {
        100: clean_texts[0],
        101: replace_random_words(clean_texts[1], 0, 1),
        102: "12345",
        103: "другой язык " * 30,
    }
    dirty_texts |= {
        n: f"{generate_text(n, 100)}\n{shared_passage}\n{n}" for n in (104, 105)
    }
    rows = [
        (n, text, "aa", "rare" if n % 10 == 0 else "common")
        for n, text in (clean_texts | dirty_texts).items()
    ]
    docs_df = make_documents_with_all_columns(spark, rows)
    stage_outputs = []
    for name, stage in STAGES:
        docs_df = materialize(stage(spark, docs_df, ""), name)
        stage_outputs.append(docs_df.collect())
    language_filtered, doc_deduped, passage_deduped, mixed, pieces = stage_outputs

    assert {row.doc_id for row in language_filtered} == {
        *clean_texts,
        100,
        101,
        104,
        105,
    }
    assert sorted(row.doc_id for row in doc_deduped) == [*clean_texts, 104, 105]
    texts = {row.doc_id: row.text for row in passage_deduped}
    assert all(texts[n] == text for n, text in clean_texts.items())
    assert all(
        shared_passage[:50] not in texts[n]
        and texts[n].startswith(generate_text(n, 90))
        for n in (104, 105)
    )
    assert all(row.n_chars == len(row.text) for row in passage_deduped)
    copies = Counter(row.doc_id for row in mixed)
    assert {copies[n] for n in clean_texts if n % 10 == 0} == {3}
    assert {copies[n] for n in clean_texts if n % 10} == {0, 1}
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == copies


@pytest.mark.parametrize(("name", "stage"), STAGES)
def test_each_stage_handles_edge_case_rows(spark, name, stage):
    docs_df = make_documents_with_all_columns(spark, make_edge_case_rows(0))
    result_df = stage(spark, docs_df, "")
    rows = result_df.collect()
    expected_counts = {
        "language_id": 9,
        "minhash_near_dedup": 11,
        "suffix_array_dedup": 9,
        "source_mixing": 12,
    }
    if name in expected_counts:
        assert result_df.dtypes == docs_df.dtypes and len(rows) == expected_counts[name]
        assert preserves_conflicting_columns(rows)
        assert all(row[column] == column for row in rows for column in RESULT_COLUMNS)
    else:
        assert sum(row.piece == 0 for row in rows) == 12


def test_handles_empty_input(spark, tmp_path):
    make_documents_with_all_columns(spark, []).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert run(spark, str(tmp_path)).isEmpty()


def test_document_copies_are_spread_across_sequences(spark):
    rows = [(n, "ka " * 200) for n in range(300)]
    pieces = pack_sequences(
        spark, make_documents_df(spark, sorted(rows * 2)), ""
    ).collect()
    sequence_ids = {
        (row.doc_id, row.copy, row.piece): row.sequence_id for row in pieces
    }
    n_sequences = len(set(sequence_ids.values()))
    assert len(sequence_ids) == 600 and n_sequences == -(
        -600 // (1024 // pieces[0].length)
    )
    # The expected distance between two independently placed pieces is 1/3 of the sequence count.
    distances = [
        abs(sequence_ids[n, 0, 0] - sequence_ids[n, 1, 0]) / n_sequences
        for n in range(300)
    ]
    assert sum(distances) / 300 == pytest.approx(1 / 3, abs=0.05)


def list_scratch_files(spark):
    return set(Path(urlparse(get_shared_folder(spark)).path).rglob("part-*.parquet"))


@pytest.mark.parametrize(("name", "stage"), STAGES[:2])
def test_filter_stage_leaves_no_text_column_in_scratch_files(spark, name, stage):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 120), "aa", "web") for n in range(20)]
    )
    files_before = list_scratch_files(spark)
    assert sorted(stage(spark, docs_df, "").collect()) == sorted(docs_df.collect())
    assert not [
        path
        for path in list_scratch_files(spark) - files_before
        if "text" in pq.read_schema(path).names
    ]


def test_pipeline_retains_only_final_output(spark, tmp_path):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 120), "aa", "web") for n in range(20)]
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    files_before = list_scratch_files(spark)
    pieces_df = run(spark, str(tmp_path))
    expected_columns = "doc_id piece start length ids copy sequence_id offset ids_crc32"
    assert pieces_df.collect() and pieces_df.columns == expected_columns.split()
    assert len({path.parent for path in list_scratch_files(spark) - files_before}) == 1

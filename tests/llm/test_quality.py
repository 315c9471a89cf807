"""Tests for the quality classifier. All high- and low-quality sample texts are synthetic."""

import math
from collections import Counter
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.llm import queries
from rollbook.llm.positive_unlabelled import Examples
from rollbook.llm.quality import fit_quality_classifier, with_text_signals
from rollbook.llm.text_signals import SIGNALS, compute_text_signals
from rollbook.llm.vectors import as_matrix
from tests.builders import read_table_rows
from tests.llm.samples import (
    preserves_conflicting_columns,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)


def reference_signals(text):
    data = (text or "").encode()
    words = data.split()
    lines = [line.split() for line in data.split(b"\n") if line.split()]
    n = max(len(words), 1)
    terminators = tuple(bytes([byte]) for byte in b'.!?"')

    def count_repeats(ngram_size):
        return [
            count - 1
            for count in Counter(zip(*(words[i:] for i in range(ngram_size)))).values()
        ]

    return {
        "capitals": sum(65 <= byte <= 90 for byte in data) / max(len(data), 1),
        "symbols": data.count(b"#") / max(len(data), 1),
        "log_words": math.log1p(len(words)),
        "log_word_length": math.log1p(sum(map(len, words)) / n),
        "log_line_words": math.log1p(len(words) / max(len(lines), 1)),
        "log_sentence_words": math.log1p(
            len(words) / (1 + sum(w.endswith(terminators) for w in words))
        ),
        "short_words": sum(len(word) <= 3 for word in words) / n,
        "unlettered_words": sum(
            word[0] < 128 and not word[:1].isalpha() for word in words
        )
        / n,
        "commonest_word": max(count_repeats(1), default=0) / n,
        "repeated_words": sum(count_repeats(1)) / n,
        "repeated_pairs": sum(count_repeats(2)) / n,
        "repeated_phrases": sum(count_repeats(5)) / n,
        "unfinished_lines": sum(not line[-1].endswith(terminators) for line in lines)
        / max(len(lines), 1),
    }


def make_high_quality_text(seed):
    return " ".join(
        generate_text(seed * 100 + n, 6 + n).capitalize() + "."
        for n in range(8 + seed % 7)
    )


def make_low_quality_text(seed):
    words = make_high_quality_text(seed).split()
    variants = (
        " ".join(words).upper(),
        " | ".join(words),
        " ".join(words[:3] * 40),
        "\n".join(words),
    )
    return variants[seed % len(variants)]


def make_two_class_data(spark, n_rows, prior, n_noise, penalty):
    """Generate two classes separated by one feature, with about a third of positives labelled."""
    rng = np.random.default_rng(0)
    y_true = rng.random(n_rows) < prior
    features = rng.normal(size=(n_rows, 2 + n_noise))
    features[:, 0], features[:, 1] = 1, features[:, 1] + np.where(y_true, 2.5, -2.5)
    is_labelled = y_true & (rng.random(n_rows) < 1 / 3)
    df = spark.createDataFrame(
        pa.table({"features": list(features), "is_positive": is_labelled})
    )
    n_features = features.shape[1]
    basis = partial(as_matrix, width=n_features)
    examples = Examples(
        df.coalesce(3), basis, n_features, n_rows, is_labelled.sum(), penalty
    )
    return examples, features, is_labelled, y_true


WORDS = st.sampled_from(
    ["a", "a ", "a a a ", "Bc.", "é", "#", "7!", " ", "\n", "\r\n", "x" * 20]
)


@given(st.lists(st.none() | st.lists(WORDS).map("".join), min_size=1, max_size=5))
def test_signals_match_reference_implementation(texts):
    for text, row in zip(texts, compute_text_signals(pa.array(texts, pa.string()))):
        expected = reference_signals(text)
        assert {name: row[SIGNALS.index(name)] for name in expected} == pytest.approx(
            expected
        )


@pytest.mark.parametrize("prior", [0.3, 0.8])
def test_recovers_class_prior_and_labels(spark, prior):
    examples, features, _, y_true = make_two_class_data(spark, 6000, prior, 1, 1.0)
    estimated_prior = examples.estimate_prior()
    assert estimated_prior == pytest.approx(prior, abs=0.04)
    assert np.mean((features @ examples.fit(estimated_prior) > 0) == y_true) > 0.97


def test_fit_minimises_non_negative_risk(spark):
    examples, features, is_labelled, _ = make_two_class_data(spark, 200, 0.5, 30, 0.1)

    def compute_risks(weights):
        positive_loss = np.logaddexp(0, -features @ weights)
        negative_loss = np.logaddexp(0, features @ weights)
        penalty = (
            0.1
            / is_labelled.sum()
            * (weights[1:] @ weights[1:] + weights[0] ** 2 / 100)
            / 2
        )
        negative_risk = negative_loss.mean() - 0.5 * negative_loss[is_labelled].mean()
        return (
            0.5 * positive_loss[is_labelled].mean() + max(negative_risk, 0) + penalty,
            negative_risk,
        )

    weights = examples.fit(0.5)
    risk, negative_risk = compute_risks(weights)
    # With this many features, overfitting would drive the unclamped unbiased risk far below 0.
    assert abs(negative_risk) < 0.005 and compute_risks(3 * weights)[1] < -0.05
    perturbed_weights = weights + 0.02 * np.random.default_rng(1).normal(
        size=(300, len(weights))
    )
    assert (
        min(compute_risks(candidate)[0] for candidate in perturbed_weights)
        > 0.995 * risk
    )


def test_detects_low_quality_texts_and_scores_edge_cases(spark):
    rows = [
        (n, make_high_quality_text(n) if n % 5 else make_low_quality_text(n))
        for n in range(600)
    ]
    signals_df = with_text_signals(
        make_documents_df(spark, rows + make_edge_case_rows(600))
    )
    is_trusted = F.when(F.col("doc_id") < 300, F.col("doc_id") % 5 != 0)
    classifier = fit_quality_classifier(signals_df, is_trusted)
    assert classifier.prior == pytest.approx(0.8, abs=0.05)

    scored = classifier.score(
        signals_df.withColumn("score", F.lit("replaced"))
    ).collect()
    assert len(scored) == 612 and preserves_conflicting_columns(scored)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scored
    )
    assert (
        np.mean([row.predicted == (row.doc_id % 5 != 0) for row in scored[300:600]])
        > 0.97
    )
    score_by_text = {row.text or "": row.score for row in scored}
    assert all(row.score == score_by_text[row.text or ""] for row in scored)


def test_handles_no_trusted_rows_and_all_trusted_rows(spark):
    signals_df = with_text_signals(
        make_documents_df(spark, [(n, make_high_quality_text(n)) for n in range(5)])
    )

    def fit_and_score(train_df, is_trusted):
        classifier = fit_quality_classifier(train_df, F.lit(is_trusted))
        assert classifier.score(signals_df.limit(0)).isEmpty()
        return [row.score for row in classifier.score(signals_df).collect()]

    assert (
        fit_and_score(signals_df, False)
        == fit_and_score(signals_df.limit(0), True)
        == [0.5] * 5
    )
    assert min(fit_and_score(signals_df, True)) > 0.9


def test_query_is_accurate_on_holdout_without_label_leakage(spark, data_dir, tmp_path):
    scored = {
        row.doc_id: row for row in queries.document_quality(spark, data_dir).collect()
    }
    labels = read_table_rows(data_dir, "labels")
    holdout = [row for row in labels if scored[row["doc_id"]].held_out]
    assert len(scored) == len(read_table_rows(data_dir, "documents"))
    for quality in (0, 1):
        predictions = [
            scored[row["doc_id"]].predicted
            for row in holdout
            if row["quality"] == quality
        ]
        assert predictions.count(quality) >= 0.9 * len(predictions) > 0

    for row in holdout:
        row["quality"] = 1 - row["quality"]
    pq.write_table(pa.Table.from_pylist(labels), tmp_path / "labels.parquet")
    documents = pq.read_table(
        f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    pq.write_table(documents, tmp_path / "documents.parquet")
    for row in queries.document_quality(spark, str(tmp_path)).collect():
        assert row.score == pytest.approx(scored[row.doc_id].score)

"""Test Kneser-Ney character models and language identification."""

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from rollbook.llm.kneser_ney import estimate, extract_char_ngrams, probabilities
from rollbook.llm.language_id import fit_language_identifier
from rollbook.llm.queries import document_languages
from tests.llm.samples import (
    SYLLABLES,
    preserves_conflicting_columns,
    make_documents_df,
    generate_text,
)


def extract_trigrams(text):
    padded = "  " + "".join(
        word + " " for word in re.findall(r"[^\W\d_]+", text.lower())
    )
    return [padded[start : start + 3] for start in range(len(padded) - 2)]


def reference_probability(counts, ngram):
    if not ngram:
        return 2.0**-17
    lower_order_prob = reference_probability(
        Counter(seen[1:] for seen in counts), ngram[1:]
    )
    next_counts = [n for seen, n in counts.items() if seen[:-1] == ngram[:-1]]
    if not next_counts:
        return lower_order_prob
    frequencies = Counter(counts.values())
    discount = np.clip(
        frequencies[1] / max(frequencies[1] + 2 * frequencies[2], 1), 0.1, 0.9
    )
    return (
        max(counts[ngram] - discount, 0)
        + discount * len(next_counts) * lower_order_prob
    ) / sum(next_counts)


def test_probabilities_match_reference_and_sum_to_one():
    train_texts = [generate_text(0, 80, "bb"), "", "Über, 12 ich!"]
    texts = ["Ichber... zu 3 Schür", "?", "x"]
    model = estimate(train_texts, 3)
    counts = Counter(ngram for text in train_texts for ngram in extract_trigrams(text))
    ngrams, inverse_indices, lengths = extract_char_ngrams(texts, 3)
    assert list(lengths) == [len(extract_trigrams(text)) for text in texts]
    expected = [
        reference_probability(counts, ngram)
        for text in texts
        for ngram in extract_trigrams(text)
    ]
    assert probabilities([model], ngrams)[0][inverse_indices] == pytest.approx(expected)

    continuations = np.array(
        [(ord("c"), ord("h"), code_point) for code_point in range(1 << 17)]
    )
    assert probabilities([model], continuations).sum() == pytest.approx(1)


def test_identifies_known_languages_and_rejects_unknown(spark):
    train_rows = [
        (n, generate_text(n, 150, lang), lang) for n in range(40) for lang in SYLLABLES
    ]
    train_rows += [
        (None, None, "aa"),
        (1, "123", "digits"),
        (2, "unlabelled", None),
    ] + train_rows[:1] * 60
    identifier = fit_language_identifier(
        make_documents_df(spark, train_rows), sample_bytes=60_000
    )
    assert identifier.languages == list(SYLLABLES)

    known_samples = [
        (generate_text(900 + n, n, lang), lang)
        for n in (4, 30, 60_000)
        for lang in SYLLABLES
    ]
    known_samples += [
        (generate_text(7, 40, "cc").upper().replace(" ", "!! 42 "), "cc")
    ] * 2
    unknown_texts = [
        "совсем другой язык " * 9,
        "".join(random.Random(0).choices(string.ascii_letters, k=400)),
    ]
    texts = (
        [text for text, _ in known_samples] + unknown_texts + [None, "", "12 + 3 😀"]
    )
    rows = identifier.identify(
        make_documents_df(spark, [(None, text, "bb") for text in texts])
    ).collect()
    predictions = {row.text: row for row in rows}
    assert len(rows) == len(texts) and preserves_conflicting_columns(rows)
    for text, lang in known_samples:
        assert (predictions[text].lang_pred, predictions[text].rejected) == (
            lang,
            False,
        )
        assert 0.9 < predictions[text].score <= 1
    assert all(
        predictions[text].rejected and predictions[text].lang_pred in SYLLABLES
        for text in unknown_texts
    )
    assert {predictions[text][-4:] for text in texts[-3:]} == {("und", 0.0, None, True)}


def test_prediction_and_score_match_brute_force(spark):
    train_texts = {
        f"{lang}{n}": generate_text(n, 25, lang) for lang in SYLLABLES for n in range(3)
    }
    texts = [
        generate_text(50 + n, 1 + n // 2, lang) for lang in SYLLABLES for n in range(4)
    ]
    train_df = make_documents_df(
        spark, [(1, text, lang) for lang, text in train_texts.items()]
    )
    identifier = fit_language_identifier(train_df, order=3)
    for row in identifier.identify(
        make_documents_df(spark, list(enumerate(texts)))
    ).collect():
        ngrams = extract_trigrams(row.text)
        cross_entropy = {
            lang: -np.mean(
                np.log2(
                    [
                        reference_probability(Counter(extract_trigrams(text)), g)
                        for g in ngrams
                    ]
                )
            )
            for lang, text in train_texts.items()
        }
        best_lang = min(cross_entropy, key=cross_entropy.get)
        score = 1 / sum(
            2 ** ((cross_entropy[best_lang] - bits) * len(ngrams) ** 0.5)
            for bits in cross_entropy.values()
        )
        assert row[-4:-1] == (
            best_lang,
            pytest.approx(score),
            pytest.approx(cross_entropy[best_lang]),
        )


def test_sample_budget_is_shared_across_many_labels(spark):
    def encode_as_letters(number):
        return f"{number:04}".translate(str.maketrans(string.digits, "abcdefghij"))

    docs_df = make_documents_df(
        spark, [(n, f"{encode_as_letters(n)} " * 3, f"l{n}") for n in range(2001)]
    )
    identifier = fit_language_identifier(docs_df, sample_bytes=50_000)
    rows = identifier.identify(docs_df.where("doc_id % 100 = 0")).collect()
    assert len(identifier.languages) == 2001 and all(
        row.lang_pred == row.lang for row in rows
    )


def test_calibrates_tolerance_only_with_enough_samples(spark):
    docs_df = make_documents_df(
        spark, [(n, generate_text(n, 60), "aa") for n in range(500)]
    )
    assert fit_language_identifier(docs_df).tolerance == 0.5
    assert 0 < fit_language_identifier(docs_df, min_calibration=100).tolerance < 0.2


def test_breaks_ties_alphabetically(spark):
    docs_df = make_documents_df(spark, [(1, "same text", "yy"), (2, "same text", "xx")])
    rows = fit_language_identifier(docs_df).identify(docs_df).collect()
    assert {(row.lang_pred, row.score, row.rejected) for row in rows} == {
        ("xx", 0.5, False)
    }


def test_handles_empty_training_set(spark):
    identifier = fit_language_identifier(make_documents_df(spark, []))
    assert identifier.identify(make_documents_df(spark, [])).isEmpty()
    rows = sorted(
        identifier.identify(make_documents_df(spark, [(1, "word"), (2, "")])).collect()
    )
    assert [row[-4:] for row in rows] == [
        ("und", 0.0, None, False),
        ("und", 0.0, None, True),
    ]


def test_job_is_accurate_on_held_out_documents(spark, data_dir):
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    rows = document_languages(spark, data_dir).join(docs_df, "doc_id").collect()
    assert len(rows) == docs_df.count()
    assert all(
        (row.lang_pred == "und") != any(map(str.isalpha, row.text)) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.lang_pred != "und"]
    assert np.mean([row.lang_pred == row.lang for row in held_out_rows]) > 0.97
    assert np.mean([row.rejected for row in held_out_rows]) < 0.02

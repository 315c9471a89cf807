"""Test the Katz back-off language model."""

import math
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm.arrays import hash_rows
from rollbook.llm.katz import fit_katz, good_turing_deductions
from rollbook.llm.queries import document_probabilities
from rollbook.llm.routing import Routing, distinct_keys
from rollbook.llm.vocabulary import encode_corpus
from tests.comparison import assert_same_rows
from tests.llm.samples import make_documents_df, make_edge_case_rows, generate_text


def tokenize_text(text):
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz back-off model."""

    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for context, word in self.steps(text):
                for start in range(order):
                    self.following[context[start:]][word] += 1
        self.frequencies = Counter(
            (len(context), n)
            for context, counts in self.following.items()
            for n in counts.values()
        )
        self.distribution = cache(self.distribution)

    def steps(self, text):
        padded = ["start"] * (self.order - 1) + tokenize_text(text)
        ngrams = zip(*(padded[offset:] for offset in range(self.order)))
        return [(ngram[:-1], ngram[-1]) for ngram in ngrams]

    def discounted(self, context_length, count):
        n = [self.frequencies[context_length, r] for r in range(7)]
        if count > 5:
            return count
        if 6 * n[6] >= n[1]:
            return count - 0.5
        correction = 6 * n[6] / n[1]
        ratio = ((count + 1) * n[count + 1] / (count * n[count]) - correction) / (
            1 - correction
        )
        return count * ratio if 0 < ratio < 1 else count - 0.5

    def distribution(self, context):
        counts = self.following[context]
        total = counts.total() + (min(counts.values(), default=6) > 5)
        seen_probs = {
            word: self.discounted(len(context), n) / total for word, n in counts.items()
        }
        lower_order_mass = (
            math.fsum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return seen_probs, (1 - math.fsum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.distribution(context)
        return seen_probs.get(word) or backoff_weight * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, text):
        counts = self.following[()]
        tokens = tokenize_text(text)
        total = counts.total() + 0.1 * (len(counts) + 1)
        return (
            len(tokens),
            sum(token in counts for token in tokens),
            sum(math.log10((counts[token] + 0.1) / total) for token in tokens),
            sum(math.log10(self.probability(*step)) for step in self.steps(text)),
        )


def test_discounts_follow_good_turing_and_fall_back_to_half():
    frequencies = np.array([0, 100, 30, 10, 7])
    assert good_turing_deductions(frequencies) == pytest.approx([0, 4 / 7, 10 / 7, 0])
    assert good_turing_deductions(frequencies) @ frequencies[:-1] == pytest.approx(100)
    assert list(good_turing_deductions(np.zeros(5))) == [0, 0.5, 0.5, 0]


def test_sharded_trigram_model_matches_reference(spark):
    rows = [
        (n, generate_text(n, 3 * n) + " only ever this" * 2) for n in range(80)
    ] + make_edge_case_rows(80)
    is_training = F.col("doc_id") % 7 != 2
    corpus = encode_corpus(
        make_documents_df(spark, rows),
        is_training,
        block_bytes=20_000,
        shard_tokens=10_000,
    )
    assert corpus.routing.n_shards > 3
    reference = ReferenceKatz(
        [text for i, text in rows if i is not None and i % 7 != 2], 3
    )
    expected = [
        (i, i is None or i % 7 == 2, *reference.scores(text)) for i, text in rows
    ]
    assert_same_rows(
        map(tuple, fit_katz(corpus, order=3).score(corpus).collect()), expected
    )

    for context in [
        ("start", "start"),
        (b"only", b"ever"),
        (b"ka", b"mi"),
        (b"never", b"seen"),
    ]:
        words = [*reference.following[()], b"unknown"]
        assert sum(
            reference.probability(context, word) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("shape", [(0, 2), (1, 3), (5000, 1), (5000, 2)])
def test_distinct_keys_match_numpy(shape):
    keys = np.random.default_rng(0).integers(60, size=shape, dtype=np.uint32)
    hashes, unique_indices, inverse_indices = distinct_keys(keys)
    assert np.array_equal(hashes, np.unique(hash_rows(keys)))
    assert np.array_equal(keys[unique_indices][inverse_indices], keys)


@pytest.mark.parametrize("n_shards", [1, 16, 17, 256, 1000])
def test_multi_hop_routing_limits_fan_out_and_delivers_every_key(n_shards):
    routing = Routing(n_shards, fan_out=16)
    keys = np.arange(20_000, dtype=np.uint32)[:, None]
    keys_by_node = {5 << 33: keys}
    for span in routing.spans:
        keys_by_sender, keys_by_node = keys_by_node, {}
        for sender, node_keys in keys_by_sender.items():
            unique_indices, _, receivers = routing.routes(node_keys, sender, span)
            assert len(set(receivers)) <= 16
            keys_by_node |= {
                int(node): node_keys[unique_indices[receivers == node]]
                for node in set(receivers)
            }
    unique_indices, _, shards = routing.routes(keys, 0, 1)
    shard_by_key = {
        int(key): shard
        for shard, node_keys in keys_by_node.items()
        for key in node_keys[:, 0]
    }
    assert shard_by_key == dict(zip(unique_indices.tolist(), shards.tolist()))


def test_multi_hop_counts_and_lookups_in_smaller_model_match_reference(spark):
    shard_options = {"block_bytes": 4_000, "shard_tokens": 1_000, "fan_out": 3}
    texts = [generate_text(n, 200) for n in range(20)]
    model = fit_katz(
        encode_corpus(make_documents_df(spark, list(enumerate(texts))), **shard_options)
    )
    rows = [(n, generate_text(n, 200)) for n in range(10, 70)] + [
        (70, None),
        (71, "never seen"),
    ]
    eval_corpus = encode_corpus(
        make_documents_df(spark, rows), F.lit(False), model.vocabulary, **shard_options
    )
    assert (len(model.vocabulary.routing.spans), len(eval_corpus.routing.spans)) == (
        2,
        3,
    )
    reference = ReferenceKatz(texts, 2)
    expected = [(i, True, *reference.scores(text)) for i, text in rows]
    assert_same_rows(map(tuple, model.score(eval_corpus).collect()), expected)


def test_model_scores_unseen_documents(spark):
    texts = [generate_text(n, 200) for n in range(10)]
    model = fit_katz(
        encode_corpus(make_documents_df(spark, list(enumerate(texts)))), order=1
    )
    unseen_df = make_documents_df(spark, [(1, "KA new mi")])
    scores = model.score(
        encode_corpus(unseen_df, F.lit(False), model.vocabulary)
    ).collect()
    assert_same_rows(
        map(tuple, scores), [(1, True, *ReferenceKatz(texts, 1).scores("ka new mi"))]
    )


@pytest.mark.parametrize("rows", [[], [(1, "some words")]])
def test_handles_empty_training_set(spark, rows):
    corpus = encode_corpus(
        make_documents_df(spark, rows), training=F.lit(None).cast("boolean")
    )
    scores = fit_katz(corpus).score(corpus).collect()
    assert list(map(tuple, scores)) == [(1, True, 3, 0, 0.0, 0.0)][: len(rows)]


def test_job_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = document_probabilities(spark, data_dir).collect()
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    held_out_ids = {i for i in texts if zlib.crc32(str(i).encode()) % 10 == 0}
    reference = ReferenceKatz(
        [text for i, text in texts.items() if i not in held_out_ids], 2
    )
    assert len(rows) == len(texts)
    assert {row.train_tokens for row in rows} == {reference.following[()].total()}
    held_out_rows = [row for row in rows if row.held_out]
    assert_same_rows(
        (
            (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
            for row in held_out_rows
        ),
        ((i, *reference.scores(texts[i])) for i in held_out_ids),
    )
    assert np.mean([row.score > row.base_score for row in held_out_rows]) > 0.9
    assert all(row.score_per_token == row.score / row.n_tokens for row in rows)

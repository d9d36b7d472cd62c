"""Tests for context-tree weighting and unigram scores against reference implementations."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from histore.llm.scoring import score_documents
from tests.llm.corpora import (
    Doc,
    documents,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding `depth` bytes in reverse order, bit) for each bit."""
    encoded = (
        b"\n" * depth + " ".join(split_into_words(text, lower=True)).encode() + b"\n"
    )
    for i in range(depth, len(encoded)):
        bits = f"{encoded[i]:08b}"
        yield from (
            (bits[:bit_index], encoded[i - depth : i][::-1], int(bits[bit_index]))
            for bit_index in range(8)
        )


def build_reference_scorer(train_texts, depth):
    """Build a scorer that sums, per bit, the log10 ratio of the root's weighted probability with and without it."""
    counts = defaultdict(lambda: [0, 0])
    estimates = defaultdict(float)
    children = defaultdict(set)

    def kt_log_prob(prefix, context, bit):
        return math.log(
            (counts[prefix, context][bit] + 0.5) / (sum(counts[prefix, context]) + 1)
        )

    for prefix, context, bit in (
        decision for text in train_texts for decision in get_bit_contexts(text, depth)
    ):
        for level in range(depth + 1):
            estimates[prefix, context[:level]] += kt_log_prob(
                prefix, context[:level], bit
            )
            counts[prefix, context[:level]][bit] += 1
            children[prefix, context[:level]].add(context[: level + 1])

    @cache
    def ctw_log_prob(prefix, node, context=None, bit=None):
        node_log_prob = estimates[prefix, node] + (
            0 if bit is None else kt_log_prob(prefix, node, bit)
        )
        if len(node) == depth:
            return node_log_prob
        children_log_prob = sum(
            ctw_log_prob(prefix, child) for child in children[prefix, node]
        )
        if bit is not None:
            child = context[: len(node) + 1]
            children_log_prob += ctw_log_prob(
                prefix, child, context, bit
            ) - ctw_log_prob(prefix, child)
        return np.logaddexp(node_log_prob, children_log_prob) - math.log(2)

    def score(text):
        log_ratios = (
            ctw_log_prob(prefix, b"", *rest) - ctw_log_prob(prefix, b"")
            for prefix, *rest in get_bit_contexts(text, depth)
        )
        return sum(log_ratios) / math.log(10)

    return score


@pytest.mark.parametrize(("depth", "broadcast_items"), [(4, 300), (1, 0)])
def test_scores_match_reference_implementations(spark, depth, broadcast_items):
    rng = random.Random(4)
    docs = [
        Doc(doc_id, make_random_text(rng, 40).title()) for doc_id in range(20)
    ] + make_edge_case_docs(long_words=1500)
    train_texts = [
        doc.text for doc in docs if doc.doc_id is not None and doc.doc_id < 14
    ]
    input_df = documents(spark, docs, "score", "trains")
    rows = results(
        score_documents(
            input_df, F.col("doc_id") < 14, depth=depth, broadcast_items=broadcast_items
        )
    )
    assert Counter(row.doc_id for row in rows) == Counter(doc.doc_id for doc in docs)

    reference_scorer = build_reference_scorer(train_texts, depth)
    counts = Counter(
        token
        for text in train_texts
        for token in [*split_into_words(text, lower=True), None]
    )
    for row in rows:
        tokens = [*split_into_words(row.text, lower=True), None]
        unigram_score = sum(
            math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (
            len(tokens),
            n_known,
            counts.total(),
        )
        assert (row.base_score, row.score) == pytest.approx(
            (unigram_score, reference_scorer(row.text)), rel=1e-8
        )
        assert row.bits_per_byte * row.n_bytes == pytest.approx(
            -row.score * math.log2(10)
        )


def test_long_held_out_text_has_lower_bits_per_byte_than_noise(spark):
    rng = random.Random(5)
    noise = "".join(rng.sample(list(make_random_text(rng, 200)), 600))
    docs = [
        Doc(0, make_random_text(rng, 5000)),
        Doc(1, make_random_text(rng, 80_000)),
        Doc(2, noise),
    ]
    rows = sorted(
        results(score_documents(documents(spark, docs), F.col("doc_id") == 0, depth=2))
    )
    assert rows[1].bits_per_byte < 2.5 < 5 < rows[2].bits_per_byte


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = results(
        score_documents(documents(spark, [Doc(1, "a  b")]), F.lit(False), depth=0)
    )
    assert (row.n_bytes, row.bits_per_byte, row.n_known, row.base_score) == (
        4,
        pytest.approx(8),
        0,
        0,
    )


def test_handles_empty_input(spark):
    assert results(score_documents(documents(spark, []))) == []

"""Tests for near-duplicate detection, checked against a brute-force pairwise comparison."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from histore.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
    compute_half_keys,
)
from histore.llm.prefix_filter import (
    find_cross_component_candidates,
    build_prefix_index,
)
from histore.session import checkpoint
from tests.llm.corpora import (
    Doc,
    documents,
    edited,
    make_edge_case_docs,
    make_random_text,
    results,
    split_into_words,
)


def make_corpus():
    rng = random.Random(2)
    article, boilerplate, chained_text, threshold_text = (
        make_random_text(rng, 200),
        make_random_text(rng, 100),
        make_random_text(rng, 150),
        make_random_text(rng, 104),
    )
    texts = [edited(rng, article, rng.randint(1, 5)) for _ in range(40)]
    texts += [
        f"{boilerplate} {make_random_text(rng, rng.randint(4, 30))}" for _ in range(30)
    ]
    texts += [chained_text := edited(rng, chained_text, 2) for _ in range(12)]
    texts += [
        threshold_text,
        threshold_text.rsplit(" ", 15)[0],
        threshold_text.split(" ", 16)[-1],
        "A b",
        "a\nB ",
        "a b c",
        "É",
        "é",
        "x " * 9,
    ]
    rng.shuffle(texts)
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)] + [
        Doc(None, article),
        *make_edge_case_docs(),
    ]


def brute_force(docs, threshold_percent):
    """Return each document's shingle count and the documents in its connected component."""
    shingle_sets = []
    for doc in docs:
        words = split_into_words(doc.text, lower=True)
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    components = [{doc} for doc in docs]
    for i, j in combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            merged = components[i] | components[j]
            components = [
                merged if doc in merged else component
                for doc, component in zip(docs, components)
            ]
    return [
        (len(shingles), frozenset(component))
        for shingles, component in zip(shingle_sets, components)
    ]


def least_id(group):
    return min((doc.doc_id for doc in group if doc.doc_id is not None), default=None)


def test_components_match_brute_force(spark):
    docs = make_corpus()
    rows = results(
        find_near_duplicates(
            documents(spark, docs, "kept", "part"), SimilarityConfig(85), block_links=25
        )
    )
    expected = [
        (
            doc.doc_id,
            num_shingles,
            least_id(component),
            doc.doc_id == least_id(component),
        )
        for doc, (num_shingles, component) in zip(docs, brute_force(docs, 85))
    ]
    assert Counter(
        (row.doc_id, row.n_shingles, row.component_id, row.kept) for row in rows
    ) == Counter(expected)


def test_keeps_exactly_one_row_per_component(spark):
    docs = make_corpus()
    input_df = documents(spark, make_corpus(), "chosen")
    deduplicated_df = drop_near_duplicates(input_df)
    components = {component for _, component in brute_force(docs, 80)}
    assert deduplicated_df.columns == input_df.columns
    assert Counter(row.doc_id for row in results(deduplicated_df)) == Counter(
        map(least_id, components)
    )


def test_empty_input_returns_no_rows(spark):
    assert results(find_near_duplicates(documents(spark, []))) == []


def test_half_key_collision_rate_matches_expected_probability():
    shingles = np.random.default_rng(0).integers(-(2**63), 2**63 - 1, (2000, 100))
    offsets = np.arange(2001) * 90
    num_halves = SimilarityConfig(80).halves()
    left_keys, right_keys = (
        compute_half_keys(subset.ravel(), offsets, num_halves, 3)
        for subset in (shingles[:, :90], shingles[:, 10:])
    )
    assert (left_keys == right_keys).mean() == pytest.approx(0.8**3, abs=0.01)
    assert (left_keys == right_keys).sum(axis=1).min() >= 2


def test_prefix_filter_finds_all_similar_pairs_with_few_false_positives(spark):
    rng = random.Random(3)
    common, rare = ([rng.getrandbits(63) for _ in range(count)] for count in (44, 356))
    shingle_sets = [
        set(
            rng.sample(common, rng.randint(36, 44))
            + rng.sample(rare, rng.randint(0, 6))
        )
        for _ in range(90)
    ]
    df = spark.createDataFrame(
        list(enumerate(map(list, shingle_sets))), "node long, shingles array<long>"
    )
    prefixes = build_prefix_index(df, 80, checkpoint).selectExpr(
        "*", "least(node, 50) AS part"
    )
    candidates = set(
        map(tuple, find_cross_component_candidates(prefixes, 80, checkpoint).collect())
    )
    pairs = [(i, j) for i, j in combinations(range(90), 2) if i < 50]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }
    assert set() < similar_pairs <= candidates <= set(pairs)
    assert len(candidates) < 1.5 * len(similar_pairs)

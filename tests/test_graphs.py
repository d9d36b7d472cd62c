"""Tests for connected components and co-occurring pairs against brute-force results."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from histore.operators.components import connected_components
from histore.operators.pairs import find_cooccurring_pairs
from tests.compare import to_sorted_tuples


def test_components_of_chains_stars_and_cycles(spark):
    shuffled_nodes = random.Random(1).sample(range(1000, 1100), 100)
    edges_by_root = {
        0: list(pairwise(range(70))),
        200: [(299, leaf) for leaf in range(200, 299)],
        -7: [(-5, -6), (-6, -7), (-7, -5), (-5, -6), (-5, -5)],
        1000: list(pairwise(shuffled_nodes)),
    }
    edges_df = spark.createDataFrame(
        [(500, 500), *(edge for edges in edges_by_root.values() for edge in edges)],
        "a long, b long",
    )
    expected = {
        (node, root)
        for root, edges in edges_by_root.items()
        for edge in edges
        for node in edge
        if node != root
    }
    assert to_sorted_tuples(connected_components(edges_df, "a", "b")) == sorted(
        expected
    )


def test_empty_graph_has_no_components(spark):
    assert (
        to_sorted_tuples(
            connected_components(spark.createDataFrame([], "a long, b long"), "a", "b")
        )
        == []
    )


@pytest.mark.parametrize("block_size", [3, 256])
def test_cooccurring_pairs_match_brute_force(spark, block_size):
    rng = random.Random(2)
    baskets = [
        sorted(rng.sample(range(40), rng.choice([1, 2, 2, 3, 3, 8, 25])))
        for _ in range(30)
    ]
    rows = [
        (basket_id, item) for basket_id, items in enumerate(baskets) for item in items
    ]
    item_counts = Counter(item for _, item in rows)
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))
    basket_items_df = spark.createDataFrame(
        [*rows, *rows[:20], (None, 1), (None, 2), (99, None)], "b long, i long"
    )
    assert to_sorted_tuples(
        find_cooccurring_pairs(basket_items_df, "b", "i", block_size)
    ) == sorted(
        (a, b, count, item_counts[a], item_counts[b], len(baskets))
        for (a, b), count in pair_counts.items()
        if count >= 2
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS b", "id AS i")
    two_item_baskets_df = spark.range(200_000).selectExpr("id div 2 AS b", "id AS i")
    result_df = find_cooccurring_pairs(
        large_basket_df.union(two_item_baskets_df), "b", "i"
    )
    assert to_sorted_tuples(
        result_df, "count(*)", "every(shared = 2 AND item_b = item_a + 1)"
    ) == [(100_000, True)]

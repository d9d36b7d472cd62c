"""Tests for the Voronoi top-k join against a brute-force reference."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from histore.llm import neighbours, tile_search
from histore.llm.neighbours import quantize, find_top_inner_products


def vectors(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    return df.withColumns(
        dict.fromkeys(["id", "number", "cell", "score"], F.lit("extra"))
    )


def brute_force(queries, data, k):
    def filter_valid(rows):
        return [
            (key, tuple(vector))
            for key, vector in rows
            if None not in (key, vector) and None not in vector
        ]

    for query_id, query in set(filter_valid(queries)):
        products = [
            (sum(x * y for x, y in zip(query, vector)), key)
            for key, vector in filter_valid(data)
            if key != query_id
        ]
        scores = sorted(
            (-max(1 - 2**63, min(score, 2**63 - 1)), key) for score, key in products
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:k], 1)
        )


def assert_exact(spark, queries, data, k, **options):
    actual_df = find_top_inner_products(
        vectors(spark, queries), vectors(spark, data), k, **options
    )
    assert Counter(map(tuple, actual_df.collect())) == Counter(
        brute_force(queries, data, k)
    )


def test_handles_ties_skew_and_edge_cases(spark):
    data = list(enumerate(np.random.default_rng(0).integers(-3, 4, (400, 5)).tolist()))
    data += [(key, [3, 3, 0, 0, 1]) for key in range(400, 600)]
    edge_cases = [
        (-1, None),
        (-2, [1, None]),
        (None, [9] * 5),
        (-3, []),
        (-4, [0] * 5),
        (-5, [2]),
        (7, [3] * 5),
        data[9],
    ]
    queries = [*data[::10], *edge_cases, data[9], (1000, [1] * 9)]
    assert_exact(spark, queries, data + edge_cases, 6, tile_queries=8, tile_rows=150)


def test_limits_replication_of_clustered_data(spark, monkeypatch):
    rng, replicas = np.random.default_rng(1), []
    points = np.eye(8)[rng.integers(0, 8, 1600)] * 1000 + rng.normal(0, 9, (1600, 8))
    data = list(enumerate(points.astype(int).tolist()))
    original = neighbours._copy_to_groups
    monkeypatch.setattr(
        neighbours,
        "_copy_to_groups",
        lambda *args: replicas.append(original(*args)) or replicas[0],
    )
    assert_exact(spark, data[::20], data, 5, tile_queries=10)
    assert (
        replicas[0].count()
        < replicas[0].select("group").distinct().count() * len(data) / 3
    )


def run_tile_search(queries, data, cells, k):
    """Search one tile with no initial score threshold and yield results in the `brute_force` format."""

    def build_table(rows, **extra_columns):
        columns = {
            "id": [key for key, _ in rows],
            "number": range(len(rows)),
            **extra_columns,
        }
        table = pa.table(
            {name: pa.array(values, pa.int64()) for name, values in columns.items()}
        )
        return table.append_column(
            "vector", pa.array([vector for _, vector in rows], pa.list_(pa.int64()))
        )

    query_table = build_table(queries, floor=[tile_search.MIN_SCORE] * len(queries))
    ranks = Counter()
    for row in tile_search.search_tile(
        query_table, build_table(data, cell=cells), 8, k
    ).to_pylist():
        ranks[row["number"]] += 1
        yield row["query_id"], ranks[row["number"]], row["vec_id"], row["score"]


@pytest.mark.parametrize("largest", [1, 60, 2**40, 2**62])
@pytest.mark.parametrize("rows", [0, 3, 700])
def test_tile_search_is_exact_for_arbitrary_cell_assignments(largest, rows):
    rng = np.random.default_rng(rows)
    points = rng.integers(-largest, largest + 1, (rows + 20, 3)).tolist()
    data = list(zip(rng.integers(0, 400, rows).tolist(), points))
    queries = list(enumerate(points[-20:]))
    assert Counter(
        run_tile_search(queries, data, rng.integers(0, 9, rows), 7)
    ) == Counter(brute_force(queries, data, 7))
    assert not list(run_tile_search([], data, [0] * rows, 7))


def test_prunes_cells_that_cannot_contain_top_k_results(monkeypatch):
    rng = np.random.default_rng(2)
    scored = []
    original = tile_search._inner_products
    cells = np.repeat(np.arange(8), 100)
    data = list(
        enumerate(
            (np.eye(8)[cells] * 1000 + rng.normal(0, 9, (800, 8))).astype(int).tolist()
        )
    )
    monkeypatch.setattr(
        tile_search,
        "_inner_products",
        lambda *args: scored.append(original(*args)) or scored[-1],
    )
    assert Counter(run_tile_search(data[:10], data, cells, 5)) == Counter(
        brute_force(data[:10], data, 5)
    )
    assert sum(scores.size for scores in scored) == 10 * 100


@pytest.mark.parametrize("size", [1, 2**30 + 1, 2**62])
def test_handles_fewer_than_k_rows_and_scores_beyond_double_precision(spark, size):
    data = [(1, [size, 1]), (2, [size, 2]), (3, [size, 3]), (4, [-size, 0])]
    assert_exact(spark, data, data, 20)


def test_handles_empty_input(spark):
    assert_exact(spark, [], [(1, [1])], 3)
    assert_exact(spark, [(1, [1])], [], 3)


def test_quantize_rounds_down_and_returns_null_for_invalid_vectors(spark):
    embeddings = [[0.5, -0.01], [], None, [1.0, None], [math.nan], [-math.inf]]
    df = spark.createDataFrame(
        [(vector,) for vector in embeddings], "embedding array<float>"
    )
    assert [
        row[0] for row in df.select(quantize(F.col("embedding"), 64)).collect()
    ] == [[32, -1], [], *[None] * 4]

"""Exact top-k maximum inner product search, implemented as a Voronoi kNN join.

See Lu et al., "Efficient processing of k nearest neighbor joins using MapReduce" (2012). An extra dimension maps all
vectors onto the unit sphere, where a larger inner product means a smaller distance (Neyshabur and Srebro, 2015).

1. Assign each data vector and query to the cell of its nearest pivot.
2. Represent each cell by the k + 1 data vectors nearest to its pivot. These representatives bound every query's k-th
   neighbour distance, which gives each cell a search radius around its pivot.
3. Group neighbouring query cells, and replicate each data vector only to groups whose search radii cover it.
4. Search each group in tiles of bounded size, which spreads skewed cells across tasks, then merge the per-tile top k.
   Within a tile, each query prunes cells using its own bound (see `histore.llm.tile_search`).

Pivots and bounds affect only performance, never the result. If the vectors have no cluster structure, nothing can be
pruned and the cost is that of a blocked brute-force scan.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from histore.llm.frames import stored
from histore.llm.tasks import Batches, Columns, map_batches
from histore.llm.tile_search import MIN_SCORE, TOLERANCE, as_matrix, search_tile
from histore.llm.words import to_list_array
from histore.session import repartition_by_key

_TILE_KEY = ["group", "lane", "slice"]
_CELL_ASSIGNMENT_SCHEMA = "id long, vector array<long>, number long, cell int"
_SAMPLE_PER_PIVOT = 16
_BATCH_ROWS = 256
# Approximate cap on the number of vector components on each side of a tile, regardless of dimensionality.
_TILE_COMPONENTS = 1 << 22
_DIAMETER = 2.0


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` per component, or null if the vector or any component is null or non-finite."""
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return F.when(
        is_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def find_top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    max_pivots: int = 1024,
    tile_queries: int = 8192,
    tile_rows: int = 65_536,
    vec_id: str = "vec_id",
    vector: str = "vector",
) -> DataFrame:
    """Return up to ``k`` top-scoring ``data`` rows per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs have integer ids and integer vectors. Ties go to the smaller id, and a query never matches its own id.
    Rows with a null id, vector or component are ignored. Shorter vectors, including empty ones, are zero-padded.
    Duplicate data rows are returned as separate matches, while duplicate queries are deduplicated. Scores are exact
    and saturate at the int64 limits. At most ``max_pivots * (k + 17)`` vectors are collected to the driver.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    data = _filter_valid_vectors(data, vec_id, vector)
    queries = _filter_valid_vectors(queries, vec_id, vector)
    data = stored(_with_row_ids(data), "vectors")
    squared_norm_expr = "aggregate(vector, 0D, (total, x) -> total + double(x) * x)"
    n_rows, width, max_norm = data.selectExpr(
        "count(*)", "max(size(vector))", f"sqrt(max({squared_norm_expr}))"
    ).first()
    if not n_rows or queries.isEmpty():
        return data.selectExpr(
            "id AS query_id", "0 AS rank", "id AS vec_id", "0L AS score"
        ).limit(0)

    sphere = _SphereTransform(width, max_norm or 1.0)
    pivots = _choose_pivots(data, sphere, min(max_pivots, math.isqrt(n_rows)))
    bounded_queries = stored(
        _with_bounds(
            queries,
            sphere,
            pivots,
            _find_cell_representatives(data, sphere, pivots, k),
            k,
        ),
        "queries",
    )
    query_counts, reach = _compute_query_cell_stats(bounded_queries, len(pivots))
    max_tile_vectors = max(1, _TILE_COMPONENTS // max(width, 1))
    tile_queries, tile_rows = min(tile_queries, max_tile_vectors), min(
        tile_rows, max_tile_vectors
    )
    groups = _group_cells(pivots, query_counts, tile_queries)
    replicated_data = _copy_to_groups(data, sphere, pivots, reach, groups)

    query_splits = {
        group: math.ceil(size / tile_queries)
        for group, size in enumerate(np.bincount(groups, query_counts))
    }
    # Use enough data splits to give every core a tile. Extra splits replicate only the queries, the smaller side.
    min_data_splits = math.ceil(
        data.sparkSession.sparkContext.defaultParallelism / sum(query_splits.values())
    )
    group_counts = replicated_data.groupBy("group").count().collect()
    data_splits = {
        group: max(min_data_splits, math.ceil(size / tile_rows))
        for group, size in group_counts
    }
    query_side = bounded_queries.drop("reach").withColumn(
        "group", F.get(F.lit(groups.tolist()), "cell")
    )
    query_side = _replicate_to_tiles(
        query_side, "lane", query_splits, "slice", data_splits
    )
    data_side = _replicate_to_tiles(
        replicated_data, "slice", data_splits, "lane", query_splits
    )
    candidates = (
        query_side.groupBy(*_TILE_KEY)
        .cogroup(data_side.groupBy(*_TILE_KEY))
        .applyInArrow(
            lambda left, right: search_tile(left, right, width, k),
            "number long, query_id long, vec_id long, score long",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("number").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors onto the unit sphere so that a larger inner product with a query means a smaller distance."""

    width: int
    longest: float

    def of_data(self, vectors: pa.Array) -> np.ndarray:
        points = as_matrix(vectors, self.width) / self.longest
        return np.column_stack(
            [points, np.sqrt(np.maximum(1 - np.square(points).sum(axis=1), 0))]
        )

    def of_queries(self, vectors: pa.Array) -> np.ndarray:
        points = as_matrix(vectors, self.width).astype(np.float64)
        return np.pad(
            points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1),
            ((0, 0), (0, 1)),
        )


def _filter_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    vectors = df.select(
        F.col(vec_id).cast("long").alias("id"),
        F.col(vector).cast("array<long>").alias("vector"),
    )
    return vectors.filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a unique row id to distinguish duplicate rows. The ids are stable only once the result is materialised."""
    return df.withColumn("number", F.monotonically_increasing_id())


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    squared_distances = (
        np.square(points).sum(axis=1)[:, None]
        + np.square(others).sum(axis=1)
        - 2 * points @ others.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _split_batches(batches: Batches) -> Batches:
    return (
        batch.slice(offset, _BATCH_ROWS)
        for batch in batches
        for offset in range(0, len(batch), _BATCH_ROWS)
    )


def _choose_pivots(
    data: DataFrame, sphere: _SphereTransform, n_pivots: int
) -> np.ndarray:
    """Choose pivots by running a few k-means iterations on a bounded sample."""
    sample = (
        data.orderBy(F.xxhash64("id")).limit(n_pivots * _SAMPLE_PER_PIVOT).toArrow()
    )
    points = sphere.of_data(sample["vector"].combine_chunks())
    pivots = points[:n_pivots]
    for _ in range(5):
        cells = _pairwise_distances(points, pivots).argmin(axis=1)
        pivots = np.stack(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def _with_cells(
    data: DataFrame, sphere: _SphereTransform, pivots: np.ndarray
) -> DataFrame:
    def assign_cells(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            distances = _pairwise_distances(sphere.of_data(batch["vector"]), pivots)
            yield *batch.columns, distances.argmin(axis=1), distances.min(axis=1)

    return map_batches(data, assign_cells, f"{_CELL_ASSIGNMENT_SCHEMA}, gap double")


def _find_cell_representatives(
    data: DataFrame, sphere: _SphereTransform, pivots: np.ndarray, k: int
) -> np.ndarray:
    """Return the points nearest to each pivot, deduplicated by id so that a query has at most one self-match."""
    rank = F.row_number().over(Window.partitionBy("cell").orderBy("gap", "id"))
    nearest = (
        _with_cells(data, sphere, pivots)
        .withColumn("place", rank)
        .filter(F.col("place") <= k + 1)
    )
    table = nearest.select("id", "vector").toArrow()
    _, unique_indices = np.unique(table["id"].to_numpy(), return_index=True)
    return sphere.of_data(table["vector"].combine_chunks())[unique_indices]


def _with_bounds(
    queries: DataFrame,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    representatives: np.ndarray,
    k: int,
) -> DataFrame:
    """Add each distinct query's ``cell``, search radius from its pivot (``reach``) and score lower bound (``floor``)."""

    def compute_bounds(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            points = sphere.of_queries(batch["vector"])
            pivot_distances = _pairwise_distances(points, pivots)
            distances = _pairwise_distances(points, representatives)
            kth_distance = (
                np.partition(distances, k, axis=1)[:, k]
                if len(representatives) > k
                else _DIAMETER
            )
            max_score = (
                np.linalg.norm(as_matrix(batch["vector"], sphere.width), axis=1)
                * sphere.longest
            )
            # Saturated scores tie regardless of distance, so disable pruning for queries that might saturate.
            in_range = max_score < 2.0**62
            reach = np.where(
                in_range, pivot_distances.min(axis=1) + kth_distance + TOLERANCE, np.inf
            )
            lower_bound = np.floor(
                in_range * max_score * (1 - kth_distance**2 / 2 - TOLERANCE)
            ).astype(np.int64)
            yield *batch.columns, pivot_distances.argmin(axis=1), reach, np.where(
                in_range, lower_bound, MIN_SCORE
            )

    return map_batches(
        _with_row_ids(queries.distinct()),
        compute_bounds,
        f"{_CELL_ASSIGNMENT_SCHEMA}, reach double, floor long",
    )


def _compute_query_cell_stats(
    bounded_queries: DataFrame, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each cell's query count and the radius around its pivot that contains all of those queries' results."""
    query_counts = np.zeros(n_cells, np.int64)
    reach = np.full(n_cells, -np.inf)
    for cell, n_queries, max_radius in (
        bounded_queries.groupBy("cell").agg(F.count("*"), F.max("reach")).collect()
    ):
        query_counts[cell], reach[cell] = n_queries, max_radius
    return query_counts, reach


def _group_cells(
    pivots: np.ndarray, query_counts: np.ndarray, limit: int
) -> np.ndarray:
    """Greedily group each unassigned cell with its nearest unassigned cells, up to ``limit`` queries."""
    groups = np.full(len(pivots), -1)
    distances = _pairwise_distances(pivots, pivots)
    while len(unassigned := np.flatnonzero((groups < 0) & (query_counts > 0))):
        nearest = unassigned[np.argsort(distances[unassigned[0], unassigned])]
        groups[
            nearest[
                : max(
                    1, np.searchsorted(np.cumsum(query_counts[nearest]), limit, "right")
                )
            ]
        ] = (groups.max() + 1)
    return np.maximum(groups, 0)


def _copy_to_groups(
    data: DataFrame,
    sphere: _SphereTransform,
    pivots: np.ndarray,
    reach: np.ndarray,
    groups: np.ndarray,
) -> DataFrame:
    membership = np.eye(groups.max() + 1, dtype=np.float32)[groups]

    def assign_groups(batches: Batches) -> Iterator[Columns]:
        for batch in _split_batches(batches):
            distances = _pairwise_distances(sphere.of_data(batch["vector"]), pivots)
            row_indices, group_ids = np.nonzero((distances <= reach) @ membership)
            bounds = np.searchsorted(row_indices, np.arange(len(batch) + 1))
            yield *batch.columns, distances.argmin(axis=1), to_list_array(
                group_ids.astype(np.int32), bounds
            )

    assignments = map_batches(
        data, assign_groups, f"{_CELL_ASSIGNMENT_SCHEMA}, groups array<int>"
    )
    return assignments.withColumn("group", F.explode("groups")).drop("groups")


def _replicate_to_tiles(
    df: DataFrame,
    own: str,
    own_splits: Mapping[int, int],
    other: str,
    other_splits: Mapping[int, int],
) -> DataFrame:
    """Hash-partition each group's rows along the ``own`` tile axis and replicate them along the ``other`` axis."""

    def lookup_split_count(splits: Mapping[int, int]) -> Column:
        return F.get(
            F.lit([splits.get(group, 1) for group in range(max(splits) + 1)]), "group"
        )

    salted = df.withColumn(
        own, F.pmod(F.xxhash64("number"), lookup_split_count(own_splits)).cast("int")
    )
    replicated = salted.withColumn(
        other, F.explode(F.sequence(F.lit(0), lookup_split_count(other_splits) - 1))
    )
    return repartition_by_key(replicated, *_TILE_KEY)

"""The local step of the Voronoi join: top-k search within one tile for each of its queries.

The tile is scanned cell by cell. A query prunes a cell if the best score possible within the cell's bounding ball is
below its *floor*, a lower bound on its k-th best score. Floors are initialized from the cell summaries and tighten as
candidates are found.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from histore.llm.words import concat_ranges, find_run_starts

# Tolerance for rounding error in norms and distances, relative to the largest one.
TOLERANCE = 1e-5
MAX_SCORE = np.iinfo(np.int64).max
MIN_SCORE = -MAX_SCORE

_BALL_ROWS = 256


def as_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to a matrix with ``dim`` columns, zero-padding or truncating as needed.

    Truncation is safe because query components beyond the data's dimension would only be multiplied by zero.
    """
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :dim]


def search_tile(queries: pa.Table, data: pa.Table, dim: int, k: int) -> pa.Table:
    """Return up to ``k`` top-scoring rows for each query, excluding scores below its ``floor``."""
    data = data.sort_by([("cell", "ascending"), ("id", "ascending")])
    query_ids = queries["id"].to_numpy()
    data_ids = data["id"].to_numpy()
    matrices = (
        as_matrix(table["vector"].combine_chunks(), dim) for table in (queries, data)
    )
    query_matrix, data_matrix = _cast_for_exact_matmul(*matrices)
    query_points = query_matrix.astype(np.float64, copy=False)
    norms = np.linalg.norm(query_points, axis=1)
    top_k = _TopKBuffer(queries["floor"].to_numpy(), k)

    block_starts = find_run_starts(
        data["cell"].to_numpy(), np.arange(len(data)) // _BALL_ROWS
    )
    for start, stop in pairwise([*block_starts, len(data)]):
        active_idx = np.flatnonzero(
            _compute_score_upper_bounds(query_points, norms, data_matrix[start:stop])
            >= top_k.floors
        )
        scores = _inner_products(query_matrix[active_idx], data_matrix[start:stop])
        rows, columns = np.nonzero(
            scores > top_k.to_beat(active_idx, data_ids[start])[:, None]
        )
        candidates = np.stack(
            [
                active_idx[rows],
                data_ids[start + columns],
                scores[rows, columns].astype(np.int64),
            ]
        )
        top_k.add(candidates[:, query_ids[candidates[0]] != candidates[1]])

    query_idx, vec_id, score = top_k.settle()
    return pa.table(
        {
            "number": queries["number"].to_numpy()[query_idx],
            "query_id": query_ids[query_idx],
            "vec_id": vec_id,
            "score": score,
        }
    )


class _TopKBuffer:
    """Running top-k candidates per query, stored as three rows (query index, ID, score) and pruned in batches."""

    def __init__(self, floors: np.ndarray, k: int):
        self.floors = floors.copy()
        self._last_ids = np.full(len(floors), np.iinfo(np.int64).max)
        self._k = k
        self._held = [np.zeros((3, 0), np.int64)]
        self._size = 0

    def to_beat(self, queries: np.ndarray, min_id: int) -> np.ndarray:
        """Return the score that rows with IDs of at least ``min_id`` must exceed. Ties are broken by smallest ID."""
        return self.floors[queries] - (min_id <= self._last_ids[queries])

    def add(self, candidates: np.ndarray) -> None:
        self._held.append(candidates)
        self._size += candidates.shape[1]
        if self._size > 2 * self._k * len(self.floors):
            self.settle()

    def settle(self) -> np.ndarray:
        """Keep and return each query's top ``k`` candidates, and raise its floor to the k-th best score."""
        candidates = np.hstack(self._held)
        query_idx, ids, scores = candidates = candidates[
            :, np.lexsort((candidates[1], -candidates[2], candidates[0]))
        ]
        rank = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx)
        is_kth = rank == self._k - 1
        top_k = candidates[:, rank < self._k]
        self.floors[query_idx[is_kth]], self._last_ids[query_idx[is_kth]] = (
            scores[is_kth],
            ids[is_kth],
        )
        self._held, self._size = [top_k], top_k.shape[1]
        return top_k


def _compute_score_upper_bounds(
    queries: np.ndarray, norms: np.ndarray, vectors: np.ndarray
) -> np.ndarray:
    """Return each query's maximum possible score within a bounding ball around the vectors."""
    points = vectors.astype(np.float64, copy=False)
    centroid = points.mean(axis=0)
    radius = np.linalg.norm(points - centroid, axis=1).max()
    radius += TOLERANCE * (radius + np.linalg.norm(centroid))
    return np.maximum(queries @ centroid + norms * radius, MIN_SCORE)


def _cast_for_exact_matmul(
    queries: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Cast to float64, which is fast and exact if all sums stay below 2 ** 53; otherwise use Python integers."""
    left = queries.astype(np.float64)
    right = vectors.astype(np.float64)
    if np.abs(left).sum(axis=1).max(initial=0) * np.abs(right).max(initial=0) < 2.0**53:
        return left, right
    return queries.astype(object), vectors.astype(object)


def _inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    scores = queries @ vectors.T
    return (
        np.clip(scores, MIN_SCORE, MAX_SCORE).astype(np.int64)
        if scores.dtype == object
        else scores
    )

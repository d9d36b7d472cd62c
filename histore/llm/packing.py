"""Pack document pieces (token chunks) into training sequences with best-fit vector bin packing.

See Panigrahy et al., "Heuristics for vector bin packing" (2011), and Ding et al., "Fewer truncations improve
language modeling" (2024). A sequence has three capacity limits: token count, piece count, and attention cost (the
sum of squared piece lengths). Pieces are processed in descending length order. Each is assigned to the sequence
with the smallest weighted norm of residual capacity, among those where it fits within all three limits.

Pieces are hash-partitioned into blocks of bounded size, so each block follows the corpus's length distribution and
is packed by a single task. The overhead is about one partially filled sequence per block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from histore.llm.frames import stored
from histore.session import repartition_by_key


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits, and the weight given to the unused fraction of each.

    ``attention`` defaults to the cost of one full-length piece, so it never forces an extra sequence.
    """

    tokens: int = 2048
    pieces: int = 128
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.001, 0.001)

    def limits(self) -> np.ndarray:
        return np.array(
            [self.tokens, self.pieces, self.attention or self.tokens**2], np.float64
        )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    *,
    block_pieces: int = 4096,
) -> DataFrame:
    """Assign each piece of ``length`` tokens a ``sequence_id`` and an ``offset`` within that sequence.

    Offsets are contiguous from 0. Duplicate rows are packed individually, and ties go to the earliest sequence.
    A null or negative length is treated as 0. A piece that exceeds a capacity limit on its own gets a dedicated
    sequence. The input is materialized first, so it is computed once and task retries see the same pieces.
    """
    piece_structs = pieces.drop("sequence_id", "offset").select(
        F.struct("*").alias("piece")
    )
    indexed = stored(
        piece_structs.withColumn("number", F.monotonically_increasing_id()), "pieces"
    )
    num_blocks = max(1, math.ceil(indexed.count() / block_pieces))

    def pack_block(block: pa.Table) -> pa.Table:
        pa.default_memory_pool().release_unused()
        order = np.argsort(block["number"].to_numpy())
        assignments = np.empty((2, len(order)), np.int64)
        assignments[:, order] = pack_best_fit(
            block["tokens"].to_numpy()[order], capacity
        )
        sequence_ids = assignments[0] * num_blocks + block["block"][0].as_py()
        return pa.table(
            {
                "piece": block["piece"],
                "sequence_id": sequence_ids,
                "offset": assignments[1],
            }
        )

    schema = (
        StructType([indexed.schema["piece"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    with_blocks = indexed.withColumns(
        {
            "tokens": F.expr("greatest(piece.length, 0L)"),
            "block": F.pmod(F.xxhash64("number"), F.lit(num_blocks)),
        }
    )
    return (
        repartition_by_key(with_blocks, "block")
        .groupBy("block")
        .applyInArrow(pack_block, schema)
        .select("piece.*", "sequence_id", "offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, plus per-piece ``offsets`` and ``doc_ids`` for masking."""
    grouped = packed.groupBy("sequence_id").agg(
        F.expr("sort_array(collect_list(struct(offset, doc_id, token_ids))) AS parts")
    )
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(parts.token_ids, X'', (so_far, ids) -> concat(so_far, ids)) AS token_ids",
        "parts.offset AS offsets",
        "parts.doc_id AS doc_ids",
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's zero-based sequence index and token offset, using best-fit decreasing."""
    limits = capacity.limits()
    scale = np.array(capacity.weights) / limits**2
    demands = np.stack(
        [lengths, np.ones(len(lengths)), np.square(lengths, dtype=np.float64)], axis=1
    )
    remaining = np.repeat(limits[:, None], len(lengths), axis=1)
    num_open = 0
    sequence_ids, offsets = np.empty((2, len(lengths)), np.int64)
    for piece_idx in np.argsort(-lengths, kind="stable"):
        demand = demands[piece_idx]
        candidates = np.flatnonzero(
            (remaining[:, :num_open] >= demand[:, None]).all(axis=0)
        )
        if len(candidates):
            sequence_id = candidates[
                np.argmin(scale @ np.square(remaining[:, candidates] - demand[:, None]))
            ]
        else:
            sequence_id, num_open = num_open, num_open + 1
        sequence_ids[piece_idx], offsets[piece_idx] = (
            sequence_id,
            limits[0] - remaining[0, sequence_id],
        )
        remaining[:, sequence_id] -= demand
    return sequence_ids, offsets

"""Byte-level context-tree weighting (Willems, Shtarkov and Tjalkens, 1995), fitted from counts.

A byte is modelled as eight binary decisions. Each bit prefix has its own tree, which branches on the preceding bytes.
Every node averages its Krichevsky-Trofimov (KT) estimate with the product of its children's probabilities. This
depends only on counts, not on observation order, so the whole model is fitted from one aggregation of the corpus.

A *gram* packs a byte and its context into one integer: the byte is most significant, the oldest context byte least.
Weights are computed bottom-up, two levels at a time, so a subtree never has more than 65,536 grams.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.llm.frames import Store
from histore.llm.words import Words, sliding_uint64, matrix_rows
from histore.operators.joins import null_safe_join
from histore.session import repartition_by_key

MAX_DEPTH = 6
END = b"\n"

_BLOCK_GRAMS = 1 << 16
_LOG_GAMMA_OF_HALVES = np.array(
    [math.inf, *(math.lgamma(numerator / 2) for numerator in range(1, 1024))]
)


def byte_grams(texts: pa.Array, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the gram for every byte, and the offsets of each text in that array.

    Each text is normalized to its words, with A-Z lowercased and single spaces between them, followed by `END`. The
    context of its first bytes is left-padded with `END`.
    """
    words = Words(texts, lower=True)
    text_ends = words.text_starts[1:] - 1
    normalized = np.where(words.in_word, words.data, np.uint8(ord(" ")))
    keep_mask = words.in_word.copy()
    keep_mask[np.delete(words.ends, words.bounds[1:][words.counts > 0] - 1)] = True
    normalized[text_ends], keep_mask[text_ends] = ord(END), True
    stream = normalized[keep_mask]
    offsets = np.append(0, np.flatnonzero(stream == ord(END)) + 1)

    grams = sliding_uint64(np.pad(stream, (depth, 0)))[: len(stream)].view(
        np.int64
    ) & _low_bytes_mask(depth + 1)
    for pad_length in range(1, depth + 1):
        positions = offsets[:-1] + depth - pad_length
        positions = positions[positions < offsets[1:]]
        grams[positions] = grams[positions] & ~_low_bytes_mask(
            pad_length
        ) | int.from_bytes(END * pad_length, "little")
    return grams, offsets


def fit(counts_df: DataFrame, depth: int, store: Store) -> DataFrame:
    """Add ``log10``, the weighted log probability of each gram's byte, to ``item``, ``trained`` and ``seen``."""
    byte_prob_sql = " * ".join(f"chance[{bit}]" for bit in range(8))
    return _compute_tier_weights(counts_df, depth, store).selectExpr(
        "item", "trained", "seen", f"log10({byte_prob_sql}) AS log10"
    )


def compute_context_weights(
    grams: np.ndarray,
    counts: np.ndarray,
    depth: int,
    min_depth: int,
    child_log_shares: np.ndarray | None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute weights for complete subtrees, from ``depth`` up to ``min_depth``. Each result has one column per bit.

    A bit's probability is ``probs + child_weights * p``, where p is the prediction of the deeper nodes. The third
    result is each gram's share of its top node's log probability. ``child_log_shares`` holds the same values for the
    deeper nodes, or is None at the leaves.
    """
    probs = np.zeros((8, len(grams)))
    child_weights = np.ones((8, len(grams)))
    log_shares = np.zeros((8, len(grams)))
    byte = grams >> 8 * depth
    for bit in range(8):
        is_one = (byte >> 7 - bit) & 1
        log_share = None if child_log_shares is None else child_log_shares[:, bit]
        for level in range(depth, min_depth - 1, -1):
            context = (grams >> 8 * (depth - level)) & _low_bytes_mask(level)
            node_ids = (
                pa.array(context << 8 | byte >> 8 - bit)
                .dictionary_encode()
                .indices.to_numpy()
            )
            total = np.bincount(node_ids, counts)
            ones = np.bincount(node_ids, counts * is_one)
            log_kt = (
                _log_gamma(ones + 0.5)
                + _log_gamma(total - ones + 0.5)
                - _log_gamma(total + 1)
            )
            log_weighted = log_kt = log_kt - math.log(math.pi)
            kt_weight = 1.0
            if log_share is not None:
                log_sum = np.logaddexp(log_kt, np.bincount(node_ids, log_share))
                log_weighted = log_sum - math.log(2)
                kt_weight = np.exp(log_kt - log_sum)[node_ids]
            match_counts = np.where(is_one, ones[node_ids], (total - ones)[node_ids])
            probs[bit] = (
                kt_weight * (match_counts + 0.5) / (total[node_ids] + 1)
                + (1 - kt_weight) * probs[bit]
            )
            child_weights[bit] *= 1 - kt_weight
            log_share = (log_weighted / np.bincount(node_ids))[node_ids]
        log_shares[bit] = log_share
    return probs.T, child_weights.T, log_shares.T


def _compute_tier_weights(grams_df: DataFrame, depth: int, store: Store) -> DataFrame:
    min_depth = max(depth - 1, 0)

    def compute_block_weights(block: pa.Table) -> pa.Table:
        child_log_shares = None
        if "below" in block.column_names:
            child_log_shares = (
                block["below"].combine_chunks().flatten().to_numpy().reshape(-1, 8)
            )
        results = compute_context_weights(
            block["item"].to_numpy(),
            block["trained"].to_numpy(),
            depth,
            min_depth,
            child_log_shares,
        )
        counts = {name: block[name] for name in ("item", "trained", "seen")}
        return pa.table(
            counts | dict(zip(("chance", "passed", "share"), map(matrix_rows, results)))
        )

    subtree_key = F.expr(
        f"shiftright(item, {8 * (depth - min_depth)}) & {_low_bytes_mask(min_depth)}"
    )
    blocks_df = grams_df.withColumn(
        "block",
        F.pmod(F.xxhash64(subtree_key), F.lit(grams_df.count() // _BLOCK_GRAMS + 1)),
    )
    schema = "item long, trained long, seen long, chance array<double>, passed array<double>, share array<double>"
    weights_df = store(
        repartition_by_key(blocks_df, "block")
        .groupBy("block")
        .applyInArrow(compute_block_weights, schema)
    )
    if min_depth == 0:
        return weights_df
    weights_df = weights_df.withColumn("parent", F.shiftright("item", 16))
    parent_grams_df = weights_df.groupBy(F.col("parent").alias("item")).agg(
        F.sum("trained").alias("trained"),
        F.sum("seen").alias("seen"),
        F.array(*(F.sum(F.col("share")[bit]) for bit in range(8))).alias("below"),
    )
    parent_weights_df = _compute_tier_weights(store(parent_grams_df), depth - 2, store)
    return null_safe_join(
        weights_df,
        parent_weights_df.selectExpr("item AS parent", "struct(chance, passed) AS up"),
        ["parent"],
    ).select(
        "item",
        "trained",
        "seen",
        F.array(
            *(
                F.expr(f"up.chance[{bit}] + up.passed[{bit}] * chance[{bit}]")
                for bit in range(8)
            )
        ).alias("chance"),
        F.array(
            *(F.expr(f"up.passed[{bit}] * passed[{bit}]") for bit in range(8))
        ).alias("passed"),
    )


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1


def _log_gamma(values: np.ndarray) -> np.ndarray:
    """Compute log-gamma for positive multiples of 0.5. Most inputs are small and are served from a lookup table."""
    indices = (2 * values).astype(np.int64)
    result = _LOG_GAMMA_OF_HALVES.take(indices, mode="clip")
    out_of_range = indices >= len(_LOG_GAMMA_OF_HALVES)
    result[out_of_range] = [
        math.lgamma(value) for value in values[out_of_range].tolist()
    ]
    return result

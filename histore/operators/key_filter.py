"""A Bloom filter for pruning rows by key before a shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum filter size in 64-bit words, one per row. More keys raise the false positive rate but never exceed it.
WORDS = 1 << 20


def build_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter from the keys in ``rows``, including null keys."""
    word_index, bit_mask = _place(key)
    return rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bit_mask}) AS _bits")
    )


def passing(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return all rows whose key matches the filter ``keys`` from `build_key_filter`, including false positives."""
    return _apply_key_filter(rows, keys, key, "semi")


def held_back(rows: DataFrame, keys: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that `passing` excludes. Their keys are definitely not in the filter."""
    return _apply_key_filter(rows, keys, key, "anti")


def _apply_key_filter(
    rows: DataFrame, keys: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    word_index, bit_mask = _place(key)
    return rows.join(
        F.broadcast(keys),
        F.expr(f"_word = {word_index} AND (~_bits & ({bit_mask})) = 0"),
        how,
    )


def _place(key: Sequence[str]) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and its three-bit mask within that word."""
    hash_expr = f"xxhash64({', '.join(key)})"
    bit_exprs = (
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    return f"({hash_expr} & {WORDS - 1})", " | ".join(bit_exprs)

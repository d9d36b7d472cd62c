"""Shared hashing logic for all hash keys, hashdiffs and surrogate keys."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame

NULL_KEY_HASH = hashlib.sha256(b"").hexdigest()


def hash_sql(*columns: str) -> str:
    """Return SQL for the lowercase hex SHA-256 of the columns, cast to strings and joined by ``|``.

    Nulls are replaced with ``''`` and keep their position between the delimiters, so the hash is never null.
    """
    parts = ", ".join(f"coalesce(CAST({column} AS STRING), '')" for column in columns)
    return f"sha2(concat_ws('|', {parts}), 256)"


@dataclass(frozen=True)
class HashKey:
    """A hash key column and the business key columns it is derived from."""

    name: str
    parts: tuple[str, ...]

    @property
    def sql(self) -> str:
        """The aliased SQL expression that computes the key."""
        return f"{hash_sql(*self.parts)} AS {self.name}"


def with_hash_keys(df: DataFrame, *keys: HashKey) -> DataFrame:
    """Add hash key columns computed from the business key columns in ``df``."""
    return df.selectExpr("*", *(key.sql for key in keys))


def fingerprint_sql(*columns: str) -> list[str]:
    """Return SQL for two 64-bit hashes that fingerprint the columns. Unlike in a hash key, null differs from ''."""
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in columns)
    return [f"xxhash64({seed}, {hash_inputs})" for seed in (1, 2)]

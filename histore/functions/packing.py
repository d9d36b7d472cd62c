"""Compact encodings of hex hashes to reduce shuffle size. Spark's default codec cannot compress hex strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, hash_sql

TRUNCATED_HASH_BYTES = 16


def truncate_hash_sql(hex_hash: str) -> str:
    """Return SQL for a hash's first 128 bits, which match and sort like the full hash. Use only for comparisons."""
    return f"unhex(left({hex_hash}, {2 * TRUNCATED_HASH_BYTES}))"


def truncate_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Truncate the given hash columns using `truncate_hash_sql`."""
    return (
        df.withColumns({name: F.expr(truncate_hash_sql(name)) for name in hash_columns})
        if hash_columns
        else df
    )


def pack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Encode hex hashes as 32-byte binary. Other strings are preserved, padded past 32 bytes to distinguish them."""
    pack_sql = "IF(octet_length({0}) = 64 AND {0} RLIKE '^[0-9a-f]{{64}}', unhex({0}), binary(space(33) || {0}))"
    return (
        df.withColumns({name: F.expr(pack_sql.format(name)) for name in hash_columns})
        if hash_columns
        else df
    )


def unpack_hashes(df: DataFrame, *hash_columns: str) -> DataFrame:
    """Decode columns encoded by `pack_hashes` back to strings, skipping any that are not binary."""
    unpack_sql = "IF(length({0}) = 32, lower(hex({0})), string(substr({0}, 34)))"
    packed_columns = [
        name
        for name, data_type in df.dtypes
        if name in hash_columns and data_type == "binary"
    ]
    return (
        df.withColumns(
            {name: F.expr(unpack_sql.format(name)) for name in packed_columns}
        )
        if packed_columns
        else df
    )


def strip_derivable_keys(df: DataFrame, *keys: HashKey) -> DataFrame:
    """Blank out hash keys that can be recomputed from their business keys. Other values are kept with a ``!`` prefix."""
    for key in keys:
        strip_sql = f"IF({key.name} = {hash_sql(*key.parts)}, '', '!' || {key.name})"
        df = df.withColumn(key.name, F.expr(f"binary({strip_sql})"))
    return df


def restore_derivable_keys(df: DataFrame, *keys: HashKey) -> DataFrame:
    """Restore the original values of key columns encoded by `strip_derivable_keys`."""
    for key in keys:
        restore_sql = f"IF(length({key.name}) = 0, {hash_sql(*key.parts)}, string(substr({key.name}, 2)))"
        df = df.withColumn(key.name, F.expr(restore_sql))
    return df

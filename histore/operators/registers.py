"""Data Vault hubs and links, which store the first occurrence of each business key or relationship.

Staged rows are deduplicated on their business keys before hashing. This shuffles a few integers
instead of 64-character hashes, and computes one hash per key instead of one per row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, hash_sql, with_hash_keys
from histore.functions.packing import truncate_hashes
from histore.operators.dealing import split_hot_keys
from histore.operators.joins import null_safe_join, union_all

# Approximate number of staged key occurrences each task deduplicates during a link's initial load.
KEY_OCCURRENCES_PER_TASK = 2_000_000


def find_new_keys(
    staged_df: DataFrame, key: HashKey, stored_df: DataFrame | None, dedup: bool = True
) -> DataFrame:
    """Return the keys from one source that are not yet stored, each with the first run it appeared in.

    If ``dedup`` is false, a key is returned once for each of its rows in that run.
    """
    occurrences_df = staged_df.selectExpr(*key.parts, "record_source", "load_ts")
    first_seen_df = occurrences_df.groupBy(*key.parts, "record_source").agg(
        F.expr("min(load_ts) AS load_ts")
    )
    if not dedup:
        first_seen_df = null_safe_join(
            occurrences_df,
            first_seen_df.drop("record_source"),
            [*key.parts, "load_ts"],
            "semi",
        )
    hashed_df = with_hash_keys(first_seen_df, key)
    if stored_df is None:
        return hashed_df
    new_keys_df = truncate_hashes(hashed_df, key.name).join(
        truncate_hashes(stored_df, key.name), key.name, "anti"
    )
    return new_keys_df.withColumn(key.name, F.expr(hash_sql(*key.parts)))


@dataclass(frozen=True)
class Hub:
    """A hub table holding the distinct business keys of one entity type."""

    key: HashKey

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            *(f"bk_{part}" for part in self.key.parts),
            self.key.name,
            "record_source",
            "load_ts",
        )

    def new_rows(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        dedup: bool = True,
    ) -> DataFrame:
        """Return the hub rows to append for one or more staged runs."""
        return self._with_business_keys(
            find_new_keys(staged_df, self.key, stored_df, dedup)
        )

    def new_rows_from(
        self, source_dfs: Sequence[DataFrame], stored_df: DataFrame | None = None
    ) -> DataFrame:
        """Like `new_rows`, for multiple sources. Keep the earliest occurrence, breaking ties by source order."""
        key_cols = self.key.parts
        per_source_df = union_all(
            staged_df.groupBy(*key_cols, "record_source")
            .agg(F.min("load_ts").alias("load_ts"))
            .withColumn("precedence", F.lit(precedence))
            for precedence, staged_df in enumerate(source_dfs)
        )
        earliest = F.min(F.struct("load_ts", "precedence", "record_source")).alias(
            "first"
        )
        first_seen_df = (
            per_source_df.groupBy(*key_cols)
            .agg(earliest)
            .select(*key_cols, "first.record_source", "first.load_ts")
        )
        hub_df = self._with_business_keys(with_hash_keys(first_seen_df, self.key))
        return (
            hub_df
            if stored_df is None
            else hub_df.join(stored_df, self.key.name, "anti")
        )

    def _with_business_keys(self, df: DataFrame) -> DataFrame:
        return df.selectExpr("*", *(f"{part} AS bk_{part}" for part in self.key.parts))


@dataclass(frozen=True)
class Link:
    """A link table for one type of relationship between the hubs whose hash keys are ``ends``."""

    key: HashKey
    ends: tuple[HashKey, ...]

    @property
    def columns(self) -> tuple[str, ...]:
        return (
            self.key.name,
            *(hub_key.name for hub_key in self.ends),
            "record_source",
            "load_ts",
        )

    def new_rows(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        dedup: bool = True,
    ) -> DataFrame:
        """Return the link rows to append for one or more staged runs."""
        return with_hash_keys(
            find_new_keys(staged_df, self.key, stored_df, dedup), *self.ends
        )

    def first_rows(self, staged_df: DataFrame) -> DataFrame:
        """Like `new_rows`, for the initial load. Cluster by the first hub key so its repeated hashes compress well."""
        cluster_cols = self.ends[0].parts
        split = split_hot_keys(
            staged_df.select(*self.key.parts, "record_source", "load_ts"),
            cluster_cols,
            KEY_OCCURRENCES_PER_TASK,
        )
        keys_df = (
            find_new_keys(split.dealt(split.calm), self.key, None)
            .drop(self.key.name)
            .sortWithinPartitions(*cluster_cols)
        )
        link_df = with_hash_keys(keys_df, self.key, *self.ends)
        return (
            link_df
            if split.hot is None
            else link_df.unionByName(self.new_rows(split.hot))
        )

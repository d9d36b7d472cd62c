"""Atomic append, overwrite and merge for Parquet tables.

Plain Parquet has no MERGE, and overwriting a directory breaks concurrent readers. Each write therefore goes
to a new directory under ``data/`` and becomes visible only once a commit record under ``commits/`` lists it.
A failed write leaves an orphaned directory and does not change the table. A table supports one writer at
a time and any number of readers.

A table can be partitioned to group rows that change together. A merge rewrites only the affected partitions.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey
from histore.functions.packing import (
    strip_derivable_keys,
    pack_hashes,
    restore_derivable_keys,
    unpack_hashes,
)
from histore.operators.checks import find_duplicate_keys
from histore.operators.joins import null_safe_join
from histore.operators.key_filter import held_back, build_key_filter, passing
from histore.session import scratch_folder, run_concurrently, written
from histore.sources.files import FileSystem

# A table's high-water mark: an ISO load timestamp or a streaming batch ID.
Position = str | int | None

# Most stored bytes are hex hashes. Snappy cannot compress them; the fastest zstd level halves their size.
_PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}


class DuplicateKeyError(ValueError):
    """Raised when merge input contains duplicate keys, which would make the result nondeterministic."""


@dataclass(frozen=True)
class MergeStrategy:
    """Defines how a merge updates existing rows. ``apply(existing, incoming)`` returns those to keep, updated or not.

    It may update or delete a row only if an incoming row matches on the ``owner`` columns and the row satisfies
    the predicate ``among(incoming)``.
    """

    apply: Callable[[DataFrame, DataFrame], DataFrame]
    owner: Sequence[str]
    among: Callable[[DataFrame], Column] = lambda incoming: F.lit(True)


def upsert(key: Sequence[str], condition: str = "true") -> MergeStrategy:
    """Return a strategy that replaces existing rows matching on ``key``. All must satisfy the SQL ``condition``."""
    return MergeStrategy(
        lambda existing, incoming: null_safe_join(existing, incoming, key, "anti"),
        key,
        lambda _: F.expr(condition),
    )


@dataclass(frozen=True)
class Part:
    """A directory of Parquet files belonging to a single partition."""

    folder: str
    rows: int
    partition: str | None = None


@dataclass(frozen=True)
class Commit:
    """The full state of a table after a write. ``note`` holds custom metadata supplied by the writer."""

    number: int
    columns: dict[str, str]
    parts: list[Part]
    partition_by: str | None = None
    position: Position = None
    obsolete: bool = False
    note: dict[str, Any] = field(default_factory=dict)


class Table:
    """A transactional Parquet table at ``path``, which need not exist yet.

    ``partition_by`` is a SQL expression for a row's partition value (letters, digits and hyphens only). Partitions
    are listed in the commit record, so cardinality must be low: months or days, not keys.

    The string columns in ``hashes`` are packed with `pack_hashes` for shuffles, and a `MergeStrategy` receives them
    packed. They must not appear in ``partition_by``. ``derived`` keys can be recomputed from other columns, so
    `strip_derivable_keys` strips them for the shuffle by partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        hashes: Sequence[str] = (),
        derived: Sequence[HashKey] = (),
    ):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self.hashes = hashes
        self.derived = derived
        self._files = FileSystem(spark, path)
        self._seen = Commit(number=0, columns={}, parts=[])

    @property
    def exists(self) -> bool:
        return self._latest().number > 0

    @property
    def is_obsolete(self) -> bool:
        return self._latest().obsolete

    @property
    def note(self) -> dict[str, Any]:
        """The most recently committed custom metadata."""
        return self._latest().note

    @property
    def position(self) -> Position:
        """The most recently committed high-water mark."""
        return self._latest().position

    @property
    def row_count(self) -> int:
        return sum(part.rows for part in self._latest().parts)

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        state = self._latest()
        if state.number == 0:
            raise FileNotFoundError(f"No table has been stored at {self.path}")
        return self._scan(state.parts, state.columns)

    def rows_if_any(self) -> DataFrame | None:
        """Return the current rows, or ``None`` if the table is missing or empty."""
        state = self._latest()
        return self._scan(state.parts, state.columns) if state.parts else None

    def append(
        self,
        df: DataFrame,
        position: Position = None,
        metadata: dict[str, Any] | None = None,
    ) -> None:
        """Append ``df`` without rewriting existing files."""
        state = self._state_for(df)
        self._commit(
            replace(state, note=metadata or state.note),
            state.parts + self._write(df),
            position,
        )

    def replace(
        self, df: DataFrame, position: Position = None, gather: bool = True
    ) -> None:
        """Overwrite the table with ``df``.

        If ``gather`` is false, rows are not shuffled by partition: each task writes a file per partition in its input.
        """
        state = replace(
            self._latest(),
            columns=dict(df.dtypes),
            partition_by=self.partition_by,
            obsolete=False,
        )
        self._commit(state, self._write(df, gathered=not gather), position)

    def merge(
        self,
        df: DataFrame,
        key: Sequence[str],
        position: Position = None,
        revision: MergeStrategy | None = None,
    ) -> None:
        """Merge ``df``, which must be unique on ``key``, into the table. The default strategy is an upsert."""
        revision = revision or upsert(key)
        state = self._state_for(df)
        if state.parts:
            with scratch_folder(self.spark, "merge") as staging_dir:
                incoming = written(
                    pack_hashes(df, *self.hashes), f"{staging_dir}/incoming"
                )
                duplicates, parts = run_concurrently(
                    self.spark,
                    lambda: self._first_repeat(incoming, key),
                    lambda: self._merged_parts(state, incoming, revision, staging_dir),
                )
        else:
            parts = self._write(df)
            duplicates = self._first_repeat(
                pack_hashes(self._scan(parts, state.columns), *self.hashes), key
            )
        if duplicates:
            raise DuplicateKeyError(
                f"The merge into {self.path} repeats a key: {duplicates[0].asDict()}"
            )
        self._commit(state, parts, position)

    def mark_obsolete(self) -> None:
        """Mark the table for replacement and clear its high-water mark. It stays readable until overwritten."""
        state = self._latest()
        if state.number and not state.obsolete:
            self._commit(replace(state, position=None, obsolete=True), state.parts)

    def compact(self, row_threshold: int = 5_000_000) -> None:
        """Compact each partition's small parts into one, preserving the data and the high-water mark."""
        state = self._latest()
        small_parts = [part for part in state.parts if part.rows < row_threshold]
        small_part_counts = Counter(part.partition for part in small_parts)
        if parts_to_compact := [
            part for part in small_parts if small_part_counts[part.partition] > 1
        ]:
            compacted_parts = self._write(
                self._scan(parts_to_compact, state.columns).hint("rebalance")
            )
            self._commit(
                state,
                [part for part in state.parts if part not in parts_to_compact]
                + compacted_parts,
            )

    def unused_paths(self) -> list[str]:
        """Return data directories not referenced by the latest commit, for a retention job to expire."""
        data_dir = f"{self.path}/data"
        active_dirs = {part.folder for part in self._latest().parts}
        partition_roots = {
            directory.split("/")[0] for directory in active_dirs if "/" in directory
        }
        child_paths = {
            f"{root}/{name}"
            for root in partition_roots
            for name in self._files.names_in(f"{data_dir}/{root}")
        }
        all_dirs = (set(self._files.names_in(data_dir)) - partition_roots) | {
            name for name in child_paths if "=" in name
        }
        return [f"{data_dir}/{name}" for name in sorted(all_dirs - active_dirs)]

    def _first_repeat(self, df: DataFrame, key: Sequence[str]) -> list[Row]:
        return unpack_hashes(find_duplicate_keys(df, key), *self.hashes).take(1)

    def _merged_parts(
        self,
        state: Commit,
        incoming: DataFrame,
        revision: MergeStrategy,
        staging_dir: str,
    ) -> list[Part]:
        """Write the incoming rows and rewrite the affected partitions, which are found by scanning only keys.

        Unaffected rows in those partitions are copied directly from their files, without a shuffle.
        """
        existing = self._scan(state.parts, state.columns)
        match_key = revision.owner
        if not self.partition_by:
            return (
                state.parts
                if incoming.isEmpty()
                else self._write_revised(existing, incoming, revision)
            )
        key_filter = written(
            build_key_filter(unpack_hashes(incoming, *self.hashes), match_key),
            f"{staging_dir}/owners",
        )
        candidates = pack_hashes(
            passing(existing, key_filter, match_key), *self.hashes
        ).filter(revision.among(incoming))
        # At worst, a hash collision causes an unnecessary partition rewrite.
        hash_expr = f"xxhash64({', '.join(match_key)}) AS _code"
        matched_df = null_safe_join(
            candidates.selectExpr("*", hash_expr),
            incoming.selectExpr(hash_expr).distinct(),
            ["_code"],
            "semi",
        )
        affected_partitions = {
            name
            for (name,) in matched_df.selectExpr(self.partition_by).distinct().collect()
        }
        if not affected_partitions:
            return state.parts + self._write(unpack_hashes(incoming, *self.hashes))
        rewrite_df = self._scan(
            [part for part in state.parts if part.partition in affected_partitions],
            state.columns,
        )
        copied_parts, merged_parts = run_concurrently(
            self.spark,
            lambda: self._write(
                held_back(rewrite_df, key_filter, match_key), gathered=True
            ),
            lambda: self._write_revised(
                passing(rewrite_df, key_filter, match_key), incoming, revision
            ),
        )
        return (
            [part for part in state.parts if part.partition not in affected_partitions]
            + copied_parts
            + merged_parts
        )

    def _write_revised(
        self, existing: DataFrame, incoming: DataFrame, revision: MergeStrategy
    ) -> list[Part]:
        retained_df = revision.apply(pack_hashes(existing, *self.hashes), incoming)
        return self._write(
            unpack_hashes(incoming.unionByName(retained_df), *self.hashes)
        )

    def _state_for(self, df: DataFrame) -> Commit:
        state, columns = self._latest(), dict(df.dtypes)
        if state.number and columns != state.columns:
            raise ValueError(
                f"{self.path} holds {state.columns}, not {columns}; replace it first"
            )
        if state.number and self.partition_by != state.partition_by:
            raise ValueError(
                f"{self.path} is partitioned by {state.partition_by}; replace it first"
            )
        return replace(
            state, columns=state.columns or columns, partition_by=self.partition_by
        )

    def _path_of(self, part: Part) -> str:
        return f"{self.path}/data/{part.folder}"

    def _scan(self, parts: Sequence[Part], columns: dict[str, str]) -> DataFrame:
        if not parts:
            null_exprs = (
                f"CAST(NULL AS {data_type}) AS `{name}`"
                for name, data_type in columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        schema = ", ".join(
            f"`{name}` {data_type}" for name, data_type in columns.items()
        )
        return self.spark.read.schema(schema).parquet(*map(self._path_of, parts))

    def _write(self, df: DataFrame, gathered: bool = False) -> list[Part]:
        """Write ``df`` as new parts. Set ``gathered`` to skip the shuffle if it is already clustered by partition."""
        dir_name = uuid.uuid4().hex
        path = f"{self.path}/data/{dir_name}"
        if not self.partition_by:
            observation = Observation()
            df.observe(observation, F.expr("count(*) AS rows")).write.options(
                **_PARQUET_OPTIONS
            ).parquet(path)
            return (
                [Part(dir_name, row_count)]
                if (row_count := observation.get["rows"])
                else []
            )
        output_df = df.withColumn("partition", F.expr(self.partition_by))
        if not gathered:
            hashes = sorted(set(self.hashes) - {key.name for key in self.derived})
            packed_df = pack_hashes(
                strip_derivable_keys(output_df, *self.derived), *hashes
            ).hint("rebalance", "partition")
            output_df = restore_derivable_keys(
                unpack_hashes(packed_df, *hashes), *self.derived
            )
        output_df.write.options(**_PARQUET_OPTIONS).partitionBy("partition").parquet(
            path
        )
        row_counts = (
            self.spark.read.schema(output_df.schema)
            .parquet(path)
            .groupBy("partition")
            .count()
            .collect()
        )
        return [
            Part(f"{dir_name}/partition={name}", row_count, name)
            for name, row_count in sorted(row_counts)
        ]

    def _commit(
        self, previous: Commit, parts: list[Part], position: Position = None
    ) -> None:
        """Write the next commit record, failing if another writer has committed since ``previous``."""
        new_position = previous.position if position is None else position
        state = replace(
            previous, number=previous.number + 1, parts=parts, position=new_position
        )
        self._files.publish_text(
            self._commit_path(state.number), json.dumps(asdict(state))
        )
        self._seen = state

    def _commit_path(self, version: int) -> str:
        return f"{self.path}/commits/{version:010d}.json"

    def _record(self, version: int) -> Commit:
        record = json.loads(self._files.read_text(self._commit_path(version)))
        return Commit(**{**record, "parts": [Part(**part) for part in record["parts"]]})

    def _latest(self) -> Commit:
        if self._files.exists(self._commit_path(self._seen.number + 1)):
            commit_files = [
                name
                for name in self._files.names_in(f"{self.path}/commits")
                if name.endswith(".json")
            ]
            self._seen = self._record(int(commit_files[-1].removesuffix(".json")))
        return self._seen

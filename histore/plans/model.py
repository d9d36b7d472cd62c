"""Types used to define catalog tables and to configure how their rows are built and loaded."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey
from histore.functions.times import moment_sql
from histore.operators.key_filter import build_key_filter, passing
from histore.operators.runs import filter_after
from histore.session import create_work_dir, written


class Write(Enum):
    """How an incremental load writes a model's rows."""

    APPEND = "append"
    REPLACE = "replace"
    MERGE = "merge"
    MERGE_VERSIONS = "merge and close the versions they succeed"


@dataclass(frozen=True)
class LoadSettings:
    """Configuration options for a load.

    ``lookback_days`` moves all four watermarks back: the date watermarks of the order and line satellites, and the
    cutoffs for rereading customers' master records and for rebuilding fact versions. ``None`` disables the two
    date watermarks and leaves the others unchanged. ``iso_weeks`` numbers the calendar's weekdays from Monday.
    """

    lookback_days: int | None = 0
    iso_weeks: bool = False

    @property
    def lookback(self) -> timedelta:
        return timedelta(days=self.lookback_days or 0)


@dataclass(frozen=True)
class Increment:
    """A table's pending ``runs``, oldest first, together with its existing rows in ``stored``.

    ``previous_run`` is the last run loaded. The table contains all history up to that run and none after it,
    so it serves as the high-water mark for new rows without requiring a table scan.
    """

    runs: tuple[datetime, ...]
    previous_run: datetime | None = None
    stored: DataFrame | None = None
    settings: LoadSettings = LoadSettings()

    def narrowed(
        self, changed_df: DataFrame, key: str, *history_dfs: DataFrame
    ) -> tuple[DataFrame, ...]:
        """Return the full histories of the keys in ``changed_df``, plus false positives (all keys on an initial load).

        The key filter is bounded in size, so the histories are never shuffled, however many keys have changed.
        """
        if self.stored is None:
            return history_dfs
        key_filter = written(
            build_key_filter(changed_df, [key]),
            f"{create_work_dir(changed_df.sparkSession, 'changed')}/keys",
        )
        return tuple(
            passing(history_df, key_filter, [key]) for history_df in history_dfs
        )

    def news(self, df: DataFrame) -> DataFrame:
        """Return the rows of an upstream table that were loaded after ``previous_run``."""
        return filter_after(df, "load_ts", self.previous_run)

    def stamp(self, df: DataFrame, event_ts_expr: str) -> DataFrame:
        """Set ``load_ts`` to the later of the vault timestamp ``event_ts_expr`` and the first pending run."""
        return df.withColumn(
            "load_ts", F.expr(f"greatest({event_ts_expr}, {moment_sql(self.runs[0])})")
        )


@dataclass(frozen=True)
class Model:
    """Definition of a stored table. ``build(increment, *inputs)`` returns the rows to write.

    ``parents`` maps each foreign key column to the table it references. ``surrogate`` is a second unique key.
    ``open_rows`` is the SQL predicate for rows that a later `Write.MERGE` may still replace, and
    ``partition_by`` defines a row's partition, so that a merge can skip unaffected partitions. A merge shuffles
    the columns in ``hashes`` as bytes. ``derived`` lists the keys computed from the table's other columns.
    """

    name: str
    layer: str
    inputs: tuple[str, ...]
    build: Callable[..., DataFrame]
    columns: tuple[str, ...]
    key: tuple[str, ...]
    write: Write = Write.APPEND
    parents: Mapping[str, str] = field(default_factory=dict)
    surrogate: str | None = None
    open_rows: str = "true"
    partition_by: str | None = None
    optional: bool = False
    hashes: tuple[str, ...] = ()
    derived: tuple[HashKey, ...] = ()

    @property
    def unique_keys(self) -> list[tuple[str, ...]]:
        """The table's unique keys. Foreign keys reference the last one."""
        return ([self.key] if self.key else []) + (
            [(self.surrogate,)] if self.surrogate else []
        )

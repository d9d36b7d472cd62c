"""Data Vault satellites, which store the history of a key's attributes with one row per change."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.hashing import HashKey, hash_sql, with_hash_keys
from histore.functions.packing import truncate_hashes
from histore.functions.times import moment_sql
from histore.operators.dealing import split_hot_keys
from histore.operators.joins import null_safe_join, union_all
from histore.operators.key_filter import build_key_filter, passing
from histore.operators.runs import get_high_water_mark
from histore.operators.slices import (
    partition_into_slices,
    aggregate_preceding,
    max_aggregator,
)
from histore.operators.temporal import (
    drop_consecutive_duplicates,
    get_max_per_key,
    get_latest_per_key,
    over,
)

# Approximate number of rows each task sorts when several runs are loaded at once.
ROWS_PER_TASK = 400_000


@dataclass(frozen=True)
class DateWatermark:
    """A watermark that limits every run after the first to rows dated on or after the latest stored date.

    ``floor`` is the watermark used until a stored row has a date. ``lookback_days`` allows for late-arriving rows.
    """

    column: str
    floor: date
    lookback_days: int = 0

    def admits(self, watermarks: Mapping[datetime, date | None]) -> str:
        """Build the SQL predicate for rows that pass their run's watermark. It is pushed down to the scan."""
        predicates = [
            f"load_ts = {moment_sql(run)}"
            + (
                f" AND {self.column} >= date_sub({moment_sql(watermark)}, {self.lookback_days})"
                if watermark
                else ""
            )
            for run, watermark in watermarks.items()
        ]
        return " OR ".join(f"({predicate})" for predicate in predicates) or "false"


@dataclass(frozen=True)
class Satellite:
    """The load definition for a satellite. ``hashdiff`` names the staged column holding the attribute hash.

    Set ``rehash`` only if that column is the `hash_sql` of the attributes and the record source. It is then
    truncated (see `truncate_hashes`) or dropped before a shuffle, and recomputed for the new versions.
    """

    key: HashKey
    attributes: tuple[str, ...]
    hashdiff: str = "hashdiff"
    mark: DateWatermark | None = None
    rehash: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.key.name, *self.attributes, "hashdiff", "record_source", "load_ts")

    def with_lookback(self, days: int | None) -> Satellite:
        """Return a copy with the given watermark lookback, or with no watermark if ``days`` is ``None``."""
        use_watermark = self.mark is not None and days is not None
        return replace(
            self, mark=replace(self.mark, lookback_days=days) if use_watermark else None
        )

    def new_rows(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        runs: Sequence[datetime] = (),
    ) -> DataFrame:
        """Return the versions to append. All staged runs must be later than the stored ones.

        Multiple runs are applied as if loaded sequentially. ``stored_df`` is ``None`` for an empty
        satellite. Passing ``runs`` is optional, and enables a fast path when there is only one.
        """
        return self.changes(self.admitted(staged_df, stored_df, runs), stored_df, runs)

    def new_messages(
        self,
        staged_df: DataFrame,
        tiebreak_cols: Sequence[str],
        stored_df: DataFrame | None = None,
    ) -> DataFrame:
        """Like `new_rows`, for a feed where each message has its own load time and keys may be heavily skewed.

        Messages with the same key and load time are deduplicated, keeping the maximum by ``tiebreak_cols``.
        Messages at or before the key's latest version from the same source are skipped as already loaded.
        """
        group_key = [self.key.name, "record_source"]
        deduped_df = get_max_per_key(
            staged_df, [*group_key, "load_ts"], tiebreak_cols
        ).select(*self.columns)
        latest_df = self._latest(
            deduped_df.limit(0) if stored_df is None else stored_df
        )
        new_df = null_safe_join(deduped_df, latest_df, group_key, "left").filter(
            "(load_ts <= _latest_ts) IS NOT TRUE"
        )
        sliced_df = partition_into_slices(new_df, group_key, ["load_ts"])
        comparison_df = aggregate_preceding(
            sliced_df,
            group_key,
            ["load_ts"],
            {"_before": max_aggregator(F.struct("load_ts", "hashdiff"))},
        )
        return comparison_df.filter(
            "hashdiff IS DISTINCT FROM coalesce(_before.hashdiff, _latest)"
        ).select(*self.columns)

    def admitted(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        runs: Sequence[datetime] = (),
    ) -> DataFrame:
        """Return the staged rows that pass their run's watermark. Each of their keys has a version after the load."""
        return staged_df.filter(self.admission(staged_df, stored_df, runs))

    def admission(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        runs: Sequence[datetime] = (),
    ) -> str:
        """Build the SQL watermark predicate used by `admitted`."""
        return (
            self.mark.admits(self.marks(staged_df, stored_df, runs))
            if self.mark
            else "true"
        )

    def changes(
        self,
        incoming_df: DataFrame,
        stored_df: DataFrame | None = None,
        runs: Sequence[datetime] = (),
    ) -> DataFrame:
        """Deduplicate `admitted` rows per key and run, keeping those whose hashdiff differs from the prior version."""
        candidates_df = (
            self._one_per_run(incoming_df)
            if len(runs) == 1
            else self._histories(incoming_df)
        )
        if stored_df is None:
            if len(runs) != 1:
                candidates_df = drop_consecutive_duplicates(
                    candidates_df,
                    [*self.key.parts, "record_source"],
                    ["load_ts"],
                    "hashdiff",
                )
            return self._as_versions(candidates_df)
        group_key = [self.key.name, "record_source"]
        if self.mark:
            bloom_filter = build_key_filter(
                incoming_df.selectExpr(self.key.sql), [self.key.name]
            )
            stored_df = passing(stored_df, bloom_filter, [self.key.name])
        latest_df = self._latest(
            self._narrow(truncate_hashes(stored_df, self.key.name))
        )
        comparison_df = truncate_hashes(
            with_hash_keys(candidates_df, self.key), self.key.name
        ).join(latest_df, group_key, "left")
        previous_hashdiff = (
            "_latest"
            if len(runs) == 1
            else f"coalesce(lag(hashdiff) {over(group_key, 'load_ts')}, _latest)"
        )
        changed_df = comparison_df.withColumn(
            "_latest", F.expr(previous_hashdiff)
        ).filter("hashdiff IS DISTINCT FROM _latest")
        return self._as_versions(changed_df.drop("_latest", "_latest_ts"))

    def marks(
        self,
        staged_df: DataFrame,
        stored_df: DataFrame | None = None,
        runs: Sequence[datetime] = (),
    ) -> dict[datetime, date | None]:
        """Compute each staged run's watermark. It is ``None`` for the initial load, which accepts every row.

        A run's watermark is the latest date stored by earlier runs. That is almost always their latest
        staged date, which two narrow scans can verify without loading anything. A run is fully
        deduplicated only when the row with that date might be dropped in favour of a conflicting row.
        """
        max_loaded_date = get_high_water_mark(stored_df, self.mark.column)
        if len(runs) == 1:
            return {
                runs[0]: (
                    None if stored_df is None else max_loaded_date or self.mark.floor
                )
            }
        watermarks: dict[datetime, date | None] = {}
        for run, max_staged_date, is_conflict_free in self._newest_offers(staged_df):
            watermarks[run] = (
                None
                if stored_df is None and not watermarks
                else max_loaded_date or self.mark.floor
            )
            if max_staged_date is None or (
                max_loaded_date and max_staged_date <= max_loaded_date
            ):
                continue
            if is_conflict_free and (
                watermarks[run] is None or max_staged_date >= watermarks[run]
            ):
                max_loaded_date = max_staged_date
            else:
                deduped_df = self._one_per_run(
                    staged_df.filter(self.mark.admits({run: watermarks[run]}))
                )
                max_loaded_date = max(
                    filter(
                        None,
                        (
                            max_loaded_date,
                            get_high_water_mark(deduped_df, self.mark.column),
                        ),
                    ),
                    default=None,
                )
        return watermarks

    def _narrow(self, df: DataFrame) -> DataFrame:
        return truncate_hashes(df, "hashdiff") if self.rehash else df

    def _as_versions(self, df: DataFrame) -> DataFrame:
        """Recompute the full-length hashes after the final shuffle."""
        return self._rehashed(
            df.withColumn(self.key.name, F.expr(hash_sql(*self.key.parts)))
        )

    def _rehashed(self, df: DataFrame) -> DataFrame:
        hashdiff = F.expr(hash_sql(*self.attributes, "record_source"))
        return df.withColumn("hashdiff", hashdiff) if self.rehash else df

    def _latest(self, stored_df: DataFrame) -> DataFrame:
        """Return each key's latest stored hashdiff and load time. Tasks drop older versions before the shuffle."""
        group_key = [self.key.name, "record_source"]
        versions_df = stored_df.selectExpr(
            *group_key, "load_ts AS _latest_ts", "hashdiff AS _latest"
        )
        return get_latest_per_key(versions_df, group_key, "_latest_ts")

    def _newest_offers(
        self, staged_df: DataFrame
    ) -> list[tuple[datetime, date | None, bool]]:
        """Return each run, oldest first, with its latest date and whether all rows of a sample key have that date."""
        dates_df = staged_df.selectExpr(
            "load_ts",
            f"{self.mark.column} AS day",
            f"xxhash64({', '.join(self.key.parts)}) AS key",
            f"{self.key.parts[0]} AS key_start",
        )
        agg_exprs = (
            "max(day) AS day",
            "max_by(key, day) AS key",
            "max_by(key_start, day) AS key_start",
        )
        run_stats = sorted(
            dates_df.groupBy("load_ts").agg(*map(F.expr, agg_exprs)).collect()
        )
        sample_predicates = (
            f"load_ts = {moment_sql(row.load_ts)} AND key = {row.key}"
            for row in run_stats
            if row.day
        )
        # The filter on the first key column is redundant, but lets the scan skip nearly all of the data.
        sample_df = dates_df.filter(
            F.col("key_start").isin([row.key_start for row in run_stats])
        )
        sample_df = sample_df.filter(" OR ".join(sample_predicates) or "false")
        has_single_date = F.expr("min(day) = max(day) AND count(day) = count(*)")
        conflict_free_by_run = dict(
            sample_df.groupBy("load_ts").agg(has_single_date).collect()
        )
        return [
            (row.load_ts, row.day, conflict_free_by_run.get(row.load_ts, False))
            for row in run_stats
        ]

    def _one_per_run(self, staged_df: DataFrame) -> DataFrame:
        return self._settled(self._states(staged_df))

    def _histories(self, staged_df: DataFrame) -> DataFrame:
        """Like `_one_per_run`, but partitioned by key so that comparing runs needs no second shuffle.

        Rows are repartitioned without sorting first, since one file split can hold many millions. Hot keys are
        deduplicated beforehand to avoid a skewed partition.
        """
        split = split_hot_keys(self._states(staged_df), self.key.parts, ROWS_PER_TASK)
        dfs = (
            [split.calm]
            if split.hot is None
            else [split.calm, self._settled(split.hot)]
        )
        combined_df = union_all(
            df.drop("hashdiff") if self.rehash else df for df in dfs
        )
        return self._settled(self._rehashed(split.dealt(combined_df)))

    def _states(self, staged_df: DataFrame) -> DataFrame:
        hashdiff = f"{self.hashdiff} AS hashdiff"
        return staged_df.selectExpr(
            *self.key.parts, "record_source", "load_ts", *self.attributes, hashdiff
        )

    def _settled(self, states_df: DataFrame) -> DataFrame:
        """Deduplicate within each run, keeping the maximum hashdiff and breaking ties by maximum attribute values."""
        group_key = [*self.key.parts, "record_source", "load_ts"]
        return get_max_per_key(
            self._narrow(states_df), group_key, ["hashdiff", *self.attributes]
        )


def deduplicate_by_hashdiff(
    candidates_df: DataFrame, key: Sequence[str], stored_df: DataFrame | None
) -> DataFrame:
    """Keep the first occurrence of each hashdiff not already stored for a key, so A, B, A yields two versions."""
    dedup_key = [*key, "record_source", "hashdiff"]
    first_seen_df = drop_consecutive_duplicates(
        candidates_df, dedup_key, ["load_ts"], "hashdiff"
    )
    return (
        first_seen_df
        if stored_df is None
        else first_seen_df.join(stored_df, dedup_key, "anti")
    )

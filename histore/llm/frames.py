"""DataFrame helpers for operators: compute on narrow rows, materialize the results, and join them back once."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.session import scratch_folder, create_work_dir, written

Store = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Per session: the number of active writes, and the config value from before the first one started.
_writes: dict[SparkSession, tuple[int, str]] = {}
_writes_lock = Lock()


def digest(*columns: str) -> Column:
    """Return a 128-bit hash of the columns, treating null as distinct from every other value.

    Rows are keyed by the digest of their id and content, so ids may be null or duplicated.
    """
    column_hashes = [
        F.coalesce(F.md5(F.col(column).cast("string")), F.lit("-"))
        for column in columns
    ]
    return F.unhex(F.md5(F.concat(*column_hashes)))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    return next(
        name
        for suffix in count()
        if (name := f"_{base_name}_{suffix}") not in existing_names
    )


def left_join_columns(docs: DataFrame, key: Column, lookup_df: DataFrame) -> DataFrame:
    """Left join the columns of ``lookup_df``, which must have at most one row per ``key``. Unmatched rows get nulls."""
    join_key = unique_column_name(docs, "key")
    added_columns = [column for column in lookup_df.columns if column != "key"]
    keyed_df = docs.withColumn(join_key, key).drop(*added_columns)
    return keyed_df.join(
        lookup_df.withColumnRenamed("key", join_key), join_key, "left"
    ).drop(join_key)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize ``df`` as a table on shared storage for the lifetime of the application."""
    return _write(df, f"{create_work_dir(df.sparkSession, purpose)}/rows")


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function like `stored` whose tables are deleted when the context exits."""
    table_ids = count()
    with scratch_folder(spark, purpose) as scratch_dir:
        yield lambda df: _write(df, f"{scratch_dir}/{next(table_ids)}")


def _write(df: DataFrame, path: str) -> DataFrame:
    with releasing_shuffles(df.sparkSession):
        return written(df, path)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable cleanup of a step's shuffle files as soon as its table is written, since they are not read again.

    The setting is session-wide. If contexts overlap across threads, the last one to exit restores it.
    """
    with _writes_lock:
        active_writes, original_value = _writes.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_CONF),
        )
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        _writes[spark] = active_writes + 1, original_value
    try:
        yield
    finally:
        with _writes_lock:
            active_writes, original_value = _writes.pop(spark)
            if active_writes > 1:
                _writes[spark] = active_writes - 1, original_value
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_value)

"""SCD Type 2 merge helpers for tables with ``valid_from``, ``valid_to`` and ``is_current`` columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from histore.functions.times import moment_sql


def revisable(rebuilt: DataFrame) -> Column:
    """Match versions `close_succeeded` may change: current ones and those no older than the earliest rebuilt one."""
    return F.col("is_current") | (
        F.col("valid_from") >= rebuilt.agg(F.min("valid_from")).scalar()
    )


def close_succeeded(
    stored: DataFrame, rebuilt: DataFrame, key: str, first_run: datetime
) -> DataFrame:
    """Return the stored versions retained when ``rebuilt`` is merged in, using a single join.

    A stored version that has been rebuilt is dropped, even if it would otherwise have been closed.
    A superseded current version is closed at its successor's ``valid_from``. Closing updates only
    ``valid_to``, ``is_current`` and ``load_ts``, which is set to the run that loaded the successor.
    """
    start_times_df = rebuilt.groupBy(key).agg(
        F.expr("collect_list(valid_from) AS _starts")
    )
    retained_df = stored.join(start_times_df, key, "left").filter(
        "array_contains(_starts, valid_from) IS NOT TRUE"
    )
    successor_start = (
        "IF(is_current, array_min(filter(_starts, start -> start > valid_from)), NULL)"
    )
    closing_run = (
        f"greatest(CAST(_successor AS TIMESTAMP_NTZ), {moment_sql(first_run)})"
    )
    update_exprs = {
        "valid_to": "coalesce(_successor, valid_to) AS valid_to",
        "is_current": "is_current AND _successor IS NULL AS is_current",
        "load_ts": f"IF(_successor IS NULL, load_ts, {closing_run}) AS load_ts",
    }
    return retained_df.selectExpr("*", f"{successor_start} AS _successor").selectExpr(
        *(update_exprs.get(column, column) for column in stored.columns)
    )

"""Approximate source profiling. Each report reduces cost by shuffling small sketches instead of rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.amounts import net_amount
from histore.operators.joins import union_all
from histore.operators.temporal import over
from histore.session import checkpoint, create_work_dir
from histore.sources.schemas import read_source
from histore.sources.snapshots import CUSTOMERS, LINES, ORDERS
from histore.sources.tables import Table

# A sketch of 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
SKETCH_BITS = 14

PROFILED_COLUMNS = {
    CUSTOMERS: ("c_custkey", "c_phone", "c_address"),
    ORDERS: ("o_orderkey", "o_custkey", "o_clerk"),
    LINES: ("l_orderkey", "l_partkey", "l_suppkey", "l_comment"),
}
JOIN_KEYS = {LINES: ("l_partkey", "l_suppkey"), ORDERS: ("o_custkey",)}


def profile_columns(snapshots: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the exact non-null count and approximate distinct count per run and column."""
    # Hash the values first because the HLL sketch ignores empty strings.
    stats_sql = ", ".join(
        f"named_struct('column_name', '{column}', 'filled_rows', count({column}), 'distinct_estimate',"
        f" hll_sketch_estimate(hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {SKETCH_BITS})))"
        for column in columns
    )
    stats_by_run = snapshots.groupBy("run_ts").agg(
        F.expr(f"array({stats_sql}) AS figures")
    )
    return stats_by_run.selectExpr("run_ts", "inline(figures)")


def approx_source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate key and attribute cardinality per snapshot to size hubs and detect broken extracts."""
    return union_all(
        profile_columns(read_source(spark, source_dir, table_name), columns).selectExpr(
            f"'{table_name}' AS table_name",
            "column_name",
            "run_ts",
            "filled_rows",
            "distinct_estimate",
        )
        for table_name, columns in PROFILED_COLUMNS.items()
    )


def build_monthly_buyer_sketches(orders: DataFrame) -> DataFrame:
    """Build a mergeable, bounded-size HLL sketch of buyers for each order month."""
    return (
        orders.dropna(subset=["o_custkey", "o_orderdate"])
        .groupBy(F.trunc("o_orderdate", "month").alias("month"))
        .agg(
            F.expr("min(o_orderdate) AS first_date"),
            F.expr("max(o_orderdate) AS last_date"),
            F.hll_sketch_agg("o_custkey", SKETCH_BITS).alias("buyers"),
        )
    )


def estimate_buyers_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per month, per year and overall using only the monthly sketches."""
    periods_sql = (
        "stack(3, 'month', date_format(month, 'yyyy-MM'), 'year', date_format(month, 'yyyy'), 'all', 'all')"
        " AS (grain, period)"
    )
    return (
        sketches.selectExpr("*", periods_sql)
        .groupBy("grain", "period")
        .agg(
            F.expr("min(first_date) AS first_date"),
            F.expr("max(last_date) AS last_date"),
            F.expr("hll_sketch_estimate(hll_union_agg(buyers)) AS buyers_estimate"),
        )
    )


def approx_distinct_buyers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a buyer sketch per month, and estimate distinct buyers for every month, year and all time."""
    sketches = Table(spark, create_work_dir(spark, "buyer-sketches"))
    sketches.replace(
        build_monthly_buyer_sketches(read_source(spark, source_dir, ORDERS))
    )
    return estimate_buyers_by_period(sketches.read())


def estimate_quantiles_by_run(
    values: DataFrame, probabilities: Mapping[str, float]
) -> DataFrame:
    """Compute ``value_count`` and the named quantiles of ``value`` per run, with a rank error of at most 0.01%."""
    probabilities_sql = ", ".join(map(str, probabilities.values()))
    estimates = values.groupBy("run_ts").agg(
        F.expr("count(*) AS value_count"),
        F.expr(f"percentile_approx(value, array({probabilities_sql}), 10000) AS found"),
    )
    quantile_exprs = (
        f"found[{index}] AS {name}" for index, name in enumerate(probabilities)
    )
    quantiles_by_run = checkpoint(
        estimates.selectExpr("run_ts", "value_count", *quantile_exprs)
    )
    # The sketch stores doubles, which are precise to 15 digits. A second pass recovers higher-precision values.
    precision_limit = 10 ** (15 - values.schema["value"].dataType.scale)
    if quantiles_by_run.filter(
        " OR ".join(f"abs({name}) >= {precision_limit}" for name in probabilities)
    ).isEmpty():
        return quantiles_by_run
    nearest_exprs = (
        F.expr(f"min_by(value, abs(value - {name})) AS {name}")
        for name in probabilities
    )
    return (
        values.join(F.broadcast(quantiles_by_run), "run_ts")
        .groupBy("run_ts", "value_count")
        .agg(*nearest_exprs)
    )


def approx_line_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of line value per snapshot to detect price drift between loads."""
    values = read_source(spark, source_dir, LINES).select(
        "run_ts", net_amount("l_extendedprice", "l_discount").alias("value")
    )
    return estimate_quantiles_by_run(
        values.filter("value IS NOT NULL"), {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], inverse_support: int = 100
) -> DataFrame:
    """Find values that account for at least ``1 / inverse_support`` of a column's non-null rows.

    A frequent-items sketch with ``2 * inverse_support`` counters finds candidates with no false negatives.
    A second pass counts only those candidates.
    """
    candidates = df.freqItems(list(columns), support=1 / (2 * inverse_support)).first()
    candidate_exprs = [
        F.when(F.col(column).isin(items), F.col(column))
        for column, items in zip(columns, candidates)
    ]
    column_structs = F.array(
        *(
            F.struct(
                F.lit(column).alias("column_name"),
                value.alias("key_value"),
                F.col(column).alias("any_value"),
            )
            for column, value in zip(columns, candidate_exprs)
        )
    )
    counts = (
        df.select(F.inline(column_structs))
        .groupBy("column_name", "key_value")
        .agg(F.expr("count(any_value) AS rows_estimate"))
    )
    counts_with_totals = counts.selectExpr(
        "*", f"sum(rows_estimate) {over(['column_name'])} AS rows_total"
    )
    return counts_with_totals.filter(
        f"key_value IS NOT NULL AND rows_estimate * {inverse_support} >= rows_total"
    )


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report product, supplier and customer keys that account for at least 1% of their source's rows."""
    return union_all(
        find_heavy_hitters(read_source(spark, source_dir, table_name), columns)
        for table_name, columns in JOIN_KEYS.items()
    )

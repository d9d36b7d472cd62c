"""Tests that approximate reports match exact results within their stated error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date
from decimal import Decimal

import pytest

from histore.reports import profiling
from tests.archives import T1, line, make_order, write_archive
from tests.compare import to_multiset, run_sql


@pytest.fixture(params=["large", "messy", "extreme"])
def archive(request, data_dir, messy_archive, tmp_path):
    if request.param == "extreme":
        extreme_line = line(
            T1,
            None,
            None,
            extendedprice=Decimal("9876543219.87"),
            discount=Decimal("-1234567891.23"),
        )
        orders = [
            make_order(T1, 1, None),
            make_order(T1, 2, 2**63 - 1, orderdate=date(999, 1, 1)),
        ]
        return write_archive(tmp_path, src_lineitem=[extreme_line], src_orders=orders)
    return str(data_dir / "sf0.1") if request.param == "large" else messy_archive


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2 if exact else 0)


def test_source_profile(spark, archive):
    exact = {
        (table_name, column, run): counts
        for table_name, columns in profiling.PROFILED_COLUMNS.items()
        for column in columns
        for run, *counts in run_sql(
            archive,
            f"SELECT run_ts, count({column}), count(DISTINCT {column}) FROM {table_name} GROUP BY ALL",
        )[1]
    }
    actual = profiling.approx_source_profile(spark, archive).collect()
    assert sorted(row[:3] for row in actual) == sorted(exact)
    for row in actual:
        non_null_count, distinct_count = exact[row[:3]]
        assert row.filled_rows == non_null_count and is_within_tolerance(
            row.distinct_estimate, distinct_count
        ), row


def test_distinct_buyers(spark, archive):
    query = """
        SELECT grain, period, min(o_orderdate), max(o_orderdate), count(DISTINCT o_custkey)
        FROM (
            SELECT *, unnest(['month', 'year', 'all']) AS grain,
                unnest([strftime(o_orderdate, '%Y-%m'), strftime(o_orderdate, '%Y'), 'all']) AS period
            FROM src_orders WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL
        )
        GROUP BY ALL
    """
    exact = {row[:4]: row[4] for row in run_sql(archive, query)[1]}
    actual = profiling.approx_distinct_buyers(spark, archive).collect()
    assert sorted(row[:4] for row in actual) == sorted(exact)
    assert all(
        is_within_tolerance(row.buyers_estimate, exact[row[:4]]) for row in actual
    )


def test_line_value_quantiles(spark, archive):
    query = """
        SELECT run_ts, list(net ORDER BY net)
        FROM (SELECT run_ts, CAST(l_extendedprice AS DECIMAL(20, 2)) * (1 - l_discount) AS net FROM src_lineitem)
        WHERE net IS NOT NULL GROUP BY ALL
    """
    exact = dict(run_sql(archive, query)[1])
    actual = profiling.approx_line_value_quantiles(spark, archive).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (run, len(values)) for run, values in exact.items()
    )
    for run, count, *estimates in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            lower_rank = bisect_left(exact[run], estimate)
            upper_rank = bisect_right(exact[run], estimate)
            assert lower_rank < upper_rank
            assert (
                lower_rank <= (quantile + 0.001) * count + 1
                and upper_rank >= (quantile - 0.001) * count - 1
            )


def test_hot_keys(spark, archive):
    query = " UNION ALL ".join(
        f"""(
            SELECT '{column}', {column}, count(*) AS held, sum(count(*)) OVER () AS everything FROM {table_name}
            WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY 100 * held >= everything
        )"""
        for table_name, columns in profiling.JOIN_KEYS.items()
        for column in columns
    )
    assert to_multiset(profiling.approx_hot_keys(spark, archive)) == to_multiset(
        run_sql(archive, query)[1]
    )

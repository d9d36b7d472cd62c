"""Tests for detecting validity interval violations in versioned tables."""

from __future__ import annotations

from histore.functions.times import OPEN_END
from histore.operators.checks import count_interval_violations
from tests.archives import T1, T2, T3

SCHEMA = "id string, start timestamp_ntz, stop timestamp_ntz"


def test_counts_each_violation_type(spark):
    histories = {
        "sound": [(T1, T2), (T2, T3), (T3, OPEN_END)],
        "gap": [(T1, T2), (T3, OPEN_END)],
        "twice open": [(T1, OPEN_END), (T2, OPEN_END)],
        "empty": [(T1, T1), (T1, OPEN_END)],
        "never open": [(T1, T2)],
    }
    versions_df = spark.createDataFrame(
        [(key, *span) for key, spans in histories.items() for span in spans], SCHEMA
    )
    assert count_interval_violations(
        versions_df, ["id"], "start", "stop"
    ).first().asDict() == {
        "versions": 10,
        "key_count": 5,
        "changed_keys": 4,
        "max_versions": 3,
        "gap_count": 1,
        "overlap_count": 1,
        "empty_intervals": 1,
        "bad_open_keys": 2,
    }


def test_empty_table_has_no_violations(spark):
    assert set(
        count_interval_violations(
            spark.createDataFrame([], SCHEMA), ["id"], "start", "stop"
        ).first()
    ) == {0}

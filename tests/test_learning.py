"""Tests that ML models outperform simple baselines on held-out data without label leakage."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date
from statistics import fmean

import numpy as np
import pytest

from histore.learning.business_segment import (
    PRIOR_WEIGHT,
    predict_leave_one_out_bayes,
    predict_business_segment,
)
from histore.learning.clusters import cluster_customers, with_clusters
from histore.learning.late_delivery import predict_late_delivery
from histore.statements import build_statement
from tests.archives import T1, make_customer, make_master_entry, line, write_archive
from tests.compare import to_multiset, to_sorted_tuples, run_sql


def test_late_delivery_model_outperforms_ship_mode_baseline(spark, data_dir):
    archive = str(data_dir / "sf0.01")
    lines_sql = """(
        SELECT DISTINCT *, l_receiptdate > l_commitdate AS late FROM src_lineitem
        WHERE run_ts = (SELECT max(run_ts) FROM src_lineitem) AND l_commitdate IS NOT NULL
    )"""
    train_clause, holdout_clause = (
        f"FROM {lines_sql} WHERE l_shipdate {operator} '2024-07-01'"
        for operator in ("<", ">=")
    )
    holdout_sql = (
        f"SELECT l_orderkey, l_linenumber, l_partkey, l_shipmode, late {holdout_clause}"
    )
    ((overall_rate,),) = run_sql(
        archive, f"SELECT avg(CAST(late AS INT)) {train_clause}"
    )[1]
    baseline_sql = f"SELECT l_shipmode, avg(CAST(late AS INT)) {train_clause} AND l_shipmode IS NOT NULL GROUP BY ALL"
    late_rate_by_mode = defaultdict(
        lambda: overall_rate, run_sql(archive, baseline_sql)[1]
    )
    predictions = predict_late_delivery(spark, archive).collect()
    assert to_multiset(row[:5] for row in predictions) == to_multiset(
        run_sql(archive, holdout_sql)[1]
    )
    assert all(0 <= row.late_probability <= 1 for row in predictions)
    labeled_rows = [row for row in predictions if row.late is not None]
    brier_score = fmean((row.late_probability - row.late) ** 2 for row in labeled_rows)
    assert brier_score < fmean(
        (late_rate_by_mode[row.ship_mode] - row.late) ** 2 for row in labeled_rows
    )


def test_late_probability_defaults_to_half_without_training_data(spark, tmp_path):
    line_dates = {"shipdate": date(2024, 8, 1), "commitdate": date(2024, 8, 3)}
    lines = [
        line(T1, 1, receiptdate=receipt_date, **line_dates)
        for receipt_date in (None, date(2024, 8, 2), date(2024, 8, 9))
    ]
    predictions_df = predict_late_delivery(
        spark, write_archive(tmp_path, src_lineitem=lines * 2)
    )
    assert to_sorted_tuples(predictions_df, "late", "late_probability") == [
        (None, 0.5),
        (False, 0.5),
        (True, 0.5),
    ]


def test_segment_model_outperforms_market_baseline(spark, data_dir):
    archive = str(data_dir / "sf0.1")
    latest_snapshot_clause = "FROM src_customer WHERE run_ts = (SELECT max(run_ts) FROM src_customer) AND c_custkey IS NOT NULL"
    market_by_customer = dict(
        run_sql(
            archive,
            f"SELECT c_custkey, max(c_mktsegment) {latest_snapshot_clause} GROUP BY ALL",
        )[1]
    )
    predictions = predict_business_segment(spark, archive).collect()
    labeled_rows = [row for row in predictions if row.known_segment]
    assert sorted(row.customer_id for row in predictions) == sorted(market_by_customer)
    assert {row.predicted_segment for row in predictions} <= {
        row.known_segment for row in labeled_rows
    }
    assert all(0 < row.confidence <= 1 for row in predictions)
    counts_by_market = defaultdict(Counter)
    for row in labeled_rows:
        counts_by_market[market_by_customer[row.customer_id]][row.known_segment] += 1
    correct_count = sum(
        row.predicted_segment == row.known_segment for row in labeled_rows
    )
    assert correct_count > sum(
        max(segment_counts.values()) for segment_counts in counts_by_market.values()
    )


def test_leave_one_out_prediction_ignores_own_label(spark):
    other_rows = [
        (1, "x", "A"),
        (2, "x", "A"),
        (3, "x", "B"),
        (4, None, "B"),
        (5, None, None),
    ]
    results = set()
    for own_label in ("A", "B", "unique", None):
        input_df = spark.createDataFrame(
            [(0, "x", own_label), *other_rows], "id int, feature string, label string"
        )
        predictions_df = predict_leave_one_out_bayes(input_df, "label", ["feature"])
        results |= set(
            to_sorted_tuples(
                predictions_df.filter("id = 0"), "prediction", "confidence"
            )
        )
    assert [prediction for prediction, _ in results] == ["A"]


def test_high_cardinality_predictions_match_brute_force(spark):
    rng = random.Random(0)
    labels = [None, *(f"label {n}" for n in range(1000))] * 3 + rng.choices(
        ["big", "large"], k=60
    )
    rows = [
        (n, rng.choice([None, *"abcde"]), rng.randrange(400), label)
        for n, label in enumerate(labels)
    ]
    input_df = spark.createDataFrame(
        rows, "id int, market string, band int, label string"
    )
    predictions = to_sorted_tuples(
        predict_leave_one_out_bayes(input_df, "label", ["market", "band"]),
        "id",
        "prediction",
        "confidence",
    )
    assert len(predictions) == len(rows)
    for row_id, prediction, confidence in predictions[::50]:
        train_rows = [row for row in rows if row[0] != row_id and row[3]]
        scores = class_counts = Counter(row[3] for row in train_rows)
        for feature_idx in (1, 2):
            pseudocount = PRIOR_WEIGHT * fmean(
                row[feature_idx] == rows[row_id][feature_idx] for row in rows
            )
            match_counts = Counter(
                row[3]
                for row in train_rows
                if row[feature_idx] == rows[row_id][feature_idx]
            )
            scores = {
                label: scores[label]
                * (match_counts[label] + pseudocount)
                / (class_counts[label] + PRIOR_WEIGHT)
                for label in class_counts
            }
        assert scores[prediction] == pytest.approx(max(scores.values()))
        assert confidence == pytest.approx(scores[prediction] / sum(scores.values()))


def test_segments_are_normalized_and_single_label_only_predicts_other_rows(
    spark, tmp_path
):
    archive = write_archive(
        tmp_path,
        src_customer=[
            make_customer(T1, 1),
            make_customer(T1, 1, acctbal=-5),
            make_customer(T1, 2),
            make_customer(T1, None),
        ],
        customer_master=[
            make_master_entry(T1, *raw_values)
            for raw_values in [
                (" 0.5 ", " kiosk "),
                ("1", "Bar"),
                ("2", " "),
                ("x", "Z"),
            ]
        ],
    )
    assert to_sorted_tuples(predict_business_segment(spark, archive)) == [
        (1, "KIOSK", None, None),
        (2, None, "KIOSK", 1.0),
    ]


def test_clusters_are_compact_and_converged(spark, data_dir):
    archive = str(data_dir / "sf0.01")
    actual = cluster_customers(spark, archive).collect()
    assert to_multiset(row[:4] for row in actual) == to_multiset(
        row[:4] for row in run_sql(archive, build_statement("customer_rfm"))[1]
    )
    points = np.log1p(np.array([row[1:4] for row in actual], dtype=float).clip(min=0))
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    cluster_ids = np.array([row.cluster_id for row in actual])
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == cluster_ids).mean() >= 0.95
    assert (
        squared_distances[np.arange(len(points)), cluster_ids].sum()
        <= 0.6 * (points**2).sum()
    )


@pytest.mark.parametrize(
    ("values", "clusters"), [([], 0), ([3, 3], 1), ([-1, 0, 0, 50], 2)]
)
def test_fewer_distinct_points_than_clusters(spark, values, clusters):
    input_df = spark.createDataFrame(
        [(value, 1) for value in values], "varying int, constant int"
    )
    assignments = to_sorted_tuples(
        with_clusters(input_df, ["varying", "constant"]), "cluster_id"
    )
    assert (len(assignments), len(set(assignments))) == (len(values), clusters)

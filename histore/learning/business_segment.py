"""Predict customers' business segments with naive Bayes over market, balance and country.

The model is count-based, so a customer's own label can be excluded by subtraction. Every
prediction is therefore an exact leave-one-out prediction, which makes it an independent check
on the master list.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histore.functions.text import ascii_upper, parse_numeric_key
from histore.operators.joins import null_safe_join
from histore.operators.temporal import over
from histore.session import checkpoint
from histore.sources.snapshots import CUSTOMERS, MASTER, Archive

# Smoothing pseudo-count per segment, distributed according to the feature frequencies across all customers.
PRIOR_WEIGHT = 30

_FEATURE_VALUE_COLUMNS = ["feature", "value"]
# Orders classes by weight, then by name. Rounding prevents floating-point summation order from breaking ties.
_CLASS_SCORE_SQL = "struct(round(ln(weight), 9) AS level, class, weight)"


def get_labelled_customers(customers_df: DataFrame, master_df: DataFrame) -> DataFrame:
    """Return one row per customer in a snapshot, with its features and ``known_segment`` from the master list."""
    labels_df = master_df.groupBy(
        parse_numeric_key("customer_id").alias("customer_id")
    ).agg(
        F.max(F.nullif(ascii_upper(F.trim("segment")), F.lit(""))).alias(
            "known_segment"
        )
    )
    features_df = (
        customers_df.filter("c_custkey IS NOT NULL")
        .groupBy(F.col("c_custkey").alias("customer_id"))
        .agg(
            ascii_upper(F.trim(F.max("c_mktsegment"))).alias("market"),
            F.expr(
                "CAST(sign(max(c_acctbal)) * floor(log2(1 + abs(max(c_acctbal)))) AS INT) AS balance_band"
            ),
            F.expr("max(c_nationkey) AS country"),
        )
    )
    return features_df.join(labels_df, "customer_id", "left")


def predict_leave_one_out_bayes(
    df: DataFrame, label_column: str, feature_columns: Sequence[str]
) -> DataFrame:
    """Add ``prediction`` and ``confidence`` columns using leave-one-out naive Bayes.

    Features are categorical, with null as its own category. Unlabelled rows are scored but add no class counts.

    A class's weight is a base weight that depends only on its size, multiplied by a lift for each feature value
    observed in that class. Each distinct feature vector (``_case``) is therefore scored once, and only against classes
    that share a value with it. Excluding a row's label changes only that class's weight, which is then compared with
    the vector's top two classes.
    """
    df = checkpoint(
        df.withColumn(
            "_case", F.array(*(F.col(name).cast("string") for name in feature_columns))
        )
    )
    vector_counts_df = checkpoint(
        df.groupBy("_case", F.col(label_column).alias("class")).count()
    )
    class_counts_df = (
        vector_counts_df.dropna(subset="class")
        .groupBy("class")
        .agg(F.expr("sum(count) AS members"))
    )
    feature_values_df = vector_counts_df.selectExpr(
        "*", "posexplode(_case) AS (feature, value)"
    )
    feature_counts_df = _count_classes_by_feature(
        feature_values_df,
        vector_counts_df.selectExpr("coalesce(sum(count), 1)").first()[0],
    )

    def base_weight_sql(held_out: int) -> str:
        return f"(members - {held_out}) / pow(members - {held_out} + {PRIOR_WEIGHT}, {len(feature_columns)})"

    def compute_weights(matches_df: DataFrame, held_out: int) -> DataFrame:
        lifts_df = matches_df.groupBy("_case", "class").agg(
            F.expr(f"exp(sum(log1p((seen - {held_out}) / usual))) AS lift")
        )
        joined_df = lifts_df.join(class_counts_df, "class")
        return joined_df.selectExpr(
            "_case",
            "class",
            f"{base_weight_sql(held_out)} AS base",
            "base * lift AS weight",
        )

    # Among classes that share no value with a feature vector, only the top two by base weight can be predicted.
    top_base_classes = (
        class_counts_df.orderBy(F.expr(base_weight_sql(0)).desc(), F.desc("class"))
        .limit(2)
        .agg(F.collect_list("class"))
        .scalar()
    )
    vectors_df = vector_counts_df.select("_case").distinct()
    matches_df = null_safe_join(
        vectors_df.selectExpr("_case", "posexplode(_case) AS (feature, value)"),
        feature_counts_df,
        _FEATURE_VALUE_COLUMNS,
    )
    fallback_df = vectors_df.withColumn("some", top_base_classes).selectExpr(
        "_case", "explode(some)", "0L", "1D"
    )
    weights_df = compute_weights(
        matches_df.select("_case", "class", "seen", "usual").union(fallback_df),
        held_out=0,
    )
    ranked_df = weights_df.selectExpr(
        "*", f"row_number() {over(['_case'], f'{_CLASS_SCORE_SQL} DESC')} AS place"
    )
    top_classes_df = ranked_df.groupBy("_case").agg(
        F.expr(f"collect_list({_CLASS_SCORE_SQL}) FILTER (WHERE place <= 2) AS best"),
        F.expr("sum(weight - base) AS lifted"),
    )

    label_matches_df = null_safe_join(
        feature_values_df, feature_counts_df, [*_FEATURE_VALUE_COLUMNS, "class"]
    )
    join_keys = ["_case", "class"]
    in_sample_df = compute_weights(label_matches_df, held_out=0).selectExpr(
        *join_keys, "weight AS with_own"
    )
    leave_one_out_df = compute_weights(label_matches_df, held_out=1).join(
        in_sample_df, join_keys
    )
    scored_df = null_safe_join(
        vector_counts_df, leave_one_out_df, join_keys, "left"
    ).join(top_classes_df, "_case")
    predictions_df = scored_df.withColumn(
        "all_bases", class_counts_df.selectExpr(f"sum({base_weight_sql(0)})").scalar()
    ).selectExpr(
        "_case",
        f"class AS {label_column}",
        f"greatest(array_max(filter(best, other -> NOT other.class <=> class)), IF(weight > 0, {_CLASS_SCORE_SQL}, NULL))"
        " AS _winner",
        "all_bases + lifted + coalesce(weight - with_own, 0) AS _total",
    )
    result_df = null_safe_join(
        df, predictions_df, ["_case", label_column], "left"
    ).withColumns(
        {
            "prediction": F.col("_winner.class"),
            "confidence": F.expr("round(try_divide(_winner.weight, _total), 9)"),
        }
    )
    return result_df.drop("_case", "_winner", "_total")


def _count_classes_by_feature(
    feature_values_df: DataFrame, total_rows: int
) -> DataFrame:
    """Return the observed count (``seen``) and prior pseudo-count (``usual``) for each class and feature value."""
    observed_df = (
        feature_values_df.dropna(subset="class")
        .groupBy(*_FEATURE_VALUE_COLUMNS, "class")
        .agg(F.expr("sum(count) AS seen"))
    )
    prior_df = feature_values_df.groupBy(*_FEATURE_VALUE_COLUMNS).agg(
        F.expr(f"{PRIOR_WEIGHT} * sum(count) / {total_rows} AS usual")
    )
    return null_safe_join(observed_df, prior_df, _FEATURE_VALUE_COLUMNS)


def predict_business_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict a segment for every customer, to fill gaps in the master list and cross-check existing labels."""
    archive = Archive(spark, source_dir)
    customers_df = get_labelled_customers(
        archive.newest(CUSTOMERS), archive.newest(MASTER)
    )
    return predict_leave_one_out_bayes(
        customers_df, "known_segment", ["market", "balance_band", "country"]
    ).selectExpr(
        "customer_id", "known_segment", "prediction AS predicted_segment", "confidence"
    )

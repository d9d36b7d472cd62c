"""Tests for hashing and column helper functions."""

from __future__ import annotations

import hashlib
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from histore.functions.hashing import NULL_KEY_HASH, hash_sql
from histore.functions.literals import create_literal_table
from histore.functions.text import ascii_lower, ascii_upper, parse_numeric_key
from histore.functions.times import (
    OPEN_END,
    format_timestamp,
    end_of_day,
    moment,
    seconds_between,
)
from histore.models.keys import record_source


@pytest.mark.parametrize(
    ("values", "text"),
    [
        (["'a'", "NULL", "'b'"], "a||b"),
        (["'a'", "''", "'b'"], "a||b"),
        (["'a|b'", "' É '"], "a|b| É "),
        (
            ["17L", "CAST(-0.5 AS DECIMAL(12, 2))", "CAST(1e7 AS DECIMAL(12, 2))"],
            "17|-0.50|10000000.00",
        ),
        (["DATE '2024-01-02'", "true"], "2024-01-02|true"),
    ],
)
def test_hash_is_sha256_of_concatenated_values(spark, values, text):
    assert (
        spark.sql(f"SELECT {hash_sql(*values)}").first()[0]
        == hashlib.sha256(text.encode()).hexdigest()
    )


def test_null_key_has_a_hash(spark):
    assert spark.sql(f"SELECT {hash_sql('NULL')}").first()[0] == NULL_KEY_HASH


def test_record_source_with_and_without_a_table():
    assert (record_source("seed"), record_source("seed", "LIST")) == (
        "SEED",
        "SEED:LIST",
    )


def test_literal_table_preserves_values_and_types(spark):
    schema = {"text": "string", "number": "bigint", "time": "timestamp_ntz"}
    rows = [
        ("it's \\n {0}", -(2**63), datetime(2024, 3, 10, 2, 30, 0, 5)),
        (None, None, None),
    ]
    assert list(map(tuple, create_literal_table(spark, schema, rows).collect())) == rows
    empty_df = create_literal_table(spark, schema, [])
    assert (dict(empty_df.dtypes), empty_df.count()) == (schema, 0)


def test_parse_numeric_key(spark):
    valid_keys = {
        "17": 17,
        " 0017 ": 17,
        "17.0": 17,
        "16.5": 17,
        "16.49": 16,
        "-2.5": -3,
        "1e2": 100,
    }
    invalid_keys = dict.fromkeys(
        [None, "", ".", "tbd", "K-17", "17\n", "1 7", "٣", "9" * 19, "9" * 50]
    )
    input_df = spark.createDataFrame(
        [[text] for text in valid_keys | invalid_keys], "text string"
    )
    assert (
        dict(input_df.select("text", parse_numeric_key("text")).collect())
        == valid_keys | invalid_keys
    )


def test_case_conversion_only_affects_ascii(spark):
    text = F.lit("ÄbCß")
    assert tuple(
        spark.range(1).select(ascii_lower(text), ascii_upper(text)).first()
    ) == ("Äbcß", "ÄBCß")


def test_timestamp_helpers_ignore_session_timezone_dst_gap(spark):
    before_gap = datetime(2024, 3, 10, 1)
    in_gap = datetime(2024, 3, 10, 2, 30, 0, 5)
    df = spark.range(1).withColumns(
        {"a": moment(before_gap), "b": moment(in_gap), "c": moment(OPEN_END)}
    )
    assert tuple(
        df.select(
            "b",
            format_timestamp("b"),
            format_timestamp("c"),
            end_of_day("b"),
            seconds_between("a", "b"),
        ).first()
    ) == (
        in_gap,
        "2024-03-10 02:30:00",
        "9999-12-31 00:00:00",
        datetime(2024, 3, 10, 23, 59, 59, 999999),
        Decimal("5400.000005"),
    )

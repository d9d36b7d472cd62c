"""Atomic append, replace and merge operations on tables."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest
from pyspark.errors import PySparkException

from histore.functions.times import OPEN_END_DATE
from histore.operators.scd import close_succeeded, revisable
from histore.sources.tables import DuplicateKeyError, MergeStrategy, Table
from tests.archives import T1, T4
from tests.compare import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


@pytest.fixture(
    params=[None, "'part-' || pmod(hash(id), 3)"], ids=["plain", "partitioned"]
)
def merged_table(request, spark, tmp_path):
    return Table(spark, str(tmp_path / "table"), request.param)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "id bigint, value string"
    )


def test_missing_table_has_no_state_and_raises_on_read(table):
    assert (table.exists, table.position, table.row_count, table.rows_if_any()) == (
        False,
        None,
        0,
        None,
    )
    with pytest.raises(FileNotFoundError):
        table.read()


def test_empty_table_preserves_schema(table, rows):
    table.append(rows(), 0)
    assert (table.exists, table.position, table.rows_if_any()) == (True, 0, None)
    assert (table.read().dtypes, table.read().count()) == (rows().dtypes, 0)


def test_append_preserves_existing_files(spark, table, rows):
    table.append(rows((1, "a")), 1)
    files_before = set(table.read().inputFiles())
    table.append(rows((2, "b")), 2)
    reopened = Table(spark, table.path)
    assert files_before < set(reopened.read().inputFiles())
    assert (
        reopened.position,
        reopened.row_count,
        to_sorted_tuples(reopened.read()),
    ) == (2, 2, [(1, "a"), (2, "b")])


def test_position_persists_until_updated_or_table_is_marked_obsolete(table, rows):
    table.append(rows((1, "a")), 5)
    table.append(rows((2, "b")))
    assert table.position == 5
    table.mark_obsolete()
    assert (table.is_obsolete, table.position, table.read().count()) == (True, None, 2)
    table.replace(rows(), 1)
    assert (table.is_obsolete, table.position) == (False, 1)


def test_schema_change_requires_replace(table, rows):
    table.append(rows((1, "a")))
    with pytest.raises(ValueError, match="replace it first"):
        table.append(rows((2, "b")).drop("value"))
    table.replace(rows((2, "b")).drop("value"))
    assert to_sorted_tuples(table.read()) == [(2,)]


def test_merge_upserts_by_key_with_snapshot_isolation(merged_table, rows):
    merged_table.merge(rows((None, "a"), (1, "a"), (2, "a")), ["id"])
    snapshot_df = merged_table.read()
    merged_table.merge(rows((None, "b"), (2, "b"), (3, "b")), ["id"])
    assert to_sorted_tuples(merged_table.read()) == [
        (None, "b"),
        (1, "a"),
        (2, "b"),
        (3, "b"),
    ]
    assert to_sorted_tuples(snapshot_df) == [(None, "a"), (1, "a"), (2, "a")]


@pytest.mark.parametrize("stored", [[], [(1, "a")]])
def test_merge_rejects_duplicate_keys(table, rows, stored):
    table.replace(rows(*stored), 1)
    with pytest.raises(DuplicateKeyError, match="'id': 2"):
        table.merge(rows((2, "b"), (2, "c")), ["id"], 2)
    assert (table.position, to_sorted_tuples(table.read())) == (1, stored)


def test_merge_rewrites_only_affected_partitions(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path), "'tens-' || (id div 10)")
    table.replace(spark.range(0, 40, 1, 4).selectExpr("id", "'old' AS value"))
    expected = dict.fromkeys(range(40), "old")
    for key, rewritten_ids in [(15, range(10, 20)), (99, []), (31, range(30, 40))]:
        files_before = dict(to_sorted_tuples(table.read(), "id", "_metadata.file_name"))
        table.merge(rows((key, "new")), ["id"])
        expected[key] = "new"
        reopened = Table(spark, table.path)
        assert (to_sorted_tuples(reopened.read()), reopened.row_count) == (
            sorted(expected.items()),
            len(expected),
        )
        files_after = dict(to_sorted_tuples(table.read(), "id", "_metadata.file_name"))
        assert [
            row_id
            for row_id, file in files_before.items()
            if files_after[row_id] != file
        ] == list(rewritten_ids)
    assert sorted(path.split("=")[-1] for path in table.unused_paths()) == [
        "tens-1",
        "tens-3",
    ]

    table.compact()
    assert (to_sorted_tuples(table.read()), len(table.read().inputFiles())) == (
        sorted(expected.items()),
        5,
    )
    with pytest.raises(ValueError, match="is partitioned by"):
        Table(spark, table.path).merge(rows((1, "new")), ["id"])


def test_failed_write_leaves_table_unchanged(spark, table, rows):
    table.append(rows((1, "a")), 1)
    failing_df = spark.range(0, 8, 1, 8).selectExpr(
        "id", "IF(id = 7, raise_error('lost'), 'b') AS value"
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df, 2)
    reopened = Table(spark, table.path)
    assert (reopened.position, to_sorted_tuples(reopened.read())) == (1, [(1, "a")])


def test_merge_fails_when_concurrent_writer_commits_first(spark, table, rows):
    def simulate_concurrent_append(stored_df, incoming_df):
        Table(spark, table.path).append(rows((3, "other")))
        return stored_df

    table.append(rows((1, "a")))
    with pytest.raises(FileExistsError):
        table.merge(
            rows((2, "b")),
            ["id"],
            revision=MergeStrategy(simulate_concurrent_append, ["id"]),
        )
    assert to_sorted_tuples(table.read()) == [(1, "a"), (3, "other")]


def test_compaction_preserves_rows_and_position(table, rows):
    for i in range(3):
        table.append(rows((i, "a"), (i, "b")), i)
    expected = to_sorted_tuples(table.read())
    table.compact()
    assert (
        to_sorted_tuples(table.read()),
        table.position,
        len(table.read().inputFiles()),
    ) == (expected, 2, 1)


def test_replaced_directories_are_reported_as_unused(table, rows):
    table.replace(rows((1, "a")))
    old_file = table.read().inputFiles()[0]
    assert table.unused_paths() == []
    table.replace(rows((1, "b")))
    (unused_path,) = table.unused_paths()
    assert unused_path in old_file


def test_scd2_merge_closes_current_versions_and_prefers_rebuilt_rows(
    spark, merged_table
):
    schema = "id string, value string, valid_from date, valid_to date, is_current boolean, load_ts timestamp_ntz"
    day1, day2, day3 = (date(2024, 1, day) for day in (1, 2, 3))
    stored_rows = [
        ("closed", "ancient", day1, day2, False, T1),
        ("closed", "old", day2, OPEN_END_DATE, True, T1),
        ("rebuilt", "old", day1, OPEN_END_DATE, True, T1),
        ("untouched", "old", day1, OPEN_END_DATE, True, T1),
    ]
    incoming_rows = [
        ("closed", "new", day3, OPEN_END_DATE, True, T4),
        ("rebuilt", "corrected", day1, day2, False, T4),
        ("rebuilt", "new", day2, OPEN_END_DATE, True, T4),
    ]
    merged_table.replace(spark.createDataFrame(stored_rows, schema))
    scd2_strategy = MergeStrategy(
        partial(close_succeeded, key="id", first_run=T4), ["id"], revisable
    )
    merged_table.merge(
        spark.createDataFrame(incoming_rows, schema),
        ["id", "valid_from"],
        revision=scd2_strategy,
    )
    closed_row = ("closed", "old", day2, day3, False, T4)
    assert to_sorted_tuples(merged_table.read()) == sorted(
        [*incoming_rows, stored_rows[0], stored_rows[3], closed_row]
    )

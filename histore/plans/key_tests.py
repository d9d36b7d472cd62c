"""Unique, not-null and relationship tests on the keys of stored tables.

The catalog generates more than fifty tests. Running them individually would scan most tables several times, so
they share one scan per table and one shuffle. Each key is shuffled as a 128-bit fingerprint and checked against
all applicable tests, so a hub's keys are shuffled once regardless of how many tables reference them.
Full-table tests first check hash buckets of fingerprints, then rescan the tables for candidate failures.
To list the keys that fail a test, use `histore.operators.checks`.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from histore.functions.literals import create_literal_table
from histore.functions.times import moment_sql
from histore.operators.joins import union_all
from histore.operators.key_filter import build_key_filter, passing
from histore.operators.runs import filter_at_or_after
from histore.plans.catalog import MODELS
from histore.plans.model import Model
from histore.plans.warehouse import Warehouse
from histore.session import create_work_dir, written

# Failure predicate for each test kind. `holders` is the key's row count in its lookup table (`KeyTest.home`).
_FAILURE_CONDITIONS = {
    "unique": "holders > 1",
    "not_null": "true",
    "relationship": "holders = 0",
}
_FINGERPRINT_COLUMNS = ["home", "high", "low"]

# Approximate number of keys per hash bucket for the largest table.
KEYS_PER_BUCKET = 4096

_RESULT_COLUMNS = {
    "table_name": "string",
    "test": "string",
    "columns": "string",
    "parent_table": "string",
    "failing_keys": "bigint",
}


@dataclass(frozen=True)
class KeyTest:
    """A key constraint test. For relationship tests, the column is a foreign key to the ``parent`` table."""

    kind: str
    table: str
    columns: tuple[str, ...]
    parent: str | None = None

    @property
    def home(self) -> tuple[str, tuple[str, ...]]:
        """The lookup table and key columns: the parent's for relationship tests, otherwise the tested table's."""
        return (
            (self.parent, MODELS[self.parent].unique_keys[-1])
            if self.parent
            else (self.table, self.columns)
        )

    @property
    def applies(self) -> str:
        """The SQL predicate selecting the rows this test applies to."""
        not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in self.columns)
        return f"NOT ({not_null_sql})" if self.kind == "not_null" else not_null_sql


def derive_key_tests(model: Model) -> Iterator[KeyTest]:
    """Yield the tests for a model's unique keys and foreign keys."""
    for key in model.unique_keys:
        yield KeyTest("unique", model.name, key)
        yield KeyTest("not_null", model.name, key)
    for column, parent in model.parents.items():
        yield KeyTest("relationship", model.name, (column,), parent)


def run_key_tests(
    warehouse: Warehouse, models: Sequence[Model], since: datetime | None = None
) -> DataFrame:
    """Run the models' key tests and return one row per test with the number of distinct ``failing_keys``.

    If ``since`` is set, only keys written by that run or later are tested. Older rows are then read only from
    referenced tables: hubs, links and dimensions. Relationship tests are skipped if the parent table does not
    exist in this warehouse.
    """
    tests = [test for model in models for test in derive_key_tests(model)]
    tests = [
        test
        for test in tests
        if test.parent is None or warehouse.table(test.parent).exists
    ]
    if not tests:
        raise ValueError("None of these tables has a key to test")
    failure_counts = dict(failing_keys(warehouse, tests, since).collect())
    results = [
        (
            test.table,
            test.kind,
            ",".join(test.columns),
            test.parent,
            failure_counts.get(test_id, 0),
        )
        for test_id, test in enumerate(tests)
    ]
    return create_literal_table(warehouse.spark, _RESULT_COLUMNS, results).selectExpr(
        "*", "failing_keys = 0 AS passed"
    )


def failing_keys(
    warehouse: Warehouse, tests: Sequence[KeyTest], since: datetime | None
) -> DataFrame:
    """Return each failed test's index in ``tests`` (``number``) and its ``count`` of failing keys."""
    tests_by_lookup = defaultdict(list)
    for test_id, test in enumerate(tests):
        tests_by_lookup[test.home].append(test_id)
    new_keys, existing_keys = _build_key_occurrences(
        warehouse, tests, tests_by_lookup, since
    )
    path = f"{create_work_dir(warehouse.spark, 'key-tests')}/keys"
    if existing_keys:
        tested_keys = written(_per_key(new_keys), path)
        # Filter false positives are harmless because no test applies to those existing keys.
        key_stats = _per_key(
            [
                tested_keys,
                passing(
                    union_all(existing_keys),
                    build_key_filter(tested_keys, _FINGERPRINT_COLUMNS),
                    _FINGERPRINT_COLUMNS,
                ),
            ]
        )
    else:
        row_counts = (
            warehouse.table(name).row_count
            for test in tests
            for name in {test.table, test.home[0]}
        )
        parents = [
            lookup_id
            for lookup_id, test_ids in enumerate(tests_by_lookup.values())
            if any(tests[i].parent for i in test_ids)
        ]
        candidates = _find_candidate_failures(
            union_all(new_keys), max(row_counts) // KEYS_PER_BUCKET + 1, parents
        )
        candidate_filter = written(
            build_key_filter(candidates, candidates.columns), path
        )
        key_stats = _per_key(
            [passing(union_all(new_keys), candidate_filter, candidates.columns)]
        )
    failure_exprs = [
        f"IF(home = {lookup_id} AND getbit(asks, {bit}) = 1 AND {_FAILURE_CONDITIONS[tests[test_id].kind]}, {test_id}, NULL)"
        for lookup_id, test_ids in enumerate(tests_by_lookup.values())
        for bit, test_id in enumerate(test_ids)
    ]
    failures = key_stats.filter("holders <> 1").selectExpr(
        f"explode(array({', '.join(failure_exprs)})) AS number"
    )
    return failures.dropna().groupBy("number").count()


def _find_candidate_failures(
    sightings: DataFrame, num_buckets: int, parents: Sequence[int]
) -> DataFrame:
    """Return ``home`` and ``high`` for all failing keys, plus any keys that share a bucket with a duplicate.

    Tasks shuffle one row per bucket instead of per key, with a set for each fingerprint half. One half proves that
    keys differ, so lookup rows include ``low`` only for the lookup IDs in ``parents``, where a match requires both.
    """
    is_lookup_row = F.col("holders") > 0
    bucket = F.expr(
        f"home * {num_buckets}L + pmod(hash(high, low), {num_buckets}) AS bundle"
    )
    low = F.when(~is_lookup_row | F.col("home").isin(parents), F.col("low")).alias(
        "low"
    )
    fingerprints = sightings.filter("holders > 0 OR asks <> 0").select(
        bucket, "high", low, is_lookup_row.alias("held")
    )
    buckets = fingerprints.groupBy("bundle").agg(
        F.expr("count_if(held) AS holders"),
        *(
            F.expr(f"collect_set(IF(held, {half}, NULL)) AS held_{half}")
            for half in ("high", "low")
        ),
        *(
            F.expr(f"collect_set(IF(held, NULL, {half})) AS sought_{half}")
            for half in ("high", "low")
        ),
    )
    missing_sql = "array_except(sought_high, held_high)"
    is_ambiguous = f"size(held_high) < holders OR size(array_except(sought_low, held_low)) <> size({missing_sql})"
    candidates_sql = (
        f"IF({is_ambiguous}, array_union(held_high, sought_high), {missing_sql})"
    )
    return buckets.selectExpr(
        f"int(bundle div {num_buckets}) AS home", f"explode({candidates_sql}) AS high"
    )


def _per_key(sightings: Sequence[DataFrame]) -> DataFrame:
    grouped = union_all(sightings).groupBy(*_FINGERPRINT_COLUMNS)
    return grouped.agg(
        F.expr("sum(holders) AS holders"), F.expr("bit_or(asks) AS asks")
    )


def _build_key_occurrences(
    warehouse: Warehouse,
    tests: Sequence[KeyTest],
    tests_by_lookup: Mapping[tuple, Sequence[int]],
    since: datetime | None,
) -> tuple[list[DataFrame], list[DataFrame]]:
    """Return new and existing key occurrences, with a lookup row flag (``holders``) and a test bitmask (``asks``)."""
    exprs_by_table = defaultdict(list)
    existing_keys = []
    for lookup_id, (lookup, test_ids) in enumerate(tests_by_lookup.items()):
        masks_by_key = defaultdict(list, {lookup: []})
        for bit, test_id in enumerate(test_ids):
            test = tests[test_id]
            masks_by_key[test.table, test.columns].append(
                f"IF({test.applies}, {1 << bit}L, 0L)"
            )
        for (table, columns), test_masks in masks_by_key.items():
            exprs_by_table[table].append(
                _key_occurrence_sql(
                    lookup_id, columns, (table, columns) == lookup, test_masks
                )
            )
        table, columns = lookup
        if (
            since
            and _has_load_timestamp(table)
            and any(table in model.parents.values() for model in MODELS.values())
        ):
            existing_rows = warehouse.read(table).filter(
                f"load_ts < {moment_sql(since)}"
            )
            existing_keys.append(
                _stack_key_occurrences(
                    existing_rows, [_key_occurrence_sql(lookup_id, columns, True, [])]
                )
            )
    new_keys = [
        _stack_key_occurrences(
            filter_at_or_after(
                warehouse.read(table),
                "load_ts",
                since if _has_load_timestamp(table) else None,
            ),
            exprs,
        )
        for table, exprs in exprs_by_table.items()
    ]
    return new_keys, existing_keys


def _has_load_timestamp(table: str) -> bool:
    """Return whether the table has a ``load_ts`` column. Tables without one are overwritten on every run."""
    return "load_ts" in MODELS[table].columns


def _key_occurrence_sql(
    lookup_id: int, columns: Sequence[str], is_lookup: bool, test_masks: Sequence[str]
) -> str:
    """Build SQL for one key occurrence. Keys containing nulls get ``holders = 0``, so failing keys never total 1."""
    key = ", ".join(columns)
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in columns)
    return f"{lookup_id}, xxhash64(1, {key}), xxhash64(2, {key}), int({is_lookup} AND {not_null_sql}), {' | '.join(['0L', *test_masks])}"


def _stack_key_occurrences(df: DataFrame, sightings: Sequence[str]) -> DataFrame:
    return df.selectExpr(
        f"stack({len(sightings)}, {', '.join(sightings)}) AS (home, high, low, holders, asks)"
    )

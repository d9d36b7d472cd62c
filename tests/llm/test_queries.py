"""Tests that corpus queries with a reference SQL statement return the same results as that statement."""

from __future__ import annotations

import pytest

from histore.llm import queries
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "query", [queries.substring_dedup, queries.near_duplicates, queries.nearest_vectors]
)
def test_query_matches_reference_sql(spark, sample_archive, query):
    assert_matches_sql(query(spark, sample_archive), query.__name__, sample_archive)

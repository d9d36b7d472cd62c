"""Check that every job and report with a reference SQL statement matches its results exactly."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import histore
from histore.statements import has_statement
from tests.compare import assert_matches_sql


def _discover_queries_with_sql():
    for module in pkgutil.walk_packages(histore.__path__, "histore."):
        for name, function in inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        ):
            if has_statement(name) and list(inspect.signature(function).parameters)[
                :2
            ] == ["spark", "source_dir"]:
                yield name, function


QUERIES = dict(_discover_queries_with_sql())
# These queries return no rows for the messy archive.
SCENARIO_QUERIES = ("stale_customer_keys", "dq_ambiguous_hashes")
# Together, these queries read every source table and build every stored table.
SAMPLE_DATA_QUERIES = (
    "incremental_load",
    "seed_master_load",
    "contact_as_of_bitemporal",
)


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Submit all selected comparisons to a thread pool, since one query on data this small leaves most cores idle."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]

    def compare_with_sql(name, archive):
        assert_matches_sql(QUERIES[name](spark.newSession(), archive), name, archive)

    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["archive"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["archive"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


def test_discovers_queries_in_every_package():
    assert {"fct_sales", "revenue_rollup", "stream_contact_history"} <= QUERIES.keys()

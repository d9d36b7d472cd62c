"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from histore.session import build_session
from tests.archives import make_messy_tables, make_scenario_tables, write_archive

pytest.register_assert_rewrite("tests.compare")

# On data this small, the JVM's optimising compiler costs more time than it saves.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -Xms2g"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with daylight saving, to expose time zone dependencies."""
    session = build_session(
        "local[*]",
        {
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark settings for the duration of the test."""
    original_conf = {}

    def override_conf(overrides):
        for name, value in overrides.items():
            original_conf.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_partitions(settings):
    """Disable partition coalescing so small data stays spread over all shuffle partitions, as large data would."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_archive(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def messy_archive(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("messy"), **make_messy_tables(seed=1))


@pytest.fixture(scope="session")
def story(tmp_path_factory):
    return write_archive(tmp_path_factory.mktemp("story"), **make_scenario_tables())

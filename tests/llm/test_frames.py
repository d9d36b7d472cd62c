"""Tests that writing intermediate tables restores the session config and cleans up the shared directory."""

from __future__ import annotations

from contextlib import ExitStack

import pytest

from histore.llm.frames import releasing_shuffles, scratch_tables
from histore.sources.files import FileSystem

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.mark.parametrize("own", ["false", "true"])
def test_last_overlapping_write_restores_session_conf(spark, settings, own):
    settings({SHUFFLE_CLEANUP_CONF: own})
    with ExitStack() as first_write:
        first_write.enter_context(releasing_shuffles(spark))
        with releasing_shuffles(spark):
            first_write.close()
            assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == own


def test_scratch_tables_are_deleted_on_failure(spark):
    with pytest.raises(RuntimeError, match="stopped"), scratch_tables(
        spark, "failing"
    ) as materialize:
        files = materialize(spark.range(10)).inputFiles()
        raise RuntimeError("stopped")
    assert files and not any(FileSystem(spark, file).exists(file) for file in files)

"""Tests for scratch directory resolution and concurrent job execution."""

from types import SimpleNamespace

import pytest

from tickflow.errors import ConfigurationError
from tickflow.session import (
    SCRATCH_DIR_SETTING,
    run_concurrently,
    materialize,
    new_scratch_path,
)


def make_session_without_shared_dir(master: str):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(conf={}, sparkContext=context)


def test_materialize_writes_to_shared_scratch_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(SCRATCH_DIR_SETTING) in file for file in files)


def test_cluster_session_requires_shared_scratch_dir():
    with pytest.raises(ConfigurationError, match=SCRATCH_DIR_SETTING):
        new_scratch_path(make_session_without_shared_dir("yarn"), "anything")


def test_local_session_creates_unique_paths_in_one_scratch_dir():
    session = make_session_without_shared_dir("local[2]")
    first_path, second_path = (new_scratch_path(session, "anything") for _ in range(2))
    assert (
        first_path != second_path
        and first_path.rpartition("/")[0] == second_path.rpartition("/")[0]
    )


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]

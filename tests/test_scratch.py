"""Tests for scratch directory resolution and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from broadsheet.errors import ConfigurationError
from broadsheet.scratch import CHECKPOINT_SETTING, scratch_path, get_scratch_dir
from broadsheet.session import run_concurrently


def make_stub_session(master, conf):
    """Create a minimal SparkSession stub that records the checkpoint directory."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1] if checkpoint_dirs else None,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {CHECKPOINT_SETTING: "hdfs:///shared"})
    assert (
        get_scratch_dir(session)
        == session.sparkContext.getCheckpointDir()
        == "hdfs:///shared"
    )


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(ConfigurationError, match=CHECKPOINT_SETTING):
        get_scratch_dir(make_stub_session("yarn", {}))


def test_local_session_creates_and_reuses_scratch_dir():
    session = make_stub_session("local[2]", {})
    scratch_dir = get_scratch_dir(session)
    assert (
        get_scratch_dir(session)
        == scratch_dir
        == session.sparkContext.getCheckpointDir()
    )


def test_scratch_paths_are_unique_and_under_scratch_dir(spark):
    paths = {scratch_path(spark, "labels") for _ in range(2)}
    assert len(paths) == 2
    assert all(path.startswith(get_scratch_dir(spark)) for path in paths)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(3).count, spark.range(1).count]) == [
        3,
        1,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(3).count, lambda: 1 / 0])

"""Tests that intermediate results use the shared checkpoint directory, never a cluster node's local disk."""

import tempfile
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from skyledger.workspace import (
    CHECKPOINT_DIR_KEY,
    measured_snapshot,
    new_scratch_path,
    get_checkpoint_dir,
)


def create_session_without_workspace(master, conf):
    session = Mock(conf=conf)
    spark_context = session.sparkContext
    spark_context.master = master
    spark_context.getCheckpointDir.return_value = None
    return session


def test_snapshots_and_scratch_paths_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY)
    checkpoints_before = set(Path(checkpoint_dir).glob("*/rdd-*"))
    snapshot_df, metrics = measured_snapshot(spark.range(5), total=F.sum("id"))
    assert (snapshot_df.count(), metrics) == (5, {"total": 10})
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - checkpoints_before
    assert new_scratch_path(spark, "x").startswith(checkpoint_dir)
    assert new_scratch_path(spark, "x") != new_scratch_path(spark, "x")


def test_uses_checkpoint_dir_configured_after_startup():
    session = create_session_without_workspace(
        "yarn", {CHECKPOINT_DIR_KEY: "hdfs:///shared"}
    )
    assert get_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_only_local_session_falls_back_to_temp_dir(monkeypatch, tmp_path):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(create_session_without_workspace("yarn", {}))

    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    local_session = create_session_without_workspace("local[2]", {})
    get_checkpoint_dir(local_session)
    [created_dir] = tmp_path.iterdir()
    local_session.sparkContext.setCheckpointDir.assert_called_once_with(
        str(created_dir)
    )

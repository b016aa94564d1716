"""Tests for scratch directories, checkpointing and concurrent actions."""

import threading
from unittest.mock import Mock

import pytest

from plumbline.session import checkpoint, run_in_parallel, scratch_folder, shared_folder
from tests.compare import collect_rows


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    session.conf.get.return_value = checkpoint_dir
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///scratch")
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session(None))


def test_scratch_folders_are_unique_and_under_checkpoint_dir(spark):
    first = scratch_folder(spark, "x")
    second = scratch_folder(spark, "x")
    assert first != second and first.startswith(spark.sparkContext.getCheckpointDir())


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    source_path = tmp_path / "numbers.txt"
    source_path.write_text("1\n")
    checkpointed_df = checkpoint(spark.read.text(str(source_path)))
    source_path.write_text("2\n")
    assert collect_rows(checkpointed_df) == [("1",)]


def test_actions_run_concurrently_and_finish_before_error_is_raised(spark):
    barrier = threading.Barrier(2, timeout=60)
    results = []

    def fail():
        barrier.wait()
        raise ValueError("broken")

    def succeed():
        barrier.wait()
        results.append(spark.range(3).count())

    with pytest.raises(ValueError, match="broken"):
        run_in_parallel(spark, {"fail": fail, "succeed": succeed})
    assert results == [3]

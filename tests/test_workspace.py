"""Tests for checkpoint and table locations, and for overwrite protection."""

from unittest.mock import Mock

import pytest

from orderlens.errors import OrderLensError
from orderlens.sources.tables import ResultFolder
from orderlens.sources.workspace import new_run_folder, get_checkpoint_folder


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_run_folders_use_configured_checkpoint_dir():
    session = mock_cluster_session("hdfs:///shared/")
    first_folder = new_run_folder(session, "job")
    second_folder = new_run_folder(session, "job")
    assert (
        first_folder.startswith("hdfs:///shared/orderlens-job-")
        and first_folder != second_folder
    )
    session.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(OrderLensError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(mock_cluster_session(None))


def test_write_overwrites_previous_result_but_not_unrelated_files(spark, tmp_path):
    result_folder = ResultFolder(spark, str(tmp_path))
    result_folder.write("numbers", spark.range(5))
    assert result_folder.write("numbers", spark.range(2)).count() == 2
    (tmp_path / "numbers" / "notes.txt").write_text("someone's notes")
    with pytest.raises(OrderLensError, match="not replaced"):
        result_folder.write("numbers", spark.range(1))
    assert (tmp_path / "numbers" / "notes.txt").exists()

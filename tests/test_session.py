"""Tests for choosing the working directory for intermediate results."""

from unittest.mock import Mock

import pytest

from degreewatch.session import new_work_dir


def session(master, conf):
    spark = Mock()
    spark.conf.get = conf.get
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    spark = session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    first = new_work_dir(spark, "job")
    second = new_work_dir(spark, "job")
    assert first.startswith("hdfs:///shared/job-")
    assert first != second
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(session(master, {}), "job")


def test_local_session_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    assert new_work_dir(session("local[8]", {}), "job").startswith(str(tmp_path))

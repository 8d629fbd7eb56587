"""Intermediate data is written to shared storage accessible to all executors."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from patronlens.workspace import CHECKPOINT_DIR_SETTING, materialize, new_folder
from tests.helpers import list_files_recursive


@pytest.fixture
def cluster():
    """Return a mock YARN SparkSession with an empty config and no checkpoint directory."""
    session = Mock(conf={})
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_intermediate_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING)
    existing_files = list_files_recursive(checkpoint_dir)
    df = materialize(spark.range(3))
    assert list_files_recursive(checkpoint_dir) - existing_files and df.count() == 3
    assert new_folder(spark, "scratch").startswith(f"{checkpoint_dir}/")


def test_cluster_does_not_fall_back_to_local_dir(cluster):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_SETTING):
        new_folder(cluster, "scratch")

    cluster.conf[CHECKPOINT_DIR_SETTING] = "hdfs:///shared"
    assert new_folder(cluster, "scratch").startswith("hdfs:///shared/scratch_")
    cluster.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")

"""Test that intermediate results are written to storage shared by all executors."""

from unittest.mock import Mock

import pytest

from orderflow.session import (
    CHECKPOINT_SETTING,
    materialize,
    create_scratch_folder,
    get_shared_folder,
)


def mock_cluster_session(conf):
    context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    return Mock(sparkContext=context, conf=conf)


def test_checkpoints_and_scratch_folders_use_shared_folder(spark):
    checkpointed_rdd = (
        materialize(spark.range(3))._jdf.queryExecution().analyzed().rdd()
    )
    assert get_shared_folder(spark) in checkpointed_rdd.getCheckpointFile().get()
    assert create_scratch_folder(spark).startswith(get_shared_folder(spark))


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///scratch"})
    assert get_shared_folder(session) == "hdfs:///scratch"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///scratch")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_cluster_session({}))

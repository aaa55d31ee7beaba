"""Tests for the shared work folder, checkpointing and concurrent Spark actions."""

from threading import Barrier
from unittest.mock import Mock

import pytest

from tillhouse.session import (
    run_concurrently,
    materialize,
    materialize_pass,
    new_work_folder,
    get_shared_folder,
)


def mock_cluster_session(checkpoint_dir):
    """Return a mock SparkSession on YARN, since the tests cannot start a real cluster."""
    spark = Mock()
    spark.sparkContext.master = "yarn"
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf = {"spark.checkpoint.dir": checkpoint_dir}
    return spark


def test_work_folders_are_unique_and_under_configured_checkpoint_dir():
    spark = mock_cluster_session("hdfs:///shared/")
    first_path = new_work_folder(spark, "job")
    second_path = new_work_folder(spark, "job")
    assert first_path.startswith("hdfs:///shared/tillhouse/job-")
    assert first_path != second_path
    spark.sparkContext.setCheckpointDir.assert_called_with("hdfs:///shared")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_cluster_session(None))


def test_materialize_uses_reliable_checkpoint(spark):
    assert b"ReliableCheckpointRDD" in materialize(spark.range(3)).rdd.toDebugString()


def test_size_estimates_stay_bounded_across_iterations(spark):
    df = spark.range(3)
    for iteration in range(1, 12):
        df = materialize_pass(df.join(df.select("id"), "id"), iteration)
    assert df.count() == 3
    assert df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10**30


def test_actions_run_concurrently_and_all_finish_before_error_is_raised(spark):
    start_barrier = Barrier(3, timeout=30)
    results = []

    def divide(divisor):
        start_barrier.wait()
        results.append(6 // divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, divide, [0, 2, 3])
    assert sorted(results) == [2, 3]

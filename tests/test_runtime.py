import threading
from pathlib import Path
from unittest.mock import Mock

import pytest

from playmill import runtime


def make_session(master, checkpoint_dir):
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    runtime.pin(spark.range(3))
    assert len(set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints) == 1
    assert Path(runtime.new_run_dir(spark, "job")).is_relative_to(checkpoint_dir)


def test_cluster_uses_configured_checkpoint_dir():
    assert (
        runtime.get_shared_dir(make_session("yarn", "hdfs:///shared/"))
        == "hdfs:///shared"
    )


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_session(master, None))


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def action():
        barrier.wait()
        return sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        assert runtime.run_concurrently(spark, action, action) == ["nightly", "nightly"]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_concurrent_actions_have_isolated_job_properties(spark):
    sc = spark.sparkContext
    barrier = threading.Barrier(2, timeout=30)

    def run_with_description(description):
        sc.setJobDescription(description)
        barrier.wait()
        return sc.getLocalProperty("spark.job.description")

    actions = (
        lambda: run_with_description("first"),
        lambda: run_with_description("second"),
    )
    assert runtime.run_concurrently(spark, *actions) == ["first", "second"]


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda: 1, lambda: 1 / 0)

from types import SimpleNamespace

import pytest

from tabcycle import runtime
from tabcycle.errors import SizeLimitError
from tests.support import get_physical_plan, rows


def make_fake_session(master, checkpoint_dir):
    """Return a fake SparkSession and a list that records the directories passed to setCheckpointDir."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
    )
    return (
        SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        ),
        recorded_dirs,
    )


def test_cluster_uses_configured_checkpoint_dir():
    session, recorded_dirs = make_fake_session("yarn", "hdfs:///shared/")
    assert runtime.new_scratch_path(session, "job").startswith(
        "hdfs:///shared/tabcycle/job-"
    )
    assert recorded_dirs == ["hdfs:///shared/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(make_fake_session(master, None)[0])


def test_local_session_gets_default_checkpoint_dir():
    session, recorded_dirs = make_fake_session("local[2]", None)
    assert [runtime.get_shared_dir(session)] == recorded_dirs


@pytest.mark.parametrize("limit, broadcast", [(10_000, True), (10, False)])
def test_broadcasts_lookup_only_within_size_limit(
    spark, monkeypatch, no_automatic_broadcast, limit, broadcast
):
    monkeypatch.setattr(runtime, "BROADCAST_BYTES", limit)
    joined_df = spark.range(100).join(runtime.broadcast_if_small(spark.range(5)), "id")
    assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == broadcast
    assert rows(joined_df) == [(i,) for i in range(5)]


def test_collect_over_limit_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "ids")) == 3
    with pytest.raises(SizeLimitError, match="more than 2 ids"):
        runtime.collect_bounded(spark.range(3), 2, "ids")


def test_map_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.map_concurrently(lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        runtime.map_concurrently(lambda n: 1 / n, [1, 0, *range(1, 50)])

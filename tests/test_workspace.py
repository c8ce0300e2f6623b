from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ratewood import workspace
from ratewood.operators import joins
from ratewood.sources import files
from tests.support import assert_same_rows, get_physical_plan


def make_fake_cluster_session(conf):
    """Return a mock YARN session whose checkpoint directory has not been set yet."""
    session = mock.Mock(conf=conf)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    workspace.get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(make_fake_cluster_session({}))


def test_stage_writes_to_shared_dir(spark):
    staged_df = workspace.stage(spark.range(5))
    shared_dir = workspace.get_shared_dir(spark).removeprefix("file:")
    assert all(shared_dir in path for path in staged_df.inputFiles())
    assert_same_rows(staged_df, spark.range(5))


def test_staging_context_deletes_tables_on_error(spark):
    with pytest.raises(KeyError), workspace.staging(spark) as stage:
        path = stage(spark.range(5)).inputFiles()[0]
        assert files.is_file(spark, path)
        raise KeyError
    assert not files.is_file(spark, path)


def test_cached_context_unpersists_on_error(spark):
    df = spark.range(17)
    with pytest.raises(KeyError), workspace.cached(df):
        assert df.storageLevel.useMemory
        raise KeyError
    assert not df.storageLevel.useMemory


@pytest.mark.parametrize(
    ("length", "join"), [(1, "BroadcastHashJoin"), (500, "SortMergeJoin")]
)
def test_broadcast_depends_on_byte_size_not_row_count(spark, monkeypatch, length, join):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    df = spark.range(10).selectExpr("id", f"repeat('x', {length}) AS text")
    assert join in get_physical_plan(
        spark.range(100).join(joins.broadcast_if_small(df), "id")
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_non_broadcast_lookup_spreads_hot_key_across_partitions(
    spark, monkeypatch, hot_key
):
    df = spark.range(30_000).selectExpr(
        "id", f"if(id % 3 = 0, {hot_key}, id % 500) AS key"
    )
    lookup_df = spark.range(400).selectExpr("nullif(int(id), 0) AS key", "-id AS value")
    expected = joins.look_up(df, lookup_df, ["key"]).collect()
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 500)
    shuffle_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "24",
    }
    with workspace.session_settings(spark, shuffle_conf):
        actual = (
            joins.look_up(df, lookup_df, ["key"])
            .select("*", F.spark_partition_id())
            .collect()
        )
    assert sorted(row[:3] for row in actual) == sorted(expected)
    assert max(Counter(row[3] for row in actual).values()) < 30_000 / 8

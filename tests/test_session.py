from unittest.mock import Mock

import pytest

from stallbook.session import (
    checkpoint,
    scratch_folder,
    settings,
    shared_folder,
    start_session,
    run_concurrently,
)
from stallbook.sources.catalog import default_location


def make_stub_session(master, conf_value=None):
    """Return a mock SparkSession, since one JVM cannot host a second cluster configuration."""
    spark = Mock()
    spark.conf.get.return_value = conf_value
    sc = spark.sparkContext
    sc.master = master
    sc.getCheckpointDir.return_value = None
    sc.setCheckpointDir.side_effect = lambda path: sc.configure_mock(
        **{"getCheckpointDir.return_value": f"{path}/1234"}
    )
    return spark


def test_configured_settings_override_defaults(spark):
    key = "spark.sql.adaptive.forceOptimizeSkewedJoin"
    assert spark.conf.get(key) == "true"
    with settings(spark, {key: "false"}):
        assert start_session().conf.get(key) == "false"


def test_overlapping_settings_contexts_can_exit_out_of_order(spark):
    key = "stallbook.test.setting"
    first, second = (settings(spark, {key: value}) for value in ("first", "second"))
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert spark.conf.get(key, None) == "second"
    assert spark.conf.get(key, None) is None


def test_scratch_folder_uses_configured_directory():
    spark = make_stub_session("yarn", "hdfs:///scratch/")
    assert scratch_folder(spark, "job").startswith("hdfs:///scratch/stallbook-")
    assert scratch_folder(spark, "job") != scratch_folder(spark, "job")


def test_cluster_requires_checkpoint_directory():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn"))


def test_local_mode_reuses_one_temp_directory():
    spark = make_stub_session("local[2]")
    assert shared_folder(spark) == shared_folder(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once()


def test_checkpoint_materializes_nondeterministic_rows(spark):
    df = checkpoint(
        spark.range(50).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert sorted(df.collect()) == sorted(df.collect())


def test_run_concurrently_preserves_result_order_and_job_group(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "nightly")
    try:
        steps = [lambda: sc.getLocalProperty("spark.jobGroup.id"), spark.range(3).count]
        assert run_concurrently(spark, steps) == ["nightly", 3]
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)


def test_cluster_rejects_local_warehouse_directory():
    with pytest.raises(RuntimeError, match="spark.sql.warehouse.dir"):
        default_location(
            make_stub_session("yarn", "file:/home/me/spark-warehouse"), "shop"
        )
    assert (
        default_location(make_stub_session("yarn", "hdfs:///tables/"), "shop")
        == "hdfs:///tables/shop"
    )

"""Check that intermediate tables are written only to the cluster's shared checkpoint directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from slipgauge.errors import ConfigurationError
from slipgauge.runtime.files import ManagedFolder
from slipgauge.runtime.session import map_concurrently
from slipgauge.runtime.workspace import (
    materialize,
    release_materialized,
    ensure_checkpoint_dir,
    supersede,
)
from tests.support.folders import list_scratch_folders


def session_without_checkpoints(master, configured_dir=None):
    session = Mock()
    session.conf.get.return_value = configured_dir
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


@pytest.mark.parametrize(
    "master", ["yarn", "spark://cluster.example:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(session_without_checkpoints(master))


def test_configured_checkpoint_dir_is_set_on_spark_context():
    session = session_without_checkpoints("yarn", "hdfs:///shared")
    assert ensure_checkpoint_dir(session) == "hdfs:///shared"
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_local_mode_falls_back_to_temp_checkpoint_dir():
    session = session_without_checkpoints("local[4]")
    ensure_checkpoint_dir(session)
    assert Path(*session.sparkContext.setCheckpointDir.call_args.args).is_dir()


def test_managed_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        ManagedFolder(spark, str(tmp_path))


def test_supersede_keeps_only_latest_materialized_table(spark):
    initial_folders = list_scratch_folders(spark)
    state_df = materialize(spark.range(1))
    for _ in range(3):
        state_df = supersede(state_df, state_df.selectExpr("id + 1 AS id"))
    assert (
        state_df.first().id,
        len(list_scratch_folders(spark) - initial_folders),
    ) == (3, 1)


def test_release_materialized_ignores_external_and_derived_dataframes(spark, tmp_path):
    spark.range(3).write.parquet(path := str(tmp_path / "given"))
    external_df = spark.read.parquet(path)
    materialized_df = materialize(spark.range(2))
    release_materialized(external_df, materialized_df.filter("id > 0"))
    assert (external_df.count(), materialized_df.count()) == (3, 2)


def test_map_concurrently_preserves_order_and_propagates_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "test")
    results = map_concurrently(
        spark, lambda i: (i, sc.getLocalProperty("owner")), range(10)
    )
    assert results == [(i, "test") for i in range(10)]

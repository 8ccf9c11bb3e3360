"""Tests that scratch storage uses the directory configured on the session."""

from unittest.mock import Mock

import pytest

from cupel import storage
from tests.support import assert_same_rows


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path, second_path = (
        storage.new_scratch_path(spark, "label") for _ in range(2)
    )
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert (
        first_path != second_path
        and first_path.startswith(checkpoint_dir)
        and not storage.exists(spark, first_path)
    )


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = Mock(
        conf={}, sparkContext=Mock(master="yarn", getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.new_scratch_path(cluster_session, "label")
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert storage.new_scratch_path(cluster_session, "label").startswith(
        "hdfs:///shared/"
    )


def test_materialized_rows_are_read_from_files(spark):
    materialized = storage.materialize(spark.range(5))
    assert materialized.inputFiles()
    assert_same_rows(materialized, spark.range(5))


def test_metadata_file_round_trip(spark, tmp_path):
    path = f"{tmp_path}/deep/note"
    assert storage.read_metadata_file(spark, path) is None
    storage.write_note(spark, path, "crème")
    assert storage.read_metadata_file(spark, path) == "crème"

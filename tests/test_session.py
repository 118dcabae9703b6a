"""Tests for scratch and checkpoint locations and for concurrent Spark actions."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest

from starhouse.session import (
    CHECKPOINT_DIR_KEY,
    materialize,
    new_scratch_path,
    get_shared_dir,
    run_concurrently,
)


def make_session_without_checkpoint_dir(master):
    sc = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=sc)


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "a")
    second_path = new_scratch_path(spark, "a")
    assert first_path != second_path
    assert first_path.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_KEY))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(make_session_without_checkpoint_dir(master))


def test_local_mode_falls_back_to_temp_dir():
    assert Path(
        get_shared_dir(make_session_without_checkpoint_dir("local[2]"))
    ).is_dir()


def test_concurrent_actions_inherit_local_properties_and_propagate_errors(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "nightly")
    results = run_concurrently(spark, {"seen": lambda: sc.getLocalProperty("owner")})
    assert results == {"seen": "nightly"}
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, {"good": lambda: 1, "bad": lambda: 1 / 0})

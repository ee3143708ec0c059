"""The session's shared checkpoint folder is the one the cluster names."""

from __future__ import annotations

import os

import pytest

from shoplens.session import ensure_checkpoint_dir, require_local, scratch_dir


def test_checkpoint_folder_comes_from_the_session(spark):
    configured = spark.conf.get("spark.checkpoint.dir")
    assert ensure_checkpoint_dir(spark) == configured
    assert scratch_dir(spark, "x") == os.path.join(configured, "x")
    assert spark.sparkContext.getCheckpointDir() is not None


def test_cluster_needs_a_shared_folder():
    require_local("local[4]")
    for master in ("yarn", "spark://host:7077", "k8s://https://host", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            require_local(master)

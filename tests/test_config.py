"""Where jobs write: the shared checkpoint folder, else the warehouse folder; one fresh folder per run."""

from __future__ import annotations

import pytest

from basketry.config import run_dir, shared_root


def test_outputs_go_under_the_shared_folder(spark):
    root = shared_root(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    assert root == configured.rstrip("/")
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(f"{root}/basketry/job/")


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def getCheckpointDir(self):
        return None


class _Session:
    """A stand-in session with no checkpoint folder configured."""

    conf = _Conf({"spark.sql.warehouse.dir": "hdfs:///warehouse/"})
    sparkContext = _Context()


def test_warehouse_folder_when_no_checkpoint_folder_is_set():
    assert shared_root(_Session()) == "hdfs:///warehouse"


class _Cluster(_Session):
    conf = _Conf({"spark.sql.warehouse.dir": "file:/srv/warehouse", "spark.master": "yarn"})


class _OneMachine(_Session):
    conf = _Conf({"spark.sql.warehouse.dir": "file:/srv/warehouse", "spark.master": "local[4]"})


def test_local_warehouse_is_refused_on_a_cluster():
    assert shared_root(_OneMachine()) == "file:/srv/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_Cluster())

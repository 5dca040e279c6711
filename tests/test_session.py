"""Where results go when no folder is named."""

import os
from types import SimpleNamespace

import pytest

from pulselake.session import output_root


def _session(master, checkpoints=None, **conf):
    settings = {"spark.sql.warehouse.dir": f"file:{os.getcwd()}/spark-warehouse"} | conf
    jvm = SimpleNamespace(System=SimpleNamespace(getProperty={"user.dir": os.getcwd()}.get))
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: checkpoints, _jvm=jvm)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, *default: settings.get(key, *default)))


@pytest.mark.parametrize("master", ["yarn", "k8s://https://host:443", "spark://host:7077", "local-cluster[2,1,1024]"])
def test_a_cluster_needs_a_shared_folder(master):
    with pytest.warns(UserWarning, match="shared storage"):
        assert output_root(_session(master)) == f"file:{os.getcwd()}/spark-warehouse"
    assert output_root(_session(master, **{"spark.sql.warehouse.dir": "file:/shared/warehouse/"})) == "file:/shared/warehouse"
    assert output_root(_session(master, **{"spark.pulselake.output.dir": "s3a://lake/out"})) == "s3a://lake/out"


def test_a_cluster_stores_results_beside_its_checkpoints_rather_than_in_the_default_warehouse(tmp_path, monkeypatch):
    named, own = {"spark.checkpoint.dir": "hdfs://lake/checkpoints/"}, f"file:{os.getcwd()}/spark-warehouse/_checkpoints/1f0c"
    by_setting, by_call = _session("yarn", **named), _session("yarn", "hdfs://lake/checkpoints/1f0c")
    fallback, elsewhere = _session("yarn", own), _session("yarn", **named, **{"spark.sql.warehouse.dir": "s3a://lake/tables"})
    monkeypatch.chdir(tmp_path)  # the default warehouse stays where the session began
    with pytest.warns(UserWarning, match="shared storage"):
        assert output_root(by_setting) == output_root(by_call) == "hdfs://lake/checkpoints/pulselake"
        assert output_root(fallback) == own.removesuffix("/_checkpoints/1f0c")
    assert output_root(elsewhere) == "s3a://lake/tables"


def test_one_machine_may_use_the_default_folder():
    assert output_root(_session("local[8]")).endswith("spark-warehouse")

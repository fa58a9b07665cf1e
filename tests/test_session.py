"""The shared checkpoint folder is read from the session, never invented on a cluster."""

from __future__ import annotations

import pytest

from orderlake.session import checkpoint_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, current=None):
        self.master = master
        self._conf = _Conf(conf)
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, path):
        self.current = path


class _Session:
    def __init__(self, sc):
        self.sparkContext = sc


def test_existing_checkpoint_dir_is_used():
    sc = _Context("spark://cluster:7077", {}, current="hdfs://shared/ckpt")
    assert checkpoint_root(_Session(sc)) == "hdfs://shared/ckpt"


def test_configured_checkpoint_dir_is_applied():
    sc = _Context("yarn", {"spark.checkpoint.dir": "hdfs://shared/ckpt"})
    assert checkpoint_root(_Session(sc)) == "hdfs://shared/ckpt"


def test_cluster_without_setting_refuses():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session(_Context("yarn", {})))


def test_local_mode_gets_a_private_folder():
    sc = _Context("local[2]", {})
    path = checkpoint_root(_Session(sc))
    assert path and sc.current == path

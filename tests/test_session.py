"""The shared working folder."""

import pytest

from chatlens.session import new_work_dir, shared_dir


class FakeContext:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"{path}/run-id"


class FakeConf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class FakeSession:
    def __init__(self, master, conf=None, current=None):
        self.sparkContext = FakeContext(master, current)
        self.conf = FakeConf(conf or {})


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(FakeSession("yarn"))


def test_configured_checkpoint_dir_is_used():
    session = FakeSession("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ckpt"})
    assert shared_dir(session) == "hdfs:///shared/ckpt/run-id"
    assert new_work_dir(session, "job").startswith("hdfs:///shared/ckpt/run-id/job-")


def test_existing_checkpoint_dir_wins():
    session = FakeSession("k8s://x", current="s3a://bucket/ckpt/abc")
    assert shared_dir(session) == "s3a://bucket/ckpt/abc"


def test_local_session_gets_a_temporary_folder():
    session = FakeSession("local[2]")
    assert shared_dir(session).endswith("/run-id")

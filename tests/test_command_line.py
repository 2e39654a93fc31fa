"""The command line and the shared work folder."""

from __future__ import annotations

from tabulon.__main__ import main
from tabulon.plans.catalog import ALL_REPORTS
from tabulon.session import work_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split("\t")[0] for line in lines] == sorted(ALL_REPORTS)
    assert all(line.split("\t")[1] for line in lines)


def test_work_dir_comes_from_the_session(spark):
    folder = work_dir(spark)
    configured = spark.conf.get("spark.checkpoint.dir", None)
    assert folder == (configured.rstrip("/") if configured else spark.sparkContext.getCheckpointDir().rstrip("/"))


class _Conf:
    def get(self, key, default=None):
        return default


class _Context:
    master = "yarn"

    def getCheckpointDir(self):
        return None


class _ClusterSession:
    conf = _Conf()
    sparkContext = _Context()


def test_work_dir_refuses_a_cluster_without_a_shared_folder():
    import pytest
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_dir(_ClusterSession())

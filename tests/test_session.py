"""Where jobs keep stage tables and checkpoints."""

from __future__ import annotations

import threading
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from corpusmill import session



def test_missing_setting_is_an_error_outside_local_mode(spark, monkeypatch):
    monkeypatch.setattr(session, "_configured_root", lambda s: None)
    assert session.scratch_dir(spark, "x").startswith("file:/")
    monkeypatch.setattr(session, "_is_local", lambda s: False)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.scratch_dir(spark, "x")


@pytest.mark.parametrize("prefix", ["file:", "file://", ""])
def test_paths_go_through_the_file_system_layer(spark, tmp_path, prefix, monkeypatch):
    monkeypatch.setattr(session, "_configured_root", lambda s: f"{prefix}{tmp_path}/shared")
    path = session.scratch_dir(spark, "job")
    assert path.startswith("file:/") and f"{tmp_path}/shared/job/" in path
    assert session.stage_table(spark.range(3), "job").count() == 3


def test_local_cluster_is_not_local():
    class Fake:
        class sparkContext:
            master = "local-cluster[3,2,1000]"
    assert not session._is_local(Fake)
    Fake.sparkContext.master = "local[8]"
    assert session._is_local(Fake)


def test_threads_ship_the_package_once(monkeypatch):
    added, together = [], threading.Barrier(3)

    class Fake:
        class sparkContext:
            applicationId = "made up for the test"

            @staticmethod
            def addPyFile(path):
                time.sleep(0.2)
                added.append(path)

    def ship(_):
        together.wait()
        session.ship_package(Fake)

    monkeypatch.setattr(session, "_SHIPPED", set())
    with ThreadPoolExecutor(3) as pool:
        list(pool.map(ship, range(3)))
    assert len(added) == 1

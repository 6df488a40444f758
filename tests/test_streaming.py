"""The live job on a small landing folder: readings archived once each, skipped
empty files, restart after a failure between the write and the commit."""

from __future__ import annotations

import os
import time
import uuid

import pytest

from sensorflow.session import run_dir
from sensorflow.streaming.job import FeatureJob, drop_stream

# Made-up drops for the test.
DROPS = {
    "a/0001.xml": '<readings><tag tagno="1"><tagdata timestamp="03/08/2026 20:01:00"><value>5</value>'
                  '<confidence>100</confidence></tagdata></tag></readings>',
    "a/0002.xml": '<tag tagno="2"><tagdata timestamp="03/08/2026 20:02:00"><value>7.5</value>'
                  '<confidence>100</confidence></tagdata><tagdata timestamp="03/08/2026 20:02:30"><value>8</value>'
                  '<confidence>0</confidence></tagdata></tag>',
    "a/0003.xml": "",
    "b/0004.xml": '<readings><tag tagno="9"><tagdata timestamp="03/08/2026 20:03:00"><value>1</value>'
                  '</tagdata></tag><tag tagno="1"><tagdata timestamp="03/08/2026 20:04:00"><value>6</value>'
                  '<confidence>100</confidence></tagdata></tag></readings>',
}
EXPECTED = [
    ("1", "P.one", "03/08/2026 20:01:00", "5", "100"),
    ("2", "P.two", "03/08/2026 20:02:00", "7.5", "100"),
    ("2", "P.two", "03/08/2026 20:02:30", "8", "0"),
    ("1", "P.one", "03/08/2026 20:04:00", "6", "100"),
]


def _land(folder: str, names) -> None:
    local = folder[len("file:"):] if folder.startswith("file:") else folder
    for i, name in enumerate(names):
        path = os.path.join(local, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write(DROPS[name])
        t = time.time() - 1000 + i
        os.utime(path, (t, t))


def _catalog(spark):
    return spark.createDataFrame([(1, "P.one"), (2, "P.two")], "tagno bigint, tagname string")


def _windows(spark):
    return spark.createDataFrame([("P.one", 240), ("P.two", 240)], "tagname string, windowsec int")


class _Stop(RuntimeError):
    pass


def test_the_files_of_a_batch_are_listed_by_a_few_tasks_per_core(spark):
    landing, root, ckpt = (run_dir(spark, n) for n in ("landing", "archive", "ckpt"))
    local = landing.removeprefix("file:")
    os.makedirs(local)
    for i in range(60):
        with open(f"{local}/{i:04d}.xml", "w", encoding="utf-8") as file:
            file.write(DROPS["a/0001.xml"])
    query = FeatureJob(_catalog(spark), _windows(spark), [], root).start(drop_stream(spark, landing), ckpt, {"availableNow": True})
    assert query.awaitTermination(120)
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for j in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(j).stageIds]
    tasks = [s.numTasks for s in stages if s is not None]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism

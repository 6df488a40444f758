"""Samples are dealt to tasks before a replay copies them."""

import pytest

from sensorflow.config import DEFAULT, STRICT
from sensorflow.plans.replay import distinct_instants, replay_means

# Readings made up for the test.
READINGS = [("A", "3/2/2026 10:00:01", str(i % 3), "100", "2026-03-02 10:01:00") for i in range(20)]


@pytest.mark.parametrize("cfg", [DEFAULT, STRICT])
def test_a_replay_deals_samples_before_it_copies_them_to_request_hours(spark, cfg):
    archive = spark.createDataFrame(
        [(*r, 2026, 3, 2, 10) for r in READINGS],
        "tagname string, timestamp1 string, value string, confidence string, processed_timestamp string, year int, month int, day int, hour int")
    windows = spark.createDataFrame([("A", 240)], "tagname string, windowsec int")
    times = spark.sql("select timestamp'2026-03-02 10:30:00' as as_of union all select timestamp'2026-03-02 11:30:00'")
    means = replay_means(archive, windows, [(1, "A")], distinct_instants(times), cfg)
    steps = means._jdf.queryExecution().executedPlan().toString().split("REPARTITION_BY_NUM")[1].splitlines()[1:]
    own = steps[: next(i for i, step in enumerate(steps) if "Scan" in step)]
    assert not [step for step in own if "Aggregate" in step or "Join" in step]
    assert [(r.avg, r.samples) for r in means.collect()] == [(1.0, 3), (1.0, 3)]

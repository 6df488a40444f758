"""Replays and grid backfills against the one-instant feature row at the same instants."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.config import DEFAULT, STRICT
from sensorflow.operators.enrich import allowlist_filter
from sensorflow.operators.windows import window_means
from sensorflow.plans.replay import snapshot_replay
from sensorflow.plans.snapshot import feature_snapshot
from sensorflow.sources.archive import lookback_partition_scan
from sensorflow.sources.catalog import monitored_list
from sensorflow.sources.tables import ARCHIVE_SCHEMA, Tables
from sensorflow.timeutil import floor_seconds
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("strict", [False, True])
def test_replay_equals_direct_snapshots(spark, strict):
    folder = f"{data_root()}/sf0.01"
    t = Tables(spark, folder)
    cfg = STRICT if strict else DEFAULT
    got = (jobs.snapshot_replay_strict if strict else jobs.snapshot_replay)(spark, folder).collect()
    expected = []
    for r in t.replay_times.collect():
        for row in feature_snapshot(t.archive, t.windows, monitored_list(t.monitored), r.as_of, cfg).collect():
            expected.append((r.replay_id, *row))
    assert_same_rows(got, expected)


def _large_then_small(spark):
    """An archive made up for the test: 1e20 leaves a five-minute window before 5 and 7 do."""
    rows = [("03/08/2026 10:00:00", "1e20"), ("03/08/2026 10:04:00", "5"), ("03/08/2026 10:04:30", "7")]
    archive = spark.createDataFrame(
        [("1", "A.x", t, v, "100", "2026-03-08 10:04:40.000", 2026, 3, 8, 10) for t, v in rows], ARCHIVE_SCHEMA)
    return archive, spark.createDataFrame([("A.x", 5)], "tagname string, windowsec int"), [(1, "A.x")]


def test_revisions_equal_strict_snapshots_and_all_data(spark):
    folder = f"{data_root()}/sf0.01"
    t = Tables(spark, folder)
    monitored = monitored_list(t.monitored)
    got = jobs.late_data_feature_revisions(spark, folder).persist()
    assert got.filter("published_samples > revised_samples").isEmpty()
    assert got.filter("published_samples = revised_samples and not published <=> revised").isEmpty()
    assert not got.filter("published_samples < revised_samples and published_samples > 0").isEmpty()
    at = dt.datetime(2026, 3, 6, 13, 20)
    values = {r.position: r for r in got.filter(F.col("as_of") == at).collect()}
    snapshot = lambda archive: {p: v for (p, _), v in zip(monitored, feature_snapshot(archive, t.windows, monitored, at, STRICT).first()[1:29]) if v is not None}
    assert {p: r.published for p, r in values.items() if r.published is not None} == pytest.approx(snapshot(t.archive))
    # With every row in the instant's own hour and there in time, the snapshot is the revised one.
    there = t.archive.withColumns({"processed_timestamp": F.lit("2026-03-06 13:00:00.000"), "year": F.lit(2026), "month": F.lit(3), "day": F.lit(6), "hour": F.lit(13)})
    assert {p: r.revised for p, r in values.items()} == pytest.approx(snapshot(there))
    got.unpersist()


def test_coverage_counts_the_samples_of_each_window(spark):
    folder = f"{data_root()}/sf0.01"
    t = Tables(spark, folder)
    monitored = monitored_list(t.monitored)
    got = jobs.tag_window_coverage(spark, folder).persist()
    assert got.count() == 28 * jobs.WEEK_MINUTES
    assert got.filter("samples_1 > samples_5 or samples_5 > samples_10 or samples_10 > samples_240").isEmpty()
    for at in (dt.datetime(2026, 3, 5, 5, 30), dt.datetime(2026, 3, 8, 19, 45)):
        every = spark.createDataFrame([(name, w) for _, name in monitored for w in (1, 5, 10, 240)], "tagname string, windowsec int")
        means = window_means(allowlist_filter(lookback_partition_scan(t.archive, at), [n for _, n in monitored]), every, F.lit(floor_seconds(at)))
        expected = {(r.tagname, r.windowsec): r.samples for r in means.collect()}
        rows = got.filter(F.col("as_of") == at).collect()
        assert len(rows) == 28 and expected
        assert {(r.tagname, w): r[f"samples_{w}"] for r in rows for w in (1, 5, 10, 240) if r[f"samples_{w}"]} == expected
    got.unpersist()

"""The typed history, the audit of drops and padded feature rows against plain counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from math import isfinite, isnan

import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.operators.reports import clean_tag_series
from sensorflow.operators.series import stuck_value_runs, time_weighted_hours
from sensorflow.sources.tables import ARCHIVE_SCHEMA
from tests.conftest import assert_same_rows, data_root, tables_folder
from tests.xml_plain import records, tag_key


def test_latest_delivery_wins(spark):
    # Made-up readings: repeats, two spellings of one number and of one second, junk.
    rows = [("3/8/2026 9:05:07", "5", "09:06"), ("03/08/2026 09:05:07.500", "5.0", "09:07"), ("3/8/2026 9:05:07", "4", "09:06"),
            ("3/8/2026 9:05:08", "7", "09:06"), ("3/8/2026 9:05:08", "NaN", "09:06"), ("3/8/2026 9:05:08", "7", "09:06"),
            ("NaT", "1", "09:06"), ("3/8/2026 9:05:09", "Bad Input", "09:06"), (None, None, "09:06")]
    frame = spark.createDataFrame([("1", "A", t, v, "100", f"2026-03-08 {p}:00.000", 2026, 3, 8, 9) for t, v, p in rows], ARCHIVE_SCHEMA)
    got = {r.sample_time.second: (str(r.value), r.last_arrival[11:16], r.versions) for r in clean_tag_series(frame).collect()}
    assert got == {7: ("5.0", "09:07", 2), 8: ("nan", "09:06", 2)}


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_every_drop_is_accounted_for(spark, name):
    folder = tables_folder(name)
    names = Counter(r.tagid for r in spark.read.parquet(f"{folder}/tag_catalog.parquet").collect())
    expected = defaultdict(lambda: [0, 0, 0, False])
    for d in spark.read.parquet(f"{folder}/xml_drops.parquet").collect():
        own = expected[d.file_path]
        for _, ok, tagno, samples in records(d.body):
            n, known = len(samples or []), names[tag_key(tagno)]
            own[:] = own[0] + n, own[1] + (0 if known else n), own[2] + n * known, own[3] or not ok
    assert_same_rows(jobs.drop_deletion_audit(spark, folder).collect(), [(f, *v, not v[3] and v[1] == 0) for f, v in expected.items()])


def test_padded_row_equals_the_snapshot(spark):
    folder = f"{data_root()}/sf0.01"
    row = jobs.pad_missing_columns(spark, folder)
    snapshot = jobs.feature_snapshot(spark, folder).select(*row.columns)
    assert row.columns == snapshot.columns and len(row.columns) == 29
    assert [f.dataType for f in row.schema] == [f.dataType for f in snapshot.schema]
    assert_same_rows(row.collect(), snapshot.collect())
    assert jobs.pad_missing_columns(spark, folder, "2020-01-01 00:00:00").filter(F.lit(True)).collect() == []


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def history(spark, request):
    """The typed history of a table folder, as a frame and as plain lists per tag."""
    frame = jobs.clean_tag_series(spark, tables_folder(request.param)).select("tagname", F.unix_seconds("sample_time").alias("s"), "sample_time", "value").persist()
    by_tag = defaultdict(list)
    for r in sorted(frame.select("tagname", "s", "value").collect(), key=lambda r: (r.tagname, r.s)):
        by_tag[r.tagname].append((r.s, r.value))
    yield frame, by_tag
    frame.unpersist()


def test_runs_are_the_same_for_any_ranges(history):
    frame, by_tag = history
    expected = []
    for tag, samples in by_tag.items():
        for value, run in groupby(samples, key=lambda sample: "nan" if isnan(sample[1]) else sample[1]):
            times = [s for s, _ in run]
            if len(times) > 1:
                expected.append((tag, times[0], times[-1], float(value), len(times)))
    assert expected
    for seconds in (60, 3600, 86400, 10**9):
        got = stuck_value_runs(frame, seconds).select("tagname", F.unix_seconds("run_start"), F.unix_seconds("run_end"), "value", "samples")
        assert_same_rows(got.collect(), expected)


def test_equal_runs_around_another_value_stay_apart(spark):
    # Made-up values; ranges of ten seconds begin and end with the same value.
    values = [5, 5, 6, 5, 5, 5, 7, 7, 5, 5, 5, float("nan"), float("nan"), 8]
    frame = spark.createDataFrame([("A", i * 3, float(v)) for i, v in enumerate(values)], "tagname string, s int, value double").withColumn("sample_time", F.timestamp_seconds("s"))
    for seconds in (3, 10, 12, 100):
        got = sorted((r.run_start.timestamp() // 3, r.samples) for r in stuck_value_runs(frame, seconds).collect())
        assert [n for _, n in got] == [2, 3, 2, 3, 2]


def test_hours_weighted_by_holding_time(history):
    frame, by_tag = history
    first, hours = 1772409600, 164
    expected = []
    for tag, samples in by_tag.items():
        samples = [(s, v) for s, v in samples if isfinite(v)]
        held = defaultdict(lambda: [0.0, 0])
        for (s, v), end in zip(samples, [s for s, _ in samples[1:]] + [first + hours * 3600]):
            s, end = max(s, first), min(end, first + hours * 3600)
            while s < end:
                until = min(end, s // 3600 * 3600 + 3600)
                held[s // 3600][0] += v * (until - s)
                held[s // 3600][1] += until - s
                s = until
        inside = Counter(s // 3600 for s, _ in samples)
        expected += [(tag, h * 3600, total / seconds, seconds, inside[h]) for h, (total, seconds) in held.items()]
    got = time_weighted_hours(frame, first, hours).select("tagname", F.unix_seconds("hour_start"), "avg", "held_seconds", "samples")
    assert_same_rows(got.collect(), expected)

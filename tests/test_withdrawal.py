"""A withdrawn delivery leaves the archive, and the feature table is as if it had never come."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.operators.features import feature_columns
from sensorflow.plans.snapshot import feature_snapshot
from sensorflow.sources.catalog import monitored_list
from sensorflow.sources.tables import Tables
from tests.conftest import assert_same_rows, data_root


def test_values_and_table_are_corrected(spark, tmp_path):
    folder = f"{data_root()}/sf0.01"
    t = Tables(spark, folder)
    monitored = monitored_list(t.monitored)
    path = f"{tmp_path}/features"
    rows = jobs.withdraw_faulty_batches(spark, folder, table_path=path).persist()
    assert rows.filter("new_samples >= old_samples or (new_samples = 0) <> (new_value is null)").isEmpty()
    left = t.archive.filter("processed_timestamp < '2026-03-08 12:00:00' or processed_timestamp >= '2026-03-08 13:10:00'")
    columns = feature_columns(monitored)
    table = spark.read.parquet(f"{path}/v=1")
    assert table.count() == table.select("datetimeval").distinct().count()
    for at in (dt.datetime(2026, 3, 8, 12, 30), dt.datetime(2026, 3, 8, 14, 0), dt.datetime(2026, 3, 8, 19, 45)):
        old, new = (feature_snapshot(archive, t.windows, monitored, at).select(*[f"`{c}`" for c in columns]).first() or [None] * len(columns) for archive in (t.archive, left))
        got = {r.position: r for r in rows.filter(F.col("as_of") == at).collect()}
        for (position, _), a, b in zip(monitored, old, new):
            if position in got:
                assert (got[position].old_value, got[position].new_value) == (pytest.approx(a), b if b is None else pytest.approx(b))
            else:
                assert a == (b if b is None else pytest.approx(b))
        published = table.filter(F.col("datetimeval") == at).select(*[f"`{c}`" for c in columns]).collect()
        assert_same_rows(published, [tuple(new)])
    rows.unpersist()

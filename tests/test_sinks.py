"""Feature-table writers: by-name appends, refusals, idempotent merges and batch writes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sensorflow import jobs
from sensorflow.session import run_dir
from sensorflow.sinks import feature_table
from tests.conftest import data_root


def _rows(spark):
    return spark.createDataFrame([(1, 2.0, None), (2, None, 3.5)], "k int, a double, b double")


def test_append_matches_columns_by_name(spark):
    path = run_dir(spark, "t")
    feature_table.create_empty(spark, path, "b double, k int, a double")
    feature_table.append_by_name(_rows(spark), path)
    back = spark.read.parquet(path).select("k", "a", "b").orderBy("k").collect()
    assert [tuple(r) for r in back] == [(1, 2.0, None), (2, None, 3.5)]


def test_append_refuses_other_columns(spark):
    path = run_dir(spark, "t")
    feature_table.create_empty(spark, path, "k int, a double, c double")
    with pytest.raises(feature_table.SchemaMismatchError):
        feature_table.append_by_name(_rows(spark), path)


def test_merge_replaces_instead_of_repeating(spark):
    path = run_dir(spark, "t")
    rows = _rows(spark).withColumnRenamed("k", "datetimeval")
    feature_table.merge_by_key(rows, path)
    changed = rows.withColumn("a", F.lit(9.0))
    out = feature_table.merge_by_key(changed, path).orderBy("datetimeval").collect()
    assert [tuple(r) for r in out] == [(1, 9.0, None), (2, 9.0, 3.5)]


def test_every_ingest_adds_its_rows_and_a_retry_none(spark, sf01):
    root = run_dir(spark, "archive")
    once = jobs.xml_ingest_archive(spark, sf01, root, batch_id=5).count()
    assert jobs.xml_ingest_archive(spark, sf01, root, batch_id=5).count() == once > 0
    assert jobs.xml_ingest_archive(spark, sf01, root).count() == 2 * once


def test_csv_keeps_outer_blanks(spark):
    path = run_dir(spark, "csv")
    names = spark.createDataFrame([("A.B ",), (" C",)], "tagname string")
    feature_table.csv_export(names, path)
    assert sorted(r.tagname for r in feature_table.read_csv_export(spark, path, names.schema).collect()) == [" C", "A.B "]


def test_jobs_with_no_rows_read_back_empty(spark):
    from sensorflow import jobs

    folder = f"{data_root()}/sf0.01"
    # Instants with no archive rows in their lookback: nothing to publish, nothing to archive.
    assert jobs.feature_snapshot(spark, folder, as_of="2030-01-01 00:00:00").count() == 0
    empty_tick = jobs.ingest_then_snapshot(spark, folder, tick="2020-01-01 00:00:00")
    assert empty_tick.count() == 0 and len(empty_tick.columns) == 35

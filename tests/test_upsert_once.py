"""The replayed rows of an upsert."""

from pyspark.sql import functions as F

from sensorflow import jobs


def test_an_upsert_replays_once(spark, monkeypatch):
    replayed = spark.sparkContext.accumulator(0)

    def value(i):
        replayed.add(1)
        return float(i)

    rows = spark.range(5).select(
        F.col("id").alias("replay_id"), F.timestamp_seconds(F.col("id") * 60).alias("datetimeval"), F.udf(value, "double")("id").alias("A"))
    monkeypatch.setattr(jobs, "_replay", lambda *_: rows)
    assert sorted(r.A for r in jobs.feature_table_upsert(spark, "").collect()) == [0.0, 1.0, 2.0, 3.0, 4.0]
    assert replayed.value == 5

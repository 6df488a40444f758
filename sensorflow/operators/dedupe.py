"""Collapsing repeated deliveries of one sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sample is identified by its raw texts; nulls compare equal, '5' and '5.0' differ.
SAMPLE_KEYS = ("tagname", "timestamp1", "value", "confidence")
# A split holds up to 128 MB of compressed rows, which take many times as much while a task groups and sorts them.
TASKS_PER_SPLIT = 16


def dealt_by_sample(rows: DataFrame) -> DataFrame:
    """``rows`` with all copies of a sample in one task.

    Most samples are delivered once, so combining copies before the shuffle would only make
    every task hold nearly all rows of its file split. The number of tasks grows with the input,
    so that what each holds does not.
    """
    return rows.repartition(TASKS_PER_SPLIT * max(1, rows.rdd.getNumPartitions()), *SAMPLE_KEYS)


def dedupe_readings(archive: DataFrame) -> DataFrame:
    """One row per distinct sample with its first arrival text and number of copies."""
    return dealt_by_sample(archive.select(*SAMPLE_KEYS, "processed_timestamp")).groupBy(*SAMPLE_KEYS).agg(
        F.min("processed_timestamp").alias("first_arrival"),
        F.count(F.lit(1)).alias("copies"),
    )

"""The hourly reading archive: Parquet partitioned by arrival year, month, day, hour.

A feature row reads the arrival hour of its instant and up to four earlier hours.
In the live job's reading the run of earlier hours stops at the first hour with no
archive row of any tag; the strict reading takes all of them.  The selected hours
become a predicate on the partition columns, so a partitioned archive is pruned to
those folders and a flat file is pruned by its row-group statistics.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.functions.timeparse import arrival_time, hour_start
from sensorflow.sources.tables import ARCHIVE_COLUMNS, PARTITION_COLUMNS
from sensorflow.timeutil import hour_floor, instant_lit, previous_hours

# Longest hour range written out as an explicit list of partitions.
MAX_LISTED_HOURS = 48


def hour_predicate(hours: list[datetime]) -> Column:
    """``(year, month, day, hour)`` equal to one of the given UTC hours."""
    pred = F.lit(False)
    for h in hours:
        pred = pred | (
            (F.col("year") == h.year) & (F.col("month") == h.month)
            & (F.col("day") == h.day) & (F.col("hour") == h.hour)
        )
    return pred


def hour_range(archive: DataFrame, first, last) -> DataFrame:
    """Archive rows whose arrival hour lies between the hours of ``first`` and ``last``.

    A short range becomes an explicit list of hours, which is both a partition
    filter and a Parquet row-group filter; a long one a comparison on the hour
    start, which still prunes partitions.
    """
    lo, hi = hour_floor(first), hour_floor(last)
    n = int((hi - lo).total_seconds() // 3600) + 1
    if n <= 0:
        return archive.filter(F.lit(False))
    if n <= MAX_LISTED_HOURS:
        return archive.filter(hour_predicate([lo + timedelta(hours=k) for k in range(n)]))
    return archive.filter(hour_start().between(instant_lit(lo), instant_lit(hi)))


def hour_list_filter(archive: DataFrame, hours: list[datetime]) -> DataFrame:
    """Archive rows of the given arrival hours: an explicit partition list when short,
    else an ``IN`` on a packed hour key (still a partition filter)."""
    if len(hours) <= MAX_LISTED_HOURS:
        return archive.filter(hour_predicate(hours))
    key = F.col("year") * 1_000_000 + F.col("month") * 10_000 + F.col("day") * 100 + F.col("hour")
    return archive.filter(key.isin([h.year * 1_000_000 + h.month * 10_000 + h.day * 100 + h.hour for h in hours]))


def present_hours(archive: DataFrame, hours: list[datetime]) -> set[tuple[int, int, int, int]]:
    """Which of the given hours hold at least one archive row.

    At most ``len(hours)`` keys come back; the scan reads only the partition
    columns of the candidate partitions.
    """
    rows = archive.filter(hour_predicate(hours)).select(*PARTITION_COLUMNS).distinct().collect()
    return {(r.year, r.month, r.day, r.hour) for r in rows}


def lookback_hours(archive: DataFrame, as_of, cfg: FeatureConfig = FeatureConfig()) -> list[datetime]:
    """The arrival hours a feature row at ``as_of`` reads, newest first."""
    hours = previous_hours(as_of, cfg.lookback_hours)
    if cfg.strict:
        return hours
    present = present_hours(archive, hours[1:])
    chosen = [hours[0]]
    for h in hours[1:]:
        if (h.year, h.month, h.day, h.hour) not in present:
            break
        chosen.append(h)
    return chosen


def lookback_partition_scan(archive: DataFrame, as_of, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Archive rows a feature row at ``as_of`` may use, all ten columns as stored.

    Only the chosen hour partitions are read, and rows that arrived after
    ``as_of`` are left out so that a replay never sees later arrivals.
    """
    hours = lookback_hours(archive, as_of, cfg)
    return (
        archive.filter(hour_predicate(hours))
        .filter(arrival_time("processed_timestamp") <= instant_lit(as_of))
        .select(*ARCHIVE_COLUMNS)
    )


def archive_hour_inventory(archive: DataFrame) -> DataFrame:
    """Every arrival hour with its row count and distinct tag count, exposing gaps."""
    return (
        archive.groupBy(*PARTITION_COLUMNS)
        .agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("tagname").alias("tags"))
        .select(hour_start().alias("hour_start"), "rows", "tags")
    )

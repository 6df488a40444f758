"""Per-tag window averages anchored at a snapshot instant.

This is not a sliding ``window()``: each tag has its own length (1, 5, 10 or 240
minutes), the anchor is the snapshot instant, and samples dated after the
instant count in the live job's reading.  ``as_of_s`` is the instant in whole
Unix seconds, either a literal (one snapshot) or a column (many instants).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.functions.timeparse import sample_epoch, sample_time
from sensorflow.functions.values import value_double
from sensorflow.operators.dedupe import SAMPLE_KEYS
from sensorflow.operators.joins import broadcast_bounded


def _isin(c: Column, values: Sequence[int]) -> Column:
    return c.isin(list(values)) if values else F.lit(False)


def join_tag_windows(samples: DataFrame, windows: DataFrame, bounded: bool = False) -> DataFrame:
    """Pair each sample with every window row of its tag; tags without one drop out.

    ``bounded`` states that ``windows`` is already known to be small (restricted
    to the allow-list and the supported lengths), so it is broadcast without
    counting it first.
    """
    w = windows.select("tagname", "windowsec")
    return samples.join(F.broadcast(w) if bounded else broadcast_bounded(w), "tagname", "inner")


def window_class_filter(df: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Keep samples whose window length is supported; others never get an average."""
    return df.filter(_isin(F.col("windowsec"), cfg.windows))


def in_window(epoch: Column, as_of_s: Column, cfg: FeatureConfig) -> Column:
    """A sample at ``epoch`` lies in its tag's window ending at ``as_of_s``.

    The bound is inclusive: at most ``60 * windowsec`` seconds before the
    instant.  The strict reading also drops samples after the instant.
    """
    ok = epoch.isNotNull() & (as_of_s - epoch <= F.col("windowsec") * 60)
    if cfg.strict:
        ok = ok & (epoch <= as_of_s)
    return ok


def trailing_time_filter(df: DataFrame, as_of_s: Column, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Samples of the timed windows young enough for their tag's window at the instant."""
    timed = [w for w in cfg.windows if w not in cfg.untimed_windows]
    return (
        df.filter(_isin(F.col("windowsec"), timed))
        .filter(in_window(sample_epoch("timestamp1"), as_of_s, cfg))
        .select("tagname", "windowsec", sample_time("timestamp1").alias("sample_time"), "value")
    )


def average_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unweighted mean and count of the numeric values per key; non-numbers skipped."""
    return (
        df.withColumn("_v", value_double("value"))
        .filter(F.col("_v").isNotNull())
        .groupBy(*keys)
        .agg(F.avg("_v").alias("avg"), F.count(F.lit(1)).alias("samples"))
    )


def window_means(
    rows: DataFrame,
    windows: DataFrame,
    as_of_s: Column,
    cfg: FeatureConfig = FeatureConfig(),
    keys: Sequence[str] = (),
) -> DataFrame:
    """Mean per (tag, window) of the distinct samples that count at the instant.

    ``rows`` are allow-listed lookback rows and ``windows`` the allow-listed
    window rows; ``keys`` names extra grouping
    columns (such as a replay id) that carry their own ``as_of_s``.  The window
    test and the value parse depend only on the sample's texts, so they run
    before deduplication and shrink the shuffle; the result equals deduplicating
    first.  Two hash aggregates follow: distinct samples, then the means.
    """
    # Parse each row once, before the join multiplies tags listed under two windows.
    parsed = rows.withColumns({"_v": value_double("value"), "_st": sample_epoch("timestamp1")}).filter(
        F.col("_v").isNotNull()
    )
    # Distinct (tag, supported window) pairs of allow-listed tags: at most
    # allow-list length x number of supported windows rows, safe to broadcast.
    supported = window_class_filter(windows.select("tagname", "windowsec"), cfg).distinct()
    joined = join_tag_windows(parsed, supported, bounded=True)
    untimed = _isin(F.col("windowsec"), cfg.untimed_windows)
    kept = joined.filter(untimed | in_window(F.col("_st"), as_of_s, cfg))
    sample_cols = [*keys, "tagname", "windowsec", *SAMPLE_KEYS[1:]]
    distinct = kept.select(*sample_cols, "_v").dropDuplicates(sample_cols)
    return distinct.groupBy(*keys, "tagname", "windowsec").agg(
        F.avg("_v").alias("avg"), F.count(F.lit(1)).alias("samples")
    )


def attach_avg_to_readings(filtered: DataFrame, averages: DataFrame) -> DataFrame:
    """Each windowed sample next to the average of its (tag, window)."""
    return filtered.join(averages.select("tagname", "windowsec", "avg"), ["tagname", "windowsec"], "inner").select(
        "tagname", "windowsec", "sample_time", "value", "avg"
    )

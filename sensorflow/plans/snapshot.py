"""The feature snapshot: recent archive hours to one wide row of trailing averages.

Plan shape, one instant::

    archive scan  (partition filter on the lookback hours, IN-list on tag names)
      -> arrival cut-off at the instant
      -> broadcast join with the tags' window lengths
      -> window test and value parse (JVM expressions)
      -> distinct samples            (hash aggregate, partial on the map side)
      -> mean per (tag, window)      (hash aggregate)
      -> one conditional sum per monitored tag and the count of means

Only the lookback partitions are scanned and the only shuffles are the two
aggregates, whose partial stages collapse repeated deliveries and hot tags
before any data moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.operators.enrich import allowlist_filter
from sensorflow.operators.features import feature_row
from sensorflow.operators.windows import window_means
from sensorflow.sources.archive import lookback_partition_scan
from sensorflow.timeutil import floor_seconds, instant_lit


def snapshot_means(
    archive: DataFrame,
    windows: DataFrame,
    monitored: Sequence[tuple[int, str]],
    as_of,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """(tagname, windowsec, avg, samples) for every window mean at ``as_of``."""
    names = [name for _, name in monitored]
    rows = allowlist_filter(lookback_partition_scan(archive, as_of, cfg), names)
    return window_means(rows, allowlist_filter(windows, names), F.lit(floor_seconds(as_of)), cfg)


def feature_snapshot(
    archive: DataFrame,
    windows: DataFrame,
    monitored: Sequence[tuple[int, str]],
    as_of,
    cfg: FeatureConfig = FeatureConfig(),
) -> DataFrame:
    """The feature row at ``as_of``: one row if any mean exists, else none."""
    means = snapshot_means(archive, windows, monitored, as_of, cfg).withColumn("datetimeval", instant_lit(as_of))
    return feature_row(means, monitored)

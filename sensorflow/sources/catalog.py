"""Tag dimensions: the id-to-name catalog, window lengths and the allow-list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.functions.names import check_distinct_columns


def tag_catalog_scan(catalog: DataFrame) -> DataFrame:
    """The id-to-name lookup: ``tagno`` (the catalog's tagid) and ``tagname`` as stored."""
    return catalog.select(F.col("tagid").alias("tagno"), "tagname")


def tag_window_scan(windows: DataFrame) -> DataFrame:
    """Each tag's window length; ``windowsec`` holds minutes despite its name."""
    return windows.select("tagname", "windowsec")


def monitored_list(monitored: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> list[tuple[int, str]]:
    """The ordered allow-list as ``(position, tagname)`` pairs, on the driver.

    The allow-list defines the feature row's columns, so it must be known when the
    plan is built.  Names that would share a column after cleaning are refused.
    """
    rows = monitored.select("position", "tagname").orderBy("position").collect()
    pairs = [(int(r.position), r.tagname) for r in rows]
    check_distinct_columns(name for _, name in pairs)
    return pairs

"""Naming readings from the catalog and keeping the monitored tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.operators.joins import broadcast_bounded

# A tag number written as a decimal integer, possibly with leading zeros.
TAGNO_TEXT = r"^[0-9]+$"


def tagno_key(text: Column | str) -> Column:
    """The catalog id a tag-number text names: trimmed of blanks, digits only; else NULL."""
    t = F.trim(F.col(text) if isinstance(text, str) else text)
    return F.when(t.rlike(TAGNO_TEXT), t.try_cast("decimal(38,0)")).try_cast("bigint")


def allowlist_filter(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rows whose tagname equals a monitored name exactly (case, dots and blanks count).

    A literal ``IN`` list is pushed down to the Parquet scan.
    """
    return df.filter(F.col("tagname").isin(list(names)))


def catalog_allowlist_filter(catalog: DataFrame, names: Sequence[str]) -> DataFrame:
    """The catalog restricted to monitored names, before any join."""
    return allowlist_filter(catalog, names).select("tagno", "tagname")


def join_tag_names(readings: DataFrame, catalog: DataFrame, small: bool | None = None) -> DataFrame:
    """Name each reading: one row per matching catalog row; unknown ids are dropped.

    ``catalog`` is the ``tag_catalog_scan`` frame (tagno bigint, tagname).  An id
    listed twice names its readings twice.  The catalog is broadcast after its
    size is checked, or as ``small`` says when the caller checked it already.
    """
    cat = catalog.select(F.col("tagno").alias("_catalog_id"), F.col("tagname"))
    cat = broadcast_bounded(cat) if small is None else (F.broadcast(cat) if small else cat)
    return (
        readings.withColumn("_tag_key", tagno_key("tagno"))
        .join(cat, F.col("_tag_key") == F.col("_catalog_id"), "inner")
        .drop("_tag_key", "_catalog_id")
    )


def unknown_tag_readings(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Readings whose tag number matches no catalog id; NULL or non-numeric ids are kept."""
    cat = broadcast_bounded(catalog.select(F.col("tagno").alias("_catalog_id")).distinct())
    return (
        readings.withColumn("_tag_key", tagno_key("tagno"))
        .join(cat, F.col("_tag_key") == F.col("_catalog_id"), "left_anti")
        .drop("_tag_key")
    )


def left_join_tag_names(readings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Like :func:`join_tag_names` but keeps unknown ids with a NULL tagname."""
    cat = broadcast_bounded(catalog.select(F.col("tagno").alias("_catalog_id"), F.col("tagname")))
    return (
        readings.withColumn("_tag_key", tagno_key("tagno"))
        .join(cat, F.col("_tag_key") == F.col("_catalog_id"), "left")
        .drop("_tag_key", "_catalog_id")
    )

"""From per-window means to the published feature row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.functions.names import check_distinct_columns, clean_name

TIME_PART_COLUMNS = ("ts_year", "ts_month", "ts_day", "ts_hour", "ts_minute")


def union_window_results(timed: DataFrame, untimed: DataFrame, untimed_window: int) -> DataFrame:
    """All per-window means in one long list; a tag with two windows has two rows."""
    return timed.select("tagname", "windowsec", "avg").unionByName(
        untimed.select("tagname", F.lit(untimed_window).cast("int").alias("windowsec"), "avg")
    )


def monitored_frame(spark, monitored: Sequence[tuple[int, str]]) -> DataFrame:
    return spark.createDataFrame(list(monitored), "position int, tagname string")


def tag_feature_values(means: DataFrame, monitored: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Long form: per monitored tag with any mean, the sum of its window means.

    ``windows`` counts the means summed.  ``monitored`` is the (position,
    tagname) allow-list frame, a bounded dimension joined by broadcast.
    """
    return (
        means.join(F.broadcast(monitored.select("position", "tagname")), "tagname", "inner")
        .groupBy(*keys, "position", "tagname")
        .agg(F.sum("avg").alias("value"), F.count(F.lit(1)).alias("windows"))
        .select(*keys, "position", "tagname", clean_name("tagname").alias("feature_name"), "value", "windows")
    )


def wide_features(
    means: DataFrame,
    monitored: Sequence[tuple[int, str]],
    keys: Sequence[str],
    count_column: str | None = "alltagsinperiod",
) -> DataFrame:
    """One row per key group: a double column per monitored tag, in allow-list order.

    Each cell is the sum of the tag's window means, NULL without one, so the
    columns never depend on which tags are present.  The optional count column
    holds the number of means.  Grouping needs at least one key so that no
    means give no row.
    """
    names = [name for _, name in sorted(monitored)]
    columns = check_distinct_columns(names)
    aggs = [F.sum(F.when(F.col("tagname") == name, F.col("avg"))).alias(col) for name, col in zip(names, columns)]
    if count_column:
        aggs.append(F.count(F.lit(1)).alias(count_column))
    return means.groupBy(*keys).agg(*aggs)


def with_time_parts(df: DataFrame, instant: Column | str = "datetimeval") -> DataFrame:
    """Add the snapshot's calendar parts (UTC session zone)."""
    t = F.col(instant) if isinstance(instant, str) else instant
    return df.withColumns({
        "ts_year": F.year(t), "ts_month": F.month(t), "ts_day": F.dayofmonth(t),
        "ts_hour": F.hour(t), "ts_minute": F.minute(t),
    })


def feature_columns(monitored: Sequence[tuple[int, str]]) -> list[str]:
    return check_distinct_columns(name for _, name in sorted(monitored))


def feature_row(means: DataFrame, monitored: Sequence[tuple[int, str]], keys: Sequence[str] = ("datetimeval",)) -> DataFrame:
    """The wide feature row(s) with calendar parts and the count of means.

    ``keys`` must include ``datetimeval``; extra keys (a replay id) come first and
    keys starting with ``_`` are internal and dropped.
    """
    wide = wide_features(means, monitored, keys)
    extra = [k for k in keys if k != "datetimeval" and not k.startswith("_")]
    out = with_time_parts(wide)
    return out.select(*extra, "datetimeval", *feature_columns(monitored), *TIME_PART_COLUMNS, "alltagsinperiod")


def pad_missing_columns(df: DataFrame, columns: Sequence[str], data_type: str = "double") -> DataFrame:
    """Complete ``df`` with a typed NULL for each expected column that it lacks, in one projection.

    Its other columns come first, then the expected ones in the order of ``columns``,
    whichever were missing.  Frames built elsewhere, such as a pivot over the tags that
    reported, then fit the feature table.
    """
    present = set(df.columns)
    expected = [F.col(f"`{c}`") if c in present else F.lit(None).cast(data_type).alias(c) for c in columns]
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c not in set(columns)], *expected)

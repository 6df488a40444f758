"""Reports over the typed history of the tags (:func:`sensorflow.operators.reports.clean_tag_series`).

A history is cut into time ranges, so that a tag holding a large share of all rows is spread over
many tasks. What crosses a border is put together from a row or two of each range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600


def _joined_runs(runs: DataFrame, keys: list[str], place: str) -> DataFrame:
    """Neighbouring runs of equal value within ``keys`` as one; NaN equals NaN.

    Runs with the same ``place`` are known to be apart. ``_run`` numbers the results from 1.
    """
    order = Window.partitionBy(*keys).orderBy("run_start")
    goes_on = (F.lag(place).over(order) != F.col(place)) & F.lag("value").over(order).eqNullSafe(F.col("value"))
    starts = runs.withColumn("_starts", F.when(goes_on, 0).otherwise(1))
    return starts.withColumn("_run", F.sum("_starts").over(order)).groupBy(*keys, "_run").agg(
        F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"), F.first("value").alias("value"), F.sum("samples").alias("samples"))


def stuck_value_runs(series: DataFrame, range_seconds: int = 24 * HOUR) -> DataFrame:
    """Stretches of at least two neighbouring samples of a tag with exactly the same value.

    Runs are found within ranges of ``range_seconds``. Only the first and last run of a range can go
    on in another one; these are joined per tag, and all others stand alone. The result is the same
    for any length of the ranges.
    """
    samples = series.select(
        "tagname", F.floor(F.unix_seconds("sample_time") / range_seconds).alias("_range"),
        F.col("sample_time").alias("run_start"), F.col("sample_time").alias("run_end"), "value", F.lit(1).cast("bigint").alias("samples"))
    runs = _joined_runs(samples, ["tagname", "_range"], "run_start")
    at_border = (F.col("_run") == 1) | (F.col("_run") == F.max("_run").over(Window.partitionBy("tagname", "_range")))
    runs = runs.withColumn("_alone", F.when(~at_border, F.col("run_start"))).filter("_alone is null or samples > 1").drop("_run")
    return _joined_runs(runs, ["tagname", "_alone"], "_range").filter("samples > 1").select("tagname", "run_start", "run_end", "value", "samples")


def time_weighted_hours(series: DataFrame, first_hour: int, hours: int) -> DataFrame:
    """Mean of each tag in every hour, weighted by how long each value held.

    A value holds until the tag's next sample, the last one without end; NaN and infinite values are
    left out. ``first_hour`` is in Unix seconds. There is a row for every hour in which some value
    holds, also if it was measured earlier: ``held_seconds`` tells for how long, ``samples`` how many
    samples lie in the hour.
    """
    start, end = first_hour // HOUR, first_hour // HOUR + hours
    second = F.unix_seconds("sample_time")
    finite = series.filter(~F.isnan("value") & (F.abs("value") != float("inf"))).select(
        "tagname", "value", second.alias("_s"), F.floor(second / HOUR).alias("_h")).filter(F.col("_h") < end)
    within = Window.partitionBy("tagname", "_h").orderBy("_s")
    held = F.coalesce(F.lead("_s").over(within), (F.col("_h") + 1) * HOUR) - F.col("_s")
    by_hour = finite.withColumn("_held", held).groupBy("tagname", "_h").agg(
        F.sum(F.col("value") * (F.col("_held") / HOUR)).alias("_part"), F.sum("_held").alias("_held"), F.min("value").alias("_low"),
        F.max("value").alias("_high"), F.max_by("value", "_s").alias("_last"), F.count(F.lit(1)).alias("samples"))
    # From here on there is at most one row per tag and hour.
    order = Window.partitionBy("tagname").orderBy("_h")
    linked = by_hour.withColumns({"_before": F.lag("_last").over(order), "_next": F.coalesce(F.lead("_h").over(order), F.lit(end))})
    carried = F.when(F.col("_before").isNotNull(), HOUR - F.col("_held")).otherwise(0)
    total = F.col("_part") + F.coalesce(F.col("_before") * (carried / HOUR), F.lit(0.0))
    seconds = F.col("_held") + carried
    reaches = carried > 0
    low = F.when(reaches, F.least("_low", "_before")).otherwise(F.col("_low"))
    high = F.when(reaches, F.greatest("_high", "_before")).otherwise(F.col("_high"))
    # Rounding must not take a mean beyond the values it is made of.
    own = F.struct(F.col("_h"), F.least(F.greatest(total * (HOUR / seconds), low), high).alias("avg"), seconds.cast("bigint").alias("held_seconds"), F.col("samples"))
    quiet_from = F.greatest(F.col("_h") + 1, F.lit(start))
    quiet = F.when(quiet_from < F.col("_next"), F.sequence(quiet_from, F.col("_next") - 1)).otherwise(F.array().cast("array<bigint>"))
    later = F.transform(quiet, lambda h: F.struct(
        h.alias("_h"), F.col("_last").alias("avg"), F.lit(HOUR).cast("bigint").alias("held_seconds"), F.lit(0).cast("bigint").alias("samples")))
    rows = linked.select("tagname", F.explode(F.concat(F.array(own), later)).alias("_row")).filter(F.col("_row._h") >= start)
    return rows.select("tagname", F.timestamp_seconds(F.col("_row._h") * HOUR).alias("hour_start"), "_row.avg", "_row.held_seconds", "_row.samples")

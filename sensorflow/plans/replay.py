"""Feature rows at many past instants (replays of the live job).

Every instant in one arrival hour ``H`` reads the same lookback hours, and a
sample seen through an earlier hour is visible at every instant of ``H``; only
copies arriving within ``H`` itself and the window bounds depend on the exact
instant.  So the distinct samples are joined to (request hour, lookback hour) pairs,
which copies one at most five times whatever the number of requests, and each
sample gets one visibility interval per request hour:

* from its first arrival in ``H`` (or the start of ``H`` when an earlier hour
  holds it), and, in the strict reading, not before its sample time,
* for timed windows, until ``60 * W`` seconds after its sample time.

An interval becomes a range of the hour's request instants, in their order, and
the values of all ranges are added up for every instant (see
:mod:`sensorflow.plans.ranges`).
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.functions.timeparse import arrival_time, hour_start, sample_epoch
from sensorflow.functions.values import value_double
from sensorflow.operators.dedupe import SAMPLE_KEYS, dealt_by_sample
from sensorflow.operators.enrich import allowlist_filter
from sensorflow.operators.features import feature_row
from sensorflow.operators.joins import BROADCAST_ROWS
from sensorflow.operators.windows import window_class_filter
from sensorflow.plans.ranges import totals_by_step
from sensorflow.sources.archive import hour_list_filter, hour_range
from sensorflow.sources.tables import PARTITION_COLUMNS

INSTANT_KEYS = ("datetimeval", "_as_of_s")
# Most distinct archive hours listed as a partition filter for one replay.
MAX_SCAN_HOURS = 20_000


def lookback_pairs(archive: DataFrame, instants: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """(instant, archive hour) pairs: the hours each instant's lookback reads.

    ``instants`` has one row per distinct ``datetimeval``.  Hour presence comes
    from the archive's distinct partition keys, a table of one row per hour.
    """
    cand = instants.select(
        *INSTANT_KEYS, F.explode(F.sequence(F.lit(0), F.lit(cfg.lookback_hours))).alias("_k")
    ).withColumn("_h", F.date_trunc("hour", "datetimeval") - F.make_interval(hours=F.col("_k")))
    cand = cand.withColumns({
        "year": F.year("_h"), "month": F.month("_h"), "day": F.dayofmonth("_h"), "hour": F.hour("_h"),
    })
    if not cfg.strict:
        present = archive.select(*PARTITION_COLUMNS).distinct().withColumn("_present", F.lit(True))
        flagged = cand.join(present, list(PARTITION_COLUMNS), "left")
        stop = (
            flagged.filter((F.col("_k") >= 1) & F.col("_present").isNull())
            .groupBy(*INSTANT_KEYS).agg(F.min("_k").alias("_stop"))
        )
        cand = (
            cand.join(stop, list(INSTANT_KEYS), "left")
            .filter(F.col("_stop").isNull() | (F.col("_k") < F.col("_stop")))
            .drop("_stop")
        )
    return cand.select(*INSTANT_KEYS, *PARTITION_COLUMNS)


def distinct_instants(times: DataFrame, at: str = "as_of") -> DataFrame:
    """One row per distinct instant with its whole-second Unix time."""
    return times.select(F.col(at).alias("datetimeval")).distinct().withColumn(
        "_as_of_s", F.floor(F.unix_micros("datetimeval") / F.lit(1_000_000)).cast("bigint")
    )


def _hour_pairs(archive: DataFrame, hours: DataFrame, cfg: FeatureConfig) -> DataFrame:
    """(request hour ``_H``, archive hour keys) for each distinct request hour."""
    instants = hours.select(F.col("_H").alias("datetimeval"), F.lit(0).alias("_as_of_s"))
    return lookback_pairs(archive, instants, cfg).withColumnRenamed("datetimeval", "_H").drop("_as_of_s")


def replay_means(archive: DataFrame, windows: DataFrame, monitored: Sequence[tuple[int, str]],
                 instants: DataFrame, cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Window means per instant: (datetimeval, _as_of_s, tagname, windowsec, avg, samples)."""
    names = [n for _, n in monitored]
    # Request hours: at most one row per hour of the requests' span.
    req = instants.withColumn("_H", F.date_trunc("hour", "datetimeval"))
    hours = req.select("_H").distinct()
    reach = F.explode(F.sequence(F.lit(0), F.lit(cfg.lookback_hours))).alias("_k")
    needed = (
        hours.select("_H", reach)
        .select(F.unix_seconds(F.col("_H") - F.make_interval(hours=F.col("_k"))).alias("_hs"))
        .distinct().limit(MAX_SCAN_HOURS + 1).collect()
    )
    # Each request hour is one of the needed hours, so their number bounds the pairs.
    n_hours = len(needed)
    if len(needed) <= MAX_SCAN_HOURS:
        scoped = hour_list_filter(archive, sorted(datetime.fromtimestamp(r["_hs"], tz=timezone.utc) for r in needed))
    else:
        span = instants.agg(F.unix_micros(F.min("datetimeval")).alias("lo"),
                            F.unix_micros(F.max("datetimeval")).alias("hi")).first()
        lo = datetime.fromtimestamp(span["lo"] / 1e6, tz=timezone.utc) - timedelta(hours=cfg.lookback_hours)
        scoped = hour_range(archive, lo, datetime.fromtimestamp(span["hi"] / 1e6, tz=timezone.utc))

    # With the first archive hour that each request hour reads.
    pairs = _hour_pairs(scoped, hours, cfg).select("_H", F.unix_micros(hour_start()).alias("_filed"))
    pairs = pairs.withColumn("_first_read", F.min("_filed").over(Window.partitionBy("_H")))
    if n_hours * (cfg.lookback_hours + 1) <= BROADCAST_ROWS:
        pairs = F.broadcast(pairs)
    supported = window_class_filter(allowlist_filter(windows, names).select("tagname", "windowsec"), cfg).distinct()
    copies = (
        allowlist_filter(scoped, names)
        .select(*SAMPLE_KEYS, F.unix_micros(hour_start()).alias("_filed"), F.unix_micros(arrival_time("processed_timestamp")).alias("_p"),
                value_double("value").alias("_v"), sample_epoch("timestamp1").alias("_st"))
        .filter(F.col("_v").isNotNull())
    )
    per_hour = dealt_by_sample(copies).groupBy(*SAMPLE_KEYS, "_filed").agg(
        F.min("_p").alias("_p"), F.first("_v").alias("_v"), F.first("_st").alias("_st"))
    # Of a sample filed under several hours, a request hour takes the first copy that it reads.
    before = F.lag("_filed").over(Window.partitionBy(*SAMPLE_KEYS).orderBy("_filed"))
    samples = (
        per_hour.withColumn("_filed_before", before)
        .join(pairs, "_filed", "inner")
        .filter(F.col("_filed_before").isNull() | (F.col("_filed_before") < F.col("_first_read")))
        .join(F.broadcast(supported), "tagname", "inner")
    )
    untimed = F.col("windowsec").isin(list(cfg.untimed_windows)) if cfg.untimed_windows else F.lit(False)
    samples = samples.filter(untimed | F.col("_st").isNotNull())
    h_us = F.unix_micros("_H")
    # A copy filed under an earlier hour is visible from the start of H; one filed
    # under H from its own arrival.
    opens = F.when(F.col("_filed") < h_us, h_us).otherwise(F.col("_p"))
    st_us = F.col("_st") * 1_000_000
    lo = opens if not cfg.strict else F.greatest(opens, F.coalesce(st_us, opens))
    # Timed windows: floor(T) - 60 W <= st  <=>  T < st + 60 W + 1 (seconds).
    hi = F.when(untimed, F.lit(None).cast("bigint")).otherwise(
        (F.col("_st") + F.col("windowsec") * 60 + 1) * 1_000_000)
    h_end = h_us + 3_600_000_000
    spans = samples.select("_H", "tagname", "windowsec", "_v", lo.alias("_lo"), hi.alias("_hi")).filter(
        (F.col("_lo") < h_end) & (F.col("_hi").isNull() | (F.col("_lo") < F.col("_hi"))))

    # The requests of each hour in order, and how many come before each of its minutes.
    minutes = F.sequence(F.lit(0), F.lit(60))
    asked = req.groupBy("_H").agg(F.array_sort(F.collect_set(F.unix_micros("datetimeval"))).alias("_times"))
    before = lambda t: F.size(F.filter("_times", lambda x: x < t))
    asked = asked.withColumn("_ahead", F.transform(minutes, lambda m: before(F.unix_micros("_H") + m.cast("bigint") * 60_000_000)))

    def place(t: Column) -> Column:
        """The number of the hour's requests before ``t``."""
        minute = F.least(F.greatest(F.floor((t - F.unix_micros("_H")) / 60_000_000), F.lit(0)), F.lit(60)).cast("int")
        ahead = F.get("_ahead", minute)
        near = F.slice("_times", ahead + 1, F.coalesce(F.get("_ahead", minute + 1), F.size("_times")) - ahead)
        return (ahead + F.size(F.filter(near, lambda x: x < t))).cast("bigint")

    ranges = spans.join(asked, "_H").select(
        "_H", "tagname", "windowsec", "_v", F.lit(1).cast("bigint").alias("_n"),
        place(F.col("_lo")).alias("_a"), F.when(F.col("_hi").isNull(), F.size("_times").cast("bigint")).otherwise(place(F.col("_hi"))).alias("_b"))
    most = asked.agg(F.max(F.size("_times"))).first()[0] or 0
    totals = totals_by_step(ranges, ["_H", "tagname", "windowsec"], ["_v", "_n"], most)
    numbered = asked.select("_H", F.posexplode("_times").alias("_k", "_t")).select(
        "_H", F.col("_k").cast("bigint").alias("_k"), F.timestamp_micros("_t").alias("datetimeval"), F.floor(F.col("_t") / 1_000_000).alias("_as_of_s"))
    return totals.join(numbered, ["_H", "_k"]).select(
        "datetimeval", "_as_of_s", "tagname", "windowsec", (F.col("_v") / F.col("_n")).alias("avg"), F.col("_n").alias("samples"))


def snapshot_replay(archive: DataFrame, windows: DataFrame, monitored: Sequence[tuple[int, str]],
                    times: DataFrame, cfg: FeatureConfig = FeatureConfig(),
                    id_col: str = "replay_id", at: str = "as_of") -> DataFrame:
    """One feature row per request id with at least one mean at its instant.

    Requests sharing an instant are evaluated once and joined back to their ids.
    """
    instants = distinct_instants(times, at)
    rows = feature_row(replay_means(archive, windows, monitored, instants, cfg), monitored, keys=list(INSTANT_KEYS))
    ids = times.select(F.col(id_col), F.col(at).alias("datetimeval"))
    return ids.join(rows, "datetimeval", "inner").select(id_col, *rows.columns)

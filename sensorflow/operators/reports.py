"""Archive reports: quality, timeliness and coverage of the readings.

All are single-pass aggregates over the archive (partial aggregation on the map
side, one shuffle on the report's key) or per-row filters; none collects data to
the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.config import FeatureConfig
from sensorflow.functions.names import NameCollisionError, clean_name
from sensorflow.functions.timeparse import arrival_time, hour_start, sample_epoch, sample_time
from sensorflow.functions.values import value_double
from sensorflow.operators.dedupe import SAMPLE_KEYS, dealt_by_sample
from sensorflow.operators.enrich import tagno_key
from sensorflow.sources.tables import ARCHIVE_DATA_COLUMNS


def parse_sample_time(archive: DataFrame) -> DataFrame:
    """Each distinct sample-time text with its UTC instant and Unix seconds."""
    return archive.select("timestamp1").distinct().select(
        "timestamp1", sample_time("timestamp1").alias("sample_time"), sample_epoch("timestamp1").alias("sample_epoch")
    )


def value_to_double(archive: DataFrame) -> DataFrame:
    """Each distinct value text with the number it states (NULL for status texts)."""
    return archive.select("value").distinct().select("value", value_double("value").alias("value_double"))


def unparsable_readings(archive: DataFrame) -> DataFrame:
    """Rows that can never count in a window: no sample time, no number, or both."""
    bad_time = sample_time("timestamp1").isNull()
    bad_value = value_double("value").isNull()
    problem = (
        F.when(bad_time & bad_value, "both").when(bad_time, "time").when(bad_value, "value")
    )
    return archive.select(*ARCHIVE_DATA_COLUMNS, problem.alias("problem")).filter(F.col("problem").isNotNull())


def avg_by_tag(archive: DataFrame) -> DataFrame:
    """Mean of every tag over the whole deduplicated archive (one vote per sample)."""
    # The number depends only on the value text, so it is parsed once per row before
    # deduplication (and carried through it) instead of again after it.
    parsed = archive.select(*SAMPLE_KEYS, value_double("value").alias("_v")).filter(F.col("_v").isNotNull())
    groups = dealt_by_sample(parsed).dropDuplicates(list(SAMPLE_KEYS))
    return groups.groupBy("tagname").agg(F.avg("_v").alias("avg"), F.count(F.lit(1)).alias("samples"))


def hourly_tag_averages(archive: DataFrame) -> DataFrame:
    """Per tag and hour of sample time: count, mean, min and max of distinct samples."""
    # Parse once per row before deduplication; the parsed columns depend only on
    # the sample's texts and ride along with the distinct samples.
    parsed = archive.select(
        *SAMPLE_KEYS, F.date_trunc("hour", sample_time("timestamp1")).alias("sample_hour"), value_double("value").alias("_v"),
    ).filter(F.col("sample_hour").isNotNull() & F.col("_v").isNotNull())
    groups = dealt_by_sample(parsed).dropDuplicates(list(SAMPLE_KEYS))
    return groups.groupBy("tagname", "sample_hour").agg(
        F.count(F.lit(1)).alias("samples"), F.avg("_v").alias("avg"),
        F.min("_v").alias("min_value"), F.max("_v").alias("max_value"),
    )


def late_and_future_readings(archive: DataFrame) -> DataFrame:
    """Samples filed under a later hour than measured ('late') or dated after arrival ('future')."""
    st = sample_time("timestamp1")
    arrival = arrival_time("processed_timestamp")
    kind = F.when(st < hour_start(), "late").when(st > arrival, "future")
    delay = F.floor((F.unix_micros(arrival) - F.unix_micros(st)) / F.lit(1_000_000)).cast("bigint")
    return (
        archive.select("tagname", "timestamp1", "processed_timestamp", st.alias("sample_time"),
                       kind.alias("kind"), delay.alias("delay_seconds"))
        .filter(F.col("kind").isNotNull())
    )


def batch_row_counts(archive: DataFrame) -> DataFrame:
    """Rows and distinct tags written by each past arrival batch."""
    return archive.groupBy("processed_timestamp").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("tagname").alias("tags"),
        F.min(hour_start()).alias("hour_start"),
    )


def tag_last_seen(catalog: DataFrame, archive: DataFrame) -> DataFrame:
    """For every catalog name: latest arrival and latest valid sample time, NULL if silent."""
    latest = archive.groupBy("tagname").agg(
        F.max(arrival_time("processed_timestamp")).alias("last_arrival"),
        F.max(sample_time("timestamp1")).alias("last_sample"),
    )
    names = catalog.select("tagname").distinct()
    return names.join(latest, "tagname", "left").select("tagname", "last_arrival", "last_sample")


def tag_value_map(archive: DataFrame) -> DataFrame:
    """Each reading's name and value packed in one two-entry map."""
    return archive.select(
        F.create_map(F.lit("tagname"), F.col("tagname"), F.lit("value"), F.col("value")).alias("reading")
    )


def sanitize_tag_names(catalog: DataFrame, monitored: DataFrame) -> DataFrame:
    """Every distinct catalog or monitored name with its column name and whether it
    collides (same column name, ignoring case, as another distinct name)."""
    names = catalog.select("tagname").union(monitored.select("tagname")).distinct()
    cleaned = names.withColumn("clean_name", clean_name("tagname")).withColumn("_key", F.lower("clean_name"))
    per_key = cleaned.groupBy("_key").agg(F.count(F.lit(1)).alias("_n"))
    return cleaned.join(per_key, "_key").select("tagname", "clean_name", (F.col("_n") > 1).alias("collides"))


def refuse_colliding_allowlist(monitored: DataFrame, catalog: DataFrame) -> None:
    """Raise before any feature row is built when a monitored name shares its column
    name (ignoring case) with another catalog or monitored name."""
    names = sanitize_tag_names(catalog, monitored).filter("collides")
    bad = names.join(monitored.select("tagname"), "tagname", "left_semi").limit(5).collect()
    if bad:
        raise NameCollisionError(
            "monitored tags collide with other names after cleaning: " + ", ".join(r.tagname for r in bad))


def monitored_config_check(monitored: DataFrame, catalog: DataFrame, windows: DataFrame,
                           cfg: FeatureConfig = FeatureConfig()) -> DataFrame:
    """Problems of the allow-list, one row each: not in the catalog, no window,
    an unsupported window, two windows, or a name that would share a column."""
    m = monitored.select("position", "tagname")
    in_catalog = catalog.select("tagname").distinct().withColumn("_in_catalog", F.lit(True))
    w = windows.groupBy("tagname").agg(
        F.count(F.lit(1)).alias("_windows"),
        F.max((~F.col("windowsec").isin(list(cfg.windows))).cast("int")).alias("_unsupported"),
    )
    collide = sanitize_tag_names(catalog, monitored).filter("collides").select("tagname", F.lit(True).alias("_collides"))
    joined = m.join(in_catalog, "tagname", "left").join(w, "tagname", "left").join(collide, "tagname", "left")
    problems = F.array(
        F.when(F.col("_in_catalog").isNull(), F.lit("not_in_catalog")),
        F.when(F.col("_windows").isNull(), F.lit("no_window")),
        F.when(F.col("_unsupported") == 1, F.lit("unsupported_window")),
        F.when(F.col("_windows") > 1, F.lit("two_windows")),
        F.when(F.col("_collides"), F.lit("name_collision")),
    )
    return (
        joined.select("position", "tagname", F.explode(problems).alias("problem"))
        .filter(F.col("problem").isNotNull())
    )


def archive_gap_report(archive: DataFrame, lookback_hours: int = 4) -> DataFrame:
    """Arrival hours missing inside the archive's span and what each gap hides.

    The live job's lookback stops at the first missing hour, so a gap at hour
    ``g`` shortens the lookback of feature rows published in hours ``g+1`` to
    ``g+lookback_hours-1``; they lose hours ``g-1`` back to ``g-lookback_hours+1``.
    Per missing hour: the affected publishing hours, and how many archive hours
    and rows are hidden at most (at ``g+1``).  Hours are enumerated from the
    archive's first to last arrival hour (a table as long as the span in hours);
    the hidden hours are found by equi-joining each gap's earlier hours.
    """
    hours = archive_hour_counts(archive)
    span = hours.agg(F.min("hour_start").alias("_lo"), F.max("hour_start").alias("_hi"))
    every = span.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    missing = every.join(hours.select("hour_start"), "hour_start", "left_anti").withColumnRenamed(
        "hour_start", "missing_hour")
    back = missing.select(
        "missing_hour",
        F.explode(F.sequence(F.lit(1), F.lit(lookback_hours - 1))).alias("_k"),
    ).withColumn("hour_start", F.col("missing_hour") - F.make_interval(hours=F.col("_k")))
    hidden = back.join(hours, "hour_start", "left").groupBy("missing_hour").agg(
        F.count("rows").alias("hidden_hours"), F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("hidden_rows"))
    return hidden.select(
        "missing_hour",
        (F.col("missing_hour") + F.expr("INTERVAL 1 HOUR")).alias("affected_from"),
        (F.col("missing_hour") + F.make_interval(hours=F.lit(lookback_hours - 1))).alias("affected_until"),
        "hidden_hours", "hidden_rows",
    )


def archive_hour_counts(archive: DataFrame) -> DataFrame:
    """Rows per arrival hour (hour_start, rows)."""
    return archive.groupBy("year", "month", "day", "hour").agg(F.count(F.lit(1)).alias("rows")).select(
        hour_start().alias("hour_start"), "rows")


def clean_tag_series(archive: DataFrame) -> DataFrame:
    """The archive as a typed history: one value per tag and sample time, the latest delivery winning.

    Of different numbers in one delivery the greatest counts, NaN being greater than any
    other.  ``versions`` is how many different numbers were delivered.  Rows without a
    sample time or a number are left out.
    """
    typed = archive.select("tagname", sample_time("timestamp1").alias("sample_time"), value_double("value").alias("value"), "processed_timestamp")
    # Dealt once for both groupings; a task holds its own share of the samples only.
    dealt = typed.filter(F.col("sample_time").isNotNull() & F.col("value").isNotNull()).repartition("tagname", "sample_time")
    by_value = dealt.groupBy("tagname", "sample_time", "value").agg(
        F.max("processed_timestamp").alias("arrival"))
    latest = by_value.groupBy("tagname", "sample_time").agg(F.max(F.struct("arrival", "value")).alias("last"), F.count(F.lit(1)).alias("versions"))
    return latest.select("tagname", "sample_time", "last.value", F.col("last.arrival").alias("last_arrival"), "versions")


def drop_deletion_audit(drops: DataFrame, records: DataFrame, catalog: DataFrame) -> DataFrame:
    """For each drop, what became of its samples and whether the archive holds them all.

    ``records`` are the drops' parsed records and ``catalog`` the ``tag_catalog_scan``
    frame; a sample whose id has two names is archived twice.
    """
    names = catalog.groupBy(F.col("tagno").alias("_id")).agg(F.count(F.lit(1)).alias("_names"))
    samples = F.when(F.col("well_formed"), F.size("tagdata")).otherwise(0).cast("bigint")
    read = records.select("file_path", tagno_key("tagno").alias("_id"), samples.alias("samples"), (~F.col("well_formed")).alias("malformed")).join(names, "_id", "left")
    known = F.coalesce("_names", F.lit(0))
    counted = read.select(
        "file_path", "samples", F.when(known == 0, F.col("samples")).otherwise(0).alias("unknown_samples"), (F.col("samples") * known).alias("archived_rows"), "malformed")
    none = F.lit(0).cast("bigint")
    every = drops.select("file_path", none.alias("samples"), none.alias("unknown_samples"), none.alias("archived_rows"), F.lit(False).alias("malformed"))
    totals = counted.unionByName(every).groupBy("file_path").agg(
        *[F.sum(c).alias(c) for c in ("samples", "unknown_samples", "archived_rows")], F.max("malformed").alias("malformed"))
    return totals.withColumn("complete", ~F.col("malformed") & (F.col("unknown_samples") == 0))

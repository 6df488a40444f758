"""Published jobs: each takes a Spark session and the folder holding the tables.

Every job reads the telemetry tables it needs from ``<folder>/<name>.parquet``
and returns a DataFrame; jobs that write (archives, feature tables, exports,
quarantines) write to a new folder under the session's shared checkpoint folder
and return what they read back.  Instants and other parameters default to the
values the published jobs use and can be overridden.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from sensorflow.config import DEFAULT, STRICT, FeatureConfig
from sensorflow.operators import dedupe as dedupe_ops
from sensorflow.operators import enrich, features, keywords, reports, series
from sensorflow.plans import ingest, replay, stages, sweep, withdrawal
from sensorflow.plans import snapshot as snapshot_plan
from sensorflow.session import run_dir, use_utc
from sensorflow.sinks import archive as archive_sink
from sensorflow.sinks import feature_table
from sensorflow.sources import archive as archive_src
from sensorflow.sources import catalog, xml_drops
from sensorflow.sources.tables import ARCHIVE_COLUMNS, ARCHIVE_SCHEMA, Tables
from sensorflow.timeutil import floor_seconds, instant_lit

# Instant at which the published feature-row jobs are evaluated.
SNAPSHOT_AS_OF = "2026-03-08 19:45:00"
# Whole minutes of the backfilled day (first instant and count).
BACKFILL_START = "2026-03-08 00:00:00"
BACKFILL_MINUTES = 1200
# Every minute of the archived week (first instant and count).
WEEK_START = "2026-03-02 00:00:00"
WEEK_MINUTES = 9841
# Whole hours of the archived week that are averaged by holding time.
WEEK_HOURS = 164
# Arrival times of a delivery found to be faulty, and the minutes checked for values it touched.
FAULTY_FROM = "2026-03-08 12:00:00"
FAULTY_UNTIL = "2026-03-08 13:10:00"
FAULTY_MINUTES = 481
# Batch time and largest file age of the age-filtered pickup.
PICKUP_TIME = "2026-03-09 00:00:00"
PICKUP_MAX_AGE_SECONDS = 3600
# The one-tick batch: drops landed by this instant are archived, then published.
TICK = "2026-03-08 20:30:00"
# Ticks of the replayed live job: every whole minute in (TICKS_AFTER, TICKS_UNTIL].
TICKS_AFTER = "2026-03-08 20:00:00"
TICKS_UNTIL = "2026-03-09 00:00:00"
# Keywords whose lines are gathered by the keyword report.
KEYWORDS = ("tion", "chen", "the", "ist", "ment")


def _tables(spark: SparkSession, folder: str) -> Tables:
    use_utc(spark)
    return Tables(spark, folder)


def _monitored(t: Tables, cfg: FeatureConfig = DEFAULT) -> list[tuple[int, str]]:
    """The allow-list, refused when a name would share a column with another tag.

    Names are checked against the catalog when the folder has one, and always
    against each other.
    """
    try:
        names = t.catalog
    except AnalysisException:
        names = None
    if names is not None:
        reports.refuse_colliding_allowlist(t.monitored, names)
    return catalog.monitored_list(t.monitored, cfg)


def _names(monitored: list[tuple[int, str]]) -> list[str]:
    return [name for _, name in monitored]


# ---------------------------------------------------------------- feature row

def _snapshot(spark: SparkSession, folder: str, as_of: str, cfg: FeatureConfig) -> DataFrame:
    t = _tables(spark, folder)
    return snapshot_plan.feature_snapshot(t.archive, t.windows, _monitored(t, cfg), as_of, cfg)


def _publish(row: DataFrame, path: str) -> DataFrame:
    """Append to the feature table and read it back (declared schema: a batch with
    no feature row leaves the table empty, not unreadable)."""
    feature_table.append_by_name(row, path)
    return row.sparkSession.read.schema(row.schema).parquet(path)


def feature_snapshot(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF,
                     table_path: str | None = None) -> DataFrame:
    """Publish the feature row at ``as_of`` and return it as read back from the table.

    The row is appended by column name to the Parquet feature table at
    ``table_path`` (a new table under the shared folder when not given).
    """
    published = _publish(_snapshot(spark, folder, as_of, DEFAULT), table_path or run_dir(spark, "feature_table"))
    return published.filter(F.col("datetimeval") == instant_lit(as_of))


def feature_snapshot_strict(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The feature row under the strict reading: all five hours, no future samples,
    a true 240-minute window."""
    return _snapshot(spark, folder, as_of, STRICT)


# ---------------------------------------------------------------- dimensions

def tag_catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The id-to-name lookup the ingest joins against."""
    return catalog.tag_catalog_scan(_tables(spark, folder).catalog)


def tag_window_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Each tag's window length in minutes."""
    return catalog.tag_window_scan(_tables(spark, folder).windows)


def catalog_allowlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The catalog restricted to the monitored tags."""
    t = _tables(spark, folder)
    return enrich.catalog_allowlist_filter(catalog.tag_catalog_scan(t.catalog), _names(_monitored(t)))


def sanitize_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Column names for every tag name, flagging names that would share a column."""
    t = _tables(spark, folder)
    return reports.sanitize_tag_names(t.catalog, t.monitored)


def monitored_config_check(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the allow-list against the catalog and windows."""
    t = _tables(spark, folder)
    return reports.monitored_config_check(t.monitored, t.catalog, t.windows)


# ---------------------------------------------------------------- archive

def lookback_partition_scan(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Archive rows a feature row at ``as_of`` may use (the pruned hour partitions)."""
    return archive_src.lookback_partition_scan(_tables(spark, folder).archive, as_of, DEFAULT)


def archive_hour_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every arrival hour with its row and tag counts."""
    return archive_src.archive_hour_inventory(_tables(spark, folder).archive)


def allowlist_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Archive rows of the monitored tags only."""
    t = _tables(spark, folder)
    return enrich.allowlist_filter(t.archive, _names(_monitored(t)))


def dedupe_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples of the archive with first arrival and copy count."""
    return dedupe_ops.dedupe_readings(_tables(spark, folder).archive)


def parse_sample_time(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct sample-time text with its instant and Unix seconds."""
    return reports.parse_sample_time(_tables(spark, folder).archive)


def value_to_double(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct value text with the number it states."""
    return reports.value_to_double(_tables(spark, folder).archive)


def unparsable_readings(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Quarantine rows that can never count; they are written apart from the archive
    and returned as read back."""
    rows = reports.unparsable_readings(_tables(spark, folder).archive)
    path = quarantine_path or run_dir(spark, "quarantine")
    rows.write.mode("append").partitionBy("problem").parquet(path)
    return spark.read.schema(rows.schema).parquet(path).select(*rows.columns)


def avg_by_tag(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of every tag over the whole deduplicated archive."""
    return reports.avg_by_tag(_tables(spark, folder).archive)


def hourly_tag_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Per tag and hour of sample time: count, mean, min and max of distinct samples."""
    return reports.hourly_tag_averages(_tables(spark, folder).archive)


def clean_tag_series(spark: SparkSession, folder: str) -> DataFrame:
    """The archive as a typed history with one value per tag and sample time."""
    return reports.clean_tag_series(_tables(spark, folder).archive)


def stuck_value_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Periods in which a tag kept reporting exactly the same value, as frozen instruments do."""
    return series.stuck_value_runs(clean_tag_series(spark, folder))


def time_weighted_hourly_averages(spark: SparkSession, folder: str, start: str = WEEK_START, hours: int = WEEK_HOURS) -> DataFrame:
    """Each tag's hourly mean, every value weighted by how long it held."""
    return series.time_weighted_hours(clean_tag_series(spark, folder), floor_seconds(start), hours)


def late_and_future_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Samples filed under a later hour than measured, or dated after arrival."""
    return reports.late_and_future_readings(_tables(spark, folder).archive)


def batch_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and tags written by each past arrival batch."""
    return reports.batch_row_counts(_tables(spark, folder).archive)


def tag_last_seen(spark: SparkSession, folder: str) -> DataFrame:
    """Latest arrival and sample time of every catalog tag, exposing silent sensors."""
    t = _tables(spark, folder)
    return reports.tag_last_seen(t.catalog, t.archive)


def tag_value_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each archived reading's name and value packed in one map."""
    return reports.tag_value_map(_tables(spark, folder).archive)


def archive_hour_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the archive into a few large files per hour and read it back."""
    root = run_dir(spark, "archive_compacted")
    archive_sink.compact_archive(_tables(spark, folder).archive, root)
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(root).select(*ARCHIVE_COLUMNS)


# ---------------------------------------------------------------- stages of the feature row

def _stages(spark: SparkSession, folder: str, as_of: str, cfg: FeatureConfig = DEFAULT) -> stages.SnapshotStages:
    t = _tables(spark, folder)
    return stages.SnapshotStages(t.archive, t.windows, _monitored(t, cfg), as_of, cfg)


def join_tag_windows(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Deduplicated monitored lookback samples paired with each window row of their tag."""
    return _stages(spark, folder, as_of).with_windows


def window_class_filter(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Window-paired samples of the supported lengths."""
    return _stages(spark, folder, as_of).supported


def trailing_time_filter(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Samples young enough for their tag's 1, 5 or 10 minute window."""
    return _stages(spark, folder, as_of).timed


def trailing_avg_by_tag(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Mean per (tag, window) over each tag's trailing window."""
    return _stages(spark, folder, as_of).trailing_avgs


def lookback_avg_by_tag(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """240-minute tags averaged over everything scanned, as the live job does."""
    return _stages(spark, folder, as_of).lookback_avgs


def trailing_avg_240(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """240-minute tags averaged over a true 240-minute window (strict lookback)."""
    return _stages(spark, folder, as_of, STRICT).lookback_avgs


def union_window_results(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Every per-window mean of the feature row."""
    return _stages(spark, folder, as_of).union


def tag_feature_values(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The feature row in long form."""
    return _stages(spark, folder, as_of).feature_values


def pivot_tag_averages(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """The means as one wide row with a fixed column per monitored tag."""
    return _stages(spark, folder, as_of).pivot


def pad_missing_columns(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """A feature row of the tags that reported, completed with a column for every monitored tag."""
    t = _tables(spark, folder)
    monitored = _monitored(t)
    values = _stages(spark, folder, as_of).feature_values
    reported = [r.feature_name for r in values.select("feature_name").collect()]
    row = values.groupBy(instant_lit(as_of).alias("datetimeval")).pivot("feature_name", reported or [""]).agg(F.first("value"))
    return features.pad_missing_columns(row.select("datetimeval", *[f"`{c}`" for c in reported]), features.feature_columns(monitored))


def count_tags_in_period(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """How many window means make up the feature row."""
    return _stages(spark, folder, as_of).count_in_period


def attach_avg_to_readings(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Each windowed sample next to its (tag, window) mean."""
    return _stages(spark, folder, as_of).attached


# ---------------------------------------------------------------- replays and backfills

def _replay(spark: SparkSession, folder: str, cfg: FeatureConfig) -> DataFrame:
    t = _tables(spark, folder)
    return replay.snapshot_replay(t.archive, t.windows, _monitored(t, cfg), t.replay_times, cfg)


def snapshot_replay(spark: SparkSession, folder: str) -> DataFrame:
    """The feature row at every requested past instant, as the live job would have published it."""
    return _replay(spark, folder, DEFAULT)


def snapshot_replay_strict(spark: SparkSession, folder: str) -> DataFrame:
    """The strict feature row at every requested past instant."""
    return _replay(spark, folder, STRICT)


def minute_feature_backfill(spark: SparkSession, folder: str, start: str = BACKFILL_START,
                            minutes: int = BACKFILL_MINUTES) -> DataFrame:
    """Long-form feature values at every whole minute of a day, from the archive."""
    t = _tables(spark, folder)
    monitored = _monitored(t)
    t0 = floor_seconds(start)
    means = sweep.grid_means(t.archive, t.windows, _names(monitored), t0, minutes, DEFAULT)
    values = features.tag_feature_values(means, features.monitored_frame(spark, monitored), keys=["_k"])
    return values.select(sweep.grid_instant(t0).alias("as_of"), "position", "tagname", "value", "windows")


def late_data_feature_revisions(spark: SparkSession, folder: str, start: str = WEEK_START, minutes: int = WEEK_MINUTES) -> DataFrame:
    """Every minute's strict feature values as published then, next to their values with all late readings."""
    t = _tables(spark, folder)
    t0 = floor_seconds(start)
    return sweep.late_data_revisions(t.archive, t.windows, _monitored(t), t0, minutes).select(
        sweep.grid_instant(t0).alias("as_of"), "position", "tagname", "published", "revised", "published_samples", "revised_samples")


def tag_window_coverage(spark: SparkSession, folder: str, start: str = WEEK_START, minutes: int = WEEK_MINUTES) -> DataFrame:
    """How many samples each supported window length would hold for every monitored tag, minute by minute."""
    t = _tables(spark, folder)
    t0 = floor_seconds(start)
    return sweep.window_coverage(t.archive, _monitored(t), t0, minutes).select(
        sweep.grid_instant(t0).alias("as_of"), "position", "tagname", "samples_1", "samples_5", "samples_10", "samples_240")


def withdraw_faulty_batches(spark: SparkSession, folder: str, first: str = FAULTY_FROM, until: str = FAULTY_UNTIL,
                            minutes: int = FAULTY_MINUTES, table_path: str | None = None) -> DataFrame:
    """Take a faulty delivery out of the archive and correct the feature table; returns every value that lost samples.

    The withdrawn rows are kept apart. The feature table at ``table_path`` (default: a new one) gets
    the rows of the checked minutes as they were published, then the corrected ones in their place.
    """
    t = _tables(spark, folder)
    monitored = _monitored(t)
    t0 = floor_seconds(first)
    withdrawn = withdrawal.withdraw(t.archive, run_dir(spark, "withdrawn"), first, until)
    path = run_dir(spark, "means")
    withdrawal.means_before_and_after(
        t.archive, withdrawal.without_withdrawn(t.archive, withdrawn), t.windows, monitored, t0, minutes).write.parquet(path)
    means = spark.read.parquet(path)
    touched = withdrawal.touched_values(means, monitored)
    before = means.filter("not after")
    table = table_path or run_dir(spark, "feature_table")
    feature_table.merge_by_key(withdrawal.feature_rows(before, before, monitored, t0), table)
    feature_table.merge_by_key(withdrawal.feature_rows(means.filter("after"), touched, monitored, t0), table)
    return touched.select(sweep.grid_instant(t0).alias("as_of"), "position", "tagname", "old_value", "new_value", "old_samples", "new_samples")


# ---------------------------------------------------------------- XML drops

def xml_tag_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-formed <tag> record of every drop, as nested all-text rows."""
    return xml_drops.xml_tag_records(_tables(spark, folder).xml_drops)


def flatten_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One flat reading per sample, with its tag number and source file."""
    return xml_drops.flatten_readings(_tables(spark, folder).xml_drops)


def _named_readings(spark: SparkSession, folder: str, join) -> DataFrame:
    t = _tables(spark, folder)
    return join(xml_drops.flatten_readings(t.xml_drops), catalog.tag_catalog_scan(t.catalog)).select(
        "file_path", "tagno", "tagname", "timestamp1", "value", "confidence")


def join_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Readings named from the catalog; unknown ids dropped."""
    return _named_readings(spark, folder, enrich.join_tag_names)


def left_join_tag_names(spark: SparkSession, folder: str) -> DataFrame:
    """Readings named from the catalog, keeping unknown ids with a NULL tagname
    (the live job drops them)."""
    return _named_readings(spark, folder, enrich.left_join_tag_names)


def unknown_tag_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings whose tag number is not in the catalog."""
    t = _tables(spark, folder)
    return enrich.unknown_tag_readings(xml_drops.flatten_readings(t.xml_drops), catalog.tag_catalog_scan(t.catalog))


def xml_corrupt_records(spark: SparkSession, folder: str, quarantine_path: str | None = None) -> DataFrame:
    """Drops holding malformed records; the bad records' texts go to a quarantine folder."""
    path = quarantine_path or run_dir(spark, "xml_quarantine")
    bad = xml_drops.corrupt_records(_tables(spark, folder).xml_drops)
    bad.write.mode("append").parquet(path)
    return spark.read.schema(bad.schema).parquet(path).select("file_path", "modified_at").distinct()


def drop_deletion_audit(spark: SparkSession, folder: str) -> DataFrame:
    """For each drop, what became of its samples and whether it can be deleted without losing any."""
    t = _tables(spark, folder)
    return reports.drop_deletion_audit(t.xml_drops, xml_drops.parsed_records(t.xml_drops), catalog.tag_catalog_scan(t.catalog))


def distinct_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-empty drop, once."""
    return xml_drops.distinct_source_files(_tables(spark, folder).xml_drops)


def skip_empty_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Drops for which a batch writes nothing, with the reason."""
    return xml_drops.skip_empty_drops(_tables(spark, folder).xml_drops)


def file_age_filter(spark: SparkSession, folder: str, batch_time: str = PICKUP_TIME,
                    max_age_seconds: int = PICKUP_MAX_AGE_SECONDS) -> DataFrame:
    """Drops that landed within the allowed age before the batch time."""
    return xml_drops.file_age_filter(_tables(spark, folder).xml_drops, instant_lit(batch_time), max_age_seconds)


def redelivered_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Drops repeating an earlier drop byte for byte, with the original."""
    return xml_drops.redelivered_drops(_tables(spark, folder).xml_drops)


def xml_ingest_archive(spark: SparkSession, folder: str, archive_path: str | None = None,
                       batch_id: int | None = None) -> DataFrame:
    """Archive every landed drop: known-tag readings, partitioned by arrival hour.

    Malformed records are quarantined with their file and readings of unknown
    tag ids are reported, both beside the archive; the archive is returned as
    read back.  Every call adds a batch; to retry one, pass its ``batch_id``.
    """
    t = _tables(spark, folder)
    names = catalog.tag_catalog_scan(t.catalog)
    root = archive_path or run_dir(spark, "archive")
    batch_id = archive_sink.batch_identity() if batch_id is None else batch_id
    # The records feed three outputs; parse the drops once.
    records = xml_drops.parsed_records(t.xml_drops).persist()
    try:
        archive_sink.write_archive_batch(ingest.archive_rows(t.xml_drops, names, parsed=records), root, batch_id)
        xml_drops.corrupt_from_records(records).write.mode("overwrite").parquet(f"{root}_quarantine/batch_id={batch_id}")
        enrich.unknown_tag_readings(xml_drops.flatten_records(records), names).write.mode("overwrite").parquet(
            f"{root}_unknown_tags/batch_id={batch_id}")
    finally:
        records.unpersist()
    return archive_sink.read_archive(spark, root)


def archive_partition_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ingested rows as hour-partitioned Parquet (twice under one batch id,
    which must leave them once) and read them back."""
    t = _tables(spark, folder)
    rows = ingest.archive_rows(t.xml_drops, catalog.tag_catalog_scan(t.catalog))
    root = run_dir(spark, "archive")
    archive_sink.write_archive_batch(rows, root, batch_id=1)
    archive_sink.write_archive_batch(rows, root, batch_id=1)
    return archive_sink.read_archive(spark, root)


def ingest_then_snapshot(spark: SparkSession, folder: str, tick: str = TICK) -> DataFrame:
    """One batch tick as a batch: archive the drops landed by ``tick`` (arrival =
    tick), then publish the feature row at the tick over the combined archive."""
    t = _tables(spark, folder)
    drops = t.xml_drops.filter(F.col("modified_at") <= instant_lit(tick))
    rows = ingest.archive_rows(drops, catalog.tag_catalog_scan(t.catalog), arrival=instant_lit(tick))
    root = run_dir(spark, "archive")
    archive_sink.write_archive_batch(rows, root, batch_id=floor_seconds(tick))
    archive = t.archive.select(*ARCHIVE_COLUMNS).unionByName(archive_sink.read_archive(spark, root))
    row = snapshot_plan.feature_snapshot(archive, t.windows, _monitored(t), tick, DEFAULT)
    return _publish(row, run_dir(spark, "feature_table"))


def drop_tick_replay(spark: SparkSession, folder: str, after: str = TICKS_AFTER, until: str = TICKS_UNTIL) -> DataFrame:
    """Replay the live job minute by minute over the drops.

    Each drop belongs to the first whole-minute tick at or after it lands; its
    readings take the tick as arrival and are archived first.  A tick whose
    batch has readings publishes the feature row over the archive as it stood
    then.  All ticks are computed in one pass over the minute grid (see
    :mod:`sensorflow.plans.sweep`) and appended to the feature table, which is
    returned.
    """
    t = _tables(spark, folder)
    lo, hi = floor_seconds(after), floor_seconds(until)
    drops = t.xml_drops.filter((F.col("modified_at") > instant_lit(after)) & (F.col("modified_at") <= instant_lit(until)))
    rows = ingest.archive_rows(drops, catalog.tag_catalog_scan(t.catalog), arrival=ingest.minute_tick(F.col("modified_at")))
    root = run_dir(spark, "archive")
    # One batch identity for the whole replay; rows keep their own tick as arrival.
    archive_sink.write_archive_batch(rows, root, batch_id=lo)
    written = archive_sink.read_archive(spark, root)
    archive = t.archive.select(*ARCHIVE_COLUMNS).unionByName(written)
    monitored = _monitored(t)
    t0, steps = lo + 60, (hi - lo) // 60
    out = sweep.tick_features(archive, written, t.windows, monitored, t0, steps, DEFAULT)
    return _publish(out, run_dir(spark, "feature_table"))


# ---------------------------------------------------------------- feature table

def feature_table_append(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Append the feature row to an existing table whose columns are in another
    order; values land in their own named columns."""
    t = _tables(spark, folder)
    row = _snapshot(spark, folder, as_of, DEFAULT)
    tags = set(features.feature_columns(_monitored(t)))
    tag_fields = sorted((f for f in row.schema.fields if f.name in tags), key=lambda f: f.name)
    rest = [f for f in row.schema.fields if f.name not in tags]
    path = run_dir(spark, "feature_table")
    table_schema = StructType(tag_fields + rest)
    feature_table.create_empty(spark, path, table_schema)
    feature_table.append_by_name(row, path)
    return spark.read.schema(table_schema).parquet(path).select(*row.columns)


def _empty_table(spark: SparkSession, schema: StructType, name: str) -> str:
    table = f"{name}_{uuid.uuid4().hex[:10]}"
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet LOCATION '{run_dir(spark, name)}'")
    return table


def sql_insert(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Append the feature row through a temporary view and ``INSERT ... BY NAME``."""
    row = _snapshot(spark, folder, as_of, DEFAULT)
    table = _empty_table(spark, row.schema, "feature_rows")
    feature_table.sql_insert(row, table)
    return spark.table(table).select(*row.columns)


def save_as_table(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Create the feature table on first save, then append the same row again."""
    row = _snapshot(spark, folder, as_of, DEFAULT)
    table = f"feature_history_{uuid.uuid4().hex[:10]}"
    path = run_dir(spark, "feature_history")
    feature_table.save_as_table(row, table, path)
    feature_table.save_as_table(row, table, path)
    return spark.table(table).select(*row.columns)


def feature_table_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge replayed rows into the feature table keyed by snapshot time, twice;
    the rerun replaces rather than repeats."""
    # A merge reads its rows twice: kept, they are replayed once for both merges.
    rows = _replay(spark, folder, DEFAULT).drop("replay_id").persist()
    try:
        path = run_dir(spark, "feature_table")
        feature_table.merge_by_key(rows, path)
        return feature_table.merge_by_key(rows, path)
    finally:
        rows.unpersist()


def csv_export(spark: SparkSession, folder: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Export the long-form feature values as CSV with a header and read them back."""
    values = _stages(spark, folder, as_of).feature_values
    path = run_dir(spark, "csv_export")
    feature_table.csv_export(values, path)
    return feature_table.read_csv_export(spark, path, values.schema)


# ---------------------------------------------------------------- documents

def keyword_group(spark: SparkSession, folder: str) -> DataFrame:
    """Every document line containing each keyword."""
    return keywords.keyword_group(_tables(spark, folder).documents, KEYWORDS)


def archive_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Arrival hours missing inside the archive span and the rows each gap hides."""
    return reports.archive_gap_report(_tables(spark, folder).archive)

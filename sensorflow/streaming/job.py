"""The live feature job: watch a landing folder of XML drops, archive each
micro-batch and publish one feature row per batch.

Each file is read whole (``wholetext``) so a drop is one row holding its path,
landing time and body; the same record parsing as the batch ingest applies.
Every micro-batch, inside ``foreachBatch``:

1. read the dimensions again, so that a new tag or window counts from the next batch on,
2. keep malformed records in a quarantine and readings of unknown tags in a store of
   their own (see :mod:`sensorflow.sinks.set_aside`), so no file may go with data that
   is nowhere else,
3. write the archive rows under ``batch_id`` with dynamic partition overwrite,
4. unless there are none, publish the feature row at the batch time over the archive so
   far: in a folder under the same ``batch_id``, or once in a catalog table.

``foreachBatch`` is at-least-once: after a failure between the writes and the
checkpoint commit the batch runs again with the same id and the same batch time
(``current_timestamp()`` is fixed when the batch is planned), so both writes
replace their own output instead of repeating it.  Files that land while the
query is stopped are picked up from the checkpoint on restart.  Consumed files
can be deleted or moved by the file source (``cleanSource``).
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from sensorflow.config import FeatureConfig
from sensorflow.functions.names import check_distinct_columns
from sensorflow.operators.enrich import unknown_tag_readings
from sensorflow.operators.features import monitored_frame
from sensorflow.operators.reports import refuse_colliding_allowlist
from sensorflow.plans.ingest import archive_rows, minute_tick
from sensorflow.plans.snapshot import feature_snapshot
from sensorflow.plans.sweep import tick_features
from sensorflow.sinks.archive import batch_identity, read_archive, read_archive_hours, write_archive_batch
from sensorflow.sinks.feature_table import publish_once
from sensorflow.sinks.set_aside import set_aside
from sensorflow.sources.tables import ARCHIVE_COLUMNS
from sensorflow.sources.xml_drops import corrupt_from_records, drops_from_files, flatten_records, parsed_records
from sensorflow.timeutil import floor_seconds, instant_lit, previous_hours


# Spark skips files older than a week by default.
ANY_AGE = "36500d"
# Spark lists the files of a batch in a job of up to 10,000 tasks, whose results all go to the driver.
LISTING_TASKS, LISTING_TASKS_PER_CORE = "spark.sql.sources.parallelPartitionDiscovery.parallelism", 4


def drop_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None,
                max_file_age: str | None = None, clean_source: str | None = None,
                source_archive_dir: str | None = None, name_pattern: str | None = None) -> DataFrame:
    """A stream of drops (file_path, modified_at, size_bytes, body), oldest first.

    Every file is read, however old it is, unless ``name_pattern`` (a glob) or
    ``max_file_age`` excludes it.  The source remembers each file it has read for
    as long as that age, so a long-lived stream should clean its folder and set
    one; files older than that, relative to the newest seen, are then skipped.
    ``clean_source`` is ``'delete'`` or ``'archive'`` (moving files to
    ``source_archive_dir``).

    The session then lists files with a few tasks for each core, as the source lists every
    batch under the session's settings.
    """
    few = LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    spark.conf.set(LISTING_TASKS, min(few, int(spark.conf.get(LISTING_TASKS))))
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("latestFirst", False)
        .option("maxFileAge", max_file_age or ANY_AGE)
    )
    if name_pattern:
        reader = reader.option("pathGlobFilter", name_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if clean_source:
        reader = reader.option("cleanSource", clean_source)
        if source_archive_dir:
            reader = reader.option("sourceArchiveDir", source_archive_dir)
    return drops_from_files(reader.load(landing_dir).select("value", "_metadata"))


def _current(dimension: DataFrame | Callable[[], DataFrame]) -> DataFrame:
    return dimension() if callable(dimension) else dimension


@dataclass
class FeatureJob:
    """Wiring of the live job.

    ``catalog`` and ``windows`` are frames, or functions that give one, which are called
    in every batch.  ``archive`` is the archive written by earlier runs (may be
    ``None``); new batches go to ``archive_root``, malformed records and unknown readings
    beside it; feature rows to ``feature_root`` (one partition per batch id) and to the
    existing catalog table ``feature_table``.

    With ``by_landing_minute``, readings arrive at the first whole minute after their drop
    landed, not at the batch time, and a batch publishes a row for each such minute.  This
    is how a job that was down catches up with the rows it owes; a batch should then
    hold whole minutes.
    """

    catalog: DataFrame | Callable[[], DataFrame]
    windows: DataFrame | Callable[[], DataFrame]
    monitored: Sequence[tuple[int, str]]
    archive_root: str
    feature_root: str | None = None
    archive: DataFrame | None = None
    feature_table: str | None = None
    by_landing_minute: bool = False
    cfg: FeatureConfig = field(default_factory=FeatureConfig)
    # Called after the archive write of a batch and before its snapshot; tests use
    # it to stop the query between the write and the commit.
    after_archive_write: Callable[[int], None] | None = None

    @property
    def quarantine_root(self) -> str:
        return f"{self.archive_root}_quarantine"

    @property
    def unknown_root(self) -> str:
        return f"{self.archive_root}_unknown_tags"

    def archive_so_far(self, spark: SparkSession, as_of=None) -> DataFrame:
        """Earlier archive plus the batches written so far; with ``as_of`` only the
        hour folders its lookback can read are opened."""
        if as_of is None:
            written = read_archive(spark, self.archive_root)
        else:
            written = read_archive_hours(spark, self.archive_root, previous_hours(as_of, self.cfg.lookback_hours))
        parts = [p for p in (self.archive, written) if p is not None]
        out = parts[0].select(*ARCHIVE_COLUMNS)
        for p in parts[1:]:
            out = out.unionByName(p.select(*ARCHIVE_COLUMNS))
        return out

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A checkpoint keeps its stream's id; under a new one, batch numbers start again at 0.
        stream = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        identity = batch_identity(stream, batch_id)
        stamped = batch.limit(1).select(F.unix_micros("_batch_time").alias("t")).collect()
        if not stamped:
            return
        as_of = datetime.fromtimestamp(stamped[0]["t"] / 1_000_000, tz=timezone.utc)
        catalog = _current(self.catalog)
        records = parsed_records(batch).persist()
        arrival = minute_tick(F.col("modified_at")) if self.by_landing_minute else instant_lit(as_of)
        rows = archive_rows(batch, catalog, arrival=arrival, parsed=records).persist()
        try:
            corrupt_from_records(records).withColumn("batch_id", F.lit(identity).cast("bigint")).write.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(self.quarantine_root)
            set_aside(unknown_tag_readings(flatten_records(records), catalog), self.unknown_root, identity)
            span = rows.agg(F.min("processed_timestamp").alias("first"), F.max("processed_timestamp").alias("last")).first()
            if span.first is None:
                return
            write_archive_batch(rows, self.archive_root, identity)
            if self.after_archive_write is not None:
                self.after_archive_write(batch_id)
            if self.feature_root is None and self.feature_table is None:
                return
            self._publish(self._feature_rows(spark, rows, as_of, span), identity)
        finally:
            rows.unpersist()
            records.unpersist()

    def _feature_rows(self, spark: SparkSession, rows: DataFrame, as_of: datetime, span) -> DataFrame:
        windows = _current(self.windows)
        if not self.by_landing_minute:
            return feature_snapshot(self.archive_so_far(spark, as_of), windows, self.monitored, as_of, self.cfg)
        t0 = floor_seconds(span.first)
        steps = (floor_seconds(span.last) - t0) // 60 + 1
        return tick_features(self.archive_so_far(spark), rows, windows, self.monitored, t0, steps, self.cfg)

    def _publish(self, row: DataFrame, identity: int) -> None:
        if self.feature_table is not None:
            publish_once(row, self.feature_table)
        if self.feature_root is not None:
            (
                row.withColumn("batch_id", F.lit(identity).cast("bigint"))
                .coalesce(1)
                .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id").parquet(self.feature_root)
            )

    def start(self, drops: DataFrame, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
        """Start the query; ``trigger`` defaults to a 60-second processing-time tick."""
        trig = trigger or {"processingTime": "60 seconds"}
        if self.monitored:
            # Refuse an allow-list whose names would share a column, with each other or with
            # another tag of the catalog, before any batch runs.
            check_distinct_columns(name for _, name in self.monitored)
            catalog = _current(self.catalog)
            refuse_colliding_allowlist(monitored_frame(catalog.sparkSession, self.monitored), catalog)
        return (
            drops.withColumn("_batch_time", F.current_timestamp())
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", checkpoint)
            .trigger(**trig)
            .start()
        )


def run_available(job: FeatureJob, drops: DataFrame, checkpoint: str, timeout_s: float | None = None) -> None:
    """Process every file present now (and any backlog the checkpoint has not
    committed), then stop: an ``availableNow`` run of the live job."""
    query = job.start(drops, checkpoint, {"availableNow": True})
    try:
        finished = query.awaitTermination(timeout_s)
        if finished is False:
            raise TimeoutError(f"the run was stopped after {timeout_s} seconds with files left to process")
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()


def run_and_clean(job: FeatureJob, drops: Callable[[], DataFrame], landing_dir: str, checkpoint: str) -> None:
    """Like :func:`run_available`, and let the file source clean up after the last batch too.

    The source deletes or moves a batch's files when the next batch starts, and without
    new drops there is none.  So an empty drop is added to ``landing_dir``, which then is
    all that stays there.  ``drops`` opens the stream, once for each run.
    """
    run_available(job, drops(), checkpoint)
    spark = SparkSession.active()
    spark.createDataFrame([("",)], "value string").coalesce(1).write.text(f"{landing_dir}/end-{uuid.uuid4().hex[:12]}")
    run_available(job, drops(), checkpoint)

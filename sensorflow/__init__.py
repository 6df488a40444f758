"""sensorflow: plant-historian telemetry to model-ready feature rows, on Spark.

The library turns XML drops of sensor readings into an hourly Parquet archive and
publishes, for each tick, one wide row holding every monitored tag's trailing
average.  Every stage is a ``DataFrame -> DataFrame`` function so the same code
runs in batch jobs, replays and Structured Streaming micro-batches.

Modules
-------
``config``      feature-job parameters (windows, lookback, strict reading)
``functions``   column expressions: sample-time parsing, value parsing, names
``sources``     table, archive and XML-drop readers
``operators``   enrichment, deduplication, window averages, pivots, reports
``plans``       composed jobs: feature snapshot, replays, backfills, ingest
``sinks``       archive and feature-table writers
``streaming``   the live file-stream job
``jobs``        one function per published job, taking ``(spark, tables_dir)``
"""

from sensorflow.config import FeatureConfig

__all__ = ["FeatureConfig"]

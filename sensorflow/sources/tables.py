"""Named telemetry tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARCHIVE_COLUMNS = (
    "tagno", "tagname", "timestamp1", "value", "confidence", "processed_timestamp",
    "year", "month", "day", "hour",
)
ARCHIVE_DATA_COLUMNS = ARCHIVE_COLUMNS[:6]
PARTITION_COLUMNS = ("year", "month", "day", "hour")
ARCHIVE_SCHEMA = (
    "tagno string, tagname string, timestamp1 string, value string, confidence string, "
    "processed_timestamp string, year int, month int, day int, hour int"
)


class Tables:
    """Reads ``<folder>/<name>.parquet`` (a file or a partitioned folder)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}.parquet")

    @property
    def archive(self) -> DataFrame:
        return self.read("tag_archive")

    @property
    def catalog(self) -> DataFrame:
        return self.read("tag_catalog")

    @property
    def windows(self) -> DataFrame:
        return self.read("tag_windows")

    @property
    def monitored(self) -> DataFrame:
        return self.read("monitored_tags")

    @property
    def replay_times(self) -> DataFrame:
        return self.read("replay_times")

    @property
    def xml_drops(self) -> DataFrame:
        return self.read("xml_drops")

    @property
    def documents(self) -> DataFrame:
        return self.read("documents")

"""XML drops from the historian: ``<tag tagno="N">`` records of ``<tagdata>`` samples.

A drop is one file: ``file_path``, ``modified_at`` (when it landed) and ``body``.
A record is a ``<tag>`` element, found in file order whether or not the file has a
root element: it spans from ``<tag`` to the first following ``</tag>``, or to
``/>`` when the start tag closes itself.  A record that the file cuts off spans to
its end and is malformed.  Each record is parsed on its own with
``from_xml`` and a declared all-text schema, so one malformed record never hides
the good records after it and nothing is inferred (``007`` and ``5`` stay text).

Both steps are JVM expressions evaluated inside the task that holds the file;
no Python runs per record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One <tag> record: a self-closing start tag, or everything up to the first </tag> or the file's end.
TAG_RECORD = r"(?s)<tag(?=[\s/>])(?:[^>]*?/>|.*?</tag>|.*)"

# The record as the XML parser sees it: attribute tagno, repeated tagdata children
# (attribute timestamp, elements value and confidence), all kept as text.
RECORD_SCHEMA = (
    "_tagno string, "
    "tagdata array<struct<_timestamp: string, value: string, confidence: string>>, "
    "_corrupt_record string"
)
SAMPLES_TYPE = "array<struct<timestamp: string, value: string, confidence: string>>"
XML_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt_record",
    "ignoreSurroundingSpaces": "false",
}


def drops_from_files(files: DataFrame) -> DataFrame:
    """Drops from a ``wholetext`` text read: one row per file with its metadata."""
    return files.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
        F.col("_metadata.file_size").alias("size_bytes"),
        F.col("value").alias("body"),
    )


def record_spans(drops: DataFrame) -> DataFrame:
    """One row per ``<tag>`` record text, numbered in file order from 0."""
    return drops.select(
        "file_path", "modified_at",
        F.posexplode(F.regexp_extract_all(F.coalesce(F.col("body"), F.lit("")), F.lit(TAG_RECORD), 0))
        .alias("record_no", "record"),
    )


def _parse(record: Column) -> Column:
    return F.from_xml(record, RECORD_SCHEMA, XML_OPTIONS)


def parsed_records(drops: DataFrame) -> DataFrame:
    """Every record with its parse: ``tagno``, ``tagdata`` (samples) and ``well_formed``."""
    spans = record_spans(drops).withColumn("_rec", _parse(F.col("record")))
    return spans.select(
        "file_path", "modified_at", "record_no", "record",
        F.col("_rec._corrupt_record").isNull().alias("well_formed"),
        F.col("_rec._tagno").alias("tagno"),
        F.coalesce(F.col("_rec.tagdata"), F.array()).cast(SAMPLES_TYPE).alias("tagdata"),
    )


def xml_tag_records(drops: DataFrame) -> DataFrame:
    """Well-formed records: file_path, tagno and the list of samples (empty without any)."""
    return parsed_records(drops).filter("well_formed").select("file_path", "tagno", "tagdata")


def flatten_readings(drops: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """One flat reading per sample of every well-formed record, texts as written."""
    return flatten_records(parsed_records(drops), keep_file_time)


def flatten_records(records: DataFrame, keep_file_time: bool = False) -> DataFrame:
    """:func:`flatten_readings` from already parsed records."""
    recs = records.filter("well_formed")
    extra = ["modified_at"] if keep_file_time else []
    return recs.select("file_path", *extra, "tagno", F.explode("tagdata").alias("_s")).select(
        "file_path", *extra, "tagno",
        F.col("_s.timestamp").alias("timestamp1"), F.col("_s.value").alias("value"),
        F.col("_s.confidence").alias("confidence"),
    )


def corrupt_records(drops: DataFrame) -> DataFrame:
    """Malformed records with their file and text, for the quarantine."""
    return corrupt_from_records(parsed_records(drops))


def corrupt_from_records(records: DataFrame) -> DataFrame:
    """:func:`corrupt_records` from already parsed records."""
    return records.filter(~F.col("well_formed")).select("file_path", "modified_at", "record_no", "record")


def xml_corrupt_records(drops: DataFrame) -> DataFrame:
    """Drops holding at least one malformed record: file_path and modified_at."""
    return corrupt_records(drops).select("file_path", "modified_at").distinct()


def skip_empty_drops(drops: DataFrame) -> DataFrame:
    """Drops that yield no reading, with the reason: 'empty', 'no_records' or 'no_samples'."""
    per_file = parsed_records(drops).groupBy("file_path").agg(
        F.max((F.col("well_formed") & (F.size("tagdata") > 0)).cast("int")).alias("_has_samples")
    )
    blank = F.coalesce(F.col("body"), F.lit("")).rlike(r"^\s*$")
    return (
        drops.select("file_path", "body").join(per_file, "file_path", "left")
        .select(
            "file_path",
            F.when(blank, "empty")
            .when(F.col("_has_samples").isNull(), "no_records")
            .when(F.col("_has_samples") == 0, "no_samples")
            .alias("reason"),
        )
        .filter(F.col("reason").isNotNull())
    )


def distinct_source_files(drops: DataFrame) -> DataFrame:
    """Each non-empty drop a batch consumed, once."""
    return drops.filter(F.col("size_bytes") > 0).select("file_path").distinct()


def file_age_filter(drops: DataFrame, batch_time: Column, max_age_seconds: int) -> DataFrame:
    """Drops that landed within ``max_age_seconds`` before the batch time, bounds included."""
    lo = batch_time - F.make_interval(secs=F.lit(max_age_seconds))
    return drops.filter((F.col("modified_at") >= lo) & (F.col("modified_at") <= batch_time)).select(
        "file_path", "modified_at"
    )


def redelivered_drops(drops: DataFrame) -> DataFrame:
    """Drops repeating the exact body of an earlier drop, with the earliest original.

    Bodies are compared through their SHA-256 digest and length, so only small
    keys are shuffled; the earliest drop per body is a partial-aggregated
    ``min``, so a body delivered many times is combined before the shuffle.
    Ties on landing time go to the smaller path.  Empty bodies are never copies.
    """
    keyed = drops.filter(F.length("body") > 0).select(
        "file_path", "modified_at", F.sha2("body", 256).alias("_digest"), F.length("body").alias("_len")
    )
    first = keyed.groupBy("_digest", "_len").agg(
        F.min(F.struct("modified_at", "file_path")).alias("_first")
    )
    return (
        keyed.join(first, ["_digest", "_len"])
        .filter(F.struct("modified_at", "file_path") > F.col("_first"))
        .select("file_path", F.col("_first.file_path").alias("original_path"))
    )

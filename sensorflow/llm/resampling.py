"""Quality selection by importance resampling.

Bags of hashed words and word pairs are counted over good documents and over the whole corpus.
The ratio of the two smoothed models, shrunk where counts are too few to tell them apart, weighs
every document, and the documents with the largest weights after adding Gumbel noise form a sample
without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import ASCII_LOWER, RollingHash, byte_class, mix, text_blocks, word_spans
from sensorflow.llm.tables import written

BUCKET_BITS = 18
BUCKETS = 1 << BUCKET_BITS
#: Good documents that the target model is counted over, chosen by a hash of their id.
TARGET_DOCUMENTS = 20_000
#: Part of the raw model that is mixed into the target's: a word that the target lacks has the same ratio in any corpus.
RAW_SHARE = 0.001
#: Evidence against equal models, as a likelihood ratio statistic, at which a bucket's log ratio counts half.
HALF_EVIDENCE = 20
#: Bins of one step of the search for the smallest key of the sample.
BINS = 4096

_WORDS = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_MARKS = byte_class((0x21, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7E))


def _features(text: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, row of each feature, bucket)``: words, word pairs and runs of marks of blocks of texts."""
    for first, data, offsets in text_blocks(text):
        lowered = ASCII_LOWER[data]
        hashes = RollingHash(lowered)
        starts, ends, words_at = word_spans(lowered, offsets, _WORDS)
        words = hashes.ranges(starts, ends)
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(words_at))
        together = row[1:] == row[:-1]
        pairs = mix(words[:-1] * np.uint64(3) + words[1:])[together]
        starts, ends, marks_at = word_spans(lowered, offsets, _MARKS)
        marks = hashes.ranges(starts, ends)
        # Pairs, most of them rare, have the upper half of the buckets to themselves.
        bucket = np.concatenate([words, pairs, marks]) >> np.uint64(65 - BUCKET_BITS)
        bucket[len(words) : len(words) + len(pairs)] += np.uint64(BUCKETS // 2)
        rows = [row, row[1:][together], np.repeat(np.arange(len(offsets) - 1), np.diff(marks_at))]
        yield first, np.concatenate(rows), bucket.astype(np.int64)


def _bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for _, _, bucket in _features(batch.column(0)):
            counts += np.bincount(bucket, minlength=BUCKETS)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(counts[used])], names=["bucket", "n"])


def count_features(docs: DataFrame) -> np.ndarray:
    """Occurrences of every bucket over all of ``docs``; summed in each task before the shuffle."""
    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(_bucket_counts, "bucket int, n bigint")
    counts = np.zeros(BUCKETS)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def log_ratios(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log ratio of target to raw probability for every bucket, shrunk towards 0 the less its counts prove.

    The many rare words would otherwise drown the few that tell good from bad. The ratios are
    shifted to average 0 over the target's own words, so that a good document weighs about 0 at
    any length.
    """
    expected = raw / max(raw.sum(), 1) * target.sum()
    ratios = np.zeros(len(raw))
    used = expected > 0
    n, e = target[used], expected[used]
    evidence = 2 * np.maximum(n * np.log(np.maximum(n, 1) / e) - n + e, 0)
    ratios[used] = np.log((n + RAW_SHARE * e) / (e + RAW_SHARE * e)) * evidence**4 / (evidence**4 + HALF_EVIDENCE**4)
    return ratios - (target * ratios).sum() / max(target.sum(), 1)


def score(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight``, the summed log ratios of a document's words and word pairs."""
    shared = docs.sparkSession.sparkContext.broadcast(ratios)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weight = np.zeros(batch.num_rows)
            for first, row, bucket in _features(batch.column(1)):
                sums = np.bincount(row, weights=shared.value[bucket])
                weight[first : first + len(sums)] = sums
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(weight)], names=["doc_id", "log_weight"])

    return docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(weigh, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, log_weight double")


def top_by_key(scored: DataFrame, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``key``, without sorting the table.

    Histograms narrow down the smallest key that belongs to the sample; rows that tie with it stay.
    """
    low, high = scored.agg(F.min("key"), F.max("key")).first()
    if low is None or count <= 0:
        return scored.limit(0)
    above = 0  # rows over the current range
    while True:
        inside = scored.where(F.col("key").between(low, high))
        width = (high - low) / BINS
        if width == 0 or low + width == low:
            return scored.where(F.col("key") >= low)
        place = F.least(F.floor((F.col("key") - low) / width), F.lit(BINS - 1))
        bins = {r.place: r for r in inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high")).collect()}
        for number in sorted(bins, reverse=True):
            if above + bins[number].n >= count:
                break
            above += bins[number].n
        else:
            return scored
        low, high = bins[number].low, bins[number].high
        if above + bins[number].n == count:
            return scored.where(F.col("key") >= low)


def resample(docs: DataFrame, labels: DataFrame, share: float | None = None, target_documents: int = TARGET_DOCUMENTS, seed: int = 1) -> DataFrame:
    """Sample documents (``doc_id``, ``text``) that read like good ones, without replacement.

    Good documents are those that ``labels`` (``doc_id``, ``quality``, ``toxic``) calls of quality
    and not toxic. ``share`` of the corpus is kept; by default as much as the labels call good.

    Returns ``doc_id``, ``log_weight`` and the ``key`` it was chosen by. A null or empty text has
    weight 0. Repeated rows have the same key and stay or go together. Without good labels the
    weights are all 0, and without any labels every document is kept.
    """
    good = (F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)
    n_labels, n_good = labels.where("quality is not null").agg(F.count("*"), F.count_if(good)).first()
    sample = labels.where(good).select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_documents)
    raw = count_features(docs)
    target = count_features(docs.join(F.broadcast(sample), "doc_id", "left_semi"))
    ratios = log_ratios(target, raw) if target.sum() else np.zeros(BUCKETS)
    # A standard Gumbel number for each document, from a hash of its id: a rerun draws the same.
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    scored = written(score(docs, ratios).withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "resampling")
    share = share if share is not None else n_good / n_labels if n_labels else 1.0
    return top_by_key(scored, round(share * scored.count()))

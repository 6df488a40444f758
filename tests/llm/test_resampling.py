"""The sample has the size asked for and prefers good documents."""

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm.jobs import quality_sample
from sensorflow.llm.resampling import log_ratios, resample, top_by_key


def test_top_by_key_is_exact(spark):
    rows = spark.range(5000).select("id", (F.pmod(F.xxhash64("id"), F.lit(900)) ** 5).alias("key"))
    keys = sorted((r.key for r in rows.collect()), reverse=True)
    for count in (0, 1, 700, 4999, 5000):
        found = sorted((r.key for r in top_by_key(rows, count).collect()), reverse=True)
        assert found == ([k for k in keys if k >= keys[count - 1]] if count else [])


def test_bad_documents_are_left_out(spark):
    # Made-up texts: good ones speak of bread, bad ones of slots.
    docs = spark.createDataFrame([(i, ("spin the slots " if i % 4 == 0 else "bake the bread ") * 20, "x") for i in range(400)] + [(900, None, "x"), (901, "", "x")], "doc_id bigint, text string, key string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0), 0) for i in range(200)], "doc_id bigint, quality int, toxic int")
    kept = {r.doc_id for r in resample(docs, labels, share=0.7).collect()}
    assert len(kept) == 281 and not {i for i in kept if i < 900 and i % 4 == 0}


def test_words_that_good_documents_lack_count_at_every_size():
    for size in (1, 10, 100):
        # The last word is common in the corpus and absent from good documents; the one before differs by chance.
        ratios = log_ratios(np.array([20_000, 10_000, 16, 0]) * [size, size, 1, size], np.array([60_000, 30_000, 45, 50]) * [size, size, 1, size])
        assert ratios[3] < -2 and np.abs(ratios[:3]).max() < 0.1


def test_without_labels_all_stay(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    assert resample(docs, labels).count() == 2 and resample(docs.limit(0), labels).count() == 0


def test_job_drops_most_of_the_bad(spark, sf01):
    kept = quality_sample(spark, sf01).select("doc_id")
    labels = spark.read.parquet(f"{sf01}/labels.parquet").withColumn("good", F.expr("quality = 1 and toxic = 0"))
    share = {r.good: r.kept for r in labels.join(kept.withColumn("in", F.lit(1)), "doc_id", "left").groupBy("good").agg((F.count("in") / F.count("*")).alias("kept")).collect()}
    assert share[True] > 0.8 and share[False] < 0.6


def test_job_drops_most_of_the_toxic_from_a_small_table(spark, sf01):
    toxic = spark.read.parquet(f"{sf01}/labels.parquet").where("toxic = 1")
    assert toxic.join(quality_sample(spark, sf01), "doc_id", "left_semi").count() < 0.4 * toxic.count()

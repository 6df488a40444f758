"""Languages are told apart on documents that the model hasn't seen."""

import tracemalloc

from pyspark.sql import functions as F

from sensorflow.llm import language
from sensorflow.llm.jobs import document_languages


def test_held_out_accuracy(spark, sf01):
    found = document_languages(spark, sf01)
    assert found.columns == ["doc_id", "held_out", "lang_pred", "score"]
    truth = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = found.where("held_out").join(truth, "doc_id").collect()
    assert len(rows) > 100 and sum(r.lang == r.lang_pred for r in rows) / len(rows) > 0.97
    assert all(0 <= r.score <= 1 for r in rows)


def test_texts_without_letters_are_undetermined(spark):
    labelled = spark.createDataFrame([("the cat and the dog", "en"), ("le chat et le chien", "fr"), (None, "en"), ("12", "fr"), ("x", None)], "text string, lang string")
    model = language.train(labelled)
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "12 %"), (4, "the dog " * 9000), (5, "le chien")], "score bigint, text string")
    rows = {r.carried.score: r for r in language.identify(docs, model).collect()}
    assert [rows[i].lang_pred for i in range(1, 6)] == ["und", "und", "und", "en", "fr"]
    assert rows[1].score == 0 and model.languages == ["en", "fr"]


def test_without_labels_all_is_undetermined(spark):
    model = language.train(spark.createDataFrame([], "text string, lang string"))
    docs = spark.createDataFrame([(1, "word")], "doc_id bigint, text string")
    assert language.identify(docs, model).first().lang_pred == "und"


def test_training_takes_little_memory(spark):
    text = F.repeat(F.sha2(F.col("id").cast("string"), 256), 70)
    labelled = spark.range(1600).select(text.alias("text"), F.concat(F.lit("x"), F.col("id") % 4).alias("lang"))
    tracemalloc.start()
    try:
        assert len(language.train(labelled).languages) == 4
        assert tracemalloc.get_traced_memory()[1] < 100e6
    finally:
        tracemalloc.stop()

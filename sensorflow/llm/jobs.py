"""One function per published corpus job, called as ``job(spark, tables_folder)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorflow.llm import (
    decontamination,
    hard_negatives,
    html_text,
    language,
    near_duplicates,
    neighbours,
    packing,
    repeats,
    resampling,
    surrogates,
    token_alignment,
    token_files,
    urls,
)

#: Verdict, host and beginning of the path; a rule covers the host's subdomains too.
URL_RULES = [
    ("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"), ("block", "com", "/de/"),
]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def tokenizer_definition(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """JSON text of a tokenizer; its folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"), tokenizer_definition())


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and of which items."""
    found = decontamination.find_passages(
        _table(spark, folder, "documents").select("doc_id", "text"), _table(spark, folder, "benchmark"), carry=["doc_id"])
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, run: n + run["last"] - run["first"] + 1)
    return found.select(
        "carried.doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's host, path and verdict, by the listed rules or else by its path template."""
    return urls.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one."""
    found = neighbours.nearest_neighbours(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)
    return found.select("query_id", "rank", "vec_id", "score")


def _held_out(doc_id: str = "doc_id"):
    """A fifth of the documents, by a checksum of their id, is kept from training."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language as predicted from its text alone."""
    docs = _table(spark, folder, "documents")
    model = language.train(docs.where(~_held_out()).select("text", "lang"))
    return language.identify(docs, model, carry=["doc_id"]).select(
        "carried.doc_id", F.coalesce(_held_out("carried.doc_id"), F.lit(False)).alias("held_out"), "lang_pred", "score")


def quality_sample(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that read like those labelled good, as many as the labels suggest."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every page, without menus, notices and other boilerplate."""
    pages = _table(spark, folder, "pages")
    found = html_text.extract_text(pages, html_text.train(pages), carry=["page_id", "url"])
    return found.select("carried.page_id", "carried.url", "text", F.char_length("text").cast("bigint").alias("n_chars"))


def pseudonymized_documents(spark: SparkSession, folder: str, key: str = "corpus") -> DataFrame:
    """All documents with personal data replaced by surrogates; keep ``key`` secret in production."""
    docs = surrogates.pseudonymize(_table(spark, folder, "documents"), key)
    return docs.withColumn("n_chars", F.char_length("text").cast("bigint"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's number of shingles and the first document of its class of near copies."""
    return near_duplicates.duplicate_classes(_table(spark, folder, "documents").select("doc_id", "text"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occur earlier."""
    found = repeats.remove_repeats(_table(spark, folder, "documents"), carry=["doc_id"])
    removed = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, span: n + span["end"] - span["start"])
    return found.select(
        "carried.doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place and checksum, as read back from compact files of its token ids."""
    files = token_files.write_token_files(_table(spark, folder, "documents"), tokenizer_definition("word_bpe_49k.json"))
    return token_files.read_token_files(spark, files).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def token_alignment_scores(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """How well each document's tokens in one vocabulary match those in another, by counts over all documents."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    documents, _ = token_alignment.align_tokens(_table(spark, folder, "documents"), tokenizer_definition(folder=tokenizers), pieces)
    return documents.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def hard_negatives_of_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth vector, scored on components in 256ths.

    Every seventh label is moved on by one, which stands for labelling mistakes.
    """
    vectors = _table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    # Numbers that aren't finite stay as they are; flooring would make whole numbers of them.
    whole = lambda x: F.when(F.isnan(x) | (F.abs(x) == float("inf")), x).otherwise(F.floor(256 * x).cast("double"))
    scaled = F.transform(F.col("embedding").cast("array<double>"), whole)
    return hard_negatives.mine_hard_negatives(vectors.select("vec_id", label.alias("label"), scaled.alias("embedding")), F.col("vec_id") % 50 == 0)

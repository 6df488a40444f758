"""Token ids in compact files from which single documents are read quickly.

The ids of every document are compressed on their own, with a zstandard dictionary that all of them
share and that was trained on such id arrays; short documents profit most. Files hold blocks of
documents in the order of their ids. A block names the dictionary by its hash and keeps an index of
the documents in it, so a reader opens only the blocks that it needs and unpacks only the documents
that it asked for.

Spark writes the files (Parquet, a block to a row), so they can lie in any store that it reaches,
and a lost or repeated task leaves no half of a file behind.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import text_blocks
from sensorflow.llm.tables import written
from sensorflow.llm.tokens import SpacedTokenizer
from sensorflow.session import run_dir

DOCUMENT_END = 1
LEVEL = 3
DICTIONARY_BYTES = 1 << 16
#: The dictionary is trained on about so many documents, drawn evenly, and so many passages of each.
SAMPLED_DOCUMENTS, PASSAGES, PASSAGE_IDS = 1000, 4, 1024
#: Compressed size of a block and of a file, which only a longer document exceeds.
BLOCK_BYTES, FILE_BYTES = 1 << 16, 64 << 20

_ENTRY = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("at", pa.int64()), ("size", pa.int64())])
_BLOCK_SCHEMA = (
    "file int, block int, first_doc bigint, last_doc bigint, n_tokens bigint, dictionary string, "
    "documents array<struct<doc_id: bigint, start: bigint, n_tokens: bigint, at: bigint, size: bigint>>, frames binary")

_tokenizers: dict[int, SpacedTokenizer] = {}


def _tokenizer(definition: str) -> SpacedTokenizer:
    """One tokenizer for each Python worker, which serves task after task."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = SpacedTokenizer(definition)
    return _tokenizers[key]


def _id_arrays(column: pa.Array, definition: str, end_id: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """``(first row, ids of each row)`` for blocks of texts, with the end token."""
    for first_row, data, offsets in text_blocks(column):
        ids, at = _tokenizer(definition).encode(data, offsets)
        ended = np.insert(ids, at[1:], end_id).astype("<u4")
        yield first_row, np.split(ended, at[1:-1] + np.arange(1, len(at) - 1))


def _trained_dictionary(docs: DataFrame, definition: str, end_id: int) -> bytes:
    """A dictionary for the serialized ids of ``docs``; empty if there are none."""

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, arrays in _id_arrays(batch.column(0), definition, end_id):
                found = []
                for ids in arrays:
                    starts = range(0, len(ids), max(PASSAGE_IDS, -(-len(ids) // PASSAGES)))
                    found += [ids[start : start + PASSAGE_IDS].tobytes() for start in starts]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], names=["passage"])

    share = min(1.0, SAMPLED_DOCUMENTS / max(docs.count(), 1))
    samples = [bytes(row.passage) for row in docs.select("text").sample(share, seed=13).mapInArrow(passages, "passage binary").collect()]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too few samples to learn from: they are the dictionary
        return b"".join(samples)[-DICTIONARY_BYTES:]


def _shared(dictionary: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(dictionary) if len(dictionary) >= 8 else None


def _blocks(batches: Iterator[pa.RecordBatch], dictionary: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    """One file's sorted documents (``doc_id``, ``n_tokens``, ``frame``), put together in blocks."""
    file, block, start, at = TaskContext.get().partitionId(), 0, 0, 0
    entries: list[dict] = []
    frames: list[bytes] = []

    def flush() -> pa.RecordBatch:
        known = [e["doc_id"] for e in entries if e["doc_id"] is not None]
        row = [file, block, min(known, default=None), max(known, default=None), sum(e["n_tokens"] for e in entries), dictionary, entries, b"".join(frames)]
        types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(_ENTRY), pa.binary()]
        names = ["file", "block", "first_doc", "last_doc", "n_tokens", "dictionary", "documents", "frames"]
        return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=names)

    for batch in batches:
        for doc_id, n_tokens, frame in zip(*(c.to_pylist() for c in batch.columns)):
            if entries and at + len(frame) > block_bytes:
                yield flush()
                block, at, entries, frames = block + 1, 0, [], []
            entries.append({"doc_id": doc_id, "start": start, "n_tokens": n_tokens, "at": at, "size": len(frame)})
            frames.append(frame)
            start, at = start + n_tokens, at + len(frame)
    if entries:
        yield flush()


def write_token_files(docs: DataFrame, tokenizer_definition: str, folder: str | None = None, end_id: int = DOCUMENT_END,
                      block_bytes: int = BLOCK_BYTES, file_bytes: int = FILE_BYTES) -> str:
    """Write the ids of all ``docs`` (``doc_id``, ``text``), in the order of ``doc_id``, and return the folder.

    ``tokenizer_definition`` is the JSON text of a tokenizer that drops white space. Every document
    ends with ``end_id``; a null or empty text is that id alone. Repeated rows are all written, rows
    without a ``doc_id`` come first, and other columns are ignored. An empty table gives files
    without documents. ``folder`` must be new; by default it is one below the shared folder.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "token-files")
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    definition = spark.sparkContext.broadcast(tokenizer_definition)

    dictionary = _trained_dictionary(docs, tokenizer_definition, end_id)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, dictionary)], "dictionary string, content binary").write.parquet(f"{folder}/dictionaries")

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _shared(dictionary)
        if shared is not None:
            shared.precompute_compress(level=LEVEL)
        compressor = zstandard.ZstdCompressor(level=LEVEL, dict_data=shared)
        for batch in batches:
            for first_row, arrays in _id_arrays(batch.column(1), definition.value, end_id):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, len(arrays)), pa.array([len(ids) for ids in arrays], pa.int64()),
                     pa.array([compressor.compress(ids.tobytes()) for ids in arrays], pa.binary())],
                    names=["doc_id", "n_tokens", "frame"])

    # The place in this table tells rows with equal ids apart, so that they can go to several files.
    frames = written(docs.mapInArrow(compress, "doc_id bigint, n_tokens bigint, frame binary"), "frames")
    files = 1 + (frames.agg(F.sum(F.octet_length("frame"))).first()[0] or 0) // file_bytes
    placed = frames.withColumn("place", F.monotonically_increasing_id())
    ordered = placed.repartitionByRange(files, "doc_id", "place").sortWithinPartitions("doc_id", "place")
    blocks = ordered.drop("place").mapInArrow(lambda batches: _blocks(batches, name, block_bytes), _BLOCK_SCHEMA)
    # Small row groups let a reader skip most of a file, and take little memory.
    blocks.write.option("parquet.block.size", 128 * block_bytes).parquet(f"{folder}/blocks")
    return folder


def read_token_files(spark: SparkSession, folder: str, doc_ids: list[int] | None = None) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` are little-endian unsigned 32-bit numbers, the end token included. With ``doc_ids`` only
    the blocks that may hold these documents are read, and only the documents themselves unpacked.
    """
    contents = {row.dictionary: bytes(row.content) for row in spark.read.parquet(f"{folder}/dictionaries").collect()}
    blocks = spark.read.schema(_BLOCK_SCHEMA).parquet(f"{folder}/blocks")
    # One row for each file of the folder.
    ahead = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    totals = blocks.groupBy("file").agg(F.sum("n_tokens").alias("n")).select("file", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("ahead"))
    documents = F.col("documents")
    if doc_ids is not None:
        near = [(F.col("first_doc") <= i) & (F.col("last_doc") >= i) for i in doc_ids]
        blocks = blocks.where(reduce(lambda a, b: a | b, near, F.lit(False)))
        documents = F.filter(documents, lambda d: d["doc_id"].isin(doc_ids))
    frame = lambda d: F.substring(F.col("frames"), (d["at"] + 1).cast("int"), d["size"].cast("int"))
    entries = F.transform(documents, lambda d: F.struct(
        d["doc_id"].alias("doc_id"), (d["start"] + F.col("ahead")).alias("start"), d["n_tokens"].alias("n_tokens"),
        F.col("dictionary").alias("dictionary"), frame(d).alias("frame")))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        readers = {name: zstandard.ZstdDecompressor(dict_data=_shared(content)) for name, content in contents.items()}
        for batch in batches:
            doc_id, start, n_tokens, names, packed = batch.columns
            # A few documents at a time: unpacked ids take several times the room.
            for low in range(0, len(batch), 1000):
                own = slice(low, low + 1000)
                ids = [readers[name].decompress(frame) for name, frame in zip(names[own].to_pylist(), packed[own].to_pylist())]
                yield pa.RecordBatch.from_arrays([doc_id[own], start[own], n_tokens[own], pa.array(ids, pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return blocks.join(F.broadcast(totals), "file").select(F.inline(entries)).mapInArrow(
        unpack, "doc_id bigint, start bigint, n_tokens bigint, ids binary")

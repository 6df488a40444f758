"""Packing documents into training sequences of a fixed token length.

Every partition packs its own documents best-fit, longest first. Nearly full sequences are done;
the underfull ones are merged along a tree, as items of further best-fit rounds over ever fewer
partitions, so no task ever holds more than a bounded number of them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import text_blocks
from sensorflow.llm.tokens import WordTokenizer
from sensorflow.llm.tables import written

SEQUENCE_TOKENS = 2048
#: A sequence with at most this many free places is nearly full.
NEARLY_FULL = 16
#: Underfull sequences that one task of a merging round packs.
ITEMS_PER_TASK = 50_000
DOCUMENT_END = 0

_PIECE = "struct<doc_id: bigint, piece: int, start: bigint, length: bigint, ids_crc32: bigint, offset: bigint>"
_BIN_SCHEMA = f"used int, members array<{_PIECE}>, done boolean"

_tokenizers: dict[int, WordTokenizer] = {}


def _tokenizer(definition: str) -> WordTokenizer:
    """One tokenizer for each Python worker, which serves task after task."""
    key = hash(definition)
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = WordTokenizer(definition)
    return _tokenizers[key]


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of every item: largest items first, each into the fullest bin that still holds it."""
    bins = np.empty(len(sizes), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has r free places
    opened = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, opened
            opened += 1
        bins[item] = chosen
        by_room[room - size].append(chosen)
        rooms |= 1 << (room - size)
    return bins


def _pieces(batches: Iterator[pa.RecordBatch], definition: str, capacity: int) -> np.ndarray:
    """``doc_id, piece, start, length, ids_crc32`` of the pieces of all documents, one column each."""
    tokenizer = _tokenizer(definition)
    found = []
    for batch in batches:
        doc_ids = batch.column(0)
        doc_ids = np.asarray(doc_ids.fill_null(-1)) if doc_ids.null_count else np.asarray(doc_ids)
        for first_row, data, offsets in text_blocks(batch.column(1)):
            ids, at = tokenizer.encode(data, offsets)
            for row in range(len(at) - 1):
                own = np.append(ids[at[row] : at[row + 1]], np.uint32(DOCUMENT_END)).astype("<u4")
                end = len(own) % capacity or capacity
                start = 0
                for piece in range(-(-len(own) // capacity)):
                    crc = zlib.crc32(own[start:end].tobytes())
                    found.append((doc_ids[first_row + row], piece, start, end - start, crc))
                    start, end = end, end + capacity
    return np.array(found, np.int64).reshape(-1, 5)


def _bins(columns: np.ndarray, offsets: np.ndarray, capacity: int, nearly_full: int) -> pa.RecordBatch:
    """Arrow rows of bins whose members' six columns lie one bin after another."""
    used = np.add.reduceat(columns[:, 3], offsets[:-1])
    types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
    names = ("doc_id", "piece", "start", "length", "ids_crc32", "offset")
    members = pa.StructArray.from_arrays([pa.array(columns[:, i], t) for i, t in enumerate(types)], names=names)
    return pa.RecordBatch.from_arrays(
        [pa.array(used, pa.int32()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), members), pa.array(capacity - used <= nearly_full)],
        names=["used", "members", "done"],
    )


def _pack(columns: np.ndarray, items: np.ndarray, capacity: int, nearly_full: int) -> Iterator[pa.RecordBatch]:
    """Best-fit items (the runs of rows that ``items`` counts) and emit the bins in slices."""
    if not len(items):
        return
    first = np.cumsum(items) - items
    sizes = np.add.reduceat(columns[:, 3], first)
    chosen = np.repeat(best_fit(sizes, capacity), items)
    order = np.argsort(chosen, kind="stable")
    columns, chosen = columns[order], chosen[order]
    starts = np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))
    ahead = np.cumsum(columns[:, 3]) - columns[:, 3]
    offset = ahead - np.repeat(ahead[starts], np.diff(np.append(starts, len(chosen))))
    columns = np.column_stack([columns[:, :5], offset])
    bounds = np.append(starts, len(chosen))
    for low in range(0, len(starts), 10_000):
        own = bounds[low : low + 10_001]
        yield _bins(columns[own[0] : own[-1]], own - own[0], capacity, nearly_full)


def _merge(batches: Iterator[pa.RecordBatch], capacity: int, nearly_full: int) -> Iterator[pa.RecordBatch]:
    columns, items = [], []
    for batch in batches:
        members = batch.column("members")
        flat = members.flatten()
        columns.append(np.column_stack([np.asarray(flat.field(i)).astype(np.int64) for i in range(5)]))
        items.append(np.diff(np.asarray(members.offsets)))
    if columns:
        yield from _pack(np.concatenate(columns), np.concatenate(items), capacity, nearly_full)


def pack_documents(docs: DataFrame, tokenizer_definition: str, capacity: int = SEQUENCE_TOKENS,
                   nearly_full: int = NEARLY_FULL, items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """Place every document of ``docs`` (``doc_id``, ``text``) in sequences of ``capacity`` tokens.

    A document is the ids of its text and an end token; only a longer one is cut, into pieces of
    ``capacity`` ids of which the first may be shorter. Returns one row per piece: ``doc_id``,
    ``piece``, ``start`` and ``length`` within the document's ids, ``ids_crc32`` of those ids as
    little-endian unsigned 32-bit numbers, ``sequence_id`` and ``offset`` in that sequence.

    A null or empty text is one end token. Repeated rows are packed each on their own; a null
    ``doc_id`` counts as -1. Other columns are ignored, and an empty table gives no rows.
    ``tokenizer_definition`` is the JSON text of a byte-level BPE.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_definition)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, shared.value, capacity)
        yield from _pack(pieces, np.ones(len(pieces), np.int64), capacity, nearly_full)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _merge(batches, capacity, nearly_full)

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    bins = written(rows.mapInArrow(pack_partition, _BIN_SCHEMA), "packing-0")
    full = bins.where("done")
    underfull = bins.where("not done")
    left = underfull.count()
    for level in range(1, 64):
        tasks = -(-left // items_per_task)
        if left < 2:
            break
        # Rows are dealt out by their place in the written table, evenly whatever they hold.
        dealt = underfull.withColumn("deal", F.pmod(F.monotonically_increasing_id(), F.lit(tasks)))
        merged = written(dealt.repartition(tasks, "deal").drop("deal").mapInArrow(merge_partition, _BIN_SCHEMA), f"packing-{level}")
        full = full.unionByName(merged.where("done"))
        underfull = merged.where("not done")
        before, left = left, underfull.count()
        if tasks == 1 or left > 0.95 * before:
            break
    sequences = full.unionByName(underfull).withColumn("sequence_id", F.monotonically_increasing_id())
    return sequences.select("sequence_id", F.explode("members").alias("m")).select(
        "m.doc_id", "m.piece", "m.start", "m.length", "m.ids_crc32", "sequence_id", "m.offset")

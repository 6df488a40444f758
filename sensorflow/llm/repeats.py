"""Removing long byte strings that occur earlier in the corpus.

Every string of the least length has an anchor: its short window with the smallest hash. Equal
strings have equal anchors, so texts are compared around anchors that occur more than once. Where
whole surroundings agree, all but the first are repeats; the others are sorted in shards, each with
a suffix array whose neighbours' common prefixes show the strings that occur more than once. An anchor
with more surroundings than a shard holds has its strings compared by their hashes, dealt to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import RollingHash, text_blocks
from sensorflow.llm.suffixes import common_prefixes, suffix_array
from sensorflow.llm.tables import written

LEAST_BYTES = 100
ANCHOR_BYTES = 24
#: Anchors that a task compares before they are shuffled.
LOCAL_ANCHORS = 500_000
#: Bytes of surroundings that share a suffix array, which takes about a hundred times as much memory. Those of one
#: anchor are never parted; an anchor with more than that is crowded and not sorted.
SHARD_BYTES = 1 << 20
#: Texts that are cut at once.
CUT_ROWS = 500

_SURROUNDINGS = "anchor bigint, around bigint, id bigint, crc bigint, start int, end int, gone boolean"
_SPANS = "array<struct<start: int, end: int>>"


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    covered = 1
    while covered * 2 <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    return np.minimum(values[: len(values) - (width - covered)], values[width - covered :])


def _anchored(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """``row, anchor, around, start, end``: runs of strings with the same anchor, and their surroundings."""
    found = []
    step = 4 << 20
    for base in range(0, max(len(data) - LEAST_BYTES + 1, 0), step):
        part = data[base : base + step + LEAST_BYTES - 1]
        hashes = RollingHash(part)
        windows = hashes.windows(ANCHOR_BYTES)
        place_bits = np.uint64(24)
        ranked = (windows >> place_bits << place_bits) | np.arange(len(windows), dtype=np.uint64)
        anchor = (_smallest(ranked, LEAST_BYTES - ANCHOR_BYTES + 1) & np.uint64((1 << 24) - 1)).astype(np.int64)
        start = np.arange(len(anchor))
        row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[base : base + len(anchor)]
        inside = start + base + LEAST_BYTES <= offsets[row + 1]
        start, anchor, row = start[inside], anchor[inside], row[inside]
        if not len(start):
            continue
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]))
        first, last = start[new], start[np.append(new[1:], True)] + LEAST_BYTES
        origin = base - offsets[row[new]]
        found.append(np.stack([row[new], windows[anchor[new]].view(np.int64), hashes.ranges(first, last).view(np.int64), first + origin, last + origin]))
    return found


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Surroundings of all anchors; those that repeat within the task are marked as gone at once."""
    waiting, size = [], 0

    def flush() -> pa.RecordBatch:
        rows = np.concatenate(waiting, axis=1)
        waiting.clear()
        anchor, around, ids, crc, start, end = rows[:, np.lexsort(rows[[4, 3, 2, 1, 0]])]
        new = np.append(True, (anchor[1:] != anchor[:-1]) | (around[1:] != around[:-1]))
        first = np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))
        gone = (ids != ids[first]) | (crc != crc[first]) | (start != start[first])
        # Spans that go and overlap in one text become one row.
        order = np.lexsort((start[gone], crc[gone], ids[gone]))
        g_id, g_crc, g_start, g_end = (c[gone][order] for c in (ids, crc, start, end))
        apart = np.append(True, (g_id[1:] != g_id[:-1]) | (g_crc[1:] != g_crc[:-1]) | (g_start[1:] > g_end[:-1]))[: len(g_id)]
        final = np.append(apart[1:], True)[: len(g_id)]
        n = int(apart.sum())
        columns = [
            np.concatenate([anchor[~gone], g_start[apart] ^ g_id[apart]]), np.concatenate([around[~gone], np.zeros(n, np.int64)]),
            np.concatenate([ids[~gone], g_id[apart]]), np.concatenate([crc[~gone], g_crc[apart]]),
            np.concatenate([start[~gone], g_start[apart]]).astype(np.int32), np.concatenate([end[~gone], g_end[final]]).astype(np.int32),
            np.repeat([False, True], [int((~gone).sum()), n])]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["anchor", "around", "id", "crc", "start", "end", "gone"])

    for batch in batches:
        ids, crcs = np.asarray(batch.column(0)), np.asarray(batch.column(1))
        for first_row, data, offsets in text_blocks(batch.column(2)):
            for row, anchor, around, start, end in _anchored(data, offsets):
                waiting.append(np.stack([anchor, around, ids[first_row + row], crcs[first_row + row], start, end]))
                size += len(row)
            if size >= LOCAL_ANCHORS:
                yield flush()
                size = 0
    if waiting:
        yield flush()


def _repeated_in_shard(ids: np.ndarray, crcs: np.ndarray, starts: np.ndarray, pieces: list[bytes]) -> list[np.ndarray]:
    """``id, crc, start, end`` of the strings in ``pieces`` of texts that also occur earlier."""
    data = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)  # no byte of UTF-8
    text = data.astype(np.uint16) + 1
    text[-1] = 0
    lengths = np.array([len(p) for p in pieces])
    first = np.cumsum(lengths + 1) - lengths - 1
    order = suffix_array(text)
    shared = common_prefixes(data, order, LEAST_BYTES, LEAST_BYTES)
    string = np.empty(len(data), np.int32)
    string[order] = np.cumsum(shared[order] < LEAST_BYTES)
    piece = np.repeat(np.arange(len(pieces)), lengths + 1)
    place = np.flatnonzero(np.arange(len(data)) + LEAST_BYTES <= (first + lengths)[piece])
    piece, string = piece[place], string[place]
    start = starts[piece] + place - first[piece]
    sorting = np.lexsort((start, crcs[piece], ids[piece], string))
    new = np.append(True, string[sorting][1:] != string[sorting][:-1])
    earliest = sorting[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
    own = (ids[piece[sorting]], crcs[piece[sorting]], start[sorting])
    least = (ids[piece[earliest]], crcs[piece[earliest]], start[earliest])
    gone = np.zeros(len(place), bool)
    gone[sorting] = np.any([a != b for a, b in zip(own, least)], axis=0)
    piece, start = piece[gone], start[gone]
    if not len(piece):
        return [np.empty(0, np.int64)] * 4
    new = np.append(True, (piece[1:] != piece[:-1]) | (start[1:] != start[:-1] + 1))
    return [ids[piece[new]], crcs[piece[new]], start[new], start[np.append(new[1:], True)] + LEAST_BYTES]


def _sorted_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among surroundings that arrive in the order of their anchors."""
    rows: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        ids, crcs, starts = (np.array([r[i] for r in rows], np.int64) for i in (1, 2, 3))
        found = _repeated_in_shard(ids, crcs, starts, [r[4] for r in rows])
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(found, (pa.int64(), pa.int64(), pa.int32(), pa.int32()))], names=["id", "crc", "start", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size >= SHARD_BYTES and row[0] != rows[-1][0]:
                yield flush()
                rows, size = [], 0
            rows.append(row)
            size += len(row[4])
    if rows:
        yield flush()


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every string of the least length in ``piece``, as a hash with its place."""
    for batch in batches:
        ids, crcs, starts = (np.asarray(batch.column(i)) for i in range(1, 4))
        for first_row, data, offsets in text_blocks(batch.column(4)):
            hashes = RollingHash(data).windows(LEAST_BYTES)
            row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(hashes)]
            place = np.flatnonzero(np.arange(len(hashes)) + LEAST_BYTES <= offsets[row + 1])
            row = row[place]
            start = starts[first_row + row] + place - offsets[row]
            columns = [hashes[place].view(np.int64), ids[first_row + row], crcs[first_row + row], start.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["string", "id", "crc", "start"])


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``carried, n_bytes, spans, kept`` of texts with their unsorted, overlapping spans."""
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in (batch.slice(low, CUT_ROWS) for batch in batches for low in range(0, len(batch), CUT_ROWS)):
        sizes, spans, kept = [], [], []
        for text, own in zip(batch.column(0).cast(pa.binary()).to_pylist(), batch.column(2).to_pylist()):
            text, merged = text or b"", []
            for span in sorted((s["start"], s["end"]) for s in own or ()):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append(list(span))
            edges = [0, *(e for span in merged for e in span), len(text)]
            sizes.append(len(text))
            spans.append([{"start": a, "end": b} for a, b in merged])
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(sizes, pa.int64()), pa.array(spans, span_type), pa.array(kept, pa.binary())], names=["carried", "n_bytes", "spans", "kept"])


def remove_repeats(docs: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Cut every byte that lies in a string of 100 bytes which also starts earlier in ``docs`` (``doc_id``, ``text``).

    Texts are compared as UTF-8 and never across their ends; earlier means a smaller ``doc_id``, or an
    earlier place in the same text. Strings are judged on the input, not on what is left.

    Returns a struct ``carried`` of the columns named in ``carry`` (default: all), ``n_bytes``, the
    maximal removed ``spans`` and the ``kept`` bytes. A null text is empty, and a null id is the
    smallest. Rows that repeat both id and text count as one document and are cut alike.
    """
    carry = docs.columns if carry is None else carry
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    keyed = docs.select(
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(1 << 63))).alias("id"), F.crc32(text.cast("binary")).alias("crc"), text.alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"))
    around_anchor = Window.partitionBy("gone", "anchor").orderBy("around", "id", "crc", "start")
    whole = around_anchor.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    same = Window.partitionBy("gone", "anchor", "around").orderBy("id", "crc", "start")
    rows = keyed.select("id", "crc", "text").mapInArrow(_surroundings, _SURROUNDINGS)
    rows = rows.withColumn("mixed", ~F.col("gone") & (F.min("around").over(whole) != F.max("around").over(whole))).withColumn("place", F.rank().over(same))
    rows = rows.withColumn("again", F.col("gone") | (F.col("place") > 1)).where("again or mixed")
    room = F.sum(F.when(~F.col("again"), F.col("end") - F.col("start"))).over(whole)
    rows = rows.withColumn("crowded", ~F.col("again") & (room > SHARD_BYTES))
    found = written(rows.select("anchor", "id", "crc", "start", "end", F.col("again").alias("gone"), "crowded"), "surroundings")

    wanted = found.where("not gone").groupBy("id", "crc").agg(F.collect_list(F.struct("anchor", "start", "end", "crowded")).alias("pieces"))
    pieces = keyed.select("id", "crc", F.col("text").cast("binary").alias("text")).join(wanted, ["id", "crc"]).select("id", "crc", "text", F.explode("pieces").alias("p"))
    piece = F.substring("text", F.col("p.start") + 1, F.col("p.end") - F.col("p.start")).alias("piece")
    pieces = pieces.select("p.anchor", "id", "crc", "p.start", piece, "p.crowded")
    shards = pieces.where("not crowded").drop("crowded").repartition("anchor").sortWithinPartitions("anchor")
    repeats = shards.mapInArrow(_sorted_shards, "id bigint, crc bigint, start int, end int")
    if not found.where("crowded").isEmpty():
        # Both ways need the same columns, so Spark shuffles the texts once for the two.
        strings = pieces.where("crowded").drop("crowded").mapInArrow(_strings, "string bigint, id bigint, crc bigint, start int")
        later = strings.withColumn("place", F.rank().over(Window.partitionBy("string").orderBy("id", "crc", "start"))).where("place > 1")
        repeats = repeats.unionByName(later.select("id", "crc", "start", (F.col("start") + LEAST_BYTES).alias("end")))
    spans = found.where("gone").select("id", "crc", "start", "end").unionByName(written(repeats, "repeats"))
    spans = spans.groupBy("id", "crc").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    carried = keyed.schema["carried"].dataType.simpleString()
    return keyed.join(spans, ["id", "crc"], "left").select("text", "carried", "spans").mapInArrow(_cut, f"carried {carried}, n_bytes bigint, spans {_SPANS}, kept binary")

"""Finding and removing benchmark passages in training text.

Every shard of documents is indexed (see :mod:`sensorflow.llm.fmindex`) and the benchmark's word
windows are searched in the index. Words that no benchmark item uses can't lie inside a match, so
a shard's index holds only the runs of known words that are long enough for a window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import ASCII_LOWER, RollingHash, byte_class, gather_ranges, text_blocks, word_spans
from sensorflow.llm.fmindex import FMIndex

WINDOW_WORDS = 10
#: Known words that one index holds at most, unless a single document has more.
SHARD_WORDS = 1_000_000
#: Bytes of benchmark text that are searched in one pass; a longer benchmark takes several passes.
PASS_BYTES = 32 << 20

WORD_BYTES = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
_HITS = "array<struct<first: int, last: int>>"
_SPANS = "array<struct<start: int, end: int>>"


class Phrases:
    """The distinct word windows of a set of benchmark items."""

    def __init__(self, items: list[tuple[str, str | None]], window: int):
        windows: dict[tuple[int, ...], set[str]] = {}
        column = pa.array([text for _, text in items], pa.string())
        hashed = []
        for first, data, offsets in text_blocks(column):
            lowered = ASCII_LOWER[data]
            starts, ends, words_at = word_spans(lowered, offsets, WORD_BYTES)
            hashes = RollingHash(lowered).ranges(starts, ends)
            hashed += [(items[first + row][0], hashes[words_at[row] : words_at[row + 1]]) for row in range(len(offsets) - 1)]
        self.vocabulary = np.unique(np.concatenate([h for _, h in hashed])) if hashed else np.empty(0, np.uint64)
        for item, hashes in hashed:
            words = (np.searchsorted(self.vocabulary, hashes) + 1).tolist()
            for start in range(max(1, len(words) - window + 1) if words else 0):
                windows.setdefault(tuple(words[start : start + window]), set()).add(item)
        self.items = [sorted(found) for found in windows.values()]
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.patterns = np.zeros((len(windows), window), np.int64)
        for row, words in enumerate(windows):
            self.patterns[row, : len(words)] = words

    def symbols(self, hashes: np.ndarray) -> np.ndarray:
        """The benchmark's number for each hashed word, 0 for words that it doesn't use."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _hits(phrases: Phrases, words: list[np.ndarray], earlier: list[list[dict]]) -> tuple[list[np.ndarray], list[set[str]]]:
    """For each document of a shard: which of its words are hit, also ``earlier``, and the items that hit it."""
    rows = len(words)
    first = np.concatenate([[0], np.cumsum([len(w) for w in words])])
    flat = np.concatenate(words) if rows else np.empty(0, np.int64)
    hit = np.zeros(len(flat) + 1, np.int64)
    items: list[set[str]] = [set() for _ in range(rows)]
    for row, runs in enumerate(earlier):
        for run in runs or ():
            hit[first[row] + run["first"]] += 1
            hit[first[row] + run["last"] + 1] -= 1
    edges = np.unique(np.concatenate([np.flatnonzero(np.diff(flat > 0)) + 1, first]))
    known = edges[:-1][flat[edges[:-1]] > 0] if len(flat) else edges[:0]
    lengths = edges[np.searchsorted(edges, known, side="right")] - known if len(known) else known
    long_enough = lengths >= (phrases.lengths.min() if len(phrases.lengths) else 1)
    known, lengths = known[long_enough], lengths[long_enough]
    if len(known) and len(phrases.lengths):
        # The runs lie one after another with a 0 between them, so no match crosses their ends.
        place = np.cumsum(lengths + 1) - lengths - 1
        symbols = np.zeros(int((lengths + 1).sum()), np.int64)
        source = gather_ranges(known, lengths)
        symbols[gather_ranges(place, lengths)] = flat[source]
        index = FMIndex(symbols)
        pattern, found = index.locate(*index.search(phrases.patterns))
        run = np.searchsorted(place, found, side="right") - 1
        start = known[run] + found - place[run]
        np.add.at(hit, start, 1)
        np.add.at(hit, start + phrases.lengths[pattern], -1)
        document = np.searchsorted(first, start, side="right") - 1
        for row, window in np.unique(np.column_stack([document, pattern]), axis=0).tolist():
            items[row].update(phrases.items[window])
    covered = np.cumsum(hit[:-1]) > 0
    return [covered[first[row] : first[row + 1]] for row in range(rows)], items


def _search(batches: Iterator[pa.RecordBatch], phrases: Phrases, shard_words: int) -> Iterator[pa.RecordBatch]:
    """Batches of ``text, carried, hits, items`` to ``carried, n_words, hits, spans, items``."""
    for batch in batches:
        text, carried, hits, items = batch.columns
        rows: list[tuple] = []
        done = 0
        waiting = 0
        for _, data, offsets in text_blocks(text):
            lowered = ASCII_LOWER[data]
            starts, ends, words_at = word_spans(lowered, offsets, WORD_BYTES)
            symbol = phrases.symbols(RollingHash(lowered).ranges(starts, ends))
            for row in range(len(offsets) - 1):
                own = slice(words_at[row], words_at[row + 1])
                rows.append((starts[own] - offsets[row], ends[own] - offsets[row], symbol[own]))
            waiting += int(np.count_nonzero(symbol))
            if waiting >= shard_words:
                yield _found(phrases, rows, carried[done : done + len(rows)], hits, items, done)
                done, rows, waiting = done + len(rows), [], 0
        if rows:
            yield _found(phrases, rows, carried[done:], hits, items, done)


def _found(phrases: Phrases, rows: list[tuple], carried: pa.Array, hits: pa.Array, items: pa.Array, done: int) -> pa.RecordBatch:
    earlier = hits[done : done + len(rows)].to_pylist()
    covered, new_items = _hits(phrases, [words for *_, words in rows], earlier)
    word_runs, spans, all_items = [], [], []
    for (starts, ends, _), hit, new, old in zip(rows, covered, new_items, items[done : done + len(rows)].to_pylist()):
        edges = np.flatnonzero(np.diff(np.concatenate([[0], hit, [0]])))
        first, last = edges[::2], edges[1::2] - 1
        word_runs.append([{"first": a, "last": b} for a, b in zip(first.tolist(), last.tolist())])
        spans.append([{"start": a, "end": b} for a, b in zip(starts[first].tolist(), ends[last].tolist())])
        all_items.append(sorted(new.union(old or ())))
    run_type = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    return pa.RecordBatch.from_arrays(
        [carried, pa.array([len(r[0]) for r in rows], pa.int64()), pa.array(word_runs, run_type), pa.array(spans, span_type), pa.array(all_items, pa.list_(pa.string()))],
        names=["carried", "n_words", "hits", "spans", "items"],
    )


def find_passages(docs: DataFrame, benchmark: DataFrame, carry: list[str] | None = None, window: int = WINDOW_WORDS,
                  shard_words: int = SHARD_WORDS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """Find every window of ``benchmark`` (``item_id``, ``text``) in the whole texts of ``docs``.

    A window is ``window`` consecutive words of an item, or all words of a shorter item. Words are
    runs of ASCII letters and digits, in lower case, and of all characters outside ASCII.

    Returns a row per document: a struct ``carried`` with the columns named in ``carry`` (default:
    all), ``n_words``, ``hits`` (runs of hit words, by the first and last word's number), ``spans``
    (the same runs as byte ranges of the UTF-8 text) and ``items`` (ids, as text, of the items found).

    A null or empty text has no words; a null item text or id is not searched. Repeated documents
    are searched each on their own, and items that share an id count as one.
    """
    spark = docs.sparkSession
    carry = docs.columns if carry is None else carry
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.col("text").cast("string").alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = max(1, -(-size // pass_bytes))
    text = F.col("text").cast("string").alias("text")
    own = F.struct(*[F.col(f"`{c}`") for c in carry])
    # Later passes read the text again, whether or not ``carry`` names it.
    found = docs.select(
        text, (F.struct(own.alias("own"), text) if passes > 1 else own).alias("carried"),
        F.array().cast(_HITS).alias("hits"), F.array().cast("array<string>").alias("items"))
    carried = found.schema["carried"].dataType.simpleString()
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number)
        phrases = spark.sparkContext.broadcast(Phrases([tuple(r) for r in part.collect()], window))
        if number:
            found = found.select("carried.text", "carried", "hits", "items")
        found = found.mapInArrow(
            lambda batches, phrases=phrases: _search(batches, phrases.value, shard_words),
            f"carried {carried}, n_words bigint, hits {_HITS}, spans {_SPANS}, items array<string>")
    return found.withColumn("carried", F.col("carried.own")) if passes > 1 else found


def remove_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` without the benchmark passages that :func:`find_passages` finds in their texts.

    Columns and rows stay as they are, but a document of which no word is left is dropped.
    """
    found = find_passages(docs, benchmark, window=window)
    raw = F.col("carried.text").cast("binary")

    def between(i):
        start = F.when(i == 0, 0).otherwise(F.get("spans", i - 1)["end"])
        end = F.coalesce(F.get("spans", i)["start"], F.octet_length("carried.text"))
        return F.decode(F.substring(raw, start + 1, end - start), "UTF-8")

    cut = F.array_join(F.transform(F.sequence(F.lit(0), F.size("spans")), between), "")
    n_hit = F.aggregate("hits", F.lit(0), lambda n, run: n + run["last"] - run["first"] + 1)
    text = F.when(F.size("spans") > 0, cut).otherwise(F.col("carried.text"))
    kept = found.where((F.size("spans") == 0) | (n_hit < F.col("n_words")))
    return kept.select(*[text.alias(c) if c == "text" else F.col(f"carried.`{c}`").alias(c) for c in docs.columns])

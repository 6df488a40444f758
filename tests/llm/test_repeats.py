"""Removed bytes equal those of a search for every string."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sensorflow.llm import repeats
from sensorflow.llm.suffixes import common_prefixes, suffix_array


def test_suffix_array_and_common_prefixes():
    dice = np.random.default_rng(0)
    for _ in range(200):
        text = np.append(dice.integers(1, dice.choice([2, 3, 6]), dice.integers(1, 60)), 0)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffix_array(text).tolist() == order
        shared = common_prefixes(text.astype(np.uint8), np.array(order), 7)
        for a, b in zip(order, order[1:]):
            n = 0
            while n < 7 and max(a, b) + n < len(text) and text[a + n] == text[b + n]:
                n += 1
            assert shared[b] == n


def expected(docs):
    seen, result = {}, []
    for doc_id, text in docs:
        data = (text or "").encode()
        for start in range(len(data) - 99):
            seen.setdefault(data[start : start + 100], (doc_id, start))
    for doc_id, text in docs:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            if seen[data[start : start + 100]] != (doc_id, start):
                gone[start : start + 100] = True
        result.append((doc_id, len(data), int(gone.sum()), bytes(np.frombuffer(data, np.uint8)[~gone])))
    return result


@pytest.mark.parametrize("local, shard", [(1_000_000, 4 << 20), (50, 500)])
def test_same_as_every_string(spark, monkeypatch, local, shard):
    monkeypatch.setattr(repeats, "LOCAL_ANCHORS", local)
    monkeypatch.setattr(repeats, "SHARD_BYTES", shard)
    dice = random.Random(6)
    say = lambda n: "".join(dice.choice("abcdeé fgh") for _ in range(n))
    passages = [say(n) for n in (99, 100, 101, 150, 400)] + ["x" * 300, "é-" * 120]
    texts = [None, "", "short", passages[3], passages[3]]
    for _ in range(60):
        texts.append("".join(dice.choice([say(dice.randrange(80)), dice.choice(passages), dice.choice(passages)[20:]]) for _ in range(dice.randrange(1, 7))))
    docs = list(enumerate(texts))
    table = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id bigint, text string, spans string").repartition(4)
    rows = repeats.remove_repeats(table).collect()
    found = sorted((r.carried.doc_id, r.n_bytes, sum(s["end"] - s["start"] for s in r.spans), bytes(r.kept)) for r in rows)
    assert found == expected(docs)


def test_repeated_rows_are_one_document(spark):
    text = "".join(random.Random(1).choices("abcdef", k=150))
    table = spark.createDataFrame([(1, text), (1, text), (2, text), (None, "z")], "doc_id bigint, text string")
    rows = sorted((r.carried.doc_id or 0, len(r.kept)) for r in repeats.remove_repeats(table).collect())
    assert rows == [(0, 1), (1, 150), (1, 150), (2, 0)]
    assert repeats.remove_repeats(table.limit(0)).count() == 0


def test_sorting_takes_little_memory():
    dice = np.random.default_rng(2)
    pieces = [dice.integers(97, 101, 170).astype(np.uint8).tobytes() for _ in range(24_000)]
    rows = pa.RecordBatch.from_arrays([pa.array(range(len(pieces)))] * 2 + [pa.array([0] * len(pieces))] * 2 + [pa.array(pieces)], names=["anchor", "id", "crc", "start", "piece"])
    tracemalloc.start()
    try:
        assert sum(len(b) for b in repeats._sorted_shards(iter([rows]))) == 0
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()


def test_one_line_in_many_surroundings(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SHARD_BYTES", 2000)
    dice = random.Random(3)
    say = lambda n: "".join(dice.choice("abcdefgh ") for _ in range(n))
    line, endings = say(90), [say(30) for _ in range(4)]
    docs = [(i, say(dice.randrange(60)) + line + dice.choice(endings) + say(40)) for i in range(80)]
    found = repeats.remove_repeats(spark.createDataFrame(docs, "doc_id bigint, text string"), carry=["doc_id"])
    assert sorted((r.carried.doc_id, r.n_bytes, sum(s["end"] - s["start"] for s in r.spans), bytes(r.kept)) for r in found.collect()) == expected(docs)

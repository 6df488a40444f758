"""Benchmark passages are found exactly where a plain search finds them."""

import random
import re

import pytest

from sensorflow.llm.decontamination import find_passages, remove_passages
from sensorflow.llm.jobs import benchmark_overlap

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def expected(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, phrase in items:
        own = words_of(phrase)
        for start in range(max(1, len(own) - window + 1) if own else 0):
            part = own[start : start + window]
            for at in range(len(words) - len(part) + 1):
                if words[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(str(item))
    return len(words), hit, sorted(found)


@pytest.mark.parametrize("pass_bytes, shard_words", [(1 << 20, 1 << 20), (200, 50)])
def test_same_as_a_plain_search(spark, pass_bytes, shard_words):
    dice = random.Random(4)
    say = lambda n: " ".join(dice.choice(["a", "B", "c", "É", "d1"]) for _ in range(n))
    items = [(i, say(dice.choice([0, 2, 6, 9]))) for i in range(20)] + [(3, "a a"), (30, None), (31, "--")]
    texts = [say(dice.randrange(60)) for _ in range(60)] + [None, "", "...", "a, b.\nC " * 40, items[5][1] or ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, items int")
    bench = spark.createDataFrame(items, "item_id bigint, text string")
    rows = find_passages(docs, bench, window=5, pass_bytes=pass_bytes, shard_words=shard_words).collect()
    assert len(rows) == len(texts)
    for row in rows:
        n, hit, found = expected(row.carried.text, items, 5)
        got = {i for run in row.hits for i in range(run["first"], run["last"] + 1)}
        assert (row.n_words, got, row.items) == (n, hit, found)


def test_several_passes_need_no_carried_text(spark):
    docs = spark.createDataFrame([(i, f"x{i} one two three y four five six") for i in range(5)] + [(9, None)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(1, "one two three"), (2, "four five six"), (3, "seven eight"), (4, "y")], "item_id bigint, text string")
    once, often = (sorted(find_passages(docs, bench, carry=["doc_id"], pass_bytes=size).collect()) for size in (1 << 20, 8))
    assert once == often and often[0].carried.asDict() == {"doc_id": 0} and often[0]["items"] == ["1", "2", "4"]


def test_removed_text_leaves_the_rest(spark):
    docs = spark.createDataFrame([(1, "Vor é one two, three nach", "x"), (2, "one two three", "x"), (3, None, None)], "doc_id bigint, text string, lang string")
    bench = spark.createDataFrame([(7, "One two three")], "item_id bigint, text string")
    rows = sorted(remove_passages(docs, bench).collect())
    assert [tuple(r) for r in rows] == [(1, "Vor é  nach", "x"), (3, None, None)]


def test_job_over_the_tables(spark, sf01):
    rows = benchmark_overlap(spark, sf01)
    assert rows.columns == ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]
    assert 0 < rows.where("contaminated").count() < rows.count()

"""Classes of near copies equal those of a comparison of all pairs."""

import random
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from sensorflow.llm import near_duplicates
from sensorflow.llm.components import connected_components
from sensorflow.session import shared_dir


def shingles(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts):
    sets = [shingles(t) for t in texts]
    root = list(range(len(texts)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = sorted((find(i), find(j)))
                root[y] = x
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


def corpus(seed):
    """Near copies, chains of them, texts around a common passage, and odd rows."""
    dice = random.Random(seed)
    say = lambda n: [f"w{dice.randrange(3000)}" for _ in range(n)]
    passage = say(40)
    texts = [None, "", " \n\t", "one", "One", "a b c d e", "a b c d e f", "x y z", "same same same same same same same"]
    for size in (12, 30, 60, 90, 2200):
        words = say(size)
        for _ in range(12):
            words = list(words)
            for _ in range(dice.randrange(1, max(2, size // 25))):
                words[dice.randrange(size)] = f"n{dice.randrange(99)}"
            texts += [" ".join(words)] * dice.choice([1, 1, 2])
    for _ in range(30):
        texts.append(" ".join(say(dice.choice([5, 8, 30])) + passage))
    dice.shuffle(texts)
    return texts


@pytest.mark.parametrize("seed, block", [(1, near_duplicates.BLOCK_SHINGLES), (2, 300)])
def test_same_classes_as_all_pairs(spark, seed, block):
    texts = corpus(seed)
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id bigint, text string, set int").repartition(5)
    found = sorted(tuple(r) for r in near_duplicates.duplicate_classes(docs, block).collect())
    assert found == expected(texts)
    assert len({c for *_, c in found}) < len(texts) - 25


def test_tree_finds_every_pair_within_the_bound():
    dice = np.random.default_rng(1)
    counts = dice.poisson(2, (300, near_duplicates.GROUPS))
    counts[100:200] = np.maximum(counts[:100] + dice.integers(-1, 2, (100, near_duplicates.GROUPS)) * (dice.random((100, near_duplicates.GROUPS)) < 0.2), 0)
    tree = near_duplicates.CountTree(counts)
    found = {(int(i), int(j)) for left, right in tree.pairs(tree) for i, j in zip(left, right)}
    bound = np.minimum(counts[:, None], counts[None]).sum(2)
    wanted = bound * 180 >= (counts.sum(1)[:, None] + counts.sum(1)) * 80
    assert found == {(int(i), int(j)) for i, j in zip(*np.nonzero(wanted))} and len(found) > 450


def test_a_block_gives_fewer_links_than_sets():
    """Near copies of one text, of which many are not similar to each other."""
    dice = np.random.default_rng(2)
    text = np.sort(dice.integers(0, 1 << 63, 400, dtype=np.uint64))
    copies = []
    for _ in range(150):
        copy = text.copy()
        copy[dice.permutation(400)[: dice.integers(30, 60)]] = dice.integers(0, 1 << 63, 1, dtype=np.uint64) + np.uint64(1)
        copies.append(np.unique(copy))
    sets = np.arange(150)
    shelf = pd.DataFrame({"block": 0, "low": 0, "high": 0, "part": 0, "set": sets, "root": sets, "shingles": [c.tobytes() for c in copies]})
    links = near_duplicates.merged_classes(shelf)
    root = list(range(150))
    find = lambda i: i if root[i] == i else find(root[i])
    similar = 0
    for i in range(150):
        for j in range(i):
            if 180 * len(np.intersect1d(copies[i], copies[j])) >= 80 * (len(copies[i]) + len(copies[j])):
                similar += 1
                root[find(i)] = find(j)
    assert len(links) == 150 - len({find(i) for i in range(150)}) and 150 < similar < 150 * 149 // 2 * 0.9


def test_repeated_ids_and_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b c d e f"), (1, "q r s t u v"), (2, "A b c d e f"), (2, "A b c d e f"), (3, None)], "doc_id bigint, text string")
    rows = sorted(tuple(r) for r in near_duplicates.duplicate_classes(docs).collect())
    assert rows == [(1, 2, 1), (1, 2, 1), (2, 2, 1), (2, 2, 1), (3, 0, 3)]
    assert near_duplicates.duplicate_classes(docs.limit(0)).count() == 0


def test_long_chains_are_one_component(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 101), (7, 7), (None, 3)]
    rows = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert rows == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_a_passage_that_few_documents_share_puts_them_in_no_common_block(spark):
    passage = " ".join(f"p{i}" for i in range(30))
    texts = [f"{passage} {' '.join(f'd{d}w{i}' for i in range(200))}" for d in range(6)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    signed = near_duplicates._signatures(docs, near_duplicates._frequencies(docs)).collect()
    first = [shingle for row in signed for shingle in row["first"]]
    assert len(signed) == 6 and len(first) > 200
    assert len(set(first)) == len(first)


def test_texts_that_are_just_similar_enough_are_linked(spark):
    """A text and its beginning or end, with 80 and with 79 in 100 of its shingles."""
    texts = []
    for i in range(60):
        words = [f"t{i}w{j}" for j in range(100 * (1 + i % 3) + 4)]
        n = (80 - i % 2) * (1 + i % 3) + 4
        texts += [" ".join(words), " ".join(words[:n] if i % 4 < 2 else words[-n:])]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(4)
    found = sorted(tuple(r) for r in near_duplicates.duplicate_classes(docs).collect())
    assert found == expected(texts)
    assert len({c for *_, c in found}) == 90


def test_unrelated_texts_take_little_room(spark):
    dice = random.Random(4)
    texts = [" ".join(f"w{dice.randrange(10**6)}" for _ in range(1500)) for _ in range(200)]
    folder = Path(shared_dir(spark).removeprefix("file:"))
    size = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    before = size()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(2)
    assert near_duplicates.duplicate_classes(docs).where("doc_id = component_id").count() == 200
    assert 0 < size() - before < sum(map(len, texts)) / 10

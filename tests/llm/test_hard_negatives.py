"""Hard negatives against a search of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from sensorflow.llm.hard_negatives import mine_hard_negatives


def brute_force(rows, is_anchor, positives=5, negatives=3):
    found = []
    score = lambda a, b: sum(int(x) * int(y) for x, y in zip(a, b))
    for anchor, label, vector in rows:
        if not is_anchor(anchor):
            continue
        ranked = sorted((-score(vector, v), i, other) for i, other, v in rows if i != anchor)
        for s, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            hard = [(i, -n) for n, i, other in ranked if other != label and 50 * -s <= 100 * -n <= 95 * -s][:negatives]
            found += [(anchor, positive, rank, i, -s, n) for rank, (i, n) in enumerate(hard, 1)]
    return sorted(found)


@pytest.mark.parametrize("at_once", [4096, 30])
def test_equals_a_search_of_all_pairs(spark, at_once):
    random = np.random.default_rng(3)
    centres = random.normal(size=(6, 12)) * 40
    vectors = np.floor(centres[random.integers(0, 6, 900)] + random.normal(size=(900, 12)) * 12)
    vectors[100:140] = vectors[100]  # many equal scores
    vectors[200:205] = 0
    rows = [(int(i), int(random.integers(0, 4)), v.tolist()) for i, v in enumerate(vectors)]
    rows[50] = (50, 9, rows[50][2])  # an anchor whose label no other row has
    odd = [(None, 1, rows[0][2]), (2000, None, rows[0][2]), (2010, 1, None), (2020, 1, [None] * 12), (2030, 1, [float("nan")] * 12), (2040, 1, [float("inf")] * 12), (2050, 1, [1.0]), (2060, 1, []), rows[10], rows[10]]
    frame = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, label int, embedding array<double>, score int").repartition(5)
    got = mine_hard_negatives(frame, F.col("vec_id") % 10 == 0, anchors_at_once=at_once)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == brute_force(rows, lambda i: i % 10 == 0)


def test_members_stop_early_on_clustered_vectors():
    from sensorflow.llm.hard_negatives import STEP, _clusters

    random = np.random.default_rng(4)
    centres = random.normal(size=(40, 32)) * 100
    vectors = np.floor(centres[np.arange(8000) % 40] + random.normal(size=(8000, 32)) * 5)
    ids, labels = np.arange(8000), np.zeros(8000, int)
    anywhere = np.full((160, 1), np.inf)
    scored = 0
    for cluster in _clusters(ids[:160], labels[:160], vectors[:160], -anywhere, anywhere):
        best = np.full((len(cluster.ids), 1, 5), -np.inf)
        order, bound = cluster.shared_list(vectors)
        list(cluster.walk(ids, labels, vectors, best, True))
        scored += sum(STEP * np.count_nonzero(100 * bound[::STEP] * n >= f) for n, f in zip(cluster.norms, cluster.floor[:, 0]))
    assert scored < 0.5 * 160 * 8000


def test_no_rows(spark):
    empty = spark.createDataFrame([], "vec_id bigint, label int, embedding array<float>")
    assert mine_hard_negatives(empty, F.col("vec_id") % 50 == 0).collect() == []
    none = spark.createDataFrame([(1, 1, [1.0])], "vec_id bigint, label int, embedding array<float>")
    assert mine_hard_negatives(none, F.col("vec_id") % 50 == 0).collect() == []

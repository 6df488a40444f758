"""Neighbours found by the forest against a comparison of all pairs."""

import numpy as np
from pyspark.sql import functions as F

from sensorflow.llm.jobs import vector_neighbours
from sensorflow.llm.neighbours import nearest_neighbours


def brute_force(ids, vectors, query, count):
    distance = np.sqrt(((vectors - vectors[list(ids).index(query)]) ** 2).sum(1))
    return [(int(ids[i]), distance[i]) for i in np.lexsort((ids, distance)) if ids[i] != query][:count]


def test_recall_and_scores(spark, sf01):
    table = spark.read.parquet(f"{sf01}/embeddings.parquet").toPandas()
    ids, vectors = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
    found = vector_neighbours(spark, sf01).toPandas()
    hits = 0
    for query, own in found.groupby("query_id"):
        true = dict(brute_force(ids, vectors, query, 10))
        own = own.sort_values("rank")
        assert own["rank"].tolist() == list(range(1, 11)) and own.score.is_monotonic_increasing
        hits += sum(v in true and true[v] == s for v, s in zip(own.vec_id, own.score))
    assert hits / len(found) >= 0.9 and found.query_id.nunique() == (ids % 100 == 0).sum()


def test_odd_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.0, 0.0]), (3, [nan, 1.0]), (4, [inf, 1.0]), (5, [None, 1.0]), (6, None), (7, [3.0, 0.0]), (8, [1.0]), (9, [1.0, 0.0]), (None, [1.0, 1.0]), (7, [3.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    found = nearest_neighbours(table, F.col("vec_id") % 2 == 0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 0.0), (0, 2, 9, 0.0), (0, 3, 7, 2.0)]
    assert nearest_neighbours(table.limit(0), F.lit(True)).count() == 0

"""Approximate nearest neighbours with a forest of hash prefixes.

Vectors are dealt into shards. A shard keeps, for each of its trees, the sorted hash strings of its
vectors. A query descends every tree to its longest matching prefix, then ascends all trees in
step, to ever shorter prefixes, until it has enough candidates; those are compared exactly.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NEIGHBOURS = 10
TREES = 12
HASH_BITS = 48
SHARD_ROWS = 8192
QUERY_ROWS = 8192
#: Candidates that a query takes from the prefixes of all trees, as a multiple of the shard's rows.
#: Evenly spread vectors have no near neighbours to speak of and need about this many to be found.
CANDIDATES = 2.0


class PrefixForest:
    """Sorted hash strings of a shard's vectors, one array per tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = HASH_BITS, seed: int = 11):
        self.vectors = vectors
        self._bits = bits
        self._centre = vectors.mean(0)
        self._planes = np.random.default_rng(seed).normal(size=(trees, vectors.shape[1], bits))
        self._orders, self._strings = [], []
        for codes in self._hash(vectors):
            order = np.argsort(codes, kind="stable")
            self._orders.append(order)
            self._strings.append(codes[order])

    def _hash(self, vectors: np.ndarray) -> list[np.ndarray]:
        weights = 1 << np.arange(self._bits - 1, -1, -1, dtype=np.int64)
        return [((vectors - self._centre) @ planes > 0) @ weights for planes in self._planes]

    def candidates(self, queries: np.ndarray, enough: int) -> list[np.ndarray]:
        """Rows of the shard, for each query, that share the prefixes it ascended to."""
        codes = self._hash(queries)
        low = np.zeros((len(codes), len(queries)), np.int64)
        high = np.zeros_like(low)
        climbing = np.arange(len(queries))
        for length in range(self._bits, -1, -1):
            shift = self._bits - length
            for tree, (strings, code) in enumerate(zip(self._strings, codes)):
                prefix = code[climbing] >> shift
                low[tree, climbing] = np.searchsorted(strings, prefix << shift)
                high[tree, climbing] = np.searchsorted(strings, (prefix + 1) << shift)
            climbing = climbing[(high - low)[:, climbing].sum(0) < enough]
            if not len(climbing):
                break
        return [np.unique(np.concatenate([o[a:b] for o, a, b in zip(self._orders, low[:, q], high[:, q])])) for q in range(len(queries))]


def _search_shard(queries: pd.DataFrame, shard: pd.DataFrame, count: int, candidates: float) -> pd.DataFrame:
    rows = []
    if len(queries) and len(shard):
        ids = shard["id"].to_numpy()
        vectors = np.stack(shard["vector"].to_numpy())
        points = np.stack(queries["vector"].to_numpy())
        forest = PrefixForest(vectors)
        # So many matches over all trees hold more than ``count`` vectors, or else the whole shard.
        found = forest.candidates(points, max(int(candidates * len(ids)), TREES * (count + 1)))
        for query, point, own in zip(queries["id"].to_numpy(), points, found):
            own = own[ids[own] != query]
            distance = np.sqrt(((vectors[own] - point) ** 2).sum(1))
            nearest = np.lexsort((ids[own], distance))[:count]
            rows += [(query, ids[own[i]], distance[i]) for i in nearest]
    return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"]).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})


def nearest_neighbours(vectors: DataFrame, is_query: Column, count: int = NEIGHBOURS, candidates: float = CANDIDATES) -> DataFrame:
    """The ``count`` nearest rows found for every row of ``vectors`` (``vec_id``, ``embedding``) that ``is_query`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean distance in double
    precision; ties go to the smaller ``vec_id``, and a row isn't its own neighbour. Blocks of queries
    visit every shard, so each task holds one block and one shard.

    Vectors that are null, zero, of another length than most, or hold a null or a number that isn't
    finite take no part, nor do rows without a ``vec_id``. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    vector = F.col("embedding").cast("array<double>")
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    usable = vectors.select(F.col("vec_id").cast("bigint").alias("id"), vector.alias("vector"), is_query.alias("asks")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    usable = usable.dropDuplicates(["id"])
    lengths = usable.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("asks").alias("asking")).orderBy(F.desc("n"), "size").first()
    if lengths is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    usable = usable.where(F.size("vector") == lengths["size"])
    shards, blocks = -(-lengths.n // SHARD_ROWS), max(1, -(-lengths.asking // QUERY_ROWS))
    deal = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    index = usable.select("id", "vector", deal(shards).alias("shard"), everywhere(blocks).alias("block"))
    queries = usable.where("asks").select("id", "vector", deal(blocks).alias("block"), everywhere(shards).alias("shard"))
    found = queries.groupBy("shard", "block").cogroup(index.groupBy("shard", "block")).applyInPandas(
        lambda asked, shard: _search_shard(asked, shard, count, candidates), "query_id bigint, vec_id bigint, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")

"""Hard negatives: rows of another label that score nearly as high as an anchor's best positives.

Scores are inner products. Anchors are clustered by direction. For each cluster, the rows at hand are
sorted once by an upper bound on their product with any of its members: the angle to the cluster's
centre, less the widest angle of a member, limits the cosine. All members walk that one list from the
top, and each stops where the bound proves that nothing further on can still be among its best.

A pass over the table serves a block of anchors, which is small enough for every task to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.tables import written
from sensorflow.session import run_dir

POSITIVES, NEGATIVES = 5, 3
#: Bounds of a negative's score, in hundredths of the positive's.
LEAST, MOST = 50, 95
#: Anchors of one pass, and members that a cluster has on average.
ANCHORS, MEMBERS = 4096, 64
#: Rows of one sorted list, and entries of it that are scored together.
LIST_ROWS, STEP = 1 << 14, 512
_ROUNDS = 6

_FOUND = "anchor_id bigint, seeker int, vec_id bigint, score double"


class _Cluster:
    """Anchors of similar direction, and what each of their seekers has found so far.

    A seeker looks for the ``count`` highest scores between its limits, both times 100.
    """

    def __init__(self, ids, labels, vectors, low, high, centre):
        self.ids, self.labels, self.vectors, self.high, self.centre = ids, labels, vectors, high, centre
        self.norms = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ centre / np.where(self.norms > 0, self.norms, 1)
        self.spread = np.arccos(np.clip(cosines[self.norms > 0], -1, 1)).max(initial=0)
        self.floor = low.copy()

    def shared_list(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows by falling bound on their product with a member of length one, and the bounds."""
        norms = np.linalg.norm(vectors, axis=1)
        angle = np.arccos(np.clip(vectors @ self.centre / np.where(norms > 0, norms, 1), -1, 1))
        bound = norms * np.cos(np.maximum(angle - self.spread, 0))
        order = np.argsort(-bound, kind="stable")
        # A little slack covers rounding.
        return order, bound[order] + 1e-7 * (1 + norms.max(initial=0))

    def walk(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, best: np.ndarray, same_label: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """``(member, seeker, id, score)`` of rows that were among a seeker's best when they were met; ``best`` is updated."""
        order, bound = self.shared_list(vectors)
        walking = np.arange(len(self.ids))
        for start in range(0, len(order), STEP):
            walking = walking[100 * bound[start] * self.norms[walking] >= self.floor[walking].min(1)]
            if not len(walking):
                return
            rows = order[start : start + STEP]
            scores = self.vectors[walking] @ vectors[rows].T
            fits = ((self.labels[walking, None] == labels[rows]) == same_label) & (self.ids[walking, None] != ids[rows])
            hundredfold = np.where(fits, 100 * scores, -np.inf)
            for seeker in range(self.floor.shape[1]):
                near = (hundredfold >= self.floor[walking, seeker, None]) & (hundredfold <= self.high[walking, seeker, None]) & fits
                hit = np.flatnonzero(near.any(1))
                if not len(hit):
                    continue
                i, j = np.nonzero(near[hit])
                yield walking[hit[i]], np.full(len(i), seeker), ids[rows[j]], scores[hit[i], j]
                member, count = walking[hit], best.shape[2]
                known = np.concatenate([best[member, seeker], np.where(near[hit], hundredfold[hit], -np.inf)], axis=1)
                best[member, seeker] = np.partition(known, -count, axis=1)[:, -count:]
                self.floor[member, seeker] = np.maximum(self.floor[member, seeker], best[member, seeker].min(1))


def _clusters(ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, low: np.ndarray, high: np.ndarray) -> list[_Cluster]:
    """Anchors dealt to centres that a few rounds of spherical k-means find."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    centres = unit[np.random.default_rng(5).permutation(len(unit))[: -(-len(unit) // MEMBERS)]]
    for _ in range(_ROUNDS):
        nearest = (unit @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, unit)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    nearest = (unit @ centres.T).argmax(1)
    return [_Cluster(ids[own], labels[own], vectors[own], low[own], high[own], centres[c]) for c in np.unique(nearest) for own in [nearest == c]]


def _best(found: list[tuple[np.ndarray, ...]], count: int) -> list[tuple[np.ndarray, ...]]:
    """The first ``count`` finds of each member and seeker: higher scores first, then smaller ids."""
    if not found:
        return []
    member, seeker, ids, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((ids, -score, seeker, member))
    member, seeker, ids, score = member[order], seeker[order], ids[order], score[order]
    first = np.flatnonzero(np.append(True, (member[1:] != member[:-1]) | (seeker[1:] != seeker[:-1])))
    keep = np.arange(len(member)) - np.repeat(first, np.diff(np.append(first, len(member)))) < count
    return [(member[keep], seeker[keep], ids[keep], score[keep])]


def _search(rows: DataFrame, anchors: pa.Table, low: np.ndarray, high: np.ndarray, count: int, same_label: bool) -> DataFrame:
    """What each task's rows hold for the seekers of a block of anchors: at most ``count`` finds for each seeker."""
    vectors = np.stack(anchors["vector"].to_numpy())
    shared = rows.sparkSession.sparkContext.broadcast((anchors["id"].to_numpy(), anchors["label"].to_numpy(), vectors, low, high))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clusters = _clusters(*shared.value)
        best = [np.full((*c.floor.shape, count), -np.inf) for c in clusters]
        found: list[list[tuple[np.ndarray, ...]]] = [[] for _ in clusters]
        for batch in batches:
            for start in range(0, len(batch), LIST_ROWS):
                part = batch.slice(start, LIST_ROWS)
                ids, labels = np.asarray(part.column(0)), np.asarray(part.column(1))
                listed = np.asarray(part.column(2).flatten()).reshape(len(part), -1)
                for i, cluster in enumerate(clusters):
                    found[i] = _best([*found[i], *cluster.walk(ids, labels, listed, best[i], same_label)], count)
        for cluster, own in zip(clusters, found):
            for member, seeker, ids, score in own:
                yield pa.RecordBatch.from_arrays([pa.array(cluster.ids[member]), pa.array(seeker, pa.int32()), pa.array(ids), pa.array(score)], names=["anchor_id", "seeker", "vec_id", "score"])

    return rows.select("id", "label", "vector").mapInArrow(search, _FOUND)


def _ranked(found: DataFrame, count: int) -> DataFrame:
    """The first ``count`` finds of each seeker over all tasks."""
    order = Window.partitionBy("anchor_id", "seeker").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, most: int = MOST, anchors_at_once: int = ANCHORS) -> DataFrame:
    """Hard negatives of every row of ``vectors`` (``vec_id``, ``label``, ``embedding``) that ``is_anchor`` selects.

    An anchor's positives are its ``positives`` highest-scoring other rows with the same label. For each
    of them come the ``negatives`` highest-scoring rows of other labels whose score is between ``least``
    and ``most`` hundredths of the positive's. Ties go to the smaller ``vec_id``. The result is exact
    for vectors of whole numbers whose products stay below 2**46.

    Returns ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Rows with a null in ``vec_id``, ``label`` or the vector, with a number that isn't finite, or with a
    vector of another length than most, take no part. Of rows that repeat an id, the one with the
    smallest label and vector counts. Other columns are ignored; an empty table gives no rows.
    """
    spark = vectors.sparkSession
    schema = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("id"), F.col("label").cast("bigint").alias("label"), F.col("embedding").cast("array<double>").alias("vector"), is_anchor.alias("anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0) & ~F.exists("vector", bad))
    rows = written(rows.groupBy("id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row")).select("id", "row.*"), "labelled-vectors")
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if usual is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.size("vector") == usual["size"])
    blocks = -(-rows.where("anchor").count() // anchors_at_once)
    folder = run_dir(spark, "hard-negatives")
    for block in range(blocks):
        anchors = rows.where(F.col("anchor") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).drop("anchor").toArrow()
        if not len(anchors):
            continue
        anywhere = np.full((len(anchors), 1), np.inf)
        found = _ranked(_search(rows, anchors, -anywhere, anywhere, positives, True), positives)
        near = written(found.select("anchor_id", (F.col("rank") - 1).alias("seeker"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
        # One seeker for each positive; those that are missing find nothing.
        place = {anchor: i for i, anchor in enumerate(anchors["id"].to_pylist())}
        low, high = np.full((len(anchors), positives), np.inf), np.full((len(anchors), positives), -np.inf)
        for row in near.collect():
            low[place[row.anchor_id], row.seeker] = least * row.positive_score
            high[place[row.anchor_id], row.seeker] = most * row.positive_score
        hard = _ranked(_search(rows, anchors, low, high, negatives, False), negatives)
        hard.join(near, ["anchor_id", "seeker"]).select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), F.col("positive_score").cast("bigint"), F.col("score").cast("bigint").alias("negative_score"),
        ).write.parquet(f"{folder}/block-{block}")
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(folder) if blocks else spark.createDataFrame([], schema)

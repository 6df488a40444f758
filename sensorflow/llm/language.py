"""Language identification with string kernels.

Two passages are as similar as the share of letter n-grams that occur in both, whatever their
number (a presence kernel over a blended spectrum of lengths). Passages of labelled documents
serve as Nystroem landmarks, and a kernel ridge regression separates each language from the rest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import mix, text_blocks

#: n-gram lengths in bytes, and the number of hashed n-grams that are told apart.
SPECTRUM = (2, 3, 4)
FEATURES = 1 << 14
PASSAGE_BYTES = 2000
#: Distinct labelled texts of each language that the model learns from, passages of each, which lie
#: anywhere in it, and landmarks among all passages.
DOCUMENTS_PER_LANGUAGE, PASSAGES_PER_DOCUMENT = 400, 2
LANDMARKS = 400
RIDGE = 1e-3
UNDETERMINED = "und"


def _passages(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first row, row of each passage, presence matrix)`` for groups of passages of a column.

    A long text gives several passages, which together cover it.
    """
    for first, data, offsets in text_blocks(column, 64 * PASSAGE_BYTES):
        lengths = np.diff(offsets)
        parts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
        row = np.repeat(np.arange(len(lengths)), parts)
        part = np.arange(len(row)) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = offsets[row] + part * lengths[row] // parts[row]
        ends = offsets[row] + (part + 1) * lengths[row] // parts[row]
        for low in range(0, len(row), 64):
            own = slice(low, low + 64)
            yield first, row[own], _presence(data, starts[own], ends[own])


def _presence(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    matrix = np.zeros((len(starts), FEATURES), np.float32)
    base = starts[0]
    codes = data[base : ends[-1]].astype(np.uint64)
    passage = np.repeat(np.arange(len(starts)), ends - starts)
    for size in SPECTRUM:
        if len(codes) < size:
            continue
        gram = np.full(len(codes) - size + 1, size, np.uint64)
        for i in range(size):
            gram = (gram << np.uint64(8)) | codes[i : len(codes) - size + 1 + i]
        inside = passage[: len(gram)] == passage[size - 1 :]
        feature = (mix(gram * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(50)).astype(np.int64)
        matrix[passage[: len(gram)][inside], feature[inside]] = 1
    return matrix


def _unit(presence: np.ndarray) -> np.ndarray:
    """Scale the rows to unit length, in place."""
    presence /= np.maximum(np.sqrt(presence.sum(1, keepdims=True)), 1)
    return presence


@dataclass
class LanguageModel:
    """Languages and, for each, the weight of every hashed n-gram.

    The kernel is linear in the presence vector, so the landmarks and their ridge coefficients
    fold into one matrix.
    """

    languages: list[str]
    weights: np.ndarray

    def scores(self, column: pa.Array) -> np.ndarray:
        """Score of every text for every language, the mean over its passages."""
        total = np.zeros((len(column), len(self.languages)))
        passages = np.zeros(len(column))
        for first, row, presence in _passages(column):
            np.add.at(total, first + row, _unit(presence) @ self.weights)
            np.add.at(passages, first + row, 1)
        return total / np.maximum(passages, 1)[:, None]


def _sample(labelled: DataFrame, per_language: int) -> list:
    """``lang`` and ``passages`` of at most ``per_language`` distinct texts of each language.

    Texts are chosen by their hashes alone; only the chosen ones are looked at again.
    """
    text = F.lower(F.col("text").cast("string"))
    usable = labelled.select(text.alias("text"), F.col("lang").cast("string").alias("lang")).where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    hashed = usable.withColumn("hash", F.xxhash64("text"))
    place = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    chosen = hashed.select("lang", "hash").distinct().withColumn("place", place).where(F.col("place") <= per_language)
    # A row for each language and place: the bound makes it small enough to send everywhere.
    texts = hashed.join(F.broadcast(chosen), ["lang", "hash"])
    start = lambda i: F.pmod(F.xxhash64("text", F.lit(i)), F.greatest(F.char_length("text") - PASSAGE_BYTES, F.lit(0)) + 1).cast("int") + 1
    passages = F.array(*[F.substring(F.col("text"), start(i), F.lit(PASSAGE_BYTES)) for i in range(PASSAGES_PER_DOCUMENT)])
    return texts.select("lang", "place", F.array_distinct(passages).alias("passages")).dropDuplicates(["lang", "place"]).orderBy("lang", "place").collect()


def train(labelled: DataFrame, per_language: int = DOCUMENTS_PER_LANGUAGE, landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit the model to ``labelled`` (``text``, ``lang``).

    It learns from passages of at most ``per_language`` distinct texts of each language. Repeated rows
    count once. Rows without a text, a letter or a language are left out; without any other row, the
    model knows no language.
    """
    sample = _sample(labelled, per_language)
    languages = sorted({r.lang for r in sample})
    if not languages:
        return LanguageModel([], np.zeros((FEATURES, 0), np.float32))
    texts = pa.array([passage for r in sample for passage in r.passages])
    known = np.array([languages.index(r.lang) for r in sample for _ in r.passages])
    # Presence takes a bit each; only a few passages at a time are weighted.
    found = [(first + row, np.packbits(presence.astype(bool), axis=1)) for first, row, presence in _passages(texts)]
    classes = known[np.concatenate([row for row, _ in found])]
    vectors = np.concatenate([presence for _, presence in found])
    chosen = np.random.default_rng(7).permutation(len(vectors))[:landmarks]
    weighted = lambda packed: _unit(np.unpackbits(packed, axis=1).astype(np.float32))
    marks = weighted(vectors[chosen])
    kernel = np.concatenate([weighted(vectors[low : low + 256]) @ marks.T for low in range(0, len(vectors), 256)]).astype(np.float64)
    targets = np.where(classes[:, None] == np.arange(len(languages)), 1.0, 0.0)
    balance = 1 / np.bincount(classes, minlength=len(languages))[classes][:, None]
    ridge = RIDGE * kernel[chosen] / len(languages) + 1e-9 * np.eye(len(marks))
    coefficients = np.linalg.solve(kernel.T @ (balance * kernel) + ridge, kernel.T @ (balance * targets))
    weights = [(marks[:, low : low + 1024].T @ coefficients).astype(np.float32) for low in range(0, FEATURES, 1024)]
    return LanguageModel(languages, np.concatenate(weights))


def identify(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """Predict the language of the whole ``text`` of every document.

    Returns a struct ``carried`` of the columns named in ``carry`` (default: all), ``lang_pred``
    and its ``score`` from 0 to 1. A text that is null or has no letter is ``und`` with score 0, and
    so is every text if the model knows no language. Repeated rows stay; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    carry = docs.columns if carry is None else carry

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        names = np.array([*model.languages, UNDETERMINED], object)
        for batch in batches:
            scores = model.scores(batch.column(0))
            usable = np.asarray(batch.column(1).to_numpy(zero_copy_only=False), bool) & bool(model.languages)
            best = np.where(usable, scores.argmax(1) if model.languages else 0, len(names) - 1)
            score = np.where(usable, np.clip(scores.max(1, initial=0), 0, 1), 0.0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(names[best], pa.string()), pa.array(score, pa.float64())], names=["carried", "lang_pred", "score"])

    text = F.col("text").cast("string")
    rows = docs.select(
        F.lower(text).alias("text"), F.coalesce(text.rlike(r"\p{L}"), F.lit(False)).alias("usable"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"))
    return rows.mapInArrow(predict, f"carried {rows.schema['carried'].dataType.simpleString()}, lang_pred string, score double")

"""How the tokens of two vocabularies correspond, counted over a whole corpus.

Both tokenizers cut the same bytes. Wherever tokens of both end, the last tokens of either side are
linked. Links are counted by inverted bitmaps: for every pair of ids, a bitmap of the documents that
link it, and further bitmaps (planes) that hold the binary digits of how often they link it again.
The bitmaps of one pair are built for a shard of documents at a time, compressed, and united by
adding up their set bits, which gives the pair's documents and links. Each pair's score then goes
back along its postings to the documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import gather_ranges, text_blocks
from sensorflow.llm.tables import written
from sensorflow.llm.tokens import PieceTokenizer, WordTokenizer

#: A shard ends with the document that reaches one of these numbers.
SHARD_DOCUMENTS, SHARD_LINKS = 1 << 16, 1 << 22
#: An id pair is one number: the first vocabulary's id, then this many bits for the second's.
ID_BITS = 24

#: Digit of the plane that tells which documents link a pair at all.
LINKED = -1

_SCHEMA = (
    "shard bigint, doc struct<slot: int, doc_id: bigint, n_a: bigint, n_b: bigint, n_links: bigint, groups_sha256: string>, "
    "plane struct<pair: bigint, digit: int, n: bigint, dense: boolean, slots: binary>")
_DOC_FIELDS = [pa.field(n, t) for n, t in (("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_links", pa.int64()), ("groups_sha256", pa.string()))]
_PLANE_FIELDS = [pa.field(n, t) for n, t in (("pair", pa.int64()), ("digit", pa.int32()), ("n", pa.int64()), ("dense", pa.bool_()), ("slots", pa.binary()))]


class _PlainTokenizer(WordTokenizer):
    """Takes special tokens' spellings for ordinary text."""

    def _with_special(self, data, offsets, ids, id_offsets):
        return ids, id_offsets

    def token_bytes(self) -> list[bytes]:
        return [self._bpe.decode_single_token_bytes(i) if n else b"" for i, n in enumerate(self._bytes_of)]


class _Side:
    """One tokenizer with the bytes and the printed number of each of its ids."""

    def __init__(self, tokenizer, after: tuple[bytes, bytes]):
        self._tokenizer = tokenizer
        texts = tokenizer.token_bytes()
        self._size = np.array([len(t) for t in texts], np.int64)
        self._first = np.cumsum(self._size) - self._size
        self._pool = np.frombuffer(b"".join(texts), np.uint8)
        # Ids are printed with what follows them: the first half within a group, the second at its end.
        self._printed = np.array([b"%d%s" % (i, end) for end in after for i in range(len(texts))], object)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids, their offsets by row, and for each row whether its tokens spell it."""
        ids, at = self._tokenizer.encode(data, offsets)
        ids = ids.astype(np.int64)
        length = np.concatenate([[0], np.cumsum(self._size[ids])])[at]
        whole = np.diff(length) == np.diff(offsets)
        if whole.all():
            spelled = self._pool[gather_ranges(self._first[ids], self._size[ids])]
            wrong = np.flatnonzero(spelled != data)
            whole[np.searchsorted(offsets, wrong, side="right") - 1] = False
            return ids, at, whole
        for row in np.flatnonzero(whole):
            own = ids[at[row] : at[row + 1]]
            whole[row] = np.array_equal(self._pool[gather_ranges(self._first[own], self._size[own])], data[offsets[row] : offsets[row + 1]])
        return ids, at, whole

    def ends(self, ids: np.ndarray) -> np.ndarray:
        return np.cumsum(self._size[ids])

    def printed(self, ids: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._printed[ids + last * len(self._size)]


def _rows_of(values: np.ndarray, at: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of the rows to keep, and how many each row has (none for the others)."""
    counts = np.where(keep, np.diff(at), 0)
    return values[np.repeat(keep, np.diff(at))], counts


def _aligned(a: _Side, b: _Side, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """For a block of texts: counts of tokens by row and side, row and pair of each link, and the digests of the groups."""
    ids_a, at_a, whole_a = a.encode(data, offsets)
    ids_b, at_b, whole_b = b.encode(data, offsets)
    # A text is a space and what the document holds; without the latter it has no tokens.
    usable = whole_a & whole_b & (np.diff(offsets) > 1)
    (ids_a, n_a), (ids_b, n_b) = _rows_of(ids_a, at_a, usable), _rows_of(ids_b, at_b, usable)
    ends_a, ends_b = a.ends(ids_a), b.ends(ids_b)
    together = np.zeros((2, (ends_a[-1] if len(ends_a) else 0) + 1), bool)
    together[0, ends_a] = together[1, ends_b] = True
    both = together.all(0)
    last_a, last_b = both[ends_a], both[ends_b]
    row = np.repeat(np.arange(len(n_a)), n_a)[last_a]
    pairs = ids_a[last_a] << ID_BITS | ids_b[last_b]
    # Groups in order, the first side's tokens before the second's.
    group = np.concatenate([np.cumsum(last_a) - last_a, np.cumsum(last_b) - last_b]) * 2
    group[len(ids_a) :] += 1
    printed = np.concatenate([a.printed(ids_a, last_a), b.printed(ids_b, last_b)])[np.argsort(group, kind="stable")].tolist()
    end = np.cumsum(n_a + n_b)
    digests = [hashlib.sha256(b"".join(printed[e - n : e])[:-1]).hexdigest() if n else "" for e, n in zip(end.tolist(), (n_a + n_b).tolist())]
    return n_a, n_b, row, pairs, digests


def _plane(keys: np.ndarray, digit: int, documents: int) -> Iterator[pa.StructArray]:
    """One bitmap for each pair among sorted ``pair << 16 | slot`` keys: a list of slots, or a bit for every document if that is shorter."""
    pair, slot = keys >> 16, (keys & 0xFFFF).astype("<u2")
    start = np.flatnonzero(np.append(True, pair[1:] != pair[:-1])) if len(keys) else np.empty(0, np.int64)
    n = np.diff(np.append(start, len(keys)))
    dense = n * 16 > documents
    bounds = np.concatenate([[0], np.cumsum(n[~dense]) * 2]).astype(np.int32)
    listed = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(slot[np.repeat(~dense, n)].tobytes())])
    bits = []
    for first, size in zip(start[dense], n[dense]):
        present = np.zeros(documents, bool)
        present[slot[first : first + size]] = True
        bits.append(np.packbits(present).tobytes())
    for chosen, packed in ((~dense, listed), (dense, pa.array(bits, pa.binary()))):
        if len(packed):
            columns = [pa.array(pair[start[chosen]]), pa.array(np.full(len(packed), digit, np.int32)), pa.array(n[chosen]), pa.array(dense[chosen]), packed]
            yield pa.StructArray.from_arrays(columns, fields=_PLANE_FIELDS)


def _planes(slots: np.ndarray, pairs: np.ndarray, documents: int) -> Iterator[pa.StructArray]:
    """The bitmaps of a shard's links: which documents link a pair, then each binary digit of how often they do so again."""
    linked, times = np.unique(pairs << 16 | slots, return_counts=True)
    yield from _plane(linked, LINKED, documents)
    for digit in range(int(times.max(initial=1) - 1).bit_length()):
        yield from _plane(linked[(times - 1) >> digit & 1 > 0], digit, documents)


_sides: dict[int, tuple[_Side, _Side]] = {}


def _both_sides(byte_vocabulary: str, piece_model: bytes) -> tuple[_Side, _Side]:
    """Both tokenizers, once for each Python worker."""
    key = hash((byte_vocabulary, piece_model))
    if key not in _sides:
        _sides.clear()
        _sides[key] = _Side(_PlainTokenizer(byte_vocabulary), (b",", b"|")), _Side(PieceTokenizer(piece_model), (b",", b";"))
    return _sides[key]


def _shards(batches: Iterator[pa.RecordBatch], a: _Side, b: _Side, most_documents: int, most_links: int) -> Iterator[pa.RecordBatch]:
    """Rows ``(shard, doc, plane)`` for a partition: each holds either a document or one bitmap of a pair."""
    shard = TaskContext.get().partitionId() << 32
    documents = links = 0
    slots, pairs = [], []

    def rows(docs: pa.StructArray | None, planes: pa.StructArray | None) -> pa.RecordBatch:
        n = len(docs if planes is None else planes)
        docs = pa.nulls(n, pa.struct(_DOC_FIELDS)) if docs is None else docs
        planes = pa.nulls(n, pa.struct(_PLANE_FIELDS)) if planes is None else planes
        return pa.RecordBatch.from_arrays([pa.array(np.full(n, shard)), docs, planes], names=["shard", "doc", "plane"])

    for batch in batches:
        for first_row, data, offsets in text_blocks(batch.column(1)):
            n_a, n_b, row, linked, digests = _aligned(a, b, data, offsets)
            n_links = np.bincount(row, minlength=len(n_a))
            low = 0
            while low < len(n_a):
                # As many documents as the shard still takes, one at least.
                ahead = links + np.cumsum(n_links[low:])
                high = min(low + most_documents - documents, low + int(np.searchsorted(ahead, most_links)) + 1, len(n_a))
                own = slice(low, high)
                columns = [np.arange(documents, documents + high - low, dtype=np.int32), batch.column(0).slice(first_row + low, high - low), n_a[own], n_b[own], n_links[own], digests[own]]
                yield rows(pa.StructArray.from_arrays([pa.array(c, f.type) if not isinstance(c, pa.Array) else c for c, f in zip(columns, _DOC_FIELDS)], fields=_DOC_FIELDS), None)
                mine = slice(*np.searchsorted(row, [low, high]))
                slots.append(row[mine] - low + documents)
                pairs.append(linked[mine])
                documents, links, low = documents + high - low, links + int(n_links[own].sum()), high
                if documents >= most_documents or links >= most_links:
                    for planes in _planes(np.concatenate(slots), np.concatenate(pairs), documents):
                        yield rows(None, planes)
                    shard, documents, links, slots, pairs = shard + 1, 0, 0, [], []
    if documents:
        for planes in _planes(np.concatenate(slots), np.concatenate(pairs), documents):
            yield rows(None, planes)


def _returned(batches: Iterator[pa.RecordBatch], most_documents: int) -> Iterator[pa.RecordBatch]:
    """Sums over the links of each document, from bitmaps with their pairs' scores that come shard by shard."""
    current = None
    sums = np.zeros((2, most_documents), np.int64)

    def flush() -> pa.RecordBatch:
        slot = np.flatnonzero(sums[1])
        out = pa.RecordBatch.from_arrays([pa.array(np.full(len(slot), current)), pa.array(slot, pa.int32()), *map(pa.array, sums[:, slot])], names=["shard", "slot", "n_best", "count_sum"])
        sums[:] = 0
        return out

    for batch in batches:
        shards = np.asarray(batch.column("shard"))
        edges = np.flatnonzero(np.append(True, shards[1:] != shards[:-1])) if len(shards) else []
        for low, high in zip(edges, [*edges[1:], len(shards)]):
            if shards[low] != current:
                if current is not None:
                    yield flush()
                current = shards[low]
            part = batch.slice(low, high - low)
            dense = np.asarray(part.column("dense").to_numpy(zero_copy_only=False), bool)
            scores = np.stack([np.asarray(part.column(c)) for c in ("best", "score")])
            listed = part.column("slots").filter(pa.array(~dense)).cast(pa.large_binary())
            if len(listed):
                bounds = np.frombuffer(listed.buffers()[1], np.int64)[listed.offset : listed.offset + len(listed) + 1]
                slot = np.frombuffer(listed.buffers()[2], "<u2", (bounds[-1] - bounds[0]) // 2, bounds[0])
                for total, score in zip(sums, scores[:, ~dense]):
                    np.add.at(total, slot, np.repeat(score, np.diff(bounds) // 2))
            for bits, (best, score) in zip(part.column("slots").filter(pa.array(dense)).to_pylist(), scores[:, dense].T):
                slot = np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8)))
                sums[0, slot] += best
                sums[1, slot] += score
    if current is not None:
        yield flush()


def pair_counts(planes: DataFrame) -> DataFrame:
    """``documents`` and ``links`` of every ``pair`` over all shards, and whether it is ``best``: no pair with the same second id has more links."""
    # Shards hold different documents, so the set bits of their bitmaps add up to those of the united one.
    counts = planes.groupBy("pair").agg(
        F.sum(F.when(F.col("digit") == LINKED, F.col("n")).otherwise(0)).alias("documents"),
        F.sum(F.expr("shiftleft(n, greatest(digit, 0))")).alias("links"))
    second = F.col("pair").bitwiseAND((1 << ID_BITS) - 1)
    return counts.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy(second)))


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, most_documents: int = SHARD_DOCUMENTS, most_links: int = SHARD_LINKS) -> tuple[DataFrame, DataFrame]:
    """Link the tokens of every text of ``docs`` (``doc_id``, ``text``) in two vocabularies.

    The first is a byte-level BPE (JSON text of a ``tokenizers`` definition), the second a
    ``sentencepiece`` model that puts a space before each text; the first gets that space too.
    Special tokens' spellings are ordinary text.

    Returns the documents and the pairs. A document has ``doc_id``, its numbers of tokens ``n_a`` and
    ``n_b``, ``n_links`` (the last tokens of both sides in each group of tokens that cover the same
    bytes, so it is the number of groups too), ``n_best`` of them whose pair has the most links of all
    with the same second id, ``count_sum``, the links of their pairs in the whole corpus added up, and
    ``groups_sha256``, a digest of the groups. A pair has ``a``, ``b``, ``documents``, ``links`` and ``best``.

    A text that is null or empty, or that the tokens of either side don't spell, has no tokens. Repeated rows
    count each, ids may be null, other columns are ignored, and an empty table gives empty results.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.concat(F.lit(" "), F.col("text").cast("string")).alias("text"))
    aligned = written(
        rows.mapInArrow(lambda batches: _shards(batches, *_both_sides(*shared.value), most_documents, most_links), _SCHEMA), "aligned-tokens")
    planes = aligned.where("plane is not null").select("shard", "plane.*")
    pairs = written(pair_counts(planes), "token-pairs")
    scored = planes.join(pairs, "pair").select(
        "shard", "dense", "slots", F.expr("shiftleft(cast(best as bigint), greatest(digit, 0))").alias("best"), F.expr("shiftleft(links, greatest(digit, 0))").alias("score"))
    sums = scored.repartition("shard").sortWithinPartitions("shard").mapInArrow(
        lambda batches: _returned(batches, most_documents), "shard bigint, slot int, n_best bigint, count_sum bigint")
    zero = lambda name: F.coalesce(name, F.lit(0).cast("bigint")).alias(name)
    documents = aligned.where("doc is not null").select("shard", "doc.*").join(sums, ["shard", "slot"], "left").select(
        "doc_id", "n_a", "n_b", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256")
    first = F.shiftright("pair", ID_BITS).alias("a")
    return documents, pairs.select(first, F.col("pair").bitwiseAND((1 << ID_BITS) - 1).alias("b"), "documents", "links", "best")

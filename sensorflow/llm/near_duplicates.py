"""Documents that share most of their word shingles.

The join is exact. Texts with the same set of shingles form one class from the start. Two sets that
are similar enough share one of their first shingles, in an order that puts frequent shingles last.
Blocks of sets with a common first shingle are searched in two steps. Every set is compared with its
block's leader, the one that most others resemble, which joins most near copies. Blocks that still hold
several classes are then put together by class and searched with R-trees over count vectors (shingles
hashed into groups and counted), whose boxes bound the overlap of whole branches by summed coordinate
minima. Surviving pairs are verified on their shingles at once and their classes merged, so a search
of n sets gives n - 1 links at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sensorflow.llm.bytetext import ASCII_LOWER, RollingHash, byte_class, mix, text_blocks, word_spans
from sensorflow.llm.components import connected_components
from sensorflow.llm.tables import written

SHINGLE_WORDS = 5
#: Least similarity (intersection over union) in hundredths.
SIMILARITY = 80
GROUPS = 256
#: Entries of a tree's node, and pairs of nodes whose entries are compared at once.
FANOUT, NODE_PAIRS = 16, 64
#: Shingles of the sets that one task compares at once; larger blocks are split into pairs of parts.
BLOCK_SHINGLES = 4_000_000
#: Shingles are counted by cell, the top bits of their hashes. A task adds up so many of them at a time,
#: and its cells are added to other tasks' in pages. Counts only shape the order: any order gives the same links.
CELLS, PAGE, COUNTED_TOGETHER = 1 << 20, 1 << 14, 2_000_000

_WORDS = byte_class((0x00, 0x08), (0x0E, 0x1F), (0x21, 0xFF))


def _shingles(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(first row, rows, row of each shingle, hash)`` for blocks of texts; repeats included."""
    for first, data, offsets in text_blocks(column):
        lowered = ASCII_LOWER[data]
        starts, ends, words_at = word_spans(lowered, offsets, _WORDS)
        words = RollingHash(lowered).ranges(starts, ends)
        n_words = np.diff(words_at)
        counts = np.where(n_words >= SHINGLE_WORDS, n_words - SHINGLE_WORDS + 1, np.minimum(n_words, 1))
        row = np.repeat(np.arange(len(counts)), counts)
        at = words_at[row] + np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        size = np.minimum(n_words, SHINGLE_WORDS)[row]
        hashes = size.astype(np.uint64)
        for i in range(SHINGLE_WORDS):
            word = words[np.minimum(at + i, max(len(words) - 1, 0))] if len(words) else words
            hashes = np.where(i < size, mix(hashes * np.uint64(0xD6E8FEB86659FD93) + word), hashes)
        yield first, len(counts), row, hashes


def _set_ids(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit id for each run of distinct hashes, whatever their order."""
    sums = np.zeros((2, len(sizes)), np.uint64)
    full = sizes > 0
    if full.any():
        start = (np.cumsum(sizes) - sizes)[full]
        sums[0, full] = np.add.reduceat(mix(hashes), start)
        sums[1, full] = np.add.reduceat(mix(hashes ^ np.uint64(0xA5A5A5A5)), start)
    return mix(mix(sums[0] + sizes.astype(np.uint64)) ^ sums[1]).view(np.int64)


def _frequencies(docs: DataFrame) -> np.ndarray:
    """How often the shingles of each cell occur, beyond what rare ones add up to.

    Rare shingles fill all cells about evenly. The least count that stands out grows with the square root of
    the documents' number, so the sets that share a shingle of no known frequency stay few.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells, waiting, size = np.zeros(CELLS, np.int64), [], 0
        for batch in batches:
            for _, _, _, hashes in _shingles(batch.column(0)):
                waiting.append(_cell(hashes))
                size += len(hashes)
                if size >= COUNTED_TOGETHER:
                    cells += np.bincount(np.concatenate(waiting), minlength=CELLS)
                    waiting, size = [], 0
        if waiting:
            cells += np.bincount(np.concatenate(waiting), minlength=CELLS)
        pages = np.minimum(cells, np.iinfo(np.uint16).max).astype(np.uint16).reshape(-1, PAGE)
        yield pa.RecordBatch.from_arrays([pa.array(range(len(pages)), pa.int32()), pa.array([p.tobytes() for p in pages], pa.binary())], names=["page", "counts"])

    def add(pages: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(PAGE, np.int64)
        for counts in pages["counts"]:
            total += np.frombuffer(counts, np.uint16)
        return pd.DataFrame({"page": pages["page"].iloc[:1], "counts": [total.tobytes()]})

    schema = "page int, counts binary"
    pages = docs.select("text").mapInArrow(count, schema).groupBy("page").applyInPandas(add, schema).toPandas().sort_values("page")
    cells = np.frombuffer(b"".join(pages["counts"]), np.int64) if len(pages) else np.zeros(CELLS, np.int64)
    usual = np.median(cells)
    return np.maximum(cells - int(usual + 3 * np.sqrt(usual)), 0)


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(65 - CELLS.bit_length())).astype(np.int64)


def _signatures(docs: DataFrame, frequencies: np.ndarray, once: bool = False) -> DataFrame:
    """``doc_id``, ``n_shingles``, the id of its ``set``, the set's ``counts`` by group and its ``first`` shingles, one of which every similar set has among its own.

    ``support`` tells how frequent the shingles are: among near copies, the text that all were made from has the most.
    With ``once``, a task leaves out the sets that it has met before.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequencies)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            for first_row, rows, row, hashes in _shingles(batch.column(1)):
                count = shared.value[_cell(hashes)]
                order = np.lexsort((hashes, count, row))
                row, hashes = row[order], hashes[order]
                new = np.ones(len(row), bool)
                new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
                row, hashes = row[new], hashes[new]
                size = np.bincount(row, minlength=rows)
                start = np.cumsum(size) - size
                sets = _set_ids(hashes, size)
                prefix = size - (size * SIMILARITY + 99) // 100 + (size > 0)
                keep = np.arange(len(row)) - start[row] < prefix[row]
                support = np.bincount(row, np.log1p(count[order][new]), minlength=rows) / np.maximum(size, 1)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(prefix)]), pa.int32()), pa.array(hashes[keep].view(np.int64)))
                groups = _groups(size)
                at = np.concatenate([[0], np.cumsum(groups)])
                group = (hashes >> np.uint64(32)).astype(np.int64) * groups[row] >> 32
                # With few shingles to a group, a byte holds any count.
                packed = np.bincount(at[row] + group, minlength=at[-1]).astype(np.uint8)
                counts_by_group = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(packed)])
                signed = pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first_row, rows), pa.array(size, pa.int64()), pa.array(sets), pa.array(support), lists, counts_by_group],
                    names=["doc_id", "n_shingles", "set", "support", "first", "counts"])
                if once:
                    own, at = np.unique(sets, return_index=True)
                    signed = signed.take(pa.array(np.sort(at[[s not in met for s in own.tolist()]])))
                    met.update(own.tolist())
                yield signed

    return docs.mapInArrow(sign, "doc_id bigint, n_shingles bigint, set bigint, support double, first array<bigint>, counts binary")


def _groups(size: np.ndarray) -> np.ndarray:
    """Groups in which a set is counted: 256, and more for a long one, so that they hold 8 shingles each at most."""
    groups = np.full(len(size), GROUPS)
    while (crowded := size >= 8 * groups).any():
        groups[crowded] *= 4
    return groups


def _postings(docs: DataFrame, frequencies: np.ndarray) -> DataFrame:
    """``shingle``, ``set``, the ``leader`` of the shingle's block and whether their sizes are ``near`` enough to be similar.

    The first shingle that two similar sets share, at places i and j, leaves them n - i and m - j shingles to
    have in common at most. Sets for which a block has no partner by that measure are left out of it.
    """
    signed = _signatures(docs, frequencies, once=True).where("n_shingles > 0")
    placed = signed.select("set", "n_shingles", "support", F.posexplode("first").alias("place", "shingle"))
    # There is a posting for every fifth shingle, so it has to be short: 40 bits of the shingle tell blocks apart well
    # enough, and the size, the place (in thousandths of the size) and the support (likewise) share one number.
    place = F.floor(F.col("place") * 1000 / F.col("n_shingles"))
    support = F.least(F.round(F.col("support") * 1000), F.lit(0xFFFF)).cast("bigint")
    sent = placed.select(
        F.col("shingle").bitwiseAND(F.lit(-1 << 24)).alias("shingle"), "set",
        (F.shiftleft("n_shingles", 24) + F.shiftleft(place, 16) + support).alias("traits")).repartition("shingle")
    size, place = F.shiftright("traits", 24), F.shiftright("traits", 16).bitwiseAND(F.lit(0xFF))
    largest = F.floor(F.col("size") * ((100 + SIMILARITY) * (1000 - place) - 1000 * SIMILARITY) / (1000 * SIMILARITY))
    rows = sent.withColumn("size", size).withColumn("largest", largest)
    by_size, block = Window.partitionBy("shingle").orderBy("traits", "set"), Window.partitionBy("shingle")
    before = by_size.rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.select(
        "shingle", "set", "traits", "size",
        F.coalesce((F.lag("traits").over(by_size) == F.col("traits")) & (F.lag("set").over(by_size) == F.col("set")), F.lit(False)).alias("again"),
        (F.lead("size").over(by_size) <= F.col("largest")).alias("has_larger"),
        ((F.lag("size").over(by_size) * 100 >= F.col("size") * SIMILARITY) & (F.max("largest").over(before) >= F.col("size"))).alias("has_smaller"))
    rows = rows.where("not again and (has_larger or has_smaller)").select(
        "shingle", "set", "size", F.count("*").over(block).alias("n"),
        F.max(F.struct(F.col("traits").bitwiseAND(F.lit(0xFFFF)), "set", "size")).over(block).alias("leader"))
    near = F.least("size", "leader.size") * 100 >= F.greatest("size", "leader.size") * SIMILARITY
    return rows.where("n > 1").select("shingle", "set", F.col("leader.set").alias("leader"), near.alias("near"))


def _merged_groups(counts: np.ndarray, groups: int) -> np.ndarray:
    return counts if len(counts) == groups else counts.reshape(groups, -1).sum(1, dtype=np.int64)


def _may_be_similar(a: np.ndarray, b: np.ndarray, sizes: int) -> bool:
    """Whether the summed minima of two count vectors, in the groups of the shorter one, allow for a similar pair."""
    groups = min(len(a), len(b))
    return int(np.minimum(_merged_groups(a, groups), _merged_groups(b, groups)).sum(dtype=np.int64)) * (100 + SIMILARITY) >= sizes * SIMILARITY


def _bounded(a: pd.Series, b: pd.Series, sizes: pd.Series) -> pd.Series:
    return pd.Series([_may_be_similar(np.frombuffer(x, np.uint8), np.frombuffer(y, np.uint8), n) for x, y, n in zip(a, b, sizes)], dtype=bool)


def _grouped(row: np.ndarray, hashes: np.ndarray, rows: int) -> np.ndarray:
    """How many shingles of each row fall in each group."""
    return np.bincount(row * GROUPS + (hashes >> np.uint64(56)).astype(np.int64), minlength=rows * GROUPS).reshape(rows, GROUPS)


def _contents(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Each of the ``wanted`` sets (``set``, ``doc_id`` of a text that has it) with its sorted ``shingles``, 8 bytes each."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, rows, row, hashes in _shingles(batch.column(0)):
                edges = np.searchsorted(row, np.arange(rows + 1))
                own = [np.unique(hashes[a:b]) for a, b in zip(edges[:-1], edges[1:])]
                sets = _set_ids(np.concatenate(own), np.array([len(h) for h in own]))
                yield pa.RecordBatch.from_arrays([pa.array(sets), pa.array([h.tobytes() for h in own], pa.binary())], names=["set", "shingles"])

    texts = docs.join(wanted.select("doc_id").distinct(), "doc_id", "left_semi").select("text")
    return texts.mapInArrow(collect, "set bigint, shingles binary")


def _similar(one: pd.Series, other: pd.Series) -> pd.Series:
    """Whether two sets, given as their shingles, are similar."""
    found = []
    for a, b in zip(one, other):
        overlap = len(np.intersect1d(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), assume_unique=True))
        found.append(overlap * (100 + SIMILARITY) >= (len(a) + len(b)) // 8 * SIMILARITY)
    return pd.Series(found, dtype=bool)


def _links_to_leaders(sets: DataFrame, postings: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between sets and the leaders of their blocks: bounded by their counts, then verified."""
    side = lambda table, name, *columns: table.select(F.col("set").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns])
    pairs = postings.where("near and set != leader").select(F.col("set").alias("a"), F.col("leader").alias("b")).distinct()
    counted = pairs.join(side(sets, "a", "counts", "n_shingles", "doc_id"), "a").join(side(sets, "b", "counts", "n_shingles", "doc_id"), "b")
    near = F.pandas_udf(_bounded, "boolean")("counts_a", "counts_b", F.col("n_shingles_a") + F.col("n_shingles_b"))
    possible = written(counted.where(near).select("a", "b", "doc_id_a", "doc_id_b"), "possible-pairs")
    wanted = possible.select(F.explode(F.array("doc_id_a", "doc_id_b")).alias("doc_id"))
    shingles = written(_contents(docs, wanted).dropDuplicates(["set"]), "shingles")
    similar = F.pandas_udf(_similar, "boolean")
    full = possible.join(side(shingles, "a", "shingles"), "a").join(side(shingles, "b", "shingles"), "b")
    return full.where(similar("shingles_a", "shingles_b")).select("a", "b")


class CountTree:
    """A packed R-tree over count vectors: every node keeps the upper corner of its entries and their least size."""

    def __init__(self, counts: np.ndarray):
        self.order = np.lexsort((counts.argmax(1), counts.sum(1)))
        corners, least = counts[self.order], counts.sum(1)[self.order]
        self.levels = [(corners, least)]
        while len(corners) > 1:
            first = np.arange(0, len(corners), FANOUT)
            corners, least = np.maximum.reduceat(corners, first, axis=0), np.minimum.reduceat(least, first)
            self.levels.append((corners, least))

    def _level(self, height: int) -> tuple[np.ndarray, np.ndarray]:
        return self.levels[min(height, len(self.levels) - 1)]

    def pairs(self, other: CountTree) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of points, one of each tree, whose bound on the overlap allows them to be similar."""
        height = max(len(self.levels), len(other.levels)) - 1
        waiting = [(height, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        while waiting:
            height, i, j = waiting.pop()
            (mine, least), (theirs, other_least) = self._level(height), other._level(height)
            near = np.minimum(mine[i], theirs[j]).sum(1) * (100 + SIMILARITY) >= (least[i] + other_least[j]) * SIMILARITY
            i, j = i[near], j[near]
            if height == 0:
                if len(i):
                    yield self.order[i], other.order[j]
                continue
            for low in range(0, len(i), NODE_PAIRS):
                left, right = self._entries(height, i[low : low + NODE_PAIRS]), other._entries(height, j[low : low + NODE_PAIRS])
                x = np.repeat(left, right.shape[1], axis=1).ravel()
                y = np.tile(right, left.shape[1]).ravel()
                inside = (x < len(self._level(height - 1)[0])) & (y < len(other._level(height - 1)[0]))
                waiting.append((height - 1, x[inside], y[inside]))

    def _entries(self, height: int, nodes: np.ndarray) -> np.ndarray:
        """The entries of nodes one level below; a tree that isn't as high keeps its root."""
        return nodes[:, None] if height >= len(self.levels) else nodes[:, None] * FANOUT + np.arange(FANOUT)


def _blocks(shelf: pd.DataFrame, counts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of a shelf, in pairs from different classes of one block, that may be similar by their ``counts``."""
    roots, parts = shelf["root"].to_numpy(), shelf["part"].to_numpy()
    for (_, low, high), rows in shelf.groupby(["block", "low", "high"], sort=True).indices.items():
        # The largest class needs no search within itself.
        names, members = np.unique(roots[rows], return_counts=True)
        largest = roots[rows] == names[members.argmax()]
        for left, right in {(low, high), (high, low)}:
            ahead = rows[(parts[rows] == left) & ~largest]
            if not len(ahead):
                continue
            tree = CountTree(counts[ahead])
            for own in (rows[(parts[rows] == right) & largest], rows[(parts[rows] == right) & ~largest]):
                for i, j in tree.pairs(CountTree(counts[own])) if len(own) else ():
                    i, j = ahead[i], own[j]
                    apart = roots[i] != roots[j]
                    yield i[apart], j[apart]


def members_with_partners(shelf: pd.DataFrame) -> pd.DataFrame:
    """Sets that may be similar to one of another class in their block."""
    possible = np.zeros(len(shelf), bool)
    counts = [np.frombuffer(c, np.uint8) for c in shelf["counts"]]
    sizes = shelf["n_shingles"].to_numpy()
    long = np.array([len(c) > GROUPS for c in counts])
    for i, j in _blocks(shelf, np.stack([_merged_groups(c, GROUPS) for c in counts]).astype(np.int64)):
        new = ~(possible[i] & possible[j])
        i, j = i[new], j[new]
        # In 256 groups all long sets look alike.
        near = np.array([not (long[a] and long[b]) or _may_be_similar(counts[a], counts[b], sizes[a] + sizes[b]) for a, b in zip(i, j)], bool)
        possible[i[near]] = possible[j[near]] = True
    return shelf.loc[possible, ["block", "set", "root", "doc_id", "n_shingles"]].drop_duplicates(["block", "set"])


def merged_classes(shelf: pd.DataFrame) -> pd.DataFrame:
    """Links that join different classes in the blocks of a shelf, each as soon as it is found: fewer than there are classes."""
    parent: dict[int, int] = {}

    def find(root: int) -> int:
        while parent.get(root, root) != root:
            parent[root] = root = parent.get(parent[root], parent[root])
        return root

    sets, roots = shelf["set"].to_numpy(), shelf["root"].to_numpy()
    shingles = [np.frombuffer(b, np.uint64) for b in shelf["shingles"]]
    sizes = np.array([len(h) for h in shingles])
    counts = _grouped(np.repeat(np.arange(len(shelf)), sizes), np.concatenate(shingles), len(shelf))
    links = []
    for i, j in _blocks(shelf, counts):
        for a, b in zip(i.tolist(), j.tolist()):
            x, y = find(roots[a]), find(roots[b])
            if x != y and len(np.intersect1d(shingles[a], shingles[b], assume_unique=True)) * (100 + SIMILARITY) >= (sizes[a] + sizes[b]) * SIMILARITY:
                parent[max(x, y)] = min(x, y)
                links.append((max(sets[a], sets[b]), min(sets[a], sets[b])))
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _on_shelves(members: DataFrame, content: DataFrame, room: Column, search, schema: str, most: int) -> DataFrame:
    """Search blocks of ``members`` (``block``, ``set``, ...) with their ``content``, of which each takes some ``room``.

    A block that takes more than ``most`` is split, and each of its parts meets every part once.
    """
    sizes = members.groupBy("block").agg(F.ceil(F.sum(room) / most).cast("int").alias("parts"))
    dealt = members.join(sizes, "block").withColumn("part", F.pmod(F.xxhash64("set"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    dealt = dealt.select("*", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).drop("parts", "other")
    shelves = 1 + 4 * (members.agg(F.sum(room)).first()[0] or 0) // most
    shelf = F.pmod(F.xxhash64("block", "low", "high"), F.lit(shelves)).alias("shelf")
    return dealt.join(content, "set").groupBy(shelf).applyInPandas(search, schema)


def _links_between_classes(sets: DataFrame, postings: DataFrame, roots: DataFrame, docs: DataFrame, block_shingles: int) -> DataFrame:
    """Links that are still missing between sets of different classes in one block."""
    root_of = lambda name: roots.select(F.col("set").alias(name), F.col("root").alias(f"root_{name}"))
    # A block is mixed if some set of it is not in its leader's class. Only mixed blocks are written again.
    pairs = postings.where("set != leader").select("set", "leader").distinct().join(root_of("set"), "set", "left").join(root_of("leader"), "leader", "left")
    apart = pairs.where(F.coalesce("root_set", "set") != F.coalesce("root_leader", "leader")).select("set", "leader")
    mixed = postings.join(apart, ["set", "leader"], "left_semi").select("shingle").distinct()
    members = postings.select("shingle", "set").join(mixed, "shingle", "left_semi").join(roots, "set", "left")
    members = written(members.withColumn("root", F.coalesce("root", "set")), "members")
    blocks = members.groupBy("shingle").agg(F.min("root").alias("block"))
    # Near copies share many shingles: blocks with the same first class are searched as one.
    joined = written(members.join(blocks, "shingle").select("block", "set", "root").distinct(), "mixed-blocks")
    columns = "block bigint, set bigint, root bigint, doc_id bigint, n_shingles bigint"
    counted = sets.select("set", "doc_id", "n_shingles", "counts")
    near = _on_shelves(joined, counted, F.lit(GROUPS), members_with_partners, columns, block_shingles)
    near = written(near.distinct(), "possible-members")
    shingles = written(_contents(docs, near).dropDuplicates(["set"]), "shingles")
    return _on_shelves(near, shingles, F.col("n_shingles"), merged_classes, "a bigint, b bigint", block_shingles)


def duplicate_classes(docs: DataFrame, block_shingles: int = BLOCK_SHINGLES) -> DataFrame:
    """Classes of documents (``doc_id``, ``text``) that are linked by a similarity of 0.8 or more.

    Words are runs of anything but ASCII white space, with ASCII letters in lower case; a document's
    set holds its distinct runs of five words, or all its words if they are fewer.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` that links lead
    to. A null or blank text has no shingles and is linked with nothing. Repeated rows stay; other
    columns are ignored. Rows without a ``doc_id`` stay too, but links through them may be missed.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    frequencies = _frequencies(docs)
    # The first shingles take more room than all else, so the texts are read once more for them.
    signatures = written(_signatures(docs, frequencies).select("doc_id", "n_shingles", "set", "counts"), "signatures")
    filled = signatures.where("n_shingles > 0")
    own = F.min(F.struct("doc_id", "n_shingles", "counts")).alias("own")
    sets = written(filled.groupBy("set").agg(own).select("set", "own.*"), "sets")
    postings = written(_postings(docs, frequencies), "postings")
    links = written(_links_to_leaders(sets, postings, docs), "links")
    roots = connected_components(links).withColumnRenamed("node", "set")
    more = written(_links_between_classes(sets, postings, roots, docs, block_shingles), "more-links")
    if not more.isEmpty():
        roots = connected_components(links.unionByName(more)).withColumnRenamed("node", "set")
    classes = sets.select("set", "doc_id").join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    smallest = classes.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = classes.select("set", "root").join(smallest, "root").select("set", "component_id")
    empty = signatures.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return filled.select("set", "doc_id", "n_shingles").join(named, "set").select("doc_id", "n_shingles", "component_id").unionByName(empty)

"""The main text of web pages.

Every block element of a page is described by numbers: its tag and attribute words, depth, text and
link density of its subtree, and how it compares with its siblings. Gradient-boosted trees turn
them into the odds that the block belongs to the article. The choice is made for the whole tree at
once: below a block that is dropped nothing is kept, so the best total of all odds decides.
"""

from __future__ import annotations

import html
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages whose marked-up blocks the trees learn from, chosen by a hash of their text.
TRAINING_PAGES = 1000
TREES, TREE_DEPTH = 8, 4
WORD_FEATURES = 24

#: A tag ends at its ``>``, or else before the next tag or with the page, so nothing is scanned twice.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|svg|textarea|select|title|iframe)\b.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*)((?:[^<>\"']|\"[^\"]*\"|'[^']*'|[\"'])*+)(?:>|(?=<)|\Z)|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
_WORD_ATTRIBUTES = re.compile(r"""\b(?:class|id|role|itemprop|hidden|aria-label)\b\s*(?:=\s*("[^"]*"|'[^']*'|[^\s>]+))?""", re.I)
_WORD = re.compile(r"[a-z]+")
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: An opening tag ends an open element of these kinds, as browsers do.
_ENDS = {"li": {"li", "p"}, "dt": {"dd", "dt", "p"}, "dd": {"dd", "dt", "p"}, "tr": {"tr", "td", "th", "p"}, "td": {"td", "th", "p"}, "th": {"td", "th", "p"}, "option": {"option"}}
_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: Markup that says what a block is; blocks inside it are the examples that the trees learn from.
_ARTICLE = frozenset(("article", "main", "articlebody", "entry", "story"))
_OTHER = frozenset("nav header footer aside form menu sidebar ad ads advert banner promo sponsored notice cookie comment comments disqus breadcrumb share social related newsletter dialog button".split())


@dataclass
class Block:
    tag: str
    parent: int
    depth: int
    words: frozenset[str]
    pieces: list[tuple[int, str]] = field(default_factory=list)
    links: int = 0


def parse(page: str | None) -> list[Block]:
    """Block elements of a page in order, each with the runs of text that stand directly in it."""
    blocks = [Block("html", -1, 0, frozenset())]
    open_blocks = [0]
    open_tags: Counter[str] = Counter()
    in_link = False
    order = 0
    pending: list[str] = []

    def end_run() -> None:
        nonlocal order
        text = " ".join(html.unescape("".join(pending)).split())
        pending.clear()
        if text:
            blocks[open_blocks[-1]].pieces.append((order, text))
            order += 1

    position = 0
    page = page or ""
    for token in _TOKEN.finditer(page):
        if token.start() > position:
            pending.append(page[position : token.start()])
            if in_link:
                blocks[open_blocks[-1]].links += token.start() - position
        position = token.end()
        tag = (token[3] or "").lower()
        if not tag:
            continue
        if tag in _INLINE:
            if tag == "a":
                in_link = not token[2]
            elif tag == "br":
                pending.append(" ")
            continue
        end_run()
        in_link = False
        if token[2]:
            while open_tags[tag]:
                last = blocks[open_blocks.pop()].tag
                open_tags[last] -= 1
                if last == tag:
                    break
            continue
        closes = _ENDS.get(tag, {"p"} | (_HEADINGS if tag in _HEADINGS else set()))
        while len(open_blocks) > 1 and blocks[open_blocks[-1]].tag in closes:
            open_tags[blocks[open_blocks.pop()].tag] -= 1
        if tag in _VOID or tag in ("html", "head"):
            continue
        attributes = " ".join((m[0] if m[1] is None else m[1]) for m in _WORD_ATTRIBUTES.finditer(token[4] or ""))
        words = frozenset([tag, *_WORD.findall(attributes.lower())])
        blocks.append(Block(tag, open_blocks[-1], len(open_blocks), words))
        open_blocks.append(len(blocks) - 1)
        open_tags[tag] += 1
    pending.append(page[position:])
    end_run()
    return blocks


def _features(blocks: list[Block]) -> np.ndarray:
    """One row per block; the last columns mark hashed tag and attribute words of it and its ancestors."""
    n = len(blocks)
    parent = np.array([b.parent for b in blocks])
    own = np.array([sum(len(t) for _, t in b.pieces) for b in blocks], float)
    links = np.array([b.links for b in blocks], float)
    text, linked, size = own.copy(), links.copy(), np.ones(n)
    for i in range(n - 1, 0, -1):
        text[parent[i]] += text[i]
        linked[parent[i]] += linked[i]
        size[parent[i]] += size[i]
    up = np.maximum(parent, 0)
    siblings = np.bincount(up, minlength=n)[up]
    place = np.arange(n) - up
    words = np.zeros((n, WORD_FEATURES))
    for i, block in enumerate(blocks):
        if block.parent > 0:
            words[i] = words[block.parent] * 0.5
        for word in block.words:
            words[i, zlib.crc32(word.encode()) % WORD_FEATURES] = 1
    numbers = [np.log1p(own), np.log1p(text), text / size, linked / np.maximum(text, 1), [b.depth for b in blocks], siblings,
               text / np.maximum(text[up], 1), text * siblings / np.maximum(text[up], 1), place / np.maximum(size[up], 1)]
    return np.column_stack([*numbers, words])


def _examples(blocks: list[Block]) -> list[float | None]:
    """1 inside an article, 0 inside other marked-up parts, None where the markup doesn't say."""
    labels: list[float | None] = []
    for block in blocks:
        above = labels[block.parent] if block.parent >= 0 else None
        labels.append(0.0 if above == 0 or block.words & _OTHER else 1.0 if block.words & _ARTICLE else above)
    return labels


@dataclass
class BoostedTrees:
    """Fitted trees as plain arrays: ``(feature, threshold, left, right, value)`` and their weights."""

    trees: list[tuple[np.ndarray, ...]]
    weights: list[float]

    def odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.zeros(len(rows))
        for (feature, threshold, left, right, value), weight in zip(self.trees, self.weights):
            node = np.zeros(len(rows), int)
            for _ in range(TREE_DEPTH):
                node = np.where(rows[np.arange(len(rows)), feature[node]] <= threshold[node], left[node], right[node])
            total += weight * value[node]
        return 2 * total


def _as_arrays(root) -> tuple[np.ndarray, ...]:
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([0, 0.0, at, at, node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at][:2] = split.featureIndex(), split.threshold()
            rows[at][2] = add(node.leftChild())
            rows[at][3] = add(node.rightChild())
        return at

    add(root)
    columns = list(zip(*rows))
    return tuple(np.array(c, t) for c, t in zip(columns, (int, float, int, int, float)))


def train(pages: DataFrame, training_pages: int = TRAINING_PAGES) -> BoostedTrees:
    """Fit the trees to the blocks of at most ``training_pages`` pages whose markup names their parts."""

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, labels = [], []
            for page in batch.column(0).to_pylist():
                blocks = parse(page)
                for row, label in zip(_features(blocks).tolist(), _examples(blocks)):
                    if label is not None:
                        rows.append(row)
                        labels.append(label)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), pa.array(labels, pa.float64())], names=["features", "label"])

    # Only hashes are sorted; the pages themselves are read again for the few that are chosen.
    whole = pages.select(F.col("html").cast("string").alias("html")).where("html is not null").withColumn("hash", F.sha2("html", 256))
    chosen = whole.select("hash").distinct().orderBy("hash").limit(training_pages)
    sample = whole.join(F.broadcast(chosen), "hash").dropDuplicates(["hash"]).select("html")
    rows = sample.mapInArrow(examples, "features array<double>, label double").coalesce(2).persist()
    try:
        if rows.select("label").distinct().count() < 2:
            return BoostedTrees([], [])
        learner = GBTClassifier(maxIter=TREES, maxDepth=TREE_DEPTH, stepSize=0.3, seed=5, featuresCol="vector")
        model = learner.fit(rows.select(array_to_vector("features").alias("vector"), "label"))
    finally:
        rows.unpersist()
    return BoostedTrees([_as_arrays(tree._java_obj.rootNode()) for tree in model.trees], list(model.treeWeights))


def choose(blocks: list[Block], odds: np.ndarray) -> np.ndarray:
    """Which blocks to keep so that their odds, weighted by text, sum highest and no kept block lies in a dropped one."""
    gain = odds * np.array([sum(len(t) for _, t in b.pieces) for b in blocks], float)
    for i in range(len(blocks) - 1, 0, -1):
        gain[blocks[i].parent] += max(gain[i], 0)
    keep = np.zeros(len(blocks), bool)
    for i, block in enumerate(blocks):
        keep[i] = gain[i] > 0 and (block.parent < 0 or keep[block.parent])
    return keep


def extract_text(pages: DataFrame, model: BoostedTrees, carry: list[str] | None = None) -> DataFrame:
    """The main ``text`` of the whole ``html`` of every page.

    Character references are decoded, white space within a block becomes one space, and blocks are
    joined by line ends in page order. Returns a struct ``carried`` of the columns named in
    ``carry`` (default: all) and ``text``, which is empty for a page that is null, empty or has no
    article. With a model that had nothing to learn from, all blocks are kept.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model)
    carry = pages.columns if carry is None else carry

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 256):
                part = batch.slice(low, 256)
                parsed = [parse(page) for page in part.column(0).to_pylist()]
                odds = shared.value.odds(np.concatenate([_features(blocks) for blocks in parsed])) if shared.value.trees else np.ones(sum(map(len, parsed)))
                texts, at = [], 0
                for blocks in parsed:
                    keep = choose(blocks, odds[at : at + len(blocks)])
                    at += len(blocks)
                    texts.append("\n".join(t for _, t in sorted(p for b, k in zip(blocks, keep) if k for p in b.pieces)))
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(texts, pa.string())], names=["carried", "text"])

    rows = pages.select(F.col("html").cast("string").alias("html"), F.struct(*[F.col(f"`{c}`") for c in carry]).alias("carried"))
    return rows.mapInArrow(extract, f"carried {rows.schema['carried'].dataType.simpleString()}, text string")

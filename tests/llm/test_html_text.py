"""Article text comes out whole, and nothing around it."""

import html
import re
import time

import numpy as np
import pytest

from sensorflow.llm.html_text import BoostedTrees, choose, extract_text, parse, train
from sensorflow.llm.jobs import page_texts


def article_of(page):
    """The article's blocks, read off the tables' regular markup."""
    inner = re.search(r"<article>(.*?)</article>", page, re.S)[1]
    blocks = re.split(r"</?(?:p|h1)>", re.sub(r"</?b>|<!--.*?-->", "", inner).replace("<br>", " "))
    return "\n".join(t for t in (" ".join(html.unescape(b).split()) for b in blocks) if t)


def test_job_over_the_tables(spark, sf01):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    rows = page_texts(spark, sf01).collect()
    assert len(rows) == len(pages)
    right = sum(r.text == article_of(pages[r.page_id]) and r.n_chars == len(r.text) for r in rows)
    assert right / len(rows) > 0.99


def test_odd_pages(spark):
    pages = [None, "", "plain &amp; simple\n text", "<p>a<p>b<br>c<ul><li>d<li>e", "<div title='a>b'>x</div><script>if (a<b) {}", "<!-- open", "<p>" * 3000 + "deep"]
    table = spark.createDataFrame([(i, p, "t") for i, p in enumerate(pages)], "page_id bigint, html string, text string")
    rows = {r.carried.page_id: r.text for r in extract_text(table, BoostedTrees([], [])).collect()}
    assert [rows[i] for i in range(7)] == ["", "", "plain & simple text", "a\nb c\nd\ne", "x", "", "deep"]


def test_nothing_is_kept_below_a_dropped_block():
    blocks = parse("<div>menu menu<p>good</p></div><div>x<p>long enough text</p></div>")
    keep = choose(blocks, np.array([0.0, -1, 1, -1, 1]))
    assert keep.tolist() == [True, False, False, True, True]


@pytest.mark.parametrize("piece", ["<p ", "<p '", '<x" "', "<!", "</", "</b x", "<div></p></li>", "<div></span></table>", "<p a=\"'", "<a<a"])
def test_broken_markup_takes_linear_time(piece):
    began = time.process_time()
    parse(piece * (1_000_000 // len(piece)))
    assert time.process_time() - began < 20


def test_text_around_broken_tags_stays():
    texts = lambda page: [t for _, t in sorted(p for b in parse(page) for p in b.pieces)]
    assert texts("<p>one</p><div class='x' <p>two</p></nothing>three") == ["one", "two", "three"]
    assert texts('<div title="a<b>c">x</div>') == ["x"]


def test_repeated_pages_and_empty_tables(spark):
    pages = spark.createDataFrame([("<p>a</p>",)] * 3, "html string")
    model = train(pages)
    assert [r.text for r in extract_text(pages, model).collect()] == ["a"] * 3
    assert extract_text(pages.limit(0), train(pages.limit(0))).collect() == []

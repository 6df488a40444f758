"""Rules decide by their longest match, templates by the labelled pages below them."""

from sensorflow.llm.urls import judge_urls

RULES = [("allow", "org", "/"), ("block", "example.org", "/es/"), ("allow", "com", "/fr/"), ("block", "com", "/de/")]


def verdicts(spark, urls):
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    return {r.page_id: r for r in judge_urls(pages, RULES).collect()}


def test_rules(spark):
    urls = ["http://WWW.Example.org/es/1?x", "http://example.org/", "http://example.org", "http://notexample.org/es/", "https://a.com/fr/9#t",
            "http://b.com/de/", None, "no address", "", "x://h?u/://y"]
    rows = verdicts(spark, urls)
    assert [rows[i].rule for i in range(10)] == ["example.org/es/", "org/", None, "org/", "com/fr/", "com/de/", None, None, None, None]
    assert (rows[0].host, rows[0].path, rows[0].verdict) == ("www.example.org", "/es/1", "block")
    assert [(rows[i].host, rows[i].path) for i in (2, 6, 7, 9)] == [("example.org", ""), ("", ""), ("", ""), ("h", "")]


def test_templates_follow_their_labelled_pages(spark):
    good = [f"http://good.com/fr/{i}" for i in range(30)]
    bad = [f"http://bad.com/de/{i}" for i in range(30)]
    rows = verdicts(spark, [*good, *bad, "http://good.com/x/7", "http://bad.com/x/7", "http://new.net/a/b/c/d/e/f"])
    assert [rows[i].verdict for i in (60, 61, 62)] == ["allow", "block", "allow"]
    assert rows[60].template is not None and rows[0].template is None


def test_an_empty_table(spark):
    assert not verdicts(spark, [])

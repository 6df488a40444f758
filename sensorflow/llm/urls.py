"""Allowing and blocking pages by their address.

Listed rules decide first, and the pages they decide serve as labelled examples. For all others a
tree of path templates is grown per host: segments that look like identifiers become wildcards,
sibling branches whose share of good pages doesn't differ from their parent's merge into one
wildcard branch, and a template is blocked when its smoothed share of good pages is too low.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.tables import written

#: Levels of the tree; what follows in a longer path forms the last level together.
LEVELS = 4
#: Standard errors by which a branch must differ from its parent to stay apart.
DISTINCT = 2.0
#: Weight of the parent's share of good pages, in pages.
PRIOR_PAGES = 5.0
LEAST_GOOD = 0.5

Rule = tuple[str, str, str]


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to the path, query or fragment; ASCII letters in lower case."""
    host = F.coalesce(F.regexp_extract(url, "://([^/?#]*)", 1), F.lit(""))
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """Struct ``(rule, verdict)`` of the longest rule that fits, else null.

    A rule ``(verdict, host, path)`` fits its host and all subdomains of it, for paths that begin
    with its own.
    """
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, rule_host, rule_path in sorted(rules, key=lambda r: (len(r[1] + r[2]), len(r[1]))):
        fits = ((host == rule_host) | host.endswith(f".{rule_host}")) & path.startswith(rule_path)
        found = F.when(fits, F.struct(F.lit(rule_host + rule_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def path_shape(path: Column) -> Column:
    """Segments of a path, ``LEVELS`` at most, with identifiers (any digit, or very long) as ``*``."""
    segments = F.transform(
        F.split(F.regexp_replace(path, "^/", ""), "/", LEVELS),
        lambda s: F.when(s.rlike("[0-9]") | (F.length(s) > 40), F.lit("*")).otherwise(s))
    return F.transform(F.sequence(F.lit(0), F.lit(LEVELS - 1)), lambda i: F.coalesce(F.get(segments, i), F.lit("")))


def _share(good: Column, labelled: Column, prior: Column) -> Column:
    return (good + PRIOR_PAGES * prior) / (labelled + PRIOR_PAGES)


def template_shares(shapes: DataFrame) -> DataFrame:
    """``host``, ``shape``, its ``template`` and the template's smoothed ``share`` of good pages.

    ``shapes`` holds one row per host and shape with the numbers of ``labelled`` and ``good`` pages.
    """
    shapes = written(shapes, "url-shapes")
    total = shapes.agg(F.sum("good").alias("good"), F.sum("labelled").alias("labelled")).first()
    everywhere = ((total.good or 0) + 1) / ((total.labelled or 0) + 1)
    hosts = shapes.groupBy("host").agg(F.sum("good").alias("g"), F.sum("labelled").alias("l"))
    tree = shapes.join(hosts.select("host", _share(F.col("g"), F.col("l"), F.lit(everywhere)).alias("share")), "host")
    tree = tree.withColumn("template", F.lit(""))
    for level in range(LEVELS):
        tree = tree.withColumn("segment", F.get("shape", F.lit(level)))
        node = ["host", "template", "segment"]
        branches = tree.groupBy(node).agg(F.sum("good").alias("g"), F.sum("labelled").alias("l"), F.first("share").alias("p"))
        error = F.sqrt(F.col("p") * (1 - F.col("p")) / F.col("l"))
        apart = (F.col("l") > 0) & (F.abs(F.col("g") / F.col("l") - F.col("p")) > DISTINCT * error)
        branches = branches.select(*node, F.when(F.coalesce(apart, F.lit(False)), F.col("segment")).otherwise(F.lit("*")).alias("branch"))
        tree = tree.join(branches, node).withColumn("template", F.concat_ws("/", "template", "branch")).drop("segment", "branch")
        merged = tree.groupBy("host", "template").agg(F.sum("good").alias("g"), F.sum("labelled").alias("l"), F.first("share").alias("p"))
        merged = merged.select("host", "template", _share(F.col("g"), F.col("l"), F.col("p")).alias("share"))
        tree = written(tree.drop("share").join(merged, ["host", "template"]), f"url-tree-{level}")
    return tree.select("host", "shape", "template", "share")


def judge_urls(pages: DataFrame, rules: list[Rule], least_good: float = LEAST_GOOD) -> DataFrame:
    """Judge the ``url`` of every page (``page_id``, ``url``).

    Returns ``page_id``, ``host``, ``path``, the ``rule`` that fits (else null), the ``verdict``
    (``allow`` or ``block``) and, for pages without a rule, their ``template`` and its ``share`` of
    good pages. A null address, or one without ``://``, has an empty host and path and is judged
    like any other. Repeated rows stay. With no labelled page at all, everything is allowed.
    """
    url = F.col("url").cast("string")
    parts = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"))
    parts = parts.withColumn("ruled", longest_rule(F.col("host"), F.col("path"), rules)).withColumn("shape", path_shape(F.col("path")))
    shapes = parts.groupBy("host", "shape").agg(
        F.count("ruled").alias("labelled"), F.count_if(F.col("ruled.verdict") == "allow").alias("good"))
    judged = parts.join(template_shares(shapes), ["host", "shape"], "left")
    by_template = F.when(F.col("share") < least_good, "block").otherwise("allow")
    unruled = F.col("ruled").isNull()
    return judged.select(
        "page_id", "host", "path", F.col("ruled.rule").alias("rule"), F.coalesce("ruled.verdict", by_template).alias("verdict"),
        F.when(unruled, F.col("template")).alias("template"), F.when(unruled, F.col("share")).alias("share"))

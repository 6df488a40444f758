"""The Spark XML reader against a plain-Python parse of the same drops."""

from __future__ import annotations

import pytest

from sensorflow import jobs
from tests.conftest import assert_same_rows, data_root, tables_folder
from tests.xml_plain import flat_readings, records, tag_key

FOLDERS = ["sf0.01", "odd"]


def _drops(spark, folder):
    return [r.asDict() for r in spark.read.parquet(f"{folder}/xml_drops.parquet").collect()]


def _catalog(spark, folder):
    return [(r.tagid, r.tagname) for r in spark.read.parquet(f"{folder}/tag_catalog.parquet").collect()]


@pytest.mark.parametrize("name", FOLDERS)
def test_tag_records(spark, name):
    folder = tables_folder(name)
    expected = [
        (d["file_path"], tagno, [tuple(s) for s in samples])
        for d in _drops(spark, folder)
        for _, ok, tagno, samples in records(d["body"]) if ok
    ]
    got = [(r.file_path, r.tagno, [tuple(s) for s in r.tagdata]) for r in jobs.xml_tag_records(spark, folder).collect()]
    assert_same_rows(got, expected)


@pytest.mark.parametrize("name", FOLDERS)
def test_flatten_readings(spark, name):
    folder = tables_folder(name)
    assert_same_rows(jobs.flatten_readings(spark, folder).collect(), flat_readings(_drops(spark, folder)))


@pytest.mark.parametrize("name", FOLDERS)
def test_known_and_unknown_readings_partition_the_readings(spark, name):
    folder = tables_folder(name)
    catalog = _catalog(spark, folder)
    names = {}
    for tagid, tagname in catalog:
        names.setdefault(tagid, []).append(tagname)
    known, unknown = [], []
    for f, tagno, ts, v, c in flat_readings(_drops(spark, folder)):
        k = tag_key(tagno)
        if k in names:
            known.extend((f, tagno, n, ts, v, c) for n in names[k])
        else:
            unknown.append((f, tagno, ts, v, c))
    assert_same_rows(jobs.join_tag_names(spark, folder).collect(), known)
    assert_same_rows(jobs.unknown_tag_readings(spark, folder).collect(), unknown)


@pytest.mark.parametrize("name", FOLDERS)
def test_corrupt_and_empty_drops(spark, name):
    folder = tables_folder(name)
    drops = _drops(spark, folder)
    bad, skipped = [], []
    for d in drops:
        recs = records(d["body"])
        if any(not ok for _, ok, _, _ in recs):
            bad.append((d["file_path"], d["modified_at"]))
        if not (d["body"] or "").strip():
            skipped.append((d["file_path"], "empty"))
        elif not recs:
            skipped.append((d["file_path"], "no_records"))
        elif not any(ok and samples for _, ok, _, samples in recs):
            skipped.append((d["file_path"], "no_samples"))
    assert_same_rows(jobs.xml_corrupt_records(spark, folder).collect(), bad)
    assert_same_rows(jobs.skip_empty_drops(spark, folder).collect(), skipped)


def test_ingest_archive_round_trip(spark):
    folder = f"{data_root()}/sf0.01"
    known = [r[2:] for r in jobs.join_tag_names(spark, folder).select(
        "file_path", "tagno", "tagno", "tagname", "timestamp1", "value", "confidence").collect()]
    got = jobs.xml_ingest_archive(spark, folder)
    assert_same_rows([r[:5] for r in got.collect()], known)
    twice = jobs.archive_partition_write(spark, folder)
    assert_same_rows(twice.collect(), got.collect())


def test_record_edge_cases(spark):
    # Made-up drops for the test: padded ids, a self-closing tag, a truncated record,
    # no root element, an empty file and a sample without confidence.
    rows = [
        ("a.xml", '<readings><tag tagno="007"><tagdata timestamp="t1"><value>5</value></tagdata></tag></readings>'),
        ("b.xml", '<tag tagno=" 2 "/>\n<tag tagno="3"><tagdata timestamp="t"><v\n'
                  '<tag tagno="4"><tagdata timestamp="t4"><value> 1.0 </value><confidence>50</confidence></tagdata></tag>\n'
                  '<tag tagno="5"><tagdata timestamp="t5"><value>x</value><confidence>0</confidence></tagdata></tag>'),
        ("c.xml", ""),
        ("d.xml", "<readings>\n</readings>\n"),
    ]
    import datetime as dt
    df = spark.createDataFrame([(p, dt.datetime(2026, 3, 8, 20, 0), len(b), b) for p, b in rows],
                               "file_path string, modified_at timestamp, size_bytes bigint, body string")
    from sensorflow.sources import xml_drops
    got = xml_drops.flatten_readings(df).collect()
    assert_same_rows(got, [("a.xml", "007", "t1", "5", None), ("b.xml", "5", "t5", "x", "0")])
    assert_same_rows(xml_drops.xml_corrupt_records(df).select("file_path").collect(), [("b.xml",)])
    assert_same_rows(xml_drops.skip_empty_drops(df).collect(), [("c.xml", "empty"), ("d.xml", "no_records")])


def test_left_join_keeps_unknown_ids(spark):
    folder = f"{data_root()}/sf0.01"
    known = jobs.join_tag_names(spark, folder).collect()
    unknown = [(r.file_path, r.tagno, None, r.timestamp1, r.value, r.confidence)
               for r in jobs.unknown_tag_readings(spark, folder).collect()]
    assert_same_rows(jobs.left_join_tag_names(spark, folder).collect(), known + unknown)

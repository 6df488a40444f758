"""One batch tick (archive the landed drops, then publish) against DuckDB over the
archive plus the drops' readings parsed in plain Python."""

from __future__ import annotations

import glob
import os
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pytest

import sensorflow
from sensorflow import jobs
from tests.conftest import assert_same_rows, data_root, tables_folder
from tests.xml_plain import flat_readings, tag_key

SQL = (Path(sensorflow.__file__).parent / "plans/feature_snapshot.sql").read_text()


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_ingest_then_snapshot_matches_sql(spark, name):
    folder = tables_folder(name)
    tick = datetime(2026, 3, 8, 20, 30, tzinfo=timezone.utc)
    drops = [r.asDict() for r in spark.read.parquet(f"{folder}/xml_drops.parquet").collect()]
    landed = [d for d in drops if d["modified_at"].replace(tzinfo=timezone.utc) <= tick]
    names = {}
    for r in spark.read.parquet(f"{folder}/tag_catalog.parquet").collect():
        names.setdefault(r.tagid, []).append(r.tagname)
    rows = [
        (tagno, name, ts, v, c, "2026-03-08 20:30:00.000", 2026, 3, 8, 20)
        for _, tagno, ts, v, c in flat_readings(landed)
        for name in names.get(tag_key(tagno), [])
    ]
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        if name != "tag_archive":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE tag_archive AS SELECT * FROM read_parquet('{folder}/tag_archive.parquet')")
    con.executemany("INSERT INTO tag_archive VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    sql = SQL.replace("2026-03-08 19:45:00", "2026-03-08 20:30:00").replace("2026-03-08 19:00:00", "2026-03-08 20:00:00")
    expected = con.execute(sql).fetchall()
    assert expected
    assert_same_rows(jobs.ingest_then_snapshot(spark, folder).collect(), expected)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_drop_tick_replay_matches_sql(spark, name):
    import math

    folder = tables_folder(name)
    drops = [r.asDict() for r in spark.read.parquet(f"{folder}/xml_drops.parquet").collect()]
    names = {}
    for r in spark.read.parquet(f"{folder}/tag_catalog.parquet").collect():
        names.setdefault(r.tagid, []).append(r.tagname)
    lo = datetime(2026, 3, 8, 20, 0, tzinfo=timezone.utc).timestamp()
    hi = datetime(2026, 3, 9, 0, 0, tzinfo=timezone.utc).timestamp()
    rows = []
    for d in drops:
        landed = d["modified_at"].replace(tzinfo=timezone.utc).timestamp()
        if not lo < landed <= hi:
            continue
        tick = datetime.fromtimestamp(math.ceil(landed / 60) * 60, tz=timezone.utc)
        for _, tagno, ts, v, c in flat_readings([d]):
            for name in names.get(tag_key(tagno), []):
                rows.append((tagno, name, ts, v, c, tick.strftime("%Y-%m-%d %H:%M:%S.000"),
                             tick.year, tick.month, tick.day, tick.hour))
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path)[: -len(".parquet")]
        if name != "tag_archive":
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute(f"CREATE TABLE tag_archive AS SELECT * FROM read_parquet('{folder}/tag_archive.parquet')")
    con.executemany("INSERT INTO tag_archive VALUES (?, ?, ?, ?, ?, ?, ?, ?, ?, ?)", rows)
    con.execute("CREATE TABLE ticks AS SELECT DISTINCT CAST(processed_timestamp AS TIMESTAMP) AS t FROM tag_archive "
                "WHERE CAST(processed_timestamp AS TIMESTAMP) > TIMESTAMP '2026-03-08 20:00:00'")
    replay_sql = (Path(sensorflow.__file__).parent / "plans/snapshot_replay.sql").read_text()
    sql = replay_sql.replace(
        "instants AS (SELECT DISTINCT CAST(as_of AS TIMESTAMP) AS t FROM replay_times)",
        "instants AS (SELECT DISTINCT t FROM ticks)",
    ).replace(
        "SELECT r.replay_id, w.* FROM replay_times r JOIN wide w ON w.datetimeval = CAST(r.as_of AS TIMESTAMP)",
        "SELECT * FROM wide",
    )
    expected = con.execute(sql).fetchall()
    assert len(expected) > 10
    assert_same_rows(jobs.drop_tick_replay(spark, folder).collect(), expected)

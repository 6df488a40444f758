"""Hand-checked feature rows for the decisions of the live job's reading and the
strict reading: window bounds, duplicates, parsing, lookback gaps and sums."""

from __future__ import annotations

import pytest

from sensorflow.config import DEFAULT, STRICT
from sensorflow.plans.snapshot import feature_snapshot

AS_OF = "2024-01-01 02:30:00"
TAGS = [(1, "P.flow.a", 1), (2, "P.temp", 5), (3, "P.level", 10), (4, "P.load", 240), (5, "P.idle", 5),
        (6, "P.other", 5), (7, "P.odd", 15), (8, "P.twice", 1), (8, "P.twice", 5)]
MONITORED = ["P.flow.a", "P.temp", "P.level", "P.load", "P.idle", "P.odd", "P.twice"]
# Made-up readings for the test: (tagno, timestamp1, value, confidence, arrival).
ROWS = [
    (1, "01/01/2024 02:29:00", "10", "100", "2024-01-01 02:30:00"),   # on the bound
    (1, "01/01/2024 02:28:59", "99", "100", "2024-01-01 02:29:00"),   # one second too old
    (1, "01/01/2024 02:31:00", "20", "100", "2024-01-01 02:30:00"),   # future-dated
    (2, "01/01/2024 02:27:00", "4", "100", "2024-01-01 02:28:00"),
    (2, "01/01/2024 02:27:00", "4", "100", "2024-01-01 02:29:00"),    # duplicate
    (2, "01/01/2024 02:27:00", "4", "0", "2024-01-01 02:29:00"),      # other confidence
    (2, "01/01/2024 02:28:00.500", "10", "100", "2024-01-01 02:29:00"),  # trailing text
    (2, "junk", "99", "100", "2024-01-01 02:29:00"),
    (3, "1/1/2024 2:25:00", "7", "100", "2024-01-01 02:26:00"),       # unpadded
    (3, "01/01/2024 02:26:00", "abc", "100", "2024-01-01 02:27:00"),  # not a number
    (4, "12/31/2023 22:10:00", "100", "100", "2023-12-31 22:11:00"),
    (4, "12/31/2023 23:30:00", "20", "100", "2023-12-31 23:31:00"),
    (4, "01/01/2024 00:30:00", "60", "100", "2024-01-01 00:31:00"),   # only row of its hour
    (4, "01/01/2024 01:30:00", "10", "100", "2024-01-01 01:31:00"),
    (4, "12/31/2023 21:58:00", "999", "100", "2023-12-31 21:59:00"),  # before the lookback
    (6, "01/01/2024 02:29:30", "1", "100", "2024-01-01 02:30:00"),
    (7, "01/01/2024 02:29:30", "1", "100", "2024-01-01 02:30:00"),
    (8, "01/01/2024 02:29:30", "2", "100", "2024-01-01 02:30:00"),
    (8, "01/01/2024 02:27:00", "4", "100", "2024-01-01 02:28:00"),
    (2, "01/01/2024 02:29:00", "99", "100", "2024-01-01 02:31:00"),   # arrives after as_of
]
NAMES = {no: name for no, name, _ in TAGS}


def _frames(spark, drop_row_13=False):
    from pyspark.sql import functions as F
    rows = [r for i, r in enumerate(ROWS, start=1) if not (drop_row_13 and i == 13)]
    data = [(str(no), NAMES[no], ts, v, c, arr + ".000") for no, ts, v, c, arr in rows]
    archive = spark.createDataFrame(
        data, "tagno string, tagname string, timestamp1 string, value string, confidence string, processed_timestamp string")
    t = F.to_timestamp("processed_timestamp")
    archive = archive.withColumns({"year": F.year(t), "month": F.month(t), "day": F.dayofmonth(t), "hour": F.hour(t)})
    windows = spark.createDataFrame([(name, w) for _, name, w in TAGS], "tagname string, windowsec int")
    return archive, windows, list(enumerate(MONITORED, start=1))


@pytest.mark.parametrize("cfg,drop13,expected", [
    (DEFAULT, False, [15.0, 6.0, 7.0, 47.5, None, None, 5.0, 6]),
    (STRICT, False, [10.0, 6.0, 7.0, 30.0, None, None, 5.0, 6]),
    (DEFAULT, True, [15.0, 6.0, 7.0, 10.0, None, None, 5.0, 6]),
    (STRICT, True, [10.0, 6.0, 7.0, 15.0, None, None, 5.0, 6]),
], ids=["default", "strict", "default-gap", "strict-gap"])
def test_golden_snapshot(spark, cfg, drop13, expected):
    archive, windows, monitored = _frames(spark, drop13)
    row = feature_snapshot(archive, windows, monitored, AS_OF, cfg).collect()
    assert len(row) == 1
    r = row[0]
    cols = ["P_flow_a", "P_temp", "P_level", "P_load", "P_idle", "P_odd", "P_twice", "alltagsinperiod"]
    assert [r[c] for c in cols] == [pytest.approx(x) if x is not None else None for x in expected]
    assert (r.ts_year, r.ts_month, r.ts_day, r.ts_hour, r.ts_minute) == (2024, 1, 1, 2, 30)


def test_no_mean_gives_no_row(spark):
    archive, windows, monitored = _frames(spark)
    assert feature_snapshot(archive, windows, monitored, "2030-01-01 00:00:00", DEFAULT).count() == 0


def test_columns_do_not_depend_on_present_tags(spark):
    archive, windows, monitored = _frames(spark)
    a = feature_snapshot(archive, windows, monitored, AS_OF, DEFAULT).schema
    b = feature_snapshot(archive.filter("tagno <> '1'"), windows, monitored, AS_OF, DEFAULT).schema
    assert a == b


def test_redelivery_and_order_do_not_change_the_row(spark):
    archive, windows, monitored = _frames(spark)
    base = feature_snapshot(archive, windows, monitored, AS_OF, DEFAULT).collect()
    again = archive.unionByName(archive.filter("tagno IN ('1', '2', '4')")).orderBy("value")
    assert feature_snapshot(again, windows, monitored, AS_OF, DEFAULT).collect() == base


def test_colliding_allow_list_is_refused(spark):
    from sensorflow.functions.names import NameCollisionError
    archive, windows, _ = _frames(spark)
    with pytest.raises(NameCollisionError):
        feature_snapshot(archive, windows, [(1, "P.temp"), (2, "p_TEMP")], AS_OF, DEFAULT)


def test_allow_list_colliding_with_catalog_is_refused(spark):
    from sensorflow.functions.names import NameCollisionError
    from sensorflow.operators.reports import refuse_colliding_allowlist
    # Made-up names for the test: the monitored 'P.flow' collides with the catalog's 'p_FLOW'.
    monitored = spark.createDataFrame([(1, "P.flow"), (2, "P.temp")], "position int, tagname string")
    catalog = spark.createDataFrame([(1, "P.flow"), (2, "p_FLOW"), (3, "P.temp")], "tagid bigint, tagname string")
    with pytest.raises(NameCollisionError):
        refuse_colliding_allowlist(monitored, catalog)
    refuse_colliding_allowlist(monitored.filter("position = 2"), catalog)

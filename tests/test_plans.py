"""Physical plans: the lookback scan is pruned, dimensions are broadcast and no
Python runs per row."""

from __future__ import annotations

from sensorflow.config import DEFAULT
from sensorflow.plans.snapshot import feature_snapshot
from sensorflow.session import run_dir
from sensorflow.sources.catalog import monitored_list
from sensorflow.sources.tables import PARTITION_COLUMNS, Tables
from tests.conftest import data_root


def _plan(df) -> str:
    return df._sc._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_snapshot_reads_only_lookback_partitions(spark):
    t = Tables(spark, f"{data_root()}/sf0.01")
    root = run_dir(spark, "partitioned")
    t.archive.write.partitionBy(*PARTITION_COLUMNS).parquet(root)
    archive = spark.read.parquet(root)
    df = feature_snapshot(archive, t.windows, monitored_list(t.monitored), "2026-03-08 19:45:00", DEFAULT)
    plan = _plan(df)
    assert "PartitionFilters: [" in plan and "(hour#" in plan.split("PartitionFilters: [")[1].split("\n")[0]
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan
    filters = plan.split("PartitionFilters: [")[1].split("\n")[0]
    # The lookback at 19:45 is hours 19, 18 and 17; hour 16 is missing, which hides older hours.
    for h in (19, 18, 17):
        assert f"= {h})" in filters
    for h in (16, 15):
        assert f"= {h})" not in filters


def test_snapshot_projects_only_needed_columns(spark):
    t = Tables(spark, f"{data_root()}/sf0.01")
    df = feature_snapshot(t.archive, t.windows, monitored_list(t.monitored), "2026-03-08 19:45:00", DEFAULT)
    plan = _plan(df)
    archive_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "timestamp1" in line]
    assert archive_scan and all("tagno" not in line for line in archive_scan)


def test_xml_parsing_stays_in_the_jvm(spark):
    from sensorflow.sources.xml_drops import flatten_readings
    plan = _plan(flatten_readings(Tables(spark, f"{data_root()}/sf0.01").xml_drops))
    assert "from_xml" in plan or "XmlToStructs" in plan
    for python in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"):
        assert python not in plan

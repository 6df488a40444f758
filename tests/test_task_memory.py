"""What a task holds doesn't grow with the file split that it reads."""

import re

import pytest

from sensorflow.operators import reports
from sensorflow.operators.dedupe import dealt_by_sample, dedupe_readings
from sensorflow.operators.series import stuck_value_runs

# Readings made up for the test.
READINGS = [("A", "3/2/2026 10:00:01", str(i % 3), "100", "2026-03-02 10:01:00") for i in range(20)]


def steps_before_first_shuffle(df) -> list[str]:
    """The steps of the plan's longest branch from its source up to its first shuffle."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    lines = [re.sub(r"^[\s:+*()\d-]*", "", line) for line in plan.splitlines()]
    last = max(i for i, line in enumerate(lines) if line.startswith("Exchange"))
    return lines[last + 1 :]


@pytest.mark.parametrize("report", [
    reports.clean_tag_series, lambda a: stuck_value_runs(reports.clean_tag_series(a)), reports.avg_by_tag, reports.hourly_tag_averages, dedupe_readings])
def test_samples_are_dealt_before_they_are_grouped(spark, report):
    archive = spark.createDataFrame(READINGS, "tagname string, timestamp1 string, value string, confidence string, processed_timestamp string")
    assert not [step for step in steps_before_first_shuffle(report(archive)) if "Aggregate" in step]
    assert report(archive).count() <= 3


@pytest.mark.parametrize("splits", [1, 20])
def test_more_input_is_dealt_to_more_tasks(spark, splits):
    rows = spark.range(0, 100, 1, splits).selectExpr("'A' as tagname", "cast(id as string) as timestamp1", "'1' as value", "'100' as confidence")
    dealt = dealt_by_sample(rows)
    assert dealt.rdd.getNumPartitions() >= 10 * splits
    assert dealt.count() == 100

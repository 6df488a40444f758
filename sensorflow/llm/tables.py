"""Intermediate results written to the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from sensorflow.session import run_dir


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as written to a new folder of this run and read back.

    Later steps start from the files: lost executors cost no recomputation, and long chains of
    steps don't pile up in one plan.
    """
    folder = run_dir(rows.sparkSession, name)
    rows.write.option("compression", "zstd").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


"""The feature table: one row per published snapshot.

Rows are always matched to the table by column name.  The live job's positional
insert could shift a value into another tag's column when a tag was missing; here
a frame whose columns differ from the table's is refused instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


class SchemaMismatchError(ValueError):
    """The rows' columns do not match the feature table's."""


def _existing_schema(spark: SparkSession, path: str):
    """The table's schema, or None when the folder holds no Parquet file yet."""
    try:
        return spark.read.parquet(path).schema
    except AnalysisException:
        return None


def _aligned(df: DataFrame, schema) -> DataFrame:
    have = {f.name: f.dataType for f in df.schema.fields}
    want = {f.name: f.dataType for f in schema.fields}
    if set(have) != set(want):
        missing = sorted(set(want) - set(have))
        extra = sorted(set(have) - set(want))
        raise SchemaMismatchError(f"columns differ from the table: missing {missing}, unexpected {extra}")
    wrong = [n for n in want if have[n] != want[n]]
    if wrong:
        raise SchemaMismatchError(f"column types differ from the table: {wrong}")
    return df.select(*[f.name for f in schema.fields])


def append_by_name(df: DataFrame, path: str) -> None:
    """Append rows to a Parquet feature table, creating it on first use."""
    schema = _existing_schema(df.sparkSession, path)
    out = df if schema is None else _aligned(df, schema)
    # One partition even when empty, so the table always holds its schema.
    out.repartition(1).write.mode("append").parquet(path)


def create_empty(spark: SparkSession, path: str, schema) -> None:
    """Create an empty Parquet table with the given schema (one file holding only
    the schema, so later appends are checked against it)."""
    spark.createDataFrame([], schema).repartition(1).write.mode("errorifexists").parquet(path)


def publish_once(df: DataFrame, table: str, key: str = "datetimeval") -> None:
    """Append to a catalog table, by column name, the rows whose ``key`` it doesn't hold yet.

    A batch that is repeated after a failure therefore leaves its rows once.  Only the
    keys between the rows' first and last are looked up.
    """
    spark = df.sparkSession
    spark.catalog.refreshTable(table)
    rows = _aligned(df, spark.table(table).schema).persist()
    try:
        span = rows.agg(F.min(key).alias("low"), F.max(key).alias("high")).first()
        if span.low is not None:
            known = spark.table(table).filter(F.col(key).between(span.low, span.high)).select(key)
            rows.join(known, key, "left_anti").select(*rows.columns).write.insertInto(table)
    finally:
        rows.unpersist()


def sql_insert(df: DataFrame, table: str, view: str = "feature_rows") -> None:
    """Append through a temporary view and an ``INSERT ... BY NAME`` statement."""
    spark = df.sparkSession
    _aligned(df, spark.table(table).schema)
    df.createOrReplaceTempView(view)
    spark.sql(f"INSERT INTO {table} BY NAME SELECT * FROM {view}")


def save_as_table(df: DataFrame, table: str, path: str | None = None) -> None:
    """Create the table as Parquet when absent, else append; append never replaces."""
    writer = df.write.format("parquet").mode("append")
    if path is not None:
        writer = writer.option("path", path)
    writer.saveAsTable(table)


def merge_by_key(df: DataFrame, path: str, key: str = "datetimeval") -> DataFrame:
    """Upsert rows into a Parquet table keyed by ``key``: new keys are inserted and
    existing keys have every column replaced; running it again changes nothing.

    Plain Parquet has no ``MERGE``, so the merged table is written as a new
    version folder (``<path>/v=<n>``) and read back; the previous version is
    kept until the next merge, so a failed run never leaves a half-written
    table.  Returns the current version.
    """
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    versions = []
    if fs.exists(jvm_path):
        for st in fs.listStatus(jvm_path):
            name = st.getPath().getName()
            if name.startswith("v=") and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
                versions.append(int(name[2:]))
    incoming = df.dropDuplicates([key])
    if versions:
        current = spark.read.schema(incoming.schema).parquet(f"{path}/v={max(versions)}")
        incoming = _aligned(incoming, current.schema)
        merged = current.join(incoming.select(key), key, "left_anti").unionByName(incoming)
    else:
        merged = incoming
    nxt = (max(versions) + 1) if versions else 0
    merged.repartition(F.col(key)).write.mode("errorifexists").parquet(f"{path}/v={nxt}")
    return spark.read.schema(merged.schema).parquet(f"{path}/v={nxt}")


def csv_export(df: DataFrame, path: str) -> None:
    """Write a stage as CSV with one header line (full double precision, blanks kept)."""
    blanks = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    df.write.mode("errorifexists").options(header=True, **blanks).csv(path)


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.option("header", True).schema(schema).csv(path)

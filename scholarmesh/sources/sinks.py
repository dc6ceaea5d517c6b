"""Writers for job outputs.

Nothing here deletes existing data.  Replacing a table writes a new version
folder (``<table>/version=<sortable id>``) and readers take the latest complete
one, so a replaced table stays readable while its successor is written and an
interrupted write is never visible.  Exports that can be resumed write each
run under its own folder and record finished researchers in a manifest after
their data is written.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def _list_versions(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        success = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
        if name.startswith("version=") and fs.exists(success):
            out.append(name)
    return sorted(out)


def overwrite_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` (as a new version) and return it read back."""
    target = f"{path.rstrip('/')}/version={new_run_id()}"
    writer = df.write
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return df.sparkSession.read.parquet(target)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete version of a table written by :func:`overwrite_table`."""
    versions = _list_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no complete version of {path}")
    return spark.read.parquet(f"{path.rstrip('/')}/{versions[-1]}")


def append_rows(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def read_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if it was never written."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def csv_export(df: DataFrame, path: str) -> bool:
    """Write CSV with a header row into the new folder ``path``; write nothing when
    there are no rows.  Returns whether a file set was written."""
    if df.isEmpty():
        return False
    df.write.option("header", True).csv(path)
    return True


def new_run_id() -> str:
    """Unique id that sorts by creation time."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"

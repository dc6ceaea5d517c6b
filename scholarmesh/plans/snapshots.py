"""Merging a newer catalog snapshot into the stored works table.

The stored table is hash-bucketed by ``work_id``.  A merge rewrites only the
buckets that the update touches (dynamic partition overwrite), so unaffected
works keep their files.  Per work the version with the latest ``updated_date``
wins, an update wins a tie, and identical repeats collapse, so applying the
same update twice changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scholarmesh.session import materialize

WORKS_COLUMNS = ["work_id", "doi", "title", "publication_year", "type", "cited_by_count", "updated_date"]


def bucket_of(work_id, buckets: int):
    return F.pmod(F.col(work_id) if isinstance(work_id, str) else work_id, F.lit(buckets)).cast("int")


def write_bucketed_works(works: DataFrame, path: str, buckets: int = 64) -> None:
    """Store a works table bucketed by work_id (one folder per bucket)."""
    (works.select(*WORKS_COLUMNS).withColumn("bucket", bucket_of("work_id", buckets))
     .write.partitionBy("bucket").parquet(path))


def latest_versions(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """One row per work_id: greatest updated_date, the update winning ties."""
    both = (stored.select(*WORKS_COLUMNS).withColumn("_src", F.lit(0))
            .unionByName(updates.select(*WORKS_COLUMNS).withColumn("_src", F.lit(1))).dropDuplicates())
    w = Window.partitionBy("work_id").orderBy(F.desc_nulls_last("updated_date"), F.desc("_src"),
                                              F.asc_nulls_last("title"), F.asc_nulls_last("cited_by_count"))
    return both.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "_src")


def merge_works_snapshot(spark: SparkSession, path: str, updates: DataFrame, buckets: int = 64) -> DataFrame:
    """Merge ``updates`` into the bucketed works table at ``path`` in place and return the table."""
    stored = spark.read.parquet(path)
    upd = updates.select(*WORKS_COLUMNS).withColumn("bucket", bucket_of("work_id", buckets))
    touched = upd.select("bucket").distinct()
    affected = stored.join(touched, "bucket", "left_semi").drop("bucket")
    merged = materialize(latest_versions(affected, upd.drop("bucket")).withColumn(
        "bucket", bucket_of("work_id", buckets)))
    previous = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        # Dynamic partition overwrite replaces exactly the buckets the update touches.
        merged.write.mode("overwrite").partitionBy("bucket").parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
    return spark.read.parquet(path).select(*WORKS_COLUMNS)

"""Tables stored by a join key, so that later joins on it don't shuffle them again.

Rows lie in buckets by the key's hash.  A key with very many rows would fill one bucket, and
with it one task of every join; such keys are few and are stored apart, in files of even size."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUSY_ROWS = 1_000_000  # rows of a key that is stored apart


@dataclass
class StoredByKey:
    """A table stored by ``key``: ``bucketed`` rows, and those of ``busy`` keys."""

    key: str
    bucketed: DataFrame
    busy: DataFrame

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join of ``rows`` on the key. Only ``rows`` are shuffled to meet the buckets; busy
        keys meet in a join of their own, which Spark can split."""
        return rows.join(self.bucketed, self.key).unionByName(rows.join(self.busy, self.key))


def store_by_key(df: DataFrame, key: str, path: str, buckets: int, busy_rows: int = BUSY_ROWS) -> StoredByKey:
    """Store ``df`` below the new folder ``path``; rows without a key, which join nothing, are left out.

    ``buckets`` should give each some hundred megabytes. The catalog of the session knows the table
    under a name of its own."""
    df = df.where(F.col(key).isNotNull())
    many = df.groupBy(key).count().where(F.col("count") > busy_rows).select(key)
    df.join(many, key, "left_semi").write.parquet(f"{path}/busy")
    name = f"stored_by_{key}_{uuid.uuid4().hex[:12]}"
    (df.join(many, key, "left_anti").repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key)
     .option("path", f"{path}/bucketed").saveAsTable(name))
    spark = df.sparkSession
    return StoredByKey(key, spark.table(name), spark.read.schema(df.schema).parquet(f"{path}/busy"))

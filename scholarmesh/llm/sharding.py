"""Two-pass external shuffle of a stored table into equal shards.

The first pass scatters records over memory-sized buckets by a seeded hash; the
second puts each bucket into a random order (Fisher-Yates) and writes it.  The
buckets in turn form one random order of all records, which is cut into shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.session import work_dir


def shuffle_into_shards(docs: DataFrame, shards: int = 16, seed: int = 0, bucket_bytes: int = 32 << 20,
                        text: str = "text") -> DataFrame:
    """Write all records of ``docs`` in random order into ``shards`` folders and
    return them as stored: ``record`` (all columns of ``docs``), ``slot`` (gapless
    from 0 in each shard) and ``shard``.  Record counts differ by one at most.

    ``docs`` must read stored files: a record is known by its file and row, so
    equal rows, ids or texts scatter like any others, null values do no harm, and
    a repeated task deals out the same rows.  A bucket holds about
    ``bucket_bytes`` of text; one longer text makes its bucket larger.  An empty
    table gives no rows."""
    spark = docs.sparkSession
    place = F.xxhash64(F.lit(seed), "_metadata.file_path", "_metadata.row_index")
    total, count = docs.agg(F.coalesce(F.sum(F.coalesce(F.octet_length(text), F.lit(0)) + 64), F.lit(0)),
                            F.count(F.lit(1))).first()
    buckets = total // bucket_bytes + 1
    scattered = docs.select(F.struct(*docs.columns).alias("record"), place.alias("place"),
                            F.pmod(place, F.lit(buckets)).cast("int").alias("bucket"))
    # A row for each bucket, 12 bytes for each ``bucket_bytes`` of text: small enough to broadcast at any size.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (docs.select(F.pmod(place, F.lit(buckets)).cast("int").alias("bucket")).groupBy("bucket").count()
               .select("bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset")))
    # Sorting first makes the random order depend on the seed and not on which task's rows came first.
    dealt = (scattered.repartitionById(buckets, "bucket").groupBy("bucket")
             .agg(F.shuffle(F.sort_array(F.collect_list(F.struct("place", "record"))), F.lit(seed)).alias("rows")))
    position = F.col("offset") + F.col("i")
    shard = F.floor((shards * (position + 1) - 1) / F.lit(max(count, 1))).cast("int")
    first = F.floor(F.col("shard") * F.lit(count) / F.lit(shards))
    out = (dealt.join(F.broadcast(offsets), "bucket").select("offset", F.posexplode("rows").alias("i", "row"))
           .select("row.record", position.alias("position"), shard.alias("shard"))
           .select("record", (F.col("position") - first).cast("long").alias("slot"), "shard"))
    path = work_dir(spark, "shards")
    out.write.partitionBy("shard").parquet(path)
    return spark.read.schema(out.schema).parquet(path)

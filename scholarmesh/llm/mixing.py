"""Mixing sources to target weights without sorting documents.

A source's target is a multiple of its size: every document is taken the whole
part of it times, and the fraction picks documents whose hash lies under a
threshold.  The threshold comes from histograms of words by hash bucket: the
bucket that the budget ends in is refined, the others are settled.  As hashes
are fixed, a larger budget keeps what a smaller one took."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.session import materialize

WEIGHTS = (5, 2, 1)
BUCKET_BITS = (12, 12, 12)  # 36 bits single out one document among tens of billions
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = 1.5,
                   most: float = 2.0) -> DataFrame:
    """Target words of each source from (``source``, ``source_size``), one row each.

    Sources in code point order, null last, weigh ``weights`` in turn.  Together
    they get ``share`` of all words.  No target exceeds ``most`` times its source;
    what is left over goes to the others by weight.

    With sources in the order in which they fill up (cap / weight), those before
    the first that does not are at their cap, and the rest share by weight."""
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    since = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1))
    rate = (F.sum("source_size").over(whole) * share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) \
        / F.sum("weight").over(since)
    level = F.max(F.when(F.col("rate") * F.col("weight") <= F.col("cap"), F.col("rate"))).over(whole)
    return (sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * F.lit(most))
            .withColumn("rate", rate).withColumn("level", level)
            .select("source", "source_size",
                    F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))).alias("target")))


def _thresholds(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: ``whole`` copies of each document, and the hash ``threshold``
    under which one more is taken."""
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = (targets.withColumn("whole", whole.cast("int"))
             .withColumn("need", F.col("target") - F.col("whole") * F.col("source_size"))
             .withColumn("threshold", F.lit(0).cast("long")))
    shift = sum(BUCKET_BITS)
    for bits in BUCKET_BITS:
        width, shift = shift, shift - bits
        edge = state.select(F.col("source").alias("s"), "threshold")
        inside = keyed.join(edge, F.col("source").eqNullSafe(F.col("s"))).where(
            F.shiftright("hash", width) == F.shiftright("threshold", width))
        counts = inside.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        running = Window.partitionBy("source").orderBy("bucket")  # at most 2^bits rows a source
        steps = (counts.withColumn("upto", F.sum("words").over(running))
                 .select(F.col("source").alias("s"), "bucket", "words", "upto"))
        # The buckets below the first that exceeds the budget are taken; that one is refined.
        over = state.join(steps, F.col("source").eqNullSafe(F.col("s")) & (F.col("upto") > F.col("need")), "left")
        state = (over.groupBy("source", "source_size", "target", "whole", "need", "threshold")
                 .agg(F.min(F.struct("bucket", "words", "upto")).alias("edge"))
                 .withColumn("need", F.col("need") - F.coalesce(F.col("edge.upto") - F.col("edge.words"), F.lit(0)))
                 .withColumn("bucket", F.col("edge.bucket") + (  # what is left is taken if that comes nearer
                     (F.col("need") * 2 > F.col("edge.words")).cast("int") if shift == 0 else F.lit(0)))
                 .withColumn("threshold", F.coalesce(F.shiftleft("bucket", shift), "threshold"))
                 .drop("edge", "bucket"))
        state = materialize(state, "mix-threshold")
    return state


def mix_sources(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source",
                weights: tuple[int, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document.

    Returns one row per row of ``docs``: ``document`` (all its columns), ``size``
    (words), ``source_size``, ``target`` and ``copies``.  A null or empty text has
    size 0.  A null source is a source of its own.  Rows that share id and text
    share a hash and so a decision.  An empty table gives no rows."""
    rows = docs.select(F.struct("*").alias("document"), F.col(source).alias("source"), word_count(text).alias("size"),
                       F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - sum(BUCKET_BITS)).alias("hash"))
    keyed = materialize(rows.select("source", "size", "hash"), "mix-sizes")
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    limits = _thresholds(keyed, source_targets(sizes, weights, share, most))
    copies = F.col("whole") + (F.col("hash") < F.col("threshold")).cast("int")
    return (rows.join(limits.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")))
            .select("document", "size", "source_size", "target", copies.alias("copies")))

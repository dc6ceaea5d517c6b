"""Researchers' numbers of works and citations, kept current from one catalog snapshot to the next.

The stored table holds what each researcher has and what each work counted for.  A newer
snapshot is compared with the latter: a new work adds, a withdrawn one subtracts and a
changed one adds the difference, for its researchers only.  Both parts are written as one
version, so a stopped run changes nothing and a repeated one finds no differences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.operators.joins import probably_wanted
from scholarmesh.session import materialize
from scholarmesh.sources.sinks import overwrite_table, read_current, table_exists

STORE_SCHEMA = "kind string, id bigint, profiles bigint, old_works bigint, old_citations bigint, works bigint, citations bigint"


def _sums(pairs: DataFrame, authorships: DataFrame, values: DataFrame) -> DataFrame:
    """Per researcher: ``values`` (``work_id``, ``works``, ``citations``) summed over their distinct works."""
    theirs = pairs.join(authorships, "author_id").select("researcher_id", "work_id").distinct()
    return (theirs.join(values, "work_id").groupBy("researcher_id")
            .agg(F.sum("works").alias("more_works"), F.sum("citations").alias("more_citations")))


def refresh_totals(matches: DataFrame, authorships: DataFrame, works: DataFrame, path: str) -> DataFrame:
    """Bring the totals stored at ``path`` up to the snapshot ``works``, and return them.

    One row per researcher with a profile in ``matches``: ``old_works`` and ``old_citations`` as
    stored before (0 for a new researcher), ``works`` and ``citations`` now.  A work shared by
    several profiles counts once; null citations are 0.  Researchers who are new or whose profiles
    changed are counted in full; the first run counts everyone.  ``authorships`` must still list
    withdrawn works, and those of a work that stays are taken as unchanged."""
    spark = works.sparkSession
    stored = read_current(spark, path) if table_exists(spark, path) else spark.createDataFrame([], STORE_SCHEMA)
    counted = (works.where("work_id is not null").groupBy("work_id")
               .agg(F.coalesce(F.max("cited_by_count"), F.lit(0)).cast("bigint").alias("citations")).withColumn("works", F.lit(1)))
    before = stored.where("kind = 'work'").select(F.col("id").alias("work_id"), F.col("citations").alias("before"))
    changes = materialize(counted.join(before, "work_id", "full").where(~F.col("citations").eqNullSafe(F.col("before"))).select(
        "work_id", (F.coalesce("works", F.lit(0)) - F.col("before").isNotNull().cast("int")).alias("works"),
        (F.coalesce("citations", F.lit(0)) - F.coalesce("before", F.lit(0))).alias("citations")), "work-changes")

    pairs = matches.where("researcher_id is not null and author_id is not null").select("researcher_id", "author_id").distinct()
    known = stored.where("kind = 'researcher'").select(
        F.col("id").alias("researcher_id"), F.col("profiles").alias("old_profiles"), F.col("works").alias("old_works"), F.col("citations").alias("old_citations"))
    people = (pairs.groupBy("researcher_id").agg(F.bit_xor(F.xxhash64("author_id")).alias("profiles")).join(known, "researcher_id", "left")
              .withColumn("same", F.col("profiles").eqNullSafe(F.col("old_profiles"))))
    people = materialize(people, "researcher-profiles")
    same = pairs.join(people.where("same"), "researcher_id", "left_semi")
    others = materialize(pairs.join(people.where("not same"), "researcher_id", "left_semi"), "researchers-to-count")
    links = authorships.select("author_id", "work_id")
    more = _sums(same, probably_wanted(links, changes, "work_id"), changes).unionByName(
        _sums(others, probably_wanted(links, others, "author_id"), counted))

    def now(name: str):
        kept = F.when(F.col("same"), F.col(f"old_{name}")).otherwise(0)
        return (kept + F.coalesce(f"more_{name}", F.lit(0))).alias(name)

    totals = people.join(more, "researcher_id", "left").select(
        F.lit("researcher").alias("kind"), F.col("researcher_id").alias("id"), "profiles",
        *[F.coalesce(name, F.lit(0)).cast("bigint").alias(name) for name in ("old_works", "old_citations")], now("works"), now("citations"))
    held = counted.select(F.lit("work").alias("kind"), F.col("work_id").alias("id"), "citations")
    written = overwrite_table(totals.unionByName(held, allowMissingColumns=True), path)
    return written.where("kind = 'researcher'").select(F.col("id").alias("researcher_id"), "old_works", "old_citations", "works", "citations")

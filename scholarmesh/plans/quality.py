"""Validation jobs for the catalog snapshot: rows that would corrupt joins or counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.plans.discovery import profile_author_id
from scholarmesh.sources.tables import Tables


def duplicate_doi_works(t: Tables) -> DataFrame:
    """Trimmed DOIs carried by two or more works, with their work IDs."""
    return (t.works.where(F.col("doi").isNotNull()).select(F.trim("doi").alias("doi"), "work_id")
            .groupBy("doi").agg(F.count(F.lit(1)).alias("n_works"), F.sort_array(F.collect_list("work_id")).alias("work_ids"))
            .where(F.col("n_works") >= 2))


def catalog_doi_rejects(t: Tables) -> DataFrame:
    """Works whose DOI cannot serve as a join key, with the first matching reason."""
    w = t.works.select("work_id", "doi", F.trim("doi").alias("_t"))
    # Only shared DOIs are joined; works without a DOI stay out of the shuffle.
    shared = w.where("_t != ''").groupBy("_t").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    known = F.coalesce(F.col("_t") != "", F.lit(False))
    w = w.where(known).join(shared, "_t", "left").unionByName(w.where(~known), allowMissingColumns=True)
    reason = (F.when(F.col("doi").isNull() | (F.trim("doi") == ""), "no_doi")
              .when(~F.col("_t").rlike(r"^10\..*/"), "bad_doi")
              .when(F.col("doi") != F.lower("doi"), "not_lower")
              .when(F.col("_n") > 1, "shared"))
    return w.select("work_id", "doi", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_authorships(t: Tables) -> DataFrame:
    """Problems of the work-author relation, one row per problem found."""
    a = t.authorships.select("work_id", "author_id", "author_position", "author_seq")
    one = F.lit(1).cast("bigint")
    unknown_work = a.join(t.works.select("work_id"), "work_id", "left_anti").select(
        F.lit("unknown_work").alias("problem"), "work_id", "author_id", one.alias("n"))
    null_author = a.where(F.col("author_id").isNull()).select(
        F.lit("null_author").alias("problem"), "work_id", "author_id", one.alias("n"))
    unknown_author = (a.where(F.col("author_id").isNotNull()).join(t.authors.select("author_id"), "author_id", "left_anti")
                      .select(F.lit("unknown_author").alias("problem"), "work_id", "author_id", one.alias("n")))
    repeated = (a.groupBy("work_id", "author_id", "author_position", "author_seq").agg(F.count(F.lit(1)).alias("n"))
                .where(F.col("n") > 1).select(F.lit("repeated_row").alias("problem"), "work_id", "author_id", "n"))
    null_seq = a.where(F.col("author_seq").isNull()).select(
        F.lit("null_seq").alias("problem"), "work_id", "author_id", one.alias("n"))
    return unknown_work.unionByName(null_author).unionByName(unknown_author).unionByName(repeated).unionByName(null_seq)


def profile_counter_drift(t: Tables) -> DataFrame:
    """Stored profile counters against the counts the authorships and works give."""
    p = t.author_profiles.select(profile_author_id(F.col("id")).alias("author_id"),
                                 F.col("works_count").alias("stored_works"),
                                 F.col("cited_by_count").alias("stored_citations"))
    aw = (t.authorships.select("author_id", "work_id").where(F.col("author_id").isNotNull() & F.col("work_id").isNotNull())
          .join(p.select("author_id"), "author_id", "left_semi").distinct())
    actual = (aw.join(t.works.select("work_id", "cited_by_count"), "work_id", "left").groupBy("author_id")
              .agg(F.count(F.lit(1)).alias("actual_works"),
                   F.sum(F.coalesce("cited_by_count", F.lit(0))).alias("actual_citations")))
    out = p.join(actual, "author_id", "left")
    return out.select("author_id", "stored_works",
                      F.coalesce("actual_works", F.lit(0)).cast("bigint").alias("actual_works"),
                      (F.col("stored_works") - F.coalesce("actual_works", F.lit(0))).cast("bigint").alias("works_gap"),
                      "stored_citations",
                      F.coalesce("actual_citations", F.lit(0)).cast("bigint").alias("actual_citations"))

"""Two-step co-author reach against a brute-force per-seed walk."""

import os

import pytest
from pyspark.sql import functions as F

from scholarmesh.plans.analytics import coauthor_reach
from scholarmesh.plans.linking import link_by_doi
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables


def walk(t, links):
    """Per-seed two-step walk: every author on every work of every neighbour."""
    seeds = links.where(F.col("author_id").isNotNull()).select("researcher_id", F.col("author_id").alias("seed"))
    auth = t.authorships.select("work_id", "author_id").where(
        F.col("author_id").isNotNull() & F.col("work_id").isNotNull()).distinct()
    w1 = seeds.join(auth.withColumnRenamed("author_id", "seed"), "seed").select("researcher_id", "seed", "work_id").distinct()
    n1 = (w1.join(auth, "work_id").where(F.col("author_id") != F.col("seed"))
          .select("researcher_id", "seed", "author_id").distinct())
    w2 = (n1.join(auth, "author_id").select("researcher_id", "seed", "work_id")
          .unionByName(w1).distinct())
    n2 = (w2.join(auth, "work_id").where(F.col("author_id") != F.col("seed"))
          .select("researcher_id", "seed", "author_id").distinct())
    r1 = n1.groupBy("researcher_id").agg(F.count(F.lit(1)).alias("reach_1"))
    r2 = n2.groupBy("researcher_id").agg(F.count(F.lit(1)).alias("reach_2"))
    return (seeds.join(r1, "researcher_id", "left").join(r2, "researcher_id", "left")
            .select("researcher_id", F.col("seed").alias("author_id"),
                    F.coalesce("reach_1", F.lit(0)).cast("bigint").alias("reach_1"),
                    F.coalesce("reach_2", F.lit(0)).cast("bigint").alias("reach_2")))



@pytest.mark.parametrize("folder,hub", [("sf0.001", 1000), ("sf0.001", 5), ("odd", 20)])
def test_reach_equals_walk(spark, data_dir, folder, hub):
    t = Tables(spark, os.path.join(data_dir, folder))
    links = materialize(link_by_doi(t))
    got = sorted(tuple(r) for r in coauthor_reach(t, links, hub).collect())
    assert got == sorted(tuple(r) for r in walk(t, links).collect())

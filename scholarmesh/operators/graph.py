"""Graph steps over the work-author relation and profile links.

A group key (researcher, ORCID, index reference) of any size contributes one
edge per member, to the group's smallest member, instead of all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.session import materialize


def edge_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges (``a``, ``b``).

    Returns (``node``, ``component``) for every node with an edge to another one;
    ``component`` is the smallest node that paths of any length lead to.  Loops,
    repeated edges and edges with a null end are ignored.

    Two steps alternate until the edges stay the same: every node's larger
    neighbours, then its smaller ones, are tied to the smallest node next to it
    (large-star and small-star).  The number of rounds grows with the logarithm
    of the longest path.  Each round's tables are written to the shared checkpoint
    folder, which cuts the lineage and lets AQE split the joins of busy nodes."""
    low, high = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    edges, state = _stored(edges.where("a != b").select(low, high).distinct())
    while True:
        both = edges.union(edges.select("b", "a"))
        least = materialize(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), "least")
        larger = both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b")
        edges = materialize(larger.distinct(), "edges")
        least = materialize(edges.groupBy("b").agg(F.min("a").alias("m")), "least")
        smaller = edges.join(least, "b").select(F.col("m").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        before = state
        edges, state = _stored(smaller.where("a != b").distinct())
        if state == before:
            roots = edges.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(roots)


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """The edges as a written table, with their number and an order-free hash.

    Both are read from the table: an Observation would stay in the session, where Spark ML models can't be sent to tasks any more."""
    stored = materialize(edges, "edges")
    return stored, stored.agg(F.count("*").alias("edges"), F.bit_xor(F.xxhash64("a", "b")).alias("hash")).first().asDict()


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Components of the graph joining nodes that share a group key.

    ``memberships`` has one row per (node, group) with a BIGINT node.  Returns
    (node, component) where component is the smallest node of its component,
    for every node with at least one membership."""
    members = materialize(memberships.select(F.col(node).alias("n"), F.col(group).cast("string").alias("g"))
                          .where(F.col("n").isNotNull() & F.col("g").isNotNull()).distinct(), "memberships")
    hubs = members.groupBy("g").agg(F.min("n").alias("hub"))
    tied = edge_components(members.join(hubs, "g").select(F.col("hub").alias("a"), F.col("n").alias("b")))
    alone = members.select("n").distinct().join(tied, F.col("n") == F.col("node"), "left")
    return alone.select(F.col("n").alias(node), F.coalesce("component", "n").alias("component"))


def coauthor_hll(authorships: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct co-authors per author: the union of the HLL sketches of
    the author's works, minus the author.  Sketches are built per work with
    partial aggregation, so a work with a huge author list is summarised before
    any shuffle."""
    pairs = authorships.select("work_id", "author_id").where(
        F.col("author_id").isNotNull() & F.col("work_id").isNotNull()).distinct()
    sketches = materialize(pairs.groupBy("work_id").agg(F.hll_sketch_agg("author_id", lg_k).alias("s")), "sketches")
    per_author = pairs.join(sketches, "work_id").groupBy("author_id").agg(F.hll_union_agg("s").alias("u"))
    est = F.hll_sketch_estimate("u").cast("double") - F.lit(1.0)
    return per_author.select("author_id", F.greatest(est, F.lit(0.0)).alias("approx_coauthors"))

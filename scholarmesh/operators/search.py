"""Token-containment search: a name is a hit for a query when its token set
contains every query token.

Many queries and many names have the same tokens, so token sets are compared, each
once.  Blocking uses each query's *two rarest* tokens: the query meets only the sets
that hold both, and the full containment test runs on those.  No hit is lost (every
hit contains both) and common surnames never fan a query out over every name.

:func:`containment_hits` gives all hits, whose number grows with queries times
namesakes.  :func:`first_hits` gives the best few of each query without listing the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _token_set_hits(queries: DataFrame, names: DataFrame) -> DataFrame:
    """All pairs of token sets (``q_set``, ``n_set``, ``extra_tokens``) of which the second contains the first.

    Both tables hold distinct, sorted sets; empty ones match nothing."""
    frequency = names.select(F.explode("n_set").alias("token")).groupBy("token").agg(F.count(F.lit(1)).alias("n"))
    rarest = (queries.where(F.size("q_set") > 0).select("q_set", F.explode("q_set").alias("token")).join(frequency, "token", "left").groupBy("q_set")
              .agg(F.slice(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token"))), 1, 2)["token"].alias("two")))
    asked = rarest.select("q_set", F.array_min("two").alias("one"), F.array_max("two").alias("other"))
    # A query of one token has it twice.
    held = (names.select("n_set", F.explode("n_set").alias("one")).select("*", F.explode("n_set").alias("other"))
            .where("one <= other"))
    return (asked.join(held, ["one", "other"]).where(F.size(F.array_except("q_set", "n_set")) == 0)
            .select("q_set", "n_set", (F.size("n_set") - F.size("q_set")).alias("extra_tokens")))


def containment_hits(queries: DataFrame, query_keys: list[str], q_tokens: str,
                     names: DataFrame, n_tokens: str) -> DataFrame:
    """All (query, name) pairs where ``names[n_tokens]`` contains every token of
    ``queries[q_tokens]``.  Queries with no tokens have no hits.

    ``queries`` must be distinct on ``query_keys``.  Returns the query columns,
    the name columns and ``extra_tokens``: the number of name tokens outside the
    query.  Token arrays must already be distinct.
    """
    q, n = queries.withColumn("q_set", F.array_sort(q_tokens)), names.withColumn("n_set", F.array_sort(n_tokens))
    sets = _token_set_hits(q.select("q_set").distinct(), n.select("n_set").distinct())
    return q.join(sets, "q_set").join(n, "n_set").drop("q_set", "n_set")


def first_hits(queries: DataFrame, query_key: str, q_tokens: str, names: DataFrame, name_key: str, n_tokens: str,
               largest: list[str], k: int, rank_col: str = "search_rank") -> DataFrame:
    """The first ``k`` hits of each ``query_key`` over all its queries: fewest extra tokens, then the highest of
    ``largest`` (nulls last), then the lowest ``name_key``.

    A ``name_key`` with several names counts once, with its fewest extra tokens.  Only the first ``k`` names of a
    token set can be among the first ``k`` of a query, so the others are dropped before the search: the work grows
    with the different names and not with the namesakes.  Returns ``query_key``, ``name_key``, ``largest``,
    ``extra_tokens`` and ``rank_col``."""
    order = [*[F.desc_nulls_last(c) for c in largest], F.asc(name_key)]
    highest = [F.max(c).alias(c) for c in largest]
    fewest = F.min("extra_tokens").alias("extra_tokens")
    named = names.select(F.array_sort(n_tokens).alias("n_set"), name_key, *largest)
    named = top_k(named.groupBy("n_set", name_key).agg(F.count(F.lit(1)).alias("_names"), *highest), ["n_set"], order, k, "_rank").drop("_names", "_rank")
    asked = queries.select(query_key, F.array_sort(q_tokens).alias("q_set")).distinct()
    sets = _token_set_hits(asked.select("q_set").distinct(), names.select(F.array_sort(n_tokens).alias("n_set")).distinct())
    found = sets.join(named, "n_set").groupBy("q_set", name_key).agg(fewest, *highest)
    found = top_k(found, ["q_set"], [F.asc("extra_tokens"), *order], k, "_rank").drop("_rank")
    found = asked.join(found, "q_set").groupBy(query_key, name_key).agg(fewest, *highest)
    return top_k(found, [query_key], [F.asc("extra_tokens"), *order], k, rank_col)


def top_k(df: DataFrame, partition_by: list[str], order_by: list, k: int | None, rank_col: str = "search_rank") -> DataFrame:
    """Keep the first ``k`` rows (all without ``k``) per group by ``order_by`` and number them from 1.

    Planned as a window with a group limit, which Spark also applies before the
    shuffle, so even a group holding a third of all rows sends at most ``k`` rows
    per map task."""
    from pyspark.sql import Window
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked if k is None else ranked.where(F.col(rank_col) <= k)

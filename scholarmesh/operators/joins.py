"""Join operators written for skewed catalog keys.

The work-author relation is heavily skewed: one consortium work can hold a
large share of all authorships.  Left outer joins let AQE split only their
left side, so expansions to authorships are written as an inner join (either
side splittable) plus an anti-join against a pre-aggregated key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restrict_to_keys(big: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Semi-join: rows of ``big`` whose key occurs in ``keys`` (null keys never match)."""
    cols = [on] if isinstance(on, str) else list(on)
    not_null = F.lit(True)
    for c in cols:
        not_null = not_null & F.col(c).isNotNull()
    # Not made distinct: AQE splits a busy key only when both sides come straight from a shuffle.
    wanted = keys.select(*cols).where(not_null)
    return big.join(wanted, cols, "left_semi")


def probably_wanted(big: DataFrame, keys: DataFrame, on: str, bits: int = 1 << 23) -> DataFrame:
    """Rows of ``big`` whose key is probably in ``keys``: all that are, and few others.

    A filter on the scan, for use before a join that would shuffle all of ``big``.  Each
    key sets one of ``bits`` bits, a megabyte by default whatever the tables' size.  With
    n keys about ``n / bits`` of the other rows pass; far more keys than bits let
    everything pass, which costs time but never a row.  ``keys`` is computed for the
    filter and again where it is joined."""
    place = F.pmod(F.xxhash64(on), F.lit(bits))
    blank = keys.sparkSession.range(bits // 64).select(F.col("id").alias("part"), F.lit(0).cast("long").alias("set"))
    held = keys.select(F.floor(place / 64).alias("part"), F.expr(f"shiftleft(1L, cast(pmod(xxhash64({on}), 64) as int))").alias("set"))
    parts = held.union(blank).groupBy("part").agg(F.bit_or("set").alias("set"))
    # One row: the parts in order.
    row = parts.agg(F.sort_array(F.collect_list(F.struct("part", "set"))).alias("parts")).select(F.expr("parts.set"))
    return big.where(F.getbit(F.get(row.scalar(), F.floor(place / 64).cast("int")), F.pmod(F.xxhash64(on), F.lit(64)).cast("int")) == 1)


def expand_to_authorships(rows: DataFrame, authorships: DataFrame, work_col: str = "work_id") -> DataFrame:
    """Left join of ``rows`` to ``authorships`` on ``work_col``.

    Each row becomes one row per authorship of its work; a row whose work is
    null, unknown or has no authorships stays once with null authorship
    fields.  Only authorships of probably wanted works are shuffled.  One direct
    inner join, whose busy works AQE can split, and an anti-join against the
    works that have authorships, which are aggregated before they are shuffled:
    a work with millions of authors never lands in one task.
    """
    authorships = probably_wanted(authorships, rows, work_col)
    with_authors = authorships.select(work_col).distinct()
    matched = rows.join(authorships, work_col, "inner")
    unmatched = rows.join(with_authors, work_col, "left_anti")
    return matched.unionByName(unmatched, allowMissingColumns=True)


def backfill(base: DataFrame, updates: DataFrame, key: str | list[str], cols: list[str]) -> DataFrame:
    """Fill only the null cells of ``cols`` in ``base`` from ``updates`` (one row per key).

    A non-null value in ``base`` always wins, even over a better update."""
    keys = [key] if isinstance(key, str) else list(key)
    upd = updates.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in cols])
    joined = base.join(upd, keys, "left")
    out = joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_new_{c}")) for c in cols})
    return out.select(*base.columns)

"""Name-compatibility rule used by the institution and topic tiers.

A profile token list ``p`` passes against a roster token list ``r`` when ``p``
is not empty, has no more tokens than ``r``, every one-letter token ``p[i]``
equals the first letter of ``r[i]``, and every longer token occurs somewhere
in ``r``.  The rule is applied to the lists as written and to both lists sorted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def names_compatible(p: Column, r: Column) -> Column:
    """Boolean Column: does profile token list ``p`` pass against roster list ``r``? Never null."""
    per_token = F.transform(
        p, lambda x, i: F.when(F.length(x) == 1, x == F.substring(F.get(r, i), 1, 1))
        .otherwise(F.array_contains(r, x)))
    ok = (F.size(p) > 0) & (F.size(p) <= F.size(r)) & F.forall(per_token, lambda b: F.coalesce(b, F.lit(False)))
    return F.coalesce(ok, F.lit(False))

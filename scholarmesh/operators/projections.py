"""Generic projections used at the edges of jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: dict[str, str], keep_others: bool = False) -> DataFrame:
    """Select and rename columns by ``{source_name: target_name}``; names with
    spaces, accents or colons are quoted.  Other columns are dropped unless
    ``keep_others`` is set."""
    picked = [F.col(f"`{src}`").alias(dst) for src, dst in mapping.items()]
    rest = [F.col(f"`{c}`") for c in df.columns if keep_others and c not in mapping]
    return df.select(*picked, *rest)

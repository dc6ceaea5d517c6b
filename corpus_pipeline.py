"""From raw documents to token files: quality, near duplicates, benchmark leaks, source mix, tokens.

Each stage works on what the one before it kept, read again from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarmesh.llm import jobs
from scholarmesh.session import materialize
from scholarmesh.sources.tables import table_scan

STAGES = [
    ("quality", jobs.keep_good),
    ("near duplicates", jobs.keep_one_of_each),
    ("benchmark leaks", jobs.drop_leaks),
    ("source mix", jobs.mix),
    ("token files", jobs.write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table below ``sf_dir``; returns the last one's result."""
    docs = table_scan(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

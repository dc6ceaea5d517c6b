"""Snapshot tables of the catalog, the index and the roster, read lazily from Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from scholarmesh.session import ship_package

TABLE_NAMES = (
    "roster", "works", "authorships", "authors", "author_aliases", "author_profiles",
    "institutions", "institution_lookup", "index_authors", "index_papers", "publication_lists",
)


def table_scan(spark: SparkSession, root: str, name: str, cols: list[str] | None = None) -> DataFrame:
    """Read one snapshot table; naming ``cols`` prunes the Parquet read to them."""
    df = spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
    return df.select(*cols) if cols else df


class Tables:
    """Lazy access to the snapshot tables below one folder, ``<root>/<name>.parquet``.

    Each attribute is a DataFrame over the whole table; Catalyst prunes columns
    and pushes filters into the scan, so selecting early costs nothing extra.
    Individual tables can be replaced, e.g. to run a job on a newer snapshot.
    """

    def __init__(self, spark: SparkSession, root: str, overrides: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        ship_package(spark)
        self._frames: dict[str, DataFrame] = dict(overrides or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_NAMES:
            raise AttributeError(name)
        if name not in self._frames:
            self._frames[name] = table_scan(self.spark, self.root, name)
        return self._frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        frames = dict(self._frames)
        frames[name] = df
        return Tables(self.spark, self.root, frames)

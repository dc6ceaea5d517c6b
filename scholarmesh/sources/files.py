"""Folder readers: per-researcher list files, crosswalk files with a title row,
stored paged catalog responses and stored per-DOI index responses.

List and crosswalk files are small and many.  Each is parsed whole by a CSV
parser inside a Spark task, so quoted commas and line breaks, any order of
columns and any number of them are read right.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmesh.functions.identifiers import url_number
from scholarmesh.session import ship_package

CELLS_SCHEMA = "file_name string, row_no bigint, cells map<string,string>"


def _scan_cells(spark: SparkSession, folder: str, glob: str, find_header: Callable[[list[list[str]]], int | None]) -> DataFrame:
    """Rows of all CSV files in ``folder`` that match ``glob``, as cells by trimmed header
    name (empty cells null; of equal names the first counts).

    ``find_header`` gives the header's place among a file's lines, or None to skip the
    file.  Blank lines do not count; ``row_no`` starts at 1 after the header."""
    ship_package(spark)
    kind = pa.map_(pa.string(), pa.string())

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"].to_pylist()):
                text = content.decode("utf-8-sig", errors="replace")
                lines = [line for line in csv.reader(io.StringIO(text, newline="")) if line]
                at = find_header(lines)
                if at is None:
                    continue
                names = [name.strip() for name in lines[at]]
                rows = [list({n: c or None for n, c in reversed(list(zip(names, line)))}.items()) for line in lines[at + 1:]]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path.rsplit("/", 1)[-1]] * len(rows), pa.string()),
                     pa.array(range(1, len(rows) + 1), pa.int64()), pa.array(rows, kind)],
                    names=["file_name", "row_no", "cells"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder).select("path", "content")
    return files.mapInArrow(parse, CELLS_SCHEMA)


def file_versions(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """``file_name`` and ``input`` (size and time of the last change) of each file in
    ``folder``.  Contents are not read, so finished files are cheap to recognise."""
    found = spark.read.format("binaryFile").option("pathGlobFilter", glob).load(folder)
    return found.select(F.substring_index("path", "/", -1).alias("file_name"),
                        F.concat_ws(":", "length", F.unix_micros("modificationTime")).alias("input"))


def _cells(names: dict[str, str]) -> list:
    return [F.col("cells")[source].alias(name) for name, source in names.items()]


LIST_COLUMNS = {"doi": "doi", "prism_doi": "prism:doi", "dc_title": "dc:title", "title": "title"}


def scan_publication_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """One row per data line of every list CSV in ``folder`` matching ``glob``:
    file name as written, 1-based row number, and the cells of the columns ``doi``,
    ``prism:doi``, ``dc:title`` and ``title``, wherever they stand (empty or missing -> null).
    Files of other extensions are ignored."""
    rows = _scan_cells(spark, folder, glob, lambda lines: 0 if lines else None)
    return rows.select("file_name", "row_no", *_cells(LIST_COLUMNS))


CROSSWALK_FLAG = "unique_author_first_appearance"
CROSSWALK_FILE_COLUMNS = ["title", "doi", "index_position", "catalog_work_id", "catalog_author_id", CROSSWALK_FLAG]


def crosswalk_cells(spark: SparkSession, folder: str, glob: str = "*.csv", marker: str = CROSSWALK_FLAG) -> DataFrame:
    """Rows (``file_name``, ``row_no``, ``cells`` by header name) of CSV files whose
    header row sits below a title block.

    Per file, the header is the first line with a cell containing ``marker`` in any
    case; a file is skipped unless a trimmed name then equals ``marker`` exactly."""

    def header(lines: list[list[str]]) -> int | None:
        at = next((i for i, line in enumerate(lines) if any(marker.lower() in cell.lower() for cell in line)), None)
        return at if at is not None and marker in [cell.strip() for cell in lines[at]] else None

    return _scan_cells(spark, folder, glob, header)


def scan_crosswalk_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """The standard crosswalk columns of :func:`crosswalk_cells`; a missing column is null."""
    return crosswalk_cells(spark, folder, glob).select("file_name", "row_no", *_cells({c: c for c in CROSSWALK_FILE_COLUMNS}))


AUTHOR_ID_COLUMNS = ["id", "catalog_author_id", "author_id"]


def flagged_rows(rows: DataFrame, flag: str = CROSSWALK_FLAG, id_columns: list[str] | None = None) -> DataFrame:
    """Rows of :func:`crosswalk_cells` whose flag reads as true ('TRUE', '1' or '1.0'
    after trim and upper-case) with the catalog author number; rows without one are dropped.

    The number comes from the first of ``id_columns`` that the row's file has, also
    where that cell is empty."""
    ok = F.upper(F.trim(F.col("cells")[flag])).isin("TRUE", "1", "1.0")
    picked = F.coalesce(*[F.when(F.map_contains_key("cells", c), F.coalesce(F.col("cells")[c], F.lit("")))
                          for c in id_columns or AUTHOR_ID_COLUMNS])
    return (rows.where(ok).select("file_name", "row_no", url_number(picked, "A").alias("author_id"))
            .where(F.col("author_id").isNotNull()))


CATALOG_PAGE_SCHEMA = (
    "meta struct<count:bigint,next:string>, "
    "results array<struct<id:string,doi:string,title:string,publication_year:int,type:string,"
    "cited_by_count:bigint,authorships:array<struct<author:struct<id:string>>>>>")


def scan_catalog_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One row per work on any stored page of catalog results (every page is read,
    whatever ``meta.next`` says), IDs parsed back to numbers, author order kept."""
    pages = spark.read.schema(CATALOG_PAGE_SCHEMA).json(folder)
    works = pages.select(F.explode("results").alias("w"))
    return works.select(
        url_number(F.col("w.id"), "W").alias("work_id"), F.col("w.doi").alias("doi"),
        F.col("w.title").alias("title"), F.col("w.publication_year").alias("publication_year"),
        F.col("w.type").alias("type"), F.col("w.cited_by_count").alias("cited_by_count"),
        F.transform("w.authorships", lambda a: url_number(a["author"]["id"], "A")).alias("author_ids"))


INDEX_RESPONSE_SCHEMA = (
    "`search-results` struct<entry:array<struct<`dc:title`:string,`prism:doi`:string,"
    "author:array<struct<authid:string,`@seq`:string,seq:string>>>>>")


def scan_index_responses(spark: SparkSession, folder: str) -> DataFrame:
    """The first entry of every stored per-DOI index response; empty responses give nothing."""
    resp = spark.read.schema(INDEX_RESPONSE_SCHEMA).json(folder)
    first = resp.select(F.get(F.col("`search-results`.entry"), 0).alias("e")).where(F.col("e").isNotNull())
    return first.select(
        F.col("e.`dc:title`").alias("dc_title"), F.col("e.`prism:doi`").alias("prism_doi"),
        F.transform("e.author", lambda a: F.struct(a["authid"].alias("authid"), a["@seq"].alias("attr_seq"),
                                                   a["seq"].alias("seq"))).alias("author"))

"""Which records of the sources are the same author, researcher or paper."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.functions.authorlists import paper_authors, position_of
from scholarmesh.functions.identifiers import file_stem, trimmed_key
from scholarmesh.functions.names import strip_ws, unicode_name_key
from scholarmesh.operators.projections import conform_columns
from scholarmesh.plans.crosswalk import list_doi, list_title, researchers_from_filenames
from scholarmesh.plans.linking import parse_author_urls
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables


def index_catalog_author_map(t: Tables) -> DataFrame:
    """Catalog profiles that stand at an index author's position on papers of both sources."""
    works = (t.works.select(trimmed_key(F.col("doi")).alias("doi"), "work_id").where("doi is not null")
             .groupBy("doi").agg(F.min("work_id").alias("work_id")))
    papers = t.index_papers.select(trimmed_key(F.col("prism_doi")).alias("doi"),
                                   F.explode(paper_authors(F.col("author"), F.col("author_text"))).alias("a"))
    listed = (papers.where("doi is not null").select("doi", F.col("a.authid").alias("index_author_id"), position_of(F.col("a")).alias("author_seq"))
              .where("index_author_id != '' and author_seq is not null").distinct().join(works, "doi"))
    placed = (t.authorships.where("author_id is not null and author_seq is not null")
              .groupBy("work_id", "author_seq").agg(F.min("author_id").alias("author_id")))
    met = materialize(listed.join(placed, ["work_id", "author_seq"]).select("index_author_id", "author_id", "work_id").distinct(), "met-authors")
    pairs = met.groupBy("index_author_id", "author_id").agg(F.count(F.lit(1)).alias("papers"))
    located = met.select("index_author_id", "work_id").distinct().groupBy("index_author_id").agg(F.count(F.lit(1)).alias("located"))
    return pairs.join(located, "index_author_id").select(
        "index_author_id", "author_id", "papers", "located", (F.col("papers") / F.col("located")).alias("share"))


def resolve_papers_by_title(t: Tables) -> DataFrame:
    """Catalog work with the title of each listed paper whose DOI the catalog lacks;
    a title that several works have resolves nothing."""
    key = lambda c: F.nullif(strip_ws(unicode_name_key(c)), F.lit(""))
    known = t.works.select(F.trim("doi").alias("list_doi")).where("list_doi is not null").distinct()
    rows = t.publication_lists.select("file_name", "row_no", list_doi().alias("list_doi"), list_title().alias("title")).join(
        known, "list_doi", "left_anti").withColumn("key", key(F.col("title")))
    titled = (t.works.select(key(F.col("title")).alias("key"), "work_id", "doi").where("key is not null")
              .groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("work_id", "doi")).alias("w")))
    only = lambda c: F.when(F.col("n") == 1, F.col(c))
    return rows.join(titled, "key", "left").select(
        "file_name", "row_no", "list_doi", "title", F.coalesce("n", F.lit(0)).alias("n_works"),
        only("w.work_id").alias("work_id"), only("w.doi").alias("catalog_doi"))


def reconciled_author_links(t: Tables, links: DataFrame, matches: DataFrame, checked: DataFrame) -> DataFrame:
    """Profiles of each researcher with the sources that give them: entered links, DOI
    ``links``, discovered ``matches`` and surname-``checked`` crosswalk profiles."""
    files = researchers_from_filenames(t.publication_lists).select(
        file_stem(F.col("file_name")).alias("researcher_key"), "index_author_id").distinct()
    people = t.roster.select("researcher_id", "index_author_id").distinct()
    crossed = checked.where("passed").join(files, "researcher_key").join(people, "index_author_id")
    sources = {"entered": parse_author_urls(t), "by_doi": links, "by_name": matches, "by_crosswalk": crossed}
    rows = None
    for name, frame in sources.items():
        tier = F.col("match_tier") if name == "by_name" else F.lit(None)
        part = frame.select("researcher_id", "author_id", tier.cast("int").alias("match_tier"), F.lit(name).alias("source"))
        rows = part if rows is None else rows.unionByName(part)
    flags = [F.bool_or(F.col("source") == name).alias(name) for name in sources]
    found = (rows.where("researcher_id is not null and author_id is not null").groupBy("researcher_id", "author_id")
             .agg(*flags, F.min("match_tier").alias("match_tier")))
    return found.select("researcher_id", "author_id", "entered", "by_doi", "by_name", "match_tier", "by_crosswalk",
                        sum(F.col(name).cast("int") for name in sources).alias("sources"))


# Headers of a hand-kept index roster and the names that the library uses.
INDEX_ROSTER_COLUMNS = {
    "ID": "researcher_id", "Nombre": "given_name", "Apellido 1": "surname_1", "Apellido 2": "surname_2",
    "Nombre y apellidos": "full_name", "Trabajo_institucion": "institution", "Año beca": "grant_year",
    "pais": "country", "GS": "gs_profile", "Index_ID": "index_author_id"}


def compile_index_roster(raw: DataFrame, compiled: DataFrame) -> DataFrame:
    """An index roster under clean column names with each researcher's profiles and
    totals from ``compiled`` researchers, sorted by researcher, nulls last."""
    totals = compiled.select("researcher_id", "author_ids", "orcid", "works_count", "cited_by_count")
    return (conform_columns(raw, INDEX_ROSTER_COLUMNS).join(totals, "researcher_id", "left")
            .orderBy(F.asc_nulls_last("researcher_id")))

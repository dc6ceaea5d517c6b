"""Author ID crosswalk between the index and the catalog.

Each researcher has a publication list file named ``<Label>_<index id>.<ext>``.
For every listed paper the researcher's position is found in the index record
of its DOI, and the catalog author at the same position on the same DOI is
taken as the researcher's catalog profile on that paper.  Each author ID is
flagged at its first appearance in the file, so later steps check each
profile once.  The co-author expansion of the same lists is here too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.functions.authorlists import paper_authors, parse_literal_author_list, position_of
from scholarmesh.functions.identifiers import export_label, file_stem, parse_list_file_name
from scholarmesh.operators.joins import expand_to_authorships, restrict_to_keys
from scholarmesh.operators.search import top_k
from scholarmesh.session import materialize
from scholarmesh.sources.files import file_versions, scan_publication_files
from scholarmesh.sources.tables import Tables


def _nonblank(c):
    return F.when(F.trim(c) != F.lit(""), c)


def researchers_from_filenames(lists: DataFrame) -> DataFrame:
    """Label, index author ID and folded surnames parsed from each accepted file name."""
    files = lists.select("file_name").distinct().withColumn("p", parse_list_file_name(F.col("file_name")))
    return files.where(F.col("p.researcher_key").isNotNull()).select(
        "file_name", F.col("p.researcher_label").alias("researcher_label"),
        F.col("p.index_author_id").alias("index_author_id"), F.col("p.surnames").alias("surnames"))


def list_doi():
    """DOI of a list row: trimmed ``doi``, else ``prism_doi``; blank counts as none."""
    return F.coalesce(_nonblank(F.trim(F.col("doi"))), _nonblank(F.trim(F.col("prism_doi"))))


def list_title():
    """Title of a list row: ``dc_title`` unless empty, else ``title``."""
    return F.coalesce(F.when(F.col("dc_title") != F.lit(""), F.col("dc_title")), F.col("title"))


def clean_publication_lists(lists: DataFrame) -> DataFrame:
    """One DOI (trimmed ``doi`` else ``prism_doi``) and one title per list row,
    tied to the file's researcher; rows without a DOI are dropped."""
    files = researchers_from_filenames(lists).select("file_name", "researcher_label", "index_author_id")
    rows = lists.select("file_name", "row_no", list_doi().alias("doi"), list_title().alias("title")).where(F.col("doi").isNotNull())
    return rows.join(files, "file_name", "inner").select(
        "file_name", "row_no", "researcher_label", "index_author_id", "doi", "title")


def publication_list_rejects(lists: DataFrame) -> DataFrame:
    """List rows that cannot enter the crosswalk, with the first failing reason."""
    ok_name = parse_list_file_name(F.col("file_name"))["researcher_key"].isNotNull()
    has_doi = F.coalesce(_nonblank(F.col("doi")), _nonblank(F.col("prism_doi"))).isNotNull()
    reason = F.when(~ok_name, "bad_file_name").when(~has_doi, "no_doi")
    return lists.select("file_name", "row_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def parse_author_text(t: Tables) -> DataFrame:
    """Records of author lists that arrived as single-quoted literal text."""
    p = t.index_papers.where(F.col("author").isNull() & F.col("author_text").isNotNull())
    parsed = p.select("prism_doi", parse_literal_author_list(F.col("author_text")).alias("lst"))
    ok = parsed.where(F.col("lst").isNotNull()).select("prism_doi", F.posexplode("lst").alias("pos", "m"))
    ok = ok.select("prism_doi", (F.col("pos") + 1).cast("int").alias("seq_no"),
                   F.try_element_at("m", F.lit("authid")).alias("authid"),
                   F.coalesce(F.try_element_at("m", F.lit("@seq")), F.try_element_at("m", F.lit("seq"))).alias("seq"),
                   F.lit(True).alias("ok"))
    bad = parsed.where(F.col("lst").isNull()).select(
        "prism_doi", F.lit(None).cast("int").alias("seq_no"), F.lit(None).cast("string").alias("authid"),
        F.lit(None).cast("string").alias("seq"), F.lit(False).alias("ok"))
    return ok.unionByName(bad)


def index_papers_by_doi(t: Tables, dois: DataFrame | None = None) -> DataFrame:
    """One index paper per trimmed DOI (first by title, then author list text) with
    its author list, reading only the DOIs asked for when ``dois`` is given."""
    p = t.index_papers.withColumn("doi", F.trim(F.col("prism_doi")))
    if dois is not None:
        p = restrict_to_keys(p, dois, "doi")
    p = p.withColumn("_list_text", F.coalesce(F.col("author_text"), F.to_json(F.col("author"))))
    first = top_k(p, ["doi"], [F.asc_nulls_last("dc_title"), F.asc_nulls_last("_list_text")], 1, "_rank")
    return first.select("doi", paper_authors(F.col("author"), F.col("author_text")).alias("authors"))


def locate_index_positions(t: Tables, clean: DataFrame | None = None) -> DataFrame:
    """Index position of the file's researcher on each listed paper; papers not
    found or without the researcher give no row."""
    rows = clean_publication_lists(t.publication_lists) if clean is None else clean
    papers = index_papers_by_doi(t, rows)
    joined = rows.join(papers, "doi", "inner")
    mine = F.get(F.filter(F.col("authors"), lambda a: a["authid"] == F.col("index_author_id")), 0)
    return (joined.withColumn("_el", mine).where(F.col("_el").isNotNull())
            .select("file_name", "row_no", "doi", "title", position_of(F.col("_el")).alias("author_seq")))


def align_positions(t: Tables, located: DataFrame | None = None) -> DataFrame:
    """Catalog work (smallest work_id with the DOI) and the author at the same
    position on it (smallest if several); unknown DOI or position -> null."""
    rows = locate_index_positions(t) if located is None else located
    works = (restrict_to_keys(t.works.select("work_id", F.trim(F.col("doi")).alias("doi")), rows, "doi")
             .groupBy("doi").agg(F.min("work_id").alias("work_id")))
    rows = rows.join(works, "doi", "left")
    auth = (restrict_to_keys(t.authorships.select("work_id", "author_seq", "author_id"), rows, "work_id")
            .where(F.col("author_seq").isNotNull())
            .groupBy("work_id", "author_seq").agg(F.min("author_id").alias("author_id")))
    return rows.join(auth, ["work_id", "author_seq"], "left").select(
        "file_name", "row_no", "doi", "title", "author_seq", "work_id", "author_id")


def flag_first_appearance(df: DataFrame, group: str, id_col: str, order_col: str, firsts: DataFrame | None = None) -> DataFrame:
    """``first_appearance``: true on the first row (by ``order_col``) of each
    ``id_col`` value within ``group``; null IDs count as one value.

    Written as a grouped minimum joined back instead of a window, so a group
    holding a large share of the rows is pre-aggregated on the map side.  ``firsts``
    may give the minima (``group``, ``id_col``, ``order_col``) where they are known."""
    firsts = df.groupBy(group, id_col).agg(F.min(order_col).alias(order_col)) if firsts is None else firsts
    firsts = firsts.select(F.col(group).alias("_g"), F.col(id_col).alias("_id"), F.col(order_col).alias("_first"))
    cond = (F.col(group) == F.col("_g")) & F.col(id_col).eqNullSafe(F.col("_id"))
    out = df.join(firsts, cond, "left")
    return out.withColumn("first_appearance", F.col(order_col) == F.col("_first")).drop("_g", "_id", "_first")


CROSSWALK_COLUMNS = ["researcher_key", "row_no", "title", "doi", "author_seq", "work_id", "author_id",
                     "first_appearance"]


def build_crosswalk(t: Tables, lists: DataFrame | None = None) -> DataFrame:
    """One row per listed paper the researcher is on, with catalog work and author
    at the same position and the first-appearance flag."""
    lists = t.publication_lists if lists is None else lists
    aligned = align_positions(t, locate_index_positions(t, clean_publication_lists(lists)))
    return crosswalk_rows(aligned)


def crosswalk_rows(aligned: DataFrame, firsts: DataFrame | None = None) -> DataFrame:
    """Aligned list rows as crosswalk rows; ``firsts`` may give the first row of each author in a file."""
    flagged = flag_first_appearance(aligned, "file_name", "author_id", "row_no", firsts)
    return flagged.withColumn("researcher_key", file_stem(F.col("file_name"))).select(*CROSSWALK_COLUMNS)


def export_labels(lists: DataFrame) -> DataFrame:
    """Researcher label, title text and output name of each accepted list file."""
    files = researchers_from_filenames(lists).select("file_name", "index_author_id")
    label = export_label(F.col("file_name"))
    return files.select(
        "file_name", label.alias("researcher_label"), "index_author_id",
        F.concat(F.lit("Researcher: "), label).alias("title"),
        F.concat(label, F.lit("_"), F.col("index_author_id"), F.lit("_crosswalk.xlsx")).alias("out_name"))


COAUTHOR_COLUMNS = ["file_name", "row_no", "doi", "list_title", "work_id", "author_id", "author_position",
                    "author_seq", "display_name"]


def expand_coauthors(t: Tables, lists: DataFrame | None = None) -> DataFrame:
    """Each list row times every catalog author of its paper, with names; no scoring."""
    lists = t.publication_lists if lists is None else lists
    empty_null = lambda c: F.when(c != F.lit(""), c)
    rows = lists.select(
        "file_name", "row_no",
        F.trim(F.coalesce(empty_null(F.col("doi")), empty_null(F.col("prism_doi")))).alias("doi"),
        F.coalesce(empty_null(F.col("dc_title")), empty_null(F.col("title"))).alias("list_title"))
    works = restrict_to_keys(t.works.select("work_id", F.trim(F.col("doi")).alias("doi")), rows, "doi")
    rows = rows.join(works, "doi", "left")
    expanded = expand_to_authorships(rows, t.authorships.select("work_id", "author_id", "author_position",
                                                                "author_seq"))
    authors = restrict_to_keys(t.authors.select("author_id", "display_name"), expanded, "author_id")
    return expanded.join(authors, "author_id", "left").select(*COAUTHOR_COLUMNS)


CROSSWALK_SCHEMA = ("researcher_key string, row_no bigint, title string, doi string, author_seq int, "
                    "work_id bigint, author_id bigint, first_appearance boolean")


def export_titles(lists: DataFrame) -> DataFrame:
    """(researcher_key, title) of every accepted list file."""
    return export_labels(lists).select(file_stem(F.col("file_name")).alias("researcher_key"), "title")


def pending_lists(lists: DataFrame, todo: DataFrame) -> DataFrame:
    """List rows of the researchers in ``todo`` (``researcher_key``)."""
    return lists.join(todo.select(F.col("researcher_key").alias("_k")), file_stem(F.col("file_name")) == F.col("_k"), "left_semi")


def write_crosswalk(t: Tables, export, rebuild: bool = False, inputs: DataFrame | None = None) -> str:
    """Write the crosswalk of every researcher not yet in ``export``'s manifest
    (all of them on rebuild).  Only pending lists are aligned.

    ``inputs`` (``researcher_key``, ``input``) names the version of each researcher's
    list; one that has changed since is written again."""
    titles = export_titles(t.publication_lists)
    if inputs is not None:
        titles = titles.join(inputs, "researcher_key")
    todo = materialize(export.pending(titles, rebuild), "pending-lists")
    return export.write({"rows": build_crosswalk(t, pending_lists(t.publication_lists, todo))},
                        titles.join(todo, "researcher_key", "left_semi"), "rows", rebuild=True, include_empty=False)


def crosswalk_from_files(t: Tables, folder: str, export, rebuild: bool = False) -> DataFrame:
    """Crosswalk of the researchers whose publication lists lie as CSV files in ``folder``.

    Files may name their columns in any order and have further ones.  Researchers already
    written from the same file are skipped.  The report ``no_paper`` names those of this run
    who are on none of their listed papers.  Returns the rows of all finished researchers."""
    lists = materialize(scan_publication_files(t.spark, folder), "list-files")
    key = file_stem(F.col("file_name")).alias("researcher_key")
    inputs = file_versions(t.spark, folder).select(key, "input")
    todo = materialize(export.pending(inputs, rebuild), "pending-files")
    write_crosswalk(t.with_table("publication_lists", pending_lists(lists, todo)), export, True, inputs)
    export.report("no_paper", todo.join(export.manifest(), ["researcher_key", "input"], "left_anti"))
    return export.read("rows")


def pending_researchers(lists: DataFrame, finished_keys: DataFrame, rebuild: bool = False) -> DataFrame:
    """Accepted list files whose researcher is not in ``finished_keys`` (all on rebuild)."""
    files = researchers_from_filenames(lists).select("file_name", file_stem(F.col("file_name")).alias("researcher_key"))
    if not rebuild:
        files = files.join(finished_keys.select("researcher_key"), "researcher_key", "left_anti")
    return files.select("file_name", "researcher_key")


def index_position_shifts(t: Tables, aligned: DataFrame | None = None) -> DataFrame:
    """Listed papers whose index position looks shifted by one against the catalog.

    For each aligned row, the catalog authors at the researcher's index position
    and at the positions just before and after it are checked against the file's
    surnames (accent-folded substring test).  A row is reported when the author
    at the position fails and exactly one neighbour passes; ``shift`` is -1 or +1
    and ``suggested_author_id`` the neighbour."""
    from scholarmesh.functions.names import fold_accents, strip_ws
    lists = t.publication_lists
    rows = align_positions(t) if aligned is None else aligned
    rows = rows.where(F.col("work_id").isNotNull() & F.col("author_seq").isNotNull())
    surnames = researchers_from_filenames(lists).select("file_name", "surnames")
    probes = rows.select("file_name", "row_no", "work_id", "author_seq",
                         F.explode(F.array(F.lit(-1), F.lit(0), F.lit(1))).alias("offset"))
    probes = probes.withColumn("pos", F.col("author_seq") + F.col("offset"))
    at_pos = (restrict_to_keys(t.authorships.select("work_id", "author_seq", "author_id"), rows, "work_id")
              .where(F.col("author_seq").isNotNull() & F.col("author_id").isNotNull())
              .groupBy("work_id", F.col("author_seq").alias("pos")).agg(F.min("author_id").alias("author_id")))
    names = t.authors.select("author_id", fold_accents(F.col("display_name")).alias("folded"))
    checked = (probes.join(at_pos, ["work_id", "pos"], "left").join(names, "author_id", "left")
               .join(surnames, "file_name", "left"))
    usable = F.filter(F.coalesce(F.col("surnames"), F.array().cast("array<string>")),
                      lambda s: s.isNotNull() & (strip_ws(s) != F.lit("")))
    passes = F.coalesce(F.exists(usable, lambda s: F.instr(F.col("folded"), s) > 0), F.lit(False))
    checked = checked.withColumn("ok", passes & F.col("folded").isNotNull())
    per_row = checked.groupBy("file_name", "row_no", "work_id", "author_seq").agg(
        F.max(F.when(F.col("offset") == 0, F.col("ok"))).alias("here"),
        F.max(F.when(F.col("offset") == -1, F.col("ok"))).alias("before"),
        F.max(F.when(F.col("offset") == 1, F.col("ok"))).alias("after"),
        F.max(F.when(F.col("offset") == -1, F.col("author_id"))).alias("before_id"),
        F.max(F.when(F.col("offset") == 1, F.col("author_id"))).alias("after_id"))
    before = F.coalesce(F.col("before"), F.lit(False))
    after = F.coalesce(F.col("after"), F.lit(False))
    shift = F.when(~F.coalesce(F.col("here"), F.lit(False)) & (before != after), F.when(before, -1).otherwise(1))
    out = per_row.withColumn("shift", shift).where(F.col("shift").isNotNull())
    return out.select("file_name", "row_no", "work_id", "author_seq", F.col("shift").cast("int"),
                      F.when(F.col("shift") == -1, F.col("before_id")).otherwise(F.col("after_id"))
                      .alias("suggested_author_id"))

"""Verified bibliographies: works and citation totals per researcher.

Profiles flagged at their first appearance in a researcher's crosswalk are kept
only when a surname from the file name occurs in the profile's folded name (a
substring test).  Every work of every kept profile is listed, and a summary
row gives the matched names, the number of work rows and total citations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scholarmesh.functions.identifiers import file_stem
from scholarmesh.functions.names import fold_accents, strip_ws
from scholarmesh.operators.joins import restrict_to_keys
from scholarmesh.plans.crosswalk import researchers_from_filenames
from scholarmesh.session import materialize
from scholarmesh.sources.files import crosswalk_cells, file_versions, flagged_rows
from scholarmesh.sources.tables import Tables


def surname_checked_profiles(t: Tables, crosswalk: DataFrame, lists: DataFrame | None = None) -> DataFrame:
    """Flagged profiles per researcher, with whether a file surname occurs in the profile name."""
    lists = t.publication_lists if lists is None else lists
    cand = (crosswalk.where(F.col("first_appearance") & F.col("author_id").isNotNull())
            .groupBy("researcher_key", "author_id").agg(F.min("row_no").alias("first_row_no")))
    surnames = (researchers_from_filenames(lists)
                .select(file_stem(F.col("file_name")).alias("researcher_key"), "surnames")
                .groupBy("researcher_key").agg(F.flatten(F.collect_list("surnames")).alias("surnames")))
    names = restrict_to_keys(t.authors.select("author_id", "display_name"), cand, "author_id")
    out = (cand.join(names, "author_id", "left").join(surnames, "researcher_key", "left")
           .withColumn("_folded", fold_accents(F.col("display_name"))))
    usable = F.filter(F.coalesce(F.col("surnames"), F.array().cast("array<string>")),
                      lambda s: s.isNotNull() & (strip_ws(s) != F.lit("")))
    passed = F.coalesce(F.exists(usable, lambda s: F.instr(F.col("_folded"), s) > 0), F.lit(False))
    return out.select("researcher_key", "author_id", "display_name", "first_row_no",
                      (F.col("display_name").isNotNull() & passed).alias("passed"))


def matched_names(checked: DataFrame) -> DataFrame:
    """Distinct names of passed profiles per researcher, in first-seen order, joined by ', '."""
    firsts = (checked.where(F.col("passed") & F.col("display_name").isNotNull())
              .groupBy("researcher_key", "display_name").agg(F.min("first_row_no").alias("r")))
    ordered = firsts.groupBy("researcher_key").agg(
        F.array_sort(F.collect_list(F.struct("r", "display_name"))).alias("lst"))
    return ordered.select("researcher_key",
                          F.array_join(F.transform("lst", lambda x: x["display_name"]), ", ").alias("names"))


def bibliography_details(t: Tables, checked: DataFrame) -> DataFrame:
    """Every catalog work of every passed profile, per researcher, with four work fields."""
    passed = checked.where("passed").select("researcher_key", "author_id")
    auth = (restrict_to_keys(t.authorships.select("author_id", "work_id"), passed, "author_id")
            .distinct())
    rows = passed.join(auth, "author_id", "inner")
    works = restrict_to_keys(t.works.select("work_id", "title", "doi", "publication_year", "cited_by_count"),
                             rows, "work_id")
    return rows.join(works, "work_id", "left").select(
        "researcher_key", "author_id", "work_id", "title", "doi", "publication_year", "cited_by_count")


def bibliography_summary(checked: DataFrame, details: DataFrame, distinct_works: bool = False) -> DataFrame:
    """Per researcher with a passed profile: names, number of work rows and citations.

    A work shared by two profiles counts for each, or once with ``distinct_works``."""
    if distinct_works:
        details = details.dropDuplicates(["researcher_key", "work_id"])
    totals = details.groupBy("researcher_key").agg(
        F.count(F.lit(1)).alias("works_count"),
        F.sum(F.coalesce("cited_by_count", F.lit(0))).alias("cited_by_count"))
    return (matched_names(checked).join(totals, "researcher_key", "left")
            .select("researcher_key", F.col("names").alias("display_name"),
                    F.coalesce("works_count", F.lit(0)).cast("bigint").alias("works_count"),
                    F.coalesce("cited_by_count", F.lit(0)).cast("bigint").alias("cited_by_count")))


SUMMARY_SCHEMA = "researcher_key string, display_name string, works_count bigint, cited_by_count bigint"
DETAILS_SCHEMA = ("researcher_key string, author_id bigint, work_id bigint, title string, doi string, "
                  "publication_year int, cited_by_count bigint")


def write_bibliography(t: Tables, crosswalk: DataFrame, export, rebuild: bool = False) -> str:
    """Write the summary and works tables of every researcher with a passed
    profile who is not yet in ``export``'s manifest; the manifest entry is added
    only after both tables are written."""
    todo = export.pending(crosswalk, rebuild)
    checked = surname_checked_profiles(t, crosswalk.join(todo, "researcher_key", "left_semi"))
    return _write_checked(t, materialize(checked, "checked-profiles"), export)


def _write_checked(t: Tables, checked: DataFrame, export, inputs: DataFrame | None = None) -> str:
    details = materialize(bibliography_details(t, checked), "bibliography-works")
    summary = materialize(bibliography_summary(checked, details), "bibliography-summary")
    titles = summary.select("researcher_key", F.concat(F.lit("Researcher: "), F.col("researcher_key")).alias("title"))
    if inputs is not None:
        titles = titles.join(inputs.select("researcher_key", "input"), "researcher_key")
    return export.write({"summary": summary, "works": details}, titles, "works", rebuild=True, include_empty=True)


def bibliography_from_files(t: Tables, folder: str, export, rebuild: bool = False) -> DataFrame:
    """Bibliographies of the researchers whose crosswalks lie as CSV files in ``folder``.

    The flagged authors of each file are checked against the surnames in its name; works
    and totals follow for those that pass.  Researchers already written from the same file
    are skipped.  The report ``skipped`` names the files of this run that give nothing, with
    the reason.  Returns the summary of all finished researchers."""
    versions = file_versions(t.spark, folder).withColumn("researcher_key", file_stem(F.col("file_name")))
    todo = materialize(versions.join(export.pending(versions, rebuild), ["researcher_key", "input"], "left_semi"), "pending-files")
    rows = materialize(crosswalk_cells(t.spark, folder).join(todo, "file_name", "left_semi"), "crosswalk-files")
    flagged = flagged_rows(rows).select(file_stem(F.col("file_name")).alias("researcher_key"), "row_no", "author_id",
                                        F.lit(True).alias("first_appearance"))
    checked = materialize(surname_checked_profiles(t, flagged, todo), "checked-profiles")
    _write_checked(t, checked, export, todo)

    progress = (todo.join(rows.groupBy("file_name").agg(F.lit(True).alias("read")), "file_name", "left")
                .join(checked.groupBy("researcher_key").agg(F.max("passed").alias("passed")), "researcher_key", "left"))
    reason = (F.when(F.col("read").isNull(), "no rows under a flag column").when(F.col("passed").isNull(), "no flagged author")
              .when(~F.col("passed"), "no author with a surname of the file name"))
    export.report("skipped", progress.select("file_name", reason.alias("reason")).where("reason is not null"))
    return export.read("summary")

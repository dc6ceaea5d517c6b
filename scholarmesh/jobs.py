"""Runnable jobs over a snapshot folder: ``job(spark, root) -> DataFrame``.

``root`` holds one Parquet file per snapshot table (``<root>/<table>.parquet``).
Jobs whose output is a stored table write it below the session's output
folder (see :func:`scholarmesh.session.output_root`) and return what was written.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scholarmesh.plans import linking
from scholarmesh.session import output_root, work_dir
from scholarmesh.sources.sinks import overwrite_table
from scholarmesh.sources.tables import Tables


def _t(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)


def _snapshot_output(spark: SparkSession, root: str, name: str) -> str:
    """Where output that later runs go on with is kept: apart for each snapshot folder."""
    return f"{output_root(spark)}/{name}/{hashlib.sha256(root.rstrip('/').encode()).hexdigest()[:16]}"


# DOI linking ---------------------------------------------------------------

def link_by_doi(spark: SparkSession, root: str) -> DataFrame:
    """Best author of each researcher's known paper; overwrites the links table."""
    return overwrite_table(linking.link_by_doi(_t(spark, root)), f"{output_root(spark)}/links")


def fill_missing_links(spark: SparkSession, root: str) -> DataFrame:
    """Roster with missing author links filled; overwrites the filled roster table."""
    return overwrite_table(linking.fill_missing_links(_t(spark, root)), f"{output_root(spark)}/roster_filled")


def roster_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Roster rows that cannot be linked; written to the roster quarantine table."""
    return overwrite_table(linking.roster_rejects(_t(spark, root)), f"{output_root(spark)}/quarantine/roster")


def folded_names(spark, root):
    return linking.folded_names(_t(spark, root))


def ascii_name_keys(spark, root):
    return linking.ascii_name_keys(_t(spark, root))


def score_name_pairs(spark, root):
    return linking.score_name_pairs(_t(spark, root))


def alias_name_scores(spark, root):
    return linking.alias_name_scores(_t(spark, root))


def grouped_aliases(spark, root):
    return linking.grouped_aliases(_t(spark, root))


def roster_coauthors(spark, root):
    return linking.roster_coauthors(_t(spark, root))


def works_for_roster_dois(spark, root):
    return linking.works_for_roster_dois(_t(spark, root))


def distinct_roster_dois(spark, root):
    return linking.distinct_roster_dois(_t(spark, root))


def convert_identifiers(spark, root):
    return linking.convert_identifiers(_t(spark, root))


def parse_author_urls(spark, root):
    return linking.parse_author_urls(_t(spark, root))


def link_quality(spark, root):
    return linking.link_quality(_t(spark, root))


def unlinked_researchers(spark, root):
    return linking.unlinked_researchers(_t(spark, root))


def link_run_log(spark: SparkSession, root: str) -> DataFrame:
    """What became of every roster row in a linking run. Writes the filled roster, counts its outcomes there
    and appends them to the run log; no input is read a second time for the counts."""
    filled = overwrite_table(linking.linked_roster(_t(spark, root)), f"{output_root(spark)}/roster_outcomes")
    counts = overwrite_table(linking.run_counts(filled), f"{work_dir(spark, 'run-log')}/counts")
    append_rows(counts.withColumn("logged_at", F.current_timestamp()), _snapshot_output(spark, root, "link_run_log"))
    return counts


def conflict_free_links(spark, root):
    return linking.conflict_free_links(_t(spark, root))


def misspelled_name_matches(spark, root):
    return linking.misspelled_name_matches(_t(spark, root))


def top_hit_links(spark, root):
    return linking.top_hit_links(_t(spark, root))


# Profile discovery -----------------------------------------------------------

from scholarmesh.plans import discovery, totals
from scholarmesh.sources.sinks import append_rows, table_exists


def refresh_institution_lookup(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Extend a stored institution lookup with unseen employers.

    ``path`` names the stored lookup table; when it does not exist yet it is
    seeded with the snapshot's lookup (without ``path``, the snapshot's table in
    the output folder).  Only keys that it lacks are appended; stored rows are never
    rewritten, so a second run appends nothing.  Returns the whole lookup;
    ``is_new`` marks keys that the snapshot's own lookup does not have."""
    t = _t(spark, root)
    path = path or _snapshot_output(spark, root, "institution_lookup")
    if not table_exists(spark, path):
        t.institution_lookup.select("institution_key", "institution_id", "status").write.parquet(path)
    stored = spark.read.parquet(path)
    result = overwrite_table(discovery.refresh_institution_lookup(t, stored), f"{work_dir(spark, 'refresh')}/result")
    append_rows(result.where("is_new").drop("is_new"), path)
    given = t.institution_lookup.select(F.col("institution_key").alias("k")).distinct()
    return (result.drop("is_new").join(given, F.col("institution_key").eqNullSafe(F.col("k")), "left")
            .select("institution_key", "institution_id", "status",
                    (F.col("k").isNull() & F.col("institution_key").isNotNull()).alias("is_new")))


def append_new_institutions(t: Tables, path: str, run: int) -> None:
    """Search the employers that the stored lookup at ``path`` lacks and append them,
    marked with the ``run`` that added them.  Stored answers stay as they are."""
    stored = t.spark.read.parquet(path)
    new = materialize(discovery.refresh_institution_lookup(t, stored).where("is_new").drop("is_new"), "new-institutions")
    append_rows(new.withColumn("added_in_run", F.lit(run)), path)


def discover_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Tiered profile discovery; refreshes the stored lookup first, then
    overwrites the profile matches table."""
    t = _t(spark, root)
    lookup = refresh_institution_lookup(spark, root).drop("is_new")
    return overwrite_table(discovery.discover_profiles(t, lookup, reuse=True), f"{output_root(spark)}/profile_matches")


def compile_researchers(spark, root):
    t = _t(spark, root)
    return discovery.compile_researchers(t, discovery.discover_profiles(t, reuse=True))


def refresh_researcher_totals(spark: SparkSession, root: str) -> DataFrame:
    """Number of works and citations of each matched researcher; a later run over changed works counts only the changes."""
    t = _t(spark, root)
    return totals.refresh_totals(discovery.discover_profiles(t, reuse=True), t.authorships, t.works,
                                 _snapshot_output(spark, root, "researcher_totals"))


def compiled_preview(spark, root):
    return discovery.compiled_preview(_t(spark, root))


def search_name_keys(spark, root):
    return discovery.search_name_keys(_t(spark, root))


def clean_institution_names(spark, root):
    return discovery.clean_institution_names(_t(spark, root))


def unicode_name_keys(spark, root):
    return discovery.unicode_name_keys(_t(spark, root))


def name_search_candidates(spark, root):
    return discovery.name_search_candidates(_t(spark, root))


def namesake_counts(spark, root):
    return discovery.namesake_counts(_t(spark, root))


def name_compatibility(spark, root):
    return discovery.name_compatibility(_t(spark, root))


def resolve_institutions(spark, root):
    return discovery.resolve_institutions(_t(spark, root))


def stale_institution_lookup(spark, root):
    return discovery.stale_institution_lookup(_t(spark, root))


def exact_name_matches(spark, root):
    return discovery.tier_matches(discovery.judged_candidates(_t(spark, root), reuse=True), 1)


def institution_matches(spark, root):
    return discovery.tier_matches(discovery.judged_candidates(_t(spark, root), reuse=True), 2)


def anchor_profiles(spark, root):
    return discovery.anchor_profiles(discovery.judged_candidates(_t(spark, root), reuse=True))


def topic_matches(spark, root):
    return discovery.tier_matches(discovery.judged_candidates(_t(spark, root), reuse=True), 3)


def flatten_author_profiles(spark, root):
    return discovery.flatten_author_profiles(_t(spark, root))


# Crosswalk and bibliography --------------------------------------------------

from scholarmesh.plans import bibliography, crosswalk
from scholarmesh.sources.exports import ResearcherExport


def crosswalk_export(spark: SparkSession, root: str) -> ResearcherExport:
    return ResearcherExport(spark, _snapshot_output(spark, root, "crosswalk"), {"rows": crosswalk.CROSSWALK_SCHEMA})


def bibliography_export(spark: SparkSession, root: str) -> ResearcherExport:
    return ResearcherExport(spark, _snapshot_output(spark, root, "bibliography"),
                            {"summary": bibliography.SUMMARY_SCHEMA, "works": bibliography.DETAILS_SCHEMA})


def build_crosswalk(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """Crosswalk export: writes pending researchers, then reads back through the manifest."""
    export = crosswalk_export(spark, root)
    crosswalk.write_crosswalk(_t(spark, root), export, rebuild)
    return export.read("rows")


def _written_bibliography(spark: SparkSession, root: str, rebuild: bool) -> ResearcherExport:
    """The bibliography export, after the researchers that it lacks are written; only their lists are read."""
    t = _t(spark, root)
    export = bibliography_export(spark, root)
    todo = export.pending(crosswalk.export_titles(t.publication_lists), rebuild)
    lists = crosswalk.pending_lists(t.publication_lists, todo)
    bibliography.write_bibliography(t, materialize(crosswalk.build_crosswalk(t, lists), "crosswalk"), export, rebuild)
    return export


def bibliography_summary(spark: SparkSession, root: str, rebuild: bool = False) -> DataFrame:
    """Bibliography export (summary and works tables per researcher) read back through the manifest."""
    return _written_bibliography(spark, root, rebuild).read("summary")


def bibliography_details(spark: SparkSession, root: str) -> DataFrame:
    """Works of every surname-checked profile; written as the per-researcher works table."""
    return _written_bibliography(spark, root, False).read("works")


def surname_checked_profiles(spark, root):
    t = _t(spark, root)
    return bibliography.surname_checked_profiles(t, crosswalk.build_crosswalk(t))


def matched_names(spark, root):
    t = _t(spark, root)
    return bibliography.matched_names(bibliography.surname_checked_profiles(t, crosswalk.build_crosswalk(t)))


def researchers_from_filenames(spark, root):
    return crosswalk.researchers_from_filenames(_t(spark, root).publication_lists)


def clean_publication_lists(spark, root):
    return crosswalk.clean_publication_lists(_t(spark, root).publication_lists)


def publication_list_rejects(spark: SparkSession, root: str) -> DataFrame:
    """List rows that cannot enter the crosswalk; written to the list quarantine table."""
    return overwrite_table(crosswalk.publication_list_rejects(_t(spark, root).publication_lists),
                           f"{output_root(spark)}/quarantine/publication_lists")


def parse_author_text(spark, root):
    return crosswalk.parse_author_text(_t(spark, root))


def locate_index_positions(spark, root):
    return crosswalk.locate_index_positions(_t(spark, root))


def align_positions(spark, root):
    return crosswalk.align_positions(_t(spark, root))


def export_labels(spark, root):
    return crosswalk.export_labels(_t(spark, root).publication_lists)


def expand_coauthors(spark: SparkSession, root: str) -> DataFrame:
    """Co-author expansion of the publication lists; overwrites the co-author table."""
    return overwrite_table(crosswalk.expand_coauthors(_t(spark, root)), f"{output_root(spark)}/coauthors")


# Index harvest ---------------------------------------------------------------

from scholarmesh.plans import index_harvest
from scholarmesh.sources.sinks import csv_export, new_run_id


def harvest_index_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Index harvest exported as a CSV folder with a header (nothing written when
    no researcher is found); returns the harvested rows."""
    rows = overwrite_table(index_harvest.harvest_index_profiles(_t(spark, root)),
                           f"{output_root(spark)}/runs/index_harvest")
    csv_export(rows, f"{output_root(spark)}/index_profiles_csv/version={new_run_id()}")
    return rows


def flatten_index_authors(spark, root):
    return index_harvest.flatten_index_authors(_t(spark, root))


def index_author_search(spark, root):
    return index_harvest.index_author_search(_t(spark, root))


def index_document_counts(spark, root):
    return index_harvest.index_document_counts(_t(spark, root))


def index_harvest_totals(spark, root):
    return index_harvest.index_harvest_totals(_t(spark, root))


# Roll-ups over matched profiles, collaboration and validation ---------------

from scholarmesh.plans import analytics, quality
from scholarmesh.session import materialize

WORKS_EXPORT_SCHEMA = ("researcher_key string, researcher_id bigint, author_id bigint, work_id bigint, "
                       "title string, doi string, publication_year int, type string, cited_by_count bigint")


def _matches(t: Tables) -> DataFrame:
    return materialize(discovery.discover_profiles(t, reuse=True))


def _works(t: Tables, matches: DataFrame) -> DataFrame:
    return materialize(analytics.list_researcher_works(t, matches))


def list_researcher_works(spark: SparkSession, root: str) -> DataFrame:
    """Works of every matched profile, written grouped by researcher into a
    bucketed folder with a manifest row per matched researcher (also those
    without works); returns the rows read back through the manifest.  Every run
    writes all researchers, so works added since the last one appear."""
    t = _t(spark, root)
    matches = _matches(t)
    works = _works(t, matches).withColumn("researcher_key", F.col("researcher_id").cast("string"))
    manifest = analytics.researcher_export_manifest(matches, works).select(
        F.col("researcher_id").cast("string").alias("researcher_key"), "title")
    export = ResearcherExport(spark, f"{_snapshot_output(spark, root, 'researcher_works')}/{new_run_id()}", {"rows": WORKS_EXPORT_SCHEMA})
    export.write({"rows": works}, manifest, "rows", rebuild=True, include_empty=True)
    return export.read("rows").select(*analytics.WORK_COLUMNS)


def researcher_export_manifest(spark, root):
    t = _t(spark, root)
    matches = _matches(t)
    return analytics.researcher_export_manifest(matches, analytics.list_researcher_works(t, matches))


def researcher_yearly_output(spark, root):
    t = _t(spark, root)
    return analytics.researcher_yearly_output(analytics.list_researcher_works(t, _matches(t)))


def researcher_h_index(spark, root):
    t = _t(spark, root)
    return analytics.researcher_h_index(analytics.list_researcher_works(t, _matches(t)))


def profile_overlap(spark, root):
    t = _t(spark, root)
    return analytics.profile_overlap(analytics.list_researcher_works(t, _matches(t)))


def field_output(spark, root):
    t = _t(spark, root)
    matches = _matches(t)
    return analytics.field_output(analytics.list_researcher_works(t, matches), matches)


def institution_output(spark, root):
    return analytics.institution_output(_t(spark, root))


def coauthor_counts(spark, root):
    t = _t(spark, root)
    return analytics.coauthor_counts(t, _matches(t))


def researcher_collaborations(spark, root):
    t = _t(spark, root)
    return analytics.researcher_collaborations(analytics.list_researcher_works(t, _matches(t)))


def coauthor_reach(spark, root):
    t = _t(spark, root)
    return analytics.coauthor_reach(t, materialize(linking.link_by_doi(t)))


def approx_coauthor_counts(spark, root):
    return analytics.approx_coauthor_counts(_t(spark, root))


def approx_citation_quantiles(spark, root):
    return analytics.approx_citation_quantiles(_t(spark, root))


def author_clusters(spark, root):
    t = _t(spark, root)
    return analytics.author_clusters(t, _matches(t))


def cross_source_agreement(spark, root):
    t = _t(spark, root)
    cw = materialize(crosswalk.build_crosswalk(t))
    return analytics.cross_source_agreement(t, cw, _matches(t))


def duplicate_doi_works(spark, root):
    return quality.duplicate_doi_works(_t(spark, root))


def catalog_doi_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Works whose DOI cannot serve as a join key; written to the works quarantine table."""
    return overwrite_table(quality.catalog_doi_rejects(_t(spark, root)), f"{output_root(spark)}/quarantine/works")


def orphan_authorships(spark: SparkSession, root: str) -> DataFrame:
    """Problems of the work-author relation; written to the validation table."""
    return overwrite_table(quality.orphan_authorships(_t(spark, root)), f"{output_root(spark)}/validation/authorships")


def profile_counter_drift(spark, root):
    return quality.profile_counter_drift(_t(spark, root))


# Learned acceptance --------------------------------------------------------------

from scholarmesh.plans import learning


def learned_link_classifier(spark, root):
    return learning.learned_link_classifier(_t(spark, root))


def learned_profile_merge(spark, root):
    return learning.learned_profile_merge(_t(spark, root))


def index_position_shifts(spark, root):
    return crosswalk.index_position_shifts(_t(spark, root))


# Impact and identity over the whole catalog ----------------------------------

from scholarmesh.plans import author_lists, identity, impact, probabilities
from scholarmesh.sources.stored_keys import store_by_key


def country_collaborations(spark, root):
    return impact.country_collaborations(_t(spark, root))


def grant_cohort_output(spark, root):
    t = _t(spark, root)
    return impact.grant_cohort_output(t, analytics.list_researcher_works(t, _matches(t)))


def normalized_citation_impact(spark, root):
    t = _t(spark, root)
    return impact.normalized_citation_impact(t, analytics.list_researcher_works(t, _matches(t)))


def align_author_lists(spark, root):
    return author_lists.align_author_lists(_t(spark, root))


def match_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Probability of each candidate pair; overwrites the table of the flags' final shares."""
    pairs, shares = probabilities.match_probabilities(_t(spark, root))
    overwrite_table(shares, f"{output_root(spark)}/match_shares")
    return pairs


def store_catalog_by_key(spark: SparkSession, root: str, buckets: int | None = None) -> DataFrame:
    """Store the work-author relation by work and by author; returns where each part lies, with its rows and keys."""
    authorships, parts = _t(spark, root).authorships, []
    for key in ("work_id", "author_id"):
        path = f"{_snapshot_output(spark, root, 'authorships_by')}/{new_run_id()}/{key}"
        stored = store_by_key(authorships, key, path, buckets or int(spark.conf.get("spark.sql.shuffle.partitions")))
        for part, rows in (("bucketed", stored.bucketed), ("busy", stored.busy)):
            parts.append(rows.agg(F.lit(key).alias("stored_by"), F.lit(part).alias("part"), F.count("*").alias("rows"),
                                  F.count_distinct(key).alias("keys"), F.lit(f"{path}/{part}").alias("path")))
    return reduce(DataFrame.union, parts)


def index_catalog_author_map(spark, root):
    return identity.index_catalog_author_map(_t(spark, root))


def resolve_papers_by_title(spark, root):
    return identity.resolve_papers_by_title(_t(spark, root))


def reconciled_author_links(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of each researcher by entered link, DOI, name search and crosswalk."""
    t = _t(spark, root)
    checked = bibliography.surname_checked_profiles(t, crosswalk.build_crosswalk(t))
    return identity.reconciled_author_links(t, linking.link_by_doi(t), _matches(t), checked)

"""Profile discovery: all catalog profiles of each researcher.

Candidates come from a token-containment name search (given name and first
surname) over profile display names and aliases, at most 25 per researcher.
They are accepted in three tiers:

1. the normalised full name equals the profile name or an alias;
2. the names are compatible and the profile is affiliated with the
   researcher's resolved employer;
3. the names are compatible both ways and the profile shares a research field
   with the researcher's anchor (first tier-1 match, else first tier-2 match).

Rejections are per researcher and profile, so one researcher's failure never
bars a profile for another.  The roll-up then gives one row per researcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.functions.identifiers import (
    catalog_institution_key, catalog_query, decimal_text, drop_bracketed, index_institution_key, index_name_part, strip_ws, url_number)
from scholarmesh.functions.names import token_list, tokens, unicode_name_key
from scholarmesh.operators.matching import names_compatible
from scholarmesh.operators.search import containment_hits, first_hits, top_k
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables

MAX_CANDIDATES = 25
RESOLVED = "RESOLVED"
MANUAL = "MANUAL_REQUIRED"


def search_name_keys(t: Tables) -> DataFrame:
    """Search names per researcher: catalog (given name + first surname) and index
    (given name; both surnames) forms, bracketed text removed from the index form."""
    base = (t.roster.where(F.col("researcher_id").isNotNull())
            .select("researcher_id", "given_name", "surname_1", "surname_2").distinct())
    return base.select(
        "*",
        catalog_query(F.col("given_name"), F.col("surname_1")).alias("catalog_query"),
        strip_ws(drop_bracketed(F.col("given_name"))).alias("index_given"),
        index_name_part(F.col("surname_1"), F.col("surname_2")).alias("index_surnames"))


def clean_institution_names(t: Tables) -> DataFrame:
    """Distinct roster employers with their catalog-style and index-style search keys."""
    return (t.roster.select("institution").where(F.col("institution").isNotNull()).distinct()
            .select("institution",
                    catalog_institution_key(F.col("institution")).alias("catalog_key"),
                    index_institution_key(F.col("institution")).alias("index_key")))


def profile_author_id(c):
    return url_number(c, "A")


def profile_names(t: Tables) -> DataFrame:
    """Every name of every profile with its discovery key and the profile's citations, from one scan."""
    display = F.array(F.struct(F.lit("display").alias("name_kind"), F.col("display_name").alias("name")))
    aliases = F.transform(F.coalesce("display_name_alternatives", F.array().cast("array<string>")),
                          lambda name: F.struct(F.lit("alias").alias("name_kind"), name.alias("name")))
    return (t.author_profiles.select(profile_author_id(F.col("id")).alias("author_id"), "cited_by_count",
                                     F.inline(F.concat(display, aliases)))
            .where(F.col("name").isNotNull()).withColumn("name_key", unicode_name_key(F.col("name"))))


def unicode_name_keys(t: Tables) -> DataFrame:
    """Discovery key of every profile name: display name and each alternative."""
    return profile_names(t).select("author_id", "name_kind", "name", "name_key")


def _queries(t: Tables) -> DataFrame:
    """Distinct (researcher_id, query tokens) of the catalog search names."""
    return (search_name_keys(t).select("researcher_id", "catalog_query").distinct()
            .withColumn("q_tokens", tokens(unicode_name_key(F.col("catalog_query"))))
            .select("researcher_id", "q_tokens").distinct())


def _searched_names(t: Tables, names: DataFrame | None) -> DataFrame:
    names = profile_names(t) if names is None else names
    return names.select("author_id", "cited_by_count", tokens(F.col("name_key")).alias("n_tokens"))


def name_search_hits(t: Tables, names: DataFrame | None = None) -> DataFrame:
    """Every (researcher_id, author_id) hit of the catalog name search, with the
    smallest number of extra name tokens and the profile's citations; no limit on
    the number of hits.  ``names`` may pass a stored :func:`profile_names` table."""
    hits = containment_hits(_queries(t), ["researcher_id", "q_tokens"], "q_tokens", _searched_names(t, names), "n_tokens")
    return hits.groupBy("researcher_id", "author_id").agg(F.min("extra_tokens").alias("extra_tokens"),
                                                          F.max("cited_by_count").alias("cited_by_count"))


def name_search_candidates(t: Tables, k: int | None = MAX_CANDIDATES, names: DataFrame | None = None) -> DataFrame:
    """Up to ``k`` (all without it) ranked candidate profiles per researcher: fewest extra tokens,
    then most citations (unknown last), then lowest author_id."""
    if k is None:
        ranked = top_k(name_search_hits(t, names), ["researcher_id"],
                       [F.asc("extra_tokens"), F.desc_nulls_last("cited_by_count"), F.asc("author_id")], k)
    else:
        ranked = first_hits(_queries(t), "researcher_id", "q_tokens", _searched_names(t, names), "author_id", "n_tokens", ["cited_by_count"], k)
    return ranked.select("researcher_id", "author_id", F.col("search_rank").cast("int"),
                         F.col("extra_tokens").cast("int"))


def namesake_counts(t: Tables) -> DataFrame:
    """Number of profiles answering each researcher's name search, before any cut."""
    hits = (name_search_hits(t).groupBy("researcher_id")
            .agg(F.count(F.lit(1)).alias("hits"),
                 F.count(F.when(F.col("extra_tokens") == 0, True)).alias("exact_hits")))
    asked = _queries(t).where(F.size("q_tokens") > 0).select("researcher_id").distinct()
    return (asked.join(hits, "researcher_id", "left")
            .select("researcher_id", F.coalesce("hits", F.lit(0)).alias("hits"),
                    F.coalesce("exact_hits", F.lit(0)).alias("exact_hits")))


def _researcher_tokens(t: Tables) -> DataFrame:
    """Researcher's full-name token list (smallest non-null full name of its rows)."""
    return (t.roster.where(F.col("researcher_id").isNotNull())
            .groupBy("researcher_id").agg(F.min("full_name").alias("full_name"))
            .select("researcher_id", token_list(unicode_name_key(F.col("full_name"))).alias("r_tokens")))


def _compatible(p_tokens: Column, r_tokens: Column) -> tuple[Column, Column]:
    """Whether a profile name passes against a roster name in written and in sorted order; null lists are empty."""
    empty = F.array().cast("array<string>")
    p, r = F.coalesce(p_tokens, empty), F.coalesce(r_tokens, empty)
    return names_compatible(p, r).alias("written_ok"), names_compatible(F.array_sort(p), F.array_sort(r)).alias("sorted_ok")


def name_compatibility(t: Tables) -> DataFrame:
    """For each candidate pair, whether the profile name passes against the roster
    name in written order and in sorted order."""
    cand = name_search_candidates(t).select("researcher_id", "author_id")
    shown = t.author_profiles.select(profile_author_id(F.col("id")).alias("author_id"), "display_name")
    shown = (shown.join(cand.select("author_id").distinct(), "author_id", "left_semi")
             .select("author_id", token_list(unicode_name_key(F.col("display_name"))).alias("p_tokens")))
    pairs = cand.join(_researcher_tokens(t), "researcher_id", "left").join(shown, "author_id", "left")
    return pairs.select("researcher_id", "author_id", *_compatible(F.col("p_tokens"), F.col("r_tokens")))


def _institution_names(t: Tables) -> DataFrame:
    return t.institutions.select(
        "institution_id", tokens(unicode_name_key(F.col("display_name"))).alias("n_tokens"))


def resolve_keys(keys: DataFrame, institutions_tokens: DataFrame) -> DataFrame:
    """Best institution for each ``institution_key``: containment search, fewest
    extra tokens then lowest id; no hit or an empty key -> MANUAL_REQUIRED."""
    q = keys.select("institution_key").distinct().withColumn(
        "q_tokens", tokens(F.coalesce(unicode_name_key(F.col("institution_key")), F.lit(""))))
    hits = containment_hits(q, ["institution_key"], "q_tokens", institutions_tokens, "n_tokens")
    best = top_k(hits, ["institution_key"], [F.asc("extra_tokens"), F.asc("institution_id")], 1, "_rank")
    return (q.join(best.select("institution_key", "institution_id"), "institution_key", "left")
            .select("institution_key", "institution_id",
                    F.when(F.col("institution_id").isNotNull(), F.lit(RESOLVED)).otherwise(F.lit(MANUAL))
                    .alias("status")))


def resolve_institutions(t: Tables) -> DataFrame:
    """Each distinct cleaned roster employer mapped to its best catalog institution."""
    keys = clean_institution_names(t).select(F.col("catalog_key").alias("institution_key"))
    return resolve_keys(keys, _institution_names(t))


def refresh_institution_lookup(t: Tables, stored: DataFrame | None = None) -> DataFrame:
    """Stored lookup rows (``is_new`` false) plus newly resolved employers whose
    key is not stored yet (``is_new`` true).  Stored entries always win."""
    stored = t.institution_lookup if stored is None else stored
    stored = stored.select("institution_key", "institution_id", "status")
    fresh = resolve_institutions(t).join(stored.select("institution_key"), "institution_key", "left_anti")
    return (stored.withColumn("is_new", F.lit(False))
            .unionByName(fresh.withColumn("is_new", F.lit(True))))


def stale_institution_lookup(t: Tables) -> DataFrame:
    """Stored lookup entries that a fresh search would now answer differently."""
    stored = t.institution_lookup.select("institution_key", F.col("institution_id").alias("stored_id"),
                                         F.col("status").alias("stored_status"))
    fresh = resolve_keys(stored, _institution_names(t)).select(
        "institution_key", F.col("institution_id").alias("fresh_id"), F.col("status").alias("fresh_status"))
    roster_keys = (clean_institution_names(t).select(F.col("catalog_key").alias("institution_key"))
                   .distinct().withColumn("in_roster", F.lit(True)))
    out = stored.join(fresh, "institution_key", "left").join(roster_keys, "institution_key", "left")
    changed = ~F.col("stored_id").eqNullSafe(F.col("fresh_id")) | ~F.col("stored_status").eqNullSafe(
        F.col("fresh_status"))
    return out.where(changed).select("institution_key", "stored_id", "stored_status", "fresh_id", "fresh_status",
                                     F.coalesce("in_roster", F.lit(False)).alias("in_roster"))


def _first_two_fields(topics):
    two = F.slice(topics, 1, 2)
    names = F.transform(two, lambda x: x["field"]["display_name"])
    return F.filter(names, lambda f: f.isNotNull())


def _flat_fields() -> list[Column]:
    stats = F.array_join(F.transform(F.map_entries("summary_stats"),
                                     lambda e: F.concat(e["key"], F.lit(": "), decimal_text(e["value"]))), ", ")
    return [
        profile_author_id(F.col("id")).alias("author_id"), F.col("display_name"),
        F.col("display_name_alternatives").alias("aliases"),
        F.get(F.col("topics"), 0)["field"]["display_name"].alias("field"),
        F.try_element_at("ids", F.lit("orcid")).alias("orcid"),
        F.try_element_at("ids", F.lit("index")).alias("index_ref"),
        F.col("works_count"), F.col("cited_by_count"),
        F.coalesce(stats, F.lit("")).alias("summary_stats")]


def flatten_author_profiles(t: Tables) -> DataFrame:
    """One flat row per profile: name, aliases, first field, ORCID, index
    reference, counters and the statistics as 'key: value' text."""
    return t.author_profiles.select(*_flat_fields())


DISCOVERY_COLUMNS = ["researcher_id", "author_id", "display_name", "aliases", "field", "orcid", "index_ref",
                     "works_count", "cited_by_count", "summary_stats", "match_tier", "search_rank"]


def _known_of_researchers(t: Tables, lookup: DataFrame) -> DataFrame:
    """Per researcher: full-name tokens, keys of all full names and institution ids of all employers."""
    rows = t.roster.where(F.col("researcher_id").isNotNull())
    keys = (rows.select("researcher_id", strip_ws(unicode_name_key(F.col("full_name"))).alias("key"))
            .groupBy("researcher_id").agg(F.collect_set(F.when(F.col("key") != "", F.col("key"))).alias("r_keys")))
    resolved = lookup.where((F.col("status") == RESOLVED) & F.col("institution_id").isNotNull())
    employers = (rows.select("researcher_id", catalog_institution_key(F.col("institution")).alias("institution_key")).distinct()
                 .join(resolved.select("institution_key", "institution_id"), "institution_key")
                 .groupBy("researcher_id").agg(F.collect_set("institution_id").alias("employers")))
    return _researcher_tokens(t).join(keys, "researcher_id").join(employers, "researcher_id", "left")


def _known_of_profiles(t: Tables, names: DataFrame, wanted: DataFrame) -> DataFrame:
    """Per profile in ``wanted``: its flat fields, name tokens, name keys, institutions and first two research fields."""
    key = strip_ws(F.col("name_key"))
    keys = (names.join(wanted, "author_id", "left_semi").groupBy("author_id")
            .agg(F.collect_set(F.when(key != "", key)).alias("p_keys"),
                 F.max(F.when(F.col("name_kind") == "display", F.col("name_key"))).alias("display_key")))
    profiles = t.author_profiles.select(*_flat_fields(), F.col("affiliations.institution.id").alias("institutions"),
                                        _first_two_fields(F.col("topics")).alias("fields"))
    return (profiles.join(wanted, "author_id", "left_semi").join(keys, "author_id", "left")
            .withColumn("p_tokens", token_list(F.col("display_key"))))


def judged_candidates(t: Tables, lookup: DataFrame | None = None, reuse: bool = False) -> DataFrame:
    """Every candidate pair with its profile's flat fields and what speaks for it.

    ``same_name`` and ``same_employer`` are never null; ``match_tier`` is 1, 2 or 3, or null
    for a rejected pair; ``fields`` are the profile's first two research fields.  Each
    candidate meets its profile once, all tests are columns, and the anchor is a minimum over
    the researcher's candidates (25 at most).  With ``reuse``, names, candidates and the result are
    written below the shared checkpoint folder, so that the search runs once."""
    keep = materialize if reuse else lambda df: df
    lookup = refresh_institution_lookup(t) if lookup is None else lookup
    names = keep(profile_names(t))
    candidates = keep(name_search_candidates(t, names=names).drop("extra_tokens"))
    pairs = (candidates.join(_known_of_researchers(t, lookup), "researcher_id", "left")
             .join(_known_of_profiles(t, names, candidates.select("author_id").distinct()), "author_id"))
    never = F.lit(False)
    tested = pairs.select(
        *pairs.columns, *_compatible(F.col("p_tokens"), F.col("r_tokens")),
        F.coalesce(F.arrays_overlap("p_keys", "r_keys"), never).alias("same_name"),
        F.coalesce(F.arrays_overlap("institutions", "employers"), never).alias("same_employer"))
    early = tested.withColumn("early_tier", F.when(F.col("same_name"), 1).when(F.col("written_ok") & F.col("same_employer"), 2))
    anchor = F.min(F.when(F.col("early_tier").isNotNull(), F.struct("early_tier", "search_rank", "fields")))
    usable = F.filter("fields", lambda field: strip_ws(field) != "")
    topical = F.col("written_ok") & F.col("sorted_ok") & F.arrays_overlap(usable, F.col("anchor.fields"))
    judged = (early.withColumn("anchor", anchor.over(Window.partitionBy("researcher_id")))
              .withColumn("match_tier", F.coalesce("early_tier", F.when(topical, 3))))
    return keep(judged.select("researcher_id", "search_rank", "match_tier", "same_name", "same_employer", "fields",
                              *[c for c in DISCOVERY_COLUMNS if c not in ("researcher_id", "search_rank", "match_tier")]))


def tier_matches(judged: DataFrame, tier: int) -> DataFrame:
    """Pairs that were accepted in one tier."""
    return judged.where(F.col("match_tier") == tier).select("researcher_id", "author_id", "search_rank")


def anchor_profiles(judged: DataFrame) -> DataFrame:
    """Each researcher's first exact match in search order, or else first institution match."""
    early = judged.where(F.col("match_tier") < 3)
    first = early.groupBy("researcher_id").agg(F.min(F.struct("match_tier", "search_rank", "author_id", "fields")).alias("a"))
    return first.select("researcher_id", "a.author_id", "a.match_tier",
                        F.coalesce("a.fields", F.array().cast("array<string>")).alias("fields"))


def discover_profiles(t: Tables, lookup: DataFrame | None = None, reuse: bool = False) -> DataFrame:
    """Accepted profiles per researcher with their flattened fields, or one
    all-null row for a researcher with none."""
    matched = judged_candidates(t, lookup, reuse).where(F.col("match_tier").isNotNull())
    researchers = t.roster.select("researcher_id").where(F.col("researcher_id").isNotNull()).distinct()
    return researchers.join(matched, "researcher_id", "left").select(*DISCOVERY_COLUMNS)


def compile_researchers(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    """One row per researcher: matched profile list, first ORCID by (tier, rank),
    summed works and citations (null as 0, 0 when unmatched)."""
    m = discover_profiles(t) if matches is None else matches
    roll = m.groupBy("researcher_id").agg(
        F.sort_array(F.collect_set("author_id")).alias("author_ids"),
        F.min_by("orcid", F.when(F.col("orcid").isNotNull(), F.struct("match_tier", "search_rank"))).alias("_o"),
        F.sum(F.coalesce("works_count", F.lit(0))).alias("works_count"),
        F.sum(F.coalesce("cited_by_count", F.lit(0))).alias("cited_by_count"))
    roster = (t.roster.where(F.col("researcher_id").isNotNull())
              .groupBy("researcher_id")
              .agg(F.min(F.struct("full_name", "institution", "index_author_id")).alias("r")))
    out = roster.join(roll, "researcher_id", "left")
    return out.select(
        "researcher_id", F.col("r.full_name").alias("full_name"), F.col("r.institution").alias("institution"),
        F.col("r.index_author_id").alias("index_author_id"),
        F.coalesce("author_ids", F.array().cast("array<bigint>")).alias("author_ids"),
        F.col("_o").alias("orcid"),
        F.coalesce("works_count", F.lit(0)).cast("bigint").alias("works_count"),
        F.coalesce("cited_by_count", F.lit(0)).cast("bigint").alias("cited_by_count"))


def compiled_preview(t: Tables, n: int = 5) -> DataFrame:
    """The first ``n`` compiled researchers by ID."""
    return (compile_researchers(t, discover_profiles(t, reuse=True)).orderBy("researcher_id").limit(n)
            .select("researcher_id", "author_ids", "orcid", "works_count", "cited_by_count"))

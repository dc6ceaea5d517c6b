"""Publication roll-ups over matched profiles, collaboration measures and
catalog validation jobs.

``list_researcher_works`` is the hub: one row per researcher, matched profile
and work.  The other roll-ups deduplicate works per researcher (or field, or
institution) before summing, so a work shared by two profiles is counted once
there, while ``list_researcher_works`` itself keeps one row per profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from scholarmesh.functions.names import strip_ws
from scholarmesh.operators.graph import coauthor_hll, connected_components
from scholarmesh.operators.joins import restrict_to_keys
from scholarmesh.plans.discovery import discover_profiles, profile_author_id
from scholarmesh.plans.linking import HUB_AUTHORS, link_by_doi
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables

WORK_COLUMNS = ["researcher_id", "author_id", "work_id", "title", "doi", "publication_year", "type",
                "cited_by_count"]


def list_researcher_works(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    """Every work of every matched profile, per researcher and profile; citations null -> 0."""
    m = discover_profiles(t) if matches is None else matches
    pairs = m.where(F.col("author_id").isNotNull()).select("researcher_id", "author_id").distinct()
    auth = restrict_to_keys(t.authorships.select("author_id", "work_id"), pairs, "author_id").distinct()
    rows = pairs.join(auth, "author_id", "inner")
    works = restrict_to_keys(t.works.select("work_id", "title", "doi", "publication_year", "type",
                                            "cited_by_count"), rows, "work_id")
    return (rows.join(works, "work_id", "left")
            .withColumn("cited_by_count", F.coalesce("cited_by_count", F.lit(0)).cast("bigint"))
            .select(*WORK_COLUMNS))


def researcher_export_manifest(matches: DataFrame, works: DataFrame) -> DataFrame:
    """Label, title text and row count of each matched researcher's works export."""
    m = matches.where(F.col("author_id").isNotNull())
    label = (m.groupBy("researcher_id")
             .agg(F.min_by("display_name", F.struct("match_tier", "search_rank", "author_id")).alias("n"))
             .select("researcher_id", F.coalesce("n", F.lit("")).alias("label_name")))
    counts = works.groupBy("researcher_id").agg(F.count(F.lit(1)).alias("row_count"))
    rid = F.col("researcher_id").cast("string")
    name_id = strip_ws(F.translate(F.concat(F.col("label_name"), F.lit("_"), rid), "/\\", "__"))
    return (label.join(counts, "researcher_id", "left")
            .select("researcher_id", name_id.alias("name_id"),
                    F.concat(F.lit("Investigator: "), F.col("label_name"), F.lit(" | id: "), rid).alias("title"),
                    F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def _distinct_works(works: DataFrame, by: list[str]) -> DataFrame:
    return works.select(*by, "work_id", "cited_by_count").dropDuplicates(by + ["work_id"])


def researcher_yearly_output(works: DataFrame) -> DataFrame:
    """Distinct works and their citations per researcher and publication year."""
    d = _distinct_works(works.select("researcher_id", "work_id", "publication_year", "cited_by_count"),
                        ["researcher_id", "publication_year"])
    return d.groupBy("researcher_id", "publication_year").agg(
        F.count(F.lit(1)).alias("works"), F.sum(F.coalesce("cited_by_count", F.lit(0))).cast("bigint").alias("citations"))


def researcher_h_index(works: DataFrame) -> DataFrame:
    """h-index over each researcher's distinct works.

    Works are first counted per (researcher, citation value); a running count
    from the most cited value down gives, for each value ``c``, the number of
    works with at least ``c`` citations, and h is the largest ``min(c, n(c))``.
    The window runs over distinct citation values, not over works."""
    d = _distinct_works(works, ["researcher_id"]).withColumn("c", F.coalesce("cited_by_count", F.lit(0)))
    per_value = d.groupBy("researcher_id", "c").agg(F.count(F.lit(1)).alias("k"))
    w = Window.partitionBy("researcher_id").orderBy(F.desc("c")).rowsBetween(Window.unboundedPreceding, 0)
    per_value = per_value.withColumn("n_at_least", F.sum("k").over(w))
    return per_value.groupBy("researcher_id").agg(
        F.sum("k").alias("n_works"), F.sum(F.col("k") * F.col("c")).cast("bigint").alias("total_citations"),
        F.max(F.least("c", "n_at_least")).cast("int").alias("h_index"))


def profile_overlap(works: DataFrame) -> DataFrame:
    """Works a researcher holds through two or more matched profiles."""
    g = works.groupBy("researcher_id", "work_id").agg(
        F.sort_array(F.collect_set("author_id")).alias("author_ids"), F.max("cited_by_count").alias("cited_by_count"))
    return g.where(F.size("author_ids") >= 2)


def field_output(works: DataFrame, matches: DataFrame) -> DataFrame:
    """Researchers, distinct works and citations per research field of the matched profiles."""
    fields = matches.where(F.col("author_id").isNotNull()).select("researcher_id", "author_id", "field").distinct()
    rows = works.join(fields, ["researcher_id", "author_id"], "inner")
    researchers = rows.groupBy("field").agg(F.count_distinct("researcher_id").alias("researchers"))
    d = _distinct_works(rows, ["field"]).groupBy("field").agg(
        F.count(F.lit(1)).alias("works"), F.sum(F.coalesce("cited_by_count", F.lit(0))).cast("bigint").alias("citations"))
    return researchers.join(d, researchers["field"].eqNullSafe(d["field"]), "inner").select(
        researchers["field"], "researchers", "works", "citations")


def institution_output(t: Tables) -> DataFrame:
    """Affiliated profiles, distinct works and citations per catalog institution."""
    inst = t.institutions.select("institution_id", "display_name")
    aff = (t.author_profiles.select(profile_author_id(F.col("id")).alias("author_id"),
                                    F.explode("affiliations").alias("a"))
           .select("author_id", F.col("a.institution.id").alias("institution_id"))
           .join(inst.select("institution_id"), "institution_id", "left_semi").distinct())
    profiles = aff.groupBy("institution_id").agg(F.count(F.lit(1)).alias("profiles"))
    iw = (aff.join(t.authorships.select("author_id", "work_id").where(F.col("work_id").isNotNull()), "author_id")
          .select("institution_id", "work_id").distinct())
    cites = t.works.select("work_id", "cited_by_count")
    works = (iw.join(cites, "work_id", "left").groupBy("institution_id")
             .agg(F.count(F.lit(1)).alias("works"),
                  F.sum(F.coalesce("cited_by_count", F.lit(0))).cast("bigint").alias("citations")))
    return (inst.join(profiles, "institution_id", "left").join(works, "institution_id", "left")
            .select("institution_id", "display_name",
                    F.coalesce("profiles", F.lit(0)).cast("bigint").alias("profiles"),
                    F.coalesce("works", F.lit(0)).cast("bigint").alias("works"),
                    F.coalesce("citations", F.lit(0)).cast("bigint").alias("citations")))


def coauthor_counts(t: Tables, matches: DataFrame, hub_authors: int = HUB_AUTHORS) -> DataFrame:
    """Distinct co-authors (excluding the researcher's own profiles) and the number
    of the researcher's works that have any, per matched researcher.

    Namesakes often match the same profiles and then have the same co-authors, so each set of
    profiles is counted once.  The authors of works with at least ``hub_authors`` authors are
    listed once for each set of such works and not for everybody who is on them."""
    own = matches.where(F.col("author_id").isNotNull()).groupBy("researcher_id").agg(F.sort_array(F.collect_set("author_id")).alias("profiles"))
    own = materialize(own, "own-profiles")
    sets = materialize(own.groupBy("profiles").agg(F.min("researcher_id").alias("set_id")), "profile-sets")
    members = sets.select("set_id", F.explode("profiles").alias("author_id"))
    auth = t.authorships.select("work_id", "author_id").where(F.col("author_id").isNotNull() & F.col("work_id").isNotNull())
    held = restrict_to_keys(auth, members, "author_id").distinct()
    on_works = restrict_to_keys(auth, held, "work_id").distinct()
    sizes = on_works.groupBy("work_id").agg(F.count(F.lit(1)).alias("authors"))
    works = materialize(members.join(held, "author_id").groupBy("set_id", "work_id").agg(F.count(F.lit(1)).alias("own"))
                        .join(sizes, "work_id"), "works-of-sets")
    is_hub = F.col("authors") >= hub_authors

    hubs = works.where(is_hub).groupBy("set_id").agg(F.sort_array(F.collect_set("work_id")).alias("hubs"))
    on_hubs = (hubs.select("hubs").distinct().select("hubs", F.explode("hubs").alias("work_id")).join(auth, "work_id")
               .select("hubs", "author_id").distinct())
    near = (works.where(~is_hub).select("set_id", "work_id").join(on_works, "work_id").select("set_id", "author_id").distinct()
            .join(hubs, "set_id", "left").join(on_hubs, ["hubs", "author_id"], "left_anti"))
    # Everybody on the works of a set: its own profiles that have works are among them.
    parts = (near.groupBy("set_id").agg(F.count(F.lit(1)).alias("n"))
             .unionByName(hubs.join(on_hubs.groupBy("hubs").agg(F.count(F.lit(1)).alias("n")), "hubs").select("set_id", "n"))
             .unionByName(members.join(held.select("author_id").distinct(), "author_id").groupBy("set_id").agg((-F.count(F.lit(1))).alias("n"))))
    coauthors = parts.groupBy("set_id").agg(F.sum("n").alias("coauthors"))
    shared = works.where("authors > own").groupBy("set_id").agg(F.count(F.lit(1)).alias("works"))
    return (own.join(sets, "profiles").join(coauthors, "set_id", "left").join(shared, "set_id", "left")
            .select("researcher_id", F.coalesce("coauthors", F.lit(0)).alias("coauthors"),
                    F.coalesce("works", F.lit(0)).alias("works")))


def researcher_collaborations(works: DataFrame) -> DataFrame:
    """Pairs of researchers sharing works, with shared works and their citations.

    The self-join runs on (researcher, work) pairs deduplicated first; its size
    is the number of researcher pairs per shared work, i.e. the output itself."""
    d = works.select("researcher_id", "work_id", "cited_by_count").dropDuplicates(["researcher_id", "work_id"])
    a = d.select(F.col("researcher_id").alias("researcher_a"), "work_id", "cited_by_count")
    b = d.select(F.col("researcher_id").alias("researcher_b"), "work_id")
    pairs = a.join(b, "work_id").where(F.col("researcher_a") < F.col("researcher_b"))
    return pairs.groupBy("researcher_a", "researcher_b").agg(
        F.count(F.lit(1)).alias("shared_works"),
        F.sum(F.coalesce("cited_by_count", F.lit(0))).cast("bigint").alias("shared_citations"))


def _sig(c):
    return F.array_join(F.array_sort(F.collect_set(c).cast("array<string>")), ",")


def coauthor_reach(t: Tables, links: DataFrame | None = None, hub_authors: int = HUB_AUTHORS) -> DataFrame:
    """Distinct catalog authors within one and within two co-authorship steps of
    each researcher's DOI-linked author (the author itself not counted).

    Exact, without walking huge author lists once per researcher.  Works with at
    least ``hub_authors`` authors are hubs.  With N1[s] = authors of the seed's
    works and N2[s] = authors of the works of N1[s]:

    * N1[s] = (authors of the seed's hubs) + Q[s], Q[s] = authors of its small works;
    * N2[s] = B[s] + Y[s], where B[s] joins, for each hub of the seed, the authors
      two steps from that hub, and for each hub of an author in Q[s], that hub's
      authors; Y[s] = authors of the small works of Q[s].

    The hub parts depend only on a seed's set of hubs (its signature), so they
    are built once per distinct signature and shared; only the small-work parts
    are enumerated per seed.  Each count is |shared| + |own part not in shared|."""
    links = link_by_doi(t) if links is None else links
    seeds = links.where(F.col("author_id").isNotNull()).select("researcher_id", F.col("author_id").alias("seed"))
    seed_ids = seeds.select("seed").distinct()
    auth = t.authorships.select("work_id", "author_id").where(
        F.col("author_id").isNotNull() & F.col("work_id").isNotNull()).distinct()
    hubs = auth.groupBy("work_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= hub_authors).select(
        F.col("work_id").alias("hub"))
    hub_auth = auth.join(hubs.withColumnRenamed("hub", "work_id"), "work_id", "left_semi").withColumnRenamed(
        "work_id", "hub")
    small = auth.join(hubs.withColumnRenamed("hub", "work_id"), "work_id", "left_anti")

    # Hub-level sets, once per hub: A(h) and the authors two steps from h.
    hub_works = (hub_auth.join(auth.withColumnRenamed("work_id", "w2"), "author_id")
                 .select("hub", "w2").distinct())
    two_from_hub = (hub_works.join(auth.withColumnRenamed("work_id", "w2"), "w2")
                    .select("hub", "author_id").distinct())

    # Per seed: its hubs, its small-work co-authors Q, their hubs, and Y.
    seed_hubs = hub_auth.join(seed_ids.withColumnRenamed("seed", "author_id"), "author_id").select(
        F.col("author_id").alias("seed"), "hub")
    has_work = auth.select(F.col("author_id").alias("seed")).join(seed_ids, "seed", "left_semi").distinct()
    q = (small.join(seed_ids.withColumnRenamed("seed", "author_id"), "author_id")
         .select(F.col("author_id").alias("seed"), "work_id")
         .join(small.withColumnRenamed("author_id", "a"), "work_id").select("seed", "a").distinct())
    q_hubs = (q.join(hub_auth.withColumnRenamed("author_id", "a"), "a").select("seed", "hub").distinct())
    y = (q.join(small.withColumnRenamed("author_id", "a"), "a").select("seed", "work_id").distinct()
         .join(small, "work_id").select("seed", "author_id").distinct())

    sig = (seed_ids.join(seed_hubs.groupBy("seed").agg(_sig("hub").alias("sig1")), "seed", "left")
           .join(q_hubs.groupBy("seed").agg(_sig("hub").alias("sig2")), "seed", "left")
           .select("seed", F.coalesce("sig1", F.lit("")).alias("sig1"), F.coalesce("sig2", F.lit("")).alias("sig2")))
    sigs = sig.select("sig1", "sig2").distinct()
    hub_list = lambda c: F.explode(F.transform(F.filter(F.split(c, ","), lambda x: x != ""),
                                               lambda x: x.cast("bigint")))
    b1 = (sigs.select("sig1", hub_list(F.col("sig1")).alias("hub")).distinct()
          .join(hub_auth, "hub").select("sig1", "author_id").distinct())
    b2 = (sigs.select("sig1", "sig2", hub_list(F.col("sig1")).alias("hub")).join(two_from_hub, "hub")
          .select("sig1", "sig2", "author_id")
          .unionByName(sigs.select("sig1", "sig2", hub_list(F.col("sig2")).alias("hub")).join(hub_auth, "hub")
                       .select("sig1", "sig2", "author_id"))
          .distinct())
    b1_n = b1.groupBy("sig1").agg(F.count(F.lit(1)).alias("b1"))
    b2_n = b2.groupBy("sig1", "sig2").agg(F.count(F.lit(1)).alias("b2"))
    q_extra = (q.withColumnRenamed("a", "author_id").join(sig, "seed")
               .join(b1, ["sig1", "author_id"], "left_anti")
               .groupBy("seed").agg(F.count(F.lit(1)).alias("q_extra")))
    y_extra = (y.join(sig, "seed").join(b2, ["sig1", "sig2", "author_id"], "left_anti")
               .groupBy("seed").agg(F.count(F.lit(1)).alias("y_extra")))
    per_seed = (sig.join(b1_n, "sig1", "left").join(b2_n, ["sig1", "sig2"], "left")
                .join(q_extra, "seed", "left").join(y_extra, "seed", "left")
                .join(has_work.withColumn("own", F.lit(1)), "seed", "left"))
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    per_seed = per_seed.select(
        "seed",
        F.greatest(z("b1") + z("q_extra") - z("own"), F.lit(0)).cast("bigint").alias("reach_1"),
        F.greatest(z("b2") + z("y_extra") - z("own"), F.lit(0)).cast("bigint").alias("reach_2"))
    return seeds.join(per_seed, "seed", "left").select(
        "researcher_id", F.col("seed").alias("author_id"),
        z("reach_1").cast("bigint").alias("reach_1"), z("reach_2").cast("bigint").alias("reach_2"))


def approx_coauthor_counts(t: Tables, lg_k: int = 13) -> DataFrame:
    """Approximate distinct co-authors of every catalog author (HLL sketches)."""
    return coauthor_hll(t.authorships, lg_k)


def approx_citation_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of citations per publication year
    (rank error at most n / accuracy), with the exact count."""
    w = t.works.where(F.col("cited_by_count").isNotNull())
    q = F.percentile_approx("cited_by_count", [0.5, 0.9], accuracy)
    return (w.groupBy("publication_year").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("publication_year", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def author_clusters(t: Tables, matches: DataFrame | None = None) -> DataFrame:
    """Profiles of one person: components of profiles joined by a shared researcher
    match, ORCID or index reference."""
    m = discover_profiles(t) if matches is None else matches
    by_researcher = m.where(F.col("author_id").isNotNull()).select(
        F.col("author_id").alias("node"), F.concat(F.lit("r:"), F.col("researcher_id").cast("string")).alias("group"))
    p = t.author_profiles.select(profile_author_id(F.col("id")).alias("node"),
                                 F.try_element_at("ids", F.lit("orcid")).alias("orcid"),
                                 F.try_element_at("ids", F.lit("index")).alias("index_ref"))
    by_orcid = p.where(F.col("orcid").isNotNull()).select("node", F.concat(F.lit("o:"), "orcid").alias("group"))
    by_index = p.where(F.col("index_ref").isNotNull()).select("node", F.concat(F.lit("i:"), "index_ref").alias("group"))
    members = by_researcher.unionByName(by_orcid).unionByName(by_index)
    sizes = members.groupBy("group").agg(F.count_distinct("node").alias("k"))
    linked = members.join(sizes.where(F.col("k") >= 2), "group", "left_semi")
    comp = connected_components(linked)
    size = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(size, "component").select(F.col("node").alias("author_id"),
                                               F.col("component").alias("cluster_id"), "size")


def cross_source_agreement(t: Tables, crosswalk: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of crosswalk rows whose author is also a discovered profile of the researcher."""
    from scholarmesh.functions.identifiers import parse_list_file_name
    keys = (t.publication_lists.select("file_name").distinct()
            .select(F.col("file_name"), parse_list_file_name(F.col("file_name")).alias("p"))
            .select(F.col("p.researcher_key").alias("researcher_key"),
                    F.col("p.index_author_id").alias("index_author_id"))
            .where(F.col("researcher_key").isNotNull()).distinct())
    tie = (t.roster.where(F.col("researcher_id").isNotNull() & F.col("index_author_id").isNotNull())
           .select("researcher_id", "index_author_id").distinct().join(keys, "index_author_id"))
    rows = crosswalk.where(F.col("author_id").isNotNull()).select("researcher_key", "author_id")
    mine = matches.where(F.col("author_id").isNotNull()).select("researcher_id", "author_id").distinct() \
        .withColumn("agree", F.lit(1))
    joined = tie.join(rows, "researcher_key").join(mine, ["researcher_id", "author_id"], "left")
    return joined.groupBy("researcher_id", "researcher_key").agg(
        F.count(F.lit(1)).alias("rows"), F.count("agree").alias("agreeing")).withColumn(
        "share", F.col("agreeing") / F.col("rows"))

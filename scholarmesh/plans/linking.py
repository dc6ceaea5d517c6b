"""DOI linking: which author of a researcher's known paper is the researcher?

Each roster row names a DOI.  The works with that DOI, their authorships and
the authors' names and aliases are read (only those rows, by semi-joins), the
researcher's name is scored against every co-author name, and the best author
is kept per researcher.  Below a score of 90 the author fields are hidden.
The same building blocks fill missing links in the roster by name search.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scholarmesh.functions.identifiers import (
    catalog_author_url, coerce_author_link, doi_url, index_identifier)
from scholarmesh.functions.names import ascii_name_key, fold_accents, strip_ws, tokens
from scholarmesh.operators.aggregates import group_aliases
from scholarmesh.operators.joins import expand_to_authorships, probably_wanted, restrict_to_keys
from scholarmesh.operators.assignment import one_to_one
from scholarmesh.operators.search import containment_hits, first_hits, top_k
from scholarmesh.operators.similarity import score_pairs, similar_names
from scholarmesh.session import materialize
from scholarmesh.sources.tables import Tables

LINK_THRESHOLD = 90
HUB_AUTHORS = 1000


def _doi_key(c):
    return F.trim(c)


def distinct_roster_dois(t: Tables) -> DataFrame:
    """Distinct trimmed, non-empty roster DOIs (case kept) with the number of roster rows naming each."""
    return (t.roster.select(_doi_key(F.col("doi")).alias("doi"))
            .where(F.col("doi").isNotNull() & (F.col("doi") != ""))
            .groupBy("doi").agg(F.count(F.lit(1)).alias("n_rows")))


def works_for_roster_dois(t: Tables) -> DataFrame:
    """Works whose trimmed DOI equals a trimmed roster DOI (each work once)."""
    keys = t.roster.select(_doi_key(F.col("doi")).alias("_doi")).where(F.col("_doi").isNotNull())
    works = t.works.withColumn("_doi", _doi_key(F.col("doi")))
    return restrict_to_keys(works, keys, "_doi").drop("_doi")


def ascii_name_keys(t: Tables) -> DataFrame:
    """DOI-linking match key of every catalog author name."""
    return t.authors.select("author_id", "display_name", ascii_name_key(F.col("display_name")).alias("name_key"))


def folded_names(t: Tables) -> DataFrame:
    """Accent-folded, lower-cased display name of every catalog author (surname-check form)."""
    return t.authors.select("author_id", "display_name", fold_accents(F.col("display_name")).alias("folded"))


def grouped_aliases(t: Tables) -> DataFrame:
    """All aliases of each author as a sorted list and a display string."""
    return group_aliases(t.author_aliases, t.authors)


def _roster_works(t: Tables, roster: DataFrame) -> DataFrame:
    """Roster rows joined to the works carrying their DOI (left join, trimmed keys, case kept)."""
    rows = roster.withColumn("_doi", _doi_key(F.col("doi")))
    works = restrict_to_keys(t.works.select("work_id", _doi_key(F.col("doi")).alias("_doi")), rows, "_doi")
    return rows.join(works, "_doi", "left").drop("_doi")


def _authorships(t: Tables) -> DataFrame:
    return t.authorships.select("work_id", "author_id", "author_position", "author_seq")


def roster_coauthors(t: Tables) -> DataFrame:
    """Every roster row expanded to every authorship of its DOI's works, with
    names and aliases, unscored.  Rows without a work or authors stay once."""
    rows = _roster_works(t, t.roster.select("researcher_id", "full_name", "doi"))
    expanded = materialize(expand_to_authorships(rows, _authorships(t)))
    authors = restrict_to_keys(t.authors.select("author_id", "display_name"), expanded, "author_id")
    aliases = group_aliases(restrict_to_keys(t.author_aliases, expanded, "author_id"), authors)
    return (expanded.join(authors, "author_id", "left")
            .join(aliases.select("author_id", "aliases"), "author_id", "left")
            .select("researcher_id", "full_name", "doi", "work_id", "author_id", "author_position",
                    "author_seq", "display_name", "aliases"))


def _author_names(t: Tables, author_ids: DataFrame, split_aliases: bool = False) -> DataFrame:
    """Long table (author_id, name, name_rank) of display names (rank 0) and
    non-null aliases (rank 1) of the given authors; aliases whole, or cut at commas."""
    names = (restrict_to_keys(t.authors, author_ids, "author_id")
             .select("author_id", F.col("display_name").alias("name"), F.lit(0).alias("name_rank"))
             .where(F.col("name").isNotNull()))
    alias = F.explode(F.split("alias", ",")) if split_aliases else F.col("alias")
    aliases = (restrict_to_keys(t.author_aliases, author_ids, "author_id")
               .where(F.col("alias").isNotNull())
               .select("author_id", alias.alias("name"), F.lit(1).alias("name_rank")))
    return names.unionByName(aliases)


def alias_name_scores(t: Tables, split_aliases: bool = False) -> DataFrame:
    """Best score of each researcher name against each co-author of their paper,
    over the co-author's display name and every alias, with the name that gave it.

    With ``split_aliases``, the parts of an alias between commas are names of their own:
    ``Ruiz, Ana`` then also gives ``Ruiz``, which fits every Ruiz."""
    rows = _roster_works(t, t.roster.where(F.col("researcher_id").isNotNull())
                         .select("researcher_id", "full_name", "doi"))
    pairs = (rows.join(_authorships(t).select("work_id", "author_id").where(F.col("author_id").isNotNull()),
                       "work_id", "inner")
             .select("researcher_id", "full_name", "author_id").distinct())
    names = _author_names(t, pairs, split_aliases).withColumn("name_key", ascii_name_key(F.col("name")))
    keyed = pairs.withColumn("full_key", ascii_name_key(F.col("full_name")))
    scored = score_pairs(keyed.join(names, "author_id", "inner"), "full_key", "name_key")
    best = (scored.groupBy("researcher_id", "full_name", "author_id")
            .agg(F.min_by(F.struct("score", "name"),
                          F.struct((-F.col("score")).alias("s"), "name_rank", "name")).alias("b")))
    best = best.select(*[F.col(c).alias(f"_{c}") for c in ("researcher_id", "full_name", "author_id")], "b")
    same = ((F.col("researcher_id") == F.col("_researcher_id")) & (F.col("author_id") == F.col("_author_id"))
            & F.col("full_name").eqNullSafe(F.col("_full_name")))  # a researcher may have no full name
    return (keyed.join(best, same, "left")
            .select("researcher_id", "full_name", "author_id",
                    F.col("b.name").alias("best_name"),
                    F.coalesce(F.col("b.score"), F.lit(0)).alias("best_score")))


def score_name_pairs(t: Tables) -> DataFrame:
    """Token-set score of every roster name and co-author display name sharing a DOI."""
    rows = _roster_works(t, t.roster.where(F.col("researcher_id").isNotNull())
                         .select("researcher_id", "full_name", "doi"))
    pairs = rows.join(_authorships(t).select("work_id", "author_id").where(F.col("author_id").isNotNull()),
                      "work_id", "inner")
    pairs = (pairs.join(t.authors.select("author_id", "display_name"), "author_id", "inner")
             .select("researcher_id", "full_name", "author_id", "display_name").distinct()
             .withColumn("a", ascii_name_key(F.col("full_name")))
             .withColumn("b", ascii_name_key(F.col("display_name"))))
    return score_pairs(pairs, "a", "b").select("researcher_id", "full_name", "author_id", "display_name",
                                                F.col("score").cast("int"))


def _scored_candidates(t: Tables, roster: DataFrame, split_aliases: bool = False) -> DataFrame:
    """All authorships of the works with each researcher's DOI(s), with the name's ``score``.

    A row without a work or authors is a candidate with a score of 0."""
    rows = materialize(_roster_works(t, roster.where(F.col("researcher_id").isNotNull())
                                     .select("researcher_id", "full_name", "doi")), "roster-works")
    cand = materialize(expand_to_authorships(rows, _authorships(t)))
    authored = cand.select("author_id").where(F.col("author_id").isNotNull())
    names = _author_names(t, authored, split_aliases).withColumn("name_key", ascii_name_key(F.col("name")))
    keys = (cand.where(F.col("author_id").isNotNull()).select("full_name", "author_id").distinct()
            .withColumn("full_key", ascii_name_key(F.col("full_name"))))
    scored = (score_pairs(keys.join(names, "author_id", "inner"), "full_key", "name_key")
              .groupBy("full_name", "author_id").agg(F.max("score").alias("score")))
    same = (cand["author_id"] == scored["author_id"]) & cand["full_name"].eqNullSafe(scored["full_name"])
    return cand.join(scored, same, "left").select(cand["*"], F.coalesce(scored["score"], F.lit(0)).cast("int").alias("score"))


CANDIDATE_ORDER = ["author_id", "work_id", "author_seq", "doi", "full_name", "author_position"]


def candidate_rank() -> Column:
    """A candidate as a struct that is smaller the better it is: highest score, then the fields of
    CANDIDATE_ORDER ascending, nulls last."""
    fields = [part for c in CANDIDATE_ORDER for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    return F.struct((-F.col("score")).alias("minus_score"), *fields)


AUTHORSHIP_FIELDS = ["author_id", "author_seq", "author_position"]


def _first_authorship() -> Column:
    """The authorship that comes first among equals: smallest fields in the order of CANDIDATE_ORDER, nulls last."""
    return F.min(F.struct(*[part for c in AUTHORSHIP_FIELDS for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))


def _fitting_keys(asked: DataFrame, keys: DataFrame) -> DataFrame:
    """Those of ``asked`` (``full_key``, ``work_id``) with the ``first`` authorship of each name on the work
    (``keys``) that contains all their tokens or has no others: such names score 100.

    The work is one more token, so that names meet only within it."""
    on_work = lambda c: F.array_append(tokens(F.col(c)), F.concat(F.lit("work "), F.col("work_id").cast("string")))
    named = lambda df, c: df.where(F.size(tokens(F.col(c))) > 0)
    q = named(asked, "full_key").select("full_key", F.col("work_id").alias("asked_work"), on_work("full_key").alias("q_tokens"))
    n = named(keys, "name_key").select("name_key", "work_id", "first", on_work("name_key").alias("n_tokens"))
    longer = containment_hits(q, ["full_key", "asked_work"], "q_tokens", n, "n_tokens")
    shorter = containment_hits(n, ["name_key", "work_id"], "n_tokens", q, "q_tokens")
    return longer.select("full_key", "work_id", "first").unionByName(shorter.select("full_key", "work_id", "first"))


def best_candidates(t: Tables, roster: DataFrame, split_aliases: bool = False, hub_authors: int = HUB_AUTHORS) -> DataFrame:
    """Each researcher's best candidate (``researcher_id``, ``best`` as in :func:`candidate_rank`).

    Authors with equal names on one work are compared once, as only the first of them can win.  On works with
    at least ``hub_authors`` different names, those that fit a researcher's name word for word are looked up;
    all others are scored only for researchers without such a name."""
    rows = materialize(_roster_works(t, roster.where(F.col("researcher_id").isNotNull()).select("researcher_id", "full_name", "doi"))
                       .withColumn("full_key", ascii_name_key(F.col("full_name"))), "roster-works")
    asked = rows.where(F.col("work_id").isNotNull()).select("full_key", "work_id").distinct()
    listed = materialize(restrict_to_keys(probably_wanted(_authorships(t), asked, "work_id"), asked, "work_id"), "listed-authors")
    names = (_author_names(t, listed.select("author_id"), split_aliases)
             .select("author_id", ascii_name_key(F.col("name")).alias("name_key")).distinct())
    keys = materialize(listed.join(names, "author_id").groupBy("work_id", "name_key").agg(_first_authorship().alias("first")), "listed-names")

    hubs = keys.groupBy("work_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= hub_authors).select("work_id")
    # Between shorter names, only one that fits word for word can score 100.
    on_hubs = asked.join(hubs, "work_id", "left_semi").where(F.length("full_key") < 80)
    fitting = materialize(_fitting_keys(on_hubs, keys.join(hubs, "work_id", "left_semi")).groupBy("full_key", "work_id")
                          .agg(F.min("first").alias("first")), "fitting-names")
    others = asked.join(fitting, ["full_key", "work_id"], "left_anti").join(keys, "work_id")
    rank = F.struct((-F.col("score")).alias("minus_score"), "first")
    scored = (score_pairs(others, "full_key", "name_key").select("full_key", "work_id", "score", "first")
              .unionByName(fitting.select("full_key", "work_id", F.lit(100).alias("score"), "first"))
              .groupBy("full_key", "work_id").agg(F.min(rank).alias("named")))

    # Authors without a name, and rows without a work or authors, are candidates with a score of 0.
    anybody = listed.groupBy("work_id").agg(_first_authorship().alias("anybody"))
    found = rows.join(scored, ["full_key", "work_id"], "left").join(anybody, "work_id", "left")
    least = F.struct(F.lit(0).alias("minus_score"), F.col("anybody").alias("first"))
    found = found.withColumn("found", F.when(F.col("named.minus_score") < 0, F.col("named")).otherwise(least))
    found = found.select("researcher_id", "full_name", "doi", "work_id", (-F.col("found.minus_score")).alias("score"),
                         *[F.col(f"found.first.{c}").alias(c) for c in AUTHORSHIP_FIELDS])
    return found.groupBy("researcher_id").agg(F.min(candidate_rank()).alias("best"))


def named_links(t: Tables, best: DataFrame) -> DataFrame:
    """The links that best candidates make, with the authors' names and aliases."""
    best = materialize(best.select("researcher_id", (-F.col("best.minus_score")).alias("score"), *[f"best.{c}" for c in CANDIDATE_ORDER]), "best-candidates")
    authors = restrict_to_keys(t.authors.select("author_id", "display_name"), best, "author_id")
    aliases = group_aliases(restrict_to_keys(t.author_aliases, best, "author_id"), authors)
    named = best.join(authors, "author_id", "left").join(aliases.select("author_id", "aliases"), "author_id", "left")
    ok = F.col("score") >= LINK_THRESHOLD
    return named.select(
        "researcher_id", "full_name", "doi", "work_id",
        F.when(ok, F.col("author_id")).alias("author_id"),
        F.when(ok, catalog_author_url(F.col("author_id"))).alias("author_url"),
        F.when(ok, F.col("author_position")).alias("author_position"),
        F.when(ok, F.col("display_name")).alias("display_name"),
        F.when(ok, F.col("aliases")).alias("aliases"),
        "score")


def link_by_doi(t: Tables, roster: DataFrame | None = None, split_aliases: bool = False) -> DataFrame:
    """One row per researcher: the best-matching author of their known paper(s).

    Candidates are all authorships of the works with the researcher's DOI(s);
    a row without a work or authors is a score-0 candidate.  Ties break by
    author_id, work_id, author_seq, doi, full_name, author_position (ascending, nulls last).
    Below score 90 the author fields are null; work_id and score stay.  ``split_aliases`` as in
    :func:`alias_name_scores`."""
    return named_links(t, best_candidates(t, t.roster if roster is None else roster, split_aliases))


def conflict_free_links(t: Tables) -> DataFrame:
    """Author links in which no catalog author goes to two researchers.

    Pairs are those that DOI linking accepts, each with its highest score. In the order of
    score (descending), researcher and author, a pair is linked unless its researcher or its author
    has a link already. ``first_choice`` is the author that the researcher would get alone."""
    scored = _scored_candidates(t, t.roster).where((F.col("score") >= LINK_THRESHOLD) & F.col("author_id").isNotNull())
    pairs = materialize(scored.groupBy("researcher_id", "author_id").agg(F.max("score").alias("score")), "link-pairs")
    rank = F.struct((-F.col("score")).alias("s"), "researcher_id", "author_id")
    first = pairs.groupBy("researcher_id").agg(F.min(rank)["author_id"].alias("first_choice"))
    return first.join(one_to_one(pairs, "researcher_id", "author_id", rank), "researcher_id", "left").select(
        "researcher_id", "first_choice", "author_id", "score")


def misspelled_name_matches(t: Tables) -> DataFrame:
    """Author names close to those of unlinked researchers, typing errors included.

    One row for each researcher's name key and author name key that score 90 or more; ``authors``
    have that key, and ``author_id`` is given where only one has."""
    queries = unlinked_name_keys(t).select("researcher_id", F.trim("query_key").alias("name_key")).where("name_key != ''").distinct()
    names = (t.authors.select("author_id", F.trim(ascii_name_key(F.col("display_name"))).alias("author_key")).where("author_key != ''")
             .groupBy("author_key").agg(F.count("*").alias("authors"), F.min("author_id").alias("author_id")))
    names = materialize(names, "author-keys")
    near = similar_names(queries.select(F.col("name_key").alias("key")), names.select(F.col("author_key").alias("key")), LINK_THRESHOLD)
    near = near.select(F.col("left_key").alias("name_key"), F.col("right_key").alias("author_key"), "score")
    return queries.join(near, "name_key").join(names, "author_key").select(
        "researcher_id", "name_key", "author_key", "score", "authors", F.when(F.col("authors") == 1, F.col("author_id")).alias("author_id"))


def convert_identifiers(t: Tables) -> DataFrame:
    """Identifier conversions tagged by kind: author URL -> number, index identifier
    -> digits, DOI -> DOI URL."""
    author = t.author_profiles.select(F.lit("author").alias("kind"), F.col("id").alias("raw"),
                                      F.regexp_extract(F.col("id"), r"A([0-9]+)[^A]*$", 1).alias("v"))
    author = author.select("kind", "raw", F.when(F.col("v") != "", F.col("v")).alias("value"))
    index = t.index_authors.select(F.lit("index").alias("kind"), F.col("coredata.dc_identifier").alias("raw"))
    index = index.withColumn("value", index_identifier(F.col("raw")))
    doi = (t.works.where(F.col("doi").isNotNull())
           .select(F.lit("doi").alias("kind"), F.col("doi").alias("raw"), doi_url(F.col("doi")).alias("value")))
    return author.unionByName(index).unionByName(doi)


def parse_author_urls(t: Tables) -> DataFrame:
    """Prefilled roster author links coerced to numeric author IDs (malformed -> null)."""
    return (t.roster.where(F.col("author_url").isNotNull())
            .select("researcher_id", "author_url").distinct()
            .withColumn("author_id", coerce_author_link(F.col("author_url"))))


def roster_rejects(t: Tables) -> DataFrame:
    """Roster rows that cannot be linked, with the first failing rule as reason."""
    r = t.roster
    blank = lambda c: c.isNull() | (strip_ws(c) == "")
    doi = F.trim(F.col("doi"))
    reason = (F.when(F.col("researcher_id").isNull(), "null_id")
              .when(blank(F.col("full_name")) & (F.col("given_name").isNull() | F.col("surname_1").isNull()),
                    "no_name")
              .when(blank(F.col("doi")), "no_doi")
              .when(~doi.startswith("10.") | doi.rlike(r"(?U)\s"), "bad_doi"))
    return (r.select("researcher_id", "full_name", "doi", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def unlinked_researchers(t: Tables) -> DataFrame:
    """Distinct (researcher_id, full_name) of roster rows with no author link."""
    return (t.roster.where(F.col("author_url").isNull() | (strip_ws(F.col("author_url")) == ""))
            .select("researcher_id", "full_name").distinct())


def link_quality(t: Tables) -> DataFrame:
    """Agreement of DOI links with the links already entered in the roster."""
    prefilled = (parse_author_urls(t).where(F.col("author_id").isNotNull() & F.col("researcher_id").isNotNull())
                 .groupBy("researcher_id").agg(F.sort_array(F.collect_set("author_id")).alias("prefilled")))
    links = link_by_doi(t).select("researcher_id", F.col("author_id").alias("linked"))
    out = prefilled.join(links, "researcher_id", "left")
    outcome = (F.when(F.col("linked").isNull(), "no_link")
               .when(F.array_contains("prefilled", F.col("linked")), "agree")
               .otherwise("disagree"))
    return out.select("researcher_id", "prefilled", "linked", outcome.alias("outcome"))


def unlinked_name_keys(t: Tables) -> DataFrame:
    """Distinct name keys (``query_key``) of the researchers without an author link."""
    return (t.roster.where(F.col("researcher_id").isNotNull() & F.col("full_name").isNotNull()
                           & (F.col("author_url").isNull() | (strip_ws(F.col("author_url")) == "")))
            .select("researcher_id", ascii_name_key(F.col("full_name")).alias("query_key")).distinct())


def top_hit_links(t: Tables) -> DataFrame:
    """For unlinked researchers: the first name-search hit, accepted at score >= 90.

    Hits are authors whose display-name key contains every query token, ranked
    by extra tokens then author_id; only rank 1 is ever scored."""
    queries = materialize(unlinked_name_keys(t).withColumn("q_tokens", tokens(F.col("query_key"))), "name-queries")
    names = (t.authors.select("author_id", "display_name")
             .withColumn("n_tokens", tokens(ascii_name_key(F.col("display_name")))))
    names = materialize(names, "author-names")
    first = first_hits(queries, "query_key", "q_tokens", names, "author_id", "n_tokens", [], 1, "_rank").select("query_key", "author_id")
    first = first.join(names.select("author_id", "display_name"), "author_id").withColumn("name_key", ascii_name_key(F.col("display_name")))
    scored = queries.select("researcher_id", "query_key").join(score_pairs(first, "query_key", "name_key").where(F.col("score") >= LINK_THRESHOLD), "query_key")
    best = top_k(scored, ["researcher_id"], [F.desc("score"), F.asc("author_id")], 1, "_rank")
    return best.select("researcher_id", "author_id", "display_name", F.col("score").cast("int"))


OUTCOMES = ["no_id", "kept", "by_name", "by_doi", "open"]


def linked_roster(t: Tables) -> DataFrame:
    """The roster as :func:`fill_missing_links` fills it, with what became of each row (``outcome``, see
    OUTCOMES) and whether its position was filled (``position_filled``)."""
    roster = t.roster
    top = top_hit_links(t).select("researcher_id", catalog_author_url(F.col("author_id")).alias("_top_url"))
    doi = link_by_doi(t).select("researcher_id", F.col("author_url").alias("_doi_url"),
                                F.col("author_position").alias("_doi_pos"))
    out = roster.join(top, "researcher_id", "left").join(doi, "researcher_id", "left")
    outcome = (F.when(F.col("researcher_id").isNull(), "no_id").when(F.col("author_url").isNotNull(), "kept")
               .when(F.col("_top_url").isNotNull(), "by_name").when(F.col("_doi_url").isNotNull(), "by_doi").otherwise("open"))
    out = out.withColumn("outcome", outcome).withColumn("author_url", F.coalesce("author_url", "_top_url", "_doi_url"))
    position = F.when(F.col("_doi_url") == F.col("author_url"), F.col("_doi_pos"))
    out = out.withColumn("position_filled", F.col("author_position").isNull() & position.isNotNull())
    return out.withColumn("author_position", F.coalesce("author_position", position)).select(*roster.columns, "outcome", "position_filled")


def fill_missing_links(t: Tables) -> DataFrame:
    """The whole roster with null author links and positions filled.

    author_url: kept when present; else the accepted top name-search hit; else
    the DOI link.  author_position: kept when present; else the DOI link's
    position when that link is the row's (filled) author_url.  Rows with a null
    researcher_id are never filled."""
    return linked_roster(t).drop("outcome", "position_filled")


def run_counts(filled: DataFrame) -> DataFrame:
    """Rows, distinct researchers and filled positions of every outcome in a :func:`linked_roster`; always all outcomes."""
    counts = filled.groupBy("outcome").agg(F.count("*").alias("rows"), F.count_distinct("researcher_id").alias("researchers"),
                                           F.count_if("position_filled").alias("positions_filled"))
    every = filled.sparkSession.createDataFrame([(name,) for name in OUTCOMES], "outcome string")
    return every.join(counts, "outcome", "left").fillna(0)

"""Tiered discovery on a hand-built catalog (all people and names are made up for the test)."""

from scholarmesh.plans.discovery import compile_researchers, compiled_preview, discover_profiles
from scholarmesh.sources.tables import Tables

PROFILE_SCHEMA = ("id string, display_name string, display_name_alternatives array<string>, "
                  "ids map<string,string>, works_count bigint, cited_by_count bigint, "
                  "summary_stats map<string,double>, topics array<struct<field:struct<display_name:string>>>, "
                  "affiliations array<struct<institution:struct<id:string>>>")
ROSTER_SCHEMA = ("researcher_id bigint, given_name string, surname_1 string, surname_2 string, full_name string, "
                 "country string, institution string, grant_year int, doi string, author_url string, "
                 "author_position string, gs_profile string, index_author_id string")
U = "https://catalog.example.org/"


def _profile(n, name, aliases, cited, fields, inst, orcid=None):
    ids = {"catalog": f"{U}A{n}"}
    if orcid:
        ids["orcid"] = orcid
    return (f"{U}A{n}", name, aliases, ids, 3, cited, {"h_index": 2.0},
            [((f,),) for f in fields], [((f"{U}{i}",),) for i in inst])


def _tables(spark):
    roster = spark.createDataFrame([
        (1, "Ana", "Ruiz", None, "Ana Ruiz", "ES", "Universidad Norte", 2010, None, None, None, None, None),
        (2, "Ana", "Ruiz", "Peña", "Ana Ruiz Peña", "ES", "Universidad Norte (UN), Lima", 2011, None, None, None,
         None, None),
        (2, "Ana", "Ruiz", "Peña", "ANA RUIZ PEÑA", "ES", None, 2011, None, None, None, None, None),
        (3, "Luis", "Gil", None, "Luis Gil", "ES", "Unknown Place", 2012, None, None, None, None, None),
        (None, "Eva", "Sanz", None, "Eva Sanz", "ES", None, 2012, None, None, None, None, None),
    ], ROSTER_SCHEMA)
    profiles = spark.createDataFrame([
        _profile(1, "Ana Ruiz", [], 100, ["Physics", "Physics"], ["I1"], "X"),
        _profile(2, "A Ruiz Peña", ["Ruiz, Ana"], 50, [], ["I1"]),
        _profile(3, "A Ruiz", ["Ruiz, Ana M", None], 10, ["Physics"], ["I9"]),
        _profile(4, "Luis Gil", [], None, [None], []),
        _profile(5, "Luis Gil Ruiz", [], 5, [], []),
    ], PROFILE_SCHEMA)
    institutions = spark.createDataFrame([(f"{U}I1", "Universidad Norte", "ES"), (f"{U}I9", "Otra", "ES")],
                                         "institution_id string, display_name string, country_code string")
    lookup = spark.createDataFrame([], "institution_key string, institution_id string, status string")
    return Tables(spark, "unused", {"roster": roster, "author_profiles": profiles, "institutions": institutions,
                                    "institution_lookup": lookup})


def test_tiers(spark):
    t = _tables(spark)
    got = {(r.researcher_id, r.author_id, r.match_tier) for r in discover_profiles(t).collect()}
    assert got == {(1, 1, 1), (1, 3, 3), (2, 1, 2), (2, 2, 2), (2, 3, 3), (3, 4, 1)}


def test_rollup(spark):
    t = _tables(spark)
    got = {r.researcher_id: (r.author_ids, r.orcid, r.works_count, r.cited_by_count)
           for r in compile_researchers(t).collect()}
    assert got[1] == ([1, 3], "X", 6, 110)
    assert got[3] == ([4], None, 3, 0)
    assert set(got) == {1, 2, 3}


def test_preview_searches_once(spark, data_dir):
    preview = compiled_preview(Tables(spark, f"{data_dir}/sf0.001"))
    assert preview.count() == 5
    assert not [path for path in preview.inputFiles() if "author_profiles" in path]  # it goes on from the stored search
